"""Word tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, collate, lower, split

# Anything but ASCII letters, digits and the underscore separates words.
SEPARATORS = r"\W+"


def tokenize_words(text: Column | str) -> Column:
    """Split text into an array of lower-case words, preserving order. Null text returns null.

    The text is lower-cased before it is split, because a few non-ASCII capitals become ASCII
    letters. The UNICODE collation keeps that independent of the executors' locale.
    """
    lowercased = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    return array_remove(split(lowercased, SEPARATORS), "")

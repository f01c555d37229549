"""Surface-level text statistics (counts and ratios) used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from kerbline.llm.chunks import with_text_columns
from kerbline.llm.words import TokenizedTexts, combine_hashes, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters of {SYMBOL_PATTERN}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": f"words in a run of {REPEAT_WINDOW} that the text has more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_upper_words": "words whose letters are all capitals",
    "n_letterless_words": "words without a letter",
}
# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `COUNTS` and `RATIOS` columns for each full text. All are 0 if it has no words."""
    counts_df = with_text_columns(
        docs, ", ".join(f"{name} bigint" for name in COUNTS), _compute_counts
    )
    return counts_df.withColumns(
        {
            name: col(num) / greatest(denom, lit(1))
            for name, (num, denom) in RATIOS.items()
        }
    )


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.totals(vocab_values.to_numpy(zero_copy_only=False)[words.ids])

    # Unlike str.strip(), bytes.strip() removes only ASCII whitespace.
    encoded = texts.cast(pa.large_binary()).to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    ]
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": words.totals(_repeated_window_mask(words)),
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_distinct_words": np.bincount(words.bags()[0], minlength=len(texts)),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
    }


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    """Flag words covered by an n-gram that repeats within their text, compared by 64-bit hash."""
    hashes, is_complete = words.windows(REPEAT_WINDOW)
    starts = np.flatnonzero(is_complete)
    keys = combine_hashes(hashes, words.owners.astype(np.uint64))[starts]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask

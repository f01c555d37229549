"""Document fingerprinting by winnowing, implemented as column expressions.

A rolling hash is computed for every k-gram of tokens. In each `window` of consecutive hashes, the
minimum (rightmost on ties) is selected along with its position. Two texts that share
`window + k - 1` consecutive tokens therefore share a fingerprint within that span, and overlaps
shorter than `k` tokens never match (Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms
for document fingerprinting", 2003).
"""

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from kerbline.llm.columns import evaluate_once, null_to_empty
from kerbline.operators.joins import join_skewed

# Tokens are words, with very long words split into several tokens. Chinese and Japanese are
# written without spaces, so each of their characters is a token.
TOKEN_PATTERN = r"\S{1,32}"
CJK_PATTERN = r"[\x{2E80}-\x{9FFF}]"
FINGERPRINTS_SCHEMA = "array<struct<hash:bigint,position:int>>"
# Appending to an array copies it, so the rolling hash is computed in chunks of this size.
_STRETCH = 24
_LOW_32_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class Winnowing:
    k: int = 4
    window: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.k < 64 or self.window < 1:
            raise ValueError("k must be from 1 to 63, and window at least 1")

    @property
    def guarantee(self) -> int:
        """Minimum overlap, in consecutive tokens, that is guaranteed to be detected."""
        return self.window + self.k - 1

    def marks(self, text: Column | str) -> Column:
        """Return the full text's fingerprints (`hash`, 0-based token `position`) in text order.

        Case and whitespace differences are ignored. A text shorter than one window or one k-gram
        still gets one fingerprint. A null text or one with no tokens gets none.
        """
        return evaluate_once(
            self.gram_hashes(text),
            lambda hashes: when(size(hashes) > 0, self._winnow(hashes)).otherwise(
                array()
            ),
        ).cast(FINGERPRINTS_SCHEMA)

    def gram_hashes(self, text: Column | str) -> Column:
        """Hash every k-gram using a cyclic polynomial of its token hashes."""
        spaced_text = regexp_replace(null_to_empty(text), CJK_PATTERN, " $0 ")
        tokens = regexp_extract_all(spaced_text, lit(TOKEN_PATTERN), 0)
        return evaluate_once(
            transform(tokens, lambda token: xxhash64(lower(token))),
            lambda hashes: when(size(hashes) > 0, self._roll(hashes)).otherwise(hashes),
        )

    def _roll(self, token_hashes: Column) -> Column:
        """Compute each rolling hash from the previous one and the outgoing and incoming tokens."""
        last_start = greatest(size(token_hashes) - self.k, lit(0))
        all_deltas = zip_with(
            F.slice(token_hashes, 1, last_start),
            F.slice(token_hashes, self.k + 1, last_start),
            lambda outgoing, incoming: _rotate_left(outgoing, self.k).bitwiseXOR(
                incoming
            ),
        )

        def append_hash(hashes: Column, delta: Column) -> Column:
            return array_append(
                hashes, _update_rolling_hash(element_at(hashes, -1), delta)
            )

        def hash_chunk(deltas: Column, start: Column) -> Column:
            first_gram = [
                coalesce(get(token_hashes, start + i), lit(0)) for i in range(self.k)
            ]
            chunk_deltas = F.slice(deltas, start + 1, _STRETCH - 1)
            return aggregate(
                chunk_deltas,
                array(functools.reduce(_update_rolling_hash, first_gram)),
                append_hash,
            )

        starts = sequence(lit(0), last_start, lit(_STRETCH))
        return evaluate_once(
            all_deltas,
            lambda deltas: flatten(
                transform(starts, lambda start: hash_chunk(deltas, start))
            ),
        )

    def _winnow(self, hashes: Column) -> Column:
        # Replace each hash's low 32 bits with a decreasing counter so ties go to the rightmost.
        min_keys = transform(
            hashes, lambda value, pos: value.bitwiseOR(_LOW_32_BITS_MASK) - pos
        )
        span = 1
        while span < self.window:
            shift = min(span, self.window - span)
            min_keys = _min_with_shifted(min_keys, shift)
            span = span + shift
        window_count = greatest(size(hashes) - (self.window - 1), lit(1))
        selected_keys = array_distinct(F.slice(min_keys, 1, window_count))
        positions = transform(
            selected_keys, lambda key: bitwise_not(key).bitwiseAND(_LOW_32_BITS_MASK)
        )
        return transform(positions, lambda pos: struct(hashes[pos], pos))


def with_fingerprints(docs: DataFrame, winnowing: Winnowing = Winnowing()) -> DataFrame:
    """Add each full text's fingerprints as `marks`, without a shuffle.

    Null or empty texts have no fingerprints. Identical texts, including duplicate rows, get
    identical fingerprints, and empty input gives empty output. An existing `marks` column is
    overwritten, and all other columns pass through unread.
    """
    return docs.withColumn("marks", winnowing.marks("text"))


def format_fingerprints(fingerprints: Column) -> Column:
    """Format fingerprints as space-separated `hash@position` pairs, with hexadecimal hashes."""
    formatted = transform(
        fingerprints, lambda fp: concat_ws("@", F.hex(fp.hash), fp.position)
    )
    return array_join(formatted, " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' fingerprint hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def find_shared_fingerprints(fingerprinted_docs: DataFrame) -> DataFrame:
    """Return the fingerprints whose `hash` also occurs in a document with a smaller `doc_id`.

    Each fingerprint is matched only to its first occurrence (`first_doc_id`, `first_position`), so
    the output grows linearly with the number of documents that share a passage. Documents with a
    null ID are excluded.
    """
    valid_docs = fingerprinted_docs.where(col("doc_id").isNotNull())
    fingerprints = valid_docs.select("doc_id", inline_outer("marks"))
    occurrence = struct(
        col("doc_id").alias("first_doc_id"), col("position").alias("first_position")
    )
    first_occurrences = (
        fingerprints.groupBy("hash")
        .agg(F.min(occurrence).alias("first"), F.max("doc_id").alias("last_doc_id"))
        .where(col("first.first_doc_id") < col("last_doc_id"))
        .select("hash", "first.*")
    )
    matched = join_skewed(fingerprints, first_occurrences, ["hash"], "inner")
    return matched.where(col("first_doc_id") < col("doc_id"))


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _update_rolling_hash(rolling: Column, code: Column) -> Column:
    return _rotate_left(rolling, 1).bitwiseXOR(code)


def _min_with_shifted(values: Column, shift: int) -> Column:
    """Return the minimum of each element and the element `shift` positions after it."""
    return evaluate_once(
        values,
        lambda arr: zip_with(
            arr, F.slice(arr, shift + 1, size(arr)), lambda x, y: least(x, y)
        ),
    )

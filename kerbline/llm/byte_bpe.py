"""Byte-level BPE with tiktoken and a local rank file: encode text to ids, decode ids to bytes."""

import base64
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    sha2,
)

from kerbline.llm.chunks import with_text_columns
from kerbline.llm.words import offsets

RANK_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern used to build the rank files. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No match or lookahead crosses a transition from non-whitespace to whitespace, so text can be
# split there without changing its tokens.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")


class ByteBpe:
    """Byte-level BPE tokenizer that treats special-token strings as ordinary text.

    The rank file, by default the one in `TOKENIZER_DIR`, is read on the driver and serialised with
    the tasks. Text is encoded in pieces of about `piece_chars` characters, which does not affect
    the resulting tokens.
    """

    def __init__(
        self, rank_file: str | None = None, piece_chars: int = 1 << 15
    ) -> None:
        path = (
            Path(rank_file)
            if rank_file
            else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        )
        self.piece_chars = piece_chars
        self._rank_lines = path.read_bytes()
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def encode(self, text: str) -> np.ndarray:
        encoded_pieces = [
            self._encode_piece(piece)
            for piece in split_at_safe_boundaries(text, self.piece_chars)
        ]
        return np.concatenate(encoded_pieces).astype(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return self._encoding(SPLIT_PATTERN).decode_bytes(ids.tolist())

    def _encode_piece(self, piece: str) -> np.ndarray:
        if len(piece) <= 2 * self.piece_chars:
            return self._encoding(SPLIT_PATTERN).encode_to_numpy(
                piece, disallowed_special=()
            )
        # A long run without a safe boundary can overflow the stack in tiktoken's regex engine.
        no_split_encoding = self._encoding(r"(?s).+")
        matches = regex.findall(SPLIT_PATTERN, piece)
        return np.fromiter(
            (i for m in matches for i in no_split_encoding.encode_ordinary(m)),
            np.uint32,
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            entries = (line.split() for line in self._rank_lines.splitlines() if line)
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return self._encodings[pattern]


def split_at_safe_boundaries(text: str, piece_chars: int) -> Iterator[str]:
    """Split `text` at the first safe boundary after every `piece_chars` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + piece_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def encode_texts(
    docs: DataFrame, tokenizer: ByteBpe, and_decode: bool = False
) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each full text. Null or empty text has no tokens.

    `and_decode` also adds `decoded`, the bytes of those ids, without a second Python round trip.
    Rows are processed independently: duplicates get identical results, and empty input gives empty
    output. Existing columns with the same names are overwritten, and all others pass through.
    """

    def encode_batch(texts: pa.Array) -> dict[str, Sequence]:
        ids = [tokenizer.encode(text) for text in texts.to_pylist()]
        row_offsets = offsets(np.array([len(row) for row in ids]))
        return {
            "token_ids": pa.ListArray.from_arrays(row_offsets, np.concatenate(ids)),
            "n_tokens": np.diff(row_offsets),
            "decoded": [tokenizer.decode(row) for row in ids if and_decode],
        }

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", decoded binary" if and_decode else ""
    )
    return with_text_columns(docs, schema, encode_batch)


def decode_tokens(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add `decoded`, the raw bytes of `token_ids`, which may end in an incomplete UTF-8 sequence.

    Null arrays and null ids produce no bytes. An id missing from the rank file raises an error.
    """

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [tokenizer.decode(ids.values.to_numpy()) for ids in batch], pa.binary()
            )

    ids = coalesce(array_compact("token_ids"), array())
    return df.withColumn("decoded", decode_udf(ids))


def with_token_digests(encoded_df: DataFrame) -> DataFrame:
    """Add SHA-256 digests of the token ids (as space-separated decimals) and the decoded bytes."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded_df.withColumns(
        {"ids_sha256": sha2(joined_ids, 256), "decoded_sha256": sha2("decoded", 256)}
    )

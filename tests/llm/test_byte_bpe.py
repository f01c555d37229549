import base64
import hashlib
import os
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.byte_bpe import (
    RANK_FILE,
    SPLIT_PATTERN,
    ByteBpe,
    decode_tokens,
    encode_texts,
    split_at_safe_boundaries,
    with_token_digests,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    column,
    make_documents_df,
    generate_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's   <|endoftext|>\n\n 12,5% they'll \n",
    generate_text(1, 20_000, "cc"),
]


@pytest.fixture(scope="module")
def plain_tiktoken():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("piece_chars", [3, 1 << 15])
def test_token_ids_match_tiktoken_for_any_chunk_size(
    spark, plain_tiktoken, piece_chars
):
    encoded = encode_texts(
        make_documents_df(spark, TEXTS), ByteBpe(piece_chars=piece_chars), True
    )
    for text, row in zip(
        TEXTS, with_token_digests(encoded).orderBy("doc_id").collect()
    ):
        ids = plain_tiktoken.encode_ordinary(text or "")
        assert (row.token_ids, row.n_tokens) == (ids, len(ids))
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


@given(st.text("a's1. \n\t\r\x1c\x85 　é", max_size=40), st.integers(1, 6))
@settings(deadline=None, database=None, max_examples=500)
def test_split_at_safe_boundaries_preserves_regex_matches(text, piece_chars):
    chunks = split_at_safe_boundaries(text, piece_chars)
    matches = [
        match for chunk in chunks for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_round_trips_long_whitespace_run():
    tokenizer = ByteBpe()
    text = " " * 1_500_000 + "end"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_decode_returns_raw_bytes_for_partial_characters(spark, plain_tiktoken):
    ids = plain_tiktoken.encode_ordinary("😀")
    id_lists = [ids[:1], ids[1:], None, [], [None, *ids]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, token_ids array<int>"
    )
    head, tail, *others = column(decode_tokens(df, ByteBpe()), "decoded")
    assert head and tail and head + tail == "😀".encode()
    assert others == [b"", b"", "😀".encode()]


def test_encode_preserves_rows_and_passthrough_columns(spark):
    added_cols = ["token_ids", "n_tokens", "decoded"]
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    assert_adds_columns(lambda df: encode_texts(df, ByteBpe(), True), docs, added_cols)

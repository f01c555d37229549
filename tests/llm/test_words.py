import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.chunks import iter_chunks, with_text_columns
from kerbline.llm.words import split_words
from tests.llm.support import column, make_documents_df, get_executed_plan, words_of

TEXTS = st.lists(
    st.text(" \t\n\x0b\x0c\r\x1c abÉ😀", max_size=30), min_size=2, max_size=8
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace_in_sliced_array(texts):
    words = split_words(pa.array(texts)[1:])
    decoded = words.vocabulary.take(words.ids).to_pylist()
    actual = [decoded[start:end] for start, end in zip(words.starts, words.starts[1:])]
    assert actual == [words_of(text) for text in texts[1:]]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_window_hashes_match_iff_words_match(texts):
    hashes, is_complete = split_words(pa.array(texts)).windows(3)
    ngrams = [
        tuple(words[i : i + 3])
        for words in map(words_of, texts)
        for i in range(len(words))
    ]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))
    assert is_complete.tolist() == [len(ngram) == 3 for ngram in ngrams]


def test_chunks_respect_max_bytes_without_splitting_oversized_text():
    texts = ["aa", "bbb", "", "c" * 20, "d", "ee"]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts), max_bytes=5)]
    assert chunks == [["aa", "bbb", ""], ["c" * 20], ["d", "ee"]]


def _lengths(texts):
    return {"n": np.array([len(text) for text in texts.to_pylist()])}


def test_invalid_utf8_is_replaced_and_does_not_fail_the_task(spark):
    invalid_utf8_df = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF62' AS string) AS text"
    )
    assert column(
        with_text_columns(invalid_utf8_df, "n bigint", _lengths).drop("text"), "n"
    ) == [3]


def test_filter_on_computed_column_does_not_reevaluate_udf(spark):
    filtered_df = with_text_columns(
        make_documents_df(spark, ["a", "bc"]), "n bigint", _lengths
    ).where("n > 1")
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1

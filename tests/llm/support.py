"""Helpers for building small test corpora. All text, in every language, is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka lo mi na pu te wa hi ro su".split(),
    "bb": "str ock amb elt urg isk orn pfl ech anz".split(),
    "cc": "жи ло ва ны ре шу ко ти да му".split(),
}
# Null, empty and blank text, a single word, whitespace variants, non-Latin text and a huge word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " a\tb\nc\x0bd\x0ce\rf ",
    "no break space\x1c\x85 İ ß \x00 😀 é",
    "汉字没有空格" * 40,
    "x" * 70_000,
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, length=80, lang="aa"):
    """Generate sentences of random words, with a few sentences per line."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(length)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=length)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def junk(seed, length=80):
    """Generate low-quality text with symbol noise, all caps or repetition, depending on `seed`."""
    words = generate_text(seed, length).split()
    variants = [
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        [word for word in words[::10] for _ in range(10)],
    ]
    return " ".join(variants[seed % 3])


def make_document_table(texts, **columns):
    """Build an Arrow table of documents with ids from 0. `columns` override the default values."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": [None] * len(texts),
        "source": [None] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(
        {name: list(values) for name, values in (defaults | columns).items()},
        DOCUMENT_SCHEMA,
    )


def make_documents_df(spark, texts, **columns):
    return spark.createDataFrame(make_document_table(texts, **columns))


def labels(spark, values):
    ids = pa.array(range(len(values)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "label": pa.array(values, pa.int32())})
    )


def column(df, name, order_by="doc_id"):
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_adds_columns(operator, docs, added_cols):
    """Assert that `operator` overwrites only `added_cols` and keeps duplicate and all-null rows."""
    null_row = docs.limit(1).select(
        *[lit(None).cast(dtype) for _, dtype in docs.dtypes]
    )
    passthrough_cols = ["key", "count", "value", "block", "label", "x", "of", "host"]
    input_df = docs.union(docs).union(null_row)
    input_df = input_df.withColumns(
        {name: lit("mine") for name in [*added_cols, *passthrough_cols]}
    )
    result = operator(input_df)
    assert result.columns == input_df.columns
    rows = result.toArrow().to_pylist()
    assert len(rows) == input_df.count()
    assert all(row[name] == "mine" for row in rows for name in passthrough_cols)
    assert all(row[name] != "mine" for row in rows for name in added_cols)
    assert operator(docs.limit(0)).collect() == []

"""Tests for the queries on the sample corpus and for the pipeline. The credential used is fake."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from kerbline.definitions import load_sql_definition
from kerbline.llm import queries
from kerbline.llm.__main__ import main
from kerbline.llm.corpus import DOCUMENT_COLUMNS, read_training_labels
from kerbline.llm.secret_scan import REDACTED
from kerbline.storage.scratch import checkpoint_to_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    make_document_table,
    make_documents_df,
    junk,
    generate_text,
)
from tests.support import assert_same_table, sql


def join_with_table(result_df, tables_dir, table_name, join_key="doc_id"):
    return result_df.toPandas().merge(
        pd.read_parquet(f"{tables_dir}/{table_name}.parquet"), on=join_key
    )


def write_corpus(tables_dir, docs_table, quality_labels):
    pq.write_table(docs_table, tables_dir / "documents.parquet")
    doc_ids = pa.array(range(len(quality_labels)), pa.int64())
    labels_table = pa.table(
        {"doc_id": doc_ids, "quality": pa.array(quality_labels, pa.int64())}
    )
    pq.write_table(labels_table, tables_dir / "labels.parquet")
    return str(tables_dir)


def test_training_labels_exclude_held_out_documents(spark, sample_tables):
    doc_ids = pq.read_table(f"{sample_tables}/labels.parquet")["doc_id"].to_pylist()
    expected = sorted(
        doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 5
    )
    assert (
        column(read_training_labels(spark, sample_tables, "toxic"), "doc_id")
        == expected
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_accuracy_on_held_out_documents(spark, sample_tables, query, label):
    result_pdf = join_with_table(
        query(spark, sample_tables), sample_tables, "labels"
    ).query("held_out")
    assert (result_pdf.predicted == result_pdf[label]).groupby(
        result_pdf[label]
    ).mean().min() > 0.8
    assert (result_pdf.predicted == result_pdf[label]).mean() > 0.95


def test_learned_rules_agree_with_labels(spark, sample_tables):
    result_pdf = join_with_table(
        queries.quality_rule_verdicts(spark, sample_tables), sample_tables, "labels"
    )
    base_passed_pdf = result_pdf[~result_pdf.base_failed]
    assert (
        base_passed_pdf.kept == base_passed_pdf.quality
    ).mean() > 0.98 and not base_passed_pdf.kept.all()


def test_language_identification_accuracy_on_held_out_documents(spark, sample_tables):
    result_pdf = join_with_table(
        queries.language_mixtures(spark, sample_tables), sample_tables, "documents"
    )
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.99


def test_extracts_exact_article_text_from_sample_pages(spark, sample_tables):
    texts_df = queries.page_main_texts(spark, sample_tables)
    for row in join_with_table(
        texts_df, sample_tables, "pages", "page_id"
    ).itertuples():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_near_duplicate_groups_match_sql_definition(spark, sample_tables):
    expected = sql(
        sample_tables, load_sql_definition("near_duplicate_groups")
    ).to_arrow_table()
    assert len(expected["component_id"].unique()) < expected.num_rows
    assert_same_table(
        queries.near_duplicate_groups(spark, sample_tables).toArrow(), expected
    )


def test_cli_writes_query_result(spark, sample_tables, tmp_path):
    main(["secret_findings", "--tables", sample_tables, "--output", f"{tmp_path}/out"])
    result_pdf = join_with_table(
        spark.read.parquet(f"{tmp_path}/out"), sample_tables, "documents"
    )
    expected_counts = result_pdf.text.str.count("AKIA|ghp_|password=|token = ")
    assert expected_counts.any() and (result_pdf.n_secrets == expected_counts).all()
    assert ((result_pdf.redacted == result_pdf.text) == (expected_counts == 0)).all()


def test_pipeline_applies_every_stage(spark, tmp_path):
    quality_labels = [int(seed % 4 > 0) for seed in range(80)]
    texts = [
        generate_text(seed) if is_good else junk(seed)
        for seed, is_good in enumerate(quality_labels)
    ]
    secret_template = f"{generate_text(100)} password={{}} {generate_text(101)}"
    texts += [
        junk(102),
        None,
        texts[1],
        texts[2] + " more",
        secret_template.format("5f1d9c03b7a2e8461c"),
    ]
    sources = ["large"] * 75 + ["small"] * 10
    tables_dir = write_corpus(
        tmp_path, make_document_table(texts, source=sources), quality_labels
    )

    rows = corpus_pipeline.run(spark, tables_dir).collect()

    clean_texts = {
        doc_id: texts[doc_id]
        for doc_id, is_good in enumerate(quality_labels)
        if is_good
    }
    clean_texts[84] = secret_template.format(REDACTED)
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in clean_texts.items()
    }
    assert all(row.decoded_sha256 == digests[row.doc_id] for row in rows)
    doc_counts = Counter(row.doc_id for row in rows)
    assert [doc_counts.pop(doc_id) for doc_id in (75, 77, 78, 79, 84)] == [3] * 5
    assert list(doc_counts.values()) == [1] * 44
    assert sorted(row.sequence_number for row in rows) == list(range(len(rows)))


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, make_document_table([]), [])
    ).isEmpty()


@pytest.mark.parametrize(("number", "rows_out"), list(enumerate([10, 11, 16, 10, 16])))
def test_each_stage_handles_edge_case_rows_and_columns(
    spark, tmp_path, number, rows_out
):
    conflicting_columns = {
        name: lit("mine")
        for name in ("score", "size", "secrets", "position", "decoded")
    }
    docs_df = make_documents_df(
        spark, EDGE_CASE_TEXTS * 2, doc_id=[*range(7), None] * 2
    ).withColumns(conflicting_columns)
    _, stage = corpus_pipeline.STAGES[number]
    result_df = stage(
        spark,
        checkpoint_to_parquet(docs_df),
        write_corpus(tmp_path, make_document_table([]), []),
    )
    assert len(result_df.collect()) == rows_out
    assert (
        result_df.columns == DOCUMENT_COLUMNS or stage is corpus_pipeline.encode_tokens
    )

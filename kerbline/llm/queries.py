"""Queries that run each operator on a full corpus, given a SparkSession and a table directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, get, size

from kerbline.llm import quality_attention, toxicity
from kerbline.llm.byte_bpe import ByteBpe, encode_texts, with_token_digests
from kerbline.llm.columns import word_count
from kerbline.llm.corpus import (
    held_out,
    read_documents,
    read_pages,
    read_training_labels,
)
from kerbline.llm.curriculum import assign_positions, build_round_robin_recipe
from kerbline.llm.decision_list import apply_rules, learn_rules
from kerbline.llm.jaccard_join import JaccardJoin
from kerbline.llm.language_mixture import identify_languages, train_language_model
from kerbline.llm.main_text import extract_main_text
from kerbline.llm.page_templates import infer_templates
from kerbline.llm.secret_examples import generate_synthetic_findings
from kerbline.llm.secret_scan import scan_secrets, train_forest
from kerbline.llm.text_statistics import with_statistics
from kerbline.llm.training import predicted
from kerbline.storage.scratch import checkpoint_to_parquet


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity and apply the default and per-language thresholds."""
    docs = read_documents(spark, tables)
    labels = read_training_labels(spark, tables, "toxic")
    columns = ["doc_id", "lang", "score", "unseen_score"]
    scored = checkpoint_to_parquet(
        toxicity.cross_fitted_scores(docs, labels).select(*columns)
    )
    out_of_fold = scored.withColumn("score", col("unseen_score"))
    return toxicity.flag_toxic(
        scored, toxicity.calibrate_thresholds(out_of_fold, labels)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted(toxicity.DEFAULT_THRESHOLD),
        "threshold",
        "flagged",
    )


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's secret locations and redacted text."""
    scanned = scan_secrets(
        read_documents(spark, tables), train_forest(generate_synthetic_findings(spark))
    )
    secret_count = size("secrets").alias("n_secrets")
    return scanned.select("doc_id", "n_candidates", secret_count, "secrets", "redacted")


def quality_rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    statistics = checkpoint_to_parquet(with_statistics(docs).drop("text"))
    rules = learn_rules(statistics, read_training_labels(spark, tables, "quality"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_rules(statistics, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality score and the index of its highest-attention passage."""
    docs = read_documents(spark, tables)
    model = quality_attention.train_quality_model(
        docs, read_training_labels(spark, tables, "quality")
    )
    return quality_attention.score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted(quality_attention.KEEP_THRESHOLD),
        size("attention").alias("n_passages"),
        (array_position("attention", array_max("attention")) - 1).alias("top_passage"),
    )


def curriculum_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's sampled word count and positions in the mix, ordered by first use."""
    docs = read_documents(spark, tables)
    doc_sizes = checkpoint_to_parquet(
        docs.select("doc_id", "source", word_count().alias("size"))
    )
    return (
        assign_positions(doc_sizes, build_round_robin_recipe(doc_sizes))
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "positions"
        )
        .orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
    )


def language_mixtures(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's primary language and the proportion of every detected language."""
    docs = read_documents(spark, tables)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~held_out()))
    )
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "languages",
        "proportions",
    )


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    pages = read_pages(spark, tables)
    extracted = extract_main_text(pages, infer_templates(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return JaccardJoin().groups(read_documents(spark, tables))


def token_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_texts(read_documents(spark, tables), ByteBpe(), and_decode=True)
    return with_token_digests(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )

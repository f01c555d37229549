"""Pipeline that turns raw documents into token ids in training order.

Each stage consumes the previous stage's output. Intermediate results are written as Parquet to the
shared checkpoint folder and read back, so losing an executor never recomputes an earlier stage.

Every stage processes texts without truncation, returns empty output for empty input, and drops any
input columns outside the `documents` schema, whatever their names. A null `lang` or `n_chars` does
not affect how a row is processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from kerbline.llm.byte_bpe import ByteBpe, encode_texts, with_token_digests
from kerbline.llm.columns import word_count
from kerbline.llm.corpus import DOCUMENT_COLUMNS, read_documents, read_training_labels
from kerbline.llm.curriculum import (
    assign_positions,
    build_round_robin_recipe,
    build_training_order,
    with_sequence_number,
)
from kerbline.llm.jaccard_join import JaccardJoin
from kerbline.llm.quality_attention import (
    KEEP_THRESHOLD,
    score_quality,
    train_quality_model,
)
from kerbline.llm.secret_examples import generate_synthetic_findings
from kerbline.llm.secret_scan import scan_secrets, train_forest
from kerbline.storage.scratch import checkpoint_to_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and keep documents scoring at least the threshold.

    Null texts and texts without words are dropped. Duplicate rows are kept or dropped together, and
    rows with a null id are scored normally. With no training labels, every text with a word is kept.
    """
    model = train_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    scored = score_quality(docs.select(*DOCUMENT_COLUMNS), model)
    return scored.where(col("score") >= KEEP_THRESHOLD).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates, including fully identical rows.

    The row with the lowest id is kept, with null ids last and ties broken by a hash of the text.
    Null texts and texts without words never count as duplicates, so they are all kept.
    """
    return JaccardJoin().keep_one_per_group(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`, preserving all rows, including duplicates.

    Rows without secrets, such as those with null or empty text, are unchanged. `source` is used as
    the path of a finding, and a null source is treated as an empty path.
    """
    scanned = scan_secrets(
        docs.select(*DOCUMENT_COLUMNS), train_forest(generate_synthetic_findings(spark))
    )
    n_chars = when(size("secrets") > 0, length("redacted")).otherwise(col("n_chars"))
    redacted = scanned.withColumns({"text": col("redacted"), "n_chars": n_chars})
    return redacted.select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled up to three times by the source mix.

    Null texts and texts without words are excluded. A null source counts as a separate source,
    duplicate rows count as separate documents, and ties in the order are broken by id.
    """
    docs_with_size = docs.select(*DOCUMENT_COLUMNS, word_count().alias("size"))
    return build_training_order(
        assign_positions(docs_with_size, build_round_robin_recipe(docs))
    ).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and sequence number, with digests to verify the round trip.

    Null or empty text has no tokens. Duplicate rows get the same tokens but distinct sequence numbers.
    """
    ordered = with_sequence_number(docs).select(
        "doc_id", "source", "text", "sequence_number"
    )
    return with_token_digests(encode_texts(ordered, ByteBpe(), and_decode=True)).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)

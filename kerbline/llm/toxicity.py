"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The score depends only on the text. Its reliability varies by language, so the flagging threshold
is calibrated per language on all labelled documents. Documents in the training sample use their
out-of-fold scores for calibration.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from kerbline.llm import text_cnn
from kerbline.llm.chunks import iter_chunks, with_text_columns
from kerbline.llm.columns import temp_column_name
from kerbline.llm.text_cnn import TextCnn
from kerbline.llm.training import LabelledTexts, SampleLimits, sample_labelled_texts
from kerbline.operators.joins import join_lookup
from kerbline.storage.scratch import checkpoint_to_parquet

DEFAULT_THRESHOLD = 0.5
# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 50
CALIBRATION_FOLDS = 5


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> TextCnn:
    """Train on a sample of labelled documents (1 toxic, 0 non-toxic), capped by `bound`.

    If all examples share one label, the model scores every text as that label. With no examples,
    it scores every text as 0.
    """
    return text_cnn.fit(sample_labelled_texts(docs, labels, bound), seed=seed)


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text. Null texts and texts with no words score 0.

    Rows are scored independently: duplicates get equal scores, and empty input gives empty output.
    An existing `score` column is overwritten, and all other columns pass through unread.
    """
    return with_text_columns(
        docs, "score double", lambda texts: {"score": model.score(texts)}
    )


def cross_fitted_scores(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> DataFrame:
    """Train as in `train_toxicity_model`, then add `score` and `unseen_score` for each text.

    Calibrate on `unseen_score`, which comes from a model that was not trained on the text. It is
    the out-of-fold score for training texts and their duplicates, and equals `score` otherwise.
    """
    sample = sample_labelled_texts(docs, labels, bound)
    key_col = temp_column_name()
    oof_score_col = temp_column_name()
    text_hash = xxhash64(make_valid_utf8("text"))
    oof_scores = _out_of_fold_scores(docs.sparkSession, sample, seed)
    lookup_df = checkpoint_to_parquet(
        oof_scores.groupBy(text_hash.alias(key_col)).agg(
            F.max("score").alias(oof_score_col)
        )
    )
    return (
        score_toxicity(
            docs.withColumn(key_col, text_hash), text_cnn.fit(sample, seed=seed)
        )
        .join(broadcast(lookup_df), key_col, "left")
        .withColumn("unseen_score", coalesce(oof_score_col, "score"))
        .drop(key_col, oof_score_col)
    )


def _out_of_fold_scores(
    spark: SparkSession, sample: LabelledTexts, seed: int
) -> DataFrame:
    """Return each `text` with its out-of-fold `score`. Duplicate texts share a fold."""

    def score_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folds = sample.texts.dictionary_encode().indices.to_numpy() % CALIBRATION_FOLDS
        for fold in (fold for batch in batches for fold in batch["id"].to_pylist()):
            train_set = LabelledTexts(
                sample.texts.filter(folds != fold), sample.labels[folds != fold]
            )
            model = text_cnn.fit(train_set, seed=seed)
            for texts in iter_chunks(sample.texts.filter(folds == fold)):
                yield pa.record_batch({"text": texts, "score": model.score(texts)})

    folds_df = spark.range(CALIBRATION_FOLDS, numPartitions=CALIBRATION_FOLDS)
    return folds_df.mapInArrow(score_folds, "text string, score double")


def calibrate_thresholds(
    scored_df: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Return the `threshold` that maximises `f1` over all labelled documents of each `lang`.

    Ties go to the threshold closest to the default. Null languages and languages with fewer than
    `min_examples` of either label are omitted.
    """
    score_bucket = least(
        floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1)
    )
    bucket_counts = (
        scored_df.select("doc_id", "lang", score_bucket.alias("step"))
        .join(labels.select("doc_id", "label"), "doc_id")
        .dropna()
        .groupBy("lang", "step", "label")
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_toxic = col("label") == 1
    is_flagged = col("step") >= col("tried")
    f1 = try_divide(
        2 * count_where(is_toxic & is_flagged),
        count_where(is_toxic) + count_where(is_flagged),
    )
    distance_to_default = F.abs(col("threshold") - DEFAULT_THRESHOLD)
    rank_window = Window.partitionBy("lang").orderBy(
        desc("f1"), distance_to_default, "threshold"
    )
    return (
        bucket_counts.withColumn(
            "tried", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (col("tried") / THRESHOLD_STEPS).alias("threshold"))
        .agg(
            f1.alias("f1"),
            least(count_where(is_toxic), count_where(~is_toxic)).alias("examples"),
        )
        .withColumn("rank", row_number().over(rank_window))
        .where((col("rank") == 1) & (col("examples") >= min_examples))
        .select("lang", "threshold", "f1")
    )


def flag_toxic(scored_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add `threshold` and `flagged`, using the threshold for each `lang` or else the default."""
    key_col = temp_column_name()
    threshold_col = temp_column_name()
    lookup_df = checkpoint_to_parquet(
        thresholds.select("lang", "threshold").toDF(key_col, threshold_col)
    )
    threshold = coalesce(threshold_col, lit(DEFAULT_THRESHOLD))
    return (
        join_lookup(
            scored_df.withColumn(key_col, col("lang")), lookup_df, [key_col], "left"
        )
        .withColumns({"threshold": threshold, "flagged": col("score") >= threshold})
        .drop(key_col, threshold_col)
    )

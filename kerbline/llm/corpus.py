"""Corpus table readers and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from kerbline.sources.tables import spread, table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
DOCUMENT_COLUMNS = [column.split()[0] for column in DOCUMENTS_SCHEMA.split(", ")]

NUM_FOLDS = 5


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return _read_texts(spark, table_path(tables, "documents"), DOCUMENTS_SCHEMA)


def read_pages(spark: SparkSession, tables: str) -> DataFrame:
    return _read_texts(spark, table_path(tables, "pages"), PAGES_SCHEMA)


def read_training_labels(spark: SparkSession, tables: str, label_col: str) -> DataFrame:
    """Read `doc_id` and a 0/1 `label` from `quality` or `toxic`, excluding holdout rows."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    return labels.where(~held_out()).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set; false if `doc_id` is null."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def _read_texts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spread(spark.read.schema(schema).parquet(path), path)

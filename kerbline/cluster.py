"""Helpers for inspecting the Spark session's parallelism."""

import re

from pyspark.sql import SparkSession


def is_local_mode(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

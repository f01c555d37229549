"""Joins between a large, possibly skewed DataFrame and a table with few rows per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from kerbline.cluster import get_shuffle_partitions

# A lookup table is broadcast if its rows take at most this many bytes when serialised as JSON.
BROADCAST_BYTES = 64 << 20


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join with a lookup table, using a broadcast join if it is small and sort-merge otherwise.

    The size is measured explicitly because Spark's estimate misses how much a table grows when it
    is expanded into an index.
    """
    (size_bytes,) = lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(key), how)
    return join_skewed(rows, lookup_df.hint("merge"), key, how)


def join_skewed(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join with a table aggregated by `key`, allowing Spark to split skewed partitions.

    The skew join optimisation only applies if the table has its own shuffle instead of reusing the
    aggregation's. The `coalesce` ensures this without moving any data itself.
    """
    return rows.join(
        table.coalesce(get_shuffle_partitions(rows.sparkSession)), list(key), how
    )

"""Test the generic operators against brute-force results on small random datasets."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pandas_udf, udtf

from kerbline.operators import batches
from kerbline.operators.ranking import exact_quantiles
from kerbline.operators.running import with_block, with_running_aggregate
from kerbline.operators.user_logic import (
    apply_window_batches,
    apply_windows,
    count_expanded,
    reduce_windows,
)
from kerbline.operators.windows import (
    HOURLY,
    WindowConfig,
    count_in_windows,
    explode_range,
)
from tests.support import timestamp_at, epoch_ms_at, collect_sorted_rows


@pytest.fixture
def tiny_batches(configure, monkeypatch):
    """Reduce batch sizes so that groups span multiple Arrow batches within a Python task."""
    monkeypatch.setattr(batches, "TABLE_ROWS", 7)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})


@pytest.fixture
def keyed_rows():
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", "cold", None]
    return [
        (rng.choice(keys), rng.randrange(150), 2**60 + rng.randrange(9))
        for _ in range(400)
    ]


def make_keyed_df(spark, rows):
    timestamped_rows = [
        (key, timestamp_at(minute), value) for key, minute, value in rows
    ]
    return spark.createDataFrame(
        timestamped_rows, "key string, event_time timestamp, value bigint"
    )


@pytest.mark.parametrize(("size", "slide"), [(15, 5), (10, 4), (60, 60)])
def test_pane_based_counts_match_per_window_counts(spark, keyed_rows, size, slide):
    window_config = WindowConfig(timedelta(minutes=size), timedelta(minutes=slide))
    expected = Counter(
        (key, epoch_ms_at(start + size))
        for key, minute, _ in keyed_rows
        for start in range(-size * slide, 200, slide)
        if start <= minute < start + size
    )
    counts_df = count_in_windows(
        make_keyed_df(spark, keyed_rows), ["key"], window_config
    )
    assert {(key, end): count for key, end, count in counts_df.collect()} == expected


def test_window_config_rejects_slide_larger_than_size():
    with pytest.raises(ValueError):
        WindowConfig(timedelta(minutes=5), timedelta(minutes=15))


def test_explode_range_has_no_gaps_or_duplicates_across_chunks(spark):
    ranges_df = spark.createDataFrame(
        [(-30, 30_000), (5, 2), (None, None)], "a bigint, b bigint"
    )
    exploded_df = explode_range(ranges_df, col("a"), col("b"), 3, "mark")
    assert collect_sorted_rows(exploded_df, "mark") == [
        (value,) for value in range(-30, 30_001, 3)
    ]


def test_blocks_are_ordered_and_balanced_with_skewed_leading_sort_key(spark):
    df = spark.range(40_000).select(greatest("id", lit(30_000)).alias("first"), "id")
    by_block = with_block(df, ["first", "id"], blocks=11).groupBy("block")
    block_stats = collect_sorted_rows(
        by_block.agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert [stats[0] for stats in block_stats] == list(range(11))
    assert all(prev[2] < curr[1] for prev, curr in itertools.pairwise(block_stats))
    assert max(stats[3] for stats in block_stats) < 2 * 40_000 / 11


@pytest.mark.parametrize(
    ("fold", "combine"), [(F.sum, int.__add__), (F.max, max), (F.min, min)]
)
def test_running_aggregate_accumulates_across_blocks(spark, fold, combine):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "a", "b", None]), n, rng.randrange(-99, 99))
        for n in range(500)
    ]
    acc, expected = {}, []
    for key, n, value in rows:
        acc[key] = combine(acc[key], value) if key in acc else value
        expected.append((n, acc[key]))
    blocks_df = with_block(
        spark.createDataFrame(rows, "key string, n int, value bigint"), ["n"]
    )
    result_df = with_running_aggregate(
        blocks_df, ["key"], ["n"], fold, "value", "running"
    )
    assert collect_sorted_rows(result_df, "n", "running") == expected


def test_exact_quantiles(spark):
    df = spark.createDataFrame(
        [("a", v) for v in (9, 1, 1, 5)] + [("b", 7)], "g string, v int"
    )
    quantiles = {"half": Fraction(1, 2), "most": Fraction(3, 4), "all": Fraction(1)}
    result_df = exact_quantiles(df, ["g"], "v", quantiles, count="n")
    assert collect_sorted_rows(result_df) == [("a", 4, 1, 5, 9), ("b", 1, 7, 7, 7)]


def test_apply_windows_passes_key_window_and_all_rows_in_order(
    spark, keyed_rows, tiny_batches
):
    def collect_event_times(key, window, chunks):
        times = [
            t for chunk in chunks for t in np.repeat(chunk["event_ms"], chunk["copies"])
        ]
        if key != ("cold",):
            yield str(key), window.start_ms, times

    expected = defaultdict(list)
    for key, minute, _ in sorted(keyed_rows, key=lambda row: row[1]):
        if key != "cold":
            hour_start = minute // 60 * 60
            expected[
                key, epoch_ms_at(hour_start + 60), str((key,)), epoch_ms_at(hour_start)
            ].append(epoch_ms_at(minute))
    schema = "seen string, start_ms bigint, times array<bigint>"
    events_df = make_keyed_df(spark, keyed_rows)
    result_df = apply_windows(
        events_df, ["key"], HOURLY, collect_event_times, schema, ["value"]
    )
    assert Counter((*row[:4], *row[4]) for row in result_df.collect()) == Counter(
        (*group, *times) for group, times in expected.items()
    )


def test_apply_windows_preserves_bigint_precision_with_nulls(spark):
    def collect_values(key, window, chunks):
        yield ([value for chunk in chunks for value in chunk["value"].to_pylist()],)

    ids = [None, 2**60 + 1, 2**60 + 2]
    events_df = make_keyed_df(spark, [("k", 0, value) for value in ids])
    result_df = apply_windows(
        events_df, ["key"], HOURLY, collect_values, "ids array<bigint>", ["value"]
    )
    assert result_df.first().ids == ids


def test_apply_window_batches_passes_only_complete_windows(
    spark, keyed_rows, tiny_batches
):
    def count_events(batch, start_offsets):
        return [np.add.reduceat(batch["copies"].to_numpy(), start_offsets)]

    events_df = make_keyed_df(spark, keyed_rows)
    result_rows = apply_window_batches(
        events_df, ["key"], HOURLY, count_events, "events bigint"
    ).collect()
    expected = Counter(
        (key, epoch_ms_at(minute // 60 * 60 + 60)) for key, minute, _ in keyed_rows
    )
    assert Counter(map(tuple, result_rows)) == Counter(
        (*group, n) for group, n in expected.items()
    )


def test_reduce_windows_processes_each_row_exactly_once(
    spark, keyed_rows, tiny_batches
):
    def count_and_max(left, right):
        max_values = left["value"].where(left["value"] > right["value"], right["value"])
        return pd.DataFrame({"rows": left["rows"] + right["rows"], "value": max_values})

    groups = defaultdict(list)
    for key, minute, value in keyed_rows:
        groups[key, epoch_ms_at(minute // 60 * 60 + 60)].append(value)
    events_df = make_keyed_df(spark, keyed_rows).withColumn("rows", lit(1))
    result_df = reduce_windows(
        events_df, ["key"], HOURLY, ["rows", "value"], count_and_max
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*group, len(values), max(values)) for group, values in groups.items()
    )


def test_count_expanded_supports_python_udfs_and_udtfs(spark):
    is_even = pandas_udf(lambda n: n % 2 == 0, "boolean")
    last_digit = pandas_udf(lambda n: n % 10, "bigint")

    @udtf(returnType="divisor int")
    class Divisors:
        def eval(self, n):
            yield from ((d,) for d in range(1, n + 1) if n % d == 0)

    result_df = count_expanded(
        spark.range(100),
        keep=is_even("id"),
        derive={"digit": last_digit("id")},
        expand=lambda df: df.lateralJoin(Divisors(col("digit").outer())),
        by=["divisor"],
        count="n",
    )
    assert collect_sorted_rows(result_df) == [
        (1, 40),
        (2, 40),
        (3, 10),
        (4, 20),
        (6, 10),
        (8, 10),
    ]

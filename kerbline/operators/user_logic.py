"""Operators that apply user-defined functions per row, per window, or as a pairwise window reduce.

Prefer built-in aggregates where possible. These operators cover the remaining cases and handle the
partitioning needed to run custom logic safely on skewed data. The window operators use an existing
`window_end_ms` column, and optionally `event_ms` and `copies`, without recomputing them, which is
how `streaming.closed_windows` runs them on a stream.
"""

import itertools
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.operators.batches import (
    coalesce_batches,
    find_run_starts,
    coalesce_batches_by_key,
)
from kerbline.operators.windows import WindowConfig, with_window_end

RESULT_BATCH_ROWS = 10_000


class WindowSpan(NamedTuple):
    """Window bounds in epoch milliseconds; the end is exclusive."""

    start_ms: int
    end_ms: int


WindowFunction = Callable[[tuple, WindowSpan, Iterator[pa.Table]], Iterable[tuple]]
BatchFunction = Callable[[pa.Table, np.ndarray], Sequence[np.ndarray | pa.Array]]
PairwiseReducer = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def count_expanded(
    df: DataFrame,
    keep: Column,
    derive: Mapping[str, Column],
    expand: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
    count: str,
) -> DataFrame:
    """Filter, project and flat-map rows, then count the results per group.

    `keep` and `derive` are column expressions, either built-ins or pandas UDFs. `expand` receives
    the derived columns and adds the `by` columns using `explode` or a lateral join to a table
    function, preserving the rest. Duplicate derived rows are expanded once and weighted by count.
    """
    derived_df = df.where(keep).select(
        *[column.alias(name) for name, column in derive.items()]
    )
    distinct_df = derived_df.groupBy(*derive).agg(F.count("*").alias(count))
    return expand(distinct_df).groupBy(*by).agg(F.sum(count).alias(count))


def apply_windows(
    events: DataFrame,
    keys: Sequence[str],
    windows: WindowConfig,
    func: WindowFunction,
    schema: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Call `func(key, span, chunks)` per key and window; it must yield tuples matching `schema`.

    Rows arrive in event-time order as Arrow tables, preserving types and nulls. They contain
    `event_ms`, the selected `columns`, and `copies`, the number of events sharing those values.
    Collapsing duplicates before the shuffle and reading in chunks prevent a large window from
    exhausting task memory. The result has the keys, `window_end_ms` and the `schema` columns.

    If most windows are small, per-call overhead dominates; use `apply_window_batches` instead.
    """
    group_cols = [*keys, "window_end_ms"]
    sorted_df, result_schema = _partition_and_sort_windows(
        events, group_cols, windows, columns, schema
    )
    arrow_schema = to_arrow_schema(result_schema)
    size_ms = windows.size_ms

    def iter_result_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for group_key, chunks in itertools.groupby(
            _split_batches_by_group(batches, group_cols), operator.itemgetter(0)
        ):
            span = WindowSpan(group_key[-1] - size_ms, group_key[-1])
            for values in func(group_key[:-1], span, (chunk for _, chunk in chunks)):
                yield (*group_key, *values)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        result_rows = iter_result_rows(batches)
        while batch_rows := list(itertools.islice(result_rows, RESULT_BATCH_ROWS)):
            yield pa.record_batch(
                list(zip(*batch_rows, strict=True)), schema=arrow_schema
            )

    return sorted_df.mapInArrow(process_partition, result_schema)


def apply_window_batches(
    events: DataFrame,
    keys: Sequence[str],
    windows: WindowConfig,
    func: BatchFunction,
    schema: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Call `func(rows, starts)` on batches of complete windows, as a vectorised `apply_windows`.

    `rows` also contains the keys and `window_end_ms`, and `starts` holds each window's row offset.
    `func` returns the `schema` columns, each with one value per window. A window's rows must fit
    in memory; without `columns` there is at most one row per millisecond.
    """
    group_cols = [*keys, "window_end_ms"]
    sorted_df, result_schema = _partition_and_sort_windows(
        events, group_cols, windows, columns, schema
    )
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches_by_key(batches, group_cols):
            starts = find_run_starts(table, group_cols)
            key_arrays = table.select(group_cols).take(starts).columns
            yield from pa.table(
                [*key_arrays, *func(table, starts)], schema=arrow_schema
            ).to_batches()

    return sorted_df.mapInArrow(process_partition, result_schema)


def _partition_and_sort_windows(
    events: DataFrame,
    group_cols: list[str],
    windows: WindowConfig,
    columns: Sequence[str],
    schema: str,
) -> tuple[DataFrame, StructType]:
    """Return deduplicated events, partitioned by group and time-sorted, and the result schema."""
    df = _ensure_window_end(events, windows)
    if "copies" not in df.columns:
        grouped = df.groupBy(
            *group_cols, unix_millis("event_time").alias("event_ms"), *columns
        )
        df = grouped.agg(F.count("*").alias("copies"))
    result_schema = StructType(
        [*df.select(*group_cols).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    return (
        df.repartition(*group_cols).sortWithinPartitions(
            *group_cols, "event_ms", *columns
        ),
        result_schema,
    )


def _ensure_window_end(events: DataFrame, windows: WindowConfig) -> DataFrame:
    return (
        events
        if "window_end_ms" in events.columns
        else with_window_end(events, windows)
    )


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch], group_cols: list[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """Split sorted batches at group boundaries, yielding (group key, chunk) pairs."""
    for table in coalesce_batches(batches):
        starts = find_run_starts(table, group_cols)
        group_keys = zip(
            *[table[name].take(starts).to_pylist() for name in group_cols], strict=True
        )
        values = table.drop_columns(group_cols)
        bounds = itertools.pairwise([*starts.tolist(), table.num_rows])
        for group_key, (start, end) in zip(group_keys, bounds, strict=True):
            yield group_key, values[start:end]


def reduce_windows(
    events: DataFrame,
    keys: Sequence[str],
    windows: WindowConfig,
    value_cols: Sequence[str],
    reducer: PairwiseReducer,
) -> DataFrame:
    """Reduce `value_cols` to one row per key and window using `reducer(left, right)`.

    The reducer takes two pandas DataFrames of equal length and combines them row by row into a
    third. It must be associative and commutative, because each task runs a map-side reduce first
    to limit the rows shuffled for hot keys. With no `keys`, all rows in a window are reduced
    together, for example to combine the per-key results of an earlier windowed aggregation.
    """
    group_cols, value_cols = [*keys, "window_end_ms"], list(value_cols)
    df = _ensure_window_end(events, windows).select(*group_cols, *value_cols)

    def reduce_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            yield from reduce_table(table, group_cols, value_cols, reducer).to_batches()

    def reduce_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover: list[pa.Table] = []
        for table in coalesce_batches(batches):
            reduced = _reduce_runs(
                pa.concat_tables([*carryover, table]), group_cols, value_cols, reducer
            )
            carryover = [reduced.slice(reduced.num_rows - 1)]
            yield from reduced.slice(0, reduced.num_rows - 1).to_batches()
        for table in carryover:
            yield from table.to_batches()

    return (
        df.mapInArrow(reduce_map_side, df.schema)
        .repartition(*group_cols)
        .sortWithinPartitions(*group_cols)
        .mapInArrow(reduce_sorted, df.schema)
    )


def reduce_table(
    table: pa.Table,
    group_cols: list[str],
    value_cols: list[str],
    reducer: PairwiseReducer,
) -> pa.Table:
    """Reduce a non-empty table to one row per group, sorted by `group_cols`."""
    sorted_table = table.select([*group_cols, *value_cols]).sort_by(
        [(name, "ascending") for name in group_cols]
    )
    return _reduce_runs(sorted_table, group_cols, value_cols, reducer)


def _reduce_runs(
    table: pa.Table,
    group_cols: list[str],
    value_cols: list[str],
    reducer: PairwiseReducer,
) -> pa.Table:
    """Tree-reduce each run of equal keys to one row; every `reducer` call halves all runs."""
    starts = find_run_starts(table, group_cols)
    run_lengths = np.diff(starts, append=table.num_rows)
    rows = table.select(value_cols)
    while rows.num_rows > len(run_lengths):
        indices = np.arange(rows.num_rows)
        is_right = (
            indices - np.repeat(np.cumsum(run_lengths) - run_lengths, run_lengths)
        ) % 2 == 1
        right_indices = indices[is_right]
        operands = (
            rows.take(idx).to_pandas(types_mapper=pd.ArrowDtype)
            for idx in (right_indices - 1, right_indices)
        )
        merged = pa.Table.from_pandas(
            reducer(*operands), rows.schema, preserve_index=False
        )
        if merged.num_rows != len(right_indices):
            raise ValueError("a pairwise rule must return one row for each pair")
        indices[right_indices - 1] = rows.num_rows + np.arange(len(right_indices))
        rows = pa.concat_tables([rows, merged]).take(indices[~is_right])
        run_lengths = (run_lengths + 1) // 2
    columns = [*table.select(group_cols).take(starts).columns, *rows.columns]
    return pa.Table.from_arrays(columns, schema=table.schema)

"""Helpers for work on Arrow batches inside a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# How many rows a task holds at a time.
TABLE_ROWS = 250_000


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join small batches into non-empty tables of bounded size, keeping the order of rows."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= TABLE_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def coalesce_batches_by_key(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.Table]:
    """Like `gathered`, but a run of rows that are equal in `columns` is never cut in two."""
    unfinished: list[pa.Table] = []
    for more in coalesce_batches(batches):
        table = pa.concat_tables([*unfinished, more])
        last = find_run_starts(table, columns)[-1]
        unfinished = [table[last:]]
        if last:
            yield table[:last]
    yield from unfinished


def find_run_starts(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """The positions of the rows that differ from the row before in `columns`; nulls are equal."""
    begins = np.zeros(table.num_rows, dtype=bool)
    begins[0] = True
    for name in columns:
        encoded = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        codes = encoded.indices.to_numpy()
        begins[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(begins)

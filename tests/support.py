"""Helpers for building small test inputs and comparing results."""

import functools
import gzip
import math
import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from kerbline.city import NEW_YORK
from kerbline.definitions import load_sql_definition
from kerbline.sources.tables import SCHEMAS

T0 = datetime(2024, 1, 1, tzinfo=UTC)
MIDTOWN = 48795
TERMINAL_CELLS = {int(name[-1]): cell for name, cell in NEW_YORK.terminals.items()}
OUT_OF_TOWN = (-75.0, 40.0)
# Event counts per airport terminal for one evening, keyed by hour label (20 to 0).
EVENING_COUNTS = {
    20: {3: 26, 4: 30, 6: 1},
    21: {3: 39, 4: 7},
    22: {3: 16, 4: 6},
    23: {3: 3, 6: 1},
    0: {3: 10, 4: 14},
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def timestamp_at(minutes=0.0, seconds=0.0):
    return T0 + timedelta(minutes=minutes, seconds=seconds)


def epoch_ms_at(minutes=0.0, seconds=0.0):
    return round(timestamp_at(minutes, seconds).timestamp() * 1000)


def centre(cell):
    return -74.05 + (cell % 250 + 0.5) * 0.0014, 41 - (cell // 250 + 0.5) * 0.00125


def make_event(
    event_time,
    place=MIDTOWN,
    other=MIDTOWN,
    is_start=True,
    ride_id=1,
    arrival=None,
    taxi_id=1,
):
    """Build a ride event at `place` with opposite endpoint `other`, each a cell id or (lon, lat)."""
    event_point, other_point = (
        centre(p) if isinstance(p, int) else p for p in (place, other)
    )
    start, end = (
        (other_point, event_point) if is_start is False else (event_point, other_point)
    )
    return {
        "ride_id": ride_id,
        "is_start": is_start,
        "event_time": event_time,
        "start_lon": start[0],
        "start_lat": start[1],
        "end_lon": end[0],
        "end_lat": end[1],
        "taxi_id": taxi_id,
        "passenger_count": 1,
        "arrival_time": arrival or event_time,
    }


def make_ride_events(ride_id, start, end, start_time, duration_s):
    """Build the start and end events of a ride between two cells or points."""
    return [
        make_event(start_time, start, end, True, ride_id),
        make_event(
            start_time + timedelta(seconds=duration_s), end, start, False, ride_id
        ),
    ]


def make_evening_events():
    return [
        make_event(
            timestamp_at(60 * hour + minute),
            TERMINAL_CELLS[terminal],
            OUT_OF_TOWN,
            is_start=minute % 2 == 0,
        )
        for hour, counts in enumerate(EVENING_COUNTS.values())
        for terminal, count in counts.items()
        for minute in range(count)
    ]


def ride_line(row):
    """Serialise an event as a CSV line of a ride file."""
    coords = [row[name] for name in ("start_lon", "start_lat", "end_lon", "end_lat")]
    fields = [
        "" if coord is None or not math.isfinite(coord) else f"{coord:.6f}"
        for coord in coords
    ]
    event_time = row["event_time"].isoformat(timespec="seconds")
    return ",".join([str(row["ride_id"]), str(row["is_start"]), event_time, *fields])


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts, using the schema of the input table `table_name`."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_df(spark, rows, table_name="ride_events"):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_lines(path: Path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def add_file(folder: Path, rows, table_name="ride_events"):
    """Atomically add a Parquet file to a stream's source folder, with an increasing mtime."""
    folder.mkdir(exist_ok=True)
    file_index = len(list(folder.iterdir()))
    pq.write_table(make_arrow_table(table_name, rows), folder / "_arriving")
    os.utime(folder / "_arriving", (T0.timestamp() + file_index,) * 2)
    (folder / "_arriving").rename(folder / f"{file_index}.parquet")


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


@functools.cache
def _connection(tables):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'")
    return connection


def sql(tables, query):
    return _connection(tables).sql(query)


def query_definition(tables, name, columns="*", condition="true"):
    """Query a SQL definition in DuckDB and return a pandas DataFrame."""
    return sql(
        tables, f"SELECT {columns} FROM ({load_sql_definition(name)}) WHERE {condition}"
    ).df()


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert equal columns, types and rows, ignoring row order; floats match to 9 significant digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = _row_counts(actual)
    expected_rows = _row_counts(expected)
    assert (
        actual_rows == expected_rows
    ), f"extra {list(actual_rows - expected_rows)[:5]}, missing {list(expected_rows - actual_rows)[:5]}"


def _row_counts(table):
    columns = [
        [
            f"{value:.9g}" if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return Counter(zip(*columns, strict=True))

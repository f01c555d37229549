"""Small tables of edge-case rows. All data, including the malformed lines, is synthetic.

Times, delays and locations are sampled from short lists of boundary values, so that ties and exact
boundaries are common. The tables are skewed towards one cell, one ride id, one taxi and one word.
"""

import random
from datetime import UTC, datetime, timedelta, timezone

import pyarrow.parquet as pq

from kerbline.sources.tables import SCHEMAS
from tests.support import (
    MIDTOWN,
    TERMINAL_CELLS,
    make_arrow_table,
    centre,
    make_event,
    ride_line,
)

NAN, INF = float("nan"), float("inf")
# Busy periods on a Thursday, around the end of daylight saving time, and across a local midnight.
PERIOD_STARTS = [
    datetime(2024, 10, 31, 13, tzinfo=UTC),
    datetime(2024, 11, 3, 4, tzinfo=UTC),
    datetime(2024, 11, 3, 5, tzinfo=UTC),
    datetime(2024, 11, 3, 6, tzinfo=UTC),
    datetime(2024, 11, 4, 23, 30, tzinfo=UTC),
    datetime(2024, 11, 5, 4, 30, tzinfo=UTC),
]
CELLS = [
    *[MIDTOWN] * 12,
    *[MIDTOWN + step for step in (1, 1, 1, 251, 251, 251, 2, 3, 4, 750, 1000)],
    *TERMINAL_CELLS.values(),
    *[TERMINAL_CELLS[4]] * 3,
    *(0, 249, 250, 99_750, 99_999),
]
BAD_POINTS = [
    (0.0, 0.0),
    (None, 40.7),
    (-73.9, None),
    (NAN, 40.7),
    (-73.9, NAN),
    (INF, -INF),
    (40.7, -73.9),
    (-73.7, 40.7),
    (-74.05, 40.7),
    (-73.9, 40.5),
    (-73.9, 41.0),
    (-74.2, 40.45),
]
OFFSETS_S = [0, 0, 0, 0, 0.000001, 0.0005, 0.001, -0.001, 17, 59.999]
DURATIONS_S = [
    300,
    300,
    600,
    600,
    660,
    900,
    0,
    0.5,
    1,
    -60,
    7199.999,
    7200,
    7200.001,
    7201,
    90_000,
]
DELAYS_S = [
    *[0, 1, 30] * 6,
    *(59.999, 60, 60.001, 360, 960, 3599.999, 3600, 7259.999, 7260, 90_000, -400),
]
BAD_LINES = [
    "",
    " \t\r",
    "ride_id,is_start,event_time,start_lon,start_lat,end_lon,end_lat",
    "1,true,2024-11-03T01:00:00Z",
    "1;true;2024-11-03T01:00:00Z;-73.9;40.7;-73.9;40.7",
    "1,true,2024-11-03T01:00:00Z,-73.9,40.7,-73.9,40.7,",
    "1,true,2024-11-03T01:00:00Z,-73.9,40.7,-73.9,40.7\r2,true,2024-11-03T01:00:00Z,,,,",
    "1234567890123456789,true,2024-11-03T01:00:00Z,,,,",
    "-1,true,2024-11-03T01:00:00Z,,,,",
    "١,true,2024-11-03T01:00:00Z,,,,",
    '"1",true,2024-11-03T01:00:00Z,,,,',
    "1,t,2024-11-03T01:00:00Z,,,,",
    "1,true ,2024-11-03T01:00:00Z,,,,",
    "1,true,2024-11-31T01:00:00Z,,,,",
    "1,true,2023-02-29T01:00:00Z,x,,,",
    "1,true,2024-11-03T24:00:00Z,,,,",
    "1,true,2024-11-03T01:00:60Z,,,,",
    "1,true,2024-11-03T01:00:00,,,,",
    "1,true,2024-11-03T01:00:00.5Z,,,,",
    "1,true,2024-11-03T01:00:00+25:00,,,,",
    "1,true,2024-11-03T01:00:00Z,-73.,40.7,,",
    "1,true,2024-11-03T01:00:00Z,1e3,40.7,,",
    "1,true,2024-11-03T01:00:00Z,NaN,40.7,,",
    "1,true,2024-11-03T01:00:00Z,+73.9,40.7,,",
    "1,true,2024-11-03T01:00:00Z,,,," + " " * 20_000 + "x",
]
UNUSUAL_LINES = [
    " 007 ,\tTRUE, 2024-02-29T23:59:59+05:30 , -73.9 ,40.7,\x0b-73.9\x0c,40.7\r",
    "999999999999999999,fAlSe,1969-12-31T23:59:59-00:00,,, ,",
    "5,true,2024-11-03T01:00:00Z,-73.7,40.5,-74.05,41",
    "6,true,2024-11-03T01:00:00Z,-73.900001525878906250000001,40.7,-0.0,00040.70",
]
WORDS = [
    *["the"] * 9,
    *[
        "The",
        "THE",
        "to",
        "be",
        "a_b",
        "3.14",
        "don't",
        "Zilé-Ko",
        "İx",
        "Kelvin",
        "ΣΑΣ",
    ],
    *["éa", "x y", "١٢", "🚕", "--", "tab\tbed", "cr\rlf\nnext", "IRIS é"],
]


def make_tables(seed=7):
    rng = random.Random(seed)
    events = _make_events(rng)
    return {
        "ride_events": events,
        "ride_lines": _make_ride_lines(rng, events),
        "text_lines": _make_text_lines(rng),
        "documents": [
            {
                "doc_id": n,
                "text": _random_text(rng),
                "source": rng.choice(["a", "a", "A", "a ", "", None]),
            }
            for n in range(120)
        ],
        "place_cells": _make_places(rng),
        "service_areas": _make_areas(),
    }


def write_tables(folder, tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _random_timestamp(rng):
    return rng.choice(PERIOD_STARTS) + timedelta(
        minutes=rng.randrange(45), seconds=rng.choice(OFFSETS_S)
    )


def _random_point(rng):
    if rng.random() < 0.06:
        return rng.choice(BAD_POINTS)
    lon, lat = centre(rng.choice(CELLS))
    return lon + rng.choice([0, 0, 0.0006, -0.0003]), lat + rng.choice(
        [0, 0, 0.0005, -0.0002]
    )


def _make_events(rng):
    rows = []
    for ride_index in range(2600):
        ride_id = 0 if rng.random() < 0.1 else ride_index * 10**14
        taxi_id = rng.choice([1, 1, 1, None, *range(2, 9), rng.randrange(1000)])
        start = _random_point(rng)
        end = _random_point(rng)
        start_time = _random_timestamp(rng)
        end_time = start_time + timedelta(seconds=rng.choice(DURATIONS_S))
        for row in (
            make_event(start_time, start, end, True),
            make_event(end_time, end, start, False),
        ):
            passengers = rng.choice([None, 0, 2, 255])
            row.update(ride_id=ride_id, taxi_id=taxi_id, passenger_count=passengers)
            for _ in range(rng.choice([0, *[1] * 10, 2, 3])):
                arrival_time = row["event_time"] + timedelta(
                    seconds=rng.choice(DELAYS_S)
                )
                delivered_row = row | {"arrival_time": arrival_time}
                rows.append(delivered_row)
                if rng.random() < 0.08:
                    rows.append(delivered_row | _make_correction(rng, delivered_row))
    rows += [rows[0]] * 300
    rng.shuffle(rows)
    return rows


def _make_correction(rng, row):
    lon, lat = _random_point(rng)
    return rng.choice(
        [
            {"start_lon": lon, "start_lat": lat},
            {"end_lon": lon, "end_lat": lat},
            {"start_lon": rng.choice([None, NAN])},
            {"event_time": row["event_time"] - timedelta(seconds=30)},
            {"event_time": None},
            {"is_start": None},
        ]
    )


def _make_ride_lines(rng, events):
    time_zones = [
        UTC,
        timezone(timedelta(hours=-4)),
        timezone(timedelta(hours=5, minutes=45)),
    ]
    lines = [
        ride_line(
            row | {"event_time": row["event_time"].astimezone(rng.choice(time_zones))}
        )
        for row in events[:3500]
        if row["event_time"]
    ]
    lines += (BAD_LINES + UNUSUAL_LINES) * 2
    rng.shuffle(lines)
    file_names = [
        "a.csv.gz",
        "a.csv.gz",
        "A.csv.gz",
        "007",
        "dépôt 1+2%3=4/*.gz",
        "_hidden",
        "",
    ]
    return [
        {"line_id": 3 * n, "file_name": rng.choice(file_names), "value": line}
        for n, line in enumerate(lines)
    ]


def _random_text(rng):
    if rng.random() < 0.1:
        return rng.choice([None, "", " ?! ", "w" * 5000, "many " * 300])
    words = [*rng.choices(WORDS, k=rng.randrange(12)), f"rare{rng.randrange(400)}"]
    return " ".join(words)


def _make_text_lines(rng):
    rows = [
        {
            "channel": rng.choice(["one", "one", "One", "", None]),
            "arrival_time": (
                PERIOD_STARTS[2] if rng.random() < 0.3 else _random_timestamp(rng)
            ),
            "value": _random_text(rng),
        }
        for _ in range(900)
    ]
    rows.append({"arrival_time": PERIOD_STARTS[-1] + timedelta(minutes=50)})
    ids = rng.sample(range(-5000, 5000), len(rows))
    return [row | {"line_id": line_id} for row, line_id in zip(rows, ids, strict=True)]


def _make_places(rng):
    cells = [
        *rng.choices(CELLS, k=25),
        MIDTOWN - 1,
        MIDTOWN + 5,
        498,
        None,
        -1,
        100_000,
        100_249,
    ]
    ids = rng.sample(range(100), len(cells))
    return [
        {
            "entry_id": entry_id,
            "site": rng.choice(["Hall", "hall", "Hall "]),
            "place": rng.choice(["Gate 1", "gate 1", "Gate 10", "Ａ", "🚪", ""]),
            "grid_cell": cell,
        }
        for entry_id, cell in zip(ids, cells, strict=True)
    ]


def _make_areas():
    bounds = [
        (-74.3, -73.4, 40.4, 41.2),
        (-INF, INF, -INF, INF),
        (-73.99, -73.985, 40.75, 40.76),
        (-73.99, -73.985, 40.75, 40.76),
        (-73.8, -73.78, 40.64, 40.65),
        (0.0, 0.0, 0.0, 0.0),
        (-74.0, -73.8, 40.5, 40.5),
        (-73.7, -74.0, 40.5, 41.0),
        (-74.0, NAN, 40.5, 41.0),
        (-74.0, -73.7, None, 41.0),
        (10.0, 11.0, 10.0, 11.0),
    ]
    return [
        {"area_id": n, "area_name": ["Zone", None][n % 2]}
        | dict(zip(("west", "east", "south", "north"), area, strict=True))
        for n, area in enumerate(bounds)
    ]

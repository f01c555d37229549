"""Tests for grid geometry, time zone conversion and word tokenization."""

import dataclasses
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from kerbline.city import NEW_YORK
from kerbline.functions import clock
from kerbline.functions.grid import Grid
from kerbline.functions.words import tokenize_words

GRID = NEW_YORK.grid


def test_every_cell_centre_lies_in_its_own_cell(spark):
    cells_df = spark.range(GRID.size).select(col("id").cast("int").alias("cell"))
    round_trip_cell = GRID.cell(
        GRID.centre_lon("cell").cast("float"), GRID.centre_lat("cell").cast("float")
    )
    assert (GRID.columns, GRID.rows) == (250, 400)
    assert cells_df.where(round_trip_cell == col("cell")).count() == 100_000


def test_cell_lookup_for_boundary_and_out_of_bounds_points(spark):
    expected = [
        (-73.9, 41.0, 107),
        (-73.9, 40.5, 399 * 250 + 107),
        # Widened from float to double, these two longitudes fall just outside the bounding box.
        (-73.7, 40.7, None),
        (-74.05, 40.7, None),
        (0.0, 0.0, None),
        (None, 40.7, None),
        (float("nan"), 40.7, None),
        (-73.9, float("inf"), None),
    ]
    points_df = spark.createDataFrame(expected, "lon float, lat float, cell int")
    cells = [cell for (cell,) in points_df.select(GRID.cell("lon", "lat")).collect()]
    assert cells == [cell for _, _, cell in expected]


def test_shifting_does_not_wrap_around(spark):
    shifts = [GRID.shifted(lit(249), 1, 0), GRID.shifted(lit(250), -1, 0)]
    assert tuple(
        spark.range(1).select(*shifts, GRID.shifted(lit(0), 1, 1)).first()
    ) == (
        None,
        None,
        251,
    )


@pytest.mark.parametrize(
    "bounds", [(1, 0, 0, 1, 1, 1), (0, 1, 0, 1, 0, 1), (0, 1, 0, 1, 1e-6, 1e-6)]
)
def test_rejects_invalid_grids(bounds):
    with pytest.raises(ValueError):
        Grid(*bounds)


def test_shared_cell_maps_to_first_listed_terminal(spark):
    city = dataclasses.replace(NEW_YORK, terminals={"B": 5, "A": 5, "C": 6})
    cells_df = spark.createDataFrame([(5,), (6,), (7,), (None,)], "cell int")
    names = [name for (name,) in cells_df.select(city.terminal("cell")).collect()]
    assert names == ["B", "C", "NOT_A_TERMINAL", "NOT_A_TERMINAL"]


def test_local_time_across_dst_transitions_and_before_epoch(spark):
    expected = {
        (2024, 1, 1, 1): (date(2023, 12, 31), 20),
        (2024, 1, 1, 5): (date(2024, 1, 1), 0),
        (2024, 3, 10, 6): (date(2024, 3, 10), 1),
        (2024, 3, 10, 7): (date(2024, 3, 10), 3),
        (2024, 11, 3, 5): (date(2024, 11, 3), 1),
        (2024, 11, 3, 6): (date(2024, 11, 3), 1),
        (1969, 12, 31, 2): (date(1969, 12, 30), 21),
    }
    utc_df = spark.createDataFrame(
        [(datetime(*t, tzinfo=UTC),) for t in expected], "t timestamp"
    )
    time_zone = NEW_YORK.time_zone
    local_df = utc_df.select(
        clock.local_date("t", time_zone), clock.local_hour("t", time_zone)
    )
    assert [tuple(row) for row in local_df.collect()] == list(expected.values())


def test_tokenize_words(spark):
    expected = {
        "--x--": ["x"],
        "don't a_b 3.14": ["don", "t", "a_b", "3", "14"],
        "Café niño": ["caf", "ni", "o"],
        "İx Km ١٢": ["i", "x", "km"],
        "": [],
        None: None,
    }
    texts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert [
        tokens for (tokens,) in texts_df.select(tokenize_words("text")).collect()
    ] == list(expected.values())


def test_tokenize_words_is_locale_independent(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    original_locale = locale.getDefault()
    tokens_df = spark.createDataFrame([("IRIS é",)], "text string").select(
        tokenize_words("text")
    )
    tokens_df.first()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert tokens_df.first()[0] == ["iris"]
    finally:
        locale.setDefault(original_locale)

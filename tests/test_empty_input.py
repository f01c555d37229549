"""Check that every report handles empty input tables."""

import pytest

from kerbline.catalog import REPORTS

# These reports emit a row per parameter value, terminal or cell, regardless of the input.
FIXED_ROW_COUNTS = {
    "popularity_threshold_sweep": 40,
    "event_disorder_profile": 8,
    "terminal_reach_times": 6,
    "flow_districts": 100_000,
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_empty_tables(spark, empty_tables, name):
    assert len(REPORTS[name](spark, empty_tables).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )

"""Check that every report with a SQL definition returns the same result as that definition."""

import pytest

from kerbline.catalog import REPORTS
from kerbline.definitions import load_sql_definition, has_sql_definition
from kerbline.streaming import replay
from tests.support import assert_same_table, sql

REPORTS_WITH_DEFINITIONS = [name for name in REPORTS if has_sql_definition(name)]


def assert_equals_definition(spark, tables, report_name):
    expected = sql(tables, load_sql_definition(report_name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(REPORTS[report_name](spark, tables).toArrow(), expected)


@pytest.mark.parametrize("name", REPORTS_WITH_DEFINITIONS)
def test_report_matches_sql_on_sample_data(spark, sample_tables, name):
    assert_equals_definition(spark, sample_tables, name)


@pytest.mark.parametrize("name", REPORTS_WITH_DEFINITIONS)
def test_report_matches_sql_on_edge_cases_with_extra_restarts(
    spark, odd_tables, name, monkeypatch
):
    monkeypatch.setattr(replay, "MIN_BATCHES", 5)
    assert_equals_definition(spark, odd_tables, name)

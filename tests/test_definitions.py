"""Test that every query with a SQL definition returns the same rows as that SQL."""

import re
from pathlib import Path

import pytest

from tests.support import NO_BROADCAST_CONF, assert_same_rows, run_sql
from triplake.catalog import QUERIES
from triplake.definitions import load_definition, has_definition

QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]

LOOKUP_JOINS = [
    "zone_flow_matrix",
    "zone_outline_pickups",
    "nearest_stand_pickups",
    "event_window_trips",
    "route_fare_outliers",
    "lake_upsert",
    "stream_filter_fanout",
    "stream_zone_hourly",
]

# Expected row counts for queries that return rows even on empty input.
FIXED_ROW_COUNTS = {
    "calendar_rollup": 1,
    "approx_distinct_trips": 1,
    "fare_model_selection": 4,
    "trip_column_profile": 8,
    "local_hour_of_week_profile": 168,
    "daily_trend": 731,
}


def assert_matches_sql(spark, name, data_dir):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, load_definition(name))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, small_data, awkward_data, name):
    assert_matches_sql(spark, name, awkward_data)
    assert_matches_sql(spark, name, small_data)


@pytest.mark.parametrize("name", LOOKUP_JOINS)
def test_lookup_join_matches_sql_without_broadcast(
    spark, configure, awkward_data, name
):
    configure(NO_BROADCAST_CONF)
    assert_matches_sql(spark, name, awkward_data)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(QUERIES)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, no_data, name):
    assert len(QUERIES[name](spark, no_data).collect()) == FIXED_ROW_COUNTS.get(name, 0)

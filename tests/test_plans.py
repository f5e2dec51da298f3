"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from tests.support import NO_BROADCAST_CONF
from triplake.catalog import QUERIES
from triplake.operators.components import with_component
from triplake.operators.lookups import BROADCAST_LIMIT_SETTING, join_lookup
from triplake.operators.trips import head
from triplake.workspace import materialize

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def plan_of(spark, small_data, capsys):
    """Return a function that captures the explain output of a DataFrame or named query."""

    def explain(query, mode="formatted"):
        df = QUERIES[query](spark, small_data) if isinstance(query, str) else query
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_plan_nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_daily_summary_uses_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of("daily_passenger_stats")
    assert (
        "ReadSchema: struct<passenger_count:bigint,pickup_datetime:timestamp_ntz>"
        in plan
    )
    assert "partial_avg" in plan
    assert get_plan_nodes(plan).count("Exchange") == 1


def test_range_scan_uses_predicate_pushdown(plan_of):
    plan = plan_of("lake_range_scan")
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    for column in ("pickup_datetime", "pickup_longitude", "pickup_latitude"):
        assert f"GreaterThanOrEqual({column}" in pushed_filters
    assert "Exchange" not in get_plan_nodes(plan)


def test_payload_is_not_reparsed_per_predicate(plan_of):
    plan = plan_of("topic_lake_reconcile")
    # The second parse handles messages with a field that does not match the schema.
    assert plan.count("from_json(") == 2
    assert plan.count("regexp_extract_all(") == 1
    assert plan_of("csv_delivery_report").count("from_csv(") == 1


@pytest.mark.parametrize(
    "name", ["json_decode", "topic_lake_reconcile", "csv_delivery_report"]
)
def test_generated_parsing_code_stays_under_jit_limit(plan_of, configure, name):
    configure({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "name",
    [
        "zone_flow_matrix",
        "zone_outline_pickups",
        "nearest_stand_pickups",
        "event_window_trips",
        "tariff_fare_check",
        "trip_recent_demand",
    ],
)
def test_spatial_and_temporal_joins_are_equi_joins_without_python_udfs(plan_of, name):
    assert not re.search(
        "NestedLoop|Cartesian|Python|Pandas|Arrow",
        " ".join(get_plan_nodes(plan_of(name))),
    )


def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(
    spark, plan_of, configure
):
    configure({BROADCAST_LIMIT_SETTING: "100000"})

    def get_join_plan_nodes(width):
        lookup_df = spark.range(100).selectExpr(
            "id", f"array(repeat('x', {width})) AS notes"
        )
        return get_plan_nodes(
            plan_of(join_lookup(spark.range(1_000), lookup_df, ["id"]))
        )

    assert "BroadcastHashJoin" in get_join_plan_nodes(width=10)
    assert "SortMergeJoin" in get_join_plan_nodes(width=10_000)


def test_head_returns_first_rows_without_reducing_scan_parallelism(spark, plan_of):
    assert "Coalesce" not in get_plan_nodes(plan_of("head_sample"))
    unsorted_df = spark.range(0, 10_007, 1, 40).selectExpr(
        "id * 7919 % 10007 AS number"
    )
    assert [row.number for row in head(unsorted_df, 200, ["number"]).collect()] == list(
        range(200)
    )


def test_aqe_splits_skewed_partition_in_large_join(spark, plan_of, configure):
    configure(NO_BROADCAST_CONF)
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        configure({f"spark.sql.adaptive.{setting}": "1k"})
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 10 = 0, id, 0) AS node", "id"
    )
    lookup_df = materialize(
        spark.range(0, 30_000, 10).selectExpr("id AS node", "-id AS component")
    )
    for joined_df in (
        join_lookup(skewed_df, lookup_df, ["node"]),
        with_component(skewed_df, "node", lookup_df),
    ):
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in plan_of(joined_df, "simple")

"""Tests that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest

from tests.support import read_lake_as_pandas
from triplake.analytics import sketches
from triplake.functions.geo import PICKUP
from triplake.operators.key_filter import probe_key_filter, write_key_filter


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_trips(spark, data_dir):
    lake_pdf = read_lake_as_pandas(data_dir).dropna(subset=["key", "pickup_datetime"])
    lake_pdf = lake_pdf[~lake_pdf.key.isin(["", "0"])]
    exact_counts = {
        period: (len(keys), keys.nunique())
        for pattern in ("%Y-%m", "%Y", "all")
        for period, keys in lake_pdf.key.groupby(
            lake_pdf.pickup_datetime.dt.strftime(pattern)
        )
    }
    rows = sketches.approx_distinct_trips(spark, data_dir).collect()
    assert sorted(row.period for row in rows) == sorted(exact_counts)
    for period, row_count, estimate in rows:
        assert row_count == exact_counts[period][0]
        assert estimate == pytest.approx(exact_counts[period][1], rel=0.05, abs=2)


def test_fare_quantiles(spark, data_dir):
    lake_pdf = read_lake_as_pandas(data_dir).query(
        "starts_in_city and 0 < fare_amount < inf"
    )
    fares_by_cell = dict(
        [
            *lake_pdf.fare_amount.groupby(
                [np.floor(100 * lake_pdf[name]) for name in PICKUP]
            )
        ]
    )
    rows = sketches.approx_fare_quantiles(spark, data_dir).collect()
    assert len(rows) == len(fares_by_cell)
    for row in rows:
        fares = fares_by_cell[row[:2]]
        assert row.trips == len(fares)
        for name, quantile in sketches.FARE_QUANTILES.items():
            ranks = np.flatnonzero(np.sort(fares) == row[name]) + 1
            assert np.abs(ranks - quantile * len(fares)).min() <= 0.01 * len(fares) + 1


def test_frequent_points(spark, data_dir):
    points = read_lake_as_pandas(data_dir)[[*PICKUP]] + 0.0
    freqs = points[np.isfinite(points).all(axis=1)].value_counts(normalize=True)
    trip_count = np.isfinite(points).all(axis=1).sum()
    rows = sketches.approx_frequent_pickup_points(spark, data_dir).collect()
    estimates = {row[:2]: row.approx_trips / trip_count for row in rows}
    assert (
        set(freqs[freqs >= 0.002].index)
        <= set(estimates)
        <= set(freqs[freqs >= 0.001].index)
    )
    assert estimates == pytest.approx(
        {point: freqs[point] for point in estimates}, abs=0.001
    )


def test_frequent_points_when_cardinality_exceeds_sketch_capacity(spark):
    latitude_expr = (
        "CASE WHEN id % 500 = 0 THEN 1 WHEN id % 1500 = 1 THEN 2 ELSE id + 10 END"
    )
    trips_df = (
        spark.range(0, 600_000, 1, 5)
        .selectExpr("0D", f"double({latitude_expr})")
        .toDF(*PICKUP)
    )
    (point,) = sketches.find_frequent_points(trips_df).collect()
    assert point == (0.0, 1.0, pytest.approx(1_200, abs=600))


def test_seen_keys(spark, data_dir):
    stored_keys = set(read_lake_as_pandas(data_dir).key)
    results = {row[1:] for row in sketches.approx_seen_keys(spark, data_dir).collect()}
    new_key_flags = [
        maybe_seen for key, maybe_seen in results if key not in stored_keys
    ]
    assert len(results) == len(dict(results))
    assert {maybe_seen for key, maybe_seen in results if key in stored_keys} == {True}
    assert sum(new_key_flags) <= 0.01 * len(new_key_flags) + 5


def test_key_filter_uses_under_three_bytes_per_key(spark, tmp_path):
    keys_df = spark.range(200_000).selectExpr(
        "id", "concat('2014-03-08 19:04:27.', id) AS key"
    )
    path = tmp_path / "filter"
    write_key_filter(keys_df.where("id % 2 = 0"), "key", str(path))
    assert 0 < sum(file.stat().st_size for file in path.glob("*.parquet")) < 3 * 100_000

    positives_df = probe_key_filter(keys_df, "key", str(path), "maybe").where("maybe")
    assert positives_df.where("id % 2 = 0").count() == 100_000
    assert positives_df.where("id % 2 = 1").count() < 300

"""Tests for the models, evaluated on held-out days against simple baselines."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, dayofmonth, when

from tests.support import read_lake_as_pandas, run_sql, make_stored_trip, table, values
from triplake.definitions import expand_definitions
from triplake.functions.geo import DROPOFF, PICKUP
from triplake.models.anomalies import rank_anomalies, trip_anomaly_scores
from triplake.models.clusters import KM_PER_DEGREE, cluster_pickups, pickup_clusters
from triplake.models.dropoffs import dropoff_prediction
from triplake.models.fare_curves import cross_validate_curves, fare_model_selection
from triplake.models.fare_model import (
    FareModel,
    fare_prediction,
    predict_fares,
    train_and_test,
    train_fare_model,
)
from triplake.models.forecast import demand_forecast, forecast_demand
from triplake.models.holdout import HELD_OUT_DAYS
from triplake.schema import STORED_COLUMNS
from triplake.sources.tables import read_table
from triplake.streaming.scoring import stream_fare_scoring


def read_timestamped_trips(data_dir, condition):
    return (
        read_lake_as_pandas(data_dir).query(condition).dropna(subset="pickup_datetime")
    )


def split(trips):
    is_held_out = trips.pickup_datetime.dt.day.isin(HELD_OUT_DAYS)
    return trips[~is_held_out], trips[is_held_out]


def compute_polyfit_residuals(train_pdf, test_pdf, degree=1):
    coefficients = np.polyfit(train_pdf.km, train_pdf.fare_amount, degree)
    return test_pdf.fare_amount - np.polyval(coefficients, test_pdf.km)


def get_grid_cells(trips, coord_cols):
    return [
        tuple(cell) for cell in np.floor(10 * trips[[*coord_cols]]).astype(int).values
    ]


def test_fare_model_outperforms_linear_baseline(spark, medium_data, tmp_path):
    train_pdf, test_pdf = split(read_timestamped_trips(medium_data, "priced"))
    result = train_and_test(
        read_table(spark, medium_data, "lake_trips"), str(tmp_path / "model")
    )
    predictions = result.predictions.toPandas()
    mae = (
        (predictions.fare_amount - predictions.predicted_fare).abs().mean(skipna=False)
    )
    assert sorted(predictions.fare_amount) == sorted(test_pdf.fare_amount)
    assert result.model_error == pytest.approx(mae)
    assert result.line_error == pytest.approx(
        compute_polyfit_residuals(train_pdf, test_pdf).abs().mean()
    )
    assert result.model_error <= 0.9 * result.line_error


def test_held_out_fares_do_not_influence_predictions(spark, awkward_data, tmp_path):
    fare = col("fare_amount")
    is_held_out = dayofmonth("pickup_datetime").isin(*HELD_OUT_DAYS) & fare.between(
        1, 250
    )
    lake_df = read_table(spark, awkward_data, "lake_trips")
    altered_df = lake_df.withColumn(
        "fare_amount", when(is_held_out, 99.0).otherwise(fare)
    )
    before = values(fare_prediction(spark, awkward_data), "predicted_fare")
    after = values(
        train_and_test(altered_df, str(tmp_path / "model")).predictions,
        "predicted_fare",
    )
    assert before and after == pytest.approx(before)


@pytest.mark.parametrize(("history", "fare"), [([], 1.0), ([make_stored_trip()], 9.5)])
def test_fare_model_handles_empty_or_single_row_training_set(
    spark, tmp_path, history, fare
):
    model = train_fare_model(table(spark, history), str(tmp_path / "model"))
    assert FareModel.load(spark, str(tmp_path / "model")) == model
    trip = make_stored_trip(
        time="2036-02-07 06:28:16", pickup_longitude=-73.0, passenger_count=None
    )
    assert values(predict_fares(model, table(spark, [trip])), "predicted_fare") == [
        fare
    ]


def test_streaming_predictions_outperform_linear_baseline(spark, medium_data):
    trips_sql = "WITH lake_trips AS ({{valid_messages}}) SELECT * FROM ({{city_trips}})"
    trips = (
        run_sql(medium_data, expand_definitions(trips_sql))
        .to_pandas()
        .set_index("topic_offset")
    )
    scores = (
        stream_fare_scoring(spark, medium_data).toPandas().set_index("topic_offset")
    )
    assert sorted(scores.index) == sorted(trips.index)
    assert np.isfinite(scores.predicted_fare).all()

    priced_trips = trips[trips.fare_amount.between(1, 250)]
    mae = (
        (priced_trips.fare_amount - scores.predicted_fare[priced_trips.index])
        .abs()
        .mean()
    )
    assert (
        mae
        <= 0.9
        * compute_polyfit_residuals(
            read_timestamped_trips(medium_data, "priced"), priced_trips
        )
        .abs()
        .mean()
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_cross_validation_matches_fitting_each_fold(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trips = read_timestamped_trips(data_dir, "priced")
    fold = trips.pickup_datetime.dt.day % 5
    rows = sorted(fare_model_selection(spark, data_dir).collect())
    for degree, row in enumerate(rows):
        residuals = pd.concat(
            compute_polyfit_residuals(trips[fold != n], trips[fold == n], degree)
            for n in fold.unique()
        )
        expected = (
            degree,
            len(trips),
            np.sqrt((residuals**2).mean()),
            residuals.abs().mean(),
        )
        assert row[:4] == pytest.approx(expected, rel=1e-8)
    assert [row for row in rows if row.chosen] == [
        min(rows, key=lambda row: row.cv_rmse)
    ]


def test_polynomial_fit_requires_more_distinct_distances_than_degree(spark):
    trips = [
        make_stored_trip(
            time=f"2014-03-0{day}", dropoff_latitude=latitude, fare_amount=fare
        )
        for day in range(1, 6)
        for latitude, fare in ((40.8, 10.0), (40.9, 30.0))
    ]
    rows = sorted(cross_validate_curves(table(spark, trips)).collect())
    assert [row.cv_mae for row in rows] == pytest.approx(
        [10.0, 0.0, None, None], abs=1e-9
    )
    assert [row.chosen for row in rows] == [False, True, False, False]


def test_forecast_meets_baseline_error_bounds_without_data_leakage(spark, medium_data):
    trips = read_timestamped_trips(medium_data, "starts_in_city")
    day_offsets = (trips.pickup_datetime - pd.Timestamp("2015-06-01")).dt.days
    counts = Counter(zip(get_grid_cells(trips, PICKUP), day_offsets))
    cells = sorted({cell for cell, day in counts if -730 <= day < 0})
    series = np.array(
        [[counts[cell, day] for day in range(-730, 28)] for cell in cells]
    )
    history = series[:, :730]
    actuals = series[:, 730:]

    forecasts = (
        demand_forecast(spark, medium_data)
        .orderBy("cell_x", "cell_y", "date")
        .toPandas()
    )
    assert forecasts.actual.tolist() == actuals.ravel().tolist()
    assert (forecasts.forecast >= 0).all()
    mse = ((forecasts.forecast - forecasts.actual) ** 2).mean()
    assert mse <= ((history.mean(axis=1, keepdims=True) - actuals) ** 2).mean()
    assert mse <= 2 * ((np.tile(history[:, -7:], 4) - actuals) ** 2).mean()

    history_df = read_table(spark, medium_data, "lake_trips").where(
        "pickup_datetime < '2015-06-01'"
    )
    assert values(forecast_demand(history_df), "forecast") == pytest.approx(
        sorted(forecasts.forecast)
    )


def test_dropoff_accuracy_is_comparable_to_most_frequent_baseline(spark, medium_data):
    train_pdf, test_pdf = split(read_timestamped_trips(medium_data, "in_city"))
    route_counts = Counter(
        zip(get_grid_cells(train_pdf, PICKUP), get_grid_cells(train_pdf, DROPOFF))
    )
    top_dropoffs = dict(route for route, _ in reversed(route_counts.most_common()))
    test_routes = zip(
        get_grid_cells(test_pdf, PICKUP), get_grid_cells(test_pdf, DROPOFF)
    )
    baseline_accuracy = np.mean(
        [top_dropoffs.get(start) == end for start, end in test_routes]
    )

    rows = dropoff_prediction(spark, medium_data).collect()
    assert sorted(row[2:4] for row in rows) == sorted(get_grid_cells(test_pdf, DROPOFF))
    assert {row[4:] for row in rows} <= set(get_grid_cells(train_pdf, DROPOFF))
    assert np.mean([row[2:4] == row[4:] for row in rows]) >= baseline_accuracy - 0.03


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_centroids_match_mean_of_assigned_pickups(spark, request, data):
    data_dir = request.getfixturevalue(data)
    points = (
        read_lake_as_pandas(data_dir).query("starts_in_city")[[*PICKUP]].to_numpy()
        * KM_PER_DEGREE
    )
    rows = sorted(pickup_clusters(spark, data_dir).collect(), key=lambda row: row[1:3])
    assert [row.cluster_id for row in rows] == list(range(1, 21))

    centroids = np.array([row[1:3] for row in rows]) * KM_PER_DEGREE
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for index, row in enumerate(rows):
        in_cluster = sq_distances.argmin(axis=1) == index
        assert row[3:] == (
            in_cluster.sum(),
            pytest.approx(sq_distances[in_cluster, index].sum()),
        )
        assert np.hypot(*(points[in_cluster].mean(axis=0) - centroids[index])) <= 0.1
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_each_distinct_point_gets_a_cluster_when_fewer_than_k(spark):
    trips = [
        make_stored_trip(pickup_latitude=latitude)
        for latitude in (40.7, 40.7, 40.700001, 40.9)
    ]
    assert values(cluster_pickups(table(spark, trips)), "cluster_id", "pickups") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_injected_anomalies_rank_near_top_with_correct_reason(spark, medium_data):
    normal_trips = read_timestamped_trips(
        medium_data, "priced and 2 < km < 3 and 8 < fare_amount < 11"
    )
    base_trip = normal_trips.query("passenger_count == 1").iloc[0].to_dict() | {
        "passenger_count": 1
    }
    anomalies = {
        "fare": {"fare_amount": 240.0},
        "party": {"passenger_count": 40},
        "month": {"pickup_datetime": pd.Timestamp("1999-05-05 18:00")},
    }
    injected = [
        base_trip | overrides | {"key": reason}
        for reason, overrides in anomalies.items()
    ]
    lake_df = read_table(spark, medium_data, "lake_trips").select(*STORED_COLUMNS)
    ranked = rank_anomalies(lake_df.union(table(spark, injected))).toPandas()

    anomaly_rows = ranked[ranked.key.isin(anomalies)]
    assert sorted(
        anomaly_rows.reason[anomaly_rows.reason == anomaly_rows.key]
    ) == sorted(anomalies)
    base_rows = ranked[ranked.key == base_trip["key"]]
    assert anomaly_rows["rank"].max() < 0.05 * len(ranked) < base_rows["rank"].min()


def test_every_trip_is_ranked_by_its_score(spark, awkward_data):
    ranked = trip_anomaly_scores(spark, awkward_data).toPandas()
    assert len(ranked) == len(read_lake_as_pandas(awkward_data))
    assert (ranked["rank"] == ranked.score.rank(method="min", ascending=False)).all()


def test_fare_model_fits_separate_rates_for_sparse_quarter(spark, tmp_path):
    high_fare_trip = make_stored_trip(time="2014-07-08 19:04:27", fare_amount=19.5)
    history = [make_stored_trip(time="2014-04-08 19:04:27")] * 5_000 + [
        high_fare_trip
    ] * 100
    model = train_fare_model(table(spark, history), str(tmp_path / "model"))
    assert (
        values(predict_fares(model, table(spark, [high_fare_trip])), "predicted_fare")[
            0
        ]
        > 18
    )


def test_extreme_fares_get_distinct_anomaly_ranks(spark):
    trips = [make_stored_trip()] * 50 + [
        make_stored_trip(fare_amount=fare) for fare in (1e7, 1e12)
    ]
    top_anomalies_df = rank_anomalies(table(spark, trips)).where("rank <= 2")
    assert values(top_anomalies_df, "rank", "fare_amount") == [(1, 1e12), (2, 1e7)]

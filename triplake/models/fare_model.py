"""Predict a trip's fare from its pickup time and its pickup and drop-off locations.

The model mirrors a taxi meter: a base fare and a price per kilometre, each with offsets for the
tariff period, the local hour and the pickup and drop-off areas. This is a sparse linear
regression that can be fitted from a single aggregation of the trips.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from itertools import islice
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    least,
    lit,
    quarter,
    regr_intercept,
    regr_slope,
    sqrt,
    to_date,
    year,
)

from triplake.functions.geo import (
    CITY_BOUNDS,
    CITY_TIME_ZONE,
    DROPOFF,
    PICKUP,
    Point,
    distance_km,
    grid_cell,
)
from triplake.functions.times import local_hour_of_week
from triplake.models.holdout import split_by_day
from triplake.operators.filters import PLAUSIBLE_FARE, filter_priced_city_trips
from triplake.operators.trips import drop_null_pickup
from triplake.sources import files
from triplake.sources.tables import read_table
from triplake.workspace import materialize, materialize_with_metrics, scratch_folder

log = logging.getLogger(__name__)

_MODEL_FILE = "fare_model.json"

_AREAS_PER_DEGREE = 10
_WEST, _EAST, _SOUTH, _NORTH = (
    math.floor(bound * _AREAS_PER_DEGREE) for bound in CITY_BOUNDS
)
_AREA_ROWS = _NORTH - _SOUTH + 1
_AREAS = (_EAST - _WEST + 1) * _AREA_ROWS

# L2 penalty as a trip pseudo-count. Shrinks offsets towards zero and stabilizes sparse quarters.
_PRIOR_TRIPS = 3
# Avoids division by zero when all trips in a group have the same distance.
_MIN_STDDEV_KM = 1e-6


@dataclass(frozen=True)
class FareModel:
    """A fitted linear fare model.

    Each quarter in `period_starts` begins a tariff period, and the last period is open-ended.
    `shifts` holds the `base_fare` and `per_km` offsets for each level of each categorical feature.
    """

    base_fare: float = 0.0
    per_km: float = 0.0
    period_starts: list[int] = field(default_factory=list)
    shifts: dict[str, list[list[float]]] = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory `path`, which must not already exist."""
        if files.exists(spark, path):
            raise FileExistsError(path)
        files.write_json(spark, f"{path}/{_MODEL_FILE}", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FareModel":
        """Load the model saved at `path`."""
        if not (saved := files.read_json(spark, f"{path}/{_MODEL_FILE}")):
            raise FileNotFoundError(f"There is no fare model at {path}")
        return cls(**saved)


class HoldoutEvaluation(NamedTuple):
    """Held-out predictions and the mean absolute errors of the model and the linear baseline."""

    predictions: DataFrame
    model_error: float | None
    line_error: float | None


def _area_index(point: Point) -> Column:
    x, y = grid_cell(point, _AREAS_PER_DEGREE)
    return (x - _WEST) * _AREA_ROWS + (y - _SOUTH)


def _with_features(trips: DataFrame) -> DataFrame:
    day = to_date("pickup_datetime")
    hour = local_hour_of_week("pickup_datetime", CITY_TIME_ZONE)
    is_weekend = (hour >= 5 * 24).cast("int")
    return trips.withColumns(
        {
            "km": distance_km(),
            "quarter": year(day) * 4 + quarter(day),
            "hour": hour % 24 + 24 * is_weekend,
            "pickup_area": _area_index(PICKUP),
            "dropoff_area": _area_index(DROPOFF),
        }
    )


def _with_period(df: DataFrame, period_starts: Sequence[int]) -> DataFrame:
    started_flags = ((col("quarter") >= start).cast("int") for start in period_starts)
    return df.withColumn("period", sum(started_flags, lit(0)))


def train_fare_model(trips: DataFrame, path: str) -> FareModel:
    """Fit the model to the plausible city `trips`, save it at the new `path` and return it."""
    df = materialize(
        _aggregate_to_weighted_rows(drop_null_pickup(filter_priced_city_trips(trips)))
    )
    if quarter_weights := dict(df.groupBy("quarter").sum("weight").collect()):
        model = _fit(
            df, sorted(quarter_weights)[1:], total_weight=sum(quarter_weights.values())
        )
    else:
        log.warning(
            "There are no trips to learn from; the model predicts the lowest fare for all"
        )
        model = FareModel()
    model.save(trips.sparkSession, path)
    return model


def _aggregate_to_weighted_rows(trips: DataFrame) -> DataFrame:
    """Aggregate the trips into two weighted rows per quarter, hour, pickup area and drop-off area.

    The rows lie on the group's regression line, one standard deviation on either side of the mean
    distance. They give the same least-squares fit as the original trips.
    """
    # Fare variance grows with distance, so long trips are given less weight.
    df = _with_features(trips).withColumn("weight", 5 / (5 + col("km")))

    def weighted_mean(expr: str) -> Column:
        return F.expr(f"sum(weight * {expr}) / sum(weight)")

    km = weighted_mean("km")
    fare = weighted_mean("fare_amount")
    stddev = sqrt(greatest(weighted_mean("km * km") - km * km, lit(_MIN_STDDEV_KM**2)))
    groups = df.groupBy("quarter", "hour", "pickup_area", "dropoff_area").agg(
        (F.sum("weight") / 2).alias("weight"),
        km.alias("km"),
        fare.alias("fare_amount"),
        stddev.alias("spread"),
        ((weighted_mean("km * fare_amount") - km * fare) / stddev).alias("rise"),
    )
    return groups.withColumn("side", explode(lit([-1, 1]))).withColumns(
        {
            "km": F.expr("km + side * spread"),
            "fare_amount": F.expr("fare_amount + side * rise"),
        }
    )


def _fit(df: DataFrame, period_starts: list[int], total_weight: float) -> FareModel:
    num_periods = len(period_starts) + 1
    levels = {
        "period": num_periods,
        "hour": 2 * 24,
        "pickup_area": _AREAS,
        "dropoff_area": _AREAS,
    }
    df = _with_period(df, period_starts)
    # Declare the cardinalities so that levels unseen in training also get a one-hot index.
    for name, count in levels.items():
        df = df.withMetadata(name, {"ml_attr": {"type": "nominal", "num_vals": count}})

    one_hot_cols = [f"{name}_flags" for name in levels]
    stages = [
        OneHotEncoder(inputCols=list(levels), outputCols=one_hot_cols, dropLast=False),
        VectorAssembler(inputCols=one_hot_cols, outputCol="base_shifts"),
        Interaction(inputCols=["base_shifts", "km"], outputCol="rate_shifts"),
        VectorAssembler(
            inputCols=["km", "base_shifts", "rate_shifts"], outputCol="features"
        ),
        LinearRegression(
            labelCol="fare_amount",
            weightCol="weight",
            standardization=False,
            regParam=_PRIOR_TRIPS / total_weight,
        ),
    ]
    regression = Pipeline(stages=stages).fit(df).stages[-1]
    coefficients = regression.coefficients.toArray()
    offset_pairs = iter(coefficients[1:].reshape(2, -1).T.tolist())
    offsets = {
        name: list(islice(offset_pairs, count)) for name, count in levels.items()
    }
    return FareModel(
        regression.intercept, float(coefficients[0]), period_starts, offsets
    )


def predict_fares(model: FareModel, trips: DataFrame) -> DataFrame:
    """Add `predicted_fare` to a batch or streaming DataFrame of city trips with a pickup time."""
    fare = model.base_fare + model.per_km * col("km")
    for feature, offsets in model.shifts.items():
        offsets_sql = ", ".join(
            f"array({base!r}D, {rate!r}D)" for base, rate in offsets
        )
        offset = F.expr(f"array({offsets_sql})[{feature}]")
        fare += offset[0] + offset[1] * col("km")
    min_fare, max_fare = map(lit, PLAUSIBLE_FARE)
    predicted = least(greatest(fare, min_fare), max_fare).alias("predicted_fare")
    df = _with_period(_with_features(trips), model.period_starts)
    return df.select(*trips.columns, predicted)


def train_and_test(trips: DataFrame, path: str) -> HoldoutEvaluation:
    """Fit a model on the training days, save it at `path` and evaluate it on the held-out days.

    Its error is compared with a baseline least-squares regression of fare on distance.
    """
    training, held_out = split_by_day(filter_priced_city_trips(trips))
    fare = col("fare_amount")
    intercept, slope = training.agg(
        regr_intercept(fare, distance_km()), regr_slope(fare, distance_km())
    ).first()
    baseline = lit(intercept) + lit(slope) * distance_km()
    predictions = predict_fares(train_fare_model(training, path), held_out)
    materialized, errors = materialize_with_metrics(
        predictions.select(
            "key", "pickup_datetime", fare, "predicted_fare", baseline.alias("line")
        ),
        model_error=avg(F.abs(fare - col("predicted_fare"))),
        line_error=avg(F.abs(fare - col("line"))),
    )
    log.info(
        "Held-out mean absolute error: model %(model_error)s, line %(line_error)s",
        errors,
    )
    return HoldoutEvaluation(materialized.drop("line"), **errors)


def fare_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted fare of every held-out trip in the lake."""
    trips = read_table(spark, data_dir, "lake_trips")
    return train_and_test(trips, scratch_folder(spark, "fare-model")).predictions

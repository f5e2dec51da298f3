"""Predict a trip's 0.1-degree drop-off area from its pickup location."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from triplake.functions.geo import (
    DROPOFF,
    PICKUP,
    encode_cell_id,
    decode_cell_id,
    grid_cell,
)
from triplake.models.holdout import split_by_day
from triplake.operators.filters import filter_city_trips
from triplake.operators.lookups import Lookup
from triplake.operators.summaries import trip_count
from triplake.sources.tables import read_table
from triplake.workspace import materialize

# Pseudo-count for smoothing a block's trip counts towards its area's destination distribution.
_PRIOR_TRIPS = 20


class DropoffModel(NamedTuple):
    """The most likely destination per 0.02-degree pickup block, per pickup area, and overall."""

    by_block: Lookup
    by_area: Lookup
    overall: int | None


def _with_origin(trips: DataFrame) -> DataFrame:
    area, block = (
        encode_cell_id(*grid_cell(PICKUP, per_degree)) for per_degree in (10, 50)
    )
    return trips.withColumns({"area": area, "block": block})


def _most_likely_destination(score: Column) -> Column:
    return min_by("destination", struct(-score, "destination"))


def train_dropoff_model(trips: DataFrame) -> DropoffModel:
    """Fit the model from route counts of the city `trips` in one pass. The grid bounds its size."""
    destination = encode_cell_id(*grid_cell(DROPOFF, 10)).alias("destination")
    routes = _with_origin(trips).groupBy("area", "block", destination)
    counts = materialize(routes.agg(trip_count()))

    def trips_per(*columns: str) -> Column:
        return F.sum("trips").over(Window.partitionBy(*columns))

    shares = counts.withColumn(
        "area_share", trips_per("area", "destination") / trips_per("area")
    )
    smoothed = col("trips") + _PRIOR_TRIPS * col("area_share")
    overall = counts.groupBy("destination").agg(F.sum("trips").alias("trips"))
    return DropoffModel(
        Lookup(
            shares.groupBy("area", "block").agg(
                _most_likely_destination(smoothed).alias("by_block")
            )
        ),
        Lookup(
            shares.groupBy("area").agg(
                _most_likely_destination(col("area_share")).alias("by_area")
            )
        ),
        overall.agg(_most_likely_destination(col("trips"))).first()[0],
    )


def predict_dropoffs(model: DropoffModel, trips: DataFrame) -> DataFrame:
    """Add `predicted_x` and `predicted_y` by pickup block, falling back to area, then overall."""
    joined = model.by_block.join_to(_with_origin(trips), ["area", "block"], "left")
    joined = model.by_area.join_to(joined, ["area"], "left")
    predicted = coalesce("by_block", "by_area", lit(model.overall))
    return joined.select(*trips.columns, *decode_cell_id(predicted, "predicted"))


def dropoff_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted drop-off area of every held-out trip in the lake."""
    training, held_out = split_by_day(
        filter_city_trips(read_table(spark, data_dir, "lake_trips"))
    )
    return predict_dropoffs(train_dropoff_model(training), held_out).select(
        "key",
        "pickup_datetime",
        *grid_cell(DROPOFF, 10, "actual"),
        "predicted_x",
        "predicted_y"
    )

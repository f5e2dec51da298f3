"""Coordinate correction and missing fare imputation for stored trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, floor, isnotnull, when

from triplake.functions.geo import (
    CITY_BOUNDS,
    DROPOFF,
    PICKUP,
    ROUTE_COLUMNS,
    Point,
    distance_km,
    route_cells,
)
from triplake.functions.values import is_missing, is_positive
from triplake.operators.filters import filter_city_trips
from triplake.operators.lookups import join_lookup
from triplake.operators.ordering import exact_percentiles
from triplake.sources.tables import read_table

# Maps each error type to SQL templates for the corrected longitude and latitude of a point (x, y).
_COORDINATE_CORRECTIONS = {
    "swapped": ("{y}", "{x}"),
    "longitude_sign": ("-{x}", "{y}"),
    "longitude_decimal": ("{x} / 10", "{y}"),
    "latitude_decimal": ("{x}", "{y} / 10"),
}


def _correct_point(point: Point) -> Column:
    """Return an (`x`, `y`, `fault`) struct if one correction brings the point into the city."""
    candidates_sql = ", ".join(
        f"struct({x} AS x, {y} AS y, '{fault}' AS fault)"
        for fault, (x, y) in _COORDINATE_CORRECTIONS.items()
    ).format(x=point.longitude, y=point.latitude)
    in_city = CITY_BOUNDS.contains_sql(Point("x", "y").of("reading"))
    first_match = expr(f"get(filter(array({candidates_sql}), reading -> {in_city}), 0)")
    return when(~CITY_BOUNDS.contains(point), first_match)


def repair_coordinates(trips: DataFrame) -> DataFrame:
    """Fix swapped axes, a missing minus sign or a misplaced decimal if the result is in the city.

    `pickup_fault` and `dropoff_fault` hold the corrected error type, or null if nothing changed.
    """
    endpoints = {"pickup": PICKUP, "dropoff": DROPOFF}
    df = trips.withColumns(
        {f"_{endpoint}": _correct_point(point) for endpoint, point in endpoints.items()}
    )
    for endpoint, point in endpoints.items():
        repaired_columns = {
            point.longitude: coalesce(f"_{endpoint}.x", point.longitude),
            point.latitude: coalesce(f"_{endpoint}.y", point.latitude),
            f"{endpoint}_fault": col(f"_{endpoint}.fault"),
        }
        df = df.withColumns(repaired_columns).drop(f"_{endpoint}")
    return df


def estimate_missing_fares(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Return the city trips whose fare is missing or zero-filled, with an `estimated_fare`.

    The estimate is the median fare for the route (a pair of 0.02-degree grid cells) if it has at
    least `min_trips` paid trips. Otherwise it falls back to the median for trips of the same
    distance in whole kilometres. `basis` records the method; both are null if neither applies.
    """
    keyed_trips = filter_city_trips(trips).select(
        "*", *route_cells(50), floor(distance_km()).alias("km")
    )
    paid_trips = keyed_trips.filter(is_positive("fare_amount"))
    route_medians = exact_percentiles(
        paid_trips, ROUTE_COLUMNS, "fare_amount", {"route": 0.5}
    )
    distance_medians = exact_percentiles(
        paid_trips, ["km"], "fare_amount", {"distance": 0.5}
    )

    missing_fares = keyed_trips.filter(
        is_missing("fare_amount") | (col("fare_amount") == 0)
    )
    eligible_routes = route_medians.filter(col("group_size") >= min_trips).drop(
        "group_size"
    )
    joined = join_lookup(
        join_lookup(missing_fares, eligible_routes, ROUTE_COLUMNS, "left"),
        distance_medians,
        ["km"],
        "left",
    )
    basis = when(isnotnull("route"), "route").when(isnotnull("distance"), "distance")
    estimate = coalesce("route", "distance").alias("estimated_fare")
    return joined.select(*trips.columns, estimate, basis.alias("basis"))


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct and return the stored trips whose corrupt coordinates fail bounding box filters."""
    lake = read_table(spark, data_dir, "lake_trips")
    repaired = repair_coordinates(
        lake.select("key", "pickup_datetime", *PICKUP, *DROPOFF)
    )
    return repaired.dropna(how="all", subset=["pickup_fault", "dropoff_fault"])


def fare_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fares for the stored trips whose fare is missing or zero-filled."""
    estimated = estimate_missing_fares(read_table(spark, data_dir, "lake_trips"))
    return estimated.select("key", "pickup_datetime", "estimated_fare", "basis")

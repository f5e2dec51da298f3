"""Trip aggregations by service zone, taxi stand and city event."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from triplake.functions.geo import CITY_BOUNDS, DROPOFF, PICKUP, Box
from triplake.functions.times import interval
from triplake.functions.values import is_positive, total
from triplake.operators.filters import filter_city_pickups
from triplake.operators.lookups import join_lookup
from triplake.operators.range_joins import join_boxes, join_periods
from triplake.operators.summaries import filter_dated_trips, passenger_stats, trip_count
from triplake.operators.zones import (
    join_outlines,
    get_valid_stands,
    with_nearest_stand,
    with_zone,
)
from triplake.sources.lake import read_lake, require_outside_lake
from triplake.sources.parquet import overwrite_table
from triplake.sources.tables import read_table, table_path
from triplake.workspace import scratch_folder


def summarize_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate passenger statistics by pickup date and zone. Unmatched pickups get a null zone."""
    daily_stats = (
        with_zone(filter_dated_trips(trips), zones, zone_id=PICKUP)
        .groupBy("date", "zone_id")
        .agg(trip_count(), *passenger_stats())
    )
    zone_cols = ("zone_id", "zone_name", "district")
    enriched = daily_stats.join(zones.select(*zone_cols), "zone_id", "left")
    return enriched.select(
        "date", *zone_cols, *daily_stats.drop("date", "zone_id").columns
    )


def consolidate_by_zone(
    spark: SparkSession, lake_path: str, zones: DataFrame, summary_path: str
) -> DataFrame:
    """Recompute the zone summary from the full lake, overwrite `summary_path` and return it."""
    require_outside_lake(spark, lake_path, summary_path)
    return overwrite_table(
        summarize_zones(read_lake(spark, lake_path), zones), summary_path
    )


def count_pickups_in_polygons(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the pickups inside each zone's polygon and how many of them fall outside its box."""
    matched_pickups = join_outlines(
        trips.select(*PICKUP, "passenger_count"), PICKUP, zones
    )
    zone_stats = (
        join_lookup(matched_pickups, zones.select("zone_id", *Box._fields), ["zone_id"])
        .groupBy("zone_id")
        .agg(
            count("*").alias("pickups"),
            (count("*") - count_if(Box.from_columns().contains(PICKUP))).alias(
                "outside_box"
            ),
            avg("passenger_count").alias("average_passengers"),
        )
    )
    all_zones = zones.select("zone_id").join(zone_stats, "zone_id", "left")
    return all_zones.na.fill(0, ["pickups", "outside_box"])


def count_zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips by origin and destination zone, with each pair's share of the origin's trips."""
    return (
        with_zone(trips, zones, from_zone=PICKUP, to_zone=DROPOFF)
        .dropna(subset=["from_zone", "to_zone"])
        .groupBy("from_zone", "to_zone")
        .agg(
            trip_count(),
            total("passenger_count").alias("passengers"),
            avg(when(is_positive("fare_amount"), col("fare_amount"))).alias(
                "average_fare"
            ),
        )
        .withColumn(
            "origin_share",
            col("trips") / F.sum("trips").over(Window.partitionBy("from_zone")),
        )
    )


def summarize_stand_catchments(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Assign city pickups to the nearest taxi stand and aggregate counts and distances per stand."""
    stands = get_valid_stands(zones)
    stand_stats = (
        with_nearest_stand(
            filter_city_pickups(trips).select(*PICKUP), PICKUP, stands, CITY_BOUNDS
        )
        .groupBy("zone_id")
        .agg(
            count("*").alias("pickups"),
            count_if(col("km") <= 0.25).alias("within_250m"),
            avg("km").alias("mean_km"),
            F.max("km").alias("max_km"),
        )
    )
    all_stands = stands.select("zone_id").join(stand_stats, "zone_id", "left")
    return all_stands.na.fill(0, ["pickups", "within_250m"])


def compute_event_lift(
    trips: DataFrame, events: DataFrame, zones: DataFrame
) -> DataFrame:
    """Count pickups in the zone's box during each event and compute the week-over-week `lift`."""
    weeks_back = col("weeks_back")
    offset = weeks_back * interval(timedelta(weeks=1))
    event_windows = (
        events.filter(col("starts_at") < col("ends_at"))
        .withColumn("weeks_back", explode(lit([0, 1])))
        .withColumns({name: col(name) - offset for name in ("starts_at", "ends_at")})
        .select("event_id", "zone_id", "starts_at", "ends_at", "weeks_back")
    )
    event_zones = zones.select("zone_id", *Box._fields).join(
        events, "zone_id", "left_semi"
    )
    pickups = trips.select("pickup_datetime", *PICKUP, "passenger_count")
    event_stats = (
        join_periods(
            join_boxes(pickups, PICKUP, event_zones),
            "pickup_datetime",
            event_windows,
            ["zone_id"],
        )
        .groupBy("event_id")
        .agg(
            count_if(weeks_back == 0).alias("trips"),
            F.sum(when(weeks_back == 0, col("passenger_count"))).alias("passengers"),
            count_if(weeks_back == 1).alias("trips_week_before"),
        )
    )
    all_events = (
        events.select("event_id").join(event_stats, "event_id", "left").na.fill(0)
    )
    return all_events.withColumn("lift", try_divide("trips", "trips_week_before"))


def _read_trips_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "lake_trips"), read_table(
        spark, data_dir, "service_zones"
    )


def zone_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily passenger summary by service zone and return the written table."""
    lake_path = table_path(data_dir, "lake_trips")
    zones = read_table(spark, data_dir, "service_zones")
    return consolidate_by_zone(
        spark, lake_path, zones, scratch_folder(spark, "zone-summary")
    )


def zone_outline_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup counts per zone polygon, including how many fall outside the zone's box."""
    return count_pickups_in_polygons(*_read_trips_and_zones(spark, data_dir))


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix between service zones."""
    return count_zone_flows(*_read_trips_and_zones(spark, data_dir))


def nearest_stand_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup statistics for each taxi stand's catchment area."""
    return summarize_stand_catchments(*_read_trips_and_zones(spark, data_dir))


def event_window_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip demand and lift for each city event."""
    trips, zones = _read_trips_and_zones(spark, data_dir)
    return compute_event_lift(trips, read_table(spark, data_dir, "city_events"), zones)

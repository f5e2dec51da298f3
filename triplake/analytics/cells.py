"""Trip aggregations by grid cell and by route between cells."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    hour,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from triplake.functions.geo import (
    CELL_COLUMNS,
    CITY_BOUNDS,
    DROPOFF,
    PICKUP,
    ROUTE_COLUMNS,
    encode_cell_id,
    decode_cell_id,
    grid_cell,
    route_cells,
)
from triplake.functions.times import month_start
from triplake.functions.values import finite_or_null, total
from triplake.operators.components import connected_components
from triplake.operators.filters import filter_city_pickups, filter_city_trips
from triplake.operators.lookups import join_lookup
from triplake.operators.summaries import filter_dated_trips, passenger_stats, trip_count
from triplake.operators.trips import drop_null_pickup
from triplake.sources.lake import read_lake, require_outside_lake
from triplake.sources.parquet import overwrite_table
from triplake.sources.tables import read_table, table_path
from triplake.workspace import materialize, materialize_with_metrics, scratch_folder

# The cell itself and four of its eight neighbours. Adjacency is symmetric, so the rest are redundant.
_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def summarize_cells(trips: DataFrame) -> DataFrame:
    """Aggregate trips, passenger statistics and fares by pickup date and 0.01-degree city cell."""
    return (
        filter_dated_trips(filter_city_pickups(trips))
        .groupBy("date", *grid_cell(PICKUP, 100))
        .agg(
            trip_count(),
            *passenger_stats(),
            total(finite_or_null("fare_amount")).alias("fare_total"),
        )
    )


def consolidate_by_cell(
    spark: SparkSession, lake_path: str, summary_path: str
) -> DataFrame:
    """Recompute the cell summary from the full lake, overwrite `summary_path` and return it."""
    require_outside_lake(spark, lake_path, summary_path)
    return overwrite_table(summarize_cells(read_lake(spark, lake_path)), summary_path)


def compute_net_flow_by_cell(trips: DataFrame) -> DataFrame:
    """Compute drop-offs minus pickups per 0.01-degree city cell and UTC hour, with a running total."""
    endpoint_structs = [
        when(
            CITY_BOUNDS.contains(point),
            struct(*grid_cell(point, 100), lit(point == PICKUP).alias("up")),
        )
        for point in (PICKUP, DROPOFF)
    ]
    endpoints = drop_null_pickup(trips).select(
        hour("pickup_datetime").alias("hour"),
        explode(array(*endpoint_structs)).alias("end"),
    )
    return (
        endpoints.filter(isnotnull("end"))
        .select("hour", "end.*")
        .groupBy(*CELL_COLUMNS, "hour")
        .agg(count_if("up").alias("pickups"), count_if(~col("up")).alias("dropoffs"))
        .withColumn("net", col("dropoffs") - col("pickups"))
        .withColumn(
            "running_net",
            F.sum("net").over(Window.partitionBy(*CELL_COLUMNS).orderBy("hour")),
        )
    )


def rank_routes(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` routes between 0.01-degree cells, with their previous-month rank.

    To avoid fully sorting a month, a top route's previous rank is computed by counting the routes
    that ranked ahead of it.
    """
    routes = materialize(
        drop_null_pickup(filter_city_trips(trips))
        .groupBy(month_start("pickup_datetime").alias("month_start"), *route_cells(100))
        .agg(trip_count())
        .filter((col("from_x") != col("to_x")) | (col("from_y") != col("to_y")))
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("trips"), *ROUTE_COLUMNS
    )
    ranked = routes.withColumn("position", row_number().over(rank_window))
    top_routes = materialize(ranked.filter(col("position") <= top_n))

    sort_key = struct((-col("trips")).alias("fewer"), *ROUTE_COLUMNS)
    previous_routes = routes.withColumn("month_start", add_months("month_start", 1))
    previous_sort_keys = previous_routes.join(
        top_routes.drop("trips"), ["month_start", *ROUTE_COLUMNS]
    ).select("month_start", "position", sort_key.alias("leader"))
    previous_ranks = (
        join_lookup(previous_routes, previous_sort_keys, ["month_start"])
        .groupBy("month_start", "position")
        .agg(count_if(sort_key <= col("leader")).cast("int").alias("previous_position"))
    )
    return top_routes.join(previous_ranks, ["month_start", "position"], "left")


def find_hot_spots(trips: DataFrame, threshold_divisor: int = 50_000) -> DataFrame:
    """Find hot 0.001-degree cells and group those sharing an edge or corner into regions.

    A cell is hot if it has at least two pickups and at least 1 / `threshold_divisor` of all city
    pickups, so there are at most `threshold_divisor` hot cells. Each region is labelled by its
    minimum cell ID.
    """
    by_cell = filter_city_pickups(trips).groupBy(*grid_cell(PICKUP, 1000))
    pickup_counts = by_cell.agg(count("*").alias("pickups"))
    cells, metrics = materialize_with_metrics(pickup_counts, pickups=total("pickups"))
    hot_cells = cells.filter(
        (col("pickups") >= 2)
        & (col("pickups") * threshold_divisor >= metrics["pickups"])
    )
    hot_cells = hot_cells.withColumn("node", encode_cell_id(*CELL_COLUMNS))

    neighbour_ids = [
        encode_cell_id(col("cell_x") + dx, col("cell_y") + dy)
        for dx, dy in _NEIGHBOUR_OFFSETS
    ]
    candidate_edges = hot_cells.select(
        col("node").alias("from"), explode(array(*neighbour_ids)).alias("node")
    )
    regions = connected_components(candidate_edges.join(hot_cells, "node", "left_semi"))

    region_window = Window.partitionBy("component")
    return hot_cells.join(regions, "node").select(
        *CELL_COLUMNS,
        "pickups",
        *decode_cell_id(F.min("node").over(region_window), "region"),
        count("*").over(region_window).alias("region_cells"),
        F.sum("pickups").over(region_window).alias("region_pickups"),
    )


def cell_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily passenger summary by grid cell and return the written table."""
    lake_path = table_path(data_dir, "lake_trips")
    return consolidate_by_cell(spark, lake_path, scratch_folder(spark, "cell-summary"))


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net taxi inflow by grid cell and hour."""
    return compute_net_flow_by_cell(read_table(spark, data_dir, "lake_trips"))


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each month in the lake."""
    return rank_routes(read_table(spark, data_dir, "lake_trips"))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's pickup hot spots, grouped into connected regions."""
    return find_hot_spots(read_table(spark, data_dir, "lake_trips"))

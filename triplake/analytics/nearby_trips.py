"""Demand and ride-sharing metrics for pickups that are close in space and time.

To avoid a pairwise self-join, pickups are pre-aggregated by timestamp and windows are partitioned
by time block. Work per task is therefore bounded by the block length, regardless of location skew.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lag,
    last,
    lit,
    sequence,
    struct,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from triplake.functions.geo import (
    CELL_COLUMNS,
    PICKUP,
    ROUTE_COLUMNS,
    grid_cell,
    route_cells,
)
from triplake.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    from_epoch_micros,
    timedelta_to_micros,
)
from triplake.functions.values import is_valid_key, total
from triplake.operators.filters import filter_city_pickups, filter_city_trips
from triplake.operators.lookups import Lookup
from triplake.operators.summaries import trip_count
from triplake.operators.trips import drop_null_pickup
from triplake.sources.tables import read_table
from triplake.workspace import materialize

# Marks a group of trips with more than one distinct key. Valid keys are never empty.
_MULTIPLE_KEYS_SENTINEL = ""


def _explode_time_blocks(
    df: DataFrame, block_micros: int, before_micros: int, after_micros: int
) -> DataFrame:
    """Replicate each row into its own time `block` and every block within the given offsets."""
    micros = col("micros")
    blocks = sequence(
        floor_div(micros - before_micros, block_micros),
        floor_div(micros + after_micros, block_micros),
    )
    exploded = df.withColumn("block", explode(blocks))
    return exploded.withColumn(
        "is_own_block", col("block") == floor_div(micros, block_micros)
    )


def add_recent_demand(
    trips: DataFrame, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count trips and passengers in each city pickup's 0.01-degree cell over the prior `lookback`.

    `idle_seconds` is the time since the cell's previous pickup, even if it is outside `lookback`.
    """
    city_pickups = drop_null_pickup(filter_city_pickups(trips)).select(
        "*", *grid_cell(PICKUP, 100), epoch_micros("pickup_datetime").alias("micros")
    )
    demand = _compute_trailing_demand(city_pickups, timedelta_to_micros(lookback))
    pickups = city_pickups.select("key", "pickup_datetime", *CELL_COLUMNS)
    return pickups.join(
        demand.hint("merge"), [*CELL_COLUMNS, "pickup_datetime"], "left"
    ).select(*pickups.columns, "recent_trips", "recent_passengers", "idle_seconds")


def _compute_trailing_demand(pickups: DataFrame, lookback_micros: int) -> DataFrame:
    """Compute the `add_recent_demand` metrics once per cell and distinct pickup timestamp."""
    block_micros = 4 * lookback_micros
    timestamp_totals = pickups.groupBy(*CELL_COLUMNS, "micros").agg(
        trip_count(), total("passenger_count").alias("passengers")
    )
    # Seed each block with the cell's latest earlier pickup. This row does not affect the counts.
    previous_pickups = (
        pickups.groupBy(*CELL_COLUMNS, floor_div("micros", block_micros).alias("block"))
        .agg(F.max("micros").alias("micros"))
        .withColumn(
            "micros",
            lag("micros").over(Window.partitionBy(*CELL_COLUMNS).orderBy("block")),
        )
        .filter(isnotnull("micros"))
    )
    block_rows = _explode_time_blocks(
        timestamp_totals, block_micros, 0, lookback_micros
    ).unionByName(previous_pickups, allowMissingColumns=True)

    block_window = Window.partitionBy(*CELL_COLUMNS, "block").orderBy("micros")

    def trailing_sum(name: str) -> Column:
        # Subtract cumulative sums: Spark recomputes a sliding frame for every row, but evaluates
        # an expanding frame incrementally.
        prior_sum, expired_sum = (
            zeroifnull(
                F.sum(name).over(
                    block_window.rangeBetween(Window.unboundedPreceding, -offset)
                )
            )
            for offset in (1, lookback_micros + 1)
        )
        return (prior_sum - expired_sum).alias(f"recent_{name}")

    idle_seconds = (
        col("micros") - lag("micros").over(block_window)
    ) / MICROS_PER_SECOND
    return block_rows.select(
        *CELL_COLUMNS,
        from_epoch_micros("micros").alias("pickup_datetime"),
        trailing_sum("trips"),
        trailing_sum("passengers"),
        idle_seconds.alias("idle_seconds"),
        "is_own_block",
    ).filter("is_own_block")


def count_shareable_trips(
    trips: DataFrame, seats: int = 4, max_wait: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count the trips per date that could have shared a taxi with another on the same route.

    A partner trip must have a different key, start within `max_wait` and fit in the remaining
    `seats`. A route is a pair of 0.01-degree cells.
    """
    party_size = col("passenger_count")
    group_cols = [*ROUTE_COLUMNS, "micros", "passenger_count"]
    candidates = (
        drop_null_pickup(filter_city_trips(trips))
        .filter(is_valid_key() & party_size.between(1, seats - 1))
        .select(
            "key",
            *route_cells(100),
            epoch_micros("pickup_datetime").alias("micros"),
            party_size,
        )
    )
    key_or_sentinel = when(F.min("key") == F.max("key"), F.min("key")).otherwise(
        _MULTIPLE_KEYS_SENTINEL
    )
    trip_groups = candidates.groupBy(*group_cols).agg(
        trip_count(), key_or_sentinel.alias("key")
    )
    with_partners = _with_partner_key(trip_groups, seats, timedelta_to_micros(max_wait))

    # If all partners have the same key, trips with that key are unmatched. A multi-key group has
    # no per-key counts, so its unmatched trips are counted from `candidates` and subtracted.
    key = col("key")
    partner_key = col("partner_key")
    is_shareable = (partner_key == _MULTIPLE_KEYS_SENTINEL) | (partner_key != key)
    is_ambiguous = (key == _MULTIPLE_KEYS_SENTINEL) & (
        partner_key != _MULTIPLE_KEYS_SENTINEL
    )
    exclusion_key = when(
        is_ambiguous, struct(*group_cols, partner_key.alias("key"))
    ).alias("exception")
    date = to_date(from_epoch_micros("micros")).alias("date")
    partial_counts = materialize(
        with_partners.groupBy(date, exclusion_key).agg(
            F.sum("trips").alias("candidates"),
            total(when(is_shareable, col("trips"))).alias("shareable"),
        )
    )
    exclusions = Lookup(
        partial_counts.filter(isnotnull("exception")).select("exception.*")
    )
    counts = partial_counts.drop("exception")
    if not exclusions.is_empty:
        unmatched_trips = exclusions.join_to(
            candidates, [*group_cols, "key"], "left_semi"
        )
        counts = counts.union(unmatched_trips.select(date, lit(0), lit(-1)))
    return (
        counts.groupBy("date")
        .agg(
            F.sum("candidates").alias("candidates"),
            F.sum("shareable").alias("shareable"),
        )
        .withColumn("share", col("shareable") / col("candidates"))
    )


def _with_partner_key(
    trip_groups: DataFrame, seats: int, max_wait_micros: int
) -> DataFrame:
    """Add the `partner_key` of compatible trip groups within `max_wait_micros`.

    The value is null, a single key or the multiple-keys sentinel. Groups are compatible if their
    combined party size fits in `seats`, so a group can match itself. In each direction, it is
    enough to check the nearest compatible group and the nearest one whose key differs from it.
    """
    party_size = col("passenger_count")
    micros = col("micros")
    key = col("key")
    sizes = range(1, seats)

    def last_compatible(value: Column, size: int, frame: WindowSpec) -> Column:
        return last(when(party_size <= seats - size, value), ignorenulls=True).over(
            frame
        )

    def time_before_key_change(size: int, frame: WindowSpec) -> Column:
        return when(
            key != last_compatible(key, size, frame),
            last_compatible(micros, size, frame),
        )

    def find_partner_key(size: int, frame: WindowSpec) -> Column:
        other_key_micros = last_compatible(col(f"other_key_at_{size}"), size, frame)
        return when(
            F.abs(micros - other_key_micros) <= max_wait_micros, _MULTIPLE_KEYS_SENTINEL
        ).when(
            F.abs(micros - last_compatible(micros, size, frame)) <= max_wait_micros,
            last_compatible(key, size, frame),
        )

    block_rows = _explode_time_blocks(
        trip_groups, 12 * max_wait_micros, max_wait_micros, max_wait_micros
    )
    for direction, order in (("before", asc), ("after", desc)):
        block_window = Window.partitionBy(*ROUTE_COLUMNS, "block").orderBy(
            order(micros), order(party_size)
        )
        exclusive_frame, inclusive_frame = (
            block_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
        )
        block_rows = block_rows.withColumns(
            {
                f"other_key_at_{n}": time_before_key_change(n, exclusive_frame)
                for n in sizes
            }
        )
        keys_by_size = (
            when(party_size == size, find_partner_key(size, inclusive_frame))
            for size in sizes
        )
        block_rows = block_rows.withColumn(direction, coalesce(*keys_by_size))

    multiple_keys_marker = when(col("before") != col("after"), _MULTIPLE_KEYS_SENTINEL)
    partner_key = coalesce(multiple_keys_marker, "before", "after").alias("partner_key")
    return block_rows.filter("is_own_block").select(*trip_groups.columns, partner_key)


def trip_recent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing one-hour demand in the pickup cell of each trip in the lake."""
    return add_recent_demand(read_table(spark, data_dir, "lake_trips"))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of trips that could have shared a taxi."""
    return count_shareable_trips(read_table(spark, data_dir, "lake_trips"))

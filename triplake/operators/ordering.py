"""Exact row positions, percentiles and lead values for groups that may not fit in one task.

A window function sorts each window partition in a single task. These operators first split every
group into bands, small contiguous ranges of its sort order. One window then runs over the few
per-band aggregates and another within each band.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lead,
    least,
    lit,
    log2,
    shiftright,
    spark_partition_id,
    when,
)
from pyspark.sql.window import WindowSpec

from triplake.functions.times import month_start
from triplake.functions.values import ColumnOrName
from triplake.operators.lookups import join_lookup
from triplake.workspace import materialize

_BANDS_PER_DOUBLING = 256
# A sequence number's low bits are its offset in a band; the next are the band's offset in a group.
_SERIAL_BAND_BITS = 16
_SERIAL_GROUP_BITS = 20


def magnitude_band(value: ColumnOrName) -> Column:
    """Map a positive number to an order-preserving logarithmic band about 0.3% wide."""
    return floor(log2(value) * _BANDS_PER_DOUBLING)


def with_range_bands(df: DataFrame, *order_cols: str) -> DataFrame:
    """Materialize `df` with a `band` that increases with `order_cols`, which must have no ties.

    Bands are range partition IDs, so they stay balanced even when the values are skewed.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("band", spark_partition_id())
    )


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    band: Column,
    order_cols: Sequence[ColumnOrName],
    weight: Column | None = None,
    range_filter: Callable[[Column, Column, Column], Column] | None = None,
) -> DataFrame:
    """Add each row's zero-based `position` in its group, and the `group_size`.

    Rows are sorted by `band` and then `order_cols`, and each occupies `weight` positions. The
    optional `range_filter(first, last, group_size)` selects which position ranges to keep. Rows
    outside them are dropped, and bands entirely outside them are pruned before sorting.

    `df` is scanned twice, so it should be materialized or cheap to compute.
    """
    weight = lit(1) if weight is None else weight
    banded = df.withColumn("_band", band)
    group_window = Window.partitionBy(*group_cols)
    size, start = col("_size"), col("_start")
    bands = (
        banded.groupBy(*group_cols, "_band")
        .agg(F.sum(weight).alias("_size"))
        .withColumn("_start", F.sum(size).over(group_window.orderBy("_band")) - size)
        .withColumn("group_size", F.sum(size).over(group_window))
    )
    if range_filter:
        bands = bands.filter(range_filter(start, start + size - 1, col("group_size")))

    running_window = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = join_lookup(
        banded, bands.drop("_size"), [*group_cols, "_band"]
    ).withColumn("position", start + F.sum(weight).over(running_window) - weight)
    if range_filter:
        position = col("position")
        ranked = ranked.filter(
            range_filter(position, position + weight - 1, col("group_size"))
        )
    return ranked.drop("_band", "_start")


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's `group_size` and one column per named quantile of `value_col`.

    Values must be positive and finite. Each percentile is linearly interpolated at position
    quantile * (size - 1). The built-in `percentile` would collect a group's values in one task.
    """

    def target_position(quantile: float, size: Column) -> Column:
        return quantile * (size - 1)

    def overlaps_target(first: Column, last: Column, size: Column) -> Column:
        targets = [target_position(quantile, size) for quantile in quantiles.values()]
        return reduce(
            or_, ((floor(pos) <= last) & (ceil(pos) >= first) for pos in targets)
        )

    histogram = materialize(
        df.groupBy(*group_cols, value_col).agg(count("*").alias("_rows"))
    )
    near_targets = with_position(
        histogram,
        group_cols,
        magnitude_band(value_col),
        [value_col],
        col("_rows"),
        overlaps_target,
    )

    def value_at(position: Column) -> Column:
        return F.max(when(col("position") <= position, col(value_col)))

    def interpolate_percentile(quantile: float) -> Column:
        pos = target_position(quantile, col("group_size"))
        lower = value_at(floor(pos))
        upper = value_at(ceil(pos))
        interpolated = lower * (1 - pos % 1) + upper * (pos % 1)
        return least(greatest(interpolated, lower), upper)

    return near_targets.groupBy(*group_cols, "group_size").agg(
        *(
            interpolate_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )


def with_next_time(df: DataFrame, time_col: str, output_col: str) -> DataFrame:
    """Add the next `time_col` value across all of `df`, null for the last. Values must be unique.

    Bands are calendar months, so the global window processes only one row per month.
    """
    banded = df.withColumn("_band", month_start(time_col))
    band_starts = banded.groupBy("_band").agg(F.min(time_col).alias("_first"))
    next_band_starts = band_starts.select(
        "_band", lead("_first").over(Window.orderBy("_band")).alias("_next")
    )
    next_in_band = lead(time_col).over(Window.partitionBy("_band").orderBy(time_col))
    joined = banded.join(next_band_starts, "_band").withColumn(
        output_col, coalesce(next_in_band, "_next")
    )
    return joined.drop("_band", "_next")


def with_running_max(
    df: DataFrame, sequence_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the running maximum of `value_col`, ordered by `sequence_col`, a unique BIGINT."""
    bands = materialize(
        df.groupBy(shiftright(sequence_col, _SERIAL_BAND_BITS).alias("_band"))
        .agg(F.max(value_col).alias("_top"))
        .withColumn("_group", shiftright("_band", _SERIAL_GROUP_BITS))
    )

    def preceding_max(window: WindowSpec) -> Column:
        return F.max("_top").over(window.rowsBetween(Window.unboundedPreceding, -1))

    groups = bands.groupBy("_group").agg(F.max("_top").alias("_top"))
    groups = groups.select(
        "_group", preceding_max(Window.orderBy("_group")).alias("_before")
    )
    max_in_group = preceding_max(Window.partitionBy("_group").orderBy("_band"))
    prefix_maxima = bands.join(groups, "_group").select(
        "_band", greatest("_before", max_in_group).alias("_before")
    )
    banded = df.withColumn("_band", shiftright(sequence_col, _SERIAL_BAND_BITS))
    max_in_band = F.max(value_col).over(
        Window.partitionBy("_band").orderBy(sequence_col)
    )
    running_max = greatest("_before", max_in_band).alias(output_col)
    return join_lookup(banded, prefix_maxima, ["_band"]).select(
        *df.columns, running_max
    )

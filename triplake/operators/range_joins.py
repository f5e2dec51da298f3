"""Spatial and temporal range joins.

A predicate such as point-in-box would make Spark use a nested loop join. These joins instead
explode each lookup entry into the slots (grid cell or day buckets) that it overlaps, equi-join
on the slot, and apply the exact predicate to the few resulting candidates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from triplake.functions.geo import Box, Point
from triplake.operators.lookups import join_lookup

# Slot IDs wrap around, which caps the number of slots even for an unbounded box or period.
_CELLS_PER_DEGREE = 100
_CELLS_PER_AXIS = 128
_DAY_SLOTS = 1024


def _span_sql(first: str, last: str, num_slots: int) -> str:
    """Build SQL for the distinct slots from `first` to `last`; null if the bounds are reversed."""
    span = f"sequence({first}, least({last}, {first} + {num_slots - 1}))"
    return f"IF({first} <= {last}, transform({span}, slot -> pmod(slot, {num_slots})), NULL)"


def _grid_line_sql(degrees: str) -> str:
    return f"int(floor(greatest(least({degrees}, 360), -360) * {_CELLS_PER_DEGREE}))"


def _day_sql(time_col: str) -> str:
    return f"unix_date(date({time_col}))"


def point_slot(point: Point) -> Column:
    """Return a point's slot, which is in the `box_slots` of every box containing the point."""
    x, y = (f"pmod({_grid_line_sql(degrees)}, {_CELLS_PER_AXIS})" for degrees in point)
    return expr(f"{x} * {_CELLS_PER_AXIS} + {y}")


def box_slots(box: Box) -> Column:
    """Return the slots overlapped by a box whose bounds are columns; null if the box is empty."""
    west, east, south, north = map(_grid_line_sql, box)
    xs = _span_sql(west, east, _CELLS_PER_AXIS)
    ys = _span_sql(south, north, _CELLS_PER_AXIS)
    slots = f"flatten(transform({xs}, x -> transform({ys}, y -> x * {_CELLS_PER_AXIS} + y)))"
    is_non_empty = box.contains_sql(Point(box.longitude_min, box.latitude_min))
    return expr(f"IF({is_non_empty}, {slots}, NULL)")


def time_slot(time_col: str) -> Column:
    """Return a timestamp's slot, which is in the `period_slots` of every period containing it."""
    return expr(f"pmod({_day_sql(time_col)}, {_DAY_SLOTS})")


def period_slots(start_col: str, end_col: str) -> Column:
    """Return the slots that a period overlaps. A null end means the period is open-ended."""
    first_day = _day_sql(start_col)
    last_day = f"coalesce({_day_sql(end_col)}, {first_day} + {_DAY_SLOTS})"
    return expr(_span_sql(first_day, last_day, _DAY_SLOTS))


def join_boxes(df: DataFrame, point: Point, boxes: DataFrame) -> DataFrame:
    """Join each row to all `boxes` that contain its `point`, dropping the bounding box columns."""
    box = Box.from_columns()
    boxes_by_slot = boxes.withColumn("_slot", explode(box_slots(box)))
    candidates = join_lookup(
        df.withColumn("_slot", point_slot(point)), boxes_by_slot, ["_slot"]
    )
    return candidates.filter(box.contains(point)).drop("_slot", *Box._fields)


def join_periods(
    df: DataFrame, time_col: str, periods: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each row to all `periods` that contain its `time_col` and match the join keys `on`.

    `starts_at` is inclusive and `ends_at` is exclusive. A null `ends_at` means open-ended.
    """
    periods_by_slot = periods.withColumn(
        "_slot", explode(period_slots("starts_at", "ends_at"))
    )
    candidates = join_lookup(
        df.withColumn("_slot", time_slot(time_col)), periods_by_slot, [*on, "_slot"]
    )
    in_period = f"starts_at <= {time_col} AND (ends_at IS NULL OR {time_col} < ends_at)"
    return candidates.filter(in_period).drop("_slot")

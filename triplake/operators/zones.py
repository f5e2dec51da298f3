"""Spatial joins of points to service zones: by bounding box, polygon and nearest taxi stand."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    struct,
    try_divide,
)

from triplake.functions.geo import (
    EARTH_RADIUS_KM,
    WORLD_BOUNDS,
    Box,
    Point,
    distance_km,
    distance_sql,
)
from triplake.functions.values import is_finite_sql
from triplake.operators.lookups import Lookup, join_lookup
from triplake.operators.range_joins import box_slots, join_boxes, point_slot

STAND = Point("stand_longitude", "stand_latitude")

_MAX_STRIPS = 256
# Number of subdivisions per axis at each level of the hierarchical tile grid.
_TILE_SPLITS = (8, 4, 4)


def with_zone(df: DataFrame, zones: DataFrame, **points: Point) -> DataFrame:
    """For each named point, add the smallest `zone_id` whose box contains it, or null if none does."""
    slots = explode(box_slots(Box.from_columns())).alias("_slot")
    zone_lookup = Lookup(zones.select(slots, "zone_id", *Box._fields))

    def add_zone_column(df: DataFrame, name: str, point: Point) -> DataFrame:
        def matching_zone_id_sql(zone: str) -> str:
            return f"IF({Box.from_columns(zone).contains_sql(point)}, {zone}.zone_id, NULL)"

        indexed = df.withColumn("_slot", point_slot(point))
        joined = zone_lookup.join_best(
            indexed, ["_slot"], matching_zone_id_sql, "_zone"
        )
        return joined.withColumn(name, col("_zone.zone_id")).drop("_slot", "_zone")

    for name, point in points.items():
        df = add_zone_column(df, name, point)
    return df


def join_outlines(df: DataFrame, point: Point, zones: DataFrame) -> DataFrame:
    """Join each row to the `zone_id` of every polygon that contains its `point` (even-odd rule).

    Each polygon is split into latitude strips, about one per vertex. A point inside the bounding
    box is tested only against the few edges that overlap its strip, regardless of polygon size.
    """
    polygons = _prepare_polygons(zones)
    edges = polygons.selectExpr(
        "zone_id",
        "_strip_height",
        """inline(transform(outline, (corner, at) -> struct(
            corner.longitude AS x1,
            corner.latitude AS y1,
            outline[(at + 1) % size(outline)].longitude AS x2,
            outline[(at + 1) % size(outline)].latitude AS y2
        )))""",
    )
    edges_by_strip = (
        edges.withColumn(
            "_strip", explode(sequence(_strip_index("y1"), _strip_index("y2")))
        )
        .groupBy("zone_id", "_strip")
        .agg(collect_list(struct("x1", "y1", "x2", "y2")).alias("_edges"))
    )

    x, y = point
    ray_crosses_edge = f"""(edge.y1 > {y}) <> (edge.y2 > {y})
        AND {x} < edge.x1 + try_divide((edge.x2 - edge.x1) * ({y} - edge.y1), edge.y2 - edge.y1)"""
    candidates = join_boxes(df, point, polygons.drop("outline")).withColumn(
        "_strip", _strip_index(y)
    )
    return (
        join_lookup(candidates, edges_by_strip, ["zone_id", "_strip"])
        .filter(f"size(filter(_edges, edge -> {ray_crosses_edge})) % 2 = 1")
        .select(*df.columns, "zone_id")
    )


def _prepare_polygons(zones: DataFrame) -> DataFrame:
    """Return the valid zone polygons with their bounding box and strip height."""
    is_finite_vertex = " AND ".join(
        is_finite_sql(f"corner.{axis}") for axis in Point._fields
    )
    valid_zones = zones.filter(
        f"size(outline) >= 3 AND forall(outline, corner -> {is_finite_vertex})"
    )
    polygons = valid_zones.select(
        "zone_id",
        "outline",
        array_min("outline.longitude").alias("longitude_min"),
        array_max("outline.longitude").alias("longitude_max"),
        array_min("outline.latitude").alias("latitude_min"),
        array_max("outline.latitude").alias("latitude_max"),
    )
    num_strips = f"least(size(outline), {_MAX_STRIPS})"
    height = expr(
        f"try_divide(latitude_max, {num_strips}) - try_divide(latitude_min, {num_strips})"
    )
    return polygons.withColumn("_strip_height", height).filter("_strip_height > 0")


def _strip_index(latitude: str) -> Column:
    return floor(try_divide(latitude, "_strip_height"))


def get_valid_stands(zones: DataFrame) -> DataFrame:
    """Return the `zone_id` and position of each taxi stand with valid coordinates."""
    return zones.filter(WORLD_BOUNDS.contains(STAND)).select("zone_id", *STAND)


def with_nearest_stand(
    df: DataFrame, point: Point, stands: DataFrame, bounds: Box
) -> DataFrame:
    """Add the `zone_id` of the stand nearest to `point` and its distance in `km`, with no cutoff.

    All points must lie within `bounds`. Ties are broken by the smallest ID. Each point is compared
    only with the stands that could be nearest to some location in its tile.
    """
    grid_size = math.prod(_TILE_SPLITS)

    def tile_index(coordinate: str, low: float, high: float) -> Column:
        return least(
            floor((col(coordinate) - low) / (high - low) * grid_size),
            lit(grid_size - 1),
        )

    def sort_key_sql(stand: str) -> str:
        return f"struct({distance_sql(point, STAND.of(stand))} AS km, {stand}.zone_id AS zone_id)"

    x = tile_index(point.longitude, *bounds[:2])
    y = tile_index(point.latitude, *bounds[2:])
    candidates = _candidate_stands_by_tile(stands, bounds).selectExpr(
        f"bigint(_x * {grid_size} + _y) AS _tile", "zone_id", *STAND
    )
    joined = Lookup(candidates).join_best(
        df.withColumn("_tile", x * grid_size + y), ["_tile"], sort_key_sql, "_stand"
    )
    km = distance_km(point, STAND.of("_stand")).alias("km")
    return joined.select(*df.columns, "_stand.zone_id", km)


def _candidate_stands_by_tile(stands: DataFrame, bounds: Box) -> DataFrame:
    """Repeatedly subdivide `bounds` into tiles, pruning the stands that cannot be nearest in each.

    By the triangle inequality, a stand cannot be nearest anywhere in a tile if another is closer
    to the tile's centre by more than the tile's diagonal.
    """
    width = bounds.longitude_max - bounds.longitude_min
    height = bounds.latitude_max - bounds.latitude_min
    unique_stands = stands.groupBy(*STAND).agg(F.min("zone_id").alias("zone_id"))
    candidates = unique_stands.withColumns({"_x": lit(0), "_y": lit(0)})
    for num_splits in _TILE_SPLITS:
        width = width / num_splits
        height = height / num_splits
        for axis in ("_x", "_y"):
            child_index = expr(
                f"explode(sequence({axis} * {num_splits}, ({axis} + 1) * {num_splits} - 1))"
            )
            candidates = candidates.withColumn(axis, child_index)
        centre = {
            "centre_x": bounds.longitude_min + (col("_x") + 0.5) * width,
            "centre_y": bounds.latitude_min + (col("_y") + 0.5) * height,
        }
        diagonal_km = EARTH_RADIUS_KM * math.radians(math.hypot(width, height))
        candidates = (
            candidates.withColumns(centre)
            .withColumn("km", distance_km(Point(*centre), STAND))
            .withColumn("least_km", F.min("km").over(Window.partitionBy("_x", "_y")))
            .filter(col("km") <= col("least_km") + diagonal_km)
        )
    return candidates

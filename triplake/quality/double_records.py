"""Detect near-duplicate trips: rides recorded under multiple keys, seconds and metres apart.

Each record is a point in five dimensions: time, pickup and drop-off coordinates. Comparing all
nearby records pairwise would be quadratic for a heavily duplicated ride. As in grid-based DBSCAN
(Gan and Tao, 2015), points are instead assigned to cells small enough that any two points in a cell
match. Cells are then merged into groups by increasingly expensive checks, each applied only to
cells that the earlier checks left in different groups:

1. Merge cells that share a face if their representative points match. This connects dense clusters.
2. Merge other nearby cells if the points closest to the opposite cell's centre match each other.
3. Repeatedly bisect the few unresolved pairs until the minimum or maximum distance between their
   bounding boxes is conclusive, or few enough points remain for pairwise comparison.
"""

import math
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    mode,
    struct,
    xxhash64,
)

from triplake.functions.geo import (
    CITY_BOUNDS,
    DROPOFF,
    EARTH_RADIUS_KM,
    PICKUP,
    distance_km,
    haversine_sql,
)
from triplake.functions.times import epoch_micros, timedelta_to_micros
from triplake.functions.values import is_valid_key
from triplake.operators.components import connected_components, with_component
from triplake.operators.filters import filter_city_trips
from triplake.operators.lookups import Lookup, join_lookup
from triplake.operators.salting import find_hot_keys, salted_join
from triplake.operators.trips import drop_null_pickup
from triplake.sources.tables import read_table
from triplake.workspace import leaving_only_result, materialize, release

_AXES = ("micros", *PICKUP, *DROPOFF)

# Side lengths of the blocks used for neighbour search, as multiples of the match radius.
_SCREENING_BLOCK_SIZE = 8
_PAIRING_BLOCK_SIZE = 4

# Compare two point sets pairwise once either has at most this many points.
_SMALL_POINT_COUNT = 32


@dataclass(frozen=True)
class MatchTolerance:
    """Maximum time difference and pickup and drop-off distances for two records to match."""

    time: timedelta
    km: float

    def links(self, a: str, b: str) -> Column:
        """Return whether the points in struct columns `a` and `b` match."""
        return (
            (expr(f"abs({a}.micros - {b}.micros)") <= timedelta_to_micros(self.time))
            & (distance_km(PICKUP.of(a), PICKUP.of(b)) <= self.km)
            & (distance_km(DROPOFF.of(a), DROPOFF.of(b)) <= self.km)
        )

    def box_tests(self, a: str, b: str, farthest: bool) -> list[str]:
        """Build SQL predicates for the time, pickup and drop-off tolerances of boxes `a` and `b`.

        Uses the minimum distance between the boxes, or the maximum if `farthest` is set. The city
        is north of the equator, so a degree of longitude is shortest at the highest latitude.
        """

        def axis_distance_sql(axis: str) -> str:
            left_bound, right_bound = ("high", "low") if farthest else ("low", "high")
            gaps = (
                f"{left}.{left_bound}.{axis} - {right}.{right_bound}.{axis}"
                for left, right in ((a, b), (b, a))
            )
            return f"greatest({', '.join(gaps)}, 0)"

        predicates = [
            f"{axis_distance_sql('micros')} <= {timedelta_to_micros(self.time)}"
        ]
        for lon, lat in (PICKUP, DROPOFF):
            latitudes = (
                f"{box}.{'low' if farthest else 'high'}.{lat}" for box in (a, b)
            )
            predicates.append(
                f"{haversine_sql(axis_distance_sql(lon), axis_distance_sql(lat), *latitudes)} <= {self.km!r}D"
            )
        return predicates

    def may_link(self, a: str, b: str) -> Column:
        """Return a predicate that, when false, rules out any match between boxes `a` and `b`."""
        return expr(" AND ".join(self.box_tests(a, b, farthest=False)))

    def must_link(self, a: str, b: str) -> Column:
        """Return whether every point in box `a` is guaranteed to match every point in box `b`."""
        return expr(" AND ".join(self.box_tests(a, b, farthest=True)))

    def reach(self) -> dict[str, float]:
        """Return the match radius per axis, padded to be an upper bound anywhere in the city."""
        return self._extents(1.001, 1.001, CITY_BOUNDS.latitude_max)

    def cell_sides(self) -> dict[str, float]:
        """Return the cell size per axis, chosen so that cell diagonals are within tolerance."""
        return self._extents(0.999, 0.7, CITY_BOUNDS.latitude_min)

    def _extents(
        self, time_factor: float, km_factor: float, latitude: float
    ) -> dict[str, float]:
        lat_deg = math.degrees(km_factor * self.km / EARTH_RADIUS_KM)
        lon_deg = lat_deg / math.cos(math.radians(latitude))
        return dict(
            zip(
                _AXES,
                (
                    time_factor * timedelta_to_micros(self.time),
                    lon_deg,
                    lat_deg,
                    lon_deg,
                    lat_deg,
                ),
            )
        )


STANDARD_TOLERANCE = MatchTolerance(timedelta(seconds=5), km=0.025)


@leaving_only_result
def group_double_records(
    trips: DataFrame, tolerance: MatchTolerance = STANDARD_TOLERANCE
) -> DataFrame:
    """Return each `key` that has a near-duplicate, with its group's minimum key and key count."""
    points = materialize(_find_candidate_points(trips, tolerance))
    cells = materialize(_summarise_cells(points))

    hot_cells = find_hot_keys(points, ["cell"])
    intra_cell_edges = salted_join(points, cells, ["cell"], hot_cells, []).select(
        "key", "leader.key"
    )
    groups = connected_components(
        intra_cell_edges.union(_link_adjacent_cells(cells, tolerance))
    )
    pairs = materialize(_find_candidate_cell_pairs(cells, groups, tolerance))
    merged_groups = _merge_groups(
        _facing_points(pairs, points, hot_cells, tolerance), tolerance
    )
    groups = with_component(groups, "component", merged_groups)

    group_stats = groups.groupBy("component").agg(
        F.min("node").alias("group_key"), count("*").alias("group_size")
    )
    duplicates = join_lookup(
        groups, group_stats.filter("group_size > 1"), ["component"]
    )
    return duplicates.selectExpr("node AS key", "group_key", "group_size")


def _block_sql(position: str, radius: float, margin: float, block_size: int) -> str:
    return f"floor(({position} / {radius!r}D + {margin}D) / {block_size})"


def _with_block(
    rows: DataFrame, low: str, high: str, block_size: int, tolerance: MatchTolerance
) -> DataFrame:
    """Explode each box from `low` to `high` into one row per `block` within half the match radius."""
    for axis, radius in tolerance.reach().items():
        first_block = _block_sql(f"{low}.{axis}", radius, -0.5, block_size)
        last_block = _block_sql(f"{high}.{axis}", radius, 0.5, block_size)
        rows = rows.withColumn(
            f"block_{axis}", expr(f"explode(sequence({first_block}, {last_block}))")
        )
    return rows.withColumn("block", xxhash64(*(f"block_{axis}" for axis in _AXES)))


def _find_candidate_points(trips: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return the distinct `key`, `point` and `cell` of records that share a block with another."""
    records = drop_null_pickup(filter_city_trips(trips)).filter(is_valid_key())
    points = records.withColumn("micros", epoch_micros("pickup_datetime")).select(
        "key", struct(*_AXES).alias("point")
    )
    block_points = _with_block(
        points, "point", "point", _SCREENING_BLOCK_SIZE, tolerance
    )
    shared_blocks = (
        block_points.groupBy("block").count().filter("count > 1").select("block")
    )
    cell_sizes = tolerance.cell_sides()
    cell_indices = (
        floor(col(f"point.{axis}") / cell_sizes[axis]).alias(axis) for axis in _AXES
    )
    candidates = (
        join_lookup(block_points, shared_blocks, ["block"], "left_semi")
        .select("key", "point")
        .distinct()
    )
    return candidates.withColumn("cell", struct(*cell_indices))


def _summarise_cells(points: DataFrame) -> DataFrame:
    """Return each cell's bounding box and representative (`leader`), its minimum-key record."""
    return points.groupBy("cell").agg(
        F.min(struct("key", "point")).alias("leader"),
        struct(*(F.min(f"point.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(f"point.{axis}").alias(axis) for axis in _AXES)).alias("high"),
    )


def _link_adjacent_cells(cells: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return the key pairs of matching representatives in cells adjacent along one axis."""
    next_cells = (
        col("cell").withField(axis, col(f"cell.{axis}") + 1) for axis in _AXES
    )
    neighbours = cells.select(explode(array(*next_cells)), "leader").toDF("cell", "a")
    return (
        neighbours.join(cells.selectExpr("cell", "leader AS b"), "cell")
        .filter(tolerance.links("a.point", "b.point"))
        .select("a.key", "b.key")
    )


def _find_candidate_cell_pairs(
    cells: DataFrame, groups: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return cell pairs (`a`, `b`) that are in different `groups` but close enough to match.

    The number of cells per block is bounded regardless of its record count. Cells in a block's
    largest group are never compared with each other.
    """
    grouped_cells = with_component(
        cells.withColumn("group", col("leader.key")), "group", groups
    )
    # Two cells can share several blocks. To avoid duplicate pairs, use only the first shared
    # block: along each axis, it is the first block of at least one of the cells.
    overhang_mask_sql = " + ".join(
        f"IF(block_{axis} > {_block_sql(f'low.{axis}', radius, -0.5, _PAIRING_BLOCK_SIZE)}, {2**bit}, 0)"
        for bit, (axis, radius) in enumerate(tolerance.reach().items())
    )
    largest_group = mode("group", deterministic=True).over(Window.partitionBy("block"))
    block_cells = (
        _with_block(grouped_cells, "low", "high", _PAIRING_BLOCK_SIZE, tolerance)
        .select(
            "block", *grouped_cells.columns, expr(overhang_mask_sql).alias("overhang")
        )
        .withColumn("in_largest", col("group") == largest_group)
    )
    left, right = (
        block_cells.select("block", struct("*").alias(side)) for side in "ab"
    )
    return (
        left.filter("NOT a.in_largest")
        .join(right.hint("merge"), "block")
        .filter("a.overhang & b.overhang = 0 AND (b.in_largest OR a.group < b.group)")
        .filter(tolerance.may_link("a", "b"))
        .select("a", "b")
    )


def _facing_points(
    pairs: DataFrame, points: DataFrame, hot_cells: list[int], tolerance: MatchTolerance
) -> DataFrame:
    """For each cell `pair`, return the points within tolerance of the other cell's bounding box."""
    pair_sides = pairs.selectExpr(
        "array(a.cell, b.cell) AS pair",
        "a.group AS group_a",
        "b.group AS group_b",
        "stack(2, true, a.cell, b, false, b.cell, a) AS (in_a, cell, other)",
    )
    squared_distance_sql = " + ".join(
        f"pow((point.{axis} - (other.low.{axis} + other.high.{axis}) / 2) / {radius!r}D, 2)"
        for axis, radius in tolerance.reach().items()
    )
    return (
        salted_join(points, pair_sides, ["cell"], hot_cells, [])
        .withColumn("own", expr("struct(point AS low, point AS high)"))
        .filter(tolerance.may_link("own", "other"))
        .selectExpr(
            "pair",
            "group_a",
            "group_b",
            "in_a",
            "point",
            f"{squared_distance_sql} AS off_centre",
        )
    )


def _merge_groups(candidate_points: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return the connected components of groups linked by matches in `candidate_points`."""
    nearest_points = candidate_points.groupBy("pair", "group_a", "group_b").agg(
        expr("min_by(point, IF(in_a, off_centre, NULL)) AS a"),
        expr("min_by(point, IF(in_a, NULL, off_centre)) AS b"),
        expr("count(*) > 2 AS has_more_points"),
    )
    tested_pairs = materialize(
        nearest_points.withColumn("linked", tolerance.links("a", "b"))
    )
    components = connected_components(
        tested_pairs.filter("linked").select("group_a", "group_b")
    )

    unresolved_pairs = tested_pairs.filter("NOT linked AND has_more_points")
    for group_column in ("group_a", "group_b"):
        unresolved_pairs = with_component(unresolved_pairs, group_column, components)
    disconnected_pairs = Lookup(
        unresolved_pairs.filter("group_a <> group_b").select("pair")
    )
    if disconnected_pairs.is_empty:
        return components
    edges = _test_all_points(
        disconnected_pairs.join_to(candidate_points, ["pair"], "left_semi"), tolerance
    )
    return connected_components(components.union(edges))


def _test_all_points(
    candidate_points: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return the groups of each cell pair that has at least one pair of matching points.

    Each cell pair starts as one subproblem (`part`). If its bounding boxes are inconclusive, both
    sides are bisected to give four subproblems, most of which are pruned in the next iteration.
    """
    rows = candidate_points.selectExpr(
        "struct(pair, group_a, group_b, '' AS cuts) AS part", "in_a", "point"
    )
    rows = materialize(rows.distinct())
    edge_batches = []
    while True:
        parts = rows.groupBy("part").agg(
            _bounding_box("in_a").alias("a"), _bounding_box("NOT in_a").alias("b")
        )
        min_size = least("a.size", "b.size")
        parts = materialize(parts.filter((min_size > 0) & tolerance.may_link("a", "b")))
        all_match = tolerance.must_link("a", "b")
        is_small = min_size <= _SMALL_POINT_COUNT
        small_parts = parts.filter(~all_match & is_small).selectExpr(
            "part", "a.size < b.size AS few_in_a"
        )
        pairwise_matches = _compare_points(
            join_lookup(rows, small_parts, ["part"]), tolerance
        )
        matched_parts = parts.filter(all_match).select("part").union(pairwise_matches)
        edge_batches.append(
            materialize(matched_parts.select("part.group_a", "part.group_b").distinct())
        )

        unresolved_parts = Lookup(parts.filter(~all_match & ~is_small))
        if unresolved_parts.is_empty:
            return reduce(DataFrame.union, edge_batches)
        previous_rows = rows
        rows = materialize(
            _bisect_pairs(unresolved_parts.join_to(rows, ["part"]), tolerance)
        )
        release(previous_rows)


def _bounding_box(predicate: str) -> Column:
    """Aggregate points satisfying `predicate` into `low` and `high` corners and a count (`size`)."""
    low, high = (
        ", ".join(
            f"{agg_func}(point.{axis}) FILTER (WHERE {predicate}) AS {axis}"
            for axis in _AXES
        )
        for agg_func in ("min", "max")
    )
    return expr(
        f"struct(struct({low}) AS low, struct({high}) AS high, count_if({predicate}) AS size)"
    )


def _compare_points(rows: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return the parts with a match, found by joining the smaller side's points to the larger side."""
    smaller_side = (
        rows.filter("in_a = few_in_a")
        .groupBy("part")
        .agg(collect_list("point").alias("few"))
    )
    pairs = join_lookup(rows.filter("in_a <> few_in_a"), smaller_side, ["part"])
    pairs = pairs.withColumn("other", explode("few"))
    return pairs.filter(tolerance.links("point", "other")).select("part")


def _bisect_pairs(rows: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Bisect both sides of each part and pair each half with both halves of the other side.

    Points that cannot match the other side are dropped. Each side is split on its longest axis
    among those not already guaranteed to be within tolerance.
    """
    time_sql, pickup_sql, dropoff_sql = tolerance.box_tests("a", "b", farthest=True)
    within_tolerance = dict(
        zip(_AXES, (time_sql, pickup_sql, pickup_sql, dropoff_sql, dropoff_sql))
    )
    split_exprs = (f"""struct(
            IF({within_tolerance[axis]}, 0, (own.high.{axis} - own.low.{axis}) / {radius!r}D) AS length,
            point.{axis} - own.low.{axis} > own.high.{axis} - point.{axis} AS upper
        )""" for axis, radius in tolerance.reach().items())
    candidate_points = rows.selectExpr(
        "*",
        "IF(in_a, a, b) AS own",
        "IF(in_a, b, a) AS other",
        "struct(point AS low, point AS high) AS spot",
    ).filter(tolerance.may_link("spot", "other"))
    bisected = candidate_points.selectExpr(
        "*",
        f"int(greatest({', '.join(split_exprs)}).upper) AS half",
        "explode(array(0, 1)) AS opposite",
    )
    split_path = expr(
        "concat(part.cuts, IF(in_a, 2 * half + opposite, 2 * opposite + half))"
    )
    return bisected.select(
        col("part").withField("cuts", split_path).alias("part"), "in_a", "point"
    )


def double_recorded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of keys in the lake that represent the same ride and inflate daily metrics."""
    return group_double_records(read_table(spark, data_dir, "lake_trips"))

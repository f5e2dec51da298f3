"""Cluster pickups to find candidate taxi waiting spots."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    lit,
    max_by,
    sqrt,
)
from pyspark.sql.types import DoubleType, IntegerType, LongType

from triplake.functions.geo import PICKUP, grid_cell
from triplake.operators.filters import filter_city_pickups
from triplake.schema import build_schema
from triplake.sources.parquet import create_small_df
from triplake.sources.tables import read_table
from triplake.workspace import materialize_with_metrics

# Kilometres per degree of longitude and latitude; the city is small enough to treat as planar.
KM_PER_DEGREE = (84.25, 111.19)

_TILES_PER_DEGREE = 1000

_CLUSTER_SCHEMA = build_schema(
    cluster_id=IntegerType(),
    centre_longitude=DoubleType(),
    centre_latitude=DoubleType(),
    pickups=LongType(),
    squared_km=DoubleType(),
)

Centre = tuple[float, float]


def cluster_pickups(
    trips: DataFrame, k: int = 20, tolerance_km: float = 0.1
) -> DataFrame:
    """Find k-means centres of the city's pickups, each within `tolerance_km` of its cluster mean.

    Most iterations run on weighted tiles of about 100 m, whose count is bounded by the grid. The
    centres are then checked against the individual pickups and refined if needed. The result has
    fewer than `k` clusters only if there are fewer than `k` distinct points.
    """
    pickups = filter_city_pickups(trips).select(*PICKUP)
    centres = _fit_centres_on_tiles(pickups, k, tolerance_km / 10)
    clusters = []
    while centres:
        clusters = _assign_to_centres(pickups, centres)
        # Seed missing centres at the farthest points of the clusters with the most squared error.
        splittable = sorted(
            (row for row in clusters if row.is_spread), key=lambda row: -row.squared_km
        )
        new_centres = [tuple(row.farthest) for row in splittable[: k - len(clusters)]]
        converged = all(row.shift_km < tolerance_km for row in clusters)
        if converged and not new_centres and len(clusters) == len(centres):
            break
        centres = sorted({*(tuple(row.mean) for row in clusters), *new_centres})
    rows = [
        (row.id, *centres[row.id - 1], row.pickups, row.squared_km) for row in clusters
    ]
    return create_small_df(trips.sparkSession, rows, _CLUSTER_SCHEMA)


def _fit_centres_on_tiles(
    pickups: DataFrame, k: int, tolerance_km: float
) -> list[Centre]:
    position = array(*(avg(name) * km for name, km in zip(PICKUP, KM_PER_DEGREE)))
    tiles = pickups.groupBy(*grid_cell(PICKUP, _TILES_PER_DEGREE)).agg(
        position.alias("position"), count("*").alias("weight")
    )
    tiles, metrics = materialize_with_metrics(tiles, count=count("*"))
    if not metrics["count"]:
        return []
    k_means = KMeans(k=k, weightCol="weight", tol=tolerance_km, maxIter=100, seed=0)
    model = k_means.fit(tiles.withColumn("features", array_to_vector("position")))
    return sorted(
        {tuple((centre / KM_PER_DEGREE).tolist()) for centre in model.clusterCenters()}
    )


def _assign_to_centres(pickups: DataFrame, centres: list[Centre]) -> list[Row]:
    """Assign each pickup to its nearest centre and return statistics for each non-empty cluster."""
    x, y = map(col, PICKUP)
    lon_scale, lat_scale = KM_PER_DEGREE

    def squared_km(longitude, latitude, centre):
        dx = (longitude - centre[0]) * lon_scale
        dy = (latitude - centre[1]) * lat_scale
        return dx * dx + dy * dy

    assignments = (
        pickups.withColumn(
            "distances", array(*(squared_km(x, y, centre) for centre in centres))
        )
        .withColumn("squared_km", array_min("distances"))
        .withColumn("id", array_position("distances", col("squared_km")).cast("int"))
    )
    assigned_centre = element_at(lit([list(centre) for centre in centres]), col("id"))
    clusters = assignments.groupBy("id").agg(
        count("*").alias("pickups"),
        F.sum("squared_km").alias("squared_km"),
        array(avg(x), avg(y)).alias("mean"),
        sqrt(squared_km(avg(x), avg(y), assigned_centre)).alias("shift_km"),
        array(max_by(x, "squared_km"), max_by(y, "squared_km")).alias("farthest"),
        ((F.min(x) < F.max(x)) | (F.min(y) < F.max(y))).alias("is_spread"),
    )
    return sorted(clusters.collect())


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twenty candidate taxi waiting spots, based on all pickups in the lake."""
    return cluster_pickups(read_table(spark, data_dir, "lake_trips"))

"""Unsupervised anomaly scoring for trips.

Each feature (aspect) of a trip is binned, and bin frequencies are computed from the lake,
conditional on a context: fare given distance, distance given pickup area, and so on. If only one
trip in 2^n falls in a bin that rare, the feature has a surprisal of n bits. Fare and passenger
count add one bit for each factor of two between their bin and the modal bin.

The score is the L2 norm of the surprisals, so one extreme anomaly outweighs several mild ones.
It builds on the histogram-based outlier score (Goldstein and Dengel, 2012).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log2,
    max_by,
    sign,
    sqrt,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from triplake.functions.geo import (
    CITY_BOUNDS,
    CITY_TIME_ZONE,
    DROPOFF,
    PICKUP,
    Point,
    encode_cell_id,
    distance_km,
    grid_cell,
)
from triplake.functions.times import local_hour_of_week, month_start
from triplake.functions.values import is_finite
from triplake.operators.lookups import Lookup, join_lookup
from triplake.operators.ordering import with_position
from triplake.schema import STORED_COLUMNS
from triplake.sources.tables import read_table
from triplake.workspace import materialize

# Maps each feature to the feature it is conditioned on, if any.
ASPECTS = {
    "fare": "distance",
    "distance": "pickup",
    "pickup": None,
    "dropoff": None,
    "month": None,
    "hour": None,
    "party": None,
}

_MAGNITUDE_ASPECTS = ("fare", "party")
_BINS_PER_DOUBLING = 3
_BANDS_PER_BIT = 100
_UNKNOWN_BIN = -(2**62)
_BIN_KEY = ("aspect", "context", "bin")


def _log_scale_bin(column: str) -> Column:
    """Bin a numeric column on a signed log scale."""
    log_magnitude = expr(f"log2(1 + abs(double({column})))")
    return when(
        is_finite(column), sign(column) * ceil(_BINS_PER_DOUBLING * log_magnitude)
    )


def _area_bin(point: Point) -> Column:
    return when(CITY_BOUNDS.contains(point), encode_cell_id(*grid_cell(point, 10)))


def _with_bins(trips: DataFrame) -> DataFrame:
    """Add a bin column for each feature. Its cardinality does not grow with the trip count."""
    bins = {
        "fare": _log_scale_bin("fare_amount"),
        "distance": _log_scale_bin("km"),
        "pickup": _area_bin(PICKUP),
        "dropoff": _area_bin(DROPOFF),
        "month": unix_date(month_start("pickup_datetime")),
        "hour": local_hour_of_week("pickup_datetime", CITY_TIME_ZONE),
        "party": _log_scale_bin("passenger_count"),
    }
    unknown = lit(_UNKNOWN_BIN)
    return trips.withColumn("km", distance_km()).withColumns(
        {feature: coalesce(bins[feature].cast("long"), unknown) for feature in ASPECTS}
    )


def _bin_key(feature: str) -> list[Column]:
    context = col(ASPECTS[feature]) if ASPECTS[feature] else lit(_UNKNOWN_BIN)
    values = (lit(feature), context, col(feature))
    return [value.alias(name) for name, value in zip(_BIN_KEY, values)]


def compute_surprisals(trips: DataFrame) -> Lookup:
    """Compute the surprisal in `bits` for each observed `aspect`, `context` and `bin`."""
    keys = array(*(struct(*_bin_key(feature)) for feature in ASPECTS))
    counts = _with_bins(trips).select(inline(keys)).groupBy(*_BIN_KEY).count()
    window = Window.partitionBy("aspect", "context")
    inverse_tail_prob = F.sum("count").over(window) / F.sum("count").over(
        window.orderBy("count")
    )
    magnitude = when(
        col("aspect").isin(*_MAGNITUDE_ASPECTS) & (col("bin") != _UNKNOWN_BIN),
        col("bin"),
    )
    mode = max_by(magnitude, struct("count", "bin")).over(window)
    bits = log2(inverse_tail_prob) + zeroifnull(
        F.abs(magnitude - mode) / _BINS_PER_DOUBLING
    )
    return Lookup(counts.select(*_BIN_KEY, bits.alias("bits")))


def _with_scores(trips: DataFrame, surprisals: Lookup) -> DataFrame:
    binned = _with_bins(trips)
    for feature in ASPECTS:
        joined = surprisals.join_to(
            binned.select("*", *_bin_key(feature)), _BIN_KEY, "left"
        )
        binned = joined.withColumnRenamed("bits", f"{feature}_bits").drop(*_BIN_KEY)

    bit_cols = {feature: col(f"{feature}_bits") for feature in ASPECTS}
    max_bits = greatest(*bit_cols.values())
    reason = coalesce(
        *(when(bits == max_bits, feature) for feature, bits in bit_cols.items())
    )
    score = sqrt(sum(bits * bits for bits in bit_cols.values()))
    return binned.select(*trips.columns, score.alias("score"), reason.alias("reason"))


def rank_anomalies(trips: DataFrame) -> DataFrame:
    """Return every trip with its `score`, top contributing feature (`reason`) and `rank`.

    The most anomalous trip has rank 1, and equal scores share a rank. Ranks are computed from
    per-score counts to avoid sorting the trips.
    """
    trips = trips.select(*STORED_COLUMNS)
    scored = materialize(_with_scores(trips, compute_surprisals(trips)))
    counts = materialize(scored.groupBy("score").count())
    bucket = -floor(col("score") * _BANDS_PER_BIT)
    positions = with_position(counts, [], bucket, [desc("score")], col("count"))
    ranks = positions.select("score", (col("position") + 1).alias("rank"))
    return join_lookup(scored, ranks, ["score"], "left").select(*scored.columns, "rank")


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored trips by anomalies in fare, distance, time, location and passenger count."""
    return rank_anomalies(read_table(spark, data_dir, "lake_trips"))

"""Version history (SCD Type 2) of trip corrections, used to reproduce earlier results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, struct

from triplake.functions.values import is_valid_key
from triplake.operators.messages import order_columns, valid_trips
from triplake.operators.ordering import with_range_bands
from triplake.schema import STORED_COLUMNS
from triplake.sources.parquet import write_new_table
from triplake.sources.tables import read_table
from triplake.workspace import materialize, release, scratch_folder


def build_version_history(messages: DataFrame) -> DataFrame:
    """Return one row per `version` of each valid key.

    A version is a run of consecutive valid messages with the same trip values. It is current from
    its first message until the first message of the next version. Runs are detected within evenly
    sized range bands, and only boundary rows are compared across bands, so no single task has to
    process all messages of a hot key.
    """
    order_by = order_columns(messages)
    trips = valid_trips(messages).filter(is_valid_key())
    sort_key = struct(*dict.fromkeys([*order_by, "topic_offset", "sent_at"])).alias(
        "sent"
    )
    decoded = materialize(
        trips.select("key", sort_key, struct(*STORED_COLUMNS[1:]).alias("trip"))
    )
    banded = with_range_bands(decoded, "key", "sent")

    band_window = Window.partitionBy("key", "band").orderBy("sent")
    runs = materialize(
        banded.withColumn("changed", col("trip") != lag("trip").over(band_window))
        .withColumn("run", count_if("changed").over(band_window))
        .groupBy("key", "band", "run")
        .agg(
            F.min(struct("sent", "trip")).alias("opening"), count("*").alias("messages")
        )
    )
    release(decoded, banded)

    key_window = Window.partitionBy("key").orderBy("band")
    is_new_version = ~col("first.trip").eqNullSafe(lag("last.trip").over(key_window))
    band_offsets = (
        runs.groupBy("key", "band")
        .agg(
            *map(
                expr,
                (
                    "min(opening) AS first",
                    "max(opening) AS last",
                    "max(run) AS changes",
                ),
            )
        )
        .withColumn("opened", col("changes") + is_new_version.cast("int"))
        .select(
            "key",
            "band",
            (F.sum("opened").over(key_window) - col("changes")).alias("start"),
        )
    )
    versions = (
        runs.join(band_offsets, ["key", "band"])
        .groupBy("key", expr("int(start + run) AS version"))
        .agg(F.min("opening").alias("opening"), F.sum("messages").alias("messages"))
    )
    next_versions = versions.selectExpr(
        "key", "version - 1 AS version", "opening.sent AS closing"
    )
    return versions.join(next_versions, ["key", "version"], "left").selectExpr(
        "key",
        "version",
        "opening.sent.topic_offset AS from_offset",
        "closing.topic_offset AS to_offset",
        "opening.sent.sent_at AS valid_from",
        "closing.sent_at AS valid_to",
        "messages",
        "opening.trip.*",
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each trip in the topic, with its validity interval."""
    history = build_version_history(read_table(spark, data_dir, "trip_messages"))
    return write_new_table(history, scratch_folder(spark, "history"))

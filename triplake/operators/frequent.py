"""Find frequent values (heavy hitters) without shuffling the input rows."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# A sketch that tracks k items has a count error of at most 7 / k of the row count.
_SKETCH_SIZE_FACTOR = 28
# Merge sketches in this many groups first, so no single task receives one from every scan task.
_MERGE_GROUPS = 256


def find_frequent_values(df: DataFrame, value: Column, min_support: float) -> DataFrame:
    """Return each `item` of `value` in at least `min_support` of the rows, with its `count`.

    Counts are estimated by a frequent-items sketch, accurate to a quarter of that fraction, so
    items with as little as half of `min_support` may also be returned.
    """
    sketch_size = lit(math.ceil(_SKETCH_SIZE_FACTOR / min_support))
    top_items = call_function("approx_top_k", value, sketch_size, sketch_size)
    partial_counts = (
        df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(count("*").alias("rows"), top_items.alias("commonest"))
        .withColumn("all_rows", F.sum("rows").over(Window.partitionBy()))
    )
    return (
        partial_counts.select("all_rows", inline("commonest"))
        .groupBy("all_rows", "item")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= 0.75 * min_support * col("all_rows"))
        .drop("all_rows")
    )

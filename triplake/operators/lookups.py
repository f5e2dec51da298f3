"""Join a large table or stream to a lookup table, choosing the strategy from its measured size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from triplake.functions.values import name_sql
from triplake.operators.salting import explode_salts, row_salt
from triplake.workspace import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.triplake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def _bytes_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        field_bytes = (
            _bytes_sql(f"{value}.{name_sql(field.name)}", field.dataType)
            for field in data_type
        )
        return " + ".join(["16", *field_bytes])
    if isinstance(data_type, ArrayType):
        element_bytes = _bytes_sql("element", data_type.elementType)
        return f"16 + coalesce(aggregate({value}, 0L, (bytes, element) -> bytes + {element_bytes}), 0)"
    return "8"


def estimate_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `df` in bytes."""
    row_bytes = " + ".join(
        _bytes_sql(name_sql(field.name), field.dataType) for field in df.schema
    )
    return expr(f"coalesce(sum(16L + {row_bytes}), 0)")


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a size from `estimate_table_bytes` is within the broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def join_hint(spark: SparkSession, size_bytes: int) -> str:
    """Return the join strategy hint for a table, given its size from `estimate_table_bytes`."""
    return "broadcast" if fits_broadcast(spark, size_bytes) else "merge"


class Lookup:
    """A lookup table that is usually, but not always, small. It is materialized and measured once.

    Within the broadcast limit it is broadcast, so the other side of a join is not shuffled.
    Above the limit both sides are shuffled, and skewed keys are handled by adaptive query
    execution (AQE), or by salting where AQE does not apply.
    """

    def __init__(self, df: DataFrame):
        self.table, metrics = materialize_with_metrics(
            df, size=estimate_table_bytes(df)
        )
        self.is_empty = metrics["size"] == 0
        self.is_small = fits_broadcast(df.sparkSession, metrics["size"])

    def join_to(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `df`, as the left side, to this lookup table."""
        df, lookup_df, join_keys = self._sides(df, on, salted=df.isStreaming)
        return df.join(lookup_df, join_keys, how).drop("_salt")

    def join_best(
        self,
        df: DataFrame,
        on: Sequence[str],
        rank_sql: Callable[[str], str],
        output_col: str,
    ) -> DataFrame:
        """Add the lowest-ranked lookup entry for each row's join key as the struct `output_col`.

        `rank_sql(entry)` may reference the row's columns. It must be null for non-matching entries
        and unique among matching ones. An anti-join drops every candidate that has a lower-ranked
        alternative, which avoids the need for a row ID or an aggregation.
        """
        df, lookup_df, join_keys = self._sides(df, on, salted=True)

        def join_entries(
            left: DataFrame, alias: str, condition: str, how: str
        ) -> DataFrame:
            keys_match = " AND ".join(f"{key} = {alias}.{key}" for key in join_keys)
            entries = lookup_df.select(struct("*").alias(alias))
            return left.join(entries, expr(f"{keys_match} AND {condition}"), how)

        candidates = join_entries(
            df, output_col, f"{rank_sql(output_col)} IS NOT NULL", "left"
        )
        best_matches = join_entries(
            candidates,
            "_rival",
            f"{rank_sql('_rival')} < {rank_sql(output_col)}",
            "left_anti",
        )
        return best_matches.drop("_salt")

    def _sides(
        self, df: DataFrame, on: Sequence[str], salted: bool
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        if self.is_small or not salted:
            return (
                df,
                self.table.hint("broadcast" if self.is_small else "merge"),
                list(on),
            )
        salted_lookup = self.table.withColumn("_salt", explode_salts(lit(True)))
        return (
            df.withColumn("_salt", row_salt(df)),
            salted_lookup.hint("merge"),
            [*on, "_salt"],
        )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` through a single-use `Lookup`."""
    return Lookup(lookup_df).join_to(df, on, how)

"""Helpers for evaluating expensive columns once and aligning DataFrame schemas."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, unix_micros
from pyspark.sql.types import (
    LongType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
)

from triplake.functions.times import from_epoch_micros, parse_utc_time_millis
from triplake.functions.values import name_sql, to_exact_bigint_sql


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream operations.

    Catalyst pushes a filter through a projection by inlining the projected expression into each
    predicate, which would parse a payload once per filtered field. A filter on the output of a
    generator is not pushed down.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns whose types another writer inferred to `schema`, keeping extra columns last.

    Missing columns and values that cannot be cast become null. Time-zone-aware timestamps and
    timestamp strings are converted to UTC.
    """
    source_types = dict(df.dtypes)

    def cast_field(field: StructField) -> Column:
        name = field.name
        source_type = source_types.get(field.name)
        value = lit(None) if source_type is None else col(name)
        if field.dataType == TimestampNTZType() and source_type == "timestamp":
            value = from_epoch_micros(unix_micros(name))
        elif field.dataType == TimestampNTZType() and source_type == "string":
            value = parse_utc_time_millis(name)
        elif field.dataType == LongType() and source_type in (
            "double",
            "float",
            "string",
        ):
            value = expr(to_exact_bigint_sql(name))
        return value.try_cast(field.dataType).alias(name)

    extra_columns = (name_sql(name) for name in df.columns if name not in schema.names)
    return df.select(*map(cast_field, schema), *extra_columns)


def union_all_columns(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, casting conflicting types to string unless all are numeric."""
    types_by_column = defaultdict(set)
    for field in (field for df in dfs for field in df.schema):
        types_by_column[field.name].add(
            isinstance(field.dataType, NumericType) or field.dataType
        )
    conflicting_columns = {
        name for name, types in types_by_column.items() if len(types) > 1
    }

    def cast_conflicts_to_string(df: DataFrame) -> DataFrame:
        to_cast = conflicting_columns.intersection(df.columns)
        return df.withColumns(
            {name: col(name_sql(name)).cast("string") for name in to_cast}
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name,
        map(cast_conflicts_to_string, dfs) if conflicting_columns else dfs,
    )

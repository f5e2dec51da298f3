"""Encode, decode and validate JSON trip messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    assert_true,
    coalesce,
    col,
    explode_outer,
    expr,
    format_string,
    isnotnull,
    json_object_keys,
    left,
    lit,
    map_filter,
    map_from_entries,
    parse_json,
    size,
    sort_array,
    struct,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.types import StructType

from triplake.functions.geo import PICKUP
from triplake.operators.json_fields import with_json_entries, with_json_fields
from triplake.operators.trips import parse_pickup_time
from triplake.schema import DAY_PARTITION_COLUMNS, TRIP

REQUIRED_FIELDS = ("pickup_datetime", *PICKUP)


def select_trip_schema(*names: str) -> StructType:
    """The trip schema narrowed to the required fields and `names`, for jobs that need no more."""
    return StructType(
        [field for field in TRIP if field.name in (*REQUIRED_FIELDS, *names)]
    )


def order_columns(messages: DataFrame) -> tuple[str, ...]:
    """Return the message ordering columns. Offsets are comparable only within a log or partition."""
    if "topic_partition" in messages.columns:
        return "sent_at", "topic_partition", "partition_offset"
    return ("topic_offset",)


def message_order_key(messages: DataFrame) -> Column:
    """Combine the `order_columns` into one sort key that is greater for later messages."""
    first, *rest = order_columns(messages)
    return struct(first, *rest) if rest else col(first)


def encode(df: DataFrame) -> DataFrame:
    """Serialize each row to a `payload`: a flat JSON object of all columns, including nulls."""
    return df.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("payload")
    )


def decode(messages: DataFrame, schema: StructType = TRIP) -> DataFrame:
    """Parse each `payload` into the columns of `schema` and add an `is_object` flag."""
    decoded = with_json_fields(messages, schema, "_fields")
    is_object = col("_fields").isNotNull().alias("is_object")
    return decoded.select(*messages.columns, is_object, "_fields.*")


def validate(messages: DataFrame, schema: StructType = TRIP) -> DataFrame:
    """Decode messages, parse their pickup time and add a rejection `reason` (null if valid).

    A valid message is a JSON object with a parseable pickup time and numeric pickup coordinates.
    Invalid values in other fields do not cause rejection.
    """
    missing_fields = [name for name in REQUIRED_FIELDS if name not in schema.names]
    if missing_fields:
        raise ValueError(
            f"The message schema lacks the required fields {missing_fields}"
        )
    decoded = decode(messages, schema).withColumn(
        "has_time", isnotnull("pickup_datetime")
    )
    reason = expr("""CASE
        WHEN payload IS NULL OR payload = '' THEN 'empty'
        WHEN NOT is_object THEN 'not_object'
        WHEN NOT has_time THEN 'missing_time'
        WHEN pickup_datetime IS NULL THEN 'bad_time'
        WHEN pickup_longitude IS NULL OR pickup_latitude IS NULL THEN 'missing_place'
    END""")
    return (
        parse_pickup_time(decoded)
        .withColumn("reason", reason)
        .drop("is_object", "has_time")
    )


def is_valid() -> Column:
    """Return a predicate that matches valid messages in the output of `validate`."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def valid_trips(messages: DataFrame, schema: StructType = TRIP) -> DataFrame:
    """Return the valid messages with their decoded fields, stored timestamp and `wall_clock`."""
    return validate(messages, schema).filter(is_valid()).drop("reason")


def fail_on_invalid(validated: DataFrame) -> DataFrame:
    """Pass messages through unchanged, failing the job on the first invalid one."""
    error_message = format_string(
        "Invalid message at offset %s: %s", "topic_offset", "reason"
    )
    return validated.filter(assert_true(is_valid(), error_message).isNull())


def with_unknown_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the top-level fields of `payload` that are not in `schema`.

    `other_names` is a sorted, comma-separated list of their names, and `other_fields` holds them
    as a JSON object. Only payloads with unknown fields are parsed into entries.
    """
    return _with_unknown_entries(messages, schema.names).select(
        *messages.columns,
        array_join("_names", ",").alias("other_names"),
        coalesce(to_json(map_from_entries("_entries")), lit("{}")).alias(
            "other_fields"
        ),
    )


def _with_unknown_entries(messages: DataFrame, known_names: Sequence[str]) -> DataFrame:
    unknown_names = sort_array(
        array_except(json_object_keys("payload"), lit(known_names))
    )
    with_names = messages.withColumn("_names", unknown_names)
    to_parse = with_names.withColumn("_text", when(size("_names") > 0, col("payload")))
    unknown_entries = F.filter(
        "_entries", lambda entry: ~entry["key"].isin(known_names)
    )
    return with_json_entries(to_parse, "_entries", "_text").withColumn(
        "_entries", unknown_entries
    )


def with_extra_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add `extra_fields`, a map from name to JSON text of the fields not in the lake schema.

    A single map absorbs schema drift from producers, so new fields, case changes and type changes
    never alter the lake schema. The map is null if there are no extra fields.
    """
    entries = _with_unknown_entries(messages, [*schema.names, *DAY_PARTITION_COLUMNS])
    json_by_field = transform_values(
        map_from_entries("_entries"), lambda _, value: to_json(value)
    )
    return entries.select(*messages.columns, json_by_field.alias("extra_fields"))


def extra_fields(trips: DataFrame) -> Column:
    """Return the `extra_fields` column of stored `trips`, or null if the lake has never had any."""
    has_column = "extra_fields" in trips.columns
    return col("extra_fields") if has_column else lit(None).cast("map<string, string>")


def json_values(json_text: Column) -> dict[str, Column]:
    """Parse an extra field's JSON text into one column per type, only one of which is non-null."""
    first_char = left(json_text, lit(1))
    return {
        "text_value": when(first_char == '"', parse_json(json_text).cast("string")),
        "number_value": json_text.try_cast("double"),
        "flag_value": when(json_text.isin("true", "false"), json_text == "true"),
        "nested_value": when(first_char.isin("[", "{"), json_text),
    }


def explode_extra_fields(trips: DataFrame) -> DataFrame:
    """Return one row per non-null extra `field` with its `json_values`, or one if a trip has none."""
    non_null_fields = map_filter(
        extra_fields(trips), lambda _, json_text: json_text != "null"
    )
    fields = trips.select(
        "key", "pickup_datetime", explode_outer(non_null_fields).alias("field", "text")
    )
    return fields.withColumns(json_values(col("text"))).drop("text")

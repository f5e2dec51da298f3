"""Strict parsing of JSON payloads with `from_json`.

`from_json` ignores anything after the first JSON value. To detect this, payloads are wrapped in an
envelope, where trailing text either fails the parse or leaves the final `closed` field unread.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, from_json, lit, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
)

from triplake.functions.values import finite_or_null_sql, to_exact_bigint_sql
from triplake.schema import build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_in_envelope(payload_col: str, payload_schema: DataType) -> Column:
    """Parse the payload as `payload_schema` in an envelope. Extract it with `content_sql`."""
    envelope_json = concat(lit('{"content":['), payload_col, lit('],"closed":true}'))
    schema = build_schema(
        content=ArrayType(payload_schema), closed=BooleanType(), corrupt=StringType()
    )
    return from_json(
        when(_is_contained_in_envelope(payload_col), envelope_json),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _is_contained_in_envelope(payload_col: str) -> Column:
    """Check that the payload does not close the envelope's array early.

    If the payload contains `]`, its own hash is appended as a sentinel that it cannot forge. The
    sentinel must then parse as the second array element.
    """
    sentinel = f"string(xxhash64({payload_col}))"
    second_element = (
        f"get_json_object(concat('[', {payload_col}, ',', {sentinel}, ']'), '$[1]')"
    )
    return expr(f"NOT contains({payload_col}, ']') OR {second_element} = {sentinel}")


def content_sql(envelope: str) -> str:
    """Return SQL for the parsed payload. Only meaningful when `is_valid_object_sql` is true."""
    return f"get({envelope}.content, 0)"


def is_valid_object_sql(envelope: str) -> str:
    """Return SQL that checks the payload is exactly one JSON object matching its schema."""
    return f"""({envelope}.closed AND {envelope}.corrupt IS NULL
        AND size({envelope}.content) = 1 AND {content_sql(envelope)} IS NOT NULL) IS TRUE"""


def typed_sql(value: str, target_type: DataType) -> str:
    """Return SQL that converts a field parsed as STRING or DOUBLE to `target_type`."""
    if target_type == DoubleType():
        return finite_or_null_sql(value)
    return to_exact_bigint_sql(value) if target_type == LongType() else value


def typed_variant_sql(value: str, target_type: DataType) -> str:
    """Return SQL that casts a VARIANT field to `target_type`; null on a type mismatch."""
    # `to_json` keeps the quotes around strings, so quoted numbers are not accepted as numeric.
    if target_type == DoubleType():
        return finite_or_null_sql(f"try_cast(to_json({value}) AS DOUBLE)")
    if target_type == LongType():
        return to_exact_bigint_sql(f"to_json({value})")
    return f"try_cast({value} AS {target_type.simpleString()})"


def deduplicate_entries_sql(map_expr: str) -> str:
    """Return SQL for a map's `(key, value)` entries, keeping the last entry for each key."""
    keys = f"map_keys({map_expr})"
    return f"""IF(
        size(array_distinct({keys})) = size({map_expr}),
        map_entries({map_expr}),
        filter(
            map_entries({map_expr}),
            (entry, at) -> NOT array_contains(slice({keys}, at + 2, size({map_expr})), entry.key)
        )
    )"""


def json_type_sql(value: str, variant_schema: str, raw_json: str) -> str:
    """Return SQL for the JSON type of a VARIANT `value`, given its `schema_of_variant`.

    A number is an `integer` if it has no fraction or exponent, so `1.0` is a `float`. VARIANT loses
    the original notation of numbers outside the BIGINT range; `raw_json` is needed only for those.
    """
    return f"""CASE
        WHEN {variant_schema} IS NULL OR {variant_schema} = 'VOID' THEN 'null'
        WHEN {variant_schema} = 'STRING' THEN 'string'
        WHEN {variant_schema} = 'BIGINT' THEN 'integer'
        WHEN {variant_schema} = 'BOOLEAN' THEN 'boolean'
        WHEN {variant_schema} LIKE 'ARRAY%' THEN 'array'
        WHEN {variant_schema} LIKE 'OBJECT%' THEN 'object'
        WHEN abs(try_cast({value} AS DOUBLE)) >= pow(2, 63) AND {raw_json} RLIKE '^-?[0-9]+$'
            THEN 'integer'
        ELSE 'float'
    END"""

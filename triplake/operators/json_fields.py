"""Extract fields from JSON payloads, with or without a schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, schema_of_variant, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from triplake.functions.json_text import (
    content_sql,
    is_valid_object_sql,
    json_type_sql,
    deduplicate_entries_sql,
    parse_in_envelope,
    typed_sql,
    typed_variant_sql,
)
from triplake.functions.values import EXACT_DOUBLE_LIMIT, name_sql
from triplake.operators.columns import with_column_once

# Without this setting, `with_json_entries` rejects payloads with duplicate keys in a nested object.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Maps each target type to the type it is parsed as; all other types are parsed as VARIANT.
_FAST_PARSE_TYPES = {
    StringType(): StringType(),
    DoubleType(): DoubleType(),
    LongType(): DoubleType(),
}
_LENIENT_PARSE_TYPES = {StringType(): StringType()}


def _build_parse_schema(
    schema: StructType, parse_types: dict[DataType, DataType]
) -> StructType:
    return StructType(
        [
            StructField(field.name, parse_types.get(field.dataType, VariantType()))
            for field in schema
        ]
    )


def _fields_sql(
    envelope: str, schema: StructType, parse_types: dict[DataType, DataType]
) -> str:
    def cast_field_sql(field: StructField) -> str:
        convert = typed_sql if field.dataType in parse_types else typed_variant_sql
        name = name_sql(field.name)
        value = convert(f"{content_sql(envelope)}.{name}", field.dataType)
        return f"{value} AS {name}"

    return f"struct({', '.join(map(cast_field_sql, schema))})"


def with_json_fields(
    messages: DataFrame, schema: StructType, output_col: str
) -> DataFrame:
    """Parse `payload` into the struct `output_col` using `schema`; null if not a JSON object.

    DOUBLE fields accept only finite JSON numbers and BIGINT fields only integral ones, including
    `2.0`. Any other value makes that field null without affecting the others. STRING fields
    keep non-string values as JSON text.

    Nearly all payloads match the schema and are parsed once. The rest fall back to a slower,
    lenient parse that distinguishes a type mismatch from malformed JSON.
    """
    long_fields = (
        name_sql(field.name) for field in schema if field.dataType == LongType()
    )
    magnitudes = (
        f"abs({content_sql('_quick')}.{field_name})" for field_name in long_fields
    )
    precision_checks = (
        f"({magnitude} < {EXACT_DOUBLE_LIMIT}) IS NOT FALSE" for magnitude in magnitudes
    )
    fast_parse_ok = " AND ".join([is_valid_object_sql("_quick"), *precision_checks])

    fast_parse = parse_in_envelope(
        "payload", _build_parse_schema(schema, _FAST_PARSE_TYPES)
    )
    lenient_parse = when(
        ~expr(fast_parse_ok),
        parse_in_envelope("payload", _build_parse_schema(schema, _LENIENT_PARSE_TYPES)),
    )
    parsed = messages.withColumn("_quick", fast_parse).withColumn(
        "_lenient", lenient_parse
    )
    # The lambda keeps the rare fallback out of codegen. Otherwise the generated code would be too
    # large for the JVM to compile, halving the speed of the fast path.
    fields = expr(f"""IF(
        {fast_parse_ok},
        {_fields_sql("_quick", schema, _FAST_PARSE_TYPES)},
        transform(array(_lenient), again ->
            IF({is_valid_object_sql("again")}, {_fields_sql("again", schema, _LENIENT_PARSE_TYPES)}, NULL))[0]
    )""")
    return with_column_once(parsed, output_col, fields).drop("_quick", "_lenient")


def with_json_entries(
    messages: DataFrame, output_col: str, json_col: str = "payload"
) -> DataFrame:
    """Add the top-level `(key, value)` entries of `json_col`; null if it is not a JSON object."""
    variant_map_type = MapType(StringType(), VariantType())
    parsed = messages.withColumn(
        output_col, parse_in_envelope(json_col, variant_map_type)
    )
    entries = f"IF({is_valid_object_sql(output_col)}, {deduplicate_entries_sql(content_sql(output_col))}, NULL)"
    return with_column_once(parsed, output_col, expr(entries))


def explode_json_fields(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per top-level payload `field`, with its `json_type`."""
    text_map_sql = "from_json(payload, 'MAP<STRING, STRING>')"
    field_text_sql = f"element_at(filter(map_entries({text_map_sql}), entry -> entry.key = field), -1).value"
    entries = with_json_entries(messages, "_entries").select(
        *messages.columns, inline("_entries").alias("field", "_value")
    )
    return entries.withColumn("_stored_as", schema_of_variant("_value")).select(
        *messages.columns,
        "field",
        expr(json_type_sql("_value", "_stored_as", field_text_sql)).alias("json_type"),
    )

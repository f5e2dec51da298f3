"""Tests for encoding and decoding JSON messages. The malformed payloads are synthetic."""

import json

import pytest
from pyspark.sql.types import BooleanType, StringType

from tests.support import (
    delivered,
    create_messages_df,
    read_table_rows,
    run_sql,
    values,
)
from triplake.definitions import expand_definitions
from triplake.operators.json_fields import explode_json_fields
from triplake.operators.messages import decode, validate
from triplake.plans.steps import fill_missing, json_encode
from triplake.quality.topic import count_fields
from triplake.schema import TRIP_COLUMNS, build_schema
from triplake.streaming.ingest import stream_ingest_extra_fields


def collect_by_payload(df, column):
    return dict(df.select("payload", column).collect())


@pytest.mark.parametrize(
    ("field", "readings"),
    [
        (
            "passenger_count",
            {"2": 2, "2.0": 2, "2e0": 2, "9007199254740993": 9007199254740993},
        ),
        (
            "passenger_count",
            dict.fromkeys(["2.5", '"2"', "true", "null", "[2]", "1e30"]),
        ),
        (
            "fare_amount",
            {"7": 7.0, "-0.1": -0.1, "1e-3": 0.001, "0.30000000000000004": 0.1 + 0.2},
        ),
        (
            "fare_amount",
            dict.fromkeys(['"7.5"', '"NaN"', '""', "1e999", "false", "{}"]),
        ),
        (
            "key",
            {
                '" a\\u00e9\\n"': " aé\n",
                '""': "",
                "0": "0",
                "true": "true",
                "[1]": "[1]",
            },
        ),
    ],
)
def test_field_decoding_is_unaffected_by_type_mismatch_in_other_field(
    spark, field, readings
):
    expected = {
        f'{{"{field}": {literal}, "dropoff_latitude": {latitude_literal}}}': value
        for literal, value in readings.items()
        for latitude_literal in ("1", '"north"')
    }
    assert (
        collect_by_payload(decode(create_messages_df(spark, *expected)), field)
        == expected
    )


def test_decode_matches_field_names_exactly_and_keeps_last_duplicate(spark):
    expected = {
        '{"key": "a", "key": "b"}': "b",
        '{"key": "a", "key": null}': None,
        '{"KEY": "a", " key": "b", "meter": {"key": "c"}}': None,
    }
    assert (
        collect_by_payload(decode(create_messages_df(spark, *expected)), "key")
        == expected
    )


def test_validate_assigns_rejection_reasons(spark):
    valid_payload = json.dumps(delivered())
    expected = {
        f" {valid_payload}\n": None,
        json.dumps(delivered(fare_amount="free", pickup_latitude=0)): None,
        None: "empty",
        "": "empty",
        **dict.fromkeys(
            [
                " ",
                "null",
                "7",
                f"[{valid_payload}]",
                valid_payload[:-1],
                valid_payload + "}",
            ],
            "not_object",
        ),
        **dict.fromkeys(
            [
                f"{valid_payload},{valid_payload}",
                valid_payload.replace('"', "'"),
                '{"a": NaN}',
            ],
            "not_object",
        ),
        "{}": "missing_time",
        json.dumps(delivered(time=0)): "bad_time",
        json.dumps(delivered(pickup_longitude="-73.9")): "missing_place",
    }
    assert (
        collect_by_payload(validate(create_messages_df(spark, *expected)), "reason")
        == expected
    )


def test_decode_accepts_custom_schema_but_validate_checks_required_fields(spark):
    schema = build_schema(**{"shared": BooleanType(), "odd `name`": StringType()})
    messages_df = create_messages_df(spark, {"shared": True, "odd `name`": "x"})
    assert decode(messages_df, schema).first()[-2:] == (True, "x")
    with pytest.raises(ValueError, match="required fields"):
        validate(messages_df, schema)


def test_json_types_are_inferred_from_literal_syntax(spark):
    types_by_literal = {
        "1": "integer",
        "-0": "integer",
        "1" + "0" * 25: "integer",
        "1.0": "float",
        "1e2": "float",
        "1e30": "float",
        '"1"': "string",
        "null": "null",
        "false": "boolean",
        "[]": "array",
        '{"inner": 1}': "object",
    }
    expected = {
        f'{{"x": "overruled", "x": {literal}}}': json_type
        for literal, json_type in types_by_literal.items()
    }
    fields_df = explode_json_fields(create_messages_df(spark, *expected, "{}", "[1]"))
    assert values(fields_df, "payload", "json_type") == sorted(expected.items())


def test_count_fields_includes_message_with_duplicate_nested_keys(spark):
    field_counts_df = count_fields(
        create_messages_df(spark, '{"meter": {"ticks": 1, "ticks": 2}}')
    )
    assert values(field_counts_df, "field", "json_type", "messages") == [
        ("meter", "object", 1)
    ]


def test_encoded_trips_round_trip_through_standard_json_parser(spark, small_data):
    decoded_trips = [
        json.loads(row.payload) for row in json_encode(spark, small_data).collect()
    ]
    assert decoded_trips == [
        row.asDict() for row in fill_missing(spark, small_data).collect()
    ]


def test_ingest_preserves_extra_fields(spark, awkward_data):
    messages = read_table_rows(awkward_data, "trip_messages")
    payloads_by_offset = {
        message["topic_offset"]: message["payload"] for message in messages
    }
    valid_offsets = run_sql(
        awkward_data,
        expand_definitions("SELECT topic_offset FROM ({{valid_messages}})"),
    )
    rows = stream_ingest_extra_fields(spark, awkward_data).collect()
    assert sorted(row.topic_offset for row in rows) == sorted(
        valid_offsets["topic_offset"].to_pylist()
    )

    known_fields = {*TRIP_COLUMNS, "payment_type", "tip_amount"}
    for row in rows:
        source_record = json.loads(payloads_by_offset[row.topic_offset])
        extra_fields = {
            name: value
            for name, value in source_record.items()
            if name not in known_fields
        }
        tip = source_record.get("tip_amount")
        assert json.loads(row.other_fields) == extra_fields
        assert row.other_names == ",".join(sorted(extra_fields))
        assert row.payment_type == source_record.get("payment_type")
        assert row.tip_amount == (tip if isinstance(tip, float) else None)


def test_validate_rejects_json_envelope_injection(spark):
    valid_payload = json.dumps(delivered("]", tags=[[1], []]))
    injection_suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        f'],"content":[{valid_payload}',
        ",0]",
        '],"x":["',
        "]",
    ]
    expected = {valid_payload: None} | {
        valid_payload + suffix: "not_object" for suffix in injection_suffixes
    }
    assert (
        collect_by_payload(validate(create_messages_df(spark, *expected)), "reason")
        == expected
    )

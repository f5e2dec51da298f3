"""Test reading CSV deliveries and writing exports. The malformed lines are synthetic."""

import json

import pytest

from tests.support import csv_line, delivered, table, values
from triplake.functions.csv_text import HEADER
from triplake.operators.trips import classify_lines
from triplake.plans.extracts import export_first_trips
from triplake.schema import CSV_LINE, TRIP, TRIP_COLUMNS
from triplake.sources.deliveries import (
    read_delivered_trips,
    read_export,
    read_lines_by_header,
    read_numbered_lines,
    write_export,
)

EXPECTED_LINE_KINDS = {
    HEADER: "header",
    HEADER.upper(): "malformed",
    "": "blank",
    " ": "malformed",
    ",,,,,,,": "data",
    "k,1,t,2,3,4,5": "malformed",
    "k,1,t,2,3,4,5,6,": "malformed",
    'k," 1.5 ",t,+2.,-.3,4e1,"",6.0': "data",
    "k,$7.5,t,2,3,4,5,6": "malformed",
    "k,NaN,t,2,3,4,5,6": "malformed",
    "k,7f,t,2,3,4,5,6": "malformed",
    "k,1e999,t,2,3,4,5,6": "malformed",
    "k, ,t,2,3,4,5,6": "malformed",
    "k,1,t,2,3,4,5,1.5": "malformed",
    '"k,1,t,2,3,4,5,6': "malformed",
    '"k"x,1,t,2,3,4,5,6': "malformed",
}

EDGE_CASE_KEYS = [
    "2014-03-08 19:04:27.0000001",
    "2014-03-08 19:04:27.00000010",
    "  spaces ",
    'a,"b"',
    '"',
    "back\\slash\\",
    "#hash",
    "ключ 🚕",
]


def test_classifies_csv_lines(spark):
    lines = classify_lines(
        table(spark, [{"line_text": text} for text in EXPECTED_LINE_KINDS], CSV_LINE)
    )
    assert dict(values(lines, "line_text", "kind")) == EXPECTED_LINE_KINDS
    assert values(lines.filter("kind = 'data'"), *TRIP_COLUMNS) == [
        (None,) * 8,
        ("k", 1.5, "t", 2.0, -0.3, 40.0, None, 6),
    ]


def test_preserves_keys_as_strings(spark, tmp_path):
    lines = [HEADER, *(csv_line(delivered(key)) for key in EDGE_CASE_KEYS)]
    (tmp_path / "trips.csv").write_bytes("\r\n".join(lines).encode())
    assert values(read_delivered_trips(spark, str(tmp_path)), "key") == sorted(
        EDGE_CASE_KEYS
    )


def test_export_round_trips_and_overwrites_previous_output(spark, tmp_path):
    keys = [
        *EDGE_CASE_KEYS,
        None,
        "two\nlines",
        "two\r\nlines",
        "\r",
        "\ttab",
        "k" * 3_000,
        HEADER,
    ]
    rows = [
        delivered(key, fare_amount=0.1 + 0.2, pickup_latitude=1e-320) for key in keys
    ]
    trips = table(spark, [*rows, {}], TRIP)
    write_export(table(spark, [delivered("earlier")], TRIP), str(tmp_path))
    write_export(trips, str(tmp_path))
    assert values(read_export(spark, str(tmp_path)), *TRIP_COLUMNS) == values(
        trips, *TRIP_COLUMNS
    )
    assert all(
        file.read_bytes().startswith(HEADER.encode()) for file in tmp_path.glob("*.csv")
    )


def test_lines_are_numbered_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    expected = []
    (tmp_path / "in").mkdir()
    for name, count in {"a.csv": 5, "b.csv": 200, "c.csv": 3}.items():
        lines = [HEADER, *(csv_line(delivered(f"{name}{n:03d}")) for n in range(count))]
        (tmp_path / "in" / name).write_text("\n".join(lines))
        expected += [
            (name, line_number, line) for line_number, line in enumerate(lines, 1)
        ]

    numbered_df = read_numbered_lines(spark, str(tmp_path / "in"))
    assert values(numbered_df, *CSV_LINE.names) == expected
    first_trips = export_first_trips(numbered_df, str(tmp_path / "out"), count=7)
    assert values(first_trips, "key") == [
        *(f"a.csv{n:03d}" for n in range(5)),
        "b.csv000",
        "b.csv001",
    ]


@pytest.mark.parametrize("quoted_breaks", [False, True])
def test_resolves_columns_from_each_file_header(
    spark, configure, tmp_path, quoted_breaks
):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    header = 'passenger_count,"a ""note""",key'
    bom = "\N{BYTE ORDER MARK}"
    lines = [bom + header, '2.0,"x, y", é ', ",,", header, "1.5,x,k", "1,x", '1,"x,k']
    (tmp_path / "odd.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "usual.csv").write_text(
        "\n".join(line for line in EXPECTED_LINE_KINDS if '"k' not in line)
    )
    result_df = read_lines_by_header(spark, str(tmp_path), quoted_breaks).filter(
        "kind <> 'blank'"
    )

    standard_kinds = [
        kind
        for line, kind in EXPECTED_LINE_KINDS.items()
        if '"k' not in line and kind != "blank"
    ]
    assert values(result_df, "kind") == sorted(
        ["header", "data"] * 2 + ["malformed"] * 3 + standard_kinds
    )
    payloads = [
        json.loads(text)
        for text in values(result_df.filter("kind = 'data'"), "payload")
    ]
    assert {"passenger_count": 2, 'a "note"': "x, y", "key": " é "} in payloads
    assert {"passenger_count": 0, 'a "note"': "0", "key": "0"} in payloads
    assert dict(zip(TRIP_COLUMNS, ("k", 1.5, "t", 2, -0.3, 40, 0, 6))) in payloads


def test_reads_multiline_quoted_fields_when_enabled(spark, tmp_path):
    (tmp_path / "trips.csv").write_text('key,fare_amount\n"two\nlines",1\n')
    result_df = read_lines_by_header(spark, str(tmp_path), quoted_breaks=True).filter(
        "kind = 'data'"
    )
    assert json.loads(result_df.first().payload) == {
        "key": "two\nlines",
        "fare_amount": 1,
    }

"""Fuzz Spark's timestamp, CSV and JSON payload parsing against pure-Python reference parsers.

All inputs are synthetic and deliberately corrupted.
"""

import json
import math
import re
from datetime import datetime, timedelta
from random import Random

from tests.support import csv_line, delivered, create_messages_df, table
from triplake.operators.messages import decode
from triplake.operators.trips import classify_lines, parse_pickup_time
from triplake.schema import CSV_LINE, TRIP, TRIP_COLUMNS

TEXT_COLUMNS = ("key", "pickup_datetime")


def generate_corrupted_copies(originals, replacements, count=20_000):
    """Return distinct copies of `originals`, each with up to three random edits."""
    rng, texts = Random(3), set()
    for text in rng.choices(originals, k=count):
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(text) + 1)
            end = start + rng.choice([0, 0, 1, 1, 1, 4])
            text = text[:start] + rng.choice(["", *replacements]) + text[end:]
        texts.add(text)
    return sorted(texts)


def reference_parse_time(text):
    pattern = r"(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d)(?:\.(\d{1,9}))?(?: UTC|Z|([+-])(\d\d):(\d\d))?"
    if not (match := re.fullmatch(pattern, text.strip(" "))):
        return None
    datetime_text, fraction, sign, hours, minutes = match.groups("0")
    offset = timedelta(hours=int(hours), minutes=int(minutes))
    if int(minutes) > 59 or offset > timedelta(hours=18):
        return None
    try:
        local_time = datetime.strptime(
            datetime_text.replace("T", " "), "%Y-%m-%d %H:%M:%S"
        )
    except ValueError:
        return None
    millis = timedelta(milliseconds=int(fraction.ljust(3, "0")[:3]))
    return local_time + millis + (offset if sign == "-" else -offset)


def fits_column_type(column, number):
    if column == "passenger_count":
        return abs(number) < 2**63 and number == int(number)
    return math.isfinite(number)


def reference_parse_line(line):
    fields = re.findall(r'("(?:[^"]|"")*"|(?:[^",][^,]*)?),', line + ",")
    if len(fields) != 8 or ",".join(fields) != line:
        return None
    trip = []
    for name, field in zip(TRIP_COLUMNS, fields):
        text = field[1:-1].replace('""', '"') if field.startswith('"') else field
        if name in TEXT_COLUMNS or not text:
            trip.append(text or None)
        elif re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            if not fits_column_type(name, float(text)):
                return None
            trip.append(float(text))
        else:
            return None
    return tuple(trip)


def reference_parse_object(payload):
    try:
        # `int` rejects NaN and Infinity, which are not valid JSON.
        fields = json.loads(payload, parse_constant=int)
    except ValueError:
        return None
    return fields if isinstance(fields, dict) else None


def test_timestamp_parsing_matches_reference(spark):
    originals = ["2014-02-28 19:04:27 UTC", "2016-12-31T23:59:59.123456-05:30"]
    texts = generate_corrupted_copies(originals, "0123456789 :-+.TZ\t")
    parsed_df = parse_pickup_time(
        table(spark, [delivered(text, text) for text in texts], TRIP)
    )
    expected = {text: reference_parse_time(text) for text in texts}
    assert sum(map(bool, expected.values())) > 300
    assert dict(parsed_df.select("key", "pickup_datetime").collect()) == expected


def test_csv_parsing_matches_reference(spark):
    originals = [
        csv_line(delivered()),
        csv_line(delivered('a,"b"', passenger_count=2.0)),
    ]
    texts = generate_corrupted_copies(originals, [*'0159 ,".e-\\#é\t', '""'])
    lines = classify_lines(
        table(spark, [{"line_text": text} for text in texts], CSV_LINE)
    )
    actual = {
        row.line_text: row[-8:] if row.kind == "data" else None
        for row in lines.collect()
    }
    expected = {text: reference_parse_line(text) for text in texts}
    assert sum(map(bool, expected.values())) > 3_000
    assert actual == expected


def test_payload_decoding_matches_reference(spark):
    originals = [
        json.dumps(delivered()),
        json.dumps(delivered(tags=[1, {}], passenger_count=2.0)),
    ]
    replacements = [
        *'019 ,:".e-\\{}[]é\n',
        "null",
        "NaN",
        "true",
        '"fare_amount": "1",',
    ]
    rows = decode(
        create_messages_df(spark, *generate_corrupted_copies(originals, replacements))
    ).collect()
    assert sum(row.is_object for row in rows) > 3_000
    for row in rows:
        fields = reference_parse_object(row.payload)
        assert row.is_object == (fields is not None), row.payload
        for name in TRIP_COLUMNS:
            value = (fields or {}).get(name)
            if name not in TEXT_COLUMNS:
                is_number = type(value) in (int, float) and fits_column_type(
                    name, value
                )
                assert row[name] == (value if is_number else None), row.payload
            elif isinstance(value, str | None):
                assert row[name] == value, row.payload

"""A small edge-case dataset that is much dirtier and denser than real data.

All data is synthetic, and the malformed lines and payloads are intentional. Timestamps and
coordinates are drawn from coarse grids, so ties and exact boundary values are common.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.support import INF, NAN, at, csv_line, make_message, make_stored_trip
from triplake.functions.csv_text import HEADER
from triplake.schema import (
    CITY_EVENT,
    FARE_TARIFF,
    INGEST_FILTER,
    SERVICE_ZONE,
    TRIP_COLUMNS,
)

# Covers standard period and month boundaries, both DST transitions, and a meter reset to the epoch.
_TIMESTAMPS = [
    at("2013-06-01 00:00:00"),
    at("2014-03-09 02:30:00"),
    at("2014-09-01 00:00:00"),
    at("2014-09-20 12:00:00"),
    at("2014-11-02 06:00:00"),
    at("2015-01-01 00:00:00"),
    at("2015-01-07 00:00:00"),
    at("2015-06-01 00:00:00"),
    at("1970-01-01 00:00:00"),
]
_OFFSETS_SECONDS = [
    -7200,
    -900,
    -0.001,
    0,
    0,
    0.001,
    5,
    10,
    300,
    300.001,
    1200.001,
    3600,
    4500.001,
]
_LONGITUDES = [-74.0, -73.99, -73.9899, -73.989, -73.95, -73.0]
_LATITUDES = [40.5, 40.75, 40.7502, 41.0]
_EDGE_CASE_KEYS = [None, "", "0", " k1", "K1", 'a,"b"', "ключ", "k1 "]
_EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -0.0, -739.5, 73.95, 407.5]


def generate_edge_case_tables(seed=7):
    """Generate rows for every table, deterministically for a given `seed`."""
    rng = Random(seed)
    history = _generate_trips(rng, 700)
    recent = _generate_trips(rng, 400)
    published = recent + history[:120]
    return {
        "lake_trips": [_with_partition_fields(rng, trip) for trip in history],
        "trip_messages": _generate_messages(rng, published),
        "trip_records": [_with_pickup_string(rng, trip) for trip in recent[::2]],
        "trip_csv_lines": _generate_csv_lines(rng, recent),
        "archive_trips": [
            trip | {"pickup_nanos": nanos}
            for trip, nanos in zip(
                history, [None, -1, 0, 999_999, -1_000_001, 2**63 - 1, -(2**63)]
            )
        ],
        "archive_overlap": [
            _with_pickup_nanos(rng, trip) for trip in history[::3] + recent[::2]
        ],
        "erasure_requests": [
            {"request_id": request_id, "key": key}
            for request_id, key in enumerate(
                [*_EDGE_CASE_KEYS, "hot", "hot", "k7", "unknown"]
            )
        ],
        "ingest_filters": _to_dicts(INGEST_FILTER, _FILTERS),
        "service_zones": _to_dicts(SERVICE_ZONE, _ZONES),
        "city_events": _to_dicts(CITY_EVENT, _EVENTS),
        "fare_tariffs": _to_dicts(FARE_TARIFF, _TARIFFS),
    }


def _generate_trips(rng, count):
    def generate_trip():
        pickup_time = rng.choice(_TIMESTAMPS) + timedelta(
            seconds=rng.choice(_OFFSETS_SECONDS)
        )
        row = make_stored_trip(
            rng.choice(["hot", f"k{rng.randrange(400)}", f"k{rng.randrange(400)}"]),
            pickup_time,
            fare_amount=rng.choice(
                [1.0, 4.5, 4.5, 9.0, 12.25, 60.0, 250.0, 0.0, -3.0, 900.0]
            ),
            pickup_longitude=rng.choice(_LONGITUDES),
            pickup_latitude=rng.choice(_LATITUDES),
            dropoff_longitude=rng.choice(_LONGITUDES[1:5]),
            dropoff_latitude=rng.choice(_LATITUDES[1:3]),
            passenger_count=rng.choice([1, 1, 1, 2, 2, 3, 3, 6, 0, -1, 255, None]),
        )
        corrupt_col = rng.choice([*TRIP_COLUMNS[:7], *[None] * 20])
        edge_cases = {"key": _EDGE_CASE_KEYS, "pickup_datetime": [None]}.get(
            corrupt_col, _EDGE_CASE_NUMBERS
        )
        return row | {corrupt_col: rng.choice(edge_cases)} if corrupt_col else row

    trips = [generate_trip() for _ in range(count)]
    return trips + rng.choices(trips, k=count // 5)


def _with_partition_fields(rng, trip):
    partition_date = rng.choice(
        [trip["pickup_datetime"] or _TIMESTAMPS[0], rng.choice(_TIMESTAMPS)]
    )
    return trip | {
        "year": partition_date.year,
        "month": rng.choice([partition_date.month] * 9 + [None]),
        "day": partition_date.day,
        "folder": f"{partition_date.year}/{partition_date.month}/{partition_date.day}",
        "file_name": f"part-{rng.randrange(3)}.parquet",
    }


def _with_pickup_nanos(rng, trip):
    if trip["pickup_datetime"] is None:
        return trip
    micros = (trip["pickup_datetime"] - at("1970-01-01")) // timedelta(microseconds=1)
    return trip | {"pickup_nanos": 1_000 * micros + rng.choice([0, 1, 999_999])}


def _with_pickup_string(rng, trip):
    pickup_time = trip["pickup_datetime"]
    if pickup_time is None:
        variants = [
            None,
            "0",
            "2014-02-30 10:00:00 UTC",
            "10:11:12",
            "2014-03-08 24:00:00",
        ]
    else:
        variants = [
            f"{pickup_time} UTC",
            f" {pickup_time.isoformat()}Z ",
            f"{pickup_time.isoformat(timespec='milliseconds')}987654",
            f"{(pickup_time - timedelta(hours=5)).isoformat()}-05:00",
            f"{pickup_time + timedelta(hours=5, minutes=45)}+05:45",
        ]
    return trip | {"pickup_datetime": rng.choice(variants)}


def _generate_messages(rng, trips):
    overrides = [{}] * 6 + [
        {"payment_type": 'Card "x"', "tip_amount": 1.5},
        {
            "tip_amount": "2",
            "Key": None,
            "meter": {"key": 1, "ticks": [1, 2.5]},
            "shared": True,
        },
        {"passenger_count": 2.0},
        {"passenger_count": 2.5},
        {"fare_amount": "7.5"},
        {"pickup_longitude": "-73.99"},
    ]
    messages = []
    for trip in trips:
        fields = {
            name: value
            for name, value in _with_pickup_string(rng, trip).items()
            if not isinstance(value, float) or abs(value) < INF
        }
        delay = timedelta(
            seconds=rng.choice([-1, 0, 60, 60, 60, 86_400, 86_400.001, 5_000_000])
        )
        sent_at = (trip["pickup_datetime"] or _TIMESTAMPS[0]) + delay
        messages.append((json.dumps(fields | rng.choice(overrides)), sent_at))
    valid_json = messages[0][0]
    malformed = [
        None,
        "",
        " ",
        "{}",
        "[]",
        "7",
        "null",
        "hello",
        valid_json[:-5],
        valid_json + "x",
        valid_json * 2,
    ]
    messages += [
        (payload, _TIMESTAMPS[3])
        for payload in [*malformed, f"[{valid_json}]", valid_json.upper()]
    ]
    rng.shuffle(messages)
    return [
        make_message(index**5 - 1_000, *message)
        for index, message in enumerate(messages)
    ]


def _generate_csv_lines(rng, trips):
    lines = [csv_line(_with_pickup_string(rng, trip)) for trip in trips]
    lines += [
        HEADER,
        HEADER.upper(),
        "",
        " ",
        ",,,,,,,",
        "a,$7.5,,,,,,1",
        "a,,,,,,,1.5",
        'a,"1,2',
    ]
    rng.shuffle(lines)
    files = {
        "a.csv": lines[:100],
        "B.csv": lines[100:300],
        "c.csv": lines[300:],
        "b.csv": [],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, body in files.items()
        for line_no, line in enumerate([HEADER, *body], 1)
    ]


def _to_dicts(schema, rows):
    return [dict(zip(schema.names, row)) for row in rows]


def _make_polygon(*vertices):
    return [
        vertex and dict(zip(("longitude", "latitude"), vertex)) for vertex in vertices
    ]


_FILTERS = [
    (1, date(2013, 6, 1), date(2015, 6, 1), -74.0, -73.0, 40.5, 41.0),
    (2, date(2013, 6, 1), None, -73.99, -73.95, 40.75, 40.75),
    (3, date(2015, 6, 1), date(2013, 6, 1)),
    (4, None, None, 0.0, 0.0, -90.0, 90.0),
    (5, None, None, -74.0, NAN, 40.5, 41.0),
    (6, None, None, -74.0, -73.0, None, 41.0),
    (7, None, None, -INF, INF, -INF, INF),
    (8, date(1900, 1, 1), date(9999, 12, 31)),
    (9, date(2014, 9, 1), date(2014, 9, 1)),
    (10,),
]

_SQUARE = _make_polygon(
    (-74.01, 40.71), (-73.91, 40.71), (-73.91, 40.81), (-74.01, 40.81)
)
_CONCAVE_POLYGON = _make_polygon(
    (-74.1, 40.4), (-72.9, 40.4), (-72.9, 41.1), (-73.96, 40.6), (-74.1, 41.1)
)
_SELF_INTERSECTING_POLYGON = _make_polygon(
    (-74.02, 40.45), (-73.92, 41.03), (-73.92, 40.45), (-74.02, 41.03)
)

_ZONES = [
    (9, "Wide", "North", -74.0, -73.5, 40.5, 41.0, -73.98, 40.74, _CONCAVE_POLYGON),
    (3, "Edge", "North", -73.99, -73.95, 40.75, 40.8, -73.98, 40.74, _SQUARE),
    (
        4,
        "Edge",
        None,
        -74.0,
        -73.99,
        40.7,
        40.75,
        -73.95,
        40.5,
        [*_SQUARE[::-1], _SQUARE[-1]],
    ),
    (
        1,
        "Reversed",
        "South",
        -73.0,
        -74.0,
        40.5,
        41.0,
        10.0,
        50.0,
        _SELF_INTERSECTING_POLYGON,
    ),
    (2, None, "South", -74.0, NAN, 40.5, 41.0, NAN, 40.7, _SQUARE[:2]),
    (5, "Open", "South", None, -73.0, 40.5, 41.0, -73.1, 95.0, [*_SQUARE, None]),
    (
        12,
        "East",
        "South",
        -73.2,
        INF,
        -INF,
        INF,
        None,
        None,
        [*_SQUARE, *_make_polygon((None, 40.7))],
    ),
    (13, "Bare", "South"),
]

_EVENTS = [
    (1, "Match", 3, at("2014-09-20 12:00:00"), at("2014-09-20 13:00:00")),
    (2, "Fair", 9, at("2015-01-06 22:00:00"), at("2015-01-08 00:05:00")),
    (3, "Reversed", 9, at("2014-09-21 00:00:00"), at("2014-09-20 00:00:00")),
    (4, "Endless", 9, at("2014-09-20 00:00:00"), None),
    (5, "Nowhere", 77, at("2014-09-20 00:00:00"), at("2014-09-21 00:00:00")),
    (6, "Era", 4, at("1960-01-01 00:00:00"), at("2100-01-01 00:00:00")),
    (7, "No box", 2, at("2014-09-20 00:00:00"), at("2014-09-21 00:00:00")),
    (8,),
]

_TARIFFS = [
    (5, at("2013-06-01 00:00:00"), 3.0, 1.5),
    (2, at("2014-09-20 12:00:00"), 4.0, 2.0),
    (3, at("2014-09-20 12:00:00"), 2.5, 1.0),
    (4, at("2014-09-20 12:05:00"), NAN, 2.0),
    (1, at("2014-09-20 13:00:00"), 5.0, 0.0),
    (6, None, 1.0, 1.0),
    (7, at("2040-01-01 00:00:00"), 9.0, 9.0),
]

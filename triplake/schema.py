"""Schemas for trips at each stage from CSV to the lake, and for the lookup tables.

Schemas are always explicit: a trip key looks like a timestamp, so schema inference would collapse
distinct keys into one value.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema of nullable `fields`, appended to those of `base` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType([*(base or ()), *new_fields])


# A raw trip as delivered and published. The pickup time is an unparsed string.
TRIP = build_schema(
    key=StringType(),
    fare_amount=DoubleType(),
    pickup_datetime=StringType(),
    pickup_longitude=DoubleType(),
    pickup_latitude=DoubleType(),
    dropoff_longitude=DoubleType(),
    dropoff_latitude=DoubleType(),
    passenger_count=LongType(),
)

_TRIP_WITHOUT_TIME = StructType(
    [field for field in TRIP if field.name != "pickup_datetime"]
)

# A stored trip. The pickup time is the last column, in UTC and truncated to milliseconds.
STORED_TRIP = build_schema(_TRIP_WITHOUT_TIME, pickup_datetime=TimestampNTZType())

LAKE_ROW = build_schema(
    _TRIP_WITHOUT_TIME,
    year=IntegerType(),
    month=IntegerType(),
    day=IntegerType(),
    pickup_datetime=TimestampNTZType(),
)

# A lake row with its source folder and file name.
LAKE_ROW_WITH_ORIGIN = build_schema(
    LAKE_ROW, folder=StringType(), file_name=StringType()
)

MESSAGE = build_schema(
    topic_offset=LongType(), sent_at=TimestampNTZType(), payload=StringType()
)

# A message from a topic with per-partition offsets.
PARTITIONED_MESSAGE = build_schema(
    topic_partition=IntegerType(),
    partition_offset=LongType(),
    sent_at=TimestampNTZType(),
    payload=StringType(),
)

ERASURE_REQUEST = build_schema(request_id=LongType(), key=StringType())

CSV_LINE = build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

TRIP_COLUMNS = tuple(TRIP.names)
STORED_COLUMNS = tuple(STORED_TRIP.names)
LAKE_COLUMNS = tuple(LAKE_ROW.names)
DAY_PARTITION_COLUMNS = ("year", "month", "day")

_BOX_BOUNDS = dict.fromkeys(
    ("longitude_min", "longitude_max", "latitude_min", "latitude_max"), DoubleType()
)

INGEST_FILTER = build_schema(
    filter_id=LongType(), start_date=DateType(), end_date=DateType(), **_BOX_BOUNDS
)

SERVICE_ZONE = build_schema(
    zone_id=LongType(),
    zone_name=StringType(),
    district=StringType(),
    **_BOX_BOUNDS,
    stand_longitude=DoubleType(),
    stand_latitude=DoubleType(),
    outline=ArrayType(build_schema(longitude=DoubleType(), latitude=DoubleType())),
)

CITY_EVENT = build_schema(
    event_id=LongType(),
    event_name=StringType(),
    zone_id=LongType(),
    starts_at=TimestampNTZType(),
    ends_at=TimestampNTZType(),
)

FARE_TARIFF = build_schema(
    tariff_id=LongType(),
    valid_from=TimestampNTZType(),
    base_fare=DoubleType(),
    per_km=DoubleType(),
)


def nanosecond_trip_schema(time_column: str) -> StructType:
    """Return the trip schema with the pickup time in `time_column` as Unix epoch nanoseconds."""
    nanos_field = StructField(time_column, LongType())
    return StructType(
        [nanos_field if field.name == "pickup_datetime" else field for field in TRIP]
    )

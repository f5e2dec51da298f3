"""Parsing, conversion and formatting of pickup timestamps.

All timestamps are TIMESTAMP_NTZ values in UTC. Built-ins such as `date_trunc`, `date_format` and
`timestampdiff` convert them through the session time zone, which shifts times that fall in a
daylight-saving gap. The expressions here avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    floor,
    from_utc_timestamp,
    get,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    rpad,
    split_part,
    substring,
    substring_index,
    timestamp_micros,
    to_date,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from triplake.functions.values import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000

# A valid timestamp: date, time and optional fraction (group 1), then an optional time zone.
_TIMESTAMP_PATTERN = (
    r"\A *((?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?)"
    r"(?: UTC|Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))? *\z"
)
_LENGTH_WITH_MILLIS = len("2014-03-08 19:04:27.050")

_EPOCH = date(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def midnight(day: date) -> Column:
    """Return the start of `day` as a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // _MICROSECOND


def interval(duration: timedelta) -> Column:
    """Convert `duration` to a day-time interval literal."""
    seconds = f"{duration.seconds}.{duration.microseconds:06d}"
    return expr(f"make_dt_interval({duration.days}, 0, 0, {seconds})")


def extract_datetime_text(text: ColumnOrName) -> Column:
    """Extract the date and time from a timestamp string, dropping the zone; null if malformed."""
    return get(regexp_extract_all(text, lit(_TIMESTAMP_PATTERN), lit(1)), 0)


def wall_clock(text: ColumnOrName) -> Column:
    """Parse a timestamp string as wall-clock time, ignoring its UTC offset; null if invalid."""
    return extract_datetime_text(text).try_cast("timestamp_ntz")


def offset_minutes(text: str) -> Column:
    """Return a valid timestamp string's offset in minutes: negative west of UTC, 0 if absent."""
    hours, minutes = (
        f"try_cast(substr(rtrim({text}), {pos}, 2) AS INT)" for pos in (-5, -2)
    )
    return expr(f"""CASE substr(rtrim({text}), -6, 1)
        WHEN '+' THEN 60 * {hours} + {minutes}
        WHEN '-' THEN -60 * {hours} - {minutes}
        ELSE 0
    END""")


def _apply_offset(datetime_text: Column, text: str) -> Column:
    return datetime_text.try_cast("timestamp_ntz") - offset_minutes(text) * expr(
        "INTERVAL '1' MINUTE"
    )


def parse_utc_time(text: str) -> Column:
    """Parse a timestamp string to UTC with microsecond precision; null if invalid."""
    return _apply_offset(extract_datetime_text(text), text)


def parse_utc_time_millis(
    text: str, datetime_text: ColumnOrName | None = None
) -> Column:
    """Parse a timestamp string to UTC, truncated to milliseconds as in the lake; null if invalid.

    Pass `datetime_text` to reuse an existing `extract_datetime_text(text)` result.
    """
    datetime_text = (
        extract_datetime_text(text) if datetime_text is None else datetime_text
    )
    return _apply_offset(substring(datetime_text, 1, _LENGTH_WITH_MILLIS), text)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return call_function(
        "div", as_column(end) - as_column(start), interval(_MICROSECOND)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from `start` to `end`, including fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(midnight(_EPOCH), time)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return midnight(_EPOCH) + as_column(micros) * interval(_MICROSECOND)


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    dividend = as_column(dividend)
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "long"
    )


def truncate_to_millis(time: ColumnOrName) -> Column:
    """Round a timestamp down to millisecond precision."""
    return from_epoch_micros(floor_div(epoch_micros(time), 1_000) * 1_000)


def nanos_to_millis(nanos: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounded down to millisecond precision."""
    return from_epoch_micros(floor_div(nanos, 1_000_000) * 1_000)


def day_number(time: ColumnOrName) -> Column:
    """Return a timestamp's date as days since the Unix epoch."""
    return unix_date(to_date(time))


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(to_date(time), "month")


def local_hour_of_week(time: ColumnOrName, time_zone: str) -> Column:
    """Return a UTC timestamp's hour of the week in `time_zone`, from 0 (Monday) to 167 (Sunday)."""
    # `convert_timezone` would be shorter, but repeats the time zone lookup for every row.
    local_micros = unix_micros(
        from_utc_timestamp(timestamp_micros(epoch_micros(time)), time_zone)
    )
    monday_aligned_micros = local_micros + timedelta_to_micros(
        timedelta(days=_EPOCH.weekday())
    )
    micros_of_week = pmod(
        monday_aligned_micros, lit(timedelta_to_micros(timedelta(weeks=1)))
    )
    return floor(micros_of_week / timedelta_to_micros(timedelta(hours=1))).cast("int")


def format_period(day: ColumnOrName, grain: str) -> Column:
    """Format a date at `day`, `month` or `year` grain: `2014-03-08`, `2014-03` or `2014`."""
    num_parts = {"year": 1, "month": 2, "day": 3}[grain]
    return substring_index(as_column(day).cast("string"), "-", num_parts)


def _split_seconds_and_millis(time: ColumnOrName) -> tuple[Column, Column]:
    text = as_column(time).cast("string")
    fraction = split_part(text, lit("."), lit(2))
    return substring_index(text, ".", 1), rpad(fraction, 3, "0")


def delivery_spelling(time: ColumnOrName) -> Column:
    """Text such as `2014-03-08 19:04:27 UTC`, with milliseconds only where they are not zero."""
    seconds, millis = _split_seconds_and_millis(time)
    fraction = when(millis == "000", "").otherwise(concat(lit("."), millis))
    return concat(seconds, fraction, lit(" UTC"))


def iso_spelling(time: ColumnOrName) -> Column:
    """Text such as `2014-03-08T19:04:27.000Z`."""
    seconds, millis = _split_seconds_and_millis(time)
    return concat(replace(seconds, lit(" "), lit("T")), lit("."), millis, lit("Z"))

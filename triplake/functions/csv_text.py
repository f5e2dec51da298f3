"""Strict parsing of trip CSV lines."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    from_csv,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType, StringType

from triplake.functions.values import is_finite_sql, to_exact_bigint_sql
from triplake.schema import TRIP, TRIP_COLUMNS

HEADER = ",".join(TRIP_COLUMNS)

# Quotes inside a quoted cell are escaped by doubling, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's CSV parser repairs stray quotes and accepts `NaN`, `7f` or `0x1p3` as numbers, so each
# line is validated against a regex before parsing.
_NUMBER_PATTERN = r" *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+"
_NUMBER_CELL_PATTERN = rf'(?:{_NUMBER_PATTERN}|"(?:{_NUMBER_PATTERN})?"|)'
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_TEXT_CELL_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!")[^,]*+)'
_ROW_PATTERN = ",".join(
    _TEXT_CELL_PATTERN if field.dataType == StringType() else _NUMBER_CELL_PATTERN
    for field in TRIP
)

_DOUBLE_COLUMNS = [field.name for field in TRIP if field.dataType == DoubleType()]
# Read `passenger_count` as a string: files with missing values in that column format it as `2.0`.
_CELLS_SCHEMA = ", ".join(
    f"{name} {'DOUBLE' if name in _DOUBLE_COLUMNS else 'STRING'}"
    for name in TRIP_COLUMNS
)


def parse_csv_line(line_col: str) -> Column:
    """Parse a CSV line into a struct, with null for empty cells.

    Return null unless there are exactly eight cells and each numeric cell is empty or a decimal
    number.
    """
    return when(
        col(line_col).rlike(rf"\A{_ROW_PATTERN}\z"),
        from_csv(line_col, _CELLS_SCHEMA, CSV_OPTIONS),
    )


def cells_to_trip(cells_col: str) -> Column:
    """Convert `parse_csv_line` output to a trip; null on overflow or a non-integer count."""
    count_sql = to_exact_bigint_sql(f"{cells_col}.passenger_count")
    field_exprs = {name: f"{cells_col}.{name}" for name in TRIP_COLUMNS} | {
        "passenger_count": count_sql
    }
    checks = [
        f"{cells_col} IS NOT NULL",
        f"({cells_col}.passenger_count IS NULL OR {count_sql} IS NOT NULL)",
        *(
            f"{is_finite_sql(field_exprs[name])} IS NOT FALSE"
            for name in _DOUBLE_COLUMNS
        ),
    ]
    fields_sql = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    return F.expr(f"IF({' AND '.join(checks)}, struct({fields_sql}), NULL)")


def split_records(text: Column) -> Column:
    """Split file contents into CSV records, preserving line breaks inside quoted cells."""
    cell_pattern = rf"(?:{_QUOTED_PATTERN}(?![^,\r\n])|[^,\r\n]*+)"
    return regexp_extract_all(
        text, lit(rf"\G\uFEFF?+({cell_pattern}(?:,{cell_pattern})*+)(?:\r\n?|\n|\z)")
    )


def split_cells(line_col: str) -> Column:
    """Split a CSV line into any number of unquoted cells; null if the quoting is malformed."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    terminated_line = concat(line_col, lit(","))
    cells = regexp_extract_all(terminated_line, lit(f"({_TEXT_CELL_PATTERN}),"))
    return when(
        terminated_line.rlike(rf"\A(?:{_TEXT_CELL_PATTERN},)*+\z"),
        transform(cells, unquote),
    )


def cells_to_json(names_col: str, cells_col: str) -> Column:
    """Serialize cells as a JSON object keyed by column name, filling empty cells with zero.

    Numeric trip columns become JSON numbers and all others become strings. Return null if the
    cell and name counts differ or a number is malformed.
    """

    def to_json_string(text: Column) -> Column:
        return to_json(text.cast("variant"))

    def format_member(name: Column, cell: Column) -> Column:
        cell = when(cell == "", "0").otherwise(cell)
        number = when(cell.rlike(rf"\A{_NUMBER_PATTERN}\z"), cell.try_cast("double"))
        value = (
            when(
                name.isin(_DOUBLE_COLUMNS),
                when(F.abs(number) < math.inf, number.cast("string")),
            )
            .when(
                name == "passenger_count",
                when(number % 1 == 0, _to_integer_string(cell)),
            )
            .otherwise(to_json_string(cell))
        )
        return concat(to_json_string(name), lit(":"), value)

    members = zip_with(names_col, cells_col, format_member)
    joined_members = aggregate(
        members, lit(""), lambda acc, x: concat(acc, lit(","), x)
    )
    return concat(lit("{"), substr(joined_members, lit(2)), lit("}"))


def _to_integer_string(cell: Column) -> Column:
    return cell.try_cast("decimal(38, 0)").try_cast("long").cast("string")

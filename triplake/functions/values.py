"""Predicates and aggregates for values that may be missing, NaN or zero-filled."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, isnull, lit

ColumnOrName = Column | str

# A DOUBLE represents every integer below this magnitude exactly.
EXACT_DOUBLE_LIMIT = 2**53


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def name_sql(name: str) -> str:
    """Quote a column or field name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_missing(col: ColumnOrName) -> Column:
    """Check whether a value is null or NaN."""
    return isnull(col) | isnan(col)


def is_finite_sql(expr: str) -> str:
    """Return SQL that checks `expr` is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return f"({expr} > double('-inf') AND {expr} < double('inf'))"


def is_finite(expr: str) -> Column:
    """Return `is_finite_sql` as a Column."""
    return F.expr(is_finite_sql(expr))


def is_positive(expr: str) -> Column:
    """Check that a value is finite and positive, which excludes zero-filled missing values."""
    return F.expr(f"{expr} > 0 AND {expr} < double('inf')")


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that replaces non-finite values with null."""
    return f"IF({is_finite_sql(expr)}, {expr}, NULL)"


def finite_or_null(expr: str) -> Column:
    """Return `finite_or_null_sql` as a Column."""
    return F.expr(finite_or_null_sql(expr))


def to_exact_bigint_sql(expr: str) -> str:
    """Return SQL casting a DOUBLE or numeric string to BIGINT; null if fractional or too large."""
    double_expr = f"try_cast({expr} AS DOUBLE)"
    return f"""CASE
        WHEN {double_expr} <> rint({double_expr}) THEN NULL
        WHEN abs({double_expr}) < {EXACT_DOUBLE_LIMIT} THEN bigint({double_expr})
        ELSE try_cast(try_cast({expr} AS DECIMAL(38, 0)) AS BIGINT)
    END"""


def is_valid_key(key_col: str = "key") -> Column:
    """Check that a trip key is not null, empty or the `0` placeholder for missing values."""
    return F.expr(f"{key_col} IS NOT NULL AND {key_col} NOT IN ('', '0')")


def total(col: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(col), lit(0))

"""Least-squares polynomial regression of fare on distance, fitted from Spark aggregates."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    countDistinct,
    covar_pop,
    dayofmonth,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_pop,
    struct,
    to_date,
    var_pop,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType

from triplake.functions.geo import distance_km
from triplake.functions.times import month_start
from triplake.operators.filters import filter_priced_city_trips
from triplake.operators.summaries import trip_count
from triplake.operators.trips import drop_null_pickup
from triplake.schema import build_schema
from triplake.sources.parquet import create_small_df
from triplake.sources.tables import read_table

# An error below this is treated as floating-point noise from a perfect fit.
_NEGLIGIBLE_ERROR = 0.0001
# An approximate distinct count this high safely exceeds the degree of any fitted polynomial.
_SUFFICIENT_VALUE_COUNT = 100

_CURVE_ERRORS_SCHEMA = build_schema(
    degree=IntegerType(),
    trips=LongType(),
    cv_rmse=DoubleType(),
    cv_mae=DoubleType(),
    chosen=BooleanType(),
)


def _fares_and_distances(trips: DataFrame) -> DataFrame:
    return drop_null_pickup(filter_priced_city_trips(trips)).withColumn(
        "km", distance_km()
    )


def fit_monthly_lines(trips: DataFrame) -> DataFrame:
    """Fit a linear regression per month and return its `base_fare`, `per_km` rate and `rmse`.

    All three are null for a month with fewer than three trips or only one distinct distance.
    """
    monthly_stats = (
        _fares_and_distances(trips)
        .groupBy(month_start("pickup_datetime").alias("month_start"))
        .agg(
            trip_count(),
            (F.min("km") < F.max("km")).alias("varies"),
            regr_intercept("fare_amount", "km").alias("base_fare"),
            regr_slope("fare_amount", "km").alias("per_km"),
            var_pop("fare_amount").alias("variance"),
            covar_pop("fare_amount", "km").alias("covariance"),
        )
    )
    residual_var = col("variance") - col("per_km") * col("covariance")
    rmse = when(residual_var < _NEGLIGIBLE_ERROR**2, 0.0).otherwise(sqrt(residual_var))
    fit = {"base_fare": col("base_fare"), "per_km": col("per_km"), "rmse": rmse}
    can_fit = (col("trips") >= 3) & col("varies")
    return monthly_stats.select(
        "month_start",
        "trips",
        *(when(can_fit, value).alias(name) for name, value in fit.items()),
    )


def cross_validate_curves(
    trips: DataFrame, max_degree: int = 3, num_folds: int = 5
) -> DataFrame:
    """Cross-validate polynomials up to `max_degree` and flag the lowest RMSE as `chosen`.

    A trip's fold is its day of month modulo `num_folds`. Three passes cover any number of degrees:
    one to scale the distances, one for their power sums and one for the errors.
    """
    fold = (dayofmonth(to_date("pickup_datetime")) % num_folds).alias("fold")
    df = _fares_and_distances(trips).select(fold, "km", "fare_amount")
    count, mean, stddev, *cardinality = df.agg(
        F.count("*"),
        avg("km"),
        stddev_pop("km"),
        *(
            approx_count_distinct(_training_km(held_out))
            for held_out in range(num_folds)
        ),
    ).first()
    # Standardised distances keep the normal equations well conditioned.
    df = df.withColumn("x", (col("km") - (mean or 0.0)) / (stddev or 1.0))
    sums = _power_sums(df, max_degree)

    # Fitting a polynomial requires more distinct distances than its degree.
    num_curves = max_degree + 1 if sums else 0
    if to_recount := [
        held_out for held_out in sums if cardinality[held_out] < _SUFFICIENT_VALUE_COUNT
    ]:
        exact_counts = (
            countDistinct(_training_km(held_out)) for held_out in to_recount
        )
        num_curves = min(num_curves, *df.agg(*exact_counts).first())
    errors = _held_out_errors(df, sums, range(num_curves))

    best = min(
        errors, key=lambda degree: (round(errors[degree].rmse, 9), degree), default=None
    )
    rows = [
        (degree, count, *errors.get(degree, (None, None)), degree == best)
        for degree in range(max_degree + 1)
    ]
    return create_small_df(trips.sparkSession, rows, _CURVE_ERRORS_SCHEMA)


def _training_km(held_out: int) -> Column:
    return when(col("fold") != held_out, col("km"))


def _power_sums(df: DataFrame, max_degree: int) -> dict[int, np.ndarray]:
    """Return per-fold sums of the powers of `x` and of the fare times those powers."""
    powers = [lit(1.0)]
    for _ in range(2 * max_degree):
        powers.append(powers[-1] * col("x"))
    x_sums = array(*(F.sum(power) for power in powers))
    xy_sums = array(*(F.sum(power * col("fare_amount")) for power in powers))
    sums_by_fold = df.groupBy("fold").agg(x_sums, xy_sums)
    return {fold: np.array(sums) for fold, *sums in sums_by_fold.collect()}


def _fitted_curve(sums: np.ndarray, degree: int) -> Column:
    x_sums, xy_sums = sums
    terms = np.arange(degree + 1)
    coefficients, *_ = np.linalg.lstsq(
        x_sums[terms[:, None] + terms], xy_sums[terms], rcond=None
    )
    polynomial = lit(0.0)
    for coefficient in reversed(coefficients.tolist()):
        polynomial = polynomial * col("x") + coefficient
    return polynomial


def _held_out_errors(
    df: DataFrame, sums: dict[int, np.ndarray], degrees: Sequence[int]
) -> dict[int, Row]:
    def build_metrics(degree: int) -> Column:
        predictions = []
        for held_out in sums:
            train_sums = sum(
                fold_sums for fold, fold_sums in sums.items() if fold != held_out
            )
            predictions.append(
                when(col("fold") == held_out, _fitted_curve(train_sums, degree))
            )
        error = col("fare_amount") - coalesce(*predictions)
        return struct(
            sqrt(avg(error * error)).alias("rmse"), avg(F.abs(error)).alias("mae")
        )

    return (
        dict(zip(degrees, df.agg(*map(build_metrics, degrees)).first()))
        if degrees
        else {}
    )


def fare_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's base fare and price per kilometre from the stored trips."""
    return fit_monthly_lines(read_table(spark, data_dir, "lake_trips"))


def fare_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fare polynomials, from constant to cubic, by their error on held-out days."""
    return cross_validate_curves(read_table(spark, data_dir, "lake_trips"))

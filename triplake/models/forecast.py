"""Forecast daily pickups per area.

Most areas have too few trips to model individually, so the forecast is top-down: fit one citywide
curve, then allocate it to the areas by their historical shares.
"""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    get,
    lit,
    posexplode,
    to_date,
    zeroifnull,
)

from triplake.functions.geo import CELL_COLUMNS, PICKUP, grid_cell
from triplake.operators.filters import STANDARD_HISTORY, DateRange, filter_city_pickups
from triplake.sources.tables import read_table
from triplake.workspace import materialize

_DAYS_PER_YEAR = 365.25
# Tukey's biweight gives zero weight to residuals of at least this many standard deviations.
_OUTLIER_DEVIATIONS = 4.685
_IRLS_ITERATIONS = 20


def fit_city_curve(totals: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a `horizon`-day forecast of daily `totals` and each historical day's weight (0 to 1).

    Fits a robust regression of log totals on weekday, trend and seasonality, so outages and other
    outliers do not bias the fit. Trend and seasonality require more than a year of history.
    """
    history_days = len(totals)
    day = np.arange(history_days + horizon)
    years = day / _DAYS_PER_YEAR
    features = [day % 7 == weekday for weekday in range(7)]
    if history_days > _DAYS_PER_YEAR:
        features += [years, np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)]
    design = np.column_stack(features).astype(float)

    log_totals = np.log1p(totals)
    level = np.median(log_totals)
    fitted = np.full(len(day), level)
    for _ in range(_IRLS_ITERATIONS):
        residuals = log_totals - fitted[:history_days]
        # Use Poisson noise as a lower bound on the scale, which matters when most days are empty.
        scale = max(1.4826 * np.median(np.abs(residuals)), np.exp(-level / 2))
        sqrt_weights = np.clip(
            1 - (residuals / (_OUTLIER_DEVIATIONS * scale)) ** 2, 0, None
        )
        coefs, *_ = np.linalg.lstsq(
            design[:history_days] * sqrt_weights[:, None],
            (log_totals - level) * sqrt_weights,
        )
        fitted = level + design @ coefs

    weights, curve = sqrt_weights**2, np.exp(fitted)
    return (
        curve[history_days:] * (weights @ totals) / (weights @ curve[:history_days]),
        weights,
    )


def forecast_demand(
    trips: DataFrame, history: DateRange = STANDARD_HISTORY, horizon: int = 28
) -> DataFrame:
    """Return `forecast` and `actual` pickups per 0.1-degree cell for `horizon` days after `history`."""
    history_days = len(history.dates())
    full_range = DateRange(history.start, history.end + timedelta(days=horizon))
    day = datediff(to_date("pickup_datetime"), lit(history.start)).alias("day")
    counts = materialize(
        filter_city_pickups(trips)
        .filter(full_range.covers_day_of("pickup_datetime"))
        .groupBy(day, *grid_cell(PICKUP, 10))
        .agg(count("*").alias("actual"))
    )
    history_counts = counts.filter(col("day") < history_days)

    totals = dict(history_counts.groupBy("day").sum("actual").collect())
    series = np.array(
        [totals.get(day_index, 0) for day_index in range(history_days)], dtype=float
    )
    city_forecast, weights = fit_city_curve(series, horizon)

    weighted_pickups = F.sum(col("actual") * get(lit(weights), col("day")))
    shares = history_counts.groupBy(*CELL_COLUMNS).agg(
        (weighted_pickups / max(float(weights @ series), 1.0)).alias("share")
    )
    forecasts = shares.select(
        "*", posexplode(lit(city_forecast)).alias("ahead", "city")
    )
    return (
        forecasts.withColumn("day", col("ahead") + history_days)
        .join(counts, ["day", *CELL_COLUMNS], "left")
        .select(
            date_add(lit(history.start), "day").alias("date"),
            *CELL_COLUMNS,
            zeroifnull("actual").alias("actual"),
            (col("share") * col("city")).alias("forecast"),
        )
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per area for the four weeks from 1 June 2015."""
    return forecast_demand(read_table(spark, data_dir, "lake_trips"))

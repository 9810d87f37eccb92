"""Forecast daily operation counts per region for capacity planning.

The forecast combines a region's recent level, linear trend and multiplicative weekday seasonality.
Outliers such as outages or runaway usage are excluded from all three, as they don't reflect demand.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    greatest,
    lit,
    regr_slope,
    sqrt,
    when,
)

from meterhouse.functions.dates import date_literal
from meterhouse.operators.series import daily_series

_LEVEL_DAYS = 28
# An outlier differs from its weekday's median by more than this factor and more than Poisson noise.
_OUTLIER_FACTOR = 1.6
_OUTLIER_DEVIATIONS = 4
# Pseudocount of operations added to each weekday, which keeps the weekday factors of low-volume
# regions near 1.
_PRIOR_OPERATIONS = 20


def forecast_operations(
    raw_df: DataFrame, start: date, last_known: date, days: int
) -> DataFrame:
    """Forecast ``days`` days after ``last_known`` from the history since ``start``, with actuals.

    Rows dated after ``last_known`` only populate ``actual_operations``, so the forecast can be
    backtested on held-out days.
    """
    end = last_known + timedelta(days)
    series = daily_series(
        raw_df, ["region"], count("*"), "actual_operations", start, end
    )
    by_region = Window.partitionBy("region")
    by_weekday = Window.partitionBy("region", dayofweek("operation_date"))
    day_offset, observed, median, cleaned, factor, adjusted = map(
        col, ("ahead", "known", "usual", "normal", "factor", "adjusted")
    )

    exceeds_ratio = (observed > median * _OUTLIER_FACTOR) | (
        observed < median / _OUTLIER_FACTOR
    )
    exceeds_noise = F.abs(observed - median) > _OUTLIER_DEVIATIONS * sqrt(median + 1)
    prior = _PRIOR_OPERATIONS / greatest(count(cleaned).over(by_weekday), lit(1))
    weekday_factor = (avg(cleaned).over(by_weekday) + prior) / (
        avg(cleaned).over(by_region) + prior
    )
    history = (
        series.withColumn("ahead", datediff("operation_date", date_literal(last_known)))
        .withColumn("known", when(day_offset <= 0, col("actual_operations")))
        .withColumn("usual", F.median(observed).over(by_weekday))
        .withColumn("normal", when(~(exceeds_ratio & exceeds_noise), observed))
        .withColumn("factor", coalesce(weekday_factor, lit(1.0)))
        .withColumn("adjusted", cleaned / factor)
    )

    # If most recent days are outliers, assume a level shift and use the median of all recent days.
    is_recent = day_offset > -_LEVEL_DAYS
    recent = when(is_recent, adjusted)
    recent_median = F.median(when(is_recent, observed / factor)).over(by_region)
    has_enough_days = count(recent).over(by_region) >= _LEVEL_DAYS / 2
    level = when(has_enough_days, avg(recent).over(by_region)).otherwise(recent_median)
    slope = coalesce(regr_slope(adjusted, day_offset).over(by_region), lit(0.0))
    trend_days = day_offset - avg(when(is_recent & (day_offset <= 0), day_offset)).over(
        by_region
    )
    forecast = greatest((level + slope * trend_days) * factor, lit(0.0))
    return (
        history.withColumns(
            {
                "forecast_operations": F.round(forecast, 3),
                "learned": F.sum(observed).over(by_region),
            }
        )
        .filter((day_offset > 0) & (col("learned") > 0))
        .select("region", "operation_date", "actual_operations", "forecast_operations")
    )

"""Capacity reports: daily usage trends, volume anomalies and peak load per region."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    dayofmonth,
    greatest,
    lag,
    last_day,
    least,
    struct,
    trunc,
    when,
)

from meterhouse.functions.amounts import credits, has_finite_amount
from meterhouse.functions.dates import truncate_to_hour
from meterhouse.operators.series import daily_series, holt_smoothing

_SERIES_KEYS = ("region", "currency")


def usage_trend(raw: DataFrame, start: date, end: date) -> DataFrame:
    """Return daily credits per region and currency, with 7-day mean, 7-day lag and MTD total."""
    daily = daily_series(
        raw, _SERIES_KEYS, F.sum(credits()), "total_credits", start, end
    )
    date_window = Window.partitionBy(*_SERIES_KEYS).orderBy("operation_date")
    week_window = date_window.rowsBetween(-6, 0)
    month_window = Window.partitionBy(*_SERIES_KEYS, trunc("operation_date", "month"))
    return daily.withColumns(
        {
            "mean_7d": when(
                F.count("*").over(week_window) == 7,
                avg("total_credits").over(week_window),
            ),
            "week_before": lag("total_credits", 7).over(date_window),
            "month_to_date": F.sum("total_credits").over(
                month_window.orderBy("operation_date")
            ),
        }
    )


def smoothed_usage(
    raw: DataFrame,
    start: date,
    end: date,
    level_weight: float = 0.2,
    trend_weight: float = 0.1,
) -> DataFrame:
    """Estimate the level and trend of daily credits per region and currency by Holt smoothing."""
    finite_rows = raw.filter(has_finite_amount())
    daily = daily_series(
        finite_rows, _SERIES_KEYS, F.sum(credits()), "total_credits", start, end
    )
    return holt_smoothing(
        daily, _SERIES_KEYS, "total_credits", level_weight, trend_weight
    )


def volume_anomalies(
    raw: DataFrame, start: date, end: date, min_baseline: int = 2
) -> DataFrame:
    """Find days when a region's operation count is over twice or under half its baseline.

    The baseline is the median for the same weekday over the previous four weeks, so one outlier
    week does not trigger later alerts. Missing files appear as drops and runaway usage as surges.
    """
    lookback_start = start - timedelta(weeks=4)
    daily = daily_series(
        raw, ["region"], F.count("*"), "operation_count", lookback_start, end
    )
    date_window = Window.partitionBy("region").orderBy("operation_date")
    lags = [
        lag("operation_count", 7 * weeks).over(date_window) for weeks in (1, 2, 3, 4)
    ]
    middle_two_sum = sum(lags) - least(*lags) - greatest(*lags)
    count = col("operation_count")
    baseline = col("baseline")
    anomaly_kind = when(count > 2 * baseline, "surge").when(
        count < baseline / 2, "drop"
    )
    return (
        daily.withColumn("baseline", middle_two_sum / 2)
        .withColumn("kind", anomaly_kind)
        .filter((baseline >= min_baseline) & col("kind").isNotNull())
    )


def peak_load(raw: DataFrame) -> DataFrame:
    """Find each month's peak hour per region and resource type, by distinct active resources."""
    keys = ["region", "resource_type"]
    hourly = (
        raw.dropna(subset=["timestamp", "resource_id"])
        .groupBy(*keys, truncate_to_hour("timestamp").alias("hour"))
        .agg(
            count_distinct("resource_id").alias("resources"),
            F.count("*").alias("operations"),
        )
    )
    peak_sort_key = struct(-col("resources"), "hour", "resources", "operations")
    hours_in_month = 24 * dayofmonth(last_day("usage_month"))
    return (
        hourly.groupBy(
            trunc(col("hour").cast("date"), "month").alias("usage_month"), *keys
        )
        .agg(
            F.min(peak_sort_key).alias("peak"),
            F.sum("resources").alias("resource_hours"),
        )
        .select(
            "usage_month",
            *keys,
            col("peak.hour").alias("peak_hour"),
            col("peak.resources").alias("peak_resources"),
            col("peak.operations").alias("peak_operations"),
            (col("resource_hours") / hours_in_month).alias("mean_resources"),
        )
    )

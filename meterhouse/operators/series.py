"""Daily time series. Each has one row per day, so its length is bounded by its date range."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_sort,
    coalesce,
    col,
    collect_list,
    date_sub,
    element_at,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    size,
    struct,
    when,
)

from meterhouse.functions.dates import (
    date_literal,
    operation_date_between,
    operation_date,
)


def daily_series(
    raw_df: DataFrame,
    keys: Sequence[str],
    measure: Column,
    output_col: str,
    start: date,
    end: date,
) -> DataFrame:
    """Aggregate raw rows by key and ``operation_date``, filling missing days with 0.

    Returns one series for each non-null key with rows in the date range.
    """
    daily_df = (
        raw_df.filter(operation_date_between(start, end))
        .dropna(subset=list(keys))
        .groupBy(*keys, operation_date().alias("_day"))
        .agg(measure.alias(output_col))
    )
    # Each day with data fills the gap after it; the first also fills the gap before it.
    window = Window.partitionBy(*keys).orderBy("_day")
    fill_start = when(lag("_day").over(window).isNull(), date_literal(start)).otherwise(
        col("_day")
    )
    fill_end = coalesce(date_sub(lead("_day").over(window), 1), date_literal(end))
    value = when(col("operation_date") == col("_day"), col(output_col))
    return (
        daily_df.withColumn("_days", sequence(fill_start, fill_end))
        .withColumn("operation_date", explode("_days"))
        .select(*keys, "operation_date", coalesce(value, lit(0)).alias(output_col))
    )


def previous_month_value(
    value_col: str, keys: Sequence[str], month_col: str = "usage_month"
) -> Column:
    """Return a monthly table's value for the same keys in the previous calendar month, or null."""
    window = Window.partitionBy(*keys).orderBy(month_col)
    is_consecutive = add_months(lag(month_col).over(window), 1) == col(month_col)
    return when(is_consecutive, lag(value_col).over(window))


def holt_smoothing(
    series: DataFrame,
    keys: Sequence[str],
    value_col: str,
    level_weight: float,
    trend_weight: float,
) -> DataFrame:
    """Add ``level`` and ``trend`` columns to a gap-free series using Holt's linear smoothing.

    The level is initialized to the first day's value and the trend to 0. There is no look-ahead.
    """

    def build_point(day: Column, level: Column, trend: Column) -> Column:
        return struct(
            day["operation_date"].alias("operation_date"),
            day[value_col].alias(value_col),
            level.alias("level"),
            trend.alias("trend"),
        )

    def smooth_next_day(acc: Column, day: Column) -> Column:
        prev = element_at(acc, -1)
        forecast = prev["level"] + prev["trend"]
        level = level_weight * day[value_col] + (1 - level_weight) * forecast
        trend = (
            trend_weight * (level - prev["level"]) + (1 - trend_weight) * prev["trend"]
        )
        return array_append(acc, build_point(day, level, trend))

    days = col("_days")
    first_point = build_point(days[0], days[0][value_col], lit(0.0))
    initial = array(first_point).cast(
        f"array<struct<operation_date: date, {value_col}: double, level: double, trend: double>>"
    )
    return (
        series.groupBy(*keys)
        .agg(
            array_sort(collect_list(struct("operation_date", value_col))).alias("_days")
        )
        .select(
            *keys,
            inline(aggregate(F.slice(days, 2, size(days)), initial, smooth_next_day)),
        )
    )

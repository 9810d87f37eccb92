"""Entry points that run the capacity, revenue and resource reports on an export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics import capacity, estimates, resources, revenue
from meterhouse.sources.export import read_raw
from meterhouse.storage import join, work_folder, write_table

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 6, 30)


def regional_usage_trend(
    spark: SparkSession, export_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Return daily credits per region and currency, with a 7-day mean and month-to-date totals."""
    return capacity.usage_trend(read_raw(spark, export_dir), start, end)


def smoothed_regional_usage(
    spark: SparkSession, export_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Estimate the smoothed level and trend of each region's daily credits."""
    return capacity.smoothed_usage(read_raw(spark, export_dir), start, end)


def regional_usage_anomalies(
    spark: SparkSession,
    export_dir: str,
    start: date = date(2024, 1, 29),
    end: date = LAST_DAY,
) -> DataFrame:
    """Find days when a region's volume surged or dropped relative to its weekday baseline."""
    return capacity.volume_anomalies(read_raw(spark, export_dir), start, end)


def regional_peak_load(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find each month's peak hour per region and resource type."""
    return capacity.peak_load(read_raw(spark, export_dir))


def monthly_revenue_growth(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute each region's share of monthly credits and its month-over-month growth."""
    return revenue.monthly_growth(read_raw(spark, export_dir))


def usage_rollup(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build a usage cube for dashboards over month, region, tier and resource type."""
    return revenue.usage_rollup(read_raw(spark, export_dir))


def tier_unit_economics(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute credits per user, resource and operation for each tier and month."""
    return revenue.tier_economics(read_raw(spark, export_dir))


def tier_price_volume_split(spark: SparkSession, export_dir: str) -> DataFrame:
    """Decompose the monthly change in credits into volume and price effects."""
    return revenue.price_volume_split(read_raw(spark, export_dir))


def user_revenue_bridge(spark: SparkSession, export_dir: str) -> DataFrame:
    """Break down the monthly change in credits by new, reactivated, retained and churned users."""
    return revenue.user_bridge(read_raw(spark, export_dir))


def invoice_totals(spark: SparkSession, export_dir: str) -> DataFrame:
    """Sum each invoice's charges and refunds, and count its distinct users and currencies."""
    return revenue.invoice_totals(read_raw(spark, export_dir))


def invoice_late_adjustments(
    spark: SparkSession, export_dir: str, grace_days: int = 3
) -> DataFrame:
    """Compute invoice adjustments for rows that arrived after month-end close."""
    return revenue.late_adjustments(read_raw(spark, export_dir), grace_days)


def top_users_by_credits(
    spark: SparkSession, export_dir: str, top_n: int = 10
) -> DataFrame:
    """Rank the top users per month and currency, with their cumulative share of credits."""
    return revenue.top_users(read_raw(spark, export_dir), top_n)


def failed_operation_runs(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find consecutive failures per resource and operation type, with their recovery times."""
    return resources.failure_runs(read_raw(spark, export_dir))


def resource_tier_history(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each resource's service tier history as validity intervals."""
    return resources.tier_history(read_raw(spark, export_dir))


def approx_active_users(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write a user sketch per region and day, then estimate daily, monthly and overall users."""
    path = join(work_folder(spark, "sketches"), "daily_users")
    sketches = write_table(
        estimates.daily_user_sketches(read_raw(spark, export_dir)), path
    )
    return estimates.active_users(sketches)


def approx_credit_percentiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of credits per operation."""
    return estimates.credit_percentiles(read_raw(spark, export_dir))


def approx_heavy_hitter_resources(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find resources that account for at least 0.5% of a region's operations."""
    return estimates.heavy_hitter_resources(read_raw(spark, export_dir))


def stratified_sample(spark: SparkSession, export_dir: str, seed: int = 0) -> DataFrame:
    """Draw a 1% stratified sample of operations for exploratory analysis."""
    return estimates.exploration_sample(read_raw(spark, export_dir), seed=seed)

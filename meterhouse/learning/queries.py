"""Queries that train models on the earlier rows of an export and apply them to the later rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterhouse.functions.dates import date_literal
from meterhouse.learning import drills, forecast, oddities, operations, segments
from meterhouse.sources.export import DRILL, read_raw, read_table
from meterhouse.storage import join, work_folder, write_table

FIRST_TEST_DAY = date(2024, 6, 1)


def regional_usage_forecast(
    spark: SparkSession,
    export: str,
    start: date = date(2024, 1, 1),
    last_known: date = date(2024, 6, 16),
    days: int = 14,
) -> DataFrame:
    """Forecast each region's daily operations, two weeks ahead by default, alongside actuals."""
    return forecast.forecast_operations(
        read_raw(spark, export), start, last_known, days
    )


def operation_failure_model(
    spark: SparkSession, export: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train and save the failure model, then score the test set."""
    train_df, test_df = _train_test_split(read_raw(spark, export), first_test_day)
    model = _store(operations.train_failure_model(train_df), "operation_failure")
    return operations.score_failures(test_df, model)


def operation_cost_model(
    spark: SparkSession, export: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train and save the cost model, then score the test set."""
    train_df, test_df = _train_test_split(read_raw(spark, export), first_test_day)
    model = _store(operations.train_cost_model(train_df), "operation_cost")
    return operations.score_costs(test_df, model)


def user_usage_segments(spark: SparkSession, export: str) -> DataFrame:
    """Cluster users into four segments by their mix of resource types."""
    return segments.segment_users(read_raw(spark, export))


def unusual_billing_detection(
    spark: SparkSession, export: str, min_score: float = 3.0
) -> DataFrame:
    """Return anomalous user-days, ranked within each month, with the reason each was flagged."""
    return oddities.review_queue(
        oddities.score_user_days(read_raw(spark, export)), min_score
    )


def detection_drill(spark: SparkSession, export: str) -> DataFrame:
    """Report the review queue size and the number of injected incidents detected per threshold."""
    return drills.evaluate_detection(
        read_raw(spark, export), read_table(spark, export, DRILL)
    )


def _train_test_split(
    raw_df: DataFrame, split_date: date
) -> tuple[DataFrame, DataFrame]:
    is_train = col("timestamp") < date_literal(split_date).cast("timestamp_ntz")
    return raw_df.filter(is_train), raw_df.filter(~is_train)


def _store(model: DataFrame, name: str) -> DataFrame:
    return write_table(
        model.coalesce(1), join(work_folder(model.sparkSession, "models"), name)
    )

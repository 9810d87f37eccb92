"""Find pending days: all days missing from the ledger, including historical gaps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, lit

from meterhouse.functions.dates import date_literal, date_range
from meterhouse.sources.layout import build_manifest


def pending_days(ledger: DataFrame, base_url: str, start: date, end: date) -> DataFrame:
    """Return the manifest of days in the range that are missing from the ledger."""
    processed_days = ledger.select("partition_date").filter(_in_range(start, end))
    # Safe to broadcast: the ledger has one row per day, so the date range bounds this side's size.
    return build_manifest(ledger.sparkSession, base_url, start, end).join(
        broadcast(processed_days), "partition_date", "left_anti"
    )


def count_days(ledger: DataFrame, start: date, end: date) -> DataFrame:
    """Return one row counting days in the range, all processed days, and pending days in range."""
    candidate_count = lit(len(date_range(start, end))).cast("bigint")
    return ledger.agg(
        candidate_count.alias("candidate_count"),
        count("*").alias("processed_count"),
        (candidate_count - count_if(_in_range(start, end))).alias("pending_count"),
    )


def _in_range(start: date, end: date) -> Column:
    return col("partition_date").between(date_literal(start), date_literal(end))

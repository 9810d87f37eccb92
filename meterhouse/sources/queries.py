"""Data quality checks on the source files captured in an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources import diagnosis
from meterhouse.sources.export import read_daily_text, read_ledger, read_raw
from meterhouse.storage import join, work_folder


def source_schema_profile(spark: SparkSession, export: str) -> DataFrame:
    """Profile each daily file's columns and inferred types to detect drift from the raw schema."""
    return diagnosis.profile_schemas(*read_daily_text(spark, export))


def malformed_line_quarantine(spark: SparkSession, export: str) -> DataFrame:
    """Quarantine the malformed lines that block a daily file from loading, so it can be fixed."""
    _, lines_df = read_daily_text(spark, export)
    return diagnosis.quarantine_lines(
        lines_df, join(work_folder(spark, "quarantine"), "lines")
    )


def reissued_file_diff(spark: SparkSession, export: str) -> DataFrame:
    """Report the recorded dates whose source file differs from the stored rows, and by how much."""
    headers_df, lines_df = read_daily_text(spark, export)
    return diagnosis.compare_with_stored(
        headers_df, lines_df, read_raw(spark, export), read_ledger(spark, export)
    )

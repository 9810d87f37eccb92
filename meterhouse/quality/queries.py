"""Entry points that run the data quality reports and audits on an export."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterhouse.models.marts import REGION_MART
from meterhouse.plans.build import update_marts
from meterhouse.plans.queries import FIRST_DAY, LAST_DAY
from meterhouse.quality import audits, checks, profiles
from meterhouse.quality.quarantine import publish_with_quarantine
from meterhouse.sources.export import attach_export, read_ledger, read_raw
from meterhouse.warehouse.tables import QUARANTINE


def not_null_report(spark: SparkSession, export: str) -> DataFrame:
    """Report failures for all 16 not-null rules, the only checks that block a build."""
    return checks.not_null_report(read_raw(spark, export))


def row_rules_report(spark: SparkSession, export: str) -> DataFrame:
    """Check the expectations beyond not-null: sign, currency and date consistency."""
    return checks.row_rules_report(read_raw(spark, export))


def grain_uniqueness(
    spark: SparkSession, export: str, grain: Sequence[str] = checks.OPERATION_GRAIN
) -> DataFrame:
    """Find operations with multiple rows, whether exact duplicates or conflicting versions."""
    return checks.find_duplicate_keys(read_raw(spark, export), grain)


def resent_operation_overcharge(spark: SparkSession, export: str) -> DataFrame:
    """Report the invoices inflated by duplicate rows and the amount overcharged."""
    return checks.overcharged_invoices(read_raw(spark, export))


def failure_trace_to_files(spark: SparkSession, export: str) -> DataFrame:
    """Trace each failed not-null rule to its source files."""
    return checks.trace_nulls_to_files(
        read_raw(spark, export), read_ledger(spark, export)
    )


def region_profile(spark: SparkSession, export: str) -> DataFrame:
    """Rank regions by total stored usage, highest first."""
    return profiles.region_profile(read_raw(spark, export))


def raw_column_profile(spark: SparkSession, export: str) -> DataFrame:
    """Report the null, distinct and top value counts of every source column."""
    return profiles.column_profile(read_raw(spark, export))


def dimension_spelling_variants(spark: SparkSession, export: str) -> DataFrame:
    """Find spelling variants that split one region, tier, type or currency across mart rows."""
    return profiles.spelling_variants(read_raw(spark, export))


def late_arrival_profile(spark: SparkSession, export: str) -> DataFrame:
    """Profile arrival delays to show when a day's totals can be considered complete."""
    return profiles.arrival_delays(read_raw(spark, export))


def day_rows_by_label(
    spark: SparkSession, export: str, day: date = date(2024, 6, 7)
) -> DataFrame:
    """Return the raw rows whose year, month and day labels match the given date."""
    return audits.filter_by_label_date(read_raw(spark, export), day)


def load_audit(spark: SparkSession, export: str) -> DataFrame:
    """Reconcile the ledger's row counts with the raw table."""
    return audits.audit_loads(read_raw(spark, export), read_ledger(spark, export))


def label_deletion_preview(
    spark: SparkSession, export: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Summarize the rows in other partitions that the next load would delete by label date."""
    return audits.preview_label_deletions(
        read_raw(spark, export), read_ledger(spark, export), start, end
    )


def mart_restatements(spark: SparkSession, export: str) -> DataFrame:
    """Return the region mart rows restated by late-arriving data."""
    return audits.restatements(read_raw(spark, export))


def mart_reconciliation(spark: SparkSession, export: str) -> DataFrame:
    """Publish both marts and reconcile their operation and credit totals with the raw table."""
    warehouse = attach_export(spark, export)
    update_marts(warehouse)
    return audits.reconcile_marts(warehouse)


def quarantine_and_publish(spark: SparkSession, export: str) -> DataFrame:
    """Publish the marts from valid rows and return the region mart with a quarantined row count."""
    warehouse = attach_export(spark, export)
    publish_with_quarantine(warehouse).raise_if_failed()
    quarantined_count = lit(warehouse.read(QUARANTINE).count()).cast("bigint")
    return warehouse.read(REGION_MART.table).withColumn(
        "quarantined_rows", quarantined_count
    )

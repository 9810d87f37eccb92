"""Entry points that run the privacy jobs and reports on an export or a working copy of it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.dates import is_in_dates
from meterhouse.models.marts import MART_TABLES, REGION_MART
from meterhouse.plans.build import update_marts
from meterhouse.privacy import erasure, exposure, retention, sharing
from meterhouse.sources.export import (
    attach_export,
    read_raw,
    read_requests,
    create_working_copy,
)
from meterhouse.storage import join, work_folder
from meterhouse.warehouse import RAW

RETENTION_CUTOFF = date(2024, 4, 1)


def minimized_billing(spark: SparkSession, export: str) -> DataFrame:
    """Publish the operations without their personal data columns, for unrestricted use."""
    path = join(work_folder(spark, "unrestricted"), "minimized_billing")
    return sharing.publish_minimized(read_raw(spark, export), path)


def restricted_user_usage(spark: SparkSession, export: str) -> DataFrame:
    """Publish monthly usage per user to a restricted directory, separate from the marts."""
    return sharing.publish_user_usage(
        read_raw(spark, export), work_folder(spark, "restricted")
    )


def mart_small_group_audit(
    spark: SparkSession, export: str, min_users: int = 5
) -> DataFrame:
    """Find mart rows that aggregate few enough users to risk re-identification."""
    return exposure.small_mart_groups(read_raw(spark, export), min_users)


def linked_identities(spark: SparkSession, export: str) -> DataFrame:
    """Group users who are linked through shared resources or invoices."""
    return exposure.linked_users(read_raw(spark, export))


def retention_delete(
    spark: SparkSession, export: str, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Delete the partitions before the cutoff and return the resulting raw table."""
    warehouse = create_working_copy(spark, export)
    retention.delete_before(warehouse, cutoff)
    return warehouse.read(RAW)


def retention_anonymize(
    spark: SparkSession, export: str, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Anonymize the partitions before the cutoff and return the resulting raw table."""
    warehouse = create_working_copy(spark, export, with_ledger=False)
    retention.anonymize_before(warehouse, cutoff)
    return warehouse.read(RAW)


def erasure_footprint(spark: SparkSession, export: str) -> DataFrame:
    """Count, per requester, the rows erasure would delete and those that could re-identify them."""
    return exposure.erasure_footprint(
        read_raw(spark, export), read_requests(spark, export)
    )


def erase_users(spark: SparkSession, export: str) -> DataFrame:
    """Erase the requesting users and return the resulting raw table."""
    warehouse = create_working_copy(spark, export, with_ledger=False)
    erasure.erase(warehouse, read_requests(spark, export))
    return warehouse.read(RAW)


def erasure_mart_recompute(spark: SparkSession, export: str) -> DataFrame:
    """Run an erasure and return the updated region mart with recomputed rows flagged."""
    warehouse = create_working_copy(
        spark, export, with_ledger=False, partitioned=MART_TABLES
    )
    update_marts(warehouse)
    erasure.erase(warehouse, read_requests(spark, export))
    is_recomputed = is_in_dates("operation_date", update_marts(warehouse))
    return warehouse.read(REGION_MART.table).withColumn("recomputed", is_recomputed)


def user_partition_index(spark: SparkSession, export: str) -> DataFrame:
    """List the partitions an erasure must scan for each requester, using only the user index."""
    warehouse = attach_export(spark, export)
    erasure.build_user_index(warehouse)
    return erasure.candidate_partitions(warehouse, read_requests(spark, export))

"""Tests that date-partitioned writes use small tasks, since each task sorts all of its rows."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame

from meterhouse.operators.clustering import cluster_by_column
from meterhouse.plans.load import load_typed_rows
from meterhouse.privacy import queries as privacy
from meterhouse.privacy.retention import anonymize_before
from meterhouse.session import parallelism, small_tasks, temporary_settings
from meterhouse.sources.export import read_raw
from meterhouse.warehouse import LEDGER, RAW
from meterhouse.warehouse.folders import create_empty_dataframe
from tests.compare import assert_rows
from tests.days import JAN1, JAN2, create_raw_df, row

# Spark assigns even a tiny file a 4 MB open cost, so this many files reach the task size limit.
FILES_PER_TASK = 4


@pytest.fixture(scope="module")
def days(spark) -> list[date]:
    return [JAN1 + timedelta(n) for n in range(2 * FILES_PER_TASK * parallelism(spark))]


@pytest.fixture(scope="module")
def export(spark, days, tmp_path_factory) -> str:
    """Create an export with one single-row file per day and return its path."""
    export_dir = tmp_path_factory.mktemp("days")
    create_raw_df(spark, map(row, days)).write.partitionBy("partition_date").parquet(
        str(export_dir / "raw_billing.parquet")
    )
    create_empty_dataframe(spark, LEDGER.columns).write.parquet(
        str(export_dir / "processed_partitions.parquet")
    )
    return str(export_dir)


def count_max_files_per_task(df: DataFrame) -> int:
    """Return the maximum file count per write task, whose output files all share a filename."""
    return max(Counter(path.rsplit("/", 1)[-1] for path in df.inputFiles()).values())


def test_small_tasks_keeps_lower_limits_and_restores_config_on_last_exit(spark):
    scan_key = "spark.sql.files.maxPartitionBytes"
    shuffle_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with temporary_settings(spark, {scan_key: "1GB", shuffle_key: "2k"}):
        first_context = small_tasks(spark)
        second_context = small_tasks(spark)
        first_context.__enter__()
        with second_context:
            first_context.__exit__(None, None, None)
            assert (spark.conf.get(scan_key), spark.conf.get(shuffle_key)) == (
                str(16 << 20),
                "2048",
            )
        assert (spark.conf.get(scan_key), spark.conf.get(shuffle_key)) == ("1GB", "2k")


def test_restoring_large_export_limits_task_size(spark, warehouse, export, days):
    restored_df = warehouse.restore(read_raw(spark, export)).read(RAW)
    assert count_max_files_per_task(restored_df) <= FILES_PER_TASK
    assert_rows(restored_df, map(row, days))


def test_sorted_rows_are_shuffled_when_partitions_are_too_large(spark):
    num_cores = parallelism(spark)
    df = spark.range(num_cores * 1_100_000, numPartitions=num_cores).selectExpr(
        "id div 100000 AS day"
    )
    assert cluster_by_column(df, "day") is not df


def test_anonymizing_old_partitions_limits_task_size(spark, warehouse, export, days):
    warehouse.restore(read_raw(spark, export))
    assert anonymize_before(warehouse, days[-1] + timedelta(1)) == set(days)
    assert count_max_files_per_task(warehouse.read(RAW)) <= FILES_PER_TASK


def test_loading_typed_rows_limits_task_size(spark, warehouse, export, days):
    load_typed_rows(warehouse, read_raw(spark, export), "https://store.example/billing")
    assert count_max_files_per_task(warehouse.read(RAW)) <= FILES_PER_TASK
    assert_rows(warehouse.read(RAW), map(row, days))


def test_retention_anonymize_keeps_all_rows_and_limits_task_size(spark, export, days):
    result_df = privacy.retention_anonymize(spark, export, JAN2)
    assert count_max_files_per_task(result_df) <= FILES_PER_TASK
    anonymized_row = row(JAN1, user_id=-1, resource_id=None, invoice_id=None)
    assert_rows(result_df, [anonymized_row, *map(row, days[1:])])


def test_retention_delete_keeps_newer_rows_and_limits_task_size(spark, export, days):
    result_df = privacy.retention_delete(spark, export, JAN2)
    assert count_max_files_per_task(result_df) <= FILES_PER_TASK
    assert_rows(result_df, map(row, days[1:]))

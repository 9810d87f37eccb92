"""Tests for job efficiency and safety on a cluster: pruning, shuffle counts and shared storage."""

from __future__ import annotations

import re
from datetime import date
from types import SimpleNamespace

import pytest

from meterhouse import storage
from meterhouse.analytics import queries as analytics
from meterhouse.cli import find_queries
from meterhouse.models.marts import MARTS
from meterhouse.operators.skew import prepare_for_skewed_join
from meterhouse.plans.raw import index_users
from meterhouse.quality import audits, checks
from meterhouse.schema import OPERATION_COLUMNS
from meterhouse.session import temporary_settings
from meterhouse.sources.export import read_raw
from meterhouse.streaming.deduplicate import filter_new_operations
from tests.days import JAN1, JAN2, create_raw_df, row


@pytest.fixture
def plan_of(spark, capsys):
    def get_plan(df) -> str:
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.label)
def test_mart_uses_one_column_pruned_scan_and_one_shuffle(
    spark, small_export, plan_of, mart
):
    plan = plan_of(mart.from_raw(read_raw(spark, small_export)))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_sum" in plan and "user_id" not in plan and "resource_id" not in plan


def test_not_null_checks_use_one_scan_with_filter_pushdown(
    spark, small_export, plan_of
):
    plan = plan_of(checks.not_null_report(read_raw(spark, small_export)))
    assert plan.count("FileScan") == 1
    assert re.search(r"PushedFilters: \[Or\(.*IsNull\(user_id\)", plan)


def test_label_and_date_range_filters_are_pushed_down(spark, small_export, plan_of):
    filtered_df = audits.filter_by_label_date(
        read_raw(spark, small_export), date(2024, 6, 7)
    )
    assert re.search(
        r"PushedFilters: \[.*year,2024.*month,6.*day,7", plan_of(filtered_df)
    )
    trend_df = analytics.regional_usage_trend(spark, small_export)
    assert "GreaterThanOrEqual(timestamp" in plan_of(trend_df)


def test_top_users_applies_partial_limit_before_shuffle(spark, small_export, plan_of):
    plan = plan_of(analytics.top_users_by_credits(spark, small_export))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "erasure_footprint",
        "linked_identities",
        "user_partition_index",
        "reissued_file_diff",
    ],
)
def test_queries_use_equi_joins(spark, odd_export, plan_of, name):
    plan = plan_of(find_queries()[name](spark, odd_export))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_skewed_key_is_split_when_joining_an_aggregate(spark, plan_of):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )
    joined_df = df.join(prepare_for_skewed_join(df.groupBy("key").count()), "key").agg(
        {"id": "sum"}
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with temporary_settings(spark, skew_join_settings):
        joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("name", ["stratified_sample", "grain_uniqueness"])
def test_wide_rows_are_filtered_before_shuffle(spark, small_export, plan_of, name):
    plan = plan_of(find_queries()[name](spark, small_export))
    scan_stage_plan = re.split(r"(?<!Broadcast)Exchange ", plan.split("FileScan")[0])[
        -1
    ]
    assert "BroadcastHashJoin" in scan_stage_plan and "SortMergeJoin" not in plan


def test_deduplication_reads_only_digest_column_of_batch_partitions(
    spark, tmp_path, plan_of
):
    def create_operations_df(*days):
        return create_raw_df(spark, map(row, days)).select(*OPERATION_COLUMNS)

    path = str(tmp_path / "operations")
    filter_new_operations(
        spark, create_operations_df(JAN1, JAN2), path
    ).write.partitionBy("operation_date").parquet(path)
    new_df = filter_new_operations(spark, create_operations_df(JAN2), path)
    assert new_df.isEmpty() and "ReadSchema: struct<digest:binary>" in plan_of(new_df)
    assert [f"operation_date={JAN2}" in file for file in new_df.inputFiles()] == [True]


def test_user_index_splits_large_partition_across_tasks(spark):
    users_df = spark.range(200_000).selectExpr(
        "DATE'2024-01-01' AS partition_date", "id AS user_id"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        assert len(storage.materialize(index_users(users_df), "index").inputFiles()) > 1


def test_join_does_not_shuffle_bucketed_side(spark, plan_of):
    table_count = spark.sql("SHOW TABLES").count()
    with storage.ScratchSpace(spark, "test") as scratch:
        bucketed_df = scratch.keep_in_buckets(spark.range(100), ["id"])
        joined_df = bucketed_df.join(
            spark.range(50, 200, numPartitions=2).hint("merge"), "id"
        )
        assert plan_of(joined_df).count("Exchange") == 1 and joined_df.count() == 50
    assert spark.sql("SHOW TABLES").count() == table_count


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_folder in path
        for path in storage.materialize(spark.range(3), "test").inputFiles()
    )


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(session)


def test_temporary_settings_restores_original_config(spark):
    original_conf = dict(spark.conf.getAll)
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "made.up.key": 1}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf

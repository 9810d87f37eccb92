"""Tests for model builds, validation before publishing marts, and end-to-end runs."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from meterhouse.models import catalog, documentation
from meterhouse.models.marts import MART_TABLES, REGION_MART, TIER_MART, usage_totals
from meterhouse.models.rules import check
from meterhouse.models.views import NOT_NULL_RAW_COLUMNS
from meterhouse.plans.build import (
    BuildFailed,
    build,
    draft_mart,
    replace_mart,
    update_marts,
)
from meterhouse.plans.load import load, reload
from meterhouse.plans.refresh import attempt_history, refresh, scheduled_run
from meterhouse.quality.audits import MartReconciliationError, reconcile_marts
from meterhouse.quality.quarantine import publish_with_quarantine
from meterhouse.schema import SOURCE_COLUMNS
from meterhouse.session import create_local_dataframe
from meterhouse.warehouse import RAW, Warehouse
from meterhouse.warehouse.tables import QUARANTINE
from tests.compare import assert_rows
from tests.days import (
    JAN1,
    JAN2,
    JAN3,
    REGION_ROWS,
    TIER_ROWS,
    list_data_files,
    read_ledger_counts,
    line,
    create_raw_df,
    row,
)


@pytest.fixture
def built(warehouse, folder, source) -> Warehouse:
    folder.write_two_days()
    refresh(warehouse.create(MART_TABLES), source, JAN1, JAN2)
    return warehouse


def test_refresh_publishes_both_marts_and_is_idempotent(warehouse, folder, source):
    folder.write_two_days()
    for _ in range(2):
        result = refresh(warehouse, source, JAN1, JAN2)
        assert [rule.status for rule in result.build.results] == ["pass"] * 16
        assert_rows(warehouse.read(REGION_MART.table), REGION_ROWS)
        assert_rows(warehouse.read(TIER_MART.table), TIER_ROWS)
    assert result.load.loaded == []
    assert warehouse.state().broken_rules == []


@pytest.mark.parametrize("incremental", [False, True])
def test_staging_null_violation_preserves_raw_rows_and_last_valid_marts(
    built, folder, source, incremental
):
    mart_files = list_data_files(built, REGION_MART.table) | list_data_files(
        built, TIER_MART.table
    )
    folder.write(JAN3, [line(JAN3, region=None)])
    result = refresh(built, source, JAN1, JAN3, incremental).build

    assert result.broken_rules == built.state().broken_rules == ["stg_billing.region"]
    assert sum(rule.status == "skipped" for rule in result.results) == 10
    with pytest.raises(BuildFailed, match="stg_billing.region"):
        result.raise_if_failed()
    assert read_ledger_counts(built)[JAN3] == 1
    assert (
        list_data_files(built, REGION_MART.table)
        | list_data_files(built, TIER_MART.table)
        == mart_files
    )
    assert built.state().built_through == JAN2
    assert_rows(
        draft_mart(built, REGION_MART), [*REGION_ROWS, (JAN3, None, "EUR", 1.0, 1, 1.0)]
    )

    folder.write(JAN3, [line(JAN3)])
    reload(built, source, [JAN3])
    assert build(built, incremental=incremental).passed
    assert_rows(
        built.read(REGION_MART.table),
        [*REGION_ROWS, (JAN3, "west", "EUR", 1.0, 1, 1.0)],
    )


def test_mart_only_null_violation_is_published_but_fails_the_run(built, folder, source):
    folder.write(JAN3, [line(JAN3, service_tier=None)] * 2)
    result = refresh(built, source, JAN1, JAN3).build

    assert [r for r in result.results if r.status != "pass"] == [
        (TIER_MART.name, "service_tier", "fail", 5, 1)
    ]
    published_row = (JAN3, None, "create", "EUR", 2.0, 1.0, 2)
    assert_rows(built.read(TIER_MART.table), [*TIER_ROWS, published_row])


def test_not_null_raw_columns_match_model_validation_failures(spark):
    first_failure_by_column = {}
    for column in SOURCE_COLUMNS:
        results = check(
            usage_totals(create_raw_df(spark, [row(JAN1, **{column: None})]))
        )
        failed_models = [result.model for result in results if result.status == "fail"]
        if failed_models:
            first_failure_by_column[column] = failed_models[0]
    assert first_failure_by_column == NOT_NULL_RAW_COLUMNS


def test_update_rewrites_only_partitions_affected_by_new_rows(built, folder, source):
    unaffected_files = [list_data_files(built, table, JAN2) for table in MART_TABLES]
    folder.write(
        JAN3, [line(JAN3), line(JAN3, timestamp=datetime(2024, 1, 1), region="north")]
    )
    load(built, source, JAN1, JAN3)

    assert update_marts(built) == {JAN1, JAN3}
    assert update_marts(built) == set()
    assert (
        all(unaffected_files)
        and [list_data_files(built, table, JAN2) for table in MART_TABLES]
        == unaffected_files
    )
    reconcile_marts(built)


def test_update_propagates_deletes_from_reload(built, folder, source):
    folder.write(JAN2, [])
    reload(built, source, [JAN2])

    assert update_marts(built) == {JAN1, JAN2}
    without_late_row = (JAN1, "north", "JPY", 100.0, 1, 1.0)
    assert_rows(built.read(REGION_MART.table), [REGION_ROWS[0], without_late_row])


def test_views_reflect_newly_loaded_rows(spark, built, folder, source):
    sql = "SELECT count(*), sum(credit_used) FROM int_billing_enriched"
    assert spark.sql(sql).first() == (9, 171.0)
    folder.write(JAN3, [line(JAN3)])
    load(Warehouse(spark, built.root), source, JAN1, JAN3)
    assert spark.sql(sql).first() == (10, 172.0)


def test_query_and_preview_resolve_tables_by_name(built):
    sql = f"SELECT sum(total_credits) FROM {TIER_MART.name} WHERE currency = :currency"
    assert catalog.query(built, sql, currency="JPY").first()[0] == 150.0
    preview_rows = [
        tuple(record)
        for record in catalog.preview(built, REGION_MART.name, 3).collect()
    ]
    assert len(set(preview_rows)) == 3 and set(preview_rows) < set(REGION_ROWS)


def test_catalog_reports_lineage_rules_and_null_counts(built):
    columns = documentation.describe(built).collect()
    assert {
        (column.upstream, column.relation, column.row_count) for column in columns
    } == {
        (None, "raw_billing", 9),
        (None, "processed_partitions", 2),
        ("raw_billing", "stg_billing", 9),
        ("stg_billing", "int_billing_enriched", 9),
        ("int_billing_enriched", REGION_MART.name, 4),
        ("int_billing_enriched", TIER_MART.name, 4),
    }
    assert sum(column.has_not_null_rule for column in columns) == 16
    assert not any(
        column.is_personal for column in columns if column.relation.startswith("mart")
    )
    assert {
        column.null_count for column in columns if column.column_name == "success"
    } == {2}


def test_replace_mart_drops_stale_partitions(built, folder, source):
    folder.write(JAN2, [])
    reload(built, source, [JAN2])
    assert {
        record.operation_date for record in replace_mart(built, TIER_MART).collect()
    } == {JAN1}


def test_scheduled_runs_retry_a_failed_task_and_count_each_run_once(
    warehouse, folder, source
):
    folder.write(JAN1, [line(JAN1)])
    failures = [OSError("made-up outage")] * 2
    original_scan = source.scan

    def flaky_scan(days):
        if failures:
            raise failures.pop()
        return original_scan(days)

    source.scan = flaky_scan
    for _ in range(2):
        scheduled_run(
            warehouse, source, JAN1, datetime(2024, 1, 2), retry_delay=timedelta(0)
        )
    folder.write(JAN2, [line(JAN2)])
    assert scheduled_run(warehouse, source, JAN1, datetime(2024, 1, 3)).build.passed

    expected_history = [(JAN1, JAN2, 1, 1), (JAN2, JAN3, 2, 1), (JAN3, None, 1, None)]
    assert_rows(attempt_history(warehouse), expected_history)
    assert_rows(warehouse.read(RAW), [row(JAN1), row(JAN2)])

    failures += [OSError("made-up outage")] * 3
    with pytest.raises(OSError):
        scheduled_run(
            warehouse, source, JAN1, datetime(2024, 1, 4), retry_delay=timedelta(0)
        )


def test_quarantine_stores_full_invalid_rows_without_modifying_raw(
    built, folder, source
):
    folder.write(JAN3, [line(JAN3, user_id=None, operation_type=None)])
    load(built, source, JAN1, JAN3)
    raw_files = list_data_files(built, RAW)

    assert publish_with_quarantine(built).passed
    quarantined_row = (
        *row(JAN3, user_id=None, operation_type=None),
        ["user_id", "operation_type"],
    )
    assert_rows(built.read(QUARANTINE), [quarantined_row])
    assert_rows(built.read(REGION_MART.table), REGION_ROWS)
    assert list_data_files(built, RAW) == raw_files


@pytest.mark.parametrize(
    ("rows", "fault"),
    [
        (
            [(JAN1, "north", "EUR", 9.0, 1, 0.5), (JAN1, "north", "EUR", 9.0, 2, 0.5)],
            "twice",
        ),
        ([(JAN1, "north", "EUR", 18.0, 4, 0.5)], "miscounts"),
        ([(JAN1, "north", "EUR", 18.01, 3, 0.5)], "other credits"),
    ],
)
def test_reconciliation_fails_on_incorrect_mart(spark, built, rows, fault):
    table = REGION_MART.table
    with built.change() as transaction:
        transaction.replace(
            table,
            create_local_dataframe(spark, [*rows, *REGION_ROWS[1:]], table.columns),
        )
    with pytest.raises(MartReconciliationError, match=fault):
        reconcile_marts(built)

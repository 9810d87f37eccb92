"""Tests for catalog views of tables and models, and for custom columns, marts and rules."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from meterhouse.cli import main
from meterhouse.models import catalog, documentation, lineage
from meterhouse.models.examples import HOURLY_USAGE
from meterhouse.models.extensions import Extensions, CustomMart, Rule, define
from meterhouse.models.marts import REGION_MART, TIER_MART
from meterhouse.plans.build import build, recompute_erased_dates
from meterhouse.plans.load import load
from meterhouse.plans.refresh import refresh
from meterhouse.privacy.erasure import erase
from meterhouse.schema import ERASURE_REQUEST_COLUMNS
from meterhouse.session import create_local_dataframe
from meterhouse.sources.daily_files import Source
from meterhouse.warehouse import Warehouse
from tests.compare import assert_rows, rows_of
from tests.days import JAN1, JAN2, REGION_ROWS, TIER_ROWS, create_raw_df, row


def test_views_reflect_changes_from_another_session(spark, warehouse, folder):
    catalog.create_temp_views(warehouse.create())
    catalog.register_catalog_views(warehouse, "billing")
    other_spark = spark.newSession()
    other_warehouse = Warehouse(other_spark, warehouse.root)

    def count_view_rows() -> set[int]:
        temp_views = [
            spark.table(name) for name in ("stg_billing", "int_billing_enriched")
        ]
        return {
            df.count()
            for df in (*temp_views, spark.newSession().table("billing.stg_billing"))
        }

    def create_erasure_requests(*user_ids: int):
        request_rows = [
            (user_id, user_id, datetime(2024, 7, 1)) for user_id in user_ids
        ]
        return create_local_dataframe(
            other_spark, request_rows, ERASURE_REQUEST_COLUMNS
        )

    assert count_view_rows() == {0}
    folder.write_two_days()
    refresh(other_warehouse, Source(other_spark, str(folder.root)), JAN1, JAN2)
    assert count_view_rows() == {9}
    assert_rows(spark.table(f"billing.{REGION_MART.name}"), REGION_ROWS)
    erase(other_warehouse, create_erasure_requests(4))
    assert count_view_rows() == {6}
    erase(other_warehouse, create_erasure_requests(1, 2, 3, 5))
    assert count_view_rows() == {0}


def test_rows_of_unrecorded_days_can_be_hidden(spark, warehouse, folder, source):
    folder.write_two_days()
    load(warehouse.restore(create_raw_df(spark, [row(JAN2)])), source, JAN1, JAN1)
    sql = "SELECT count(*) FROM stg_billing"
    assert catalog.query(warehouse, sql, recorded_only=True).first()[0] == 4
    assert spark.sql(sql).first()[0] == 5


def test_custom_column_and_rules_gate_the_build(
    spark, warehouse, folder, source, tmp_path
):
    folder.write_two_days()
    refresh(warehouse, source, JAN1, JAN1)
    config_path = tmp_path / "billing.toml"
    config_path.write_text(
        '[columns]\nis_refund = "credit_used < 0"\n'
        '[[rules]]\nname = "one_per_moment"\nmodel = "int_billing_enriched"\n'
        'unique = ["operation_at", "resource_id"]\n'
        '[[rules]]\nname = "small_refunds"\nmodel = "int_billing_enriched"\n'
        'condition = "NOT is_refund OR credit_used > -10"\n'
    )
    assert main(["define", "--warehouse", warehouse.root, str(config_path)], spark) == 0
    assert build(warehouse).passed
    published_rows = warehouse.read(REGION_MART.table).collect()

    result = refresh(warehouse, source, JAN1, JAN2).build
    assert result.broken_rules == ["int_billing_enriched.one_per_moment"]
    assert warehouse.read(REGION_MART.table).collect() == published_rows
    assert spark.table("int_billing_enriched").filter("is_refund").count() == 1

    definitions = {
        r[0:4:3]: r.definition for r in documentation.describe(warehouse).collect()
    }
    assert definitions["int_billing_enriched", "is_refund"] == "credit_used < 0"
    assert definitions[REGION_MART.name, "total_credits"] == "sum(credit_used)"


def test_custom_rules_warn_fail_and_skip_on_any_model(warehouse, folder, source):
    folder.write_two_days()
    load(warehouse, source, JAN1, JAN2)

    def evaluate_rules(blocking: bool) -> list[tuple]:
        rules = [
            Rule("has_invoice", "stg_billing", not_null="invoice_id", gates=blocking),
            Rule("few_hours", "mart_usage_by_hour", condition="operation_hour < 22"),
        ]
        define(warehouse, Extensions(HOURLY_USAGE.columns, HOURLY_USAGE.marts, rules))
        results = {
            result.column_name: result[2:] for result in build(warehouse).results
        }
        return [results[rule.name] for rule in rules]

    assert evaluate_rules(blocking=True) == [("fail", 9, 1), ("skipped", None, None)]
    assert warehouse.read(REGION_MART.table).isEmpty()
    assert evaluate_rules(blocking=False) == [("warn", 9, 1), ("fail", 8, 2)]
    assert_rows(warehouse.read(REGION_MART.table), REGION_ROWS)


def test_custom_mart_reflects_loads_and_erasures_and_is_documented(
    spark, warehouse, folder, source
):
    folder.write_two_days()
    refresh(warehouse, source, JAN1, JAN1)
    define(warehouse, HOURLY_USAGE)
    build(warehouse, incremental=True)
    refresh(warehouse, source, JAN1, JAN2, incremental=True)
    assert_rows(warehouse.read(REGION_MART.table), REGION_ROWS)
    assert_rows(warehouse.read(TIER_MART.table), TIER_ROWS)

    documentation.publish(warehouse)
    models = spark.table("model_definitions").collect()
    assert len(models) == 5 and all(model.description for model in models)
    for model in models:
        assert all(column.meaning for column in model.columns)
        assert_rows(spark.sql(model.sql), rows_of(spark.table(model.model)))

    erase(warehouse, create_local_dataframe(spark, [(3,)], {"user_id": "bigint"}))
    recompute_erased_dates(warehouse)
    assert {r.currency for r in spark.table("mart_usage_by_hour").collect()} == {
        "EUR",
        "USD",
    }


def test_metric_with_a_late_arriving_row_is_traced_to_both_files(
    warehouse, folder, source
):
    folder.write_two_days()
    refresh(warehouse, source, JAN1, JAN2)
    lineage_df = lineage.trace_figures(warehouse).filter(
        "mart = 'region' AND currency = 'JPY'"
    )
    assert_rows(
        lineage_df.select("url", "file_credits", "mart_credits"),
        [(source.url(JAN1), 100.0, 150.0), (source.url(JAN2), 50.0, 150.0)],
    )


def test_invalid_extensions_are_rejected(warehouse):
    with pytest.raises(ValueError, match="region"):
        define(warehouse, Extensions(columns={"region": "1"}))
    with pytest.raises(AnalysisException):
        define(
            warehouse,
            Extensions(rules=[Rule("rule", "stg_billing", unique=["no_such_column"])]),
        )
    with pytest.raises(ValueError, match="no model"):
        define(
            warehouse, Extensions(rules=[Rule("rule", "elsewhere", not_null="region")])
        )
    with pytest.raises(ValueError, match="identifier"):
        per_user_mart = CustomMart(
            "mart_users", ["operation_date", "user_id"], {"n": "count(*)"}
        )
        define(warehouse, Extensions(marts=[per_user_mart]))
    assert not warehouse.exists()

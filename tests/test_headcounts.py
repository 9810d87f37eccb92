"""Tests that custom marts preserve identifier counts after raw rows are anonymized."""

from __future__ import annotations

from datetime import datetime

from meterhouse.models.extensions import Extensions, CustomMart, define
from meterhouse.plans.build import update_marts
from meterhouse.plans.headcounts import find_identifier_measures
from meterhouse.plans.load import load_typed_rows
from meterhouse.privacy.erasure import erase_and_correct
from meterhouse.privacy.retention import anonymize_before
from tests.compare import assert_rows
from tests.days import JAN1, JAN2, JAN3, create_raw_df, requests, row

COLUMNS = {"account": "CAST(user_id AS string)", "payer": "upper(account)"}
MEASURES = {
    "users": "count(DISTINCT user_id)",
    "payers": "count(DISTINCT payer)",
    "n": "count(*)",
}
MART = CustomMart("mart_users", ["operation_date", "region"], MEASURES)


def test_identifier_measures_are_detected_by_lineage(spark):
    extra_measures = {
        "ratio": "count(*) / count(invoice_id)",
        "user_id_count": "count(DISTINCT currency)",
    }
    mart = CustomMart(MART.name, MART.grain, MEASURES | extra_measures)
    assert find_identifier_measures(spark, Extensions(COLUMNS, [mart]), mart) == [
        "users",
        "payers",
        "ratio",
    ]


def test_anonymized_days_keep_identifier_counts_while_other_measures_update(
    spark, warehouse
):
    extensions = Extensions(COLUMNS, [MART])
    table = extensions.table(spark, MART)
    rows = [
        row(day, user_id=user, region=None)
        for day in (JAN1, JAN2)
        for user in (1, 2, 3)
    ]
    load_typed_rows(warehouse, create_raw_df(spark, rows), "elsewhere")
    define(warehouse, extensions)
    update_marts(warehouse)
    anonymize_before(warehouse, JAN2)

    late_fields = {"timestamp": datetime(2024, 1, 1, 9)}
    rows = [
        row(JAN3, user_id=1, region=None, **late_fields),
        row(JAN3, user_id=4, **late_fields),
    ]
    load_typed_rows(warehouse, create_raw_df(spark, rows), "elsewhere")
    update_marts(warehouse)
    new_group_row = (JAN1, "west", None, None, 1)
    expected = [(JAN1, None, 3, 3, 4), new_group_row, (JAN2, None, 3, 3, 3)]
    assert_rows(warehouse.read(table), expected)

    erase_and_correct(warehouse, requests(spark, 1))
    expected = [(JAN1, None, 3, 3, 3), new_group_row, (JAN2, None, 2, 2, 2)]
    assert_rows(warehouse.read(table), expected)

    # Redefining `account` changes the meaning of `payers`, which depends on it transitively.
    define(warehouse, Extensions(COLUMNS | {"account": "resource_id"}, [MART]))
    update_marts(warehouse)
    expected = [(JAN1, None, 3, None, 3), new_group_row, (JAN2, None, 2, 1, 2)]
    assert_rows(warehouse.read(table), expected)

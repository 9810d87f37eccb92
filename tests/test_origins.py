"""Tests that privacy classes are derived from column lineage, regardless of column names."""

from __future__ import annotations

import pytest

from meterhouse.models import documentation
from meterhouse.models.extensions import Extensions, CustomMart, define
from meterhouse.models.origins import EXTERNAL_ORIGIN
from meterhouse.plans.build import update_marts
from meterhouse.privacy.classes import PrivacyClass, classify_origins
from tests.compare import assert_rows
from tests.days import JAN1, create_raw_df, row, read_stored_values

COLUMNS = {
    "account": ("CAST(USER_ID AS string)", {"user_id"}),
    "token": ("sha2(account, 256)", {"user_id"}),
    "user_id_note": ("concat('user_id', region)", {"region"}),
    "is_reseller": ("CASE WHEN user_id = 7 THEN 'yes' END", {"user_id"}),
    "parts": (
        "transform(split(resource_id, '-'), part -> upper(part))",
        {"resource_id"},
    ),
    "shadowed": ("transform(array(region), user_id -> upper(user_id))", {"region"}),
    "previous": (
        "lag(invoice_id) OVER (PARTITION BY region ORDER BY operation_at)",
        {"invoice_id", "region", "timestamp"},
    ),
    "piece": ("explode(array(invoice_id))", {"invoice_id"}),
    "looked_up": ("(SELECT max(id) FROM range(3))", {EXTERNAL_ORIGIN}),
    "constant": ("1", set()),
}
MEASURES = {
    "operations": ("count(*)", set()),
    "users": ("count(DISTINCT token)", set()),
    "estimate": (
        "approx_count_distinct(user_id) + count_if(invoice_id IS NULL)",
        set(),
    ),
    "per_user": ("sum(credit_used) / count(DISTINCT user_id)", {"credit_usage"}),
    "count": ("max(user_id)", {"user_id"}),
    "disguised": ("count(*) + sum(user_id)", {"user_id"}),
    "top_spender": ("max_by(account, credit_used)", {"user_id", "credit_usage"}),
    "one_user": (
        "sum(credit_used) FILTER (WHERE user_id = 7)",
        {"user_id", "credit_usage"},
    ),
    "middle": ("percentile_disc(0.5) WITHIN GROUP (ORDER BY user_id)", {"user_id"}),
    "bundled": (
        "to_json(collect_list(struct(region, invoice_id)))",
        {"region", "invoice_id"},
    ),
    "again": ("upper(top_spender)", {"user_id", "credit_usage"}),
}


def part(cases: dict, index: int) -> dict:
    return {name: case[index] for name, case in cases.items()}


def test_columns_and_measures_are_traced_to_the_raw_columns(spark):
    mart = CustomMart("mart_all", ["operation_date"], part(MEASURES, 0))
    extensions = Extensions(part(COLUMNS, 0), [mart])
    assert (
        extensions.origins(spark, extensions.views[1]).items()
        >= part(COLUMNS, 1).items()
    )
    assert extensions.origins(spark, mart) == {
        "operation_date": {"timestamp"},
        **part(MEASURES, 1),
    }


def test_strictest_class_takes_precedence_and_unknown_origin_is_personal():
    assert (
        classify_origins([])
        == classify_origins(["region"])
        == PrivacyClass.NOT_PERSONAL
    )
    assert classify_origins(["region", "invoice_id"]) == PrivacyClass.IN_CONTEXT
    assert (
        classify_origins(["invoice_id", "user_id"])
        == classify_origins([EXTERNAL_ORIGIN])
        == PrivacyClass.PERSONAL
    )


@pytest.mark.parametrize("sql", ["user_id % 1000", "hash(*)", "left(resource_id, 9)"])
def test_mart_grouped_by_a_derived_identifier_is_rejected(warehouse, sql):
    mart = CustomMart("mart_segments", ["operation_date", "SEGMENT"], {"n": "count(*)"})
    with pytest.raises(
        ValueError, match=r"grouped by an identifier: SEGMENT derives from .*_id"
    ):
        define(warehouse, Extensions({"segment": sql}, [mart]))


def test_identifying_measures_are_reported_and_never_stored(spark, warehouse):
    measures = {"top": "max(account)", "bill": "max(invoice_id)"}
    measures["users"] = "count(DISTINCT user_id)"
    marts = [
        CustomMart("mart_some", ["operation_date"], measures),
        CustomMart("mart_none", ["operation_date"], {"top": "max(user_id)"}),
    ]
    warehouse.restore(create_raw_df(spark, [row(JAN1), row(JAN1, user_id=8)]))
    assert define(warehouse, Extensions({"account": "user_id + 1"}, marts)) == [
        ("mart_some", "bill", ("invoice_id",)),
        ("mart_some", "top", ("user_id",)),
        ("mart_none", "top", ("user_id",)),
    ]
    update_marts(warehouse)
    assert (
        read_stored_values(warehouse, "top")
        == read_stored_values(warehouse, "bill")
        == set()
    )

    column_docs_df = documentation.describe(warehouse).filter(
        "column_name IN ('account', 'users')"
    )
    assert_rows(
        column_docs_df.select(
            "column_name", "raw_columns", "privacy_class", "is_personal"
        ),
        [
            ("account", "user_id", "personal", True),
            ("users", "", "not personal", False),
        ],
    )
    assert_rows(spark.table("mart_some"), [(JAN1, 2)])
    assert_rows(spark.table("mart_none"), [(JAN1,)])

"""Tests comparing approximate queries with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterhouse.analytics import queries
from tests.compare import rows_of, run_sql


@pytest.fixture(params=["large_export", "odd_export"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_users_are_within_three_percent(spark, export):
    rows = run_sql(
        export,
        """
        SELECT region, unnest(['day', 'month', 'all']) AS period,
               unnest(["timestamp"::DATE, date_trunc('month', "timestamp")::DATE, NULL]) AS start,
               user_id
        FROM raw_billing WHERE COLUMNS(['timestamp', 'region', 'user_id']) IS NOT NULL
        """,
    )
    operation_counts = Counter(r[:3] for r in rows)
    user_counts = Counter(r[:3] for r in set(rows))
    actual = rows_of(queries.approx_active_users(spark, export))

    assert {r[:3]: r[3] for r in actual} == operation_counts
    assert {r[:3]: r[4] for r in actual} == pytest.approx(user_counts, rel=0.03, abs=1)


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, export):
    groups = run_sql(
        export,
        """
        SELECT service_tier, operation_type, currency, list_sort(list(-credit_usage))
        FROM raw_billing WHERE isfinite(credit_usage) GROUP BY ALL
        """,
    )
    actual = {
        r[:3]: r[3:] for r in rows_of(queries.approx_credit_percentiles(spark, export))
    }
    assert len(actual) == len(groups)
    for *key, values in groups:
        count, *estimates = actual[tuple(key)]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert lower_rank / count - 0.003 <= quantile <= upper_rank / count + 0.003


def test_heavy_hitters_include_all_frequent_resources_and_exclude_rare_ones(
    spark, export
):
    not_null = "region IS NOT NULL AND resource_id IS NOT NULL"
    exact = Counter(
        run_sql(export, f"SELECT region, resource_id FROM raw_billing WHERE {not_null}")
    )
    totals = Counter(region for region, _ in exact.elements())
    actual = {
        r[:2]: r[2:]
        for r in rows_of(queries.approx_heavy_hitter_resources(spark, export))
    }

    assert {
        key for key, count in exact.items() if count >= 0.005 * totals[key[0]]
    } <= set(actual)
    for key, (estimate, total) in actual.items():
        assert total == totals[key[0]] and exact[key] >= 0.0025 * total
        assert abs(estimate - exact[key]) <= 0.001 * total


def test_sample_covers_every_stratum_and_approximates_monthly_counts(
    spark, large_export
):
    sample_df = queries.stratified_sample(spark, large_export)
    assert not {"user_id", "resource_id", "invoice_id"} & set(sample_df.columns)

    strata_sql = "SELECT region, currency, ceil(count(*) / 100), count(*) FROM raw_billing GROUP BY ALL"
    strata_df = sample_df.groupBy("region", "currency").agg(
        F.count("*"), F.round(F.sum("weight"))
    )
    assert set(rows_of(strata_df)) == set(run_sql(large_export, strata_sql))

    monthly_sql = "SELECT month(timestamp), count(*) AS n FROM raw_billing GROUP BY 1 HAVING n > 40000"
    weights = dict(rows_of(sample_df.groupBy(F.month("timestamp")).sum("weight")))
    for month, row_count in run_sql(large_export, monthly_sql):
        assert weights[month] == pytest.approx(row_count, rel=0.15)

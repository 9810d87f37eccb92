"""Tests for the ML models, using holdout data and injected patterns."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import rand

from meterhouse.learning import oddities, operations, queries
from meterhouse.learning.forecast import forecast_operations
from meterhouse.learning.segments import segment_users
from meterhouse.session import temporary_settings
from meterhouse.sources.export import read_raw
from tests.compare import assert_rows, rows_of, run_sql
from tests.days import JAN1, create_raw_df, row

TRAINING_FILTER = "\"timestamp\" < TIMESTAMP '2024-06-01'"


def test_forecast_beats_the_mean_on_held_out_days(spark, large_export):
    history_filter = (
        "\"timestamp\"::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-06-16'"
    )
    means_sql = f"SELECT region, count(*) / 168 FROM raw_billing WHERE {history_filter} GROUP BY region"
    means = dict(run_sql(large_export, means_sql))
    results = rows_of(queries.regional_usage_forecast(spark, large_export))

    assert len(results) == 14 * len(means.keys() - {None})
    error = sum(abs(actual - forecast) for _, _, actual, forecast in results)
    assert error < 0.55 * sum(
        abs(actual - means[region]) for region, _, actual, _ in results
    )


def test_forecast_fits_weekly_seasonality_and_trend_and_ignores_outliers_and_future_data(
    spark,
):
    def daily_demand(n: int) -> int:
        return round((100 + n) * (0.5 if n % 7 >= 5 else 1))

    counts = {
        n: 0 if n in (50, 60) else 900 if n == 65 else daily_demand(n)
        for n in range(70)
    }
    rows = [
        row(JAN1 + timedelta(n)) for n, count in counts.items() for _ in range(count)
    ]
    future_rows = [row(JAN1 + timedelta(72))] * 500 + [
        row(JAN1 + timedelta(72), region="new")
    ]
    training_end = JAN1 + timedelta(69)

    def run_forecast(input_rows) -> dict:
        forecast_df = forecast_operations(
            create_raw_df(spark, input_rows), JAN1, training_end, 7
        )
        return {
            (r.region, (r.operation_date - JAN1).days): r[3]
            for r in forecast_df.collect()
        }

    expected = {("west", n): daily_demand(n) for n in range(70, 77)}
    assert run_forecast(rows) == pytest.approx(expected, rel=0.08)
    assert run_forecast(rows + future_rows) == run_forecast(rows)


def test_failure_model_beats_the_base_rate_on_the_held_out_month(spark, large_export):
    base_rate_sql = (
        f"SELECT avg((NOT success)::INT) FROM raw_billing WHERE {TRAINING_FILTER}"
    )
    ((base_rate,),) = run_sql(large_export, base_rate_sql)
    groups = [
        r[4:] for r in rows_of(queries.operation_failure_model(spark, large_export))
    ]

    def log_loss(row_count: int, failure_count: int, p: float) -> float:
        return -failure_count * math.log(p) - (row_count - failure_count) * math.log(
            1 - p
        )

    assert sum(log_loss(*group) for group in groups) < 0.9 * sum(
        log_loss(n, k, base_rate) for n, k, _ in groups
    )


def test_cost_model_beats_the_currency_mean_on_the_held_out_month(spark, large_export):
    from_clause = "FROM raw_billing WHERE credit_usage < 0 AND currency IS NOT NULL"
    means_sql = f"SELECT currency, avg(ln(-credit_usage)) {from_clause} AND {TRAINING_FILTER} GROUP BY currency"
    features = ", ".join(operations.COST_FEATURES)
    holdout_sql = (
        f"SELECT {features}, ln(-credit_usage) {from_clause} AND NOT {TRAINING_FILTER}"
    )
    means = dict(run_sql(large_export, means_sql))
    holdout_rows = run_sql(large_export, holdout_sql)
    results = rows_of(queries.operation_cost_model(spark, large_export))

    assert {r[:4]: r[4] for r in results} == Counter(r[:4] for r in holdout_rows)
    log_predictions = {r[:4]: math.log(r[5]) for r in results}
    error = sum(abs(log_predictions[r[:4]] - r[4]) for r in holdout_rows)
    assert error < 0.5 * sum(abs(means[r[3]] - r[4]) for r in holdout_rows)


@pytest.mark.parametrize("learned_from", [0, 1, 50])
def test_models_score_nulls_and_unseen_values_for_any_training_size(
    spark, learned_from
):
    train_df = create_raw_df(spark, [row(JAN1, credit_usage=-8.0)] * learned_from)
    unseen_row = row(JAN1, service_tier=None, region="new", currency="XTS")
    test_df = create_raw_df(spark, [row(JAN1), unseen_row])

    failures_df = operations.score_failures(
        test_df, operations.train_failure_model(train_df)
    )
    assert [0 < r.failure_probability <= 0.5 for r in failures_df.collect()] == [
        True,
        True,
    ]
    costs_df = operations.score_costs(test_df, operations.train_cost_model(train_df))
    expected = pytest.approx(8.0 if learned_from else 1.0)
    assert [r.typical_credits for r in costs_df.collect()] == [expected, expected]


@pytest.mark.parametrize(
    ("tables", "share"), [("small_export", 0.55), ("odd_export", 0.6)]
)
def test_segments_explain_profile_variance_and_are_deterministic(
    spark, request, tables, share
):
    export = request.getfixturevalue(tables)
    not_null = "user_id IS NOT NULL AND resource_type IS NOT NULL"
    usage = Counter(
        run_sql(
            export, f"SELECT user_id, resource_type FROM raw_billing WHERE {not_null}"
        )
    )
    types = sorted({resource_type for _, resource_type in usage})
    results = rows_of(queries.user_usage_segments(spark, export))

    assert sorted(r[0] for r in results) == sorted({user for user, _ in usage})
    profiles = np.array(
        [
            [usage[user, resource_type] / count for resource_type in types]
            for user, count, *_ in results
        ]
    )
    segments = np.array([r[2] for r in results])
    assert set(segments) == {0, 1, 2, 3} and np.allclose(profiles.sum(axis=1), 1)
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(profiles - centroids[segments], axis=1)
    assert np.allclose(distances, [r[3] for r in results], atol=1e-8)
    assert (distances**2).sum() < share * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert_rows(
        segment_users(read_raw(spark, export).orderBy(rand()).repartition(7)), results
    )


@pytest.mark.parametrize("kinds", [1, 3, 4, 5, 300])
def test_identical_profiles_share_a_segment_and_no_segment_is_empty(spark, kinds):
    rows = [
        row(JAN1, user_id=n, resource_type=f"t{min(n, kinds - 1)}") for n in range(340)
    ]
    segments_by_profile = defaultdict(set)
    for assignment in segment_users(create_raw_df(spark, rows)).collect():
        segments_by_profile[min(assignment.user_id, kinds - 1)].add(assignment.segment)
    assert all(len(segment_ids) == 1 for segment_ids in segments_by_profile.values())
    assert set().union(*segments_by_profile.values()) == set(range(min(kinds, 4)))


def test_injected_anomalies_rank_first_and_steady_high_volume_user_is_not_flagged(
    spark,
):
    rng = random.Random(0)
    anomaly_day = date(2024, 1, 20)

    def generate_rows(
        user: int, day: date, count: int, price: float = 1.0, failure_rate: float = 0.05
    ) -> list:
        amounts = (-price * rng.lognormvariate(0, 0.3) for _ in range(count))
        return [
            row(
                day,
                user_id=user,
                credit_usage=amount,
                success=rng.random() > failure_rate,
            )
            for amount in amounts
        ]

    rows = []
    for day in (JAN1 + timedelta(n) for n in range(31)):
        rows += generate_rows(0, day, rng.randint(280, 320), price=50)
        for user in range(1, 30):
            if (user, day) not in ((2, anomaly_day), (3, anomaly_day)):
                rows += generate_rows(user, day, rng.randint(3, 8))
    rows += (
        generate_rows(1, anomaly_day, 80)
        + generate_rows(2, anomaly_day, 5, price=500)
        + generate_rows(3, anomaly_day, 8, failure_rate=1)
    )
    rows += [
        row(anomaly_day, user_id=4, credit_usage=5000.0),
        row(anomaly_day, user_id=5, credit_usage=math.nan),
    ]
    rows += [
        row(anomaly_day, user_id=None),
        row(anomaly_day, timestamp=None),
        row(anomaly_day, timestamp=datetime.min),
    ]

    queue = oddities.review_queue(
        oddities.score_user_days(create_raw_df(spark, rows))
    ).collect()
    assert {
        (r.user_id, r.operation_date, r.reason) for r in queue if r.position <= 4
    } == {
        (1, anomaly_day, "volume"),
        (2, anomaly_day, "price"),
        (3, anomaly_day, "failures"),
        (4, anomaly_day, "refunds"),
    }
    assert len(queue) < 12 and all(r.user_id != 0 for r in queue)


def test_small_fluctuations_and_expensive_operation_types_are_not_anomalies(spark):
    rows = [
        row(JAN1 + timedelta(n), user_id=user) for n in range(150) for user in (1, 2)
    ]
    rows += [row(JAN1, user_id=1)] * 3
    rows += [row(JAN1, user_id=2, operation_type="restore", credit_usage=-80.0)]
    assert oddities.review_queue(
        oddities.score_user_days(create_raw_df(spark, rows))
    ).isEmpty()


def test_all_anomalous_days_are_ranked_and_new_users_use_the_population_baseline(spark):
    day = JAN1 + timedelta(9)
    rows = [
        row(JAN1 + timedelta(n), user_id=user) for n in range(20) for user in range(120)
    ]
    rows += [row(day, user_id=user) for user in range(70) for _ in range(30 + user)]
    rows += [
        row(JAN1 + timedelta(n), user_id=500) for n in range(4) for _ in range(200)
    ]
    rows += [row(JAN1 + timedelta(n), user_id=501) for n in range(4)]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with temporary_settings(spark, no_coalesce_conf):
        scores_df = oddities.score_user_days(create_raw_df(spark, rows))
        queue = sorted(
            oddities.review_queue(scores_df).collect(), key=lambda r: r.position
        )

    assert [r.position for r in queue] == list(range(1, 75))
    assert [r.score for r in queue] == sorted((r.score for r in queue), reverse=True)
    assert Counter((r.user_id, r.baseline) for r in queue) == {
        **{(user, "user"): 1 for user in range(70)},
        (500, "population"): 4,
    }


def test_cost_model_handles_rare_values_and_high_cardinality_features(spark):
    charge_sql = "CASE WHEN id < 900 THEN 150D WHEN id < 1800 THEN 0.8D ELSE 10D END"
    raw_df = spark.range(1_001_800).selectExpr(
        "'basic' AS service_tier",
        "'create' AS operation_type",
        "concat('type', id % 5000) AS resource_type",
        "CASE WHEN id < 900 THEN 'JPY' WHEN id < 1800 THEN 'GBP' ELSE 'EUR' END AS currency",
        f"-{charge_sql} * if(id % 5000 = 7, 3, 1) AS credit_usage",
    )
    costs = operations.score_costs(
        raw_df, operations.train_cost_model(raw_df)
    ).collect()
    predictions = {(r.resource_type, r.currency): r.typical_credits for r in costs}
    keys = [("type1", "JPY"), ("type999", "GBP"), ("type1", "EUR"), ("type7", "EUR")]
    assert [predictions[key] for key in keys] == pytest.approx(
        [150, 0.8, 10, 30], rel=0.05
    )


def test_segmentation_handles_thousands_of_resource_types(spark):
    raw_df = spark.range(20_000).selectExpr(
        "id % 200 AS user_id",
        "concat('type', if(id < 5000, 4 + id, id % 4)) AS resource_type",
    )
    results = segment_users(raw_df).collect()
    assert (
        len(results) == 200 and len({(r.user_id % 4, r.segment) for r in results}) == 4
    )
    assert {r.segment for r in results} == {0, 1, 2, 3}

"""Tests that billing anomaly detection scales its task count with input size without changing scores."""

from __future__ import annotations

from datetime import timedelta

from meterhouse.learning import oddities
from meterhouse.session import parallelism
from tests.compare import assert_rows, rows_of
from tests.days import JAN1, create_raw_df, row


def test_scoring_partition_count_scales_with_row_count(spark):
    user_count = 3 * parallelism(spark)
    rows = [
        row(JAN1 + timedelta(n), user_id=user_id)
        for n in range(10)
        for user_id in range(user_count)
    ]
    scores_df = oddities.score_user_days(create_raw_df(spark, rows), task_rows=10)
    assert scores_df.rdd.getNumPartitions() == user_count
    assert_rows(
        scores_df, rows_of(oddities.score_user_days(create_raw_df(spark, rows)))
    )


def test_review_queue_is_independent_of_partition_count(spark):
    anomaly_date = JAN1 + timedelta(9)
    rows = [
        row(JAN1 + timedelta(n), user_id=user_id)
        for n in range(10)
        for user_id in range(6)
    ]
    rows += [row(anomaly_date, user_id=1)] * 60
    rows += [row(anomaly_date, user_id=2, region="east", resource_id="res-new")] * 4
    scores_df = oddities.score_user_days(create_raw_df(spark, rows), task_rows=5)
    queue_df = oddities.review_queue(scores_df).select(
        "position", "user_id", "operation_date", "reason"
    )
    assert_rows(
        queue_df, [(1, 1, anomaly_date, "volume"), (2, 2, anomaly_date, "takeover")]
    )

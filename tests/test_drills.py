"""Tests for account takeover detection and anomaly detection rates on injected incidents."""

from __future__ import annotations

from datetime import timedelta

from meterhouse.learning import drills, oddities, queries
from meterhouse.session import create_local_dataframe
from tests.compare import rows_of
from tests.days import JAN1, JAN2, create_raw_df, row

USER_DAY_COLUMNS = {"user_id": "bigint", "operation_date": "date"}


def test_takeover_requires_new_resources_in_a_rarely_used_region(spark):
    day = JAN1 + timedelta(20)
    rows = [
        row(JAN1 + timedelta(n), user_id=user)
        for n in range(20)
        for user in range(1, 7)
    ] * 4
    activity_by_user = {
        1: ("east", "res-new"),
        2: ("east", "res-9"),
        3: ("west", "res-new"),
        4: (" West", "res-new"),
        5: (None, "res-new"),
        6: ("east", None),
        7: ("east", "res-new"),
    }
    for user, (region, resource) in activity_by_user.items():
        rows += [row(day, user_id=user, region=region, resource_id=resource)] * 4
    queue_df = oddities.review_queue(
        oddities.score_user_days(create_raw_df(spark, rows))
    )
    flagged_df = queue_df.select("user_id", "operation_date", "reason", "foreign_count")
    assert rows_of(flagged_df) == [(1, day, "takeover", 4)]


def test_detection_rates_deduplicate_user_days_and_count_unscored_incidents_as_missed(
    spark,
):
    scores = [(1, JAN1, 1.0), (1, JAN1, 5.0), (1, JAN2, 3.0), (2, JAN1, 0.0)]
    scores = create_local_dataframe(
        spark, scores, {**USER_DAY_COLUMNS, "score": "double"}
    )
    incidents = [(1, JAN1), (1, JAN1), (3, JAN1), (None, JAN1), (2, None)]
    incidents = create_local_dataframe(spark, incidents, USER_DAY_COLUMNS)
    assert rows_of(drills.detection_rates(scores, incidents, [3, 5, 9])) == [
        (3.0, 2, 2, 1, 0.5, 0.5),
        (5.0, 1, 2, 1, 0.5, 1.0),
        (9.0, 0, 2, 0, 0.0, None),
    ]
    assert drills.detection_rates(scores, incidents.limit(0), [3]).isEmpty()


def test_default_threshold_detects_most_injected_incidents(spark, large_export):
    rates = {
        r.min_score: r for r in queries.detection_drill(spark, large_export).collect()
    }
    assert (
        rates[3].incident_days > 100
        and rates[3].recall > 0.9
        and rates[3].precision > 0.3
    )

"""Evaluate billing anomaly detection by injecting synthetic incidents.

Real abuse is unlabelled, so injected incidents are used to compare thresholds. The synthetic
operations are combined with the real ones before baselines are computed, and are never stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from meterhouse.functions.dates import operation_date
from meterhouse.learning.oddities import score_user_days
from meterhouse.session import small_tasks
from meterhouse.storage import materialize

THRESHOLDS = (2.0, 3.0, 4.0, 5.0, 6.0, 8.0)

_USER_DAY_KEYS = ["user_id", "operation_date"]


def evaluate_detection(
    raw_df: DataFrame, injected_df: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Inject synthetic rows into the raw data and compute detection metrics per ``min_score``."""
    incidents = injected_df.select("user_id", operation_date().alias("operation_date"))
    return detection_rates(
        score_user_days(raw_df.unionByName(injected_df)), incidents, thresholds
    )


def detection_rates(
    scores: DataFrame, incidents: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute one row of metrics per ``min_score`` in a single pass over the user-days.

    Each user-day counts once, with its highest score across currencies. Unscored incidents count
    as false negatives, and incidents with a null user or date are ignored.

    Args:
        incidents: The ``user_id`` and ``operation_date`` of the ground-truth incidents.

    Returns:
        The ``queued_days``, ``incident_days``, ``caught_days``, ``recall`` and ``precision``.
        Precision is a lower bound, since real days can also be anomalous, and is null for an
        empty queue. The result is empty if there are no incidents.
    """
    user_days = (
        scores.select(*_USER_DAY_KEYS, "score", lit(False).alias("is_incident"))
        .unionByName(
            incidents.select(*_USER_DAY_KEYS, lit(True).alias("is_incident")).dropna(),
            True,
        )
        .groupBy(_USER_DAY_KEYS)
        .agg(F.max("score").alias("score"), F.max("is_incident").alias("is_incident"))
    )
    score = col("score")
    is_incident = col("is_incident")
    counts = (
        struct(
            lit(float(threshold)).alias("min_score"),
            count_if(score >= threshold).alias("queued_days"),
            count_if(is_incident).alias("incident_days"),
            count_if(is_incident & (score >= threshold)).alias("caught_days"),
        )
        for threshold in thresholds
    )
    metrics = {
        "recall": try_divide("caught_days", "incident_days"),
        "precision": try_divide("caught_days", "queued_days"),
    }
    counts_df = user_days.agg(array(*counts).alias("counts")).select(inline("counts"))
    with small_tasks(scores.sparkSession):
        return materialize(
            counts_df.filter(col("incident_days") > 0).withColumns(metrics), "drill"
        )

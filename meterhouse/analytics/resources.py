"""Per-resource history by event time, independent of the order in which rows arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterhouse.operators.runs import find_state_runs
from meterhouse.operators.skew import detect_hot_keys


def failure_runs(raw: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find runs of consecutive failures per resource and operation type, with recovery times.

    Duplicate rows count as one attempt. On timestamp ties, a failure sorts before a success.
    """
    keys = ["resource_id", "operation_type"]
    attempts = (
        raw.select(*keys, "timestamp", col("success").alias("state"))
        .dropna()
        .distinct()
    )
    return (
        find_state_runs(
            attempts.withColumn("weight", lit(1)), keys, detect_hot_keys(raw, keys)
        )
        .filter(~col("state") & (col("weight") >= min_failures))
        .select(
            *keys,
            "started_at",
            "ended_at",
            col("weight").alias("failures"),
            col("next_started_at").alias("recovered_at"),
        )
    )


def tier_history(raw: DataFrame) -> DataFrame:
    """Derive each resource's service tier history (SCD Type 2) from its billed operations.

    When rows with the same timestamp conflict, the tier that sorts last is used.
    """
    tier_events = (
        raw.dropna(subset=["resource_id", "timestamp", "service_tier"])
        .groupBy("resource_id", "timestamp")
        .agg(F.max("service_tier").alias("state"), count("*").alias("weight"))
    )
    return find_state_runs(
        tier_events, ["resource_id"], detect_hot_keys(raw, ["resource_id"])
    ).select(
        "resource_id",
        col("started_at").alias("valid_from"),
        col("next_started_at").alias("valid_to"),
        col("state").alias("service_tier"),
        col("previous_state").alias("previous_tier"),
        col("weight").alias("operation_count"),
    )

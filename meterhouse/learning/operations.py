"""Baseline models for an operation's failure probability and typical cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
)

from meterhouse.functions.amounts import credits, has_finite_amount
from meterhouse.learning import additive
from meterhouse.storage import materialize

FAILURE_FEATURES = ("region", "service_tier", "operation_type", "resource_type")
COST_FEATURES = ("service_tier", "operation_type", "resource_type", "currency")

# Pseudocount added to each cell's failures and successes, so that no rate is exactly 0 or 1.
_SMOOTHING = 0.01
# Score limits that keep probabilities from rounding to 0 or 1, and charges to 0 or infinity.
_MAX_LOG_ODDS = 20.0
_MAX_LOG_CHARGE = 700.0


def _aggregate_outcomes(raw_df: DataFrame) -> DataFrame:
    return (
        raw_df.filter(col("success").isNotNull())
        .groupBy(*FAILURE_FEATURES)
        .agg(
            count("*").alias("operation_count"),
            count_if(~col("success")).alias("failure_count"),
        )
    )


def _group_charges(raw_df: DataFrame) -> DataFrame:
    """Filter to charges with a non-null currency and group them by the cost features."""
    is_charge = (
        has_finite_amount() & (col("credit_usage") < 0) & col("currency").isNotNull()
    )
    return raw_df.filter(is_charge).groupBy(*COST_FEATURES)


def _clipped_score(limit: float) -> Column:
    return greatest(least("score", lit(limit)), lit(-limit))


def train_failure_model(raw_df: DataFrame) -> DataFrame:
    """Fit a logistic regression of failure on region, tier, operation type and resource type."""
    row_count = col("operation_count")
    failure_rate = (col("failure_count") + _SMOOTHING) / (row_count + 2 * _SMOOTHING)
    cells = _aggregate_outcomes(raw_df).select(
        *FAILURE_FEATURES, row_count.alias("rows"), failure_rate.alias("label")
    )
    return additive.fit(materialize(cells, "cells"), FAILURE_FEATURES, "binomial")


def score_failures(raw_df: DataFrame, model: DataFrame) -> DataFrame:
    """Predict failure probability per feature combination, with operation and failure counts."""
    probability = 1 / (1 + exp(-_clipped_score(_MAX_LOG_ODDS)))
    scored = additive.with_score(_aggregate_outcomes(raw_df), FAILURE_FEATURES, model)
    return scored.withColumn("failure_probability", probability).drop("score")


def train_cost_model(raw_df: DataFrame) -> DataFrame:
    """Fit a linear regression of the log charge, so each category acts as a price multiplier."""
    cells = _group_charges(raw_df).agg(
        count("*").alias("rows"), avg(log(credits())).alias("label")
    )
    return additive.fit(materialize(cells, "cells"), COST_FEATURES, "gaussian")


def score_costs(raw_df: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the typical charge per feature combination, with its count of charged operations."""
    cells = _group_charges(raw_df).agg(count("*").alias("operation_count"))
    charge = exp(_clipped_score(_MAX_LOG_CHARGE))
    scored = additive.with_score(cells, COST_FEATURES, model)
    return scored.withColumn("typical_credits", charge).drop("score")

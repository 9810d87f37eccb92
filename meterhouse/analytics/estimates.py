"""Approximations using bounded-size sketches and sampling, for when exact queries are expensive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from meterhouse.functions.amounts import credits, has_finite_amount
from meterhouse.functions.dates import operation_date
from meterhouse.operators.sampling import sample_strata
from meterhouse.privacy.sharing import select_allowed_columns
from meterhouse.schema import LABEL_COLUMNS

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HYPERLOGLOG_BITS = 14
# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_MERGE_FAN_IN = 512


def daily_user_sketches(raw: DataFrame) -> DataFrame:
    """Compute the operation count and a HyperLogLog sketch of user ids per region and day."""
    return (
        raw.dropna(subset=["timestamp", "region", "user_id"])
        .groupBy("region", operation_date().alias("operation_date"))
        .agg(
            count("*").alias("operation_count"),
            hll_sketch_agg("user_id", _HYPERLOGLOG_BITS).alias("users"),
        )
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall active users per region by merging daily sketches."""
    periods = sketches.selectExpr(
        "*",
        "stack(3, 'day', operation_date, 'month', trunc(operation_date, 'month'), 'all', NULL)"
        " AS (period, period_start)",
    )
    return periods.groupBy("region", "period", "period_start").agg(
        F.sum("operation_count").alias("operation_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("active_users"),
    )


def credit_percentiles(raw: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 credits per operation, by tier, operation type and currency."""
    keys = ["service_tier", "operation_type", "currency"]
    estimates = percentile_approx(
        credits(), list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        raw.filter(has_finite_amount())
        .groupBy(*keys)
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select(
            *keys,
            "value_count",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


def heavy_hitter_resources(raw: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find resources with at least ``min_share`` of their region's rows, using a Misra-Gries sketch.

    Each task keeps a fixed number of counters per region. Sketches are merged in two stages so no
    single task merges them all. The count error is below ``min_share / 5``, so a threshold of
    ``0.75 * min_share`` gives no false negatives and no false positives below ``min_share / 2``.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(15 / min_share)
    sketch = expr(f"approx_top_k_accumulate(resource_id, {num_counters})")
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        raw.dropna(subset=["region", "resource_id"])
        .withColumn("branch", pmod(spark_partition_id(), lit(_MERGE_FAN_IN)))
        .groupBy("region", "branch")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("region")
        .agg(F.sum("rows").alias("region_rows"), top_items.alias("top"))
        .select(
            "region",
            inline("top").alias("resource_id", "estimated_rows"),
            "region_rows",
        )
        .filter(col("estimated_rows") >= 0.75 * min_share * col("region_rows"))
    )


def exploration_sample(raw: DataFrame, one_in_n: int = 100, seed: int = 0) -> DataFrame:
    """Draw a reproducible weighted sample, stratified by region and currency, without identifiers."""
    return sample_strata(
        select_allowed_columns(raw).drop(*LABEL_COLUMNS),
        ["region", "currency"],
        one_in_n,
        seed,
    )

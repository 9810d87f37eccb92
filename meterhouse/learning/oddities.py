"""Detect anomalous user-days to review for abuse and billing errors.

Each user's baseline is computed per currency from their active days, using medians for robustness
to outliers. Users with too little history are compared with the population baseline for that
currency. Each day is scored on five signals, in standard deviations above the baseline:

* ``volume``: a spike in operations, such as from a runaway job or stolen credentials.
* ``price``: charges far above the user's usual cost for those operations, such as a wrong tariff.
* ``failures``: an unusually high failure rate.
* ``refunds``: refunds far above the typical daily charge.
* ``takeover``: a spike in operations on new resources in a region that the user rarely uses.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    exp,
    greatest,
    lit,
    log,
    log1p,
    lower,
    median,
    nanvl,
    size,
    sqrt,
    stddev_pop,
    struct,
    trim,
    trunc,
    try_divide,
    when,
)

from meterhouse.functions.amounts import has_finite_amount, sum_where
from meterhouse.functions.dates import operation_date
from meterhouse.learning.operations import COST_FEATURES
from meterhouse.operators.joins import join_null_safe
from meterhouse.operators.ranking import with_row_number
from meterhouse.session import parallelism, small_tasks
from meterhouse.storage import materialize

_USER_KEYS = ("user_id", "currency")
_USER_DAY_KEYS = [*_USER_KEYS, "operation_date"]
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Lower bounds on the standard deviation, since a few similar days can underestimate it. The volume
# bound is the standard deviation of 2 * sqrt(count) for a Poisson count; the others apply to
# log ratios.
_MIN_VOLUME_SPREAD = 1.0
_MIN_PRICE_SPREAD = 0.5
_REFUND_SPREAD = 1.0
# Pseudocounts that smooth a user's failure rate towards a 10% prior.
_PRIOR_OUTCOMES, _PRIOR_FAILURES = 20, 2
# Pseudocount that smooths the foreign operation rate (see _foreign_counts) towards a 1% prior.
_PRIOR_FOREIGN = 0.2
# A region is rare for a user if it appears on at most this fraction of their other active days.
_RARE_SHARE = 0.1


def score_user_days(
    raw_df: DataFrame, min_days: int = 5, task_rows: int = 400_000
) -> DataFrame:
    """Compute an anomaly ``score`` and ``reason`` for every active user-day.

    ``baseline`` is ``user`` for users with at least ``min_days`` active days, else ``population``.
    Window functions run on daily aggregates, regardless of a user's operation count. They get one
    partition per ``task_rows`` raw rows, because each task sorts its entire partition.
    """
    num_partitions = max(
        parallelism(raw_df.sparkSession), math.ceil(raw_df.count() / task_rows)
    )
    by_user = Window.partitionBy(*_USER_KEYS)
    operation_count = col("operation_count")
    metrics = {
        "volume": 2 * sqrt(operation_count),
        "price": log(try_divide("charged_credits", "typical_credits")),
    }
    with small_tasks(raw_df.sparkSession):
        daily_df = _aggregate_user_days(raw_df).join(
            _foreign_counts(raw_df, min_days, num_partitions), _USER_DAY_KEYS
        )
        daily_df = materialize(daily_df.withColumns(metrics), "days")
    has_history = col("baseline") == "user"
    population = col("everyone")

    def get_baseline(column: str) -> Column:
        return when(has_history, median(column).over(by_user)).otherwise(
            population[column]
        )

    daily_df = (
        daily_df.join(
            materialize(_population_baseline(daily_df), "population"), "currency"
        )
        .repartition(num_partitions, *_USER_KEYS)
        .withColumn(
            "baseline",
            when(count("*").over(by_user) >= min_days, "user").otherwise("population"),
        )
        .withColumns(
            {
                "usual_operations": get_baseline("operation_count"),
                "usual_credits": get_baseline("charged_credits"),
                "volume": col("volume") - get_baseline("volume"),
                "price": col("price") - get_baseline("price"),
            }
        )
    )

    def z_score(column: str, min_spread: float) -> Column:
        user_spread = _MAD_TO_SIGMA * median(F.abs(column)).over(by_user)
        spread = when(has_history, user_spread).otherwise(
            population[f"{column}_spread"]
        )
        return col(column) / greatest(spread, lit(min_spread))

    def sum_other_days(column: str) -> Column:
        total = when(has_history, F.sum(column).over(by_user)).otherwise(
            population[column]
        )
        return total - col(column)

    def score_rate(events_col: str, trials_col: str, prior_events: float) -> Column:
        rate = (sum_other_days(events_col) + prior_events) / (
            sum_other_days(trials_col) + _PRIOR_OUTCOMES
        )
        return _binomial_deviations(col(events_col), col(trials_col), rate)

    refund_ratio = try_divide("refunded_credits", "usual_credits")
    signals = {
        "volume": z_score("volume", _MIN_VOLUME_SPREAD),
        "price": z_score("price", _MIN_PRICE_SPREAD),
        "failures": score_rate("failure_count", "outcomes", _PRIOR_FAILURES),
        "refunds": log1p(refund_ratio) / _REFUND_SPREAD,
        "takeover": score_rate("foreign_count", "located_count", _PRIOR_FOREIGN),
    }
    top_signal = greatest(
        *(
            struct(_or_zero(signal).alias("score"), lit(name).alias("reason"))
            for name, signal in signals.items()
        )
    )
    return daily_df.withColumn("strongest", top_signal).select(
        *_USER_KEYS,
        "operation_date",
        F.round("strongest.score", 4).alias("score"),
        "strongest.reason",
        "baseline",
        "operation_count",
        "usual_operations",
        "charged_credits",
        "usual_credits",
        "failure_count",
        "refunded_credits",
        "foreign_count",
    )


def review_queue(scores: DataFrame, min_score: float = 3.0) -> DataFrame:
    """Return user-days scoring at least ``min_score``, with a 1-based ``position`` per month."""
    month = trunc("operation_date", "month")
    anomalies = scores.filter(col("score") >= min_score).withColumn(
        "usage_month", month
    )
    order_by = [desc("score"), *_USER_KEYS, "operation_date"]
    ranked = with_row_number(
        materialize(anomalies, "oddities"), ["usage_month"], order_by, "position"
    )
    return ranked.select("usage_month", "position", *scores.columns)


def _population_baseline(daily_df: DataFrame) -> DataFrame:
    """Compute per-currency baselines as ``everyone``. Geometric means downweight heavy users."""

    def geometric_mean(column: str) -> Column:
        return exp(avg(log(column)))

    def relative_spread(column: str) -> Column:
        return exp(stddev_pop(log(column))) - 1

    volume = 2 * sqrt(geometric_mean("operation_count"))
    baseline = struct(
        geometric_mean("operation_count").alias("operation_count"),
        geometric_mean("charged_credits").alias("charged_credits"),
        volume.alias("volume"),
        (volume * relative_spread("operation_count")).alias("volume_spread"),
        avg("price").alias("price"),
        stddev_pop("price").alias("price_spread"),
        F.sum("failure_count").alias("failure_count"),
        F.sum("outcomes").alias("outcomes"),
        F.sum("foreign_count").alias("foreign_count"),
        F.sum("located_count").alias("located_count"),
    )
    return daily_df.groupBy("currency").agg(baseline.alias("everyone"))


def _aggregate_user_days(raw_df: DataFrame) -> DataFrame:
    usage = col("credit_usage")
    is_finite = has_finite_amount()
    is_charge = is_finite & (usage < 0)
    typical_prices = (
        raw_df.filter(is_charge)
        .groupBy(*COST_FEATURES)
        .agg(exp(avg(log(-usage))).alias("typical"))
    )
    valid_df = raw_df.dropna(subset=[*_USER_KEYS, "timestamp"])
    return (
        join_null_safe(
            valid_df, materialize(typical_prices, "prices"), COST_FEATURES, "left"
        )
        .groupBy(*_USER_KEYS, operation_date().alias("operation_date"))
        .agg(
            count("*").alias("operation_count"),
            count("success").alias("outcomes"),
            count_if(~col("success")).alias("failure_count"),
            sum_where(is_charge, -usage).alias("charged_credits"),
            sum_where(is_charge, col("typical")).alias("typical_credits"),
            sum_where(is_finite & (usage > 0), usage).alias("refunded_credits"),
        )
    )


def _foreign_counts(raw_df: DataFrame, min_days: int, num_partitions: int) -> DataFrame:
    """Count each user-day's operations with a resource and region, and how many are *foreign*.

    An operation is foreign if the user first used its resource that day and rarely uses its
    region, across all currencies. Regions are trimmed and compared case-insensitively. Users with
    too little history have no foreign operations. The first window covers the daily rows of one
    resource, and the others cover a user's daily rows per region.
    """
    day = col("operation_date")
    operation_count = col("count")
    region = lower(trim("region")).alias("region")
    has_location = col("resource_id").isNotNull() & col("region").isNotNull()
    first_seen = F.min(day).over(Window.partitionBy("user_id", "resource_id"))

    def count_other_days(*keys: str) -> Column:
        return size(collect_set(day).over(Window.partitionBy("user_id", *keys))) - 1

    user_days = col("user_days")
    region_days = col("region_days")
    is_rare_region = (user_days >= min_days) & (region_days <= _RARE_SHARE * user_days)
    return (
        raw_df.dropna(subset=[*_USER_KEYS, "timestamp"])
        .groupBy(
            *_USER_KEYS, operation_date().alias("operation_date"), region, "resource_id"
        )
        .count()
        .repartition(num_partitions, "user_id", "resource_id")
        .withColumn("is_new", has_location & (day == first_seen))
        .groupBy(*_USER_DAY_KEYS, "region")
        .agg(
            F.sum(operation_count * has_location.cast("int")).alias("located"),
            F.sum(operation_count * col("is_new").cast("int")).alias("new"),
        )
        .repartition(num_partitions, "user_id")
        # Sort once for both windows. Reduce each set of dates to its size before the next window,
        # which would otherwise buffer a copy of the set with every row.
        .sortWithinPartitions("user_id", "region")
        .withColumn("user_days", count_other_days())
        .withColumn("region_days", count_other_days("region"))
        .withColumn("foreign", col("new") * is_rare_region.cast("int"))
        .groupBy(_USER_DAY_KEYS)
        .agg(
            F.sum("located").alias("located_count"),
            F.sum("foreign").alias("foreign_count"),
        )
    )


def _or_zero(signal: Column) -> Column:
    """Replace a null or NaN signal, such as on a day without charges, with 0 (not anomalous)."""
    return nanvl(coalesce(signal, lit(0.0)), lit(0.0))


def _binomial_deviations(events: Column, trials: Column, rate: Column) -> Column:
    """Return the binomial deviance residual if ``events`` exceeds the expected count, else null."""

    def deviance_term(observed: Column, expected: Column) -> Column:
        return coalesce(observed * log(try_divide(observed, expected)), lit(0.0))

    deviance = deviance_term(events, trials * rate) + deviance_term(
        trials - events, trials * (1 - rate)
    )
    return when(events > trials * rate, sqrt(2 * deviance))

"""Monthly revenue reports by region, tier, invoice and user."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    avg,
    col,
    count_distinct,
    count_if,
    date_add,
    desc,
    grouping_id,
    inline,
    lag,
    last_day,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from meterhouse.functions.amounts import credits, has_finite_amount, sum_where
from meterhouse.functions.dates import operation_month
from meterhouse.operators.joins import join_null_safe
from meterhouse.operators.median import exact_median
from meterhouse.operators.series import previous_month_value

_ROLLUP_DIMENSIONS = ("usage_month", "region", "service_tier", "resource_type")


def _filter_priced_rows(raw: DataFrame) -> DataFrame:
    """Keep rows with a timestamp and a finite amount, adding ``usage_month`` and ``credits``."""
    return raw.filter(col("timestamp").isNotNull() & has_finite_amount()).withColumns(
        {"usage_month": operation_month(), "credits": credits()}
    )


def monthly_growth(raw: DataFrame) -> DataFrame:
    """Sum monthly credits per region and currency, with share and month-over-month growth."""
    total = col("total_credits")
    currency_total = F.sum(total).over(Window.partitionBy("usage_month", "currency"))
    previous_total = previous_month_value("total_credits", ["region", "currency"])
    return (
        _filter_priced_rows(raw)
        .groupBy("usage_month", "region", "currency")
        .agg(F.sum("credits").alias("total_credits"))
        .withColumns(
            {
                "currency_share": try_divide(total, currency_total),
                "growth_factor": when(previous_total > 0, total / previous_total),
            }
        )
    )


def usage_rollup(raw: DataFrame) -> DataFrame:
    """Build a per-currency usage cube over month, region, tier and resource type.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with month as the most significant bit.
    Rows are pre-aggregated per user, so the 16 grouping sets expand aggregates, not raw rows.
    """
    per_user = (
        raw.withColumn("usage_month", operation_month())
        .groupBy("currency", *_ROLLUP_DIMENSIONS, "user_id")
        .agg(
            F.sum(credits()).alias("credits"),
            F.count("*").alias("operations"),
            count_if("success").alias("successes"),
            F.count("success").alias("outcomes"),
        )
    )
    grouping_sets = [
        ["currency", *subset]
        for size in range(len(_ROLLUP_DIMENSIONS) + 1)
        for subset in combinations(_ROLLUP_DIMENSIONS, size)
    ]
    cube = per_user.groupingSets(grouping_sets, "currency", *_ROLLUP_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("credits").alias("total_credits"),
        F.sum("operations").alias("operation_count"),
        count_distinct("user_id").alias("user_count"),
        try_divide(F.sum("successes"), F.sum("outcomes")).alias("success_rate"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def tier_economics(raw: DataFrame) -> DataFrame:
    """Compute monthly unit economics and failed and refunded credits per tier and currency."""
    keys = ["usage_month", "service_tier", "currency"]
    priced = _filter_priced_rows(raw)
    amount = col("credits")
    total = F.sum("credits")
    aggregates = (
        priced.groupBy(*keys, "user_id", "resource_id")
        .agg(
            total.alias("credits"),
            sum_where(~col("success"), amount).alias("failed"),
            sum_where(amount < 0, -amount).alias("refunded"),
        )
        .groupBy(*keys)
        .agg(
            total.alias("total_credits"),
            try_divide(total, count_distinct("user_id")).alias("credits_per_user"),
            try_divide(total, count_distinct("resource_id")).alias(
                "credits_per_resource"
            ),
            F.sum("failed").alias("failed_credits"),
            F.sum("refunded").alias("refunded_credits"),
        )
    )
    medians = exact_median(priced, keys, "credits", "median_credits")
    return join_null_safe(aggregates, medians, keys, "inner").select(
        *keys,
        "total_credits",
        "credits_per_user",
        "credits_per_resource",
        "median_credits",
        "failed_credits",
        "refunded_credits",
    )


def price_volume_split(raw: DataFrame) -> DataFrame:
    """Decompose the monthly change in credits into volume and price effects."""
    keys = ["service_tier", "operation_type", "currency"]
    count = col("operation_count")
    mean = col("mean_credits")
    previous_count = col("previous_count")
    previous_mean = col("previous_mean")
    return (
        _filter_priced_rows(raw)
        .dropna(subset=keys)
        .groupBy("usage_month", *keys)
        .agg(
            F.count("*").alias("operation_count"), avg("credits").alias("mean_credits")
        )
        .select(
            "usage_month",
            *keys,
            count,
            previous_month_value("operation_count", keys).alias("previous_count"),
            mean,
            previous_month_value("mean_credits", keys).alias("previous_mean"),
        )
        .filter(previous_count.isNotNull())
        .withColumns(
            {
                "volume_effect": (count - previous_count) * previous_mean,
                "price_effect": (mean - previous_mean) * count,
            }
        )
    )


def user_bridge(raw: DataFrame) -> DataFrame:
    """Build a monthly revenue bridge per currency: new, reactivated, retained and churned users.

    Output ends at the latest partition's month, to avoid reporting churn for a month that has not
    started. Rows are pre-aggregated, so each user's window partition holds one row per month.
    """
    month = col("usage_month")
    current_credits = col("credits")
    user_window = Window.partitionBy("user_id", "currency").orderBy(month)
    last_active_month = lag(month).over(user_window)
    next_month = add_months(month, 1)
    is_retained = add_months(last_active_month, 1) == month
    active = struct(
        month,
        when(is_retained, "kept")
        .when(last_active_month.isNull(), "new")
        .otherwise("returned")
        .alias("movement"),
        when(is_retained, lag(current_credits).over(user_window))
        .otherwise(0.0)
        .alias("previous"),
        current_credits.alias("current"),
    )
    churned = struct(
        next_month.alias("usage_month"),
        lit("lost").alias("movement"),
        current_credits.alias("previous"),
        lit(0.0).alias("current"),
    )
    will_churn = ~lead(month).over(user_window).eqNullSafe(next_month)
    change = col("current") - col("previous")
    return (
        _filter_priced_rows(raw)
        .dropna(subset=["user_id", "currency"])
        .groupBy("user_id", "currency", "usage_month")
        .agg(F.sum("credits").alias("credits"))
        .select(
            "currency",
            array_compact(array(active, when(will_churn, churned))).alias("moves"),
        )
        .select("currency", inline("moves"))
        .filter(month <= raw.agg(F.max("partition_date")).scalar())
        .groupBy("usage_month", "currency", "movement")
        .agg(
            F.count("*").alias("user_count"),
            F.sum("previous").alias("previous_credits"),
            F.sum("current").alias("current_credits"),
            sum_where(change > 0, change).alias("gained_credits"),
            sum_where(change < 0, -change).alias("dropped_credits"),
        )
    )


def invoice_totals(raw: DataFrame) -> DataFrame:
    """Sum each invoice's charges and refunds per currency, and count its users and currencies.

    An invoice should have exactly one user and one currency; any other count needs review.
    """
    invoiced = raw.filter(col("invoice_id").isNotNull())
    usage = col("credit_usage")
    is_finite = has_finite_amount()
    totals = invoiced.groupBy("invoice_id", "currency").agg(
        sum_where(is_finite & (usage < 0), -usage).alias("charged_credits"),
        sum_where(is_finite & (usage > 0), usage).alias("refunded_credits"),
        F.count("*").alias("operation_count"),
        F.min("timestamp").alias("first_operation_at"),
        F.max("timestamp").alias("last_operation_at"),
    )
    user_counts = invoiced.groupBy("invoice_id").agg(
        count_distinct("user_id").alias("invoice_users")
    )
    currency_count = F.count("currency").over(Window.partitionBy("invoice_id"))
    return totals.join(user_counts, "invoice_id").withColumn(
        "invoice_currencies", currency_count
    )


def late_adjustments(raw: DataFrame, grace_days: int = 3) -> DataFrame:
    """Find invoices with late-arriving rows and compute the adjustment to bill or credit.

    A month closes ``grace_days`` after its last day. Rows in later partitions missed the invoice run.
    """
    close_date = date_add(last_day("usage_month"), grace_days)
    is_late = col("partition_date") > close_date
    return (
        _filter_priced_rows(raw)
        .filter(col("invoice_id").isNotNull())
        .groupBy("invoice_id", "currency", "usage_month")
        .agg(
            sum_where(~is_late, col("credits")).alias("invoiced_credits"),
            sum_where(is_late, col("credits")).alias("adjustment_credits"),
            count_if(is_late).alias("late_operations"),
            F.max("partition_date").alias("last_arrival"),
        )
        .filter(col("late_operations") > 0)
    )


def top_users(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top users per month and currency, with their cumulative share of credits.

    Spark applies the top-N limit within each task before shuffling for the ranking.
    """
    keys = ["usage_month", "currency"]
    per_user = (
        _filter_priced_rows(raw)
        .dropna(subset=["user_id", "currency"])
        .groupBy(*keys, "user_id")
        .agg(F.sum("credits").alias("total_credits"))
    )
    monthly_totals = per_user.groupBy(*keys).agg(
        F.sum("total_credits").alias("all_credits")
    )
    rank_window = Window.partitionBy(*keys).orderBy(desc("total_credits"), "user_id")
    top_ranked = per_user.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= top_n
    )
    running_total = F.sum("total_credits").over(
        Window.partitionBy(*keys).orderBy("position")
    )
    share = when(col("all_credits") > 0, running_total / col("all_credits"))
    return top_ranked.join(monthly_totals, keys).select(
        *keys, "position", "user_id", "total_credits", share.alias("cumulative_share")
    )

"""Audits that reconcile stored data across the load ledger, the raw table and the marts."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, make_date, when

from meterhouse.functions.amounts import credits, has_finite_amount, sum_where
from meterhouse.functions.dates import (
    date_literal,
    date_range,
    distinct_dates,
    labels_match_dates,
    labels_match_partition,
    operation_date,
)
from meterhouse.models.marts import MARTS, REGION_MART
from meterhouse.storage import materialize
from meterhouse.warehouse import RAW, Warehouse

# Relative to the sum of absolute amounts. Floating-point error from summation order is far smaller.
_TOLERANCE = 1e-9


class MartReconciliationError(Exception):
    """Raised when a mart has duplicate grain keys or its totals do not match the raw table."""


def filter_by_label_date(raw: DataFrame, day: date) -> DataFrame:
    """Return the rows labelled with ``day``, which a load of that day counts and replaces."""
    return raw.filter(labels_match_dates([day]))


def partition_totals(raw: DataFrame) -> DataFrame:
    """Compute load control totals per partition date and currency, keeping the source's sign."""
    return raw.groupBy("partition_date", "currency").agg(
        count("*").alias("row_count"), F.sum("credit_usage").alias("total_credit_usage")
    )


def audit_loads(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile ledger row counts with stored and mislabelled row counts per partition date."""
    stored_counts = raw.groupBy("partition_date").agg(
        count("*").alias("stored_rows"),
        count_if(~labels_match_partition()).alias("mislabelled_rows"),
    )
    recorded_count = col("recorded_rows")
    status = (
        when(recorded_count.isNull(), "unrecorded")
        .when(recorded_count == col("stored_rows") - col("mislabelled_rows"), "ok")
        .otherwise("count_differs")
    )
    return (
        ledger.select("partition_date", col("row_count").alias("recorded_rows"))
        .join(stored_counts, "partition_date", "full")
        .fillna(0, ["stored_rows", "mislabelled_rows"])
        .withColumn("status", status)
    )


def preview_label_deletions(
    raw: DataFrame, ledger: DataFrame, start: date, end: date
) -> DataFrame:
    """Summarize the rows in other partitions that each pending load would delete by label date.

    These rows are lost permanently unless the pending date's own file also contains them.
    """
    pending_dates = set(date_range(start, end)) - distinct_dates(
        ledger, "partition_date"
    )
    return (
        raw.filter(labels_match_dates(pending_dates) & ~labels_match_partition())
        .withColumn("pending_date", make_date("year", "month", "day"))
        .groupBy("pending_date", "partition_date", "currency")
        .agg(count("*").alias("row_count"), F.sum(credits()).alias("total_credits"))
    )


def restatements(raw: DataFrame) -> DataFrame:
    """Return the region mart rows restated by late-arriving data, with initial and final totals."""
    late_arrival_date = when(
        col("partition_date") > col("operation_date"), col("partition_date")
    )
    is_on_time = col("restated_on").isNull()
    return (
        raw.filter(col("timestamp").isNotNull())
        .withColumn("operation_date", operation_date())
        .groupBy(*REGION_MART.grain, late_arrival_date.alias("restated_on"))
        .agg(count("*").alias("operations"), F.sum(credits()).alias("credits"))
        .groupBy(*REGION_MART.grain)
        .agg(
            sum_where(is_on_time, col("operations")).alias("first_operations"),
            F.sum("operations").alias("final_operations"),
            F.sum(when(is_on_time, col("credits"))).alias("first_credits"),
            F.sum("credits").alias("final_credits"),
            count("restated_on").alias("restatements"),
            F.max("restated_on").alias("last_restated_on"),
        )
        .filter(col("restatements") > 0)
    )


def reconcile_marts(warehouse: Warehouse) -> DataFrame:
    """Reconcile each mart's operations and credits with the raw table, per date and currency.

    Dates frozen by retention are excluded because their raw rows have been deleted.

    Raises:
        MartReconciliationError: If a mart has duplicate grain keys or mismatched totals.
    """
    report = materialize(_reconciliation_totals(warehouse), "reconciliation")
    failure_conditions = {}
    for mart in MARTS:
        label = mart.label
        failure_conditions[f"{mart.name} has a grain value twice"] = (
            col(f"{label}_repeats") > 0
        )
        failure_conditions[f"{mart.name} miscounts"] = col(
            f"{label}_operations"
        ) != col("raw_operations")
        failure_conditions[f"{mart.name} has other credits"] = ~_matches_raw_total(
            col(f"{label}_credits")
        )
    counts = report.agg(
        *(count_if(condition) for condition in failure_conditions.values())
    ).first()
    errors = [
        f"{message} for {n} days and currencies"
        for message, n in zip(failure_conditions, counts)
        if n
    ]
    if errors:
        raise MartReconciliationError("; ".join(errors))
    return report.drop("volume", *(f"{mart.label}_repeats" for mart in MARTS))


def _reconciliation_totals(warehouse: Warehouse) -> DataFrame:
    keys = ["operation_date", "currency"]
    table_totals = [
        warehouse.read(RAW)
        .withColumn("operation_date", operation_date())
        .groupBy(*keys)
        .agg(
            count("*").alias("raw_operations"),
            F.sum(credits()).alias("raw_credits"),
            sum_where(has_finite_amount(), F.abs("credit_usage")).alias("volume"),
        )
    ]
    for mart in MARTS:
        grouped_by_grain = warehouse.read(mart.table).groupBy(*mart.grain)
        mart_totals = grouped_by_grain.agg(
            count("*").alias(f"{mart.label}_rows"),
            F.sum("operation_count").alias(f"{mart.label}_operations"),
            F.sum("total_credits").alias(f"{mart.label}_credits"),
            (count("*") - 1).alias(f"{mart.label}_repeats"),
        )
        table_totals.append(mart_totals.drop(*set(mart.grain).difference(keys)))
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), table_totals
    )

    cutoff = warehouse.state().deleted_before
    if cutoff:
        combined = combined.filter(
            ~(col("operation_date") < date_literal(cutoff)).eqNullSafe(True)
        )
    measures = {name: dtype for name, dtype in combined.dtypes if name not in keys}
    return (
        combined.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .fillna(0, [name for name, dtype in measures.items() if dtype == "bigint"])
    )


def _matches_raw_total(total: Column) -> Column:
    """Return whether a total matches the raw total within tolerance.

    If finite amounts overflow, the result depends on summation order, so any total is accepted.
    """
    raw_total = col("raw_credits")
    volume = col("volume")
    within_tolerance = F.abs(total - raw_total) <= _TOLERANCE * volume
    return (
        total.eqNullSafe(raw_total) | within_tolerance | (volume == float("inf"))
    ).eqNullSafe(True)

"""Non-blocking data quality checks that report issues in raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from meterhouse.functions.amounts import credits
from meterhouse.models.rules import count_failures
from meterhouse.models.views import NOT_NULL_RAW_COLUMNS
from meterhouse.operators.joins import find_duplicate_candidates
from meterhouse.schema import CURRENCIES, OPERATION_COLUMNS


@dataclass(frozen=True)
class RowRule:
    """A SQL condition on a raw row. The result is unknown if any column in ``reads`` is null."""

    name: str
    reads: tuple[str, ...]
    condition: str


ROW_RULES = (
    RowRule(
        "positive_credits",
        ("credit_usage",),
        "credit_usage < 0 AND credit_usage > double('-infinity')",
    ),
    RowRule("known_currency", ("currency",), f"currency IN {CURRENCIES}"),
    RowRule(
        "labels_match_file",
        ("year", "month", "day"),
        "year = year(partition_date) AND month = month(partition_date)"
        " AND day = day(partition_date)",
    ),
    RowRule(
        "time_matches_file",
        ("timestamp",),
        "CAST(`timestamp` AS date) = partition_date",
    ),
)

# The natural key of a billed operation.
OPERATION_GRAIN = ("timestamp", "resource_id", "operation_type")


def not_null_report(raw: DataFrame) -> DataFrame:
    """Count failures for every model's not-null rules in a single scan, without skipping any."""
    return count_failures(raw).withColumn("passed", col("failures") == 0)


def row_rules_report(raw: DataFrame, rules: Sequence[RowRule] = ROW_RULES) -> DataFrame:
    """Count passed, failed and unknown rows for each rule in a single scan."""

    def count_outcomes(rule: RowRule) -> Column:
        inputs_not_null = expr(
            " AND ".join(f"`{name}` IS NOT NULL" for name in rule.reads)
        )
        passes_rule = expr(rule.condition).eqNullSafe(True)
        return struct(
            lit(rule.name).alias("rule"),
            count_if(inputs_not_null & passes_rule).alias("passed_rows"),
            count_if(inputs_not_null & ~passes_rule).alias("failed_rows"),
            count_if(~inputs_not_null).alias("unknown_rows"),
        )

    return raw.agg(array(*map(count_outcomes, rules)).alias("rules")).select(
        inline("rules")
    )


def find_duplicate_keys(
    raw: DataFrame, grain: Sequence[str] = OPERATION_GRAIN
) -> DataFrame:
    """Return duplicate grain keys with their row, version and file counts.

    One version means exact duplicates; more mean conflicting records for the same operation.
    """
    version = struct(*(name for name in OPERATION_COLUMNS if name not in grain))
    return (
        find_duplicate_candidates(raw, grain)
        .groupBy(*grain)
        .agg(
            count("*").alias("row_count"),
            count_distinct(version).alias("version_count"),
            count_distinct("partition_date").alias("file_count"),
        )
        .filter(col("row_count") > 1)
    )


def overcharged_invoices(raw: DataFrame) -> DataFrame:
    """Compute the overcharge caused by duplicate operations, per invoice and currency.

    Loads do not deduplicate, so every duplicate is billed in addition to the original.
    """
    copies = col("copies")
    return (
        raw.groupBy(*OPERATION_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("invoice_id", "currency")
        .agg(
            F.sum(copies - 1).alias("surplus_rows"),
            F.sum(when(copies > 1, (copies - 1) * credits())).alias("surplus_credits"),
            F.sum(copies).alias("billed_rows"),
            F.sum(copies * credits()).alias("billed_credits"),
        )
        .filter(col("surplus_rows") > 0)
    )


def trace_nulls_to_files(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Trace not-null violations to their source files so that the files can be reissued."""
    null_counts = (
        struct(
            lit(column).alias("column_name"),
            count_if(col(column).isNull()).alias("null_rows"),
            lit(model).alias("first_failing_model"),
        )
        for column, model in NOT_NULL_RAW_COLUMNS.items()
    )
    return (
        raw.groupBy("partition_date")
        .agg(count("*").alias("file_rows"), array(*null_counts).alias("columns"))
        .select("partition_date", "file_rows", inline("columns"))
        .filter(col("null_rows") > 0)
        .join(ledger.select("partition_date", "url"), "partition_date", "left")
        .select(
            "partition_date",
            "column_name",
            "null_rows",
            "file_rows",
            "url",
            "first_failing_model",
        )
    )

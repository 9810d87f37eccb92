"""Lineage of mart metrics, traced through the models back to their source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterhouse.models.catalog import union_marts
from meterhouse.models.marts import (
    DIMENSIONS,
    USAGE_TOTALS,
    roll_up_totals,
    partition_usage_totals,
    explode_by_mart,
)
from meterhouse.operators.joins import join_null_safe
from meterhouse.warehouse import LEDGER, RAW, Warehouse


def trace_figures(warehouse: Warehouse) -> DataFrame:
    """Break down each row of the two stored marts by contributing source file.

    The per-file metrics sum to the mart's as long as the marts are up to date. ``url`` is null for
    a file missing from the ledger. A mart row whose raw rows were deleted appears once, with null
    file columns. See ``documentation.describe_models`` for the SQL of each model involved.
    """
    keys = ["mart", *DIMENSIONS]
    file_totals_df = roll_up_totals(
        explode_by_mart(_totals_by_file(warehouse)), [*keys, "partition_date"]
    ).select(
        *keys,
        "partition_date",
        col("operations").alias("file_operations"),
        col("credits").alias("file_credits"),
    )
    urls_df = warehouse.read(LEDGER).select("partition_date", "url")
    marts_df = union_marts(warehouse).select(
        *keys,
        col("operation_count").alias("mart_operations"),
        col("total_credits").alias("mart_credits"),
    )
    lineage_df = join_null_safe(
        marts_df, file_totals_df.join(urls_df, "partition_date", "left"), keys, "left"
    )
    file_columns = ("partition_date", "url", "file_operations", "file_credits")
    return lineage_df.select(*keys, *file_columns, "mart_operations", "mart_credits")


def _totals_by_file(warehouse: Warehouse) -> DataFrame:
    """Reuse the last build's totals to avoid a raw table scan, or recompute them if stale."""
    state = warehouse.state()
    if state.stale_partitions == set():
        totals_df = warehouse.read(USAGE_TOTALS)
    else:
        totals_df = partition_usage_totals(warehouse.read(RAW))
    return (
        totals_df.filter(~col("breaks_a_rule"))
        if state.marts_skip_bad_rows
        else totals_df
    )

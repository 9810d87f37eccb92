"""Update raw partitions and keep their derived tables in sync."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from meterhouse.functions.dates import labels_match_partition, operation_date
from meterhouse.models.rules import rule_breakers
from meterhouse.operators.bloom import build_filters
from meterhouse.session import create_local_dataframe
from meterhouse.warehouse import LEDGER, RAW, Change, Warehouse
from meterhouse.warehouse.folders import TableFolder
from meterhouse.warehouse.tables import QUARANTINE, USER_INDEX


class CopiesRemain(Exception):
    """Rows were deleted from the tables, but copies may remain in folders left by killed runs."""


@dataclass(frozen=True)
class Footprint:
    """Per-date statistics for a set of raw rows. Size depends on the number of days, not rows.

    Attributes:
        rows: Row count per partition.
        labelled_rows: Count of rows per partition whose date labels match the partition date.
        users: Distinct user count per partition, if requested.
        operation_dates: Distinct operation dates, including None for rows without a timestamp.
    """

    rows: dict[date, int] = field(default_factory=dict)
    labelled_rows: dict[date, int] = field(default_factory=dict)
    operation_dates: set[date | None] = field(default_factory=set)
    users: dict[date, int] = field(default_factory=dict)

    @property
    def partitions(self) -> set[date]:
        return set(self.rows)


def compute_footprint(rows: DataFrame, count_users: bool = False) -> Footprint:
    """Compute the footprint in one pass over the rows' date columns, optionally counting users."""
    user_aggs = [count_distinct("user_id").alias("users")] if count_users else []
    # One result row per partition, and one per operation date.
    stats = (
        rows.select(
            "partition_date",
            "user_id",
            operation_date().alias("operation_date"),
            labels_match_partition().alias("is_labelled"),
        )
        .groupingSets(
            [["partition_date"], ["operation_date"]], "partition_date", "operation_date"
        )
        .agg(
            count("*").alias("rows"),
            count_if("is_labelled").alias("labelled"),
            *user_aggs,
        )
        .collect()
    )
    partition_stats = [row for row in stats if row.partition_date]
    return Footprint(
        rows={row.partition_date: row.rows for row in partition_stats},
        labelled_rows={row.partition_date: row.labelled for row in partition_stats},
        operation_dates={row.operation_date for row in stats if not row.partition_date},
        users={row.partition_date: row.users for row in partition_stats if count_users},
    )


def replace_partitions(
    change: Change, rows: DataFrame | None, partitions: Collection[date]
) -> None:
    """Stage an overwrite of the given partitions in the raw table and its derived tables."""
    replace_derived_tables(change, change.replace(RAW, rows, partitions), partitions)


def replace_derived_tables(
    change: Change, staged: TableFolder, partitions: Collection[date]
) -> None:
    """Recompute the user index and quarantine, if present, for the staged raw partitions."""
    for table, transform in ((USER_INDEX, index_users), (QUARANTINE, rule_breakers)):
        if change.warehouse.has(table):
            change.replace(table, transform(staged.read()), partitions)


def require_no_copies(warehouse: Warehouse) -> None:
    """Raise if copies of deleted personal data may remain, to avoid falsely reporting success."""
    if folders := warehouse.leftovers():
        raise CopiesRemain(
            f"the rows are gone from the tables, but killed runs left rows in {', '.join(folders)};"
            " delete those folders while no job is running"
        )


def index_users(raw: DataFrame) -> DataFrame:
    """Build the user index rows, rebalanced by date for writing. AQE splits skewed dates."""
    return build_filters(raw, "partition_date", "user_id").hint(
        "rebalance", "partition_date"
    )


def record_removal(change: Change, removed: Footprint) -> None:
    """Subtract removed rows from the ledger counts and mark their dates for the next mart update.

    The ledger entries are kept so that the next load does not restore the rows.
    """
    change.state.mark_stale(removed.partitions, removed.operation_dates)
    if change.warehouse.folder(LEDGER).is_empty():
        return
    removed_counts = create_local_dataframe(
        change.spark,
        removed.labelled_rows.items(),
        {"partition_date": "date", "fewer": "bigint"},
    )
    remaining_count = greatest(col("row_count") - col("fewer"), lit(0))
    ledger = change.warehouse.read(LEDGER).join(
        removed_counts, "partition_date", "left"
    )
    updated_count = when(col("fewer").isNull(), col("row_count")).otherwise(
        remaining_count
    )
    change.replace(LEDGER, ledger.withColumn("row_count", updated_count))

"""Find the stored rows that a daily load removes, without a full scan of the raw table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, make_date

from meterhouse.functions.dates import (
    distinct_dates,
    is_in_dates,
    encode_date_label,
    labels_match_dates,
)
from meterhouse.models.marts import USAGE_TOTALS
from meterhouse.warehouse import RAW, Warehouse


class LabelPartitionLookup:
    """Look up the raw partitions containing rows labelled with the dates being loaded.

    The totals provide this for every partition unchanged since the last build, so a daily load
    can skip those with no matches. A load with multiple batches caches upcoming labels after each
    batch, so that a partition is scanned once rather than again for every later batch.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._claimed: dict[date, set[date]] | None = None

    def rows_of(self, days: Collection[date]) -> DataFrame | None:
        """Return stored rows matching ``days`` by file date or label, or None if none can exist."""
        partitions = self._partitions(days)
        if not self._warehouse.folder(RAW).has_any(partitions):
            return None
        stored_df = self._warehouse.read(RAW, partitions)
        in_target_partitions = is_in_dates("partition_date", days)
        # Keep the two filters separate so partition pruning and row group skipping both apply.
        labelled_df = stored_df.filter(~in_target_partitions & labels_match_dates(days))
        return stored_df.filter(in_target_partitions).unionByName(labelled_df)

    def look_ahead(self, loaded: Collection[date], remaining: Collection[date]) -> None:
        """After a batch loads, cache which partitions have labels for the remaining dates."""
        partitions = self._partitions(remaining) if self._claimed is None else loaded
        self._claimed = self._claimed or {}
        if self._warehouse.folder(RAW).has_any(partitions):
            labelled_df = self._warehouse.read(RAW, partitions).filter(
                labels_match_dates(remaining)
            )
            labels = collect_set(make_date("year", "month", "day"))
            for partition, days in (
                labelled_df.groupBy("partition_date").agg(labels).collect()
            ):
                self._claimed[partition] = set(days)

    def _partitions(self, days: Collection[date]) -> set[date] | None:
        """Return the partitions that may match ``days`` by file date or label, or None for all."""
        if self._claimed is not None:
            matching = {
                p for p, labels in self._claimed.items() if not labels.isdisjoint(days)
            }
            return matching.union(days)
        stale_partitions = self._warehouse.state().stale_partitions
        if stale_partitions is None:
            return None
        labels_sql = ", ".join(str(encode_date_label(day)) for day in days)
        matching_df = self._warehouse.read(USAGE_TOTALS).filter(
            f"stray_label IN ({labels_sql})"
        )
        return distinct_dates(matching_df, "partition_date").union(
            stale_partitions, days
        )

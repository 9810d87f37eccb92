"""Write incoming rows to staging in a single pass, as the first step of every load.

A file cannot be validated until all its lines are read. Each line is therefore assigned a
disposition (the ``fate`` column), and the output is partitioned by disposition and date. Nearly all
rows are kept, so the folders for accepted dates are added to the change by a rename, without being
reread. Nothing is cached on the executors, so the counts always match the stored rows, even if
executors are lost or a file changes during the load.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when, xxhash64

from meterhouse.functions.dates import is_in_dates, labels_match_dates_after
from meterhouse.operators.joins import KeySet
from meterhouse.privacy import retention
from meterhouse.schema import SOURCE_COLUMNS
from meterhouse.storage import create_overwrite_writer
from meterhouse.warehouse import RAW, Change
from meterhouse.warehouse.folders import TableFolder, read_folder
from meterhouse.warehouse.tables import ERASED_USERS

_KEPT = "kept"
# Rows that are kept unless they are headers or are labelled with a later date that is accepted.
_UNSETTLED = "unsettled"
# Discarded rows are written without values, except an erased user's ID, which is already stored.
_WITHHELD = "withheld"
_EXPIRED = "expired"
_MALFORMED = "malformed"


class IngestBatch:
    """A batch of incoming rows, staged by disposition with erasures and retention applied.

    Args:
        lines_df: Raw rows for ``days``, with a ``malformed`` flag marking malformed lines.
        by_label: Whether to drop rows labelled with a later date that is accepted.
        header_rows: Header rows present in ``lines_df``. One occurrence of each is removed.

    Attributes:
        lines: Number of input lines per date.
        malformed: Number of malformed lines per date.
        kept: Folder of the rows to store if their date is accepted.
    """

    def __init__(
        self,
        change: Change,
        lines_df: DataFrame,
        days: Collection[date],
        by_label: bool,
        header_rows: DataFrame | None = None,
    ) -> None:
        warehouse = change.warehouse
        self._change = change
        self._labelled_days = days if by_label else ()
        self._erased = (
            KeySet(warehouse.read(ERASED_USERS))
            if warehouse.has(ERASED_USERS)
            else None
        )
        self._header_rows = header_rows
        self._path = change.work_folder()
        create_overwrite_writer(self._with_fates(lines_df)).partitionBy(
            "fate", "partition_date"
        ).parquet(self._path)

        staged_df = read_folder(
            change.spark, self._path, {**RAW.columns, "fate": "string"}
        )
        counts = staged_df.groupBy("fate", "partition_date").count().collect()
        self._present = {(disposition, day) for disposition, day, _ in counts}
        self.lines: Counter[date] = Counter()
        for _, day, count in counts:
            self.lines[day] += count
        self.malformed = {
            day: count
            for disposition, day, count in counts
            if disposition == _MALFORMED
        }
        self.kept = self._folder(_KEPT)

    def settled(self, accepted_days: Collection[date]) -> DataFrame | None:
        """Return any unsettled rows to store alongside the kept rows for the accepted dates."""
        df = self._read(_UNSETTLED, accepted_days)
        if df is None or not self._labelled_days:
            return df
        return df.filter(
            ~labels_match_dates_after(accepted_days, than=col("partition_date"))
        )

    def withheld(self, accepted_days: Collection[date]) -> dict[date, tuple[int, int]]:
        """Return (row count, user count) for each accepted date with rows from erased users."""
        df = self._read(_WITHHELD, accepted_days)
        if df is None:
            return {}
        counts = df.groupBy("partition_date").agg(
            F.count("*"), count_distinct("user_id")
        )
        return {
            day: (row_count, user_count)
            for day, row_count, user_count in counts.collect()
        }

    def _folder(self, disposition: str) -> TableFolder:
        return self._change.warehouse.folder(
            replace(RAW, name=f"fate={disposition}"), self._path
        )

    def _read(self, disposition: str, days: Collection[date]) -> DataFrame | None:
        if not any((disposition, day) in self._present for day in days):
            return None
        df = self._folder(disposition).read(days)
        if self._header_rows is None:
            return df
        headers = self._with_fates(self._header_rows).filter(col("fate") == disposition)
        return df.exceptAll(
            headers.filter(is_in_dates("partition_date", days)).select(*RAW.columns)
        )

    def _with_fates(self, lines_df: DataFrame) -> DataFrame:
        state = self._change.state
        disposition = when(col("malformed"), _MALFORMED)
        if self._erased:
            lines_df = self._erased.flagged(
                lines_df, "is_erased", cluster_by="partition_date"
            )
            disposition = disposition.when(
                col("is_erased") & ~retention.is_anonymous(state), _WITHHELD
            )
        disposition = disposition.when(retention.is_expired(state), _EXPIRED)
        is_unsettled = labels_match_dates_after(
            self._labelled_days, than=col("partition_date")
        )
        if self._header_rows is not None:
            row_hash = xxhash64(*RAW.columns)
            is_unsettled |= row_hash.isin(
                [row[0] for row in self._header_rows.select(row_hash).collect()]
            )
        df = lines_df.withColumn(
            "fate", disposition.when(is_unsettled, _UNSETTLED).otherwise(_KEPT)
        )
        if self._erased or state.deleted_before:
            df = _mask_discarded_rows(df)
        not_withheld = col("fate") != _WITHHELD
        return retention.anonymize_rows(df, state, only=not_withheld).select(
            "fate", *RAW.columns
        )


def _mask_discarded_rows(df: DataFrame) -> DataFrame:
    """Null out the source columns of discarded rows, keeping ``user_id`` for withheld rows."""
    is_retained = col("fate").isin(_KEPT, _UNSETTLED)
    masked_cols = {name: when(is_retained, col(name)) for name in SOURCE_COLUMNS}
    masked_cols["user_id"] = when(
        is_retained | (col("fate") == _WITHHELD), col("user_id")
    )
    return df.withColumns(masked_cols)

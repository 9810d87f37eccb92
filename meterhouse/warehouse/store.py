"""A warehouse on plain Parquet with atomic multi-table changes.

Parquet has no transactions, and even Spark's overwrite of a single partition can fail between
deleting the old files and moving in the new ones. A change therefore has three steps:

1. *Stage.* The new rows are written to a folder under ``_staging``. The tables are untouched.
2. *Commit.* A commit file, moved into that folder, records which tables and dates are replaced.
3. *Publish.* The catalog views are switched to the new rows (see ``names``). Then the replaced
   data is deleted and the staged files are moved into place, so rows are written once and no copy
   remains. The ledger is published last, and the staging folder is removed.

A failure before the commit changes nothing. After it, readers see the staged rows instead of the
old ones, and the next change begins by republishing them. Only one writer may run at a time.

A run cleans up only its own folder, so killed runs leave orphans: see ``Warehouse.leftovers``.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.dates import distinct_dates, is_in_dates
from meterhouse.operators.clustering import cluster_by_column
from meterhouse.operators.joins import join_null_safe
from meterhouse.schema import conform_to_schema
from meterhouse.session import in_parallel, temporary_settings
from meterhouse.storage import FileSystem, WorkFolder, join, create_overwrite_writer
from meterhouse.warehouse.folders import (
    TableFolder,
    create_empty_dataframe,
    read_folder,
)
from meterhouse.warehouse.journal import (
    ABANDONED_FILE,
    COMMITTED,
    DRAFT,
    PUBLISHED,
    STAGING,
    Journal,
    Replacement,
)
from meterhouse.warehouse.names import CatalogViews, build_select_sql
from meterhouse.warehouse.state import State
from meterhouse.warehouse.tables import LEDGER, RAW, Table

log = logging.getLogger(__name__)

_STATE = "_state.json"
# Spark's staging directory for dynamic partition overwrites, inside the table's folder.
_OVERWRITE_STAGING_GLOB = ".spark-staging-*"


class CommitProgress(NamedTuple):
    """The number of committed changes, and the paths still staged while the latest is published."""

    changes: int
    staged: list[str]


class Warehouse:
    """The tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)

    def exists(self) -> bool:
        return self._files.exists(join(self.root, _STATE))

    def create(
        self,
        partitioned: Sequence[Table] = (),
        external: Mapping[str, str] | None = None,
    ) -> Warehouse:
        """Create the raw table and the ledger, unless the warehouse exists.

        Args:
            partitioned: Small tables, such as the marts, to partition by date, so that an update
                does not rewrite the files of other dates.
            external: Paths of read-only external tables, keyed by table name.
        """
        if not self.exists():
            state = State([table.name for table in partitioned], dict(external or {}))
            for table in (RAW, LEDGER):
                self.folder(table).keep_schema()
            self._write_json(join(self.root, f"_{DRAFT}"), state.to_json())
            self._files.rename(join(self.root, f"_{DRAFT}"), join(self.root, _STATE))
        return self

    def restore(
        self,
        raw_df: DataFrame,
        ledger_df: DataFrame | None = None,
        partitioned: Sequence[Table] = (),
    ) -> Warehouse:
        """Create the warehouse from another warehouse's exported tables.

        There is no existing data to protect, so the rows are written directly, without staging.
        """
        has_rows = not (self.folder(RAW).is_empty() and self.folder(LEDGER).is_empty())
        if has_rows or self.exists():
            raise FileExistsError(f"there is already a warehouse at {self.root}")
        tables = [
            (
                RAW,
                cluster_by_column(
                    conform_to_schema(raw_df, RAW.columns), RAW.date_column
                ),
            )
        ]
        if ledger_df is not None:
            tables.append(
                (LEDGER, conform_to_schema(ledger_df, LEDGER.columns).coalesce(1))
            )
        # Even a small export has many days, whose files should not all be written by one task.
        aqe_settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
        with temporary_settings(self.spark, aqe_settings):
            in_parallel(
                self.spark, lambda item: self.folder(item[0]).write(item[1]), tables
            )
        return self.create(partitioned)

    def state(self) -> State:
        return self._current().state

    def progress(self) -> CommitProgress:
        """Return a token that is stable while ``read`` finds the same rows in the same files."""
        journal = self._current()
        staged_paths = (
            self._files.glob(join(journal.folder, "{*,*/*,*/*/*}"))
            if journal.folder
            else []
        )
        return CommitProgress(journal.state.changes, staged_paths)

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        journal = self._current()
        is_tracked = (
            table.name in journal.replacements or table.name in journal.state.external
        )
        return is_tracked or self._files.exists(self.folder(table).path)

    def read(
        self, table: Table, dates: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read a table as of the last committed change, optionally filtered by date."""
        return self._read(self._current(), table, dates)

    def recorded_rows(self) -> DataFrame:
        """Read raw rows for the days in the ledger, skipping another loader's interrupted loads."""
        return self.read(
            RAW, {row.partition_date for row in self.read(LEDGER).collect()}
        )

    def leftovers(self) -> list[str]:
        """List orphaned folders from killed runs that still contain data no change needs.

        Erasure and retention do not cover that data, and fail while any exists. Delete the
        folders while no job is running.
        """
        uncommitted_folders = [
            folder
            for folder in self._staging_folders()
            if not self._files.exists(join(folder, COMMITTED))
        ]
        overwrite_folders = self._files.glob(
            join(self.root, "*", _OVERWRITE_STAGING_GLOB)
        )
        return list(
            filter(self._files.holds_parquet, uncommitted_folders + overwrite_folders)
        )

    def names(self, database: str | None = None) -> CatalogViews:
        """Return the views in a catalog database, or this application's global temporary views."""
        return CatalogViews(self.spark, self._files.qualified(self.root), database)

    def publish_name(self, table: Table, views: CatalogViews) -> None:
        """Register a view of the table's last committed rows in ``views``."""
        journal = self._current()
        if table.name in journal.state.external:
            views.define(table.name, self._select_external(table, journal.state))
        elif table.name in journal.replacements:
            views.reserve(table)
            views.switch_to(journal)
        elif self._files.exists(self.folder(table).path):
            views.show_folder(table)
        else:
            views.reserve(table)

    def expose(self, table: Table) -> None:
        """Create a temporary view, named after the table, that reflects every session's changes.

        It reads the table's registered catalog view if there is one, or else the application's
        global temporary view.
        """
        state = self.state()
        if table.name in state.external:
            query = self._select_external(table, state)
        else:
            views = next(
                (
                    candidate
                    for candidate in self._registered(state)
                    if candidate.has(table.name)
                ),
                None,
            )
            if views is None:
                self.publish_name(table, views := self.names())
            query = f"SELECT * FROM {views.of(table.name)}"
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {table.name} AS {query}")

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        self.create()
        self._recover()
        staging = WorkFolder(self.spark, join(self.root, STAGING), "change")
        journal = Journal(staging.path, self.state())
        state_before = journal.state.to_json()
        try:
            self._write_json(join(staging.path, DRAFT), {})
            change = Change(self, journal)
            yield change
            change.complete()
        except BaseException:
            staging.remove()
            raise
        if journal.replacements or journal.state.to_json() != state_before:
            self._commit(journal)
            self._publish(journal)
        staging.remove()

    def publish_table(self, replacement: Replacement, staging_path: str) -> None:
        """Move one table's staged files into place. This operation is idempotent."""
        target_folder = self.folder(replacement.table)
        target_folder.withdraw_schema()
        if replacement.dates != set():
            target_folder.empty(replacement.dates)
            self._files.write_line(replacement.emptied_marker(staging_path), "")
        target_folder.take_files(self.folder(replacement.table, staging_path))
        target_folder.keep_schema()

    def folder(self, table: Table, parent: str | None = None) -> TableFolder:
        """Return a table's folder under ``parent``, which defaults to the warehouse root."""
        return TableFolder(self.spark, self._files, parent or self.root, table)

    def _commit(self, journal: Journal) -> None:
        draft_path = join(journal.folder, DRAFT)
        if not self._files.exists(draft_path):
            raise RuntimeError(f"another writer has started to change {self.root}")
        journal.state.changes += bool(journal.replacements)
        self._write_json(draft_path, journal.to_json())
        self._files.rename(draft_path, join(journal.folder, COMMITTED))

    def _publish(self, journal: Journal) -> None:
        view_sets = [*self._registered(journal.state), self.names()]
        for views in view_sets:
            views.switch_to(journal)
        replacements = dict(journal.replacements)
        ledger_replacement = replacements.pop(LEDGER.name, None)
        in_parallel(
            self.spark,
            lambda item: self.publish_table(item, journal.folder),
            replacements.values(),
        )
        if ledger_replacement:
            self.publish_table(ledger_replacement, journal.folder)
        self._write_state(journal.state)
        for views in view_sets:
            views.settle(journal)
        self._files.rename(
            join(journal.folder, COMMITTED), join(journal.folder, PUBLISHED)
        )

    def _registered(self, state: State) -> list[CatalogViews]:
        """Return the registered view sets that this warehouse owns in the session's catalog."""
        return [
            views for views in map(self.names, state.databases) if views.are_claimed()
        ]

    def _select_external(self, table: Table, state: State) -> str:
        return build_select_sql(
            table, self._files.qualified(state.external[table.name])
        )

    def _recover(self) -> None:
        """Abort uncommitted changes and finish publishing any committed one."""
        for folder in self._staging_folders():
            if self._files.exists(join(folder, DRAFT)):
                self._files.rename(join(folder, DRAFT), join(folder, ABANDONED_FILE))
        journal = self._current()
        if journal.folder:
            log.warning("Publishing the change that stopped in %s", journal.folder)
            self._publish(journal)

    def _staging_folders(self) -> list[str]:
        staging = join(self.root, STAGING)
        return [
            join(staging, n)
            for n in self._files.names(staging)
            if n.startswith("change-")
        ]

    def _current(self) -> Journal:
        """Return the committed but unpublished journal, or else one with no replacements."""
        for folder in self._staging_folders():
            if self._files.exists(join(folder, COMMITTED)):
                journal = Journal.from_json(
                    folder, self._read_json(join(folder, COMMITTED))
                )
                for name, replacement in journal.replacements.items():
                    if self._files.exists(replacement.emptied_marker(folder)):
                        journal.replacements[name] = replace(replacement, dates=set())
                return journal
        if self.exists():
            return Journal(
                "", State.from_json(self._read_json(join(self.root, _STATE)))
            )
        return Journal("", State())

    def _read(
        self, journal: Journal, table: Table, dates: Collection[date | None] | None
    ) -> DataFrame:
        if table.name in journal.state.external:
            df = read_folder(
                self.spark, journal.state.external[table.name], table.columns
            )
            return (
                df
                if dates is None
                else df.filter(is_in_dates(table.date_column, dates))
            )
        table = _apply_partitioning(table, journal.state)
        replacement = journal.replacements.get(table.name)
        if replacement is None:
            return self.folder(table).read(dates)
        staged_df = self.folder(table, journal.folder).read(dates)
        if replacement.dates is None:
            return staged_df
        is_replaced = is_in_dates(table.date_column, replacement.dates)
        return (
            self.folder(table).read(dates).filter(~is_replaced).unionByName(staged_df)
        )

    def _write_state(self, state: State) -> None:
        self._write_json(join(self.root, _STATE), state.to_json())

    def _read_json(self, path: str) -> dict:
        return json.loads(*self._files.first_lines(path, 1))

    def _write_json(self, path: str, values: dict) -> None:
        self._files.write_line(path, json.dumps(values))


def _apply_partitioning(table: Table, state: State) -> Table:
    return (
        replace(table, partitioned=True) if table.name in state.partitioned else table
    )


class Change:
    """The writes in one ``Warehouse.change`` transaction. Each table can be written only once."""

    def __init__(self, warehouse: Warehouse, journal: Journal) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.state = journal.state
        self._journal = journal
        self._held: list[WorkFolder] = []

    def work_folder(self) -> str:
        """Create a temporary folder, scoped to this change, whose files can be moved to staging."""
        folder = WorkFolder(self.spark, self._journal.folder, "held")
        self._held.append(folder)
        return folder.path

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet for reuse until the change ends."""
        path = self.work_folder()
        create_overwrite_writer(rows).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def staged(self, table: Table) -> TableFolder:
        """Return a table's staging folder."""
        return self.warehouse.folder(
            _apply_partitioning(table, self.state), self._journal.folder
        )

    def complete(self) -> None:
        """Remove temporary data and prepare the staged folders to be read through catalog views."""
        while self._held:
            self._held.pop().remove()
        for name, replacement in self._journal.replacements.items():
            staged_folder = self.staged(replacement.table)
            staged_folder.write_schema()
            self._journal.replacements[name] = replace(
                replacement, write_ids=staged_folder.write_ids()
            )

    def replace(
        self,
        table: Table,
        rows: DataFrame | None,
        dates: Collection[date | None] | None = None,
    ) -> TableFolder:
        """Stage an overwrite of a table or some of its dates, and return the staging folder.

        All rows, if any, must fall on the given dates. A date without rows is cleared. For an
        unpartitioned table, the rows of all other dates are also copied to the staging folder.
        """
        table = _apply_partitioning(table, self.state)
        target_folder = self.warehouse.folder(table)
        if target_folder.is_empty():
            return self._stage(Replacement(table, set()), rows)
        if dates is None:
            return self._stage(Replacement(table, None), rows)
        if table.partitioned:
            return self._stage(
                Replacement(table, target_folder.dates_with_folders(dates)), rows
            )
        rows = (
            create_empty_dataframe(self.spark, table.columns)
            if rows is None
            else conform_to_schema(rows, table.columns)
        )
        unchanged_df = target_folder.read().filter(
            ~is_in_dates(table.date_column, dates)
        )
        return self._stage(
            Replacement(table, None), unchanged_df.unionByName(rows).hint("rebalance")
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Stage rows to append to a table."""
        self._stage(Replacement(_apply_partitioning(table, self.state), set()), rows)

    def upsert(self, table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
        """Stage an upsert, matching existing rows on ``keys`` with null-safe equality."""
        dates = None
        if _apply_partitioning(table, self.state).partitioned:
            dates = distinct_dates(rows, table.date_column)
        unmatched_df = join_null_safe(
            self.warehouse.read(table, dates), rows, keys, "left_anti"
        )
        self.replace(
            table,
            unmatched_df.unionByName(conform_to_schema(rows, table.columns)).hint(
                "rebalance"
            ),
            dates,
        )

    def _stage(self, replacement: Replacement, rows: DataFrame | None) -> TableFolder:
        table = replacement.table
        if table.name in self.state.external:
            raise PermissionError(
                f"{table.name} is an external table and cannot be changed"
            )
        if table.name in self._journal.replacements:
            raise ValueError(f"{table.name} is already replaced in this change")
        staged_folder = self.staged(table)
        if rows is not None:
            staged_folder.write(conform_to_schema(rows, table.columns))
        self._journal.replacements[table.name] = replacement
        return staged_folder

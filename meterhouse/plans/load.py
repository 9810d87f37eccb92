"""Load daily files into the raw table. Each file is loaded atomically.

Loading a day deletes the existing rows that came from its file or are labelled with its date,
inserts all rows from the file, and records the day in the ledger. Loading several days is
equivalent to loading them one at a time in ascending order. Files are processed in size-bounded
*groups*, each read in one scan and committed as one change, so neither the work lost to an
interruption nor the staging space grows with the backlog.

A missing or unreadable file changes no data and gets no ledger entry, so the next run retries it.
A rejected file is only read again after it changes (see ``versions``). User erasures and retention
cutoffs apply to all loaded data.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterhouse.functions.dates import (
    date_range,
    distinct_dates,
    is_in_dates,
    labels_match_dates,
)
from meterhouse.operators.clustering import cluster_by_column
from meterhouse.plans import coverage, versions
from meterhouse.plans.claims import LabelPartitionLookup
from meterhouse.plans.intake import IngestBatch
from meterhouse.plans.raw import (
    Footprint,
    compute_footprint,
    replace_partitions,
    replace_derived_tables,
)
from meterhouse.schema import conform_to_schema
from meterhouse.session import create_local_dataframe, small_tasks
from meterhouse.sources.daily_files import DailyFile, Source
from meterhouse.sources.layout import daily_path
from meterhouse.sources.scan import FileCheck
from meterhouse.storage import join
from meterhouse.warehouse import LEDGER, RAW, Change, Table, Warehouse

log = logging.getLogger(__name__)

# Maximum total file size per group: about 2,000 tasks at Spark's default split size, or a few
# minutes of work on a large cluster.
MAX_LOAD_GROUP_BYTES = 256 << 30

OUTCOME_COLUMNS = {
    "partition_date": "date",
    "status": "string",
    "cause": "string",
    "data_lines": "bigint",
    "malformed_lines": "bigint",
    "admitted_rows": "bigint",
    "withheld_rows": "bigint",
    "withheld_users": "bigint",
}

# The outcome of each day attempted by each scheduled run.
LOAD_ATTEMPTS = Table("load_attempts", {"run_at": "timestamp_ntz", **OUTCOME_COLUMNS})


@dataclass(frozen=True)
class LoadReport:
    """Results for the days attempted by a load.

    Attributes:
        checks: One file check per attempted day. Readable files were loaded.
        withheld: Excluded row and user counts for each day that had rows of erased users.
        candidate_count: Number of days in the range, when loading a date range.
        processed_count: Number of days in the ledger before the load, regardless of the range.
        pending_count: Number of days in the range that were missing from the ledger.
        unread: Previously rejected days whose files were unchanged and so were not read again.
    """

    checks: list[FileCheck]
    withheld: dict[date, tuple[int, int]] = field(default_factory=dict)
    candidate_count: int | None = None
    processed_count: int | None = None
    pending_count: int | None = None
    unread: frozenset[date] = frozenset()

    @property
    def loaded(self) -> list[date]:
        return [check.day for check in self.checks if check.readable]

    @property
    def skipped(self) -> dict[date, str]:
        """The reason each skipped day was not loaded."""
        return {check.day: check.problem for check in self.checks if not check.readable}

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Return one row per attempted day, with status ``loaded``, ``rejected`` or ``missing``."""
        return create_local_dataframe(
            spark, map(self._outcome, self.checks), OUTCOME_COLUMNS
        )

    def _outcome(self, check: FileCheck) -> tuple:
        details = (check.problem, check.data_lines, check.malformed_lines)
        if not check.readable:
            status = "rejected" if check.found else "missing"
            return (check.day, status, *details, None, None, None)
        rows, users = self.withheld.get(check.day, (0, 0))
        return (check.day, "loaded", *details, check.data_lines - rows, rows, users)


def load(
    warehouse: Warehouse,
    source: Source,
    start: date,
    end: date,
    force: Iterable[date] = (),
    clock: datetime | None = None,
    by_label: bool = True,
    loss_limit: int = MAX_LOAD_GROUP_BYTES,
    keep_log: bool = False,
    reissued: bool = False,
) -> LoadReport:
    """Load the days from start to end that are not in the ledger. See ``reload`` for other options.

    Args:
        force: Additional days to load, even if they are already in the ledger, are outside the
            range, or have a rejected file that has not changed.
        reissued: Also reload days in the range whose file has changed since it was loaded.
            Files of other already loaded days are not read.
    """
    candidates = date_range(start, end)
    processed = recorded_days(warehouse)
    pending = set(candidates) - processed
    counts = {
        "candidate_count": len(candidates),
        "processed_count": len(processed),
        "pending_count": len(pending),
    }
    log.info("%d candidate days, %d processed, %d pending", *counts.values())
    forced = set(force)
    days_to_load = pending | forced
    files = source.find(days_to_load.union(candidates) if reissued else days_to_load)
    if processed_files := [file for file in files if file.day not in days_to_load]:
        days_to_load |= versions.reissued_days(warehouse, processed_files)
        files = [file for file in files if file.day in days_to_load]
    unforced_files = [file for file in files if file.day not in forced]
    rejections = versions.known_rejections(warehouse.state(), source, unforced_files)
    report = _load_files(
        warehouse, source, files, rejections, clock, by_label, loss_limit, keep_log
    )
    return replace(report, unread=frozenset(rejections), **counts)


def reload(
    warehouse: Warehouse,
    source: Source,
    days: Iterable[date],
    clock: datetime | None = None,
    by_label: bool = True,
    loss_limit: int = MAX_LOAD_GROUP_BYTES,
    keep_log: bool = False,
) -> LoadReport:
    """Load the given days even if they are in the ledger. A failed day keeps its existing rows.

    Args:
        clock: The load timestamp to record. Defaults to the current time.
        by_label: Whether loading a day also deletes rows from other files that are labelled with
            that day. If False, no rows are lost and the result does not depend on load order.
        loss_limit: Maximum input bytes per commit, which bounds the work lost to an interruption.
            A single file may exceed it. Use 0 to commit each day separately. The value does not
            affect the result.
        keep_log: Write each day's outcome to ``load_attempts`` in the same commit as its rows.
    """
    files = source.find(days)
    return _load_files(
        warehouse, source, files, {}, clock, by_label, loss_limit, keep_log
    )


def _load_files(
    warehouse: Warehouse,
    source: Source,
    files: Sequence[DailyFile],
    rejections: Mapping[date, FileCheck],
    clock: datetime | None,
    by_label: bool,
    loss_limit: int,
    keep_log: bool,
) -> LoadReport:
    """Load files one group at a time. Files in ``rejections`` are reported without being read."""
    clock = clock or datetime.now()
    claims = LabelPartitionLookup(warehouse) if by_label else None
    files = [
        f._replace(problem=rejections[f.day].problem) if f.day in rejections else f
        for f in files
    ]
    total = LoadReport([])
    for group in group_files_by_size(files, loss_limit):
        with warehouse.change() as change:
            report = _stage_files(change, source, group, clock, claims)
            versions.record_file_checks(change.state, source, group, report.checks)
            report = replace(
                report, checks=[rejections.get(c.day, c) for c in report.checks]
            )
            if keep_log:
                _log_attempts(change, report, clock)
        _log_summary(report)
        total = LoadReport(
            total.checks + report.checks, total.withheld | report.withheld
        )
        remaining_days = [
            file.day for file in files[len(total.checks) :] if not file.problem
        ]
        if claims and remaining_days:
            claims.look_ahead(report.loaded, remaining_days)
    return total


def group_files_by_size(
    files: Sequence[DailyFile], max_bytes: int
) -> list[list[DailyFile]]:
    """Split files into one or more consecutive groups of at most ``max_bytes`` each.

    A file that exceeds the limit or has an unknown size is grouped only with days that have no
    file to read.
    """
    groups: list[list[DailyFile]] = [[]]
    group_bytes: float | None = None
    for file in files:
        if not file.problem:
            size = math.inf if file.size is None else max(file.size, 1)
            if group_bytes is not None and group_bytes + size > max_bytes:
                groups.append([])
                group_bytes = None
            group_bytes = (group_bytes or 0) + size
        groups[-1].append(file)
    return groups


def unload(warehouse: Warehouse, days: Collection[date]) -> Footprint:
    """Delete the days' raw partitions and ledger entries, and return the deleted rows' footprint.

    The days become pending again. Rows that their load deleted by label are not restored.
    """
    with warehouse.change() as change:
        removed = _record_pending_removal(change, warehouse.read(RAW, days))
        replace_partitions(change, None, removed.partitions)
        change.replace(LEDGER, None, days)
    return removed


def load_typed_rows(
    warehouse: Warehouse, rows: DataFrame, base_url: str, clock: datetime | None = None
) -> set[date]:
    """Load rows that are already typed, overwriting their partitions.

    Args:
        base_url: The base URL of the source files, used to build the URLs in the ledger.

    Returns:
        The partitions that were replaced.
    """

    def get_file_url(day: date) -> str:
        return join(base_url, daily_path(day))

    days = distinct_dates(conform_to_schema(rows, RAW.columns), "partition_date")
    with warehouse.change() as change:
        if days:
            _stage_ledger_entries(
                change,
                days,
                _store_typed(change, rows, days),
                get_file_url,
                clock or datetime.now(),
            )
    return days


def import_warehouse_rows(
    warehouse: Warehouse, rows: DataFrame, ledger: DataFrame
) -> None:
    """Import raw rows and ledger entries from another warehouse, overwriting the matching days.

    Unlike ``load_typed_rows``, this generates no ledger entries of its own. Erasures and retention
    apply as in any other load.
    """
    days = distinct_dates(conform_to_schema(rows, RAW.columns), "partition_date")
    with warehouse.change() as change:
        if days:
            _store_typed(change, rows, days)
        change.upsert(
            LEDGER, conform_to_schema(ledger, LEDGER.columns), ["partition_date"]
        )


def recorded_days(warehouse: Warehouse) -> set[date]:
    return {row[0] for row in warehouse.read(LEDGER).select("partition_date").collect()}


def _stage_files(
    change: Change,
    source: Source,
    files: Sequence[DailyFile],
    clock: datetime,
    claims: LabelPartitionLookup | None,
) -> LoadReport:
    """Stage the raw rows and ledger entries for a group's readable files."""
    scan = source.scan(files)
    if not scan.files:
        return LoadReport(scan.checks({}, {}))
    scanned_days = [file.day for file in scan.files]
    intake = IngestBatch(
        change, scan.lines(), scanned_days, bool(claims), scan.header_rows()
    )
    report = LoadReport(scan.checks(intake.lines, intake.malformed))
    if days := report.loaded:
        _stage_ledger_entries(
            change, days, _store(change, intake, days, claims), source.url, clock
        )
    return replace(report, withheld=intake.withheld(days))


def _store_typed(change: Change, rows: DataFrame, days: Collection[date]) -> Footprint:
    rows = cluster_by_column(conform_to_schema(rows, RAW.columns), "partition_date")
    with small_tasks(rows.sparkSession):
        intake = IngestBatch(
            change, rows.withColumn("malformed", lit(False)), days, by_label=False
        )
    return _store(change, intake, days, claims=None)


def _store(
    change: Change,
    intake: IngestBatch,
    days: Collection[date],
    claims: LabelPartitionLookup | None,
) -> Footprint:
    """Stage the accepted days, replacing superseded rows, and return the new rows' footprint."""
    warehouse = change.warehouse
    if claims:
        superseded_rows = claims.rows_of(days)
    else:
        superseded_rows = (
            warehouse.read(RAW, days) if warehouse.folder(RAW).has_any(days) else None
        )
    removed = (
        Footprint()
        if superseded_rows is None
        else _record_pending_removal(change, superseded_rows)
    )

    rows = intake.settled(days)
    if other_partitions := removed.partitions.difference(days):
        retained_rows = warehouse.read(RAW, other_partitions).filter(
            ~labels_match_dates(days)
        )
        rows = retained_rows if rows is None else rows.unionByName(retained_rows)
    staged = change.replace(RAW, rows, other_partitions.union(days))
    staged.take_files(intake.kept, days)
    replace_derived_tables(change, staged, other_partitions.union(days))

    added = compute_footprint(staged.read().filter(is_in_dates("partition_date", days)))
    change.state.mark_stale(days, added.operation_dates)
    coverage.record_replaced_partitions(change.state, days)
    return added


def _record_pending_removal(change: Change, rows: DataFrame) -> Footprint:
    """Record the rows' upcoming deletion for the marts, and return their footprint."""
    removed = compute_footprint(rows)
    change.state.mark_stale(removed.partitions, removed.operation_dates)
    coverage.save_superseded_rows(change, rows, removed.partitions)
    return removed


def _stage_ledger_entries(
    change: Change,
    days: Collection[date],
    added: Footprint,
    get_file_url: Callable[[date], str],
    loaded_at: datetime,
) -> None:
    entries = [
        (day, get_file_url(day), loaded_at, added.labelled_rows.get(day, 0))
        for day in days
    ]
    change.replace(
        LEDGER,
        create_local_dataframe(change.spark, entries, LEDGER.columns).coalesce(1),
        days,
    )


def _log_attempts(change: Change, report: LoadReport, run_at: datetime) -> None:
    """Upsert a run's outcomes into ``load_attempts``. A rerun overwrites its earlier outcomes."""
    if report.checks:
        run_timestamp = lit(run_at.isoformat()).cast("timestamp_ntz")
        attempts = report.outcomes(change.spark).withColumn("run_at", run_timestamp)
        change.upsert(LOAD_ATTEMPTS, attempts, ["run_at", "partition_date"])


def _log_summary(report: LoadReport) -> None:
    for check in report.checks:
        if not check.readable:
            # A file that has not arrived yet is routine; a rejected file needs manual intervention.
            level = logging.WARNING if check.found else logging.INFO
            log.log(level, "Skipped %s: %s", check.day, check.problem)
    log.info("Loaded %d days and skipped %d", len(report.loaded), len(report.skipped))

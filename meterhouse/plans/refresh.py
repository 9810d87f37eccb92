"""Run the end-to-end pipeline, either in one call or as two tasks of a scheduled daily run."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from meterhouse.plans.build import BuildResult, build
from meterhouse.plans.load import LOAD_ATTEMPTS, MAX_LOAD_GROUP_BYTES, LoadReport, load
from meterhouse.sources.daily_files import Source
from meterhouse.warehouse import LEDGER, Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RefreshResult:
    load: LoadReport
    build: BuildResult


def refresh(
    warehouse: Warehouse,
    source: Source,
    start: date,
    end: date | None = None,
    incremental: bool = False,
    loss_limit: int = MAX_LOAD_GROUP_BYTES,
    reissued: bool = False,
) -> RefreshResult:
    """Load pending days from start to end (default: today), then build and validate the models.

    The warehouse is created if needed. Loaded days stay committed if the build fails, and
    rerunning is always safe: an interrupted backfill resumes from its last commit, reprocessing
    at most ``loss_limit`` input bytes or one file. With ``reissued``, days whose file has changed
    are reloaded.
    """
    end = end or date.today()
    load_report = load(
        warehouse, source, start, end, loss_limit=loss_limit, reissued=reissued
    )
    return RefreshResult(
        load_report, build(warehouse, through=end, incremental=incremental)
    )


def ingest_task(
    warehouse: Warehouse,
    source: Source,
    start: date,
    run_at: datetime,
    loss_limit: int = MAX_LOAD_GROUP_BYTES,
    reissued: bool = False,
) -> LoadReport:
    """Attempt to load every pending day through the run date, and log each outcome."""
    options = {"loss_limit": loss_limit, "reissued": reissued}
    return load(
        warehouse, source, start, run_at.date(), clock=run_at, keep_log=True, **options
    )


def build_task(warehouse: Warehouse, run_at: datetime) -> BuildResult:
    """Build and validate the models, scanning only data loaded since the last build."""
    return build(warehouse, through=run_at.date(), incremental=True)


def scheduled_run(
    warehouse: Warehouse,
    source: Source,
    start: date,
    run_at: datetime,
    retries: int = 2,
    retry_delay: timedelta = timedelta(minutes=5),
    loss_limit: int = MAX_LOAD_GROUP_BYTES,
    reissued: bool = False,
) -> RefreshResult:
    """Run the daily ingest and build tasks in order, retrying each if it raises.

    Missed runs need no catch-up, since the next run loads all pending days. Rule failures are
    not retried, as the same rows would fail again.
    """

    def run_with_retries(task: Callable[[], Result]) -> Result:
        for _ in range(retries):
            try:
                return task()
            except Exception:
                log.exception("A task failed and is tried again in %s", retry_delay)
                time.sleep(retry_delay.total_seconds())
        return task()

    load_report = run_with_retries(
        lambda: ingest_task(warehouse, source, start, run_at, loss_limit, reissued)
    )
    return RefreshResult(
        load_report, run_with_retries(lambda: build_task(warehouse, run_at))
    )


def attempt_history(warehouse: Warehouse) -> DataFrame:
    """Return the attempt count and load date, if any, for each day attempted by scheduled runs."""
    loaded_on = F.max(when(col("status") == "loaded", col("run_at").cast("date")))
    attempts = (
        warehouse.read(LOAD_ATTEMPTS)
        .groupBy("partition_date")
        .agg(loaded_on.alias("loaded_on"), count("*").cast("int").alias("runs_tried"))
    )
    row_counts = warehouse.read(LEDGER).select("partition_date", "row_count")
    return attempts.join(row_counts, "partition_date", "left")

"""Spark session utilities: session creation, temporary config, concurrency and local DataFrames."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from meterhouse.schema import Columns, to_ddl

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 16
_listing_lock = threading.Lock()

# In memory, billing rows take over 10x their Parquet size and 5x their shuffle size.
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 << 20,
}
_small_tasks_lock = threading.Lock()
_small_task_blocks: Counter[SparkSession] = Counter()
_small_task_settings: dict[SparkSession, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. All jobs also accept your own session."""
    builder = SparkSession.builder.appName("meterhouse").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Capturing the Python call site of every column expression slows query planning.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A refresh compiles more than the default 100 classes, and streaming repeats it.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override Spark SQL settings and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def listing_in_one_wave(spark: SparkSession) -> Iterator[None]:
    """Make readers created in this context list files with one task per core, not per directory."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(spark)
    }
    with _listing_lock, temporary_settings(spark, settings):
        yield


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap partition sizes for jobs whose tasks hold all their rows in memory.

    Lower limits already set on the session are preserved. Contexts may overlap across threads;
    the last one to exit restores the original settings.
    """
    with _small_tasks_lock:
        if spark not in _small_task_settings:
            sizes = {
                key: min(size, _get_conf_bytes(spark, key))
                for key, size in _SMALL_TASK_BYTES.items()
            }
            stack = ExitStack()
            stack.enter_context(temporary_settings(spark, sizes))
            _small_task_settings[spark] = stack
        _small_task_blocks[spark] += 1
    try:
        yield
    finally:
        with _small_tasks_lock:
            _small_task_blocks[spark] -= 1
            if not _small_task_blocks[spark]:
                del _small_task_blocks[spark]
                _small_task_settings.pop(spark).close()


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, in the caller's job group."""
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    results: list = [None] * len(items)
    num_threads = min(len(items), _MAX_THREADS)

    def run_worker(worker_id: int) -> None:
        for index in range(worker_id, len(items), num_threads):
            results[index] = func(items[index])

    with ThreadPoolExecutor(num_threads) as pool:
        inherit_context = inheritable_thread_target(spark)
        for future in [
            pool.submit(inherit_context(run_worker), i) for i in range(num_threads)
        ]:
            future.result()
    return results


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run the callables concurrently and return their results in input order."""
    return in_parallel(spark, lambda func: func(), funcs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from driver-side metadata, such as one row per day.

    The rows are passed as an Arrow table so that reading them does not start a Python worker.
    """
    rows = list(rows)
    data = {
        name: [row[position] for row in rows] for position, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(data), to_ddl(columns))

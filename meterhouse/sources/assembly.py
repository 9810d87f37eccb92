"""Parallel, resumable copying of large files by byte range.

Each file is staged in a hidden directory next to its target path. A task writes a receipt (a
completion marker) there once its range is persisted, so only failed ranges are retried, and the
file is moved to its target only when all receipts exist. On a mounted file system, tasks write
directly to one shared file. Otherwise each task writes a part file, and the parts are concatenated
natively where supported (e.g. HDFS) or by a single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.schema import Columns, to_ddl
from meterhouse.session import create_local_dataframe, parallelism
from meterhouse.sources import download
from meterhouse.storage import FileSystem, WorkFolder, join

cloudpickle.register_pickle_by_value(download)

# URI schemes that let multiple machines write to different offsets of the same file.
WRITABLE_IN_PLACE = ("file:",)

_RESULT_COLUMNS = {"status": "string", "error": "string"}
_RANGE_TASK_COLUMNS = {
    "url": "string",
    "version": "string",
    "start": "bigint",
    "length": "bigint",
    "is_last": "boolean",
    "target": "string",
    "offset": "bigint",
    "receipt": "string",
}
_RECEIPT = "receipt"
# Marks a staging directory whose data is being committed, so that no run resumes from it.
_CLOSED_MARKER = "closed"


class Range(NamedTuple):
    """A byte range of a source file. If ``version`` is set, the file must still match it."""

    url: str
    start: int
    length: int
    version: str | None = None


class AssemblyResult(NamedTuple):
    """The line count of an assembled file, or the error if assembly failed."""

    line_count: int | None
    error: str | None = None


def on_executors(
    work: DataFrame,
    step: Callable[..., dict],
    arguments: Sequence[str],
    outcome: Columns,
) -> list[Row]:
    """Map a ``download`` function over a small DataFrame and collect each row with its result."""
    spark_schema = StructType.fromDDL(to_ddl({**dict(work.dtypes), **outcome}))
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches):
        for batch in batches:
            rows = [
                row | step(*(row[name] for name in arguments))
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        work.repartition(parallelism(work.sparkSession))
        .mapInArrow(process_batches, spark_schema)
        .collect()
    )


def assemble_files(
    spark: SparkSession, files: dict[str, Sequence[Range]]
) -> dict[str, AssemblyResult]:
    """Assemble each target file from its byte ranges, copying all missing ranges in one job."""
    staging_dirs = {
        path: _StagingFolder(spark, path, ranges) for path, ranges in files.items()
    }
    tasks = [
        (path, *task)
        for path, staging in staging_dirs.items()
        for task in staging.missing_ranges()
    ]
    errors = {}
    if tasks:
        tasks_df = create_local_dataframe(
            spark, tasks, {"path": "string", **_RANGE_TASK_COLUMNS}
        )
        copy_results = on_executors(
            tasks_df, download.copy_range, list(_RANGE_TASK_COLUMNS), _RESULT_COLUMNS
        )
        errors = {
            r.path: r.error or "the file is gone"
            for r in copy_results
            if r.status != "fetched"
        }

    completed = {
        path: staging for path, staging in staging_dirs.items() if path not in errors
    }
    results = {
        path: AssemblyResult(sum(staging.receipts().values()))
        for path, staging in completed.items()
    }
    if completed:
        concat_columns = {"parts": "array<string>", "target": "string"}
        tasks_df = create_local_dataframe(
            spark, [staging.close() for staging in completed.values()], concat_columns
        )
        on_executors(
            tasks_df, download.join_parts, list(concat_columns), _RESULT_COLUMNS
        )
    for staging in completed.values():
        staging.tidy()
    return results | {
        path: AssemblyResult(None, error) for path, error in errors.items()
    }


class _StagingFolder:
    """A file's hidden staging directory, reused if an earlier run left one for the same ranges."""

    def __init__(self, spark: SparkSession, path: str, ranges: Sequence[Range]) -> None:
        self._files = FileSystem(spark, path)
        self._url = self._files.url(path)
        self._ranges = ranges
        self._in_place = self._url.startswith(WRITABLE_IN_PLACE)
        parent, _, name = path.rpartition("/")
        prefix = f".{name}.{hashlib.sha256(repr(ranges).encode()).hexdigest()[:16]}"
        existing = [
            join(parent, n) for n in self._files.names(parent) if n.startswith(prefix)
        ]
        resumable = [
            folder
            for folder in existing
            if not self._files.exists(join(folder, _CLOSED_MARKER))
        ]
        self._own = None if resumable else WorkFolder(spark, parent, prefix)
        self._folder = resumable[0] if resumable else self._own.path

    def receipts(self) -> dict[int, int]:
        """Return the line count of each completed range, keyed by range index."""
        split_names = (name.split("-") for name in self._files.names(self._folder))
        return {
            int(tokens[1]): int(tokens[2])
            for tokens in split_names
            if tokens[0] == _RECEIPT
        }

    def missing_ranges(self) -> list[tuple]:
        """Return the ``download.copy_range`` arguments for each range without a receipt."""
        completed = self.receipts()
        staging_url = self._files.url(self._folder)
        offsets = accumulate((r.length for r in self._ranges), initial=0)
        return [
            (
                *(r.url, r.version, r.start, r.length, index == len(self._ranges) - 1),
                join(staging_url, self._part(index)),
                offset if self._in_place else None,
                join(staging_url, f"{_RECEIPT}-{index}-"),
            )
            for index, (r, offset) in enumerate(zip(self._ranges, offsets))
            if index not in completed
        ]

    def close(self) -> tuple[list[str], str]:
        """Mark the directory closed and return the ``download.join_parts`` arguments.

        Call only once every range has a receipt. Parts are concatenated natively if supported.
        """
        self._files.write_bytes(join(self._folder, _CLOSED_MARKER), b"")
        part_names = dict.fromkeys(map(self._part, range(len(self._ranges))))
        parts = [join(self._folder, name) for name in part_names]
        if len(parts) > 1 and self._files.concatenate(
            parts, merged_path := join(self._folder, "whole")
        ):
            parts = [merged_path]
        return [self._files.url(part) for part in parts], self._url

    def tidy(self) -> None:
        """Delete the staging directory if this run created it."""
        if self._own:
            self._own.remove()

    def _part(self, index: int) -> str:
        return "whole" if self._in_place else f"part-{index}"

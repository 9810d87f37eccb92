"""Copy daily files from a source that Spark cannot read or list, such as a public HTTP endpoint."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import concat, lit

from meterhouse.session import create_local_dataframe
from meterhouse.sources import download
from meterhouse.sources.assembly import (
    AssemblyResult,
    Range,
    assemble_files,
    on_executors,
)
from meterhouse.storage import FileSystem, join

RANGE_BYTES = 128 << 20

FETCH_COLUMNS = {
    "partition_date": "date",
    "path": "string",
    "status": "string",
    "byte_count": "bigint",
    "line_count": "bigint",
    "error": "string",
}
_PROBE_COLUMNS = {**FETCH_COLUMNS, "version": "string"}


def probe(manifest_df: DataFrame) -> DataFrame:
    """Check which manifest files exist, without copying them.

    Results are as for ``fetch``, but existing files have status ``found``, with their size and
    ``version`` if known.
    """
    tasks_df = manifest_df.select("partition_date", "path", "url")
    results = on_executors(tasks_df, download.probe, ["url"], _PROBE_COLUMNS)
    rows = ((*_build_fetch_row(file), file.version) for file in results)
    return create_local_dataframe(manifest_df.sparkSession, rows, _PROBE_COLUMNS)


def fetch(
    manifest_df: DataFrame, landing_dir: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Copy each manifest file, byte for byte, to its path under the landing directory.

    Executors write to a hidden temporary path and rename it once the file is complete, so lost or
    retried tasks are safe. All copies finish before this function returns.

    Args:
        range_bytes: Larger files are split across tasks in ranges of this size, if the source
            supports range reads. If some ranges fail, the next fetch retries only those, unless
            the file has changed; see ``assembly``.

    Returns:
        One row per file. Its ``status`` is ``fetched``, ``missing`` if the file does not exist at
        the source, or ``failed``, with an ``error``, if it could not be downloaded.
    """
    spark = manifest_df.sparkSession
    target = concat(lit(FileSystem(spark, landing_dir).url(landing_dir) + "/"), "path")
    results = on_executors(
        manifest_df.select("partition_date", "path", "url", target.alias("target")),
        partial(download.download, max_bytes=range_bytes),
        ["url", "target"],
        _PROBE_COLUMNS,
    )
    large_files = [file for file in results if file.status == "large"]
    assembled = assemble_files(
        spark, {join(landing_dir, f.path): _ranges(f, range_bytes) for f in large_files}
    )
    rows = (
        _build_fetch_row(file, assembled.get(join(landing_dir, file.path)))
        for file in results
    )
    return create_local_dataframe(spark, rows, FETCH_COLUMNS)


def is_http_url(location: str) -> bool:
    return bool(re.match("https?://", location))


def _ranges(file: Row, range_bytes: int) -> list[Range]:
    size = file.byte_count
    return [
        Range(file.url, start, min(range_bytes, size - start), file.version)
        for start in range(0, size, range_bytes)
    ]


def _build_fetch_row(file: Row, assembly_result: AssemblyResult | None = None) -> tuple:
    if assembly_result is None:
        return tuple(file[name] for name in FETCH_COLUMNS)
    status, size = (
        ("failed", None) if assembly_result.error else ("fetched", file.byte_count)
    )
    return file.partition_date, file.path, status, size, *assembly_result

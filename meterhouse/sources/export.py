"""Read an *export*: a snapshot of a warehouse and its source as a directory of Parquet tables.

* ``raw_billing.parquet`` and ``processed_partitions.parquet``: the raw table and the ledger.
* ``billing_files.parquet``: the ``path``, ``header`` and ``published_at`` of each source file.
* ``billing_lines.parquet``: the ``line_id``, ``path`` and ``line`` of each data line.
* ``erasure_requests.parquet``: the users who requested data erasure.
* ``drill_billing.parquet``: operations for simulated incidents, read only by drills.

Reports run directly on an export. Jobs that modify data run on a working copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from meterhouse.schema import ERASURE_REQUEST_COLUMNS, RAW_COLUMNS
from meterhouse.sources.layout import parse_partition_date_column
from meterhouse.storage import join, work_folder
from meterhouse.warehouse import LEDGER, RAW, Table, Warehouse
from meterhouse.warehouse.folders import read_folder

FILES = Table(
    "billing_files",
    {"path": "string", "header": "string", "published_at": "timestamp_ntz"},
)
LINES = Table(
    "billing_lines", {"line_id": "bigint", "path": "string", "line": "string"}
)
ERASURE_REQUESTS = Table("erasure_requests", ERASURE_REQUEST_COLUMNS)
DRILL = Table("drill_billing", RAW_COLUMNS)


def _path(export_dir: str, table: Table) -> str:
    return join(export_dir, f"{table.name}.parquet")


def read_table(spark: SparkSession, export_dir: str, table: Table) -> DataFrame:
    return read_folder(spark, _path(export_dir, table), table.columns)


def read_raw(spark: SparkSession, export_dir: str) -> DataFrame:
    return read_table(spark, export_dir, RAW)


def read_ledger(spark: SparkSession, export_dir: str) -> DataFrame:
    return read_table(spark, export_dir, LEDGER)


def read_requests(spark: SparkSession, export_dir: str) -> DataFrame:
    return read_table(spark, export_dir, ERASURE_REQUESTS)


def read_daily_text(
    spark: SparkSession, export_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the daily files' headers and non-empty lines, like ``Source.text``."""
    files_df = (
        read_table(spark, export_dir, FILES)
        .withColumn("partition_date", parse_partition_date_column(col("path")))
        .filter(col("partition_date").isNotNull())
    )
    lines_df = read_table(spark, export_dir, LINES).filter(col("line") != "")
    # Safe to broadcast: paths are unique, so there is at most one file row per calendar day.
    dated_lines_df = lines_df.join(
        broadcast(files_df.select("path", "partition_date")), "path"
    )
    headers_df = files_df.select("partition_date", "header")
    return headers_df, dated_lines_df.select("line_id", "partition_date", "line")


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Return a warehouse in a temporary directory that lasts until the application ends."""
    return Warehouse(spark, work_folder(spark, "warehouse"))


def attach_export(
    spark: SparkSession, export_dir: str, tables: Sequence[Table] = (RAW,)
) -> Warehouse:
    """Attach the export as external tables of a temporary warehouse, where models are built."""
    return create_temp_warehouse(spark).create(
        external={t.name: _path(export_dir, t) for t in tables}
    )


def create_working_copy(
    spark: SparkSession,
    export_dir: str,
    with_ledger: bool = True,
    partitioned: Sequence[Table] = (),
) -> Warehouse:
    """Restore the export into a temporary warehouse that jobs can safely modify."""
    ledger_df = read_ledger(spark, export_dir) if with_ledger else None
    return create_temp_warehouse(spark).restore(
        read_raw(spark, export_dir), ledger_df, partitioned
    )

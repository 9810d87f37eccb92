"""Deduplicate a stream of billed operations, however often or late the duplicates arrive.

Without a watermark, ``dropDuplicates`` would keep unbounded state and shuffle all duplicates of an
operation to the same task. Instead, the output table serves as the state: each micro-batch is
deduplicated, anti-joined against the table and appended. Replaying a fully or partially written
batch therefore adds only the missing rows.

The table is partitioned by operation date and stores a 128-bit digest of each operation.
Duplicates share a timestamp, so a batch reads only the digest column of its own date partitions,
and looks up only the rows whose partition already exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    left,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.dates import is_in_dates, operation_date
from meterhouse.operators.joins import BROADCAST_KEYS
from meterhouse.schema import OPERATION_COLUMNS
from meterhouse.storage import FileSystem, create_overwrite_writer
from meterhouse.streaming import runner
from meterhouse.warehouse import Table
from meterhouse.warehouse.folders import TableFolder

_STORED_COLUMNS = {**OPERATION_COLUMNS, "digest": "binary", "operation_date": "date"}


def deduplicate(
    raw_df: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append previously unseen operations from a stream of raw rows to the table at ``path``."""
    spark = raw_df.sparkSession
    FileSystem(spark, path).make_folder(path)

    def append_batch(batch: DataFrame) -> None:
        new_df = filter_new_operations(spark, batch, path).hint(
            "rebalance", "operation_date"
        )
        create_overwrite_writer(new_df).mode("append").partitionBy(
            "operation_date"
        ).parquet(path)

    return runner.start(
        raw_df.select(*OPERATION_COLUMNS), append_batch, checkpoint, every
    )


def filter_new_operations(
    spark: SparkSession, batch: DataFrame, path: str
) -> DataFrame:
    """Return the distinct operations in a batch that are not yet in the table."""
    batch = batch.withColumns(
        {"digest": _hash_operation(), "operation_date": operation_date()}
    )
    target = _folder(spark, path)
    # Every action on a micro-batch reads all its columns, so skip the count if the table is empty.
    counts = (
        {}
        if target.is_empty()
        else dict(batch.groupBy("operation_date").count().collect())
    )
    stored_df = target.read(counts).select("digest")
    if sum(counts.values()) <= BROADCAST_KEYS:
        # Broadcast a small batch's keys to avoid shuffling all the stored digests.
        candidates_df = batch.filter(
            is_in_dates("operation_date", target.dates_with_folders(counts))
        )
        keys_df = broadcast(candidates_df.select(xxhash64("digest").alias("wanted")))
        stored_df = stored_df.join(
            keys_df, xxhash64("digest") == col("wanted"), "left_semi"
        )
    # The deduplication and the anti-join are both keyed on the digest, so they share one shuffle.
    return batch.dropDuplicates(["digest"]).join(stored_df, "digest", "left_anti")


def read_operations(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated operations stored so far."""
    return _folder(spark, path).read().select(*OPERATION_COLUMNS)


def _folder(spark: SparkSession, path: str) -> TableFolder:
    fs = FileSystem(spark, path)
    parent, _, name = fs.qualified(path).rpartition("/")
    table = Table(name, _STORED_COLUMNS, "operation_date", partitioned=True, bulk=True)
    return TableFolder(spark, fs, parent, table)


def _hash_operation() -> Column:
    """Compute a deterministic digest of an operation. Adding zero normalizes -0.0 to 0.0."""
    values = (
        (col(name) + 0.0 if dtype == "double" else col(name)).cast("string").alias(name)
        for name, dtype in OPERATION_COLUMNS.items()
    )
    return unhex(left(sha2(to_json(struct(*values)), 256), lit(32)))

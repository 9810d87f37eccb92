"""Helpers for reading file streams and starting ``foreachBatch`` queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from meterhouse.schema import Columns, to_ddl
from meterhouse.session import temporary_settings


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")


def read_parquet_stream(
    spark: SparkSession, folder: str, columns: Columns
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a streaming DataFrame."""
    return create_file_stream_reader(spark).schema(to_ddl(columns)).parquet(folder)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    Args:
        every: Trigger interval, such as ``"1 minute"``. By default the query processes all
            available input and then stops.
        state_partitions: Number of partitions for stateful aggregations. Defaults to the session's
            shuffle partitions. Each partition writes state files in every batch, and the value is
            fixed once the checkpoint is created.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch, _: process_batch(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    overrides = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with temporary_settings(stream_df.sparkSession, overrides):
        return writer.start()

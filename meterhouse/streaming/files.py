"""Ingest daily files as they arrive in a folder and keep the marts up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterhouse.plans.build import update_marts
from meterhouse.plans.load import MAX_LOAD_GROUP_BYTES, recorded_days, reload
from meterhouse.plans.versions import reissued_rejected_days
from meterhouse.sources import layout
from meterhouse.sources.daily_files import Source
from meterhouse.storage import FileSystem, join
from meterhouse.streaming import runner
from meterhouse.warehouse import Warehouse


def ingest_files(
    warehouse: Warehouse,
    source: Source,
    checkpoint: str,
    every: str | None = None,
    batch_bytes: int = MAX_LOAD_GROUP_BYTES,
) -> StreamingQuery:
    """Ingest each readable daily file exactly once, regardless of arrival order.

    The stream carries only file paths. Each micro-batch passes them to the loader, which validates
    and reads the files in parallel. Rows are not deleted by label here, since the result would then
    depend on arrival order. Unreadable files are reported in ``load_attempts``. Spark never emits
    the same file twice, so a file that is fixed in place is retried with the next batch.

    Args:
        batch_bytes: Maximum total file size per batch, unless a single file exceeds it. A backlog
            is processed in multiple batches, oldest arrivals first, and the marts are updated
            after each.
    """
    spark = warehouse.spark
    fs = FileSystem(spark, source.folder)
    fs.make_folder(source.folder)
    prefix = join(fs.qualified(source.folder), "")

    def load_batch(batch: DataFrame) -> None:
        days = {
            layout.parse_partition_date(row.path.removeprefix(prefix))
            for row in batch.collect()
        } - {None}
        days |= reissued_rejected_days(warehouse.state(), source)
        # On replay, dates that are already recorded are skipped, leaving only the mart update.
        new_days = days - recorded_days(warehouse)
        reload(
            warehouse,
            source,
            new_days,
            by_label=False,
            loss_limit=batch_bytes,
            keep_log=True,
        )
        update_marts(warehouse)

    files_df = (
        runner.create_file_stream_reader(spark)
        .format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxBytesPerTrigger", max(batch_bytes, 1))
        .load(source.folder, pathGlobFilter=layout.FILE_NAME)
    )
    return runner.start(files_df.select("path"), load_batch, checkpoint, every)

"""Cluster rows for a partitioned write, shuffling only when necessary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from meterhouse.session import parallelism, small_tasks

# Data is considered clustered if writing it without a shuffle produces at most this multiple of the
# minimum file count for its number of tasks and partition values.
_EXTRA_FILES = 4
# A partitioned write sorts each task's rows, and this many billing rows take about 300 MB.
_MAX_TASK_ROWS = 1_000_000


def cluster_by_column(df: DataFrame, column: str) -> DataFrame:
    """Distribute scanned rows across cores so each task has few distinct values of ``column``.

    An export of a partitioned table is usually already clustered, which one scan of the column
    detects. Otherwise the rows are rebalanced, and adaptive query execution splits skewed values.
    Write the result under ``small_tasks``. Input whose tasks are too large even then, for example
    because of large row groups, is also rebalanced.
    """
    num_cores = parallelism(df.sparkSession)
    with small_tasks(df.sparkSession):
        if df.rdd.getNumPartitions() >= num_cores:
            num_files, num_tasks, num_values, max_task_rows = (
                df.groupBy(spark_partition_id().alias("task"), column)
                .agg(count("*").alias("rows"))
                .withColumn("task_rows", F.sum("rows").over(Window.partitionBy("task")))
                .agg(
                    count("*"),
                    count_distinct("task"),
                    count_distinct(column),
                    F.max("task_rows"),
                )
                .first()
            )
            is_balanced = num_tasks >= num_cores / 2 and max_task_rows <= _MAX_TASK_ROWS
            if is_balanced and num_files <= _EXTRA_FILES * max(num_tasks, num_values):
                return df
    return df.hint("rebalance", column)

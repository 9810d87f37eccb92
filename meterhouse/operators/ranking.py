"""Row numbering within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from meterhouse.operators.joins import join_null_safe
from meterhouse.storage import materialize


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based ``row_number`` column without sorting an entire group in a single task.

    The input is range-partitioned by group and sort order. Each row's number is its position in
    its partition plus the group's row count in earlier partitions. Spark samples the input to
    choose range boundaries, so it is evaluated twice; materialize it first if that is expensive.
    """
    ranged_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranged_df = materialize(ranged_df, "ranges")
    keys = [*group_by, "_range"]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_by, lit(0)).orderBy("_range")
    )
    offset = (running_count - col("count")).alias("_before")
    offsets_df = ranged_df.groupBy(*keys).count().select(*keys, offset)
    local_row_number = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        join_null_safe(ranged_df, offsets_df, keys, "inner")
        .withColumn(output_col, col("_before") + local_row_number)
        .drop("_range", "_before")
    )

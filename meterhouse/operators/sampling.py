"""Exact-size stratified sampling that is deterministic for a given input and seed.

Uses circular systematic sampling: each stratum is ordered by a seeded hash, and evenly spaced runs
of rows are drawn from a random start, wrapping around at the end. Every row has the same selection
probability, and duplicate rows, which sort together, are sampled proportionally.

Row counts per slice of the hash range identify the few slices that overlap the runs. Only rows in
those slices are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from meterhouse.operators.joins import join_null_safe
from meterhouse.session import parallelism
from meterhouse.storage import materialize

_COPIES_PER_ARRAY = 10_000
# Maximum number of runs per stratum. In a small stratum, each run is a single row.
_MAX_RUNS = 512
_MIN_SLICE_BITS = 13


def sample_strata(
    df: DataFrame, strata: Sequence[str], interval: int, seed: int
) -> DataFrame:
    """Sample ceil(n / ``interval``) rows per stratum of size n, with a ``weight`` summing to n."""
    columns = df.columns
    # The slice count scales with cluster parallelism and does not affect the sample.
    slice_bits = max(_MIN_SLICE_BITS, (8 * parallelism(df.sparkSession)).bit_length())
    row_hash = xxhash64(lit(seed), *columns)
    slice_number = shiftright(row_hash, 64 - slice_bits).alias("_slice")

    stratum_size = col("_size")
    sample_size = _integer_divide(stratum_size + interval - 1, lit(interval))
    run_length = _integer_divide(sample_size + _MAX_RUNS - 1, lit(_MAX_RUNS))
    start = pmod(xxhash64(lit(seed), *strata), stratum_size)

    def count_draws_before(position: Column) -> Column:
        index = position % stratum_size
        period = run_length * interval
        cycle_draws = _integer_divide(index, period) * run_length + least(
            index % period, run_length
        )
        return _integer_divide(position, stratum_size) * sample_size + least(
            cycle_draws, sample_size
        )

    def count_draws_from(offset: Column) -> Column:
        position = pmod(offset - start, stratum_size)
        return count_draws_before(position + col("_copies")) - count_draws_before(
            position
        )

    stratum_window = Window.partitionBy(*strata)
    slices = (
        df.groupBy(*strata, slice_number)
        .agg(count("*").alias("_copies"))
        .withColumn("_offset", _rows_before(stratum_window.orderBy("_slice")))
        .withColumn("_size", F.sum("_copies").over(stratum_window))
        .filter(count_draws_from(col("_offset")) > 0)
        .drop("_copies")
    )
    keys = [*strata, "_slice"]
    candidates = (
        join_null_safe(
            df.select("*", slice_number), materialize(slices, "strata"), keys, "inner"
        )
        .groupBy(*columns, "_slice", "_offset", "_size")
        .agg(count("*").alias("_copies"))
        .withColumn("_order", row_hash)
    )
    slice_window = Window.partitionBy(*keys).orderBy("_order", *columns)
    sampled_df = candidates.withColumn("_within", _rows_before(slice_window)).select(
        *columns,
        (stratum_size / sample_size).alias("weight"),
        count_draws_from(col("_offset") + col("_within")).alias("_draws"),
    )
    return _replicate_rows(sampled_df.filter(col("_draws") > 0), "_draws")


def _rows_before(window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_copies").over(running_window) - col("_copies")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, in batches rebalanced across the cluster."""
    starts = sequence(lit(0).cast("bigint"), col(count_col) - 1, lit(_COPIES_PER_ARRAY))
    batches = df.withColumn("_start", explode(starts)).hint("rebalance")
    batch_size = least(col(count_col) - col("_start"), lit(_COPIES_PER_ARRAY)).cast(
        "int"
    )
    replicated_df = batches.withColumn(
        "_copy", explode(array_repeat(lit(True), batch_size))
    )
    return replicated_df.drop(count_col, "_start", "_copy")

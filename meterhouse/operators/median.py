"""Exact median computation for arbitrarily large groups.

Spark's ``median`` collects each group's values in a single task. This module instead uses a
histogram to locate the range containing each middle value, refines that range with finer
histograms, and counts individual values only once the range is small enough. This takes two scans
for groups of up to a few hundred million rows, plus one for each additional factor of 4,096.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    posexplode,
    shiftright,
    signum,
    try_divide,
    when,
)

from meterhouse.operators.joins import join_null_safe
from meterhouse.storage import materialize

# The initial histogram uses log-scale bins about 1% wide, so the value range need not be known.
_BINS_PER_DOUBLING = 64
# Offset that makes the binary exponent of any double positive.
_EXPONENT_OFFSET = 1100
_FINER_BINS = 4096


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    max_sorted: int = 1_000_000,
) -> DataFrame:
    """Return the per-key median of a column of finite doubles. Null keys form their own groups.

    No task sorts more than ``max_sorted`` values per group.
    """
    values = df.select(*keys, col(value_col).alias("_value"))
    ranges = materialize(_initial_ranges(values, keys), "median")
    needs_narrowing = (col("rows") > max_sorted) & (col("low") < col("high"))
    while not ranges.filter(needs_narrowing).isEmpty():
        fraction = try_divide(col("_value") - col("low"), col("high") - col("low"))
        ranges = materialize(
            _narrow_ranges(values, ranges, keys, floor(fraction * _FINER_BINS)),
            "median",
        )
    middle_values = _narrow_ranges(values, ranges, keys, col("_value"))
    low, high = F.min("low"), F.max("low")
    median = when(low == high, low).otherwise(low / 2 + high / 2)
    return middle_values.groupBy(*keys).agg(median.alias(output_col))


def _initial_ranges(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the logarithmic bin containing each of a group's two middle ranks."""
    magnitude = floor((log2(F.abs("_value")) + _EXPONENT_OFFSET) * _BINS_PER_DOUBLING)
    bin_number = coalesce(signum("_value") * magnitude, lit(0.0))
    group_size = col("_size")
    middle_ranks = array(shiftright(group_size + 1, 1), shiftright(group_size, 1) + 1)
    bins = (
        _histogram(values, keys, bin_number)
        .withColumn("_size", F.sum("rows").over(Window.partitionBy(*keys)))
        .select("*", posexplode(middle_ranks).alias("middle", "rank"))
    )
    return _find_rank_bins(bins, keys)


def _narrow_ranges(
    values: DataFrame, ranges: DataFrame, keys: Sequence[str], bin_number: Column
) -> DataFrame:
    in_range_df = join_null_safe(values, ranges.drop("rows"), keys, "inner").filter(
        col("_value").between(col("low"), col("high"))
    )
    return _find_rank_bins(
        _histogram(in_range_df, [*keys, "middle", "rank"], bin_number), keys
    )


def _histogram(values: DataFrame, keys: Sequence[str], bin_number: Column) -> DataFrame:
    return values.groupBy(*keys, bin_number.alias("bin")).agg(
        count("*").alias("rows"),
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
    )


def _find_rank_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bin containing each rank, with the rank made relative to the start of that bin."""
    window = Window.partitionBy(*keys, "middle").orderBy("bin")
    rows_before = F.sum("rows").over(window) - col("rows")
    return (
        bins.withColumn("rank", col("rank") - rows_before)
        .filter(col("rank").between(1, col("rows")))
        .select(*keys, "middle", "rank", "rows", "low", "high")
    )

"""Data skew helpers for detecting and joining on hot keys, which are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from meterhouse.session import parallelism

# Keys with fewer rows than this never cause straggler tasks.
_MIN_HOT_ROWS = 20_000
# Expected number of sampled rows for a key right at the hot-key threshold.
_SAMPLED_ROWS = 100


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with over half a core's share of the rows, if any exist.

    Detection samples a few hundred rows per core, so it finds at most a few keys per core.
    Use the result only to choose how to process a key, never whether to process it. Keys
    containing nulls are ignored.
    """
    row_count = df.count()
    threshold = max(_MIN_HOT_ROWS, row_count / (2 * parallelism(df.sparkSession)))
    if row_count < threshold:
        return None
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    sample_df = df.dropna(subset=list(keys)).sample(_SAMPLED_ROWS / threshold, seed=0)
    hot_df = (
        sample_df.groupBy(expr(hash_sql))
        .count()
        .filter(col("count") > _SAMPLED_ROWS / 2)
    )
    hot_hashes = [f"{row[0]}L" for row in hot_df.collect()]
    return expr(f"{hash_sql} IN ({', '.join(hot_hashes)})") if hot_hashes else None


def prepare_for_skewed_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate so it can be joined on its keys to a skewed DataFrame.

    Adaptive query execution splits a hot key only if both sides of the join come directly from a
    shuffle. An aggregate already partitioned by the join keys would otherwise skip that shuffle.
    """
    return aggregated_df.hint("rebalance")

"""Null-safe joins and filtering by a set of keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from meterhouse.operators.bloom import apply_bloom_filter
from meterhouse.storage import materialize

# A broadcast hash table of two million 64-bit keys takes well under 100 MB per executor.
BROADCAST_KEYS = 2_000_000


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping one copy of each join key."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class KeySet:
    """Distinct 64-bit keys for filtering large tables, counted first to choose a join strategy.

    Up to ``broadcast_limit`` keys are broadcast. Larger sets use a sort-merge join, in which
    adaptive query execution splits the rows of a hot key across several tasks.
    """

    def __init__(
        self, keys_df: DataFrame, broadcast_limit: int = BROADCAST_KEYS
    ) -> None:
        (self.column,) = keys_df.columns
        self.size = keys_df.count()
        self.is_broadcast = self.size <= broadcast_limit
        self.keys = keys_df
        self._join_side = (
            broadcast(keys_df) if self.is_broadcast else keys_df.hint("merge")
        )

    def matching(self, df: DataFrame) -> DataFrame:
        return df.join(self._join_side, self.column, "left_semi").select(*df.columns)

    def not_matching(self, df: DataFrame, cluster_by: str) -> DataFrame:
        """Return rows whose key is null or not in the set.

        Args:
            cluster_by: Column the input is clustered by. After a shuffle join, the result is
                rebalanced on it to restore the clustering.
        """
        unmatched_df = df.join(self._join_side, self.column, "left_anti").select(
            *df.columns
        )
        return self._clustered(unmatched_df, cluster_by)

    def flagged(self, df: DataFrame, flag_column: str, cluster_by: str) -> DataFrame:
        """Return all rows with a boolean match flag, clustered as in ``not_matching``."""
        joined_df = df.join(
            self._join_side.withColumn(flag_column, lit(True)), self.column, "left"
        )
        return self._clustered(
            joined_df.withColumn(flag_column, col(flag_column).isNotNull()), cluster_by
        )

    def _clustered(self, joined_df: DataFrame, column: str) -> DataFrame:
        return joined_df if self.is_broadcast else joined_df.hint("rebalance", column)


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, plus a few false positives.

    Only key hashes are shuffled. The wide rows are then filtered map-side with a Bloom filter of
    bounded size, so the unique rows it removes never need to be grouped or joined.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes_df = (
        hashed_df.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    materialized_df = materialize(duplicate_hashes_df, "repeats")
    return apply_bloom_filter(hashed_df, "_hash", materialized_df, BROADCAST_KEYS).drop(
        "_hash"
    )

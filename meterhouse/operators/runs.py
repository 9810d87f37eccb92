"""Find runs of equal states per key (gaps and islands) without sorting a hot key in one task.

Events for hot keys are bucketed by second, and runs are found within each bucket. A run with
neighbours on both sides in its bucket is final. Only the first and last runs of each second are
merged again by hour, and only the first and last of each hour go into the final merge. Each step
therefore handles at most one second of events, or two rows per second or hour, regardless of how
many events the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, last, lead, left, lit, when

# Prefix lengths that truncate a timestamp string to the second and to the hour.
_SLOT_LENGTHS = (len("2024-01-01 00:00:00"), len("2024-01-01 00"))


def find_state_runs(
    events: DataFrame, keys: Sequence[str], is_hot: Column | None
) -> DataFrame:
    """Collapse consecutive events with the same state into maximal runs.

    Args:
        events: The key columns, ``timestamp``, ``state`` and ``weight``, all non-null, with one
            row per key, timestamp and state. Timestamp ties are broken by state.
        keys: The columns that identify a timeline.
        is_hot: Predicate from ``detect_hot_keys`` matching keys with too many events for one task.

    Returns:
        The keys, ``state``, ``started_at`` and ``ended_at`` (the run's first and last event),
        ``weight`` (summed), ``previous_state`` and ``next_started_at`` (null for a key's first
        and last run, respectively).
    """
    segments = events.select(
        *keys,
        lit(None).cast("string").alias("_slot"),
        "state",
        col("timestamp").alias("started_at"),
        col("timestamp").alias("ended_at"),
        "weight",
        lit(None).cast(events.schema["state"].dataType).alias("previous_state"),
        lit(None).cast("timestamp_ntz").alias("next_started_at"),
    )
    if is_hot is not None:
        is_final = (
            col("previous_state").isNotNull() & col("next_started_at").isNotNull()
        )
        hot_segments = segments.filter(is_hot)
        for length in _SLOT_LENGTHS:
            slot = coalesce(
                "_slot", left(col("started_at").cast("string"), lit(length))
            )
            merged = _merge_adjacent_runs(
                hot_segments.withColumn("_slot", slot), [*keys, "_slot"]
            )
            hot_segments = merged.withColumn("_slot", when(is_final, col("_slot")))
        segments = segments.filter(~is_hot).unionByName(hot_segments)
    return _merge_adjacent_runs(segments, [*keys, "_slot"]).drop("_slot")


def _merge_adjacent_runs(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent segments with the same state, preserving neighbour values already set."""
    window = Window.partitionBy(*keys).orderBy("started_at", "state")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # Each run is represented by its first segment. Its end values come from the lagged columns of
    # the next run's first segment, falling back to the last segment in the group.
    run_starts = segments.select(
        *keys,
        "state",
        "started_at",
        coalesce("previous_state", lag("state").over(window)).alias("previous_state"),
        (F.sum("weight").over(running_window) - col("weight")).alias("weight_before"),
        lag("ended_at").over(window).alias("end_before"),
        coalesce(lag("next_started_at").over(window), "started_at").alias(
            "next_of_before"
        ),
        F.sum("weight").over(full_window).alias("group_weight"),
        last("ended_at").over(full_window).alias("group_end"),
        last("next_started_at").over(full_window).alias("group_next"),
    ).filter(~col("previous_state").eqNullSafe(col("state")))

    def get_run_end_value(next_run_col: str, fallback_col: str) -> Column:
        return coalesce(lead(next_run_col).over(window), fallback_col)

    return run_starts.select(
        *keys,
        "state",
        "started_at",
        get_run_end_value("end_before", "group_end").alias("ended_at"),
        (
            get_run_end_value("weight_before", "group_weight") - col("weight_before")
        ).alias("weight"),
        "previous_state",
        get_run_end_value("next_of_before", "group_next").alias("next_started_at"),
    )

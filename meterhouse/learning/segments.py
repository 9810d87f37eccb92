"""Cluster users into segments by the mix of resource types they use.

Runs k-means++ on each user's share of operations per resource type. Profiles are sparse vectors,
so any number of types is supported. MLlib samples initial centroids per partition, which makes its
results depend on the file layout. This implementation samples by hashing user ids, so the same
rows always produce the same segments.

Several runs with different initializations share each pass over the users, and the lowest-cost run
is selected. Only the centroids, shaped (runs, segments, types), are collected to the driver.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    explode,
    inline,
    lit,
    min_by,
    rint,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from meterhouse.operators.ranking import with_row_number
from meterhouse.operators.skew import prepare_for_skewed_join
from meterhouse.session import create_local_dataframe
from meterhouse.storage import materialize

log = logging.getLogger(__name__)

_RUNS = 5
_MAX_STEPS = 20
# Convergence threshold on the relative decrease in the sum of squared distances.
_TOLERANCE = 3e-3


def segment_users(raw_df: DataFrame, num_segments: int = 4, seed: int = 0) -> DataFrame:
    """Return each user's operation count, ``segment`` and ``distance`` to its mean profile."""
    valid_df = raw_df.dropna(subset=["user_id", "resource_type"])
    usage_df = materialize(valid_df.groupBy("user_id", "resource_type").count(), "uses")
    types = with_row_number(
        usage_df.select("resource_type").distinct(), [], ["resource_type"], "type"
    )
    users = materialize(
        _build_profiles(usage_df.join(prepare_for_skewed_join(types), "resource_type")),
        "profiles",
    )
    max_type_index = users.agg(F.max(array_max("profile.type"))).first()[0]
    if max_type_index is None:
        return users.selectExpr(
            "user_id", "operation_count", "0 AS segment", "0D AS distance"
        )

    centroids = _init_centroids(users, max_type_index + 1, num_segments, seed)
    means, costs = _kmeans_step(users, centroids)
    for _ in range(_MAX_STEPS):
        next_means, next_costs = _kmeans_step(users, means)
        # Skip the update for any run that would end up with an empty segment.
        can_update = next_means.any(axis=2).all(axis=1)
        improved = can_update & (costs - next_costs > _TOLERANCE * next_costs)
        centroids[can_update] = means[can_update]
        means[can_update], costs[can_update] = (
            next_means[can_update],
            next_costs[can_update],
        )
        if not improved.any():
            break
    else:
        log.warning("The segments have not converged in %d steps", _MAX_STEPS)

    # Assign users to the nearest centroid, then measure distances to the resulting segment means.
    best_run = [costs.argmin()]
    assigned = _with_distances(
        _assign_segments(users, centroids[best_run]).drop("run"), means[best_run]
    )
    distance = sqrt(col("distances")[col("segment")]).alias("distance")
    return assigned.select("user_id", "operation_count", "segment", distance)


def _build_profiles(usage_df: DataFrame) -> DataFrame:
    total = col("operation_count")
    counts = sort_array(collect_list(struct("type", "count")))

    def normalize(entry: Column) -> Column:
        return struct(
            (entry["type"] - 1).cast("int").alias("type"),
            (entry["count"] / total).alias("share"),
        )

    return (
        usage_df.groupBy("user_id")
        .agg(F.sum("count").alias("operation_count"), counts.alias("profile"))
        .withColumn("profile", transform("profile", normalize))
    )


def _with_distances(users: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per user and ``run``, with squared ``distances`` to that run's centroids."""
    runs = [
        [{"at": c.tolist(), "norm": float(c @ c)} for c in run] for run in centroids
    ]
    schema = {"runs": "array<array<struct<at:array<double>,norm:double>>>"}
    model = create_local_dataframe(users.sparkSession, [(runs,)], schema).scalar()

    def squared_distance(centroid: Column) -> Column:
        def add_term(acc: Column, entry: Column) -> Column:
            return acc + entry["share"] * (
                entry["share"] - 2 * centroid["at"][entry["type"]]
            )

        # Round off floating-point error so that a profile's distance to itself is exactly 0.
        return F.abs(
            rint(aggregate("profile", centroid["norm"], add_term) * 1e14) / 1e14
        )

    return (
        users.withColumn("run", explode(sequence(lit(0), lit(len(runs) - 1))))
        .withColumn("distances", model[col("run")])
        .withColumn("distances", transform("distances", squared_distance))
    )


def _assign_segments(users: DataFrame, centroids: np.ndarray) -> DataFrame:
    return (
        _with_distances(users, centroids)
        .withColumn("cost", array_min("distances"))
        .withColumn(
            "segment", (array_position("distances", col("cost")) - 1).cast("int")
        )
    )


def _kmeans_step(
    users: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one k-means iteration, returning segment means (zero if empty) and each run's cost."""
    # Each user's shares sum to 1, so these aggregates also give the user count and total cost.
    totals = (
        _assign_segments(users, centroids)
        .select("run", "segment", "cost", inline("profile"))
        .groupBy("run", "segment", "type")
        .agg(F.sum("share"), F.sum(col("share") * col("cost")))
        .toArrow()
    )
    run, segment, type_index, shares, costs = (
        column.to_numpy() for column in totals.columns
    )
    sums = np.zeros_like(centroids)
    sums[run, segment, type_index] = shares
    segment_sizes = np.maximum(sums.sum(axis=2, keepdims=True).round(), 1)
    # Round off the trailing digits, which depend on summation order.
    return (sums / segment_sizes).round(10), np.bincount(run, costs).round(6)


def _init_centroids(
    users: DataFrame, num_types: int, num_segments: int, seed: int
) -> np.ndarray:
    """Sample distinct profiles, weighted by squared distance to the nearest chosen centroid."""
    centroids = np.zeros((_RUNS, 0, num_types))
    for segment in range(num_segments):
        if segment:
            candidates = _assign_segments(users, centroids).filter(col("cost") > 0)
        else:
            runs = explode(sequence(lit(0), lit(_RUNS - 1)))
            candidates = users.withColumn("run", runs).withColumn("cost", lit(1.0))
        user_hash = xxhash64(lit(seed), lit(segment), "run", "user_id")
        # Weighted sampling: draw an exponential key with rate equal to the cost; take the minimum.
        sample_key = -F.log((shiftrightunsigned(user_hash, 11) + 1) / 2.0**53) / col(
            "cost"
        )
        samples = candidates.groupBy("run").agg(min_by("profile", sample_key)).collect()
        if len(samples) < _RUNS:
            break
        centroids = np.pad(centroids, ((0, 0), (0, 1), (0, 0)))
        for run, profile in samples:
            centroids[run, -1, [entry.type for entry in profile]] = [
                entry.share for entry in profile
            ]
    return centroids

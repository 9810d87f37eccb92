"""Compute the links within large groups of near-duplicates without pairwise comparisons.

If the distance satisfies the triangle inequality, all texts within half the distance threshold of
a *centre* are pairwise similar. They form a *clique*, whose link count follows from its size. Each
centre is computed from a sample of an oversized bucket, and every node in such a bucket is compared
exactly with one centre. A poor centre only leaves more pairs to compare; it never changes a link.
"""

from __future__ import annotations

from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from meterhouse.llm.tables import with_join_hint
from meterhouse.llm.tasks import Batches, map_batches
from meterhouse.operators.skew import prepare_for_skewed_join
from meterhouse.storage import ScratchSpace

_TEXTS_PER_CENTRE = 31


class Metric(Protocol):
    """Interface a metric must implement for clique detection. Its methods run on the executors."""

    def centre(self, texts: pa.Array) -> bytes:
        """Return the consensus of the texts, which should be stable across samples of a group."""

    def is_central(self, texts: pa.Array, centres: list[bytes]) -> np.ndarray:
        """Return a mask of the texts close enough to their centre to be pairwise similar."""


def find_cliques(
    oversized_buckets: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    metric: Metric,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return a materialized table mapping each member ``node`` to its ``clique``.

    Args:
        oversized_buckets: One row per ``node`` of each oversized ``bucket``, with the bucket size
            in ``nodes``.
    """
    largest_bucket = max_by("bucket", struct("nodes", "bucket")).alias("bucket")
    assignments = (
        oversized_buckets.groupBy("node")
        .agg(largest_bucket)
        .join(nodes.select("node", "first.*"), "node")
    )
    assignments = scratch.keep(assignments)
    node_texts = texts.join(with_join_hint(assignments), ["doc_id", "version"]).select(
        "node", "bucket", "text"
    )
    node_texts = scratch.keep(node_texts)

    sample_window = Window.partitionBy("bucket").orderBy(xxhash64("node"))
    samples = (
        oversized_buckets.join(
            assignments.select("bucket").distinct(), "bucket", "semi"
        )
        .withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= _TEXTS_PER_CENTRE)
        .join(node_texts.drop("bucket"), "node")
        .groupBy("bucket")
        .agg(collect_set(coalesce("text", lit(""))).alias("texts"))
    )
    centres = map_batches(
        samples, partial(_compute_centres, metric), "bucket bigint, centre binary"
    )
    candidates = node_texts.join(with_join_hint(scratch.keep(centres)), "bucket")
    members = map_batches(
        candidates,
        partial(_filter_central_members, metric),
        "node bigint, clique bigint",
    )
    return scratch.keep(members.distinct())


def clique_links(cliques: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its clique's smallest node (``root``) and its ``links`` count."""
    members = cliques.join(nodes.select("node", "copies"), "node")
    clique_stats = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return members.join(prepare_for_skewed_join(clique_stats), "clique").selectExpr(
        "node", "root", "rows - copies AS links"
    )


def _compute_centres(metric: Metric, batch: pa.RecordBatch) -> Batches:
    centres = pa.array(
        (metric.centre(texts.values) for texts in batch["texts"]), pa.binary()
    )
    yield pa.record_batch({"bucket": batch["bucket"], "centre": centres})


def _filter_central_members(metric: Metric, batch: pa.RecordBatch) -> Batches:
    centres = batch["centre"].to_pylist()
    clique_ids = np.fromiter(map(xxhash.xxh3_64_intdigest, centres), np.uint64).view(
        np.int64
    )
    members = pa.record_batch({"node": batch["node"], "clique": clique_ids})
    yield members.filter(metric.is_central(batch["text"], centres))

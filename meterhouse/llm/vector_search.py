"""Exact top-k vector search by integer score within given score ranges.

Every vector is stored with its one-bit quantized code (see ``bit_codes``). A bounded batch of
queries is broadcast, and the index is scanned without a shuffle. A row is scored only if its
estimated score interval overlaps the ranges still being searched; each range's lower bound rises
to the k-th best score the task has seen. The result is identical to a brute-force search, and only
each task's top-k rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc

from meterhouse.llm import bit_codes
from meterhouse.llm.tasks import (
    BATCH_BYTES,
    Batches,
    map_batches,
    map_partitions,
    coalesce_batches,
)
from meterhouse.llm.words import flat_bytes
from meterhouse.storage import ScratchSpace

LOWEST, HIGHEST = -(2**63), 2**63 - 1

_CODE_COLUMNS = "signs binary, alignment double, residual double"
_HIT_COLUMNS = ("query_id", "range", "vec_id", "score")


class Query(NamedTuple):
    """A query vector and the inclusive score ranges to search."""

    vec_id: int
    label: int
    vector: np.ndarray
    ranges: Sequence[tuple[int, int]] = ((LOWEST, HIGHEST),)


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert lists of doubles to a matrix, truncating or zero-padding rows to ``dimension``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == dimension).all():
        return values.reshape(len(vectors), dimension)
    columns = np.arange(dimension)
    indices = (np.cumsum(lengths) - lengths)[:, None] + columns
    return np.where(
        columns < lengths[:, None], np.append(values, 0).take(indices, mode="clip"), 0
    )


def with_quantized_codes(df: DataFrame, dimension: int) -> DataFrame:
    """Select ``vec_id``, ``label`` and ``vector``, and add each vector's quantized code.

    Only the first ``dimension`` components are encoded.
    """

    def encode(batch: pa.RecordBatch) -> Batches:
        signs, alignments, residuals = bit_codes.encode(
            as_matrix(batch["vector"], dimension)
        )
        columns = [pa.array(map(bytes, signs), pa.binary()), alignments, residuals]
        names = [*batch.schema.names, "signs", "alignment", "residual"]
        yield pa.record_batch([*batch.columns, *columns], names)

    schema = f"vec_id bigint, label bigint, vector array<double>, {_CODE_COLUMNS}"
    return map_batches(df.select("vec_id", "label", "vector"), encode, schema)


def search(
    index: DataFrame,
    queries: Sequence[Query],
    same_label: bool,
    count: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the top ``count`` rows per ``query_id`` and ``range`` index.

    Rows are ranked by descending score, then by id. The query's own row is excluded.

    Args:
        index: Materialized output of ``with_quantized_codes``, with integer-valued vectors.
        same_label: Whether to search rows with the query's label or rows with any other label.

    Returns:
        A materialized DataFrame with each hit's ``vec_id``, ``score`` and ``rank``.
    """
    broadcast_queries = index.sparkSession.sparkContext.broadcast(queries)
    try:
        schema = ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        hits = map_partitions(
            index,
            partial(_search_partition, broadcast_queries, same_label, count),
            schema,
        )
        rank_window = Window.partitionBy("query_id", "range").orderBy(
            desc("score"), "vec_id"
        )
        # Duplicate rows share a dense rank, so they count once toward the limit.
        ranked = hits.withColumn("rank", dense_rank().over(rank_window))
        return scratch.keep(ranked.filter(col("rank") <= count).distinct())
    finally:
        broadcast_queries.destroy()


class _VectorBlock:
    """A batch of a few thousand index rows, decoded for searching."""

    def __init__(self, batch: pa.RecordBatch, dimension: int) -> None:
        self.ids = batch["vec_id"].to_numpy()
        self.labels = batch["label"].to_numpy()
        signs = flat_bytes(batch["signs"])[0].reshape(len(batch), -1).view(np.uint64)
        codes = bit_codes.BinaryCodes(
            signs, batch["alignment"].to_numpy(), batch["residual"].to_numpy()
        )
        self.estimator = bit_codes.InnerProductEstimator(codes)
        self._vectors = as_matrix(batch["vector"], dimension)
        self._norms = np.hypot(codes.alignments, codes.residuals)
        self._integers = _as_integers(self._vectors)

    def scored(
        self, query: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and exact scores for the given rows, dropping scores that overflow int64."""
        scores = self._integers.take(row_indices, axis=0) @ _as_integers(query)
        fits_int64 = np.ones(len(row_indices), bool)
        for i in np.flatnonzero(
            self._norms[row_indices] * np.linalg.norm(query) >= 2.0**61
        ):
            exact_score = sum(
                int(a) * int(b) for a, b in zip(self._vectors[row_indices[i]], query)
            )
            fits_int64[i] = LOWEST <= exact_score <= HIGHEST
            scores[i] = exact_score if fits_int64[i] else 0
        return self.ids[row_indices[fits_int64]], scores[fits_int64]


class _TopK:
    """Tracks the top-k rows in a score range. Once full, ``floor`` rises to the k-th best score."""

    def __init__(self, floor: int, ceiling: int, count: int) -> None:
        self.floor = floor
        self.ceiling = ceiling
        self._count = count
        self.ids = self.scores = np.zeros(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        candidates = np.flatnonzero((scores >= self.floor) & (scores <= self.ceiling))
        # Merging the top k usually suffices, but ties and duplicates mean the rest must be checked.
        if len(candidates) > 2 * self._count:
            candidates = candidates[np.argpartition(scores[candidates], -self._count)]
            candidates, top_candidates = (
                candidates[: -self._count],
                candidates[-self._count :],
            )
            self._merge(ids[top_candidates], scores[top_candidates])
            candidates = candidates[scores[candidates] >= self.floor]
        if len(candidates):
            self._merge(ids[candidates], scores[candidates])

    def _merge(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores])
        order = np.lexsort((ids, ~scores))
        ids, scores = ids[order], scores[order]
        is_first = np.concatenate(
            [[True], (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])]
        )
        top_indices = np.flatnonzero(is_first)[: self._count]
        self.ids, self.scores = ids[top_indices], scores[top_indices]
        if len(top_indices) == self._count:
            self.floor = int(self.scores[-1])


def _as_integers(values: np.ndarray) -> np.ndarray:
    """Clip and cast to int64. Clipped values are too large to score with int64 arithmetic."""
    return np.clip(values, -(2.0**62), 2.0**62).astype(np.int64)


def _search_partition(
    sent: Broadcast, same_label: bool, count: int, batches: Batches
) -> Batches:
    queries: Sequence[Query] = sent.value
    quantized_queries = bit_codes.quantize_queries(
        np.array([query.vector for query in queries])
    )
    top_ks_by_query = [
        [_TopK(*bounds, count) for bounds in query.ranges] for query in queries
    ]
    for batch in coalesce_batches(batches, BATCH_BYTES):
        block = _VectorBlock(batch, len(queries[0].vector))
        for query, quantized_query, top_ks in zip(
            queries, quantized_queries, top_ks_by_query
        ):
            if not (
                top_ks := [top_k for top_k in top_ks if top_k.floor <= top_k.ceiling]
            ):
                continue
            lower_bounds, upper_bounds = block.estimator.intervals(quantized_query)
            is_candidate = ((block.labels == query.label) == same_label) & (
                block.ids != query.vec_id
            )
            is_candidate &= upper_bounds >= float(min(top_k.floor for top_k in top_ks))
            is_candidate &= lower_bounds <= float(
                max(top_k.ceiling for top_k in top_ks)
            )
            ids, scores = block.scored(query.vector, np.flatnonzero(is_candidate))
            for top_k in top_ks:
                top_k.offer(ids, scores)

    hits = [
        np.stack(
            np.broadcast_arrays(query.vec_id, range_index, top_k.ids, top_k.scores)
        )
        for query, top_ks in zip(queries, top_ks_by_query)
        for range_index, top_k in enumerate(top_ks)
    ]
    if hits:
        yield pa.record_batch(list(np.concatenate(hits, axis=1)), list(_HIT_COLUMNS))

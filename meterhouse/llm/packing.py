"""Bin-pack tokenized documents into as few fixed-length sequences as possible.

At most two pieces longer than a third of the capacity fit in a sequence, so these are placed first
by greedily pairing the longest piece with the longest that still fits. The smaller pieces are then
placed using best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is planned on a length histogram whose
size is bounded by the capacity. The result is the same as packing the whole corpus on one machine.
Each piece's position is then derived from its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from meterhouse.llm.tables import join_lookup, with_join_hint
from meterhouse.llm.tasks import Batches, map_partitions
from meterhouse.llm.token_ids import Encoder, as_binary
from meterhouse.session import create_local_dataframe
from meterhouse.storage import materialize

# Target number of rows per window partition (slice) when ranking pieces of the same length.
_PIECES_PER_SLICE = 2_000


@dataclass(frozen=True)
class Placement:
    """Equal-length pieces with consecutive ranks, laid out identically in consecutive sequences."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, tokenizer: bytes, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds the capacity.

    A null or empty text produces one piece containing only the end id. Duplicate rows and rows
    with a null id are processed normally. Long texts are not truncated, and an empty table returns
    no pieces. Other columns are dropped.

    Args:
        tokenizer: The contents of a ``tokenizers`` file.

    Returns:
        ``doc_id``, 0-based ``piece``, ``start`` within the document, ``length``, and ``ids`` as
        little-endian unsigned 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def chunk_partition(batches: Batches) -> Batches:
        # Scope the encoder and its word cache to the task so they don't hold memory in later jobs.
        encoder = Encoder(broadcast_tokenizer.value)
        for batch in batches:
            yield from chunk_batch(batch, encoder)

    def chunk_batch(batch: pa.RecordBatch, encoder: Encoder) -> Batches:
        ids, doc_offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id)
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece = (
            np.arange(len(doc_indices))
            - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
        )
        piece_offsets = np.append(doc_offsets[doc_indices] + piece * capacity, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece.astype(np.int32),
                "start": piece * capacity,
                "length": np.diff(piece_offsets),
                "ids": as_binary(ids, piece_offsets),
            }
        )

    texts = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_partitions(texts, chunk_partition, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows with ``doc_id``, ``piece``, ``length``.

    Other columns pass through and are shuffled once. Sequences are numbered from 0 and filled
    contiguously. Ties in length are broken by ``doc_id`` and ``piece`` within each hash slice, so
    the result does not depend on the partitioning. An empty table returns no rows.

    Raises:
        ValueError: If a length is null or not between 1 and the capacity.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces, "pieces")
    # Invalid lengths are grouped under null, so at most capacity + 1 rows are collected.
    length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(length).count().collect())
    if None in histogram:
        raise ValueError(f"lengths must be between 1 and {capacity}")

    schema = dict.fromkeys(Placement.__dataclass_fields__, "bigint")
    placements = create_local_dataframe(
        spark, map(astuple, plan(histogram, capacity)), schema
    )
    ranked = _rank_within_length(materialized, histogram)
    index = col("rank") - col("first_rank")
    in_placement = (index >= 0) & (index < col("sequences") * col("per_sequence"))
    position_cols = {
        "sequence_id": col("first_sequence")
        + call_function("div", index, col("per_sequence")),
        "offset": col("first_offset") + index % col("per_sequence") * col("length"),
    }
    placed = ranked.join(with_join_hint(placements), "length").filter(in_placement)
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in position_cols
    ]
    return placed.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in position_cols.items()),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each training sequence's concatenated ``ids`` and its pieces' start ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each ``row`` with its ``rank`` per ``length``, salting the window to avoid skew."""
    slice_counts = create_local_dataframe(
        pieces.sparkSession,
        (
            (length, -(-count // _PIECES_PER_SLICE))
            for length, count in histogram.items()
        ),
        {"length": "bigint", "slices": "bigint"},
    )
    rows = pieces.select(struct("*").alias("row"), "length", "doc_id", "piece")
    sliced = rows.join(broadcast(slice_counts), "length").withColumn(
        "slice", pmod(xxhash64("doc_id", "piece"), col("slices"))
    )
    start_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    offsets = (
        sliced.groupBy("length", "slice")
        .count()
        .withColumn("at", start_rank)
        .drop("count")
    )
    sliced, lookup_col = join_lookup(
        sliced,
        materialize(offsets, "slices"),
        {name: col(name) for name in ("length", "slice")},
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    )
    return sliced.select(
        "row", "length", (col(lookup_col)["at"] + row_number - 1).alias("rank")
    )


def plan(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute the placements for a histogram of piece lengths."""
    bins = _Bins(capacity)
    remaining = Counter(histogram)
    large_lengths = sorted(length for length in remaining if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        num_fitting = bisect_left(large_lengths, capacity - longest + 1)
        if (
            num_fitting
            and large_lengths[num_fitting - 1] == longest
            and remaining[longest] == 1
        ):
            num_fitting -= 1
        pattern = Counter(
            [longest, large_lengths[num_fitting - 1]] if num_fitting else [longest]
        )
        count = min(
            remaining[length] // per_sequence
            for length, per_sequence in pattern.items()
        )
        bins.open(count, pattern)
        for length, per_sequence in pattern.items():
            remaining[length] -= count * per_sequence
            if not remaining[length]:
                large_lengths.remove(length)
    for length in sorted(+remaining, reverse=True):
        bins.best_fit(length, remaining[length])
    return bins.placements


class _Bins:
    """Bin-packing state, stored as runs of consecutive sequences with the same free space."""

    def __init__(self, capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._opened = 0
        self._placed: Counter[int] = Counter()
        self._runs: list[tuple[int, int, int]] = []

    def open(self, count: int, pattern: Mapping[int, int]) -> None:
        """Open ``count`` sequences, each filled from ``pattern`` (length to piece count)."""
        free_space = self._capacity
        for length, per_sequence in pattern.items():
            free_space = self._place(
                length, per_sequence, free_space, self._opened, count
            )
        self._keep(free_space, self._opened, count)
        self._opened += count

    def best_fit(self, length: int, num_pieces: int) -> None:
        """Place pieces by best fit. The tightest bin stays tightest, so fill it before the next."""
        while num_pieces:
            run_index = bisect_left(self._runs, (length,))
            if run_index == len(self._runs):
                self.open(-(-num_pieces // (self._capacity // length)), {})
                continue
            free_space, first_id, count = self._runs.pop(run_index)
            per_sequence = min(free_space // length, num_pieces)
            num_used = min(count, num_pieces // per_sequence)
            self._keep(
                self._place(length, per_sequence, free_space, first_id, num_used),
                first_id,
                num_used,
            )
            self._keep(free_space, first_id + num_used, count - num_used)
            num_pieces -= num_used * per_sequence

    def _place(
        self, length: int, per_sequence: int, free_space: int, first_id: int, count: int
    ) -> int:
        offset = self._capacity - free_space
        self.placements.append(
            Placement(
                length, self._placed[length], first_id, count, per_sequence, offset
            )
        )
        self._placed[length] += count * per_sequence
        return free_space - length * per_sequence

    def _keep(self, free_space: int, first_id: int, count: int) -> None:
        if free_space and count:
            insort(self._runs, (free_space, first_id, count))

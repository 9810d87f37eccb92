"""Fingerprints whose Hamming distance follows the edit distance of their texts.

A walk copies the current character to its output, then tosses a coin to decide whether to move on.
The coin depends only on the step and the character, and is shared by all texts. So two walks that
an edit has thrown out of step drift until they meet, and agree from there on (Chakraborty,
Goldenberg and Koucký, "Streaming Algorithms for Embedding and Computing Edit Distance in the Low
Distance Regime", 2016). A fingerprint samples the outputs of several walks over the whole text.

The join takes bands of sampled outputs as bucket keys, and verifies what they propose by the exact
edit distance (Zhang and Zhang, "EmbedJoin", 2017). One walk can stretch k edits to k² differences,
which would hide the near copies of long texts. So the join's walks are many and short, and each
starts at a *landmark*: the place whose next few characters have the smallest hash in the whole
text, among the hashes dealt to that walk. How often two texts agree then depends on their share of
edits, and not on their length.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from meterhouse.llm.edits import EditBounds, consensus
from meterhouse.llm.linking import BLOCK_NODES, Comparisons, link_similar
from meterhouse.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_partitions,
    coalesce_batches,
)
from meterhouse.llm.words import (
    as_bytes,
    counts_to_offsets,
    flat_bytes,
    mix64,
    random_bits,
)
from meterhouse.session import temporary_settings

# Progress is noted once per block of characters: a byte per walk, which makes a 64-bit word.
WALKS = 8
BLOCK = 8
SAMPLES_PER_WALK = 32
SAMPLES = WALKS * SAMPLES_PER_WALK

# The coins repeat after this many steps, and a character picks its coin by its lowest byte.
_WALK_PERIOD = 512
_ALPHABET_SIZE = 256
_BLOCKS_PER_BATCH = 1 << 10
_SAMPLE_BATCH_SIZE = 1 << 16
# Each step of the longest text costs a call, so it pays to walk many texts together.
_TEXT_BYTES_PER_BATCH = 16 << 20

# A band of the join has two bytes from each of these walks, which sample a quarter of their steps.
_WALKS_PER_BAND = 4
_STEPS_PER_SAMPLE = 4
# A walk covers as many characters as hold this many edits at the threshold, within bounds.
_EDITS_PER_WALK = 0.48
_MAX_WALK_LENGTH = 48
# Their symbols make one 64-bit word.
_LANDMARK_CHARACTERS = 8
_MAX_EDIT_SHARE = 0.1
_HASHES_PER_BATCH = 1 << 15
_SKETCH_BATCH_SIZE = 1 << 18
_NO_HASH = np.uint64(2**64 - 1)
# Each step of the join stores its result, so its shuffle files can go as soon as it ends.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of each whole text: 256 bytes, however long the text is.

    A null text counts as empty, equal texts get equal fingerprints, and an empty table stays empty.
    """
    of_texts = make_arrow_udf(
        docs.sparkSession, lambda t: _as_binary(embed(t)[1]), "binary"
    )
    return docs.withColumn("fingerprint", of_texts("text"))


def compare(rows: DataFrame, others: Sequence[str]) -> DataFrame:
    """Compare each row's ``text`` with its other texts, such as earlier versions of it.

    Returns:
        In place of the texts, the ``fingerprint``, and for each other column NAME its
        ``NAME_fingerprint`` and their ``likeness`` as ``near_NAME``.
    """
    texts = ["text", *others]
    results = [StructField("fingerprint", BinaryType())]
    for name in others:
        results.append(StructField(f"{name}_fingerprint", BinaryType()))
        results.append(StructField(f"near_{name}", DoubleType()))
    rows = rows.drop(*(field.name for field in results))
    kept = rows.drop(*texts).schema
    schema = StructType([*kept, *results])

    def compare_batches(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, _TEXT_BYTES_PER_BATCH):
            _, signatures = embed(pa.concat_arrays([batch[name] for name in texts]))
            own, *theirs = np.split(signatures, len(texts))
            columns = [*batch.select(kept.names).columns, _as_binary(own)]
            for other in theirs:
                columns += [_as_binary(other), pa.array((own == other).mean(axis=1))]
            yield pa.record_batch(columns, schema.names)

    as_named = {name: col(name).cast("string") for name in texts}
    return map_partitions(rows.withColumns(as_named), compare_batches, schema)


def _as_binary(signatures: np.ndarray) -> pa.Array:
    return pa.array(map(bytes, signatures), pa.binary())


def fingerprint_similarity(spark: SparkSession, one: Column, other: Column) -> Column:
    """The share of two non-null fingerprints that agrees.

    It estimates the share of the longer embedding that the other has too: 1 for equal texts, a
    little over a half for texts that part halfway, and under 0.1 for unrelated prose.
    """

    def agreement(ones: pa.Array, others: pa.Array) -> pa.Array:
        equal = flat_bytes(ones)[0] == flat_bytes(others)[0]
        return pa.array(equal.reshape(-1, SAMPLES).mean(axis=1))

    return make_arrow_udf(spark, agreement, "double")(one, other)


def edit_distance_join(
    docs: DataFrame,
    max_edit_share: float = 0.02,
    tolerance: float = 0.05,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Link documents that differ by at most this share of the longer one's characters.

    No link is false. Copies are always found: null counts as empty, and repeated rows are copies
    like any others. A very long text is compared whole, and an empty table stays empty.

    Args:
        max_edit_share: Up to 0.1. The bands grow with it, from 37 at 0.02 to 88 at 0.05 and about
            900 at 0.1, so heavy edits are found more cheaply by ``jaccard.jaccard_join``.
        tolerance: The share of the links right at the threshold that may be missed. Closer pairs
            are missed far less, and those of texts that mostly repeat themselves more.

    Returns:
        The rows with ``class_id`` and ``n_links``, as described for ``link_similar``.
    """
    measure = EditDistance(max_edit_share, tolerance)
    with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return link_similar(docs, measure, block_nodes, metric=measure)


class EditDistance:
    """The measure. The lengths of its walks and the number of bands follow from the threshold."""

    band_bytes = 2 * _WALKS_PER_BAND

    def __init__(self, max_edit_share: float, tolerance: float) -> None:
        if not (0 < max_edit_share <= _MAX_EDIT_SHARE and 0 < tolerance < 1):
            raise ValueError(
                f"need 0 < max_edit_share <= {_MAX_EDIT_SHARE} and 0 < tolerance < 1"
            )
        self.max_edit_share = max_edit_share
        covered = round(_EDITS_PER_WALK / max_edit_share)
        covered = min(max(covered, _LANDMARK_CHARACTERS), _MAX_WALK_LENGTH)
        # Two walks agree at least if no edit falls on them, and none has made a smaller hash.
        agreement = (1 - max_edit_share) ** covered / (
            1 + max_edit_share * _LANDMARK_CHARACTERS
        )
        self.bands = math.ceil(
            math.log(tolerance) / math.log1p(-(agreement**_WALKS_PER_BAND))
        )
        walks = self.bands * _WALKS_PER_BAND
        steps = 2 * covered
        self._fewest_agreeing = walks * agreement / 2
        self._orders = random_bits(walks, seed=21).astype(np.uint32)[
            :, None
        ] | np.uint32(1)
        weights = random_bits(steps * walks, seed=22).reshape(steps, walks)
        sampled = mix64(weights).argsort(axis=0) % _STEPS_PER_SAMPLE == 0
        self._step_weights = weights.astype(np.uint32) * sampled

    def sketch(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        strings = texts.fill_null("").to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        groups = _batch_slices(lengths + len(self._orders), _SKETCH_BATCH_SIZE)
        signatures = np.concatenate(
            [self._signatures(strings[g], lengths[g]) for g in groups]
        )
        return list(map(xxhash.xxh3_128_digest, as_bytes(texts))), lengths, signatures

    def _signatures(self, strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each text, two bytes from the sampled outputs of each short walk."""
        steps, walks = self._step_weights.shape
        # The padding keeps every walk out of the next text.
        characters = _code_points(("\0" * steps).join([*strings, ""]))
        bounds = counts_to_offsets(lengths + steps)
        choices = np.maximum(lengths - _LANDMARK_CHARACTERS + 1, 1)
        places = np.empty((len(strings), walks), np.int64)
        for group in _batch_slices(lengths + steps, _HASHES_PER_BATCH):
            first = bounds[group.start]
            end = bounds[group.stop]
            starts = bounds[group] - first
            places[group] = first + self._landmarks(
                characters[first:end], starts, choices[group]
            )

        moves = coins().ravel()
        samples = np.zeros(places.shape, np.uint32)
        tosses = (
            np.arange(steps * walks).reshape(walks, steps).T
            * _ALPHABET_SIZE
            % len(moves)
        )
        for weights, toss in zip(
            self._step_weights, np.ascontiguousarray(tosses, np.uint32)
        ):
            output = characters.take(places)
            samples += output * weights
            places += moves.take(toss + (output & (_ALPHABET_SIZE - 1)))
        return (
            (mix64(samples.astype(np.uint64)) >> np.uint64(48))
            .astype("<u2")
            .view(np.uint8)
        )

    def _landmarks(
        self, characters: np.ndarray, starts: np.ndarray, choices: np.ndarray
    ) -> np.ndarray:
        """Where each walk (columns) starts, among so many places from the start of each text.

        Each hash is dealt to one walk, so one pass finds the smallest of all of them (Li, Owen and
        Zhang, "One Permutation Hashing", 2012). A walk that a text deals none takes the smallest
        of all its hashes in an order of its own.
        """
        walks = len(self._orders)
        count = len(characters) - _LANDMARK_CHARACTERS + 1
        hashes = mix64(
            np.ndarray(count, "<u8", characters.astype(np.uint8), strides=1).copy()
        )
        cells = ((hashes >> 32) * walks >> 32).view(np.int64)
        # The places after a text's choices get a row of their own, which is dropped.
        spans = np.diff(
            np.stack([starts, starts + choices], axis=1).ravel(), append=count
        )
        cells += np.repeat(np.arange(len(spans)) * walks, spans)
        smallest = np.full((len(spans), walks), _NO_HASH)
        np.minimum.at(
            smallest.ravel(), cells, hashes << 32 | np.arange(count, dtype=np.uint64)
        )
        places = smallest[::2].astype(np.uint32)
        missing = smallest[::2] == _NO_HASH
        for text in np.flatnonzero(missing.any(axis=1)):
            own = hashes[starts[text] :][: choices[text]].astype(np.uint32)
            waiting = np.flatnonzero(missing[text])
            step = max(_HASHES_PER_BATCH // len(own), 1)
            for first in range(0, len(waiting), step):
                some = waiting[first : first + step]
                places[text, some] = starts[text] + (self._orders[some] * own).argmin(
                    axis=1
                )
        return places

    def promising(
        self,
        signatures: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        a = sizes[left]
        b = sizes[right]
        walks = signatures.view("<u2")
        alive = np.flatnonzero(abs(a - b) <= self._allowed(np.maximum(a, b)))
        agreeing = (walks[left[alive]] == walks[right[alive]]).sum(axis=1)
        return alive[agreeing >= self._fewest_agreeing]

    def verify(self, tiles: Sequence[Comparisons]) -> Iterator[np.ndarray]:
        # Most tiles hold a single pair, so the pairs of all of them are searched together.
        bounds = EditBounds(
            [text or "" for tile in tiles for text in tile.texts.to_pylist()]
        )
        ones, others = [], []
        for first, tile in zip(
            counts_to_offsets([len(tile.texts) for tile in tiles]), tiles
        ):
            ones += [first + one for one, _ in tile.partners]
            others += [first + some for _, some in tile.partners]
        counts = list(map(len, others))
        left = np.repeat(ones, counts)
        right = np.concatenate(others)
        limits = self._allowed(np.maximum(bounds.lengths[left], bounds.lengths[right]))
        return iter(
            np.split(
                bounds.within(left, right, limits), counts_to_offsets(counts)[1:-1]
            )
        )

    def centre(self, texts: pa.Array) -> bytes:
        return consensus(texts.to_pylist()).encode()

    def is_central(self, texts: pa.Array, centres: list[bytes]) -> np.ndarray:
        known = pa.array(centres, pa.string()).dictionary_encode()
        bounds = EditBounds(
            [*texts.fill_null("").to_pylist(), *known.dictionary.to_pylist()]
        )
        own = np.arange(len(texts))
        theirs = len(texts) + known.indices.to_numpy()
        return bounds.within(own, theirs, self._allowed(bounds.lengths[own]) // 2)

    def _allowed(self, lengths: np.ndarray) -> np.ndarray:
        return (self.max_edit_share * lengths).astype(np.int64)


@functools.cache
def coins() -> np.ndarray:
    """Whether a walk moves on, by walk, step and symbol. It always does at a period's last step."""
    bits = random_bits(WALKS * _WALK_PERIOD * _ALPHABET_SIZE, seed=2) >> np.uint64(63)
    moves = bits.astype(bool).reshape(WALKS, _WALK_PERIOD, _ALPHABET_SIZE)
    moves[:, -1] = True
    return moves


@functools.cache
def _build_transition_table() -> np.ndarray:
    """The state after a whole character, so that a walk costs one lookup per character.

    A state is a walk and its step within the period. The states of one symbol lie together, so
    those of a script's few common symbols stay in the processor's cache.
    """
    moves_at = np.where(coins(), np.arange(_WALK_PERIOD)[:, None], _WALK_PERIOD)
    following = np.minimum.accumulate(moves_at[:, ::-1], axis=1)[:, ::-1] + 1
    states = np.arange(WALKS)[:, None, None] * _WALK_PERIOD + following % _WALK_PERIOD
    return states.astype(np.uint16).transpose(2, 0, 1).ravel()


@functools.cache
def _sample_positions() -> np.ndarray:
    """Per sample, the rising places at which a reservoir of one would replace its content.

    The last one below a length is uniform over that length, and the same for two lengths as often
    as can be. So texts of any lengths are sampled throughout, and at shared places.
    """
    draws = (random_bits(SAMPLES * 64, seed=3).reshape(-1, 64) >> np.uint64(11)) + 1.0
    places = np.zeros((SAMPLES, 64))
    for jump in range(1, 64):
        places[:, jump] = np.minimum(
            (places[:, jump - 1] + 1) * 2.0**53 // draws[:, jump], 2.0**62
        )
    return places.astype(np.int64)


@functools.cache
def _reservoir_states(number: int) -> tuple[np.ndarray, np.ndarray]:
    """The places at which any sample of a walk moves, and where all of them are from then on."""
    jumps = _sample_positions().reshape(WALKS, SAMPLES_PER_WALK, -1)[number]
    moves = np.unique(jumps)
    return moves, np.stack(
        [row[row.searchsorted(moves, "right") - 1] for row in jumps], axis=1
    )


def embed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The length in characters and the fingerprint of each text. Equal texts are walked once."""
    different = texts.fill_null("").dictionary_encode()
    strings = different.dictionary.to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    filled = np.flatnonzero(lengths)
    block_counts = -(-lengths[filled] // BLOCK)
    bounds = counts_to_offsets(block_counts)
    padded = "".join(text + "\0" * (-len(text) % BLOCK) for text in strings)
    blocks = _code_points(padded).reshape(-1, BLOCK)
    taken = walk(blocks, bounds)

    signatures = np.zeros((len(strings), WALKS, SAMPLES_PER_WALK), np.uint8)
    for group in _batch_slices(block_counts + SAMPLES_PER_WALK, _SAMPLE_BATCH_SIZE):
        part = slice(bounds[group.start], bounds[group.stop])
        some = filled[group]
        for number in range(WALKS):
            steps = counts_to_offsets(taken[part, number])
            signatures[some, number] = _sample(
                number, blocks[part], steps, lengths[some]
            )
    numbers = different.indices.to_numpy()
    return lengths[numbers], signatures.reshape(-1, SAMPLES)[numbers]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _batch_slices(sizes: np.ndarray, total: int) -> Iterator[slice]:
    """Runs of texts of about a total size. Work that fits the cache is several times as fast."""
    firsts = np.unique(counts_to_offsets(sizes)[:-1] // total, return_index=True)[1]
    return starmap(slice, pairwise([*firsts, len(sizes)]))


def _sample(
    number: int, blocks: np.ndarray, steps: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """For each text and sample of a walk, a byte that stands for a place and its character.

    Only the sampled blocks, and each text's last, are walked again character by character.

    Args:
        steps: How many the walk has taken before each block, counted on from text to text.
    """
    bounds = counts_to_offsets(-(-lengths // BLOCK))
    starts, last = steps[bounds[:-1]], bounds[1:] - 1

    def steps_within(some: np.ndarray, before: np.ndarray) -> np.ndarray:
        first = number * _WALK_PERIOD + before % _WALK_PERIOD
        states = _advance(first, _transition_offsets(blocks.take(some, axis=0).T))
        return (states[1:] - states[0]) & (_WALK_PERIOD - 1)

    before = steps[last] - starts
    sizes = (
        before + steps_within(last, before)[(lengths - 1) % BLOCK, np.arange(len(last))]
    )
    moves, reservoirs = _reservoir_states(number)
    places = reservoirs[moves.searchsorted(sizes) - 1]
    wanted = (starts[:, None] + places).ravel()
    hit = steps.searchsorted(wanted, "right") - 1
    inside = (wanted - steps[hit]).astype(np.uint16)
    passed = (steps_within(hit, places.ravel() - inside) <= inside).sum(
        axis=0, dtype=np.uint8
    )
    seen = blocks.take(hit * BLOCK + passed).reshape(places.shape)
    salts = random_bits(SAMPLES_PER_WALK, seed=4 + number)
    return mix64(mix64(places.astype(np.uint64) + salts) + seen) >> np.uint64(56)


def walk(blocks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many steps each walk (columns) takes on each block of code points (rows) of some texts.

    The walks of all texts advance together, the longest texts first, so that those which have
    ended drop off the end.
    """
    order = np.argsort(-np.diff(bounds), kind="stable")
    starts = bounds[order]
    lengths = np.diff(bounds)[order]
    taken = np.empty((len(blocks) + 1, WALKS), np.uint8)
    state = np.repeat(np.arange(WALKS)[:, None] * _WALK_PERIOD, len(starts), axis=1)
    active, done = len(starts), 0
    while active := np.count_nonzero(lengths[:active] > done):
        count = min(max(_BLOCKS_PER_BATCH // active, 1), lengths[0] - done)
        ahead = np.arange(done, done + count)[:, None]
        # Steps past a text's end go to a spare last row.
        places = np.where(
            ahead < lengths[:active], starts[:active] + ahead, len(blocks)
        )
        rows = _transition_offsets(blocks.take(places, axis=0, mode="clip").mT).reshape(
            -1, active
        )
        states = _advance(state[:, :active].ravel(), np.tile(rows, WALKS))[::BLOCK]
        states = states.reshape(-1, WALKS, active)
        # A byte holds a block's steps, and the cast to it undoes the wrap at a period's end.
        steps = np.diff(states, axis=0).mT.astype(np.uint8, order="C")
        taken.view(np.uint64).put(places, steps.view(np.uint64))
        state, done = states[-1], done + count
    return taken[:-1]


def _transition_offsets(characters: np.ndarray) -> np.ndarray:
    """Where the transitions of each character's symbol start."""
    return characters.astype(np.uint8, order="C") * np.intp(WALKS * _WALK_PERIOD)


def _advance(state: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The states of some walks (columns) at first and after each character. Uses up ``rows``."""
    states = np.empty((len(rows) + 1, len(state)), np.uint16)
    take = _build_transition_table().take
    states[0] = state
    for row, after in zip(rows, states[1:]):
        row += state
        state = take(row, None, after, "clip")
    return states

"""Bit-parallel search for words at edit distance one, 64 candidates at a time.

The index has a *bit slice* per position and letter: a bitset of the words with that letter there.
Each query is scanned letter by letter while tracking four candidate sets: exact matches so far, and
matches with one substitution, one insertion or one deletion. After an insertion or a deletion, the
rest of a candidate is matched against the slices of the next or previous position.

The edit is always assigned to the first mismatch with the query. Each pair therefore matches in
only one way, even when a doubled letter makes the insertion position ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from meterhouse.llm.words import counts_to_offsets, flat_bytes

_LANE_BITS = 64
_ALL_ONES = np.uint64(2**_LANE_BITS - 1)
_ONE = np.uint64(1)


def find_one_edit_neighbours(
    words: pa.Array,
    width: int,
    group_starts: np.ndarray,
    allow_trailing_edit: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's count of one-edit neighbours in its group, and the first one's index.

    Args:
        words: Strings of ``width`` or ``width + 1`` code points. The longer strings are not
            compared with each other.
        group_starts: Start offset of each group. Words within a group must be distinct.
        allow_trailing_edit: Per word, whether adding or removing a trailing character counts as
            an edit.
    """
    letters = _encode_letters(words, width)
    is_longer = letters[width] != 0
    queries, lanes, exact = _candidate_masks(group_starts, len(words))
    exact &= np.where(
        is_longer[queries], _bitsets(is_longer.astype(np.intp), 2)[0, lanes], _ALL_ONES
    )
    substituted = inserted = deleted = np.zeros_like(exact)

    slices = _iter_bit_slices(letters)
    prev_slices = next(slices)
    current_slices = next(slices)
    for position, next_slices in enumerate(slices):
        flat_indices = letters[position][queries] * current_slices.shape[1] + lanes
        matches = current_slices.take(flat_indices)
        first_mismatch = exact & ~matches
        if position == width:
            first_mismatch[~allow_trailing_edit[queries]] = 0
        substituted = (substituted & matches) | first_mismatch
        inserted = (inserted | first_mismatch) & next_slices.take(flat_indices)
        deleted = (deleted & prev_slices.take(flat_indices)) | first_mismatch
        exact &= matches
        prev_slices = current_slices
        current_slices = next_slices

    neighbours = substituted | inserted | deleted
    queries, lanes, neighbours = (
        values[neighbours != 0] for values in (queries, lanes, neighbours)
    )
    counts = np.bincount(queries, np.bitwise_count(neighbours), len(words)).astype(
        np.int64
    )
    first_indices = np.full(len(words), len(words))
    np.minimum.at(
        first_indices,
        queries,
        lanes * _LANE_BITS + np.bitwise_count(~neighbours & (neighbours - _ONE)),
    )
    return counts, first_indices


def _encode_letters(words: pa.Array, width: int) -> np.ndarray:
    """Encode letters as dense IDs, indexed by position and word and padded with 0."""
    utf8_bytes, offsets = flat_bytes(words)
    code_points = np.frombuffer(
        utf8_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lengths = np.diff(counts_to_offsets((utf8_bytes & 0xC0) != 0x80)[offsets])
    letter_ids = np.cumsum(np.bincount(code_points, minlength=1) > 0)
    letters = np.zeros((len(words), width + 2), np.int64)
    letters[np.arange(width + 2) < lengths[:, None]] = letter_ids[code_points]
    return np.ascontiguousarray(letters.T)


def _iter_bit_slices(letters: np.ndarray) -> Iterator[np.ndarray]:
    """Lazily build the bit slices for each position, starting with padding at position -1."""
    alphabet_size = letters.max() + 1
    return (_bitsets(row, alphabet_size) for row in chain(letters[-1:], letters))


def _bitsets(values: np.ndarray, cardinality: int) -> np.ndarray:
    """Build a bitmap index in 64-bit lanes, with one bitset per value below ``cardinality``."""
    lanes, bits = np.divmod(np.arange(len(values)), _LANE_BITS)
    bitsets = np.zeros((cardinality, lanes[-1] + 1), np.uint64)
    np.add.at(
        bitsets.reshape(-1),
        values * bitsets.shape[1] + lanes,
        _ONE << bits.astype(np.uint64),
    )
    return bitsets


def _candidate_masks(
    group_starts: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, lane and group bitmask for each word and lane its group spans."""
    group_ends = np.append(group_starts[1:], n_words)
    start, end = (
        np.repeat(offsets, group_ends - group_starts)
        for offsets in (group_starts, group_ends)
    )
    lane_counts = (end - 1) // _LANE_BITS - start // _LANE_BITS + 1
    queries = np.repeat(np.arange(n_words), lane_counts)
    query_offsets = counts_to_offsets(lane_counts)
    lanes = (
        np.arange(len(queries)) + (start // _LANE_BITS - query_offsets[:-1])[queries]
    )
    masks = np.full(len(queries), _ALL_ONES)
    masks[query_offsets[:-1]] &= _ALL_ONES << (start % _LANE_BITS).astype(np.uint64)
    masks[query_offsets[1:] - 1] &= _ALL_ONES >> (-end % _LANE_BITS).astype(np.uint64)
    return queries, lanes, masks

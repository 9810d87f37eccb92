"""Vectorized word tokenization and n-gram hashing for batches of texts, using NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd constants with well-distributed bits, from the golden ratio and from SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded. A null text has no words.

    Attributes:
        vocabulary: The distinct words, so that per-word work runs once for all occurrences.
        codes: The vocabulary index of each word, concatenated across all texts.
        bounds: The start offset of each text in ``codes``, followed by the total word count.
    """

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.bounds = counts_to_offsets(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word."""
        return hash_strings(self.vocabulary)[self.codes]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def starts_run(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram within their text."""
        mask = np.zeros(len(self.codes), bool)
        num_windows = max(len(mask) - ngram_size + 1, 0)
        mask[:num_windows] = self.owners[:num_windows] == self.owners[ngram_size - 1 :]
        return mask


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert strings to UTF-8 Python bytes, replacing nulls with empty bytes."""
    return strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets delimiting them."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` for hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _MIX_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def random_bits(count: int, seed: int) -> np.ndarray:
    """Generate 64-bit pseudorandom numbers, reproducible across machines and NumPy versions."""
    counters = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix64(mix64(counters * _GOLDEN_GAMMA))


def rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce the sliding window starting at each position, in log(window_size) passes.

    Windows that extend past the end are zero-padded.
    """
    values = np.concatenate([values, np.zeros(window_size - 1, values.dtype)])
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the ``window_size`` values starting at each position."""
    return rolling_reduce(
        hashes, window_size, lambda left, right: mix64(left * _GOLDEN_GAMMA + right)
    )

"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

MinHash LSH bands generate candidate pairs. Each pair's signatures are then compared incrementally,
and the pair is pruned as soon as the posterior probability that it reaches the threshold falls
below a tolerance. The remaining pairs are verified on their shingle sets (Satuluri and
Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from meterhouse.llm.linking import BLOCK_NODES, Comparisons, link_similar
from meterhouse.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    distinct,
    random_bits,
    rolling_hashes,
)

_NUM_MINHASHES = 256
_MINHASHES_PER_ROUND = 32
_SHINGLES_PER_BATCH = 512
_ROUNDING_TOLERANCE = 1e-12
# A MinHash value's leading bits are zero, so mix it before keeping only the top byte.
_BYTE_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-6,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace and are not normalised. A text shorter than a shingle forms
    a single shingle, so it links only to texts with the same word sequence; null and empty texts
    link to each other. Duplicate rows are treated like any other exact duplicates. There are no
    false positives. The false negative rate is a few times ``tolerance`` at the threshold, and much
    lower for closer pairs. Long texts are not truncated. Empty input produces an empty DataFrame.

    Returns:
        The input rows with ``class_id`` and ``n_links``, as described in ``link_similar``.
    """
    measure = Jaccard(threshold, shingle_words, tolerance)
    return link_similar(docs, measure, block_nodes, metric=measure)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    tokens = TokenizedTexts(texts)
    shingles = rolling_hashes(tokens.hashes, shingle_words)
    return [
        (
            distinct(shingles[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else np.array(
                [xxhash.xxh3_64_intdigest(tokens.hashes[start:end])], np.uint64
            )
        )
        for start, end in zip(tokens.bounds, tokens.bounds[1:])
    ]


def min_required_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum number of MinHash matches a pair needs to avoid being pruned.

    With a uniform prior, the similarity after m matches in n values is Beta(m + 1, n - m + 1). Its
    mass above t equals the probability of at most m successes under Binomial(n + 1, t).
    """
    trials = n_compared + 1
    binomial_pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    posteriors = enumerate(accumulate(binomial_pmf))
    return next(
        (m for m, posterior in posteriors if posterior >= tolerance), n_compared
    )


class Jaccard:
    """Jaccard measure that keeps one byte per MinHash value. Collisions only delay pruning."""

    def __init__(self, threshold: float, shingle_words: int, tolerance: float) -> None:
        if not (0 < threshold <= 1 and 0 < tolerance < 1 and shingle_words >= 1):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < tolerance < 1 and shingles of a word"
            )
        self.threshold = threshold
        self.shingle_words = shingle_words
        # Use the widest bands whose false negative rate at the threshold is still acceptable.
        valid_widths = (
            width
            for width in range(8, 1, -1)
            if (1 - threshold**width) ** (_NUM_MINHASHES // width) <= 3 * tolerance
        )
        self.band_bytes = next(valid_widths, 1)
        self.bands = _NUM_MINHASHES // self.band_bytes
        n_hashes = self.bands * self.band_bytes
        self._multipliers = random_bits(n_hashes, seed=1).astype(np.uint32) | np.uint32(
            1
        )
        round_ends = [
            *range(_MINHASHES_PER_ROUND, n_hashes, _MINHASHES_PER_ROUND),
            n_hashes,
        ]
        self._looks = [
            (slice(start, end), min_required_matches(end, threshold, tolerance))
            for start, end in zip([0, *round_ends], round_ends)
        ]

    def sketch(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        sets = shingle_sets(texts, self.shingle_words)
        minhashes = np.full((len(sets), len(self._multipliers)), 2**32 - 1, np.uint32)
        for text_minhashes, shingles in zip(minhashes, sets):
            column = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(column), _SHINGLES_PER_BATCH):
                permuted = (
                    column[start : start + _SHINGLES_PER_BATCH] * self._multipliers
                )
                np.minimum(text_minhashes, permuted.min(axis=0), out=text_minhashes)
        signatures = ((minhashes * _BYTE_HASH_MULTIPLIER) >> 24).astype(np.uint8)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return digests, np.array([len(shingles) for shingles in sets]), signatures

    def promising(
        self,
        signatures: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        a, b = sizes[left], sizes[right]
        candidates = np.flatnonzero(
            np.minimum(a, b) / np.maximum(a, b) >= self.threshold
        )
        match_counts = np.zeros(len(candidates), np.int64)
        for cols, min_matches in self._looks:
            match_counts += (
                signatures[left[candidates], cols]
                == signatures[right[candidates], cols]
            ).sum(1)
            keep_mask = match_counts >= min_matches
            candidates = candidates[keep_mask]
            match_counts = match_counts[keep_mask]
        return candidates

    def verify(self, tiles: Sequence[Comparisons]) -> Iterator[np.ndarray]:
        for texts, candidate_groups in tiles:
            is_similar = self._verifier(texts)
            yield from (
                is_similar(left, right.tolist()) for left, right in candidate_groups
            )

    def _verifier(self, texts: pa.Array) -> Callable[[int, list[int]], np.ndarray]:
        sets = shingle_sets(texts, self.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        ids_by_text = np.split(shingle_ids, counts_to_offsets(sizes)[1:-1])
        in_left = np.zeros(len(vocabulary), bool)

        def is_similar(left: int, right: list[int]) -> np.ndarray:
            in_left[ids_by_text[left]] = True
            is_shared = in_left[np.concatenate([ids_by_text[index] for index in right])]
            in_left[ids_by_text[left]] = False
            intersection = np.add.reduceat(
                is_shared, counts_to_offsets(sizes[right])[:-1], dtype=np.int64
            )
            return (
                intersection / (sizes[left] + sizes[right] - intersection)
                >= self.threshold
            )

        return is_similar

    def centre(self, texts: pa.Array) -> bytes:
        """Return the shingles that occur in more than half of the texts."""
        all_shingles = np.concatenate(shingle_sets(texts, self.shingle_words))
        shingles, doc_counts = np.unique(all_shingles, return_counts=True)
        return shingles[2 * doc_counts > len(texts)].tobytes()

    def is_central(self, texts: pa.Array, centres: list[bytes]) -> np.ndarray:
        def jaccard_distance(shingles: np.ndarray, centre: bytes) -> float:
            combined = np.concatenate([shingles, np.frombuffer(centre, np.uint64)])
            return 2 - len(combined) / len(distinct(combined))

        distances = map(
            jaccard_distance, shingle_sets(texts, self.shingle_words), centres
        )
        return (
            2 * np.fromiter(distances, float) < 1 - self.threshold - _ROUNDING_TOLERANCE
        )

"""Suffix array construction and maximal repeat detection for a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_COMPARISON_BATCH_SIZE = 1 << 20


class Repeats(NamedTuple):
    """Maximal repeats: those that cannot be extended left or right without losing an occurrence.

    Attributes:
        starts: Start position of one occurrence of each repeat.
        lengths: Length of each repeat.
        covered: Boolean mask of the positions covered by any occurrence of any repeat.
    """

    starts: np.ndarray
    lengths: np.ndarray
    covered: np.ndarray


def find_maximal_repeats(symbols: np.ndarray, min_length: int) -> Repeats:
    """Find maximal repeats of at least ``min_length``. The last symbol must be a unique sentinel.

    Suffixes that start with the same repeat are adjacent in the suffix array and form an *LCP
    interval* whose longest common prefix (LCP) is that repeat. The repeat is right-maximal, and is
    also left-maximal unless the same symbol precedes all its suffixes (Abouelhoda, Kurtz and
    Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004).
    """
    suffix_array = build_suffix_array(symbols)
    lcp, left_diverse = compute_lcp_array(symbols, suffix_array)
    lcp_indices = np.flatnonzero(lcp >= min_length)
    first, last, innermost = _find_lcp_intervals(lcp_indices, lcp[lcp_indices])
    left_diverse_cumsum = np.concatenate([[0], np.cumsum(left_diverse)])
    is_maximal = left_diverse_cumsum[last + 1] > left_diverse_cumsum[first]
    lengths = np.zeros(len(first), np.int64)
    lengths[innermost] = lcp[lcp_indices]

    # The longest repeat at a position covers all shorter ones there, so these spans suffice.
    lcp_indices = lcp_indices[is_maximal[innermost]]
    ends = np.zeros(len(symbols), np.int64)
    for starts in (suffix_array[lcp_indices], suffix_array[lcp_indices + 1]):
        ends[starts] = np.maximum(ends[starts], starts + lcp[lcp_indices])
    covered = np.maximum.accumulate(ends) > np.arange(len(symbols))
    return Repeats(suffix_array[first[is_maximal]], lengths[is_maximal], covered)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling.

    Each round re-sorts only the suffixes that are still tied, which drop off quickly in typical text.
    """
    n = len(symbols)
    suffix_array = np.arange(n)
    ranks = np.zeros(n, np.int64)
    unresolved = suffix_array.copy()
    keys = symbols
    prefix_length = 1
    while len(unresolved):
        sort_order = np.argsort(keys)
        suffix_array[unresolved] = positions = suffix_array[unresolved][sort_order]
        keys = keys[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[positions] = np.maximum.accumulate(
            np.where(is_group_start[:-1], unresolved, 0)
        )
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        unresolved = unresolved[is_tied]
        positions = positions[is_tied]
        keys = ranks[positions] * n + ranks[positions + prefix_length]
        prefix_length *= 2
    return suffix_array


def compute_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP of each pair of adjacent suffixes and whether their preceding symbols differ.

    If the preceding symbols match, the LCP is one less than at the previous text position. The
    remaining (irreducible) values sum to O(n log n), so they are computed by direct comparison
    (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    preceding = symbols[suffix_array - 1]
    leading = symbols[suffix_array]
    left_diverse = preceding[:-1] != preceding[1:]
    same_first_symbol = leading[:-1] == leading[1:]
    irreducible = np.flatnonzero(left_diverse & same_first_symbol)
    next_suffixes = suffix_array[irreducible + 1]
    # The end position of the common prefix is non-decreasing in text order.
    ends = np.arange(len(symbols))
    ends[next_suffixes] += _match_lengths(
        symbols, suffix_array[irreducible], next_suffixes
    )
    return (
        np.maximum.accumulate(ends)[suffix_array[1:]] - suffix_array[1:],
        left_diverse,
    )


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of positions, comparing in growing strides."""
    lengths, active_pairs, stride = (
        np.zeros(len(left), np.int64),
        np.arange(len(left)),
        1,
    )
    while len(active_pairs):
        stride = max(min(2 * stride, _COMPARISON_BATCH_SIZE // len(active_pairs)), 1)
        offsets = lengths[active_pairs, None] + np.arange(stride)
        a, b = (
            symbols.take(side[active_pairs, None] + offsets, mode="clip")
            for side in (left, right)
        )
        n_matched = np.logical_and.accumulate(a == b, axis=1).sum(axis=1)
        lengths[active_pairs] += n_matched
        active_pairs = active_pairs[n_matched == stride]
    return lengths


def _find_lcp_intervals(
    lcp_indices: np.ndarray, lcp_values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each LCP interval's first and last index, and the innermost interval of each index.

    Args:
        lcp_indices: Sorted indices into the LCP array. Intervals never span an omitted index.
        lcp_values: The LCP value at each index.
    """
    first, last, innermost = (np.zeros(len(lcp_indices), np.int64) for _ in range(3))
    stack: list[tuple[int, int]] = []
    n_intervals, prev_index = 0, -1
    for i, (index, lcp) in enumerate(zip(lcp_indices.data, lcp_values.data)):
        start = index
        is_adjacent = index == prev_index + 1
        while stack and (not is_adjacent or stack[-1][0] > lcp):
            _, closed_interval = stack.pop()
            last[closed_interval] = prev_index
            start = first[closed_interval] if is_adjacent else index
        if not stack or stack[-1][0] < lcp:
            stack.append((lcp, n_intervals))
            first[n_intervals] = start
            n_intervals += 1
        innermost[i], prev_index = stack[-1][1], index
    last[[interval for _, interval in stack]] = prev_index
    return first[:n_intervals], last[:n_intervals], innermost

"""Exact, batched edit distance threshold checks, and consensus text for near-duplicates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterhouse.llm.words import counts_to_offsets

_SENTINEL_CODE_POINT = 0x110000
_CELLS_PER_BATCH = 1 << 15
_COMPARISON_BATCH_SIZE = 1 << 18
_SHORTEST_LOOK, _LONGEST_LOOK = 16, 4096
_UNREACHED = -(1 << 40)
_WIDE_LIMIT, _NARROWING = 256, 8
_CHARACTERS_PER_VOTE = 8
_MAX_DRIFT = 32


class _Diagonals(NamedTuple):
    """Edit distance matrix diagonals, concatenated by pair with an unreachable sentinel after each.

    Attributes:
        reach: Furthest position the diagonal has reached in the left text.
        shift: Offset from that position to the corresponding one in the right text.
        end: Position in the left text at which the diagonal exits the matrix.
        is_goal: Whether the diagonal ends in the matrix's last cell.
    """

    reach: np.ndarray
    shift: np.ndarray
    end: np.ndarray
    is_goal: np.ndarray


class EditBounds:
    """Checks whether pairs of texts are within a given edit distance, measured in code points.

    Tracks the furthest-reaching point on each diagonal of the distance matrix after every edit, so
    runtime is quadratic in the distance and nearly independent of text length (Ukkonen, 1985). The
    feasible diagonals of many pairs are concatenated once and advanced together.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self._starts = counts_to_offsets(self.lengths + 1)
        joined = "\0".join([*texts, "\0" * _LONGEST_LOOK])
        self._characters = np.frombuffer(bytearray(joined, "utf-32-le"), np.uint32)
        # Terminate each text with a unique sentinel so comparisons stop at its end.
        self._characters[self._starts[1:] - 1] = _SENTINEL_CODE_POINT + np.arange(
            len(texts)
        )
        self._ahead = sliding_window_view(self._characters, _LONGEST_LOOK)

    def within(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair is within its edit limit. A pair's text indices must differ."""
        is_within = np.zeros(len(left), bool)
        # The band grows with the limit, so try a narrower one first for long near-duplicates.
        if len(wide_pairs := np.flatnonzero(limits > _WIDE_LIMIT)):
            is_within[wide_pairs] = self.within(
                left[wide_pairs], right[wide_pairs], limits[wide_pairs] // _NARROWING
            )
        pending = np.flatnonzero(
            ~is_within & (abs(self.lengths[left] - self.lengths[right]) <= limits)
        )
        pending = pending[np.argsort(-limits[pending], kind="stable")]
        while len(pending):
            batch_size = _CELLS_PER_BATCH // max(2 * limits[pending[0]], 1) + 1
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            is_within[batch] = self._search(left[batch], right[batch], limits[batch])
        return is_within

    def _search(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        is_within = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        counts, diagonals = self._diagonals(left, right, limits)
        for edits in range(limits.max() + 1):
            reach, shift, end, is_goal = diagonals
            self._slide(reach, shift)
            goal_indices = np.flatnonzero(is_goal)
            is_within[pairs] = reach[goal_indices] == end[goal_indices]
            # Extend by one edit: a substitution, a deletion or an insertion.
            next_reach = reach + 1
            next_reach[:-1] = np.maximum(next_reach[:-1], next_reach[1:])
            np.maximum(next_reach[1:], reach[:-1], out=next_reach[1:])
            np.minimum(next_reach, end, out=reach)

            is_active = ~is_within[pairs] & (edits < limits[pairs])
            if not is_active.any():
                break
            if not is_active.all():
                diagonal_mask = np.repeat(is_active, counts[pairs])
                pairs, diagonals = pairs[is_active], _Diagonals(
                    *(field[diagonal_mask] for field in diagonals)
                )
        return is_within

    def _diagonals(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, _Diagonals]:
        """Return the number of diagonals per pair and their initial state."""
        height = self.lengths[left]
        width = self.lengths[right]
        goal = width - height
        # Each diagonal beyond those of the first and last cell costs an insertion and a deletion.
        band_margin = (limits - abs(goal)) // 2
        min_diagonal = np.maximum(np.minimum(goal, 0) - band_margin, -height)
        sentinel_diagonal = np.minimum(np.maximum(goal, 0) + band_margin, width) + 1
        counts = sentinel_diagonal - min_diagonal + 1
        pair = np.repeat(np.arange(len(left)), counts)
        diagonal = (
            np.arange(len(pair)) - counts_to_offsets(counts)[pair] + min_diagonal[pair]
        )
        start = self._starts[left][pair]
        end = start + np.minimum(height[pair], width[pair] - diagonal)
        return counts, _Diagonals(
            reach=np.where(diagonal == 0, start, _UNREACHED),
            shift=self._starts[right][pair] - start + diagonal,
            end=np.where(diagonal == sentinel_diagonal[pair], _UNREACHED, end),
            is_goal=diagonal == goal[pair],
        )

    def _slide(self, reach: np.ndarray, shift: np.ndarray) -> None:
        """Extend each reached diagonal over matching characters. Most mismatch immediately."""
        left_chars, right_chars = (
            self._characters.take(pos, mode="clip") for pos in (reach, reach + shift)
        )
        matching = np.flatnonzero((left_chars == right_chars) & (reach >= 0))
        left_pos = reach[matching] + 1
        reach[matching] = left_pos + self._agreement(
            left_pos, left_pos + shift[matching]
        )

    def _agreement(self, left_pos: np.ndarray, right_pos: np.ndarray) -> np.ndarray:
        """Return the common prefix length at each pair of positions, using a growing lookahead."""
        prefix_lengths = np.zeros(len(left_pos), np.int64)
        active = np.flatnonzero(
            self._characters[left_pos] == self._characters[right_pos]
        )
        lookahead = 1
        while len(active):
            lookahead = min(
                lookahead * _SHORTEST_LOOK,
                _LONGEST_LOOK,
                _COMPARISON_BATCH_SIZE // len(active) + 1,
            )
            offsets = prefix_lengths[active]
            left_chars, right_chars = (
                self._ahead[start[active] + offsets, :lookahead]
                for start in (left_pos, right_pos)
            )
            mismatches = left_chars != right_chars
            has_mismatch = mismatches.any(axis=1)
            prefix_lengths[active] = offsets + np.where(
                has_mismatch, mismatches.argmax(axis=1), lookahead
            )
            active = active[~has_mismatch]
        return prefix_lengths


def consensus(texts: Sequence[str]) -> str:
    """Build a consensus string from near-duplicates by plurality vote on short chunks.

    A text that disagrees is realigned at a nearby occurrence of the winning chunk. The result is
    truncated where no chunk gets at least a quarter of the votes.
    """
    positions, chunks = [0] * len(texts), []
    for _ in range(0, max(map(len, texts), default=0), _CHARACTERS_PER_VOTE):
        votes = Counter(
            text[pos : pos + _CHARACTERS_PER_VOTE]
            for text, pos in zip(texts, positions)
        )
        count, chunk = max((count, chunk) for chunk, count in votes.items())
        if not chunk or 4 * count < len(texts):
            break
        chunks.append(chunk)
        positions = [
            _position_after(chunk, text, pos) for text, pos in zip(texts, positions)
        ]
    return "".join(chunks)


def _position_after(chunk: str, text: str, pos: int) -> int:
    """Return the end offset of ``chunk`` near ``pos``, assuming it starts at ``pos`` if absent."""
    if not text.startswith(chunk, pos):
        match_pos = text.find(
            chunk, max(pos - _MAX_DRIFT, 0), pos + _MAX_DRIFT + len(chunk)
        )
        pos = pos if match_pos < 0 else match_pos
    return pos + len(chunk)

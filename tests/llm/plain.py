"""Brute-force reference implementations used to verify the production operators."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import numpy as np


def hard_negatives(
    rows: Iterable[tuple],
    is_anchor: Callable[[int], bool],
    max_positives: int = 5,
    max_negatives: int = 10,
) -> list[tuple]:
    """Mine hard-negative triplets from (id, label, vector) rows by scoring every pair."""
    valid_rows = {
        (vec_id, label, tuple(math.floor(256 * x) for x in vector))
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    anchors = {
        row[0]: row for row in sorted(valid_rows, reverse=True) if is_anchor(row[0])
    }
    triplets = []
    for anchor_id, anchor_label, anchor_vector in anchors.values():
        scored = [
            (sum(map(math.prod, zip(anchor_vector, v))), i, label)
            for i, label, v in valid_rows
        ]
        ranked = [
            (score, vec_id, label == anchor_label)
            for score, vec_id, label in sorted(
                scored, key=lambda hit: (-hit[0], hit[1])
            )
            if vec_id != anchor_id and -(2**63) <= score < 2**63
        ]
        for positive_score, positive_id, _ in [hit for hit in ranked if hit[2]][
            :max_positives
        ]:
            candidates = [
                hit
                for hit in ranked
                if not hit[2]
                and 30 * positive_score <= 100 * hit[0] <= 90 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, negative_id, positive_score, score)
                for rank, (score, negative_id, _) in enumerate(
                    candidates[:max_negatives], start=1
                )
            ]
    return sorted(triplets)


def find_spelling_variants(
    words: Iterable[str], min_length: int = 7, ratio: int = 10
) -> list[tuple]:
    """Find each word's canonical form, root and counts by trying all deletions and substitutions."""
    counts = {
        w: n for w, n in Counter(words).items() if w and len(w) >= min_length and n >= 2
    }
    neighbors = {word: set() for word in counts}
    deletion_index = {}
    for word in counts:
        for pos in range(len(word)):
            deletion = word[:pos] + word[pos + 1 :]
            bucket = deletion_index.setdefault((pos, deletion), [])
            for neighbor in [*bucket, *([deletion] if deletion in counts else [])]:
                neighbors[word].add(neighbor)
                neighbors[neighbor].add(word)
            bucket.append(word)
    top_neighbors = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbors[word]
    }
    canonical_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return sorted(
        (
            word,
            canonical_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(canonical_forms.get(word)),
        )
        for word, n in counts.items()
    )


def compute_similarity_classes(
    rows: Sequence[tuple], is_similar: Callable[..., bool]
) -> Counter:
    """Compare all pairs of (id, content) rows; return each row's id, component id and degree."""
    valid_rows = [row for row in rows if row[0] is not None]
    components = [{index} for index in range(len(valid_rows))]
    degrees = Counter()
    for a, b in combinations(range(len(valid_rows)), 2):
        if is_similar(valid_rows[a][1], valid_rows[b][1]):
            degrees.update((a, b))
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    results = [
        (
            doc_id,
            min(valid_rows[member][0] for member in components[index]),
            degrees[index],
        )
        for index, (doc_id, _) in enumerate(valid_rows)
    ]
    return Counter(results + [(None, None, 0)] * (len(rows) - len(valid_rows)))


def edit_distance(a: str, b: str, limit: float = math.inf) -> int:
    """Compute Levenshtein distance row by row. A result above `limit` is only a lower bound."""
    columns = np.arange(len(b) + 1)
    code_points = np.array([*map(ord, b)])
    row = columns
    for row_index, char in enumerate(a, start=1):
        row = np.append(
            row_index, np.minimum(row[:-1] + (code_points != ord(char)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - columns) + columns
        if row.min() > limit:
            break
    return int(row[-1])

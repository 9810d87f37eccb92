"""Tests for the edit distance join and its components against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import fingerprints, linking, queries
from meterhouse.llm.edits import EditBounds, consensus
from meterhouse.llm.fingerprints import EditDistance, edit_distance_join
from meterhouse.llm.words import mix64, random_bits
from tests.llm.plain import edit_distance, compute_similarity_classes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    frame,
    collect_class_assignments,
    generate_text,
    table,
    add_conflicting_columns,
)


def is_close(a: str, b: str) -> bool:
    limit = max(len(a), len(b)) // 50
    return abs(len(a) - len(b)) <= limit and (
        a == b or edit_distance(a, b, limit) <= limit
    )


def brute_force_classes(rows) -> Counter:
    return compute_similarity_classes(
        [(doc_id, text or "") for doc_id, text in rows], is_close
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("ab\0🙂", max_size=40), min_size=2, max_size=4))
def test_edit_bounds_match_reference_distance(texts):
    left, right = np.nonzero(~np.eye(len(texts), dtype=bool))
    distances = np.array(
        [edit_distance(texts[a], texts[b]) for a, b in zip(left, right)]
    )
    bounds = EditBounds(texts)
    assert bounds.within(left, right, distances).all()
    assert not bounds.within(left, right, distances - 1).any()


def test_pairs_with_different_limits_are_evaluated_independently():
    text = generate_text(1, 100)
    rng = random.Random(0)
    texts = ["", "", "a" * 90, "ab" * 50, text, text[40:], generate_text(2, 100)]
    texts += [apply_random_edits(text, num_edits, rng) for num_edits in (1, 30, 60)]
    pairs = zip(*np.nonzero(~np.eye(len(texts), dtype=bool)))
    pair_distances = [(a, b, edit_distance(texts[a], texts[b])) for a, b in pairs]
    cases = [
        (a, b, d, limit)
        for a, b, d in pair_distances
        for limit in (0, d - 1, d, 300, 5000)
    ]
    left, right, distances, limits = np.array(cases).T
    assert (
        EditBounds(texts).within(left, right, limits) == (distances <= limits)
    ).all()


def test_skips_diagonals_that_cannot_be_extended(monkeypatch):
    bounds = EditBounds(["a" * 1000, "b" * 1000])
    limit = np.array([100])
    monkeypatch.setattr(
        bounds, "_agreement", agreement_spy := Mock(wraps=bounds._agreement)
    )
    assert not bounds.within(np.array([0]), np.array([1]), limit).any()
    assert sum(len(call.args[0]) for call in agreement_spy.call_args_list) == 0


def test_long_near_duplicates_need_few_diagonals(monkeypatch):
    text = generate_text(1, 30_000)
    bounds = EditBounds([text, apply_random_edits(text, 5, random.Random(0))])
    limit = np.array([10_000])
    monkeypatch.setattr(bounds, "_slide", slide_spy := Mock(wraps=bounds._slide))
    assert bounds.within(np.array([0]), np.array([1]), limit).all()
    assert max(len(call.args[0]) for call in slide_spy.call_args_list) < 300


def test_consensus_recovers_original_text_from_near_duplicates():
    text = generate_text(1, 300)
    rng = random.Random(0)
    assert consensus([apply_random_edits(text, 12, rng) for _ in range(31)]) == text
    assert (
        consensus([generate_text(n, 50) for n in range(31)])
        == consensus([])
        == consensus([""])
        == ""
    )


def test_fingerprint_matches_reference_random_walks():
    def compute_expected_fingerprint(text: str) -> list[int]:
        samples = []
        positions = fingerprints._sample_positions().reshape(fingerprints.WALKS, -1, 64)
        for walk, step_bits in enumerate(fingerprints.coins()):
            output, pos = [], 0
            while pos < len(text):
                step = step_bits[len(output) % len(step_bits), ord(text[pos]) % 256]
                output.append(ord(text[pos]))
                pos += step
            sample_indices = np.array(
                [row[row < len(output)].max() for row in positions[walk]], np.uint64
            )
            position_hashes = mix64(
                sample_indices + random_bits(len(sample_indices), seed=4 + walk)
            )
            samples += (
                mix64(position_hashes + np.array(output, np.uint64)[sample_indices])
                >> 56
            ).tolist()
        return samples

    texts = [generate_text(1, 500), *EDGE_CASE_TEXTS[2:]]
    assert fingerprints.embed(pa.array(texts))[1].tolist() == list(
        map(compute_expected_fingerprint, texts)
    )


@pytest.mark.parametrize("share", [0.005, 0.02, 0.05])
def test_candidate_recall_at_threshold_across_text_lengths(corpus, share):
    texts = sorted(
        {doc["text"] for doc in table(corpus, "documents")}, key=lambda t: (len(t), t)
    )
    rng = random.Random(0)
    measure = EditDistance(share, 0.05)
    pairs = np.arange(len(texts))
    near_duplicates = [
        apply_random_edits(text, int(share * len(text)), rng) for text in texts
    ]
    _, sizes, signatures = measure.sketch(pa.array(texts + near_duplicates))
    original_bands, edited_bands = np.split(signatures.view(np.uint64), 2)
    candidates = measure.promising(signatures, sizes, pairs, pairs + len(texts))
    is_retrieved = (original_bands == edited_bands).any(axis=1) & np.isin(
        pairs, candidates
    )
    assert min(decile.mean() for decile in np.array_split(is_retrieved, 10)) >= 0.9


def test_join_handles_edge_cases_split_groups_and_threshold_boundary(spark):
    rng = random.Random(0)
    text = generate_text(1, 200)[:1000]
    rows = [
        (n, apply_random_edits(generate_text(2, 60), rng.randint(0, 6), rng))
        for n in range(40)
    ]
    rows += [
        (50, text),
        (51, "Z" * 20 + text[20:]),
        (52, text[:-21] + "Z" * 21),
        (None, text),
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS * 2, start=60),
        rows[0],
        (0, generate_text(3, 40)),
    ]
    result_df = edit_distance_join(
        add_conflicting_columns(frame(spark, rows)), tolerance=1e-6, block_nodes=16
    )
    assert collect_class_assignments(result_df) == brute_force_classes(rows)


def test_join_handles_very_long_texts_and_empty_input(spark):
    text = generate_text(1, 30_000)
    rng = random.Random(0)
    rows = [
        (1, text),
        (2, apply_random_edits(text, len(text) // 55, rng)),
        (3, text[:-5000] + "Z" * 5000),
    ]
    result_df = edit_distance_join(frame(spark, rows))
    assert collect_class_assignments(result_df) == Counter(
        [(1, 1, 1), (2, 1, 1), (3, 3, 0)]
    )
    assert edit_distance_join(frame(spark, [])).collect() == []


def test_links_near_duplicates_without_enumerating_pairs(spark, monkeypatch):
    text = generate_text(1, 200)
    rng = random.Random(0)
    num_docs = 3000
    tile_row_counts = []
    original_tiles = linking._tiles

    def capture_tile_row_count(*args):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(linking, "_tiles", capture_tile_row_count)
    result_df = edit_distance_join(
        frame(spark, [(n, apply_random_edits(text, 5, rng)) for n in range(num_docs)])
    )
    assert collect_class_assignments(result_df) == Counter(
        (n, 0, num_docs - 1) for n in range(num_docs)
    )
    assert tile_row_counts == [0]


def test_join_matches_brute_force_on_corpus(spark, corpus):
    docs_df = queries.read(spark, corpus, "documents")
    rows = [(doc["doc_id"], doc["text"]) for doc in table(corpus, "documents")]
    assert collect_class_assignments(
        edit_distance_join(docs_df)
    ) == brute_force_classes(rows)


@pytest.mark.parametrize(
    ("share", "tolerance"), [(0, 0.05), (0.2, 0.05), (0.02, 0), (0.02, 1)]
)
def test_rejects_invalid_parameters(share, tolerance):
    with pytest.raises(ValueError):
        EditDistance(share, tolerance)

"""Test the Jaccard join and edit-distance fingerprints against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.functions import col, lit

from meterhouse.llm import fingerprints, linking, queries, tables
from meterhouse.llm.jaccard import Jaccard, min_required_matches, jaccard_join
from meterhouse.llm.linking import select_representatives
from tests.llm.plain import compute_similarity_classes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    frame,
    collect_class_assignments,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)


def extract_shingles(text: str | None) -> set:
    words = split_words(text)
    return {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}


def is_similar(a: set, b: set) -> bool:
    return 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 5 * len(
        a & b
    ) >= 4 * len(a | b)


def brute_force_classes(rows) -> Counter:
    return compute_similarity_classes(
        [(doc_id, extract_shingles(text)) for doc_id, text in rows], is_similar
    )


def test_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = generate_text(1, 400).split()
    long_text = generate_text(2, 50_000)
    rows = [(n, " ".join(words[8 * n : 8 * n + 104])) for n in range(12)]
    rows += [
        (20 + n, " ".join(words[250 : 250 + size]))
        for n, size in enumerate((104, 84, 66))
    ]
    rows += [
        (30, long_text),
        (31, f"{long_text} more"),
        (None, long_text),
        *[(32, generate_text(3, 40))] * 3,
    ]
    rows += [(32, generate_text(4, 40)), (33, generate_text(4, 40).replace(" ", "\n"))]
    rows += enumerate(EDGE_CASE_TEXTS * 2, start=40)
    classes_df = jaccard_join(add_conflicting_columns(frame(spark, rows)))

    assert collect_class_assignments(classes_df) == brute_force_classes(rows)
    representative_ids = sorted(
        r.doc_id or -1 for r in select_representatives(classes_df).collect()
    )
    assert representative_ids == [-1, -1, 20, 22, 30, 32, 32, 40, 43, 44, 45, 46]


def test_tiling_skewed_group_preserves_all_links(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    rng = random.Random(0)
    rows = [
        (n, apply_random_edits(generate_text(1, 150), rng.randint(0, 4), rng))
        for n in range(200)
    ]
    rows += [(200 + n, generate_text(10 + n, 30)) for n in range(50)]
    assert collect_class_assignments(
        jaccard_join(frame(spark, rows), block_nodes=16)
    ) == brute_force_classes(rows)


def test_near_duplicates_are_linked_without_enumerating_pairs(spark, monkeypatch):
    words = generate_text(1, 200).split()
    n_variants = 6000
    tile_row_counts = []
    original_tiles = linking._tiles

    def make_variant(variant_id: int) -> str:
        edit_positions = (variant_id % 200, variant_id // 200)
        return " ".join(
            f"v{variant_id}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        )

    def spy_on_tiles(*args):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(linking, "_tiles", spy_on_tiles)
    classes_df = jaccard_join(
        frame(spark, [(n, make_variant(n % n_variants)) for n in range(n_variants + 5)])
    )
    assert collect_class_assignments(classes_df) == Counter(
        (n, 0, n_variants + 4) for n in range(n_variants + 5)
    )
    assert tile_row_counts == [0]


def test_empty_input(spark):
    assert jaccard_join(frame(spark, [])).collect() == []
    assert fingerprints.fingerprint(frame(spark, [])).collect() == []


def test_near_duplicate_query_matches_brute_force(spark, corpus):
    rows = [(r["doc_id"], r["text"]) for r in table(corpus, "documents")]
    assert collect_class_assignments(
        queries.near_duplicate_classes(spark, corpus)
    ) == brute_force_classes(rows)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    def estimate_posterior(matches: int) -> float:
        samples = np.random.default_rng(0).beta(matches + 1, 64 - matches + 1, 200_000)
        return (samples >= 0.8).mean()

    min_matches = min_required_matches(64, 0.8, 0.01)
    assert estimate_posterior(min_matches - 1) < 0.01 <= estimate_posterior(min_matches)

    measure = Jaccard(0.8, 1, 1e-6)
    pair_ids = np.arange(300)
    for n_shared, expected_candidates in ((80, 300), (40, 0)):
        n_unshared = (100 - n_shared) // 2
        texts = [
            " ".join(
                f"{pair_id}-{n}" for n in range(start, start + n_shared + n_unshared)
            )
            for pair_id in pair_ids
            for start in (0, n_unshared)
        ]
        _, sizes, signatures = measure.sketch(pa.array(texts))
        assert (
            len(measure.promising(signatures, sizes, 2 * pair_ids, 2 * pair_ids + 1))
            == expected_candidates
        )


def test_random_walks_match_sequential_reference():
    block_size = fingerprints.BLOCK
    texts = [
        generate_text(n, size).encode() for n, size in enumerate((1, 700, 3, 40, 40))
    ]
    texts = [text + b" " * (-len(text) % block_size) for text in texts]
    offsets = np.cumsum([0, *map(len, texts)])
    blocks = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, block_size)
    actual = fingerprints.walk(blocks, offsets // block_size)
    for walk_index, random_bits in enumerate(fingerprints.coins()):
        expected = np.zeros(offsets[-1], int)
        for start, text in zip(offsets, texts):
            step = pos = 0
            while pos < len(text):
                expected[start + pos] += 1
                pos = pos + random_bits[step % len(random_bits), text[pos]]
                step = step + 1
        assert (
            actual[:, walk_index].tolist()
            == expected.reshape(-1, block_size).sum(axis=1).tolist()
        )


def test_step_count_per_block_fits_in_one_byte():
    bit_windows = sliding_window_view(
        fingerprints.coins(), 255 // fingerprints.BLOCK, axis=1
    )
    assert bit_windows.any(axis=-1).all()


def test_similarity_reflects_edits_anywhere_in_long_text():
    text = generate_text(1, 30_000)
    other_text = generate_text(2, 30_000)
    midpoint = len(text) // 2
    texts = [
        text,
        text,
        apply_random_edits(text, 1, random.Random(0)),
        text[:midpoint] + other_text[:midpoint],
        other_text,
    ]
    _, signatures = fingerprints.embed(pa.array([*texts, *EDGE_CASE_TEXTS]))
    identical, one_edit, half_edited, unrelated = (
        signatures[1:5] == signatures[0]
    ).mean(axis=1)

    assert (
        identical == 1
        and one_edit > 0.85
        and 0.4 < half_edited < 0.65
        and unrelated < 0.15
    )
    unbatched = [
        fingerprints.embed(pa.array([edge_case], pa.string()))[1][0]
        for edge_case in EDGE_CASE_TEXTS
    ]
    assert np.array_equal(unbatched, signatures[5:]) and np.array_equal(
        unbatched[0], unbatched[1]
    )


def test_column_comparison_matches_stored_fingerprint_comparison(spark):
    rows = [
        (n, text, EDGE_CASE_TEXTS[n - 1]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs_df = add_conflicting_columns(
        frame(spark, rows, "doc_id bigint, text string, old string")
    )
    compared_df = fingerprints.compare(docs_df.withColumn("NEAR_OLD", lit(0)), ["old"])
    recomputed_similarity = fingerprints.fingerprint_similarity(
        spark, col("fingerprint"), col("old_fingerprint")
    )
    actual = compared_df.withColumn("again", recomputed_similarity).collect()

    expected = [r.fingerprint for r in fingerprints.fingerprint(docs_df).collect()]
    assert [r.fingerprint for r in actual] == expected
    assert [r.old_fingerprint for r in actual] == [expected[-1], *expected[:-1]]
    assert all(r.near_old == r.again for r in actual) and actual[1].near_old == 1


def test_edit_distance_join_matches_only_near_duplicates(spark):
    rng = random.Random(0)
    rows = [(n, generate_text(n, 400)) for n in range(100)]
    rows += [
        (100 + n, apply_random_edits(text, 1 + n % 10, rng)) for n, text in rows[:80]
    ]
    rows += [
        (200 + n, text[:1500] + generate_text(500 + n, 150)) for n, text in rows[:20]
    ]
    rows += [(300, None), (301, ""), (None, rows[0][1]), (302, "x"), (302, "x")]
    actual = fingerprints.edit_distance_join(
        add_conflicting_columns(frame(spark, rows))
    ).collect()
    duplicates = {
        r.doc_id: r.class_id for r in actual if r.n_links and r.doc_id != r.class_id
    }

    assert duplicates.pop(301) == 300 and len(actual) == len(rows)
    assert all(doc_id == 100 + class_id for doc_id, class_id in duplicates.items())
    assert len(duplicates) >= 0.95 * 80


@pytest.mark.parametrize("threshold", [0, 1.1])
def test_rejects_out_of_range_thresholds(threshold):
    with pytest.raises(ValueError):
        Jaccard(threshold, 5, 1e-6)

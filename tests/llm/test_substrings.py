"""Test substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest
from meterhouse.llm import tables
from meterhouse.llm.substrings import level_lengths, remove_repeats
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def brute_force_deduplicate(rows, window: int) -> Counter:
    def extract_ngrams(words):
        return [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (r for r in rows if r[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_ids.update(dict.fromkeys(extract_ngrams(split_words(text)), doc_id))
    results = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = extract_ngrams(words) if doc_id is not None else []
        duplicate_starts = [
            pos for pos, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {pos + n for pos in duplicate_starts for n in range(window)}
        retained_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), retained_words] += 1
    return results


def collect_results(rows) -> Counter:
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in rows
    )


def test_level_lengths_double_up_to_window_size():
    assert level_lengths(13, 50) == [13, 26, 50]
    assert level_lengths(8, 64) == [8, 16, 32, 64]
    assert level_lengths(13, 5) == [5]


def test_edge_cases_and_window_boundaries(spark):
    passage = generate_text(1, 50)
    long_text = generate_text(2, 60_000)
    rows = [
        (5, f"start\t{passage}  end"),
        (6, f"two  spaces\nstay {passage.replace(' ', chr(10))} and\tthis"),
        (7, passage.rsplit(" ", 1)[0] + " other"),
        (8, f"{generate_text(3, 60)} {generate_text(3, 60)}"),
        *[(9, f"{generate_text(4, 55)} {passage}")] * 2,
        (9, generate_text(4, 70)),
        (None, passage),
        (-(2**63), long_text),
        (2**63 - 1, f"{long_text} tail"),
        (10, long_text),
        *enumerate(EDGE_CASE_TEXTS * 2, start=20),
    ]
    actual = remove_repeats(add_conflicting_columns(frame(spark, rows))).collect()

    assert collect_results(actual) == brute_force_deduplicate(rows, 50)
    texts = {r.doc_id: r.text for r in actual}
    assert texts[5] == rows[0][1] and texts[6] == "two  spaces\nstay\nand\tthis"
    assert texts[20] is None and {r.Version for r in actual} == {"extra"}


def test_dense_overlaps_with_shuffle_joins(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 80)))) for n in range(120)]
    actual = remove_repeats(frame(spark, rows), window=12, first_length=3).collect()
    assert collect_results(actual) == brute_force_deduplicate(rows, 12)


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 80)), (2, generate_text(2, 80))]]
)
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert collect_results(
        remove_repeats(frame(spark, rows)).collect()
    ) == brute_force_deduplicate(rows, 50)

"""Test the quality rules against a naive reference implementation. All texts are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import queries, suffixes
from meterhouse.llm.repetition import Limits, apply_rules
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted_plainly(text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    covered = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(covered),
        len(words) < 20 or 100 * len(covered) > 30 * len(words),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=40), st.sampled_from([0, 4]), st.integers(1, 4)
)
def test_suffix_array_finds_maximal_repeats_and_spans(body, sentinel, min_length):
    text = (*body, sentinel)
    occurrences = defaultdict(list)
    for start in range(len(text)):
        for stop in range(start + min_length, len(text)):
            occurrences[text[start:stop]].append(start)
    maximal_repeats = {
        substring: starts
        for substring, starts in occurrences.items()
        if all(
            len({text[start + offset] for start in starts}) > 1
            for offset in (-1, len(substring))
        )
    }

    symbols = np.array(text)
    expected_suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    assert list(suffixes.build_suffix_array(symbols)) == expected_suffix_array
    actual = suffixes.find_maximal_repeats(symbols, min_length)
    repeats = [
        text[pos : pos + length] for pos, length in zip(actual.starts, actual.lengths)
    ]
    assert sorted(repeats) == sorted(maximal_repeats)
    covered = {
        pos + n
        for repeat, starts in maximal_repeats.items()
        for pos in starts
        for n in range(len(repeat))
    }
    assert set(np.flatnonzero(actual.covered)) == covered


def test_each_rule_rejects_just_past_its_threshold(spark):
    def make_text(repeat_length: int, n_words: int) -> str:
        words = [f"w{i:04}" for i in range(n_words - repeat_length)]
        return " ".join(words + words[:repeat_length])

    cases = {
        make_text(0, 19): ("min_words", 0),
        make_text(7, 20): (None, 0),
        make_text(10, 100): (None, 10),
        make_text(11, 100): ("max_covered", 11),
        make_text(15, 100): ("max_covered", 15),
        make_text(16, 100): ("max_repeat_percent", 16),
        make_text(200, 5000): (None, 200),
        make_text(201, 5000): ("max_longest", 201),
    }
    verdicts = apply_rules(frame(spark, enumerate(cases))).collect()
    assert [(row.failed_rule, row.longest_repeat) for row in verdicts] == list(
        cases.values()
    )
    assert all(row.kept == (row.failed_rule is None) for row in verdicts)
    assert [row.doc_id for row in verdicts if row.base_failed] == [0, 5]


def test_edge_cases_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n \n \na b\na b\r\n<#>\n\n\n<#>",
        generate_text(1, 30),
        generate_text(1, 30),
    ]
    texts += [
        generate_text(2, 60_000),
        "la " * 50_000,
        f"{generate_text(3, 20_000)} " * 2,
    ]
    rows = [(None if i % 2 else 1, text) for i, text in enumerate(texts)]
    verdicts_df = apply_rules(add_conflicting_columns(frame(spark, rows)).coalesce(1))

    assert verdicts_df.select(BASE_COLUMNS).collect() == list(
        map(counted_plainly, texts)
    )
    long_text_rows = verdicts_df.select(
        "n_repeats", "longest_repeat", "kept", "_found"
    ).tail(3)
    expected = [(0, 0, True), (49_992, 49_999, False), (1, 20_000, False)]
    assert long_text_rows == [(*values, "extra") for values in expected]


def test_empty_input_and_invalid_limit(spark):
    assert apply_rules(frame(spark, [])).collect() == []
    with pytest.raises(ValueError):
        apply_rules(frame(spark, []), Limits(repeat_words=0))


def test_query_computes_metrics_for_every_document_without_shuffle(spark, corpus):
    verdicts_df = queries.rule_verdicts(spark, corpus)
    expected = {
        doc["doc_id"]: counted_plainly(doc["text"])
        for doc in table(corpus, "documents")
    }
    assert {
        row[0]: row[1:] for row in verdicts_df.select("doc_id", *BASE_COLUMNS).collect()
    } == expected
    assert "Exchange" not in verdicts_df._jdf.queryExecution().executedPlan().toString()

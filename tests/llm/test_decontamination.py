"""Tests for detecting verbatim and reparameterised benchmark items, using synthetic questions."""

from __future__ import annotations

import random

import pytest

from meterhouse.llm import decontamination, queries, tables
from meterhouse.llm.decontamination import find_contamination, find_leaks
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    table,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and meets {3} on the way there. If {4} then carries the "
    "basket for another {5} {6}, how far has {7} walked when {8} gets home in the evening?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 12, "miles", "Bo", "Ada", 3, "miles", "Ada", "Bo"
)
RENAMED_QUESTION = QUESTION_TEMPLATE.format(
    "Chloé", "1,250.5", "km", "Dev", "Chloé", "seven", "km", "Chloé", "Dev"
)
INCONSISTENTLY_RENAMED_QUESTION = QUESTION_TEMPLATE.format(
    "Chloé", 4, "km", "Dev", "Eve", 9, "hours", "Finn", "Gus"
)


@pytest.mark.parametrize("broadcast_rows", [0, tables.BROADCAST_ROWS])
def test_detects_copies_and_consistent_variants(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        (1, f"{generate_text(1, 30)} {ORIGINAL_QUESTION} {generate_text(2, 30)}"),
        (2, f"{generate_text(3, 40_000)}\n{RENAMED_QUESTION}"),
        (3, ORIGINAL_QUESTION.upper().replace(" ", "\n").replace(",", "")),
        (4, " ".join(ORIGINAL_QUESTION.split()[10:25])),
        (5, f"{RENAMED_QUESTION} {ORIGINAL_QUESTION}"),
        (6, INCONSISTENTLY_RENAMED_QUESTION),
        (7, " ".join(ORIGINAL_QUESTION.split()[10:20])),
        (8, " ".join(map(str, range(100, 200)))),
        (9, "shorter than a window"),
    ]
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, " ".join(map(str, range(20)))),
        (3, rows[8][1]),
    ]
    items += [(4, None), (None, rows[5][1])]
    leaks = find_leaks(frame(spark, rows), frame(spark, items, ITEM_SCHEMA)).collect()

    assert {r.item_id for r in leaks} == {1, 3}
    reparameterised_by_doc = {r.doc_id: r.reparameterised for r in leaks}
    assert reparameterised_by_doc == {
        1: False,
        2: True,
        3: False,
        4: False,
        5: True,
        9: False,
    }
    assert [r.doc_id for r in leaks if r.coverage < 1] == [4]


@pytest.mark.parametrize("broadcast_rows", [0, tables.BROADCAST_ROWS])
def test_detects_slot_heavy_questions_and_ignores_tabular_text(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)

    def format_range(start: int, count: int) -> str:
        return ", ".join(map(str, range(start, start + count)))

    items = [
        (1, "Tom has 3 kg, Ann has 5 kg and Bob has 7 kg. How many kg in all?"),
        (2, f"What is the mean of {format_range(1, 20)}?"),
        (3, "What is 12 + 34 + 56 + 78 + 90 + 11 + 22 + 33?"),
        (4, f"{generate_text(4, 13)} {format_range(1, 4)}{', 4' * 8}"),
        (5, " ".join(f"{name} pays {n} euros." for n, name in enumerate("BCDEFG"))),
    ]
    rows = [
        (1, "Sue has 4 lb, Joe has 6 lb and Kim has 9 lb. How many lb in all?"),
        (
            2,
            f"{generate_text(1, 30)} What is the mean of {format_range(50, 20)}? {generate_text(2, 30)}",
        ),
        (3, "What is 1 + 2 + 3 + 4 + 5 + 6 + 7 + 8?"),
        (4, f"{generate_text(4, 13)} {format_range(1, 12)}"),
        (5, items[4][1]),
        (6, format_range(1, 15)),
        (7, "Sue has 4 lb, Sue has 4 oz and Sue has 4 km. How many days in all?"),
        (8, "Sue 4 lb\nJoe 6 lb\nKim 9 lb\n" * 10),
        (9, f"A table of {format_range(100, 200)}"),
    ]
    leaks = find_leaks(frame(spark, rows), frame(spark, items, ITEM_SCHEMA)).collect()

    assert {(r.doc_id, r.item_id): (r.coverage, r.reparameterised) for r in leaks} == {
        (1, 1): (1, True),
        (2, 2): (1, True),
        (3, 3): (1, True),
        (4, 4): (17 / 25, False),
        (5, 5): (1, False),
        (6, 2): (15 / 25, False),
    }


def collect_leaks(spark, texts, items) -> set[tuple[int, int]]:
    leaks_df = find_leaks(
        frame(spark, enumerate(texts)), frame(spark, enumerate(items), ITEM_SCHEMA)
    )
    return {(r.doc_id, r.item_id) for r in leaks_df.collect()}


def test_detects_short_items_unsegmented_text_and_case_variants(spark):
    story = (
        "On the way home Mary Jane met John Smith and asked him about the price of tea."
    )
    items = [
        "What is the capital of Burkina Faso?",
        "小明有3个苹果，又买了5个，他现在有几个苹果？",
        "Yes",
        story,
    ]
    item_id_by_text = {
        f"{generate_text(1, 20)}. What is the capital of Burkina Faso? {generate_text(2, 20)}": 0,
        "what is the capital of burkina faso": 0,
        "What is the capital gain on a sale?": None,
        "练习：小明有12个苹果，又买了7个，他现在有几个苹果？答案见下页。": 1,
        "yes!": 2,
        "Yes, that is so.": None,
        **dict.fromkeys([story.lower(), story.upper(), story.title()], 3),
    }
    expected = {
        (n, item_id)
        for n, item_id in enumerate(item_id_by_text.values())
        if item_id is not None
    }
    assert collect_leaks(spark, item_id_by_text, items) == expected


def test_ignores_boilerplate_but_detects_shared_passages_and_templates(spark):
    boilerplate = "Which of the following is the best description of the main idea of"
    items = [f"{boilerplate} {generate_text(n, 6)}?" for n in range(3)]
    items += [f"{generate_text(9, 60)} {generate_text(10 + n, 15)}?" for n in range(3)]
    items += [ORIGINAL_QUESTION.replace("12", str(n)) for n in range(20, 23)]
    texts = [
        f"{boilerplate} this poem?",
        items[0],
        generate_text(9, 60),
        " ".join(ORIGINAL_QUESTION.split()[10:25]),
    ]
    assert collect_leaks(spark, texts, items) == {
        (1, 0),
        (2, 3),
        (2, 4),
        (2, 5),
        (3, 6),
        (3, 7),
        (3, 8),
    }


def test_variants_match_iff_slot_values_map_one_to_one(spark):
    # Every window has several slots and all must be consistent, so only whole questions can match.
    template = "{} pays {} to {} and later {} gives {} back to {} after all"
    names = ["Tom", "Mary Jane", "John Smith", "Anne-Marie"]
    amounts = {
        "$20": (20, "$"),
        "$5": (5, "$"),
        "30 dollars": (30, "d"),
        "8 dollars": (8, "d"),
    }
    amounts |= {"twenty-five euros": (25, "e"), "two hundred euros": (200, "e")}
    amounts["£3 million"] = (3e6, "£")
    rng = random.Random(0)
    slot_choices = [names, list(amounts), names, names, list(amounts), names]
    slot_values = [
        [rng.choice(choices) for choices in slot_choices] for _ in range(300)
    ]

    def is_one_to_one(a: list[str], b: list[str]) -> bool:
        left, right = (
            [v for text in values for v in amounts.get(text, [text])]
            for values in (a, b)
        )
        return len(set(zip(left, right))) == len(set(left)) == len(set(right))

    texts = [(n, template.format(*values)) for n, values in enumerate(slot_values)]
    leaks = find_leaks(
        frame(spark, texts), frame(spark, texts[:8], ITEM_SCHEMA), 16, 16, 1
    ).collect()
    expected = {
        (n, m)
        for n in range(300)
        for m in range(8)
        if is_one_to_one(slot_values[n], slot_values[m])
    }
    assert {(r.doc_id, r.item_id) for r in leaks} == expected and len(expected) > 50


def test_handles_duplicates_null_ids_and_edge_case_texts(spark):
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (1, "another text"),
        (None, ORIGINAL_QUESTION),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, start=10)
    items_df = add_conflicting_columns(
        frame(spark, [(7, ORIGINAL_QUESTION), (8, RENAMED_QUESTION)], ITEM_SCHEMA)
    )
    results = find_contamination(
        add_conflicting_columns(frame(spark, rows)), items_df
    ).collect()
    assert [r.item_ids for r in results] == [[7, 8]] * 2 + [[]] * (len(rows) - 2)
    assert [r.contaminated for r in results] == [True] * 2 + [False] * (len(rows) - 2)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, ORIGINAL_QUESTION)]), ([(1, ORIGINAL_QUESTION)], [])]
)
def test_handles_empty_tables(spark, docs, items):
    results = find_contamination(
        frame(spark, docs), frame(spark, items, ITEM_SCHEMA)
    ).collect()
    assert [r.contaminated for r in results] == [False] * len(docs)


def test_query_flags_contaminated_documents_without_python_udfs(
    spark, corpus, monkeypatch
):
    plans = []
    original_materialize = decontamination.materialize

    def capture_plan(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, purpose)

    monkeypatch.setattr(decontamination, "materialize", capture_plan)
    item_words = [item["text"].split() for item in table(corpus, "benchmark")]
    ngrams = {
        " ".join(words[pos : pos + 13])
        for words in item_words
        for pos in range(len(words) - 12)
    }
    texts = {
        doc["doc_id"]: " ".join(doc["text"].split())
        for doc in table(corpus, "documents")
    }
    expected = {
        doc_id
        for doc_id, text in texts.items()
        if any(ngram in text for ngram in ngrams)
    }
    result_df = queries.benchmark_contamination(spark, corpus)

    assert (
        {r.doc_id for r in result_df.collect() if r.contaminated} == expected != set()
    )
    plans.append(result_df._jdf.queryExecution().executedPlan().toString())
    assert "BroadcastHashJoin [key" in plans[0]
    assert not any("Python" in plan or "Arrow" in plan for plan in plans)

"""Per-stage tests on synthetic cases and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from meterhouse.storage import materialize
from tests.llm.samples import frame, generate_text, table, add_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_drops_only_expected_documents(spark, corpus):
    benchmark_text = table(corpus, "benchmark")[0]["text"]
    passage = generate_text(9, 60)
    texts = {
        1: generate_text(1, 200),
        2: None,
        3: "12 34",
        4: generate_text(1, 200),
        5: generate_text(1, 199),
        6: f"{generate_text(6, 100)} {passage}",
        7: f"{passage} {generate_text(7, 100)}",
        8: passage,
        9: f"{generate_text(8, 100)} {benchmark_text}",
        10: generate_text(10, 20_000),
        None: generate_text(11, 50),
    }
    rows = [
        (n, text, "xx" if n else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    docs_df = add_conflicting_columns(frame(spark, [*rows, rows[0]], DOCUMENT_SCHEMA))
    schema, remaining_ids = docs_df.dtypes, Counter([*texts, 1])

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([2, 3], [1, 4, 5], [8], [9])
    ):
        docs_df = materialize(stage(spark, docs_df, corpus), "stage")
        remaining_ids -= Counter(dropped_ids)
        assert (
            docs_df.dtypes == schema
            and Counter(r.doc_id for r in docs_df.collect()) == remaining_ids
        )
    actual = {r.doc_id: (r.text, r.n_chars, r.score) for r in docs_df.collect()}
    expected = {n: generate_text(7, 100) if n == 7 else texts[n] for n in remaining_ids}
    assert actual == {n: (text, len(text), "extra") for n, text in expected.items()}
    chunks = corpus_pipeline.pack_sequences(spark, docs_df, corpus).collect()
    assert {r.doc_id for r in chunks} == set(remaining_ids)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stages_handle_empty_input(spark, corpus, stage):
    assert stage(spark, frame(spark, [], DOCUMENT_SCHEMA), corpus).collect() == []


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3]),
        ("jaccard_join", [1, 3]),
        ("substring_dedup", [1, 2, 3]),
        ("decontamination", [1, 2, 3]),
        ("packing", [1, 2, 3]),
    ],
)
def test_stages_handle_null_and_empty_texts_without_metadata(spark, corpus, name, kept):
    texts = {1: None, 2: "", 3: generate_text(3, 30)}
    docs_df = frame(
        spark,
        [(n, text, None, None, None) for n, text in texts.items()],
        DOCUMENT_SCHEMA,
    )
    rows = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus).collect()
    assert sorted(r.doc_id for r in rows) == kept
    assert name == "packing" or all(r.text == texts[r.doc_id] for r in rows)


def test_pipeline_deduplicates_and_retains_most_documents(spark, corpus):
    chunks = corpus_pipeline.run(spark, corpus).drop("ids").collect()
    texts = {doc["doc_id"]: doc["text"] for doc in table(corpus, "documents")}
    retained_texts = [texts[doc_id] for doc_id in {r.doc_id for r in chunks}]
    assert (
        0.8 * len(texts) < len(retained_texts) == len(set(retained_texts)) < len(texts)
    )


def test_passage_removal_and_filter_share_one_udf_evaluation(spark):
    docs_df = spark.createDataFrame(
        [(1, "a b c"), (2, "a b c")], "doc_id bigint, text string"
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert (
        deduplicated_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )

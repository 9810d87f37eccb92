"""Tests for the language and quality classifiers on held-out and synthetic documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql.functions import rand

from meterhouse.llm import language, quality, queries
from meterhouse.llm.words import mix64, rolling_hashes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_language_accuracy_on_held_out_documents(spark, corpus):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in table(corpus, "documents")}
    results = queries.document_languages(spark, corpus).collect()
    is_correct = [r.lang_pred == true_labels[r.doc_id] for r in results if r.held_out]
    assert (
        len(results) == len(true_labels)
        and len(is_correct) > 200
        and np.mean(is_correct) > 0.98
    )


def test_identify_handles_mixed_languages_and_edge_cases(spark, corpus):
    docs = table(corpus, "documents")
    # Lines shared across documents, such as headers, may not be in the document's language.
    lines = Counter(
        (doc["lang"], line) for doc in docs for line in doc["text"].split("\n")
    )
    line_counts = Counter(line for _, line in lines.elements())
    words = defaultdict(list)
    for lang, line in lines:
        if line_counts[line] == 1:
            words[lang] += [
                word for word in line.split() if any(map(str.isalpha, word))
            ]
    mixed_words = [*words["de"][:500], *words["es"][:300], *words["fr"][:200]]
    rows = [
        (1, " ".join(mixed_words)),
        (2, " ".join(words["es"][:100] * 600)),
        (None, "der und die"),
    ]
    rows += enumerate(EDGE_CASE_TEXTS * 2, start=10)
    model = language.train(
        queries.read(spark, corpus, "documents").filter("doc_id > 100")
    )
    result_df = language.identify(add_conflicting_columns(frame(spark, rows)), model)
    results = {r.doc_id: r for r in result_df.collect()}

    proportions = {
        lang: proportion
        for lang, proportion in results[1].languages.items()
        if proportion > 0.08
    }
    assert proportions == pytest.approx({"de": 0.5, "es": 0.3, "fr": 0.2}, abs=0.07)
    assert [results[n].lang_pred for n in (1, 2, None)] == ["de", "es", "de"]
    assert (
        results[None].languages == {"de": 1.0} and results[2].score > results[1].score
    )
    undetermined_ids = [
        n for n in range(10, 17) if results[n].lang_pred == language.UNDETERMINED
    ]
    assert undetermined_ids == [10, 11, 12, 14] and all(
        results[n].score == 0 for n in undetermined_ids
    )
    assert all(0 <= r.score <= 1 for r in results.values())


def test_adds_language_only_if_likelihood_gain_exceeds_penalty():
    def infer_proportions(foreign_spans: int) -> np.ndarray:
        spans = np.array(
            [[0.0, -30.0]] * (20 - foreign_spans) + [[-30.0, 0.0]] * foreign_spans
        )
        return language.infer_mixtures(spans.T, np.array([20]), penalty=8)[0][0]

    assert infer_proportions(1).tolist() == [1, 0]
    assert infer_proportions(5) == pytest.approx([0.75, 0.25], abs=0.01)


def test_proportions_match_grid_search_for_similar_languages():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(size=20_000) + np.repeat([0.5, -0.5], [16_000, 4000])
    spans = np.stack([log_odds, -log_odds]) / 2
    grid = np.linspace(0, 1, 201)
    log_likelihoods = np.log(np.stack([grid, 1 - grid], axis=1) @ np.exp(spans)).sum(
        axis=1
    )
    proportions, _ = language.infer_mixtures(spans, np.array([20_000]), penalty=8)
    assert proportions[0, 0] == pytest.approx(grid[log_likelihoods.argmax()], abs=0.01)


def test_model_size_is_bounded_with_two_thousand_languages(spark):
    # Each synthetic language has its own vocabulary.
    rows = [(f"l{index}", generate_text(index, 12)) for index in range(2000)]
    model = language.train(frame(spark, rows, "lang string, text string"))
    texts = [(lang, " ".join(text.split()[:3:-1])) for lang, text in rows[::100]]
    results = language.identify(
        frame(spark, texts, "lang string, text string"), model
    ).collect()
    assert all(r.lang_pred == r.lang for r in results)
    assert len(model.languages) == 2000 and model.log_probabilities.nbytes <= 64 << 20


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([(None, "words"), ("xx", None), ("xx", "12")], "und"),
        ([("b", "x"), ("a", "x")], "a"),
    ],
)
def test_language_model_handles_minimal_or_empty_training_data(spark, rows, expected):
    model = language.train(frame(spark, rows, "lang string, text string"))
    assert (
        language.identify(frame(spark, [(1, "x")]), model).first().lang_pred == expected
    )
    assert language.identify(frame(spark, []), model).collect() == []


def test_quality_recall_on_held_out_documents(spark, corpus):
    true_labels = {
        label["doc_id"]: label["quality"] for label in table(corpus, "labels")
    }
    results = queries.quality_scores(spark, corpus).collect()
    assert (
        all(r.predicted == (r.score >= 0.5) for r in results) and len(results) == 1000
    )
    for label in (0, 1):
        predictions = [
            r.predicted
            for r in results
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert len(predictions) > 10 and predictions.count(label) >= 0.85 * len(
            predictions
        )


def extract_ngram_features(text: str | None) -> set[int]:
    """Compute a text's expected feature ids, hashing one n-gram at a time."""
    words = [word.decode() for word in split_words(text)]
    ngrams = [tuple(words[pos : pos + 4]) for pos in range(len(words))]
    is_repeated = [
        len(ngram) == 4 and ngram in ngrams[:pos] for pos, ngram in enumerate(ngrams)
    ]
    shapes = words
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{N}+", "0"),
    ):
        shapes = [regex.sub(pattern, replacement, shape) for shape in shapes]

    def hash_tokens(tokens) -> np.ndarray:
        return np.array(
            [xxhash.xxh3_64_intdigest(token.encode()) for token in tokens], np.uint64
        )

    word_hashes = hash_tokens(map(str.lower, words))
    shapes = mix64(hash_tokens(shapes) + np.array(is_repeated, np.uint64))
    return {
        level
        for level in range(20)
        if sum(is_repeated) / max(len(words), 1) * 20 > level
    } | {
        int(rolling_hashes(tokens[pos : pos + order], order)[0]) >> 46
        for tokens, max_order in ((word_hashes, 2), (shapes, 3))
        for order in range(1, max_order + 1)
        for pos in range(len(words) - order + 1)
    }


def test_ratios_and_scores_match_reference_implementation(spark, corpus):
    texts = [
        doc["text"] for doc in table(corpus, "documents") if doc["n_chars"] < 1500
    ][:40]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in rows[10:]]
    model = quality.train(frame(spark, rows), frame(spark, labels, LABEL_SCHEMA))

    doc_features = [extract_ngram_features(text) for _, text in rows]
    neg_counts, pos_counts = (
        Counter(f for n, q in labels if q == label for f in doc_features[n])
        for label in (0, 1)
    )
    totals = neg_counts.total() + 1, pos_counts.total() + 1

    def compute_log_ratio(feature: int) -> float:
        neg_freq, pos_freq = (
            c[feature] / t + 2 / sum(totals)
            for c, t in zip((neg_counts, pos_counts), totals)
        )
        return math.log(pos_freq / neg_freq)

    def compute_expected_score(features: set[int]) -> float:
        norm = math.hypot(1, *map(compute_log_ratio, features))
        margin = (
            model.bias
            + sum(model.weights[f] * compute_log_ratio(f) for f in features) / norm
        )
        return 1 / (1 + math.exp(-3 * margin))

    feature_ids = sorted(set().union(*doc_features))
    assert model.ratios[feature_ids] == pytest.approx(
        list(map(compute_log_ratio, feature_ids))
    )
    results = sorted(quality.score(frame(spark, rows), model).collect())
    assert [r.score for r in results] == pytest.approx(
        list(map(compute_expected_score, doc_features))
    )


def test_coordinate_descent_logs_non_convergence(monkeypatch, caplog):
    vectors = [(np.arange(1), np.array([value])) for value in (1.0, -1.0)]
    quality.dual_coordinate_descent(vectors, [1, -1], 1, cost=1)
    assert not caplog.records
    monkeypatch.setattr(quality, "_MAX_EPOCHS", 1)
    quality.dual_coordinate_descent(vectors, [1, -1], 1, cost=1)
    assert "has not converged" in caplog.text


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 2))
    labels = np.where(points @ [1.0, -2.0] + rng.normal(size=60) > 0.5, 1, -1)

    def compute_objective(models: np.ndarray) -> np.ndarray:
        margins = (models[:, :2] @ points.T + models[:, 2:]) * labels
        return (models**2).sum(axis=1) / 2 + 0.2 * np.maximum(1 - margins, 0).sum(
            axis=1
        )

    vectors = [(np.arange(2), point) for point in points]
    weights, bias = quality.dual_coordinate_descent(
        vectors, labels.tolist(), 2, cost=0.2
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 41)] * 3), axis=-1).reshape(-1, 3)
    assert (
        compute_objective(np.array([[*weights, bias]]))[0]
        <= compute_objective(grid).min() * 1.01
    )


def test_quality_model_handles_edge_cases_sampling_and_repartitioning(spark):
    # Simulate low-quality documents by appending symbols to their words.
    rows = [
        (n, generate_text(n, 40).replace(" ", "### " if n % 2 else " "))
        for n in range(120)
    ]
    labels = [(n, 1 - n % 2) for n in range(100)] * 2
    labels += [(0, 0), (1, None), (None, 1), (2, 7), (200, 0)]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=200),
        (None, generate_text(1, 50_000)),
        rows[0],
    ]
    docs_df = add_conflicting_columns(frame(spark, rows + edge_case_rows))
    model = quality.train(
        docs_df,
        add_conflicting_columns(frame(spark, labels, LABEL_SCHEMA)),
        max_fit_rows=50,
    )
    results = quality.score(docs_df, model).collect()

    assert [r.predicted for r in results[100:120]] == [1, 0] * 10
    assert (
        all(0 <= r.score <= 1 for r in results)
        and results[120].score == results[121].score
    )
    retrained_model = quality.train(
        docs_df.orderBy(rand()).repartition(3), frame(spark, labels, LABEL_SCHEMA), 50
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_quality_model_handles_empty_labels_and_input(spark):
    docs_df = frame(spark, [(1, "some words")])
    model = quality.train(docs_df, frame(spark, [], LABEL_SCHEMA))
    assert quality.score(docs_df, model).first()[2:] == (0.5, 1)
    assert quality.score(frame(spark, []), model).collect() == []

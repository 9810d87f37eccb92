"""Tests for hard negative mining against a brute-force reference, using synthetic vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from meterhouse.llm import bit_codes
from meterhouse.llm.negatives import mine_hard_negatives
from tests.llm import plain
from tests.llm.samples import frame, add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, label int, embedding array<double>"


def collect_hard_negatives(spark, rows, **options) -> list[tuple]:
    vectors_df = add_conflicting_columns(frame(spark, rows, VECTOR_SCHEMA)).withColumn(
        "vector", lit("extra")
    )
    result_df = mine_hard_negatives(
        vectors_df.repartition(3), col("vec_id") % 50 == 0, **options
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize("dimension", [1, 5, 64, 200])
def test_estimated_intervals_contain_exact_inner_products(dimension):
    rng = np.random.default_rng(dimension)
    vectors = np.floor(
        rng.normal(size=(300, dimension)) * 10.0 ** rng.integers(0, 6, (300, 1))
    )
    vectors = np.concatenate(
        [vectors, -vectors[:20], np.zeros((1, dimension)), np.eye(dimension)]
    )
    estimator = bit_codes.InnerProductEstimator(bit_codes.encode(vectors))
    for query, quantized_query in zip(vectors, bit_codes.quantize_queries(vectors)):
        lower_bounds, upper_bounds = estimator.intervals(quantized_query)
        assert (
            (lower_bounds <= vectors @ query) & (vectors @ query <= upper_bounds)
        ).all()


def test_intervals_prune_other_clusters_when_nearest_neighbors_are_close():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(50, 256)), 20, axis=0) + 0.3 * rng.normal(
        size=(1000, 256)
    )
    estimator = bit_codes.InnerProductEstimator(bit_codes.encode(vectors))
    _, upper_bounds = estimator.intervals(*bit_codes.quantize_queries(vectors[:1]))
    assert (upper_bounds >= np.sort(vectors @ vectors[0])[-10]).sum() < 40


@pytest.mark.parametrize(
    ("dimension", "options"), [(3, {}), (70, {"block_bytes": 12_000})]
)
def test_hard_negatives_match_brute_force(spark, dimension, options):
    # Using few distinct component values produces many ties, including at the score band boundaries.
    rng = np.random.default_rng(1)
    vectors = (
        rng.integers(-3, 4, (300, dimension)) / 256 + rng.random((300, dimension)) / 300
    )
    rows = [
        (index - 100, index % 7, list(vector)) for index, vector in enumerate(vectors)
    ]
    expected = plain.hard_negatives(rows, lambda vec_id: vec_id % 50 == 0)
    assert (
        collect_hard_negatives(spark, rows, **options) == expected
        and len(expected) > 100
    )


def test_handles_duplicates_nulls_and_edge_case_vectors(spark):
    rows = [(index, index % 2, [1 - index / 40, 0.5]) for index in range(30)] * 2
    rows += [
        (0, 1, [9.0, 9.0]),
        (None, 0, [1.0, 1.0]),
        (31, None, [1.0, 1.0]),
        (32, 0, None),
        (33, 0, [1.0, None]),
        (34, 0, [1.0, 1.0, float("nan")]),
        (35, 1, [float("-inf"), 1.0]),
        (36, 1, [0.5]),
        (37, 1, [0.7, 0.1, *[5.0] * 5000]),
        (38, 0, [3e38, 1.0]),
        (39, 0, [1e13, 1.0]),
        (40, 1, [5e12, 1.0]),
        (41, 1, [2.0**80, -(2.0**81)]),
        (50, 0, []),
        (100, 0, [-1.0, -1.0]),
        (150, 7, [1.0, 1.0]),
        (200, 0, [float("nan"), 1.0]),
    ]
    expected = plain.hard_negatives(rows, lambda vec_id: vec_id % 50 == 0)
    assert collect_hard_negatives(spark, rows) == expected
    assert {triplet[0] for triplet in expected} == {0, 50}


@pytest.mark.parametrize("rows", [[], [(1, 0, [1.0])], [(0, 0, [1.0])]])
def test_returns_empty_without_rows_anchors_or_positives(spark, rows):
    assert collect_hard_negatives(spark, rows) == []

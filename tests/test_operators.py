"""Tests comparing generic operators with brute force, forcing the large-key and hot-key paths."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import expr, rand

from meterhouse.operators.bloom import apply_bloom_filter
from meterhouse.operators.clustering import cluster_by_column
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import KeySet
from meterhouse.operators.median import exact_median
from meterhouse.operators.runs import find_state_runs
from meterhouse.operators.sampling import sample_strata
from meterhouse.operators.skew import detect_hot_keys
from meterhouse.session import create_local_dataframe, parallelism
from tests.compare import assert_rows, rows_of


@pytest.mark.parametrize("hot", [None, "key = 0", "true"])
def test_state_runs_are_independent_of_hot_key_splitting(spark, hot):
    rng = random.Random(0)
    start = datetime(2024, 3, 31)
    minute = timedelta(minutes=1)
    ten_ms = timedelta(milliseconds=10)
    timeline_specs = [
        (400, 0.5, minute),
        (900, 0.03, minute),
        (30_000, 0.4, minute),
        (500, 0.0, minute),
    ]
    timeline_specs += [(2000, 0.5, ten_ms), (2000, 0.05, ten_ms)]
    events = {
        (
            key,
            start + rng.randrange(num_steps) * step,
            rng.random() < true_probability,
        ): 1
        + n % 3
        for key, (num_steps, true_probability, step) in enumerate(timeline_specs)
        for n in range(300)
    }
    expected = []
    for key, timeline in groupby(sorted(events), lambda event: event[0]):
        runs = [list(run) for _, run in groupby(timeline, lambda event: event[2])]
        for prev_run, run, next_run in zip([None, *runs], runs, [*runs[1:], None]):
            stats = (run[0][2], run[0][1], run[-1][1], sum(map(events.get, run)))
            expected.append(
                (key, *stats, prev_run and prev_run[0][2], next_run and next_run[0][1])
            )

    schema = {
        "key": "int",
        "timestamp": "timestamp_ntz",
        "state": "boolean",
        "weight": "int",
    }
    df = create_local_dataframe(
        spark, [(*event, weight) for event, weight in events.items()], schema
    )
    assert_rows(find_state_runs(df, ["key"], hot and expr(hot)), expected)


def test_skew_detection_flags_only_hot_keys(spark):
    df = spark.range(90_000).selectExpr("if(id < 60000, -1, id) AS key")
    assert rows_of(df.filter(detect_hot_keys(df, ["key"])).distinct()) == [(-1,)]
    assert detect_hot_keys(df.filter("key >= 0"), ["key"]) is None


@pytest.mark.parametrize("max_sorted", [1_000_000, 3])
def test_median_is_exact_regardless_of_range_narrowing(spark, max_sorted):
    rng = random.Random(0)
    groups = {
        "spread": [rng.gauss(0, 1) * 10 ** rng.randint(-300, 300) for _ in range(501)],
        "tight": [1 + rng.randrange(2000) * 2**-52 for _ in range(500)],
        "ties": [rng.choice([-0.0, 0.0, 2.5]) for _ in range(400)],
        "far apart": [-1.7e308, 1.7e308],
        "tiny": [5e-324, -5e-324, 1e-323],
        None: [-4.0],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = create_local_dataframe(spark, rows, {"name": "string", "value": "double"})
    medians_df = exact_median(df, ["name"], "value", "median", max_sorted)
    assert dict(rows_of(medians_df)) == {
        g: statistics.median(values) for g, values in groups.items()
    }


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000), 300)
    edges = [*zip(chain, chain[1:]), *((5000, n) for n in range(4000, 4400)), (-7, -7)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))

    actual_df = connected_components(
        create_local_dataframe(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    assert_rows(
        actual_df,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


@pytest.mark.parametrize("limit", [10, 0])
def test_key_set_broadcasts_only_within_its_limit(spark, limit, capsys):
    schema = {"day": "string", "id": "bigint"}
    df = create_local_dataframe(
        spark, [("a", 1), ("b", 2), ("b", 2), ("c", None)], schema
    )
    keys = KeySet(create_local_dataframe(spark, [(2,), (3,)], {"id": "bigint"}), limit)

    assert_rows(keys.matching(df), [("b", 2)] * 2)
    unmatched_df = keys.not_matching(df, cluster_by="day")
    assert_rows(unmatched_df, [("a", 1), ("c", None)])
    unmatched_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == bool(limit)


def test_clustering_shuffles_only_unclustered_input(spark):
    num_partitions = 10 * parallelism(spark)
    clustered_df = spark.range(50_000, numPartitions=num_partitions).selectExpr(
        "id div 100 AS day"
    )
    unclustered_df = spark.range(50_000, numPartitions=num_partitions).selectExpr(
        "id % 500 AS day"
    )
    assert cluster_by_column(clustered_df, "day") is clustered_df
    assert cluster_by_column(unclustered_df, "day") is not unclustered_df


def test_sample_has_exact_sizes_and_depends_only_on_rows_and_seed(spark):
    rows = (
        [("big", n) for n in range(2000)]
        + [("big", -1)] * 1001
        + [(None, n) for n in range(11)]
    )
    df = create_local_dataframe(spark, rows, {"stratum": "string", "value": "int"})
    sample_counts = Counter(rows_of(sample_strata(df, ["stratum"], 10, seed=1)))

    sizes = Counter(
        (stratum, weight) for stratum, _, weight in sample_counts.elements()
    )
    assert sizes == {("big", 3001 / 301): 301, (None, 5.5): 2}
    assert Counter(r[:2] for r in sample_counts.elements()) <= Counter(rows)
    assert sample_counts["big", -1, 3001 / 301] in (100, 101, 102)
    shuffled_df = df.orderBy(rand()).repartition(5)
    assert (
        Counter(rows_of(sample_strata(shuffled_df, ["stratum"], 10, seed=1)))
        == sample_counts
    )
    assert Counter(rows_of(sample_strata(df, ["stratum"], 10, seed=2))) != sample_counts


def test_sample_selects_rows_with_equal_probability(spark):
    # Every stratum has the same seven rows, three of them identical. Two are sampled from each.
    rows = [(stratum, max(value, 2)) for stratum in range(3500) for value in range(7)]
    df = create_local_dataframe(spark, rows, {"stratum": "int", "value": "int"})
    sample_counts = Counter(
        value for _, value, _ in rows_of(sample_strata(df, ["stratum"], 5, seed=0))
    )
    assert sample_counts == pytest.approx(
        {2: 3000, 3: 1000, 4: 1000, 5: 1000, 6: 1000}, rel=0.1
    )


def test_large_stratum_sample_has_exact_size_and_proportional_duplicates(spark):
    df = spark.range(300_001).selectExpr(
        "'one' AS stratum", "if(id % 3 = 0, -1, id) AS value"
    )
    sampled_values = [
        value for _, value, _ in rows_of(sample_strata(df, ["stratum"], 100, seed=0))
    ]
    assert len(sampled_values) == 3001 and sampled_values.count(-1) == pytest.approx(
        1000, abs=12
    )
    assert (
        len(set(sampled_values)) == len(sampled_values) - sampled_values.count(-1) + 1
    )


@pytest.mark.parametrize("max_words", [1, 1000])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_words):
    df = spark.range(20_000)
    matched_ids = {
        r.id
        for r in apply_bloom_filter(
            df, "id", df.filter("id < 500"), max_words
        ).collect()
    }
    assert matched_ids >= set(range(500)) and (max_words == 1 or len(matched_ids) < 800)


def test_sample_handles_many_duplicate_rows(spark):
    duplicates_df = spark.range(50_002).selectExpr("'same' AS stratum")
    assert sample_strata(duplicates_df, ["stratum"], 2, seed=0).count() == 25_001

"""Test spelling variant grouping against naive lookups. All words and misspellings are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from meterhouse.llm import spelling
from meterhouse.llm.spelling import group_variants, extract_words
from meterhouse.session import temporary_settings
from meterhouse.storage import ScratchSpace
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, frame, add_conflicting_columns


def create_words_df(spark, words):
    return frame(spark, [(word,) for word in words], "word string")


def grouped(spark, words, **options) -> list[tuple]:
    words_df = add_conflicting_columns(create_words_df(spark, words)).withColumn(
        "n", lit("extra")
    )
    return sorted(map(tuple, group_variants(words_df, **options).collect()))


@pytest.mark.parametrize("bucket_words", [spelling.BUCKET_WORDS, 5])
def test_dense_vocabulary_matches_reference_regardless_of_bucket_size(
    spark, bucket_words
):
    rng = random.Random(0)
    words = [
        "".join(w) for length in range(1, 9) for w in product("aé🙂", repeat=length)
    ]
    occurrences = [
        word for word in words for _ in range(rng.choice([0, 1, 2, 2, 4, 8]))
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 150}
    ):
        actual = grouped(
            spark, occurrences, min_length=1, ratio=2, bucket_words=bucket_words
        )
    assert actual == plain.find_spelling_variants(occurrences, min_length=1, ratio=2)


def test_ties_transitive_variants_and_edge_cases(spark):
    long_word = "ab" * 2000
    counts = {
        "colourful": 200,
        "colorful": 20,
        "colorfull": 2,
        "colorfulls": 20,
        "colorfu": 3,
    }
    counts |= {
        "colorfal": 1,
        "color": 50,
        "": 5,
        None: 5,
        "lonesome": 2,
        long_word: 20,
        long_word[1:]: 2,
    }
    assert grouped(spark, [word for word, n in counts.items() for _ in range(n)]) == [
        (long_word, None, long_word, 20, 1, None),
        (long_word[1:], long_word, long_word, 2, 1, 20),
        ("colorfu", None, "colorfu", 3, 1, None),
        ("colorful", "colourful", "colourful", 20, 3, 200),
        ("colorfull", "colorful", "colourful", 2, 2, 20),
        ("colorfulls", None, "colorfulls", 20, 1, None),
        ("colourful", None, "colourful", 200, 1, None),
        ("lonesome", None, "lonesome", 2, 0, None),
    ]


def test_bucket_size_is_bounded_for_words_with_common_prefix(spark):
    words_df = create_words_df(spark, (f"commonprefix{i:04}" for i in range(3000)))
    with ScratchSpace(spark, "test") as scratch:
        bucketed_df = spelling._bounded_buckets(
            words_df.withColumn("n", lit(2)), 100, scratch
        )
        bucket_sizes_df = bucketed_df.groupBy("start", "width", "outside").count()
        assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 100


def test_extract_words_returns_maximal_runs_and_lowercases_only_ascii(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ÉCOLE×Straße, ab-CDE ŒUVRE"),
        (9, "Long " * 50_000),
    ]
    word_counts_df = (
        extract_words(add_conflicting_columns(frame(spark, rows * 2)), 3)
        .groupBy("doc_id", "word")
        .count()
    )
    assert set(word_counts_df.collect()) == {
        (None, "École×straße", 2),
        (None, "cde", 2),
        (None, "uvre", 2),
        (9, "long", 100_000),
    }


def test_empty_input_and_invalid_ratio(spark):
    assert group_variants(extract_words(frame(spark, []))).collect() == []
    with pytest.raises(ValueError):
        grouped(spark, [], ratio=1)

"""Quality filters that reject short or repetitive texts.

Repeats of any length are detected with a word-level suffix array, which catches both a looping
three-word phrase and a duplicated page. Each rule is evaluated per row, so the corpus is scanned
once with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    greatest,
    lit,
    regexp_count,
    size,
    split,
    try_divide,
    when,
)

from meterhouse.llm.suffixes import find_maximal_repeats
from meterhouse.llm.tables import unused_column_name, with_struct_fields
from meterhouse.llm.tasks import make_arrow_udf, make_struct_array
from meterhouse.llm.words import TokenizedTexts, counts_to_offsets

_SYMBOL = "[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "repeat_chars",
    "n_repeats",
    "longest_repeat",
)


@dataclass(frozen=True)
class Limits:
    """Thresholds for the quality rules.

    Attributes:
        min_words: Minimum word count (base rule).
        max_repeat_percent: Maximum percentage of words covered by repeats (base rule).
        repeat_words: Minimum length of a repeat, in words.
        max_covered: Maximum fraction of word characters covered by repeats.
        max_longest: Maximum length of the longest repeat, in words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_words: int = 8
    max_covered: float = 0.2
    max_longest: int = 200


def apply_rules(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add quality metrics and the ``base_failed`` and ``kept`` flags to each row.

    A text is kept if it passes every rule; otherwise ``failed_rule`` names the first failure.
    Thresholds are inclusive. See ``measure`` for the metric columns and edge cases.
    """
    n_words = col("n_words")
    max_percent = limits.max_repeat_percent
    base_violations = {
        "min_words": n_words < limits.min_words,
        "max_repeat_percent": 100 * col("n_repeat_words") > max_percent * n_words,
    }
    violations = {
        **base_violations,
        "max_covered": col("covered_fraction") > limits.max_covered,
        "max_longest": col("longest_repeat") > limits.max_longest,
    }
    failed_rule = coalesce(
        *(when(condition, name) for name, condition in violations.items())
    )
    return measure(docs, limits.repeat_words).withColumns(
        {
            "base_failed": greatest(*base_violations.values()),
            "kept": failed_rule.isNull(),
            "failed_rule": failed_rule,
        }
    )


def measure(docs: DataFrame, repeat_words: int = 8) -> DataFrame:
    """Add word, symbol and repetition metrics for each text.

    Words are split on ASCII whitespace and compared without normalization. A *repeat* is a sequence
    of at least ``repeat_words`` words that occurs more than once in a text, possibly overlapping.

    * ``n_words`` and ``word_chars``: number of words and total code points in them.
    * ``n_symbols``: number of characters from ``#*$%&|<>``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeats`` and ``longest_repeat``: number of maximal repeats and word count of the longest.
    * ``n_repeat_words``: words covered by any occurrence of a repeat, including the first.
    * ``repeat_chars`` and ``covered_fraction``: code points in those words, as a count and as a
      fraction of ``word_chars``.

    All metrics are 0 for null or empty text. Duplicate rows get identical metrics, ``doc_id`` is
    ignored, and empty input gives empty output. Long texts are not truncated and need about 200
    bytes of memory per word. Existing columns with the same name as a metric are overwritten.
    """
    if repeat_words < 1:
        raise ValueError("a repeat needs at least one word")
    schema = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
    metrics_udf = make_arrow_udf(
        docs.sparkSession, partial(_count_repeats, repeat_words), schema
    )
    text = coalesce("text", lit(""))
    lines_col = unused_column_name(docs)
    covered_fraction = coalesce(try_divide("repeat_chars", "word_chars"), lit(0.0))
    return (
        with_struct_fields(docs, metrics_udf("text"), *_METRIC_COLUMNS)
        .withColumn(lines_col, _non_blank_lines(text))
        .withColumns(
            {
                "n_symbols": regexp_count(text, lit(_SYMBOL)).cast("bigint"),
                "n_dup_lines": (size(lines_col) - size(array_distinct(lines_col))).cast(
                    "bigint"
                ),
                "covered_fraction": covered_fraction,
            }
        )
        .drop(lines_col)
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))


def _count_repeats(repeat_words: int, texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)
    # Build one suffix array per batch, giving each text a disjoint symbol range and end sentinel.
    alphabet_size = len(words.vocabulary) + 1
    row_indices = np.repeat(np.arange(len(texts)), words.counts + 1)
    symbols = row_indices * alphabet_size + np.insert(
        words.codes, words.bounds[1:], alphabet_size - 1
    )
    repeats = find_maximal_repeats(symbols, repeat_words)
    covered = np.delete(repeats.covered, words.bounds[1:] + np.arange(len(texts)))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values)[words.bounds])

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, row_indices[repeats.starts], repeats.lengths)
    return make_struct_array(
        n_words=words.counts,
        word_chars=sum_per_text(word_lengths),
        n_repeat_words=sum_per_text(covered),
        repeat_chars=sum_per_text(word_lengths * covered),
        n_repeats=np.bincount(row_indices[repeats.starts], minlength=len(texts)),
        longest_repeat=longest_repeat,
    )

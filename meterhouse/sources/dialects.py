"""Detect each daily file's CSV dialect from its first lines.

The separator that parses the most sampled lines into the 14 typed columns is chosen, so commas
inside a value do not skew detection. The first line is treated as a header unless it is a valid
row or has a numeric or timestamp field: a malformed first row must not be mistaken for a header.

Detection only determines how a file is parsed. Every line is still validated on read, so a file
that matches no dialect, or switches midway, is rejected like any other with malformed lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    max_by,
    posexplode,
    struct,
)

from meterhouse.functions import records
from meterhouse.functions.records import Dialect
from meterhouse.session import create_local_dataframe

# Candidate separators in tie-breaking order.
SEPARATORS = (",", ";", "\t", "|")
SAMPLED_LINES = 8

_SAMPLE_COLUMNS = {"partition_date": "date", "is_first": "boolean", "line": "string"}


def detect_dialects(
    spark: SparkSession, samples: Mapping[date, Sequence[str]]
) -> dict[date, Dialect]:
    """Detect the dialect of each day's file from its first lines. An empty file has no header."""
    rows = [
        (day, i == 0, line)
        for day, sample in samples.items()
        for i, line in enumerate(sample)
    ]
    scores_df = (
        create_local_dataframe(spark, rows, _SAMPLE_COLUMNS)
        .withColumn("trials", array(*map(_probe_separator, SEPARATORS)))
        .coalesce(1)
        .select(
            "partition_date", "is_first", posexplode("trials").alias("choice", "trial")
        )
        .groupBy("partition_date", "choice")
        .agg(
            count_if("trial.is_row").alias("rows"),
            count_if("trial.splits").alias("splits"),
            bool_or(col("is_first") & col("trial.is_header")).alias("has_header"),
        )
    )
    best_match = max_by(
        struct("choice", "has_header"), struct("rows", "splits", -col("choice"))
    )
    detected = {
        day: Dialect(SEPARATORS[index], has_header, lenient=True)
        for day, (index, has_header) in scores_df.groupBy("partition_date")
        .agg(best_match)
        .collect()
    }
    return {
        day: detected.get(day, Dialect(has_header=False, lenient=True))
        for day in samples
    }


def _probe_separator(separator: str) -> Column:
    """Return a struct of flags describing how a line parses with the given separator."""
    line = col("line")
    dialect = Dialect(separator, lenient=True)
    is_valid_row = records.is_well_formed(line, dialect)
    return struct(
        is_valid_row.alias("is_row"),
        records.has_all_fields(line, dialect).alias("splits"),
        ((line != "") & ~is_valid_row & ~records.has_typed_value(line, dialect)).alias(
            "is_header"
        ),
    )

"""Diagnose data quality issues in source files from their raw text.

These functions take the header and line DataFrames returned by ``Source.text`` for files, or by
``export.read_daily_text`` for an export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    get,
    least,
    lit,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from meterhouse.functions import records
from meterhouse.functions.dates import is_in_dates
from meterhouse.schema import RAW_COLUMNS, SOURCE_COLUMNS
from meterhouse.storage import write_table

# Bit flags for the candidate types in schema inference, narrowest first.
_TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4, "timestamp": 8}


def profile_schemas(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each file's column names and inferred types, and whether each name is as expected.

    Loads map columns by position, so they do not detect renamed or reordered headers. Only lines
    with the same field count as their header are profiled.
    """
    header_names_df = headers_df.filter(col("header") != "").select(
        "partition_date", records.split_fields(col("header")).alias("names")
    )
    columns_df = header_names_df.select(
        "partition_date",
        size("names").alias("width"),
        posexplode("names").alias("place", "column_name"),
    )

    # A column's compatible types are the bitwise AND of its values' type masks.
    value = col("value")
    numeric_mask = (
        when(
            records.matches_type_pattern(value, "bigint"),
            _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
        )
        .when(records.matches_type_pattern(value, "double"), _TYPE_BITS["double"])
        .when(
            records.matches_type_pattern(value, "timestamp_ntz"),
            _TYPE_BITS["timestamp"],
        )
    )
    # Cheap first-character and length checks skip regex matching for most strings.
    starts_like_number = (value >= "-") & (value < ":")
    is_boolean = octet_length(value).between(4, 5) & records.matches_type_pattern(
        value, "boolean"
    )
    type_mask = when(starts_like_number, numeric_mask).when(
        is_boolean, _TYPE_BITS["boolean"]
    )
    join_keys = ["partition_date", "width", "place"]
    value_stats_df = (
        lines_df.select(
            "partition_date", records.split_fields(col("line")).alias("fields")
        )
        .withColumn("width", size("fields"))
        .select(
            "partition_date",
            "width",
            posexplode_outer("fields").alias("place", "value"),
        )
        .filter(value != "")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("value_count"),
            bit_and(coalesce(type_mask, lit(0))).alias("fits"),
        )
    )

    candidate_types = (
        when(col("fits").bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    )
    expected_name = get(lit(list(SOURCE_COLUMNS)), col("place"))
    return columns_df.join(value_stats_df, join_keys, "left").select(
        "partition_date",
        (col("place") + 1).alias("position"),
        nullif(col("column_name"), lit("")).alias("column_name"),
        coalesce(*candidate_types, lit("string")).alias("column_type"),
        coalesce("value_count", lit(0)).alias("value_count"),
        col("column_name").eqNullSafe(expected_name).alias("name_matches"),
    )


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that block a file's load, with the ``reason`` and first ``bad_column``."""
    line = col("line")
    has_all_fields = records.has_all_fields(line)
    return (
        lines_df.filter(~records.is_well_formed(line))
        .withColumn("fields", when(has_all_fields, records.split_fields(line)))
        .select(
            *(name for name in lines_df.columns if name != "line"),
            when(has_all_fields, "bad_value").otherwise("field_count").alias("reason"),
            records.first_invalid_column(col("fields")).alias("bad_column"),
            line,
        )
    )


def quarantine_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Write malformed lines to a quarantine table, overwriting the previous run's output."""
    return write_table(malformed_lines(lines_df), path)


def compare_with_stored(
    headers_df: DataFrame, lines_df: DataFrame, raw_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Reconcile each ledger day's readable file against its stored rows, counting duplicates.

    A corrected row counts as one added and one removed. Days that differ need a forced reload.
    """
    loaded_days_df = ledger_df.select("partition_date")
    line = col("line")
    malformed_df = lines_df.join(loaded_days_df, "partition_date", "left_semi").filter(
        ~records.is_well_formed(line)
    )
    readable_df = (
        headers_df.filter(records.has_all_fields(col("header")))
        .join(loaded_days_df, "partition_date", "left_semi")
        .join(
            malformed_df.select("partition_date").distinct(),
            "partition_date",
            "left_anti",
        )
    )
    # Collect the dates into a literal filter so both scans are pruned to those days.
    date_filter = is_in_dates(
        "partition_date", {row.partition_date for row in readable_df.collect()}
    )

    source_df = lines_df.filter(date_filter).select(
        records.parse(line).alias("row"), "partition_date"
    )
    row_counts_df = (
        source_df.selectExpr("row.*", "partition_date", "1 AS in_file", "0 AS stored")
        .unionByName(
            raw_df.filter(date_filter).selectExpr(
                *RAW_COLUMNS, "0 AS in_file", "1 AS stored"
            )
        )
        .groupBy(*RAW_COLUMNS)
        .agg(F.sum("in_file").alias("in_file"), F.sum("stored").alias("stored"))
    )
    zero_counts_df = headers_df.filter(date_filter).selectExpr(
        "partition_date", "0 AS in_file", "0 AS stored"
    )
    unchanged_count = least("in_file", "stored")
    return (
        row_counts_df.select(*zero_counts_df.columns)
        .unionByName(zero_counts_df)
        .groupBy("partition_date")
        .agg(
            F.sum(unchanged_count).alias("unchanged_rows"),
            F.sum(col("in_file") - unchanged_count).alias("added_rows"),
            F.sum(col("stored") - unchanged_count).alias("removed_rows"),
        )
        .withColumn("needs_reload", col("added_rows") + col("removed_rows") > 0)
    )

"""Raw data profiling: column statistics, spelling variants and arrival delays."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    datediff,
    desc,
    first,
    lit,
    row_number,
    when,
)

from meterhouse.functions.dates import operation_date
from meterhouse.functions.text import folded
from meterhouse.schema import SOURCE_COLUMNS
from meterhouse.session import create_local_dataframe

_CODED_COLUMNS = (
    "region",
    "service_tier",
    "operation_type",
    "resource_type",
    "currency",
)


def region_profile(df: DataFrame) -> DataFrame:
    """Summarize rows and usage per region, ranking the highest usage first.

    Usage keeps the source's negative sign. Totals mix currencies, so they are for profiling only
    and are not monetary amounts.
    """
    usage_window = Window.orderBy(
        asc_nulls_last("total_credit_usage"), asc_nulls_last("region")
    )
    return (
        df.groupBy("region")
        .agg(
            count("*").alias("row_count"),
            F.round(F.sum("credit_usage"), 2).alias("total_credit_usage"),
            F.round(avg("credit_usage"), 4).alias("avg_credit_usage"),
        )
        .withColumn("position", row_number().over(usage_window))
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile source columns: null count, exact distinct count, top value count and max length.

    Columns of the same type are profiled together, so each is read once and none is cast to string.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in SOURCE_COLUMNS.items():
        columns_by_type.setdefault(
            "bigint" if dtype in ("int", "boolean") else dtype, []
        ).append(name)
    profiles = (
        _profile_values(raw, column_names, dtype)
        for dtype, column_names in columns_by_type.items()
    )
    column_names = create_local_dataframe(
        raw.sparkSession,
        enumerate(SOURCE_COLUMNS),
        {"place": "int", "column_name": "string"},
    )
    return (
        column_names.join(reduce(DataFrame.unionByName, profiles), "place", "left")
        .drop("place")
        .fillna(0, ["row_count", "null_count", "distinct_count", "top_value_rows"])
    )


def _profile_values(
    raw: DataFrame, column_names: Sequence[str], dtype: str
) -> DataFrame:
    ordinals = {name: ordinal for ordinal, name in enumerate(SOURCE_COLUMNS)}
    stack_args = ", ".join(
        f"{ordinals[name]}, CAST(`{name}` AS {dtype})" for name in column_names
    )
    value, row_count = col("value"), col("count")
    length = F.length(value) if dtype == "string" else lit(None).cast("int")
    return (
        raw.selectExpr(f"stack({len(column_names)}, {stack_args}) AS (place, value)")
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), row_count)).alias("top_value_rows"),
            F.max(length).alias("max_length"),
        )
    )


def spelling_variants(
    raw: DataFrame, columns: Sequence[str] = _CODED_COLUMNS
) -> DataFrame:
    """Find values that differ from the most common spelling only in case, padding or accent form.

    The marts compare strings exactly, so each variant produces separate mart rows.
    """
    spelling_counts = (
        raw.groupBy(*columns)
        .count()
        .unpivot("count", list(columns), "column_name", "spelling")
        .filter(col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("folded", folded(col("spelling")))
    )
    variant_window = Window.partitionBy("column_name", "folded")
    frequency_window = variant_window.orderBy(desc("row_count"), "spelling")
    return spelling_counts.select(
        "column_name",
        "spelling",
        first("spelling").over(frequency_window).alias("usual_spelling"),
        "row_count",
        first("row_count").over(frequency_window).alias("usual_rows"),
    ).filter(col("spelling") != col("usual_spelling"))


def arrival_delays(raw: DataFrame) -> DataFrame:
    """Count rows per region and arrival delay in days, with the cumulative share at each delay."""
    region_window = Window.partitionBy("region")
    cumulative_count = F.sum("row_count").over(region_window.orderBy("delay_days"))
    return (
        raw.filter(col("timestamp").isNotNull())
        .groupBy(
            "region", datediff("partition_date", operation_date()).alias("delay_days")
        )
        .agg(count("*").alias("row_count"))
        .withColumn(
            "arrived_share", cumulative_count / F.sum("row_count").over(region_window)
        )
    )

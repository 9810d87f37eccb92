"""Date expressions and calendar utilities for billing rows.

Each row has three dates, which often differ: the date of its timestamp (the *operation date*),
its source file's date (``partition_date``) and its year, month and day columns (the *labels*).
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    hour,
    lit,
    make_date,
    timestamp_add,
    trunc,
    when,
)


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from start to end inclusive, or an empty list if end is before start."""
    return [
        date.fromordinal(ordinal)
        for ordinal in range(start.toordinal(), end.toordinal() + 1)
    ]


def date_spine(spark: SparkSession, start: date, end: date, column: str) -> DataFrame:
    """Return a single-column DataFrame of the dates from start to end inclusive."""
    offsets = spark.range(0, max((end - start).days + 1, 0), numPartitions=1)
    return offsets.select(
        date_add(date_literal(start), col("id").cast("int")).alias(column)
    )


def date_literal(day: date | None) -> Column:
    return lit(day and day.isoformat()).cast("date")


def is_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Check whether a date column is in ``dates``. Null matches None; the result is never null."""
    return expr(is_in_dates_sql(column, dates))


def is_in_dates_sql(column: str, dates: Collection[date | None]) -> str:
    """Return the ``is_in_dates`` predicate as a SQL string."""
    literals = ", ".join(f"DATE'{day}'" for day in sorted(filter(None, dates)))
    predicate = (
        f"`{column}` IS NOT NULL AND `{column}` IN ({literals})"
        if literals
        else "false"
    )
    return f"`{column}` IS NULL OR {predicate}" if None in dates else predicate


def distinct_dates(df: DataFrame, column: str) -> set[date | None]:
    """Collect a date column's distinct values. Cardinality stays low regardless of row count."""
    return {row[0] for row in df.select(column).distinct().collect()}


def operation_date() -> Column:
    return col("timestamp").cast("date")


def operation_month() -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(operation_date(), "month")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the hour.

    Avoids ``date_trunc``, which uses the session time zone and shifts hours at DST transitions.
    """
    midnight = col(column).cast("date").cast("timestamp_ntz")
    return timestamp_add("HOUR", hour(column), midnight)


def operation_date_between(start: date, end: date) -> Column:
    """Build an inclusive operation date filter that can be pushed down to the Parquet scan."""
    lower_bound = date_literal(start).cast("timestamp_ntz")
    upper_bound = date_literal(end + timedelta(days=1)).cast("timestamp_ntz")
    return (col("timestamp") >= lower_bound) & (col("timestamp") < upper_bound)


def labels_match_partition() -> Column:
    """Check whether the labels match ``partition_date``; false if any label is null."""
    return expr(
        "year <=> year(partition_date) AND month <=> month(partition_date)"
        " AND day <=> day(partition_date)"
    )


def stray_label() -> Column:
    """Return the labels as a YYYYMMDD integer if they differ from ``partition_date``, else null."""
    return when(~labels_match_partition(), expr("year * 10000L + month * 100L + day"))


def encode_date_label(day: date) -> int:
    """Encode a date as a YYYYMMDD integer, the format used by ``stray_label``."""
    return day.year * 10000 + day.month * 100 + day.day


def labels_match_dates(dates: Collection[date]) -> Column:
    """Check whether the labels match any of ``dates``; false if any label is null.

    The predicate uses plain comparisons, grouped by month, so that Parquet statistics can be
    used to skip the row groups of all other dates.
    """
    days_by_month: dict[tuple[int, int], list[str]] = {}
    for day in sorted(dates):
        days_by_month.setdefault((day.year, day.month), []).append(str(day.day))
    predicates = [
        f"year <=> {year} AND month <=> {month} AND day IS NOT NULL AND day IN ({', '.join(days)})"
        for (year, month), days in days_by_month.items()
    ]
    return expr(" OR ".join(predicates) or "false")


def labels_match_dates_after(dates: Collection[date], than: Column) -> Column:
    """Check whether the labels form a date that is in ``dates`` and is after ``than``."""
    is_later = make_date("year", "month", "day") > than
    return when(labels_match_dates(dates), is_later).otherwise(False)

"""Source path layout: daily files are stored at ``year=YYYY/month=MM/day=DD/billing.csv``.

Paths that do not match, such as an unpadded month or a ``.tmp`` file, are never loaded.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    expr,
    format_string,
    lit,
    month,
    regexp_replace,
    when,
    year,
)

from meterhouse.functions.dates import date_spine

FILE_NAME = "billing.csv"
DAILY_GLOB = f"year=*/month=*/day=*/{FILE_NAME}"

_TEMPLATE = f"year=%04d/month=%02d/day=%02d/{FILE_NAME}"
_PATTERN = (
    rf"year=([0-9]{{4}})/month=([0-9]{{2}})/day=([0-9]{{2}})/{re.escape(FILE_NAME)}"
)


def daily_path(day: date) -> str:
    return _TEMPLATE % (day.year, day.month, day.day)


def parse_partition_date(path: str) -> date | None:
    """Parse the partition date from a source-relative path, or return None if it is invalid."""
    match = re.fullmatch(_PATTERN, path)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def parse_partition_date_column(path: Column) -> Column:
    """Column expression equivalent of ``parse_partition_date``."""
    iso_date = regexp_replace(path, _PATTERN, "$1-$2-$3")
    return when(path.rlike(rf"^(?!year=0000){_PATTERN}\z"), iso_date.try_cast("date"))


def build_path_label_exprs(path_expr: str) -> dict[str, str]:
    """Build SQL expressions for the zero-padded year, month and day in a daily file's full path.

    Each value is extracted at a fixed byte offset from the end, which avoids a string search.
    """
    sample_path = daily_path(date.min)
    return {
        name: f"CAST(substring(CAST({path_expr} AS binary), {start}, {width}) AS string)"
        for name, width in (("year", 4), ("month", 2), ("day", 2))
        for start in [
            sample_path.index(f"{name}=") + len(f"{name}=") - len(sample_path)
        ]
    }


def extract_path_date(path_expr: str) -> Column:
    """Extract a daily file's date, given a SQL expression for its full path."""
    parts = (
        f"CAST({part} AS int)" for part in build_path_label_exprs(path_expr).values()
    )
    return expr(f"make_date({', '.join(parts)})")


def build_manifest(
    spark: SparkSession, base_url: str, start: date, end: date
) -> DataFrame:
    """Generate each day's ``partition_date``, ``path`` and ``url`` without listing files."""
    day = col("partition_date")
    path = format_string(_TEMPLATE, year(day), month(day), dayofmonth(day))
    url = concat(lit(base_url.rstrip("/") + "/"), path)
    return date_spine(spark, start, end, "partition_date").select(
        day, path.alias("path"), url.alias("url")
    )

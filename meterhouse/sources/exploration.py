"""Profile a source before loading from it. No results are persisted."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    expr,
    format_string,
    lit,
    month,
    year,
)

from meterhouse.functions.dates import date_range, labels_match_partition
from meterhouse.functions.records import PARSER_OPTIONS
from meterhouse.quality.profiles import region_profile
from meterhouse.schema import LABEL_COLUMNS
from meterhouse.sources import layout
from meterhouse.sources.daily_files import Source


@dataclass(frozen=True)
class SourceProfile:
    """A summary of the readable files in a date range.

    Attributes:
        first_file_rows: Row count of the first day's file, or 0 if it is missing or unreadable.
        window_rows: Total row count of all readable files.
        sample: An arbitrary row, or None if there are no rows.
        schema: The inferred schema of the first readable file.
        schema_from_path: The same schema with year, month and day read as strings from the path.
        regions: Usage per region, in descending order.
    """

    first_file_rows: int
    window_rows: int
    sample: dict | None
    schema: dict[str, str]
    schema_from_path: dict[str, str]
    regions: DataFrame

    def describe(self) -> str:
        return "\n".join(
            [
                f"rows in the first file: {self.first_file_rows}",
                f"rows in all files: {self.window_rows}",
                f"one row: {self.sample}",
                f"schema, labels from the file: {self.schema}",
                f"schema, labels from the path: {self.schema_from_path}",
            ]
        )

    def regions_with_counts(self) -> DataFrame:
        counts = {
            "first_file_rows": self.first_file_rows,
            "week_rows": self.window_rows,
        }
        return self.regions.withColumns(
            {k: lit(v).cast("bigint") for k, v in counts.items()}
        )


def explore(source: Source, start: date, end: date) -> SourceProfile:
    """Profile a short date range: row counts, a sample row, schemas and usage by region."""
    row_counts = {
        c.day: c.data_lines for c in source.check(date_range(start, end)) if c.readable
    }
    df = source.read(row_counts)
    sample = df.drop("partition_date").head()
    schema, schema_from_path = (
        infer_schemas(source, min(row_counts)) if row_counts else ({}, {})
    )
    return SourceProfile(
        first_file_rows=row_counts.get(start, 0),
        window_rows=sum(row_counts.values()),
        sample=sample and sample.asDict(),
        schema=schema,
        schema_from_path=schema_from_path,
        regions=region_profile(df),
    )


def infer_schemas(source: Source, day: date) -> tuple[dict[str, str], dict[str, str]]:
    """Return a file's inferred schema, and a variant with year, month and day from the path."""
    path = source.path(day)
    df = source.spark.read.options(**PARSER_OPTIONS).csv(
        path, header=True, inferSchema=True
    )
    path_labels = {
        name: expr(sql)
        for name, sql in layout.build_path_label_exprs("_metadata.file_path").items()
    }
    return dict(df.dtypes), dict(df.withColumns(path_labels).dtypes)


def compare_path_with_labels(source: Source, days: Collection[date]) -> DataFrame:
    """Count rows by path date and year/month/day columns, and flag whether the two match.

    Where they differ, a reader that takes year, month and day from the path changes the data.
    """
    day = col("partition_date")
    formats = {"year": "%04d", "month": "%02d", "day": "%02d"}
    date_parts = {"year": year(day), "month": month(day), "day": dayofmonth(day)}
    return (
        source.read(days)
        .groupBy(day, *LABEL_COLUMNS)
        .agg(count("*").alias("row_count"))
        .select(
            *(
                format_string(formats[name], date_parts[name]).alias(f"path_{name}")
                for name in date_parts
            ),
            *LABEL_COLUMNS,
            "row_count",
            labels_match_partition().alias("agrees"),
        )
    )

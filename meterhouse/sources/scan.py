"""Validate and parse the lines of daily files in a single pass.

A task cannot identify the first line of a file, so headers are processed like any other line and
then subtracted from the results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from meterhouse.functions import records
from meterhouse.functions.records import STANDARD_DIALECT, Dialect
from meterhouse.schema import RAW_COLUMNS, SOURCE_COLUMNS, cast_expressions
from meterhouse.session import listing_in_one_wave, create_local_dataframe
from meterhouse.sources import layout

_LINE_COLUMNS = {"partition_date": "date", "line": "string"}


@dataclass(frozen=True)
class FileCheck:
    """Validation result for one day. The counts are None if there is no file to read."""

    day: date
    data_lines: int | None = None
    malformed_lines: int | None = None
    problem: str | None = None

    @property
    def found(self) -> bool:
        return self.data_lines is not None

    @property
    def readable(self) -> bool:
        return self.problem is None


class ReadableFile(NamedTuple):
    """A daily file at a path Spark can read. The header is empty if its dialect has none."""

    day: date
    path: str
    dialect: Dialect
    header: str


class Scan:
    """Reads a set of daily files and validates each one from its line counts.

    Args:
        problems: The failure reason for each date that has no file to read.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[ReadableFile],
        problems: Mapping[date, str],
    ) -> None:
        self._spark = spark
        self.files = files
        self._problems = problems

    def lines(self) -> DataFrame:
        """Parse each non-empty line into a raw row, or flag it as ``malformed``."""
        dfs = (
            _parse_lines(self._text(files), dialect)
            for dialect, files in self._by_dialect()
        )
        return reduce(DataFrame.union, dfs)

    def header_rows(self) -> DataFrame | None:
        """Return the rows of ``lines`` parsed from headers, or None if no header parses as data."""
        if not any(header.parses for header in self._headers.values()):
            return None
        dfs = (
            _parse_lines(self._first(files), dialect)
            for dialect, files in self._by_dialect()
        )
        return reduce(DataFrame.union, dfs).filter(~col("malformed"))

    def text(self) -> tuple[DataFrame, DataFrame]:
        """Return each file's ``header`` and the non-empty ``line`` rows that follow it."""
        headers_df = self._first(self.files)
        lines_df = self._text(self.files)
        # A data line can be identical to the header, so remove only one occurrence per file.
        matches_header = col("line").isin("", *{file.header for file in self.files})
        repeated_headers_df = lines_df.filter(matches_header).exceptAll(headers_df)
        data_df = lines_df.filter(~matches_header).unionByName(repeated_headers_df)
        return headers_df.withColumnRenamed("line", "header"), data_df

    def count_lines(self) -> tuple[dict[date, int], dict[date, int]]:
        """Count total and malformed lines per date for ``checks``, without parsing them."""
        dfs = (
            self._text(files).withColumn(
                "bad", ~records.is_well_formed(col("line"), dialect)
            )
            for dialect, files in self._by_dialect()
        )
        per_file = reduce(DataFrame.union, dfs).groupBy("partition_date")
        counts = per_file.agg(count("*"), count_if("bad")).collect()
        return {day: total for day, total, _ in counts}, {
            day: bad for day, _, bad in counts
        }

    def checks(
        self, totals: Mapping[date, int], malformed: Mapping[date, int]
    ) -> list[FileCheck]:
        """Build validation results from the total and malformed line counts, sorted by date."""

        def check_file(file: ReadableFile) -> FileCheck:
            header = self._headers[file.day]
            header_counted = file.header != ""
            data_count = totals.get(file.day, 0) - header_counted
            bad_count = malformed.get(file.day, 0) - (
                header_counted and not header.parses
            )
            if file.dialect.has_header and not header.fits:
                problem = f"the header does not have {len(SOURCE_COLUMNS)} fields"
            else:
                problem = (
                    f"{bad_count} of {data_count} lines are malformed"
                    if bad_count
                    else None
                )
            return FileCheck(file.day, data_count, bad_count, problem)

        unreadable = (
            FileCheck(day, problem=problem) for day, problem in self._problems.items()
        )
        return sorted(
            [*unreadable, *map(check_file, self.files)], key=lambda check: check.day
        )

    @cached_property
    def _headers(self) -> dict[date, Row]:
        """Header checks by date: ``fits`` (expected field count) and ``parses`` (valid as data)."""
        line, header_checks = col("line"), {}
        for dialect, files in self._by_dialect():
            fits = records.has_all_fields(line, dialect).alias("fits")
            parses = records.is_well_formed(line, dialect).alias("parses")
            headers = (
                self._first(files).select("partition_date", fits, parses).collect()
            )
            header_checks.update({header.partition_date: header for header in headers})
        return header_checks

    def _by_dialect(self) -> list[tuple[Dialect, list[ReadableFile]]]:
        """Group the files by CSV dialect so that each dialect needs only one scan."""
        groups: dict[Dialect, list[ReadableFile]] = {}
        for file in self.files:
            groups.setdefault(file.dialect, []).append(file)
        return list(groups.items()) or [(STANDARD_DIALECT, [])]

    def _first(self, files: Sequence[ReadableFile]) -> DataFrame:
        return create_local_dataframe(
            self._spark, [(file.day, file.header) for file in files], _LINE_COLUMNS
        )

    def _text(self, files: Sequence[ReadableFile]) -> DataFrame:
        if not files:
            return create_local_dataframe(self._spark, [], _LINE_COLUMNS)
        with listing_in_one_wave(self._spark):
            df = self._spark.read.text([file.path for file in files])
        return df.select(_extract_file_date(), col("value").alias("line")).filter(
            col("line") != ""
        )


def _extract_file_date() -> Column:
    return layout.extract_path_date("_metadata.file_path").alias("partition_date")


def _parse_lines(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    line = col("line")
    row = when(
        records.is_well_formed(line, dialect), records.parse(line, dialect)
    ).alias("row")
    parsed_df = lines_df.select("partition_date", row)
    flattened_df = parsed_df.selectExpr(
        "row.*", "partition_date", "row IS NULL AS malformed"
    )
    return flattened_df.selectExpr(*cast_expressions(RAW_COLUMNS), "malformed")

"""Discover and validate the source's daily CSV files, and read them as typed rows.

A file is *readable* if its header has 14 fields and none of its lines is malformed. Files are
validated in one pass over their raw text, so a bad value in any column rejects only that day's
file. Large files are split across tasks for both validation and reading.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterhouse.functions import records
from meterhouse.functions.records import STANDARD_DIALECT
from meterhouse.schema import SOURCE_COLUMNS, to_ddl
from meterhouse.session import in_parallel, listing_in_one_wave, create_local_dataframe
from meterhouse.sources import dialects, layout
from meterhouse.sources.fetch import fetch, is_http_url, probe
from meterhouse.sources.scan import FileCheck, ReadableFile, Scan
from meterhouse.storage import FileSystem, join, work_folder

_FILE_NOT_FOUND_MESSAGE = "no such file"


class DailyFile(NamedTuple):
    """Metadata for a daily file: its size and version if known, or why it is unavailable."""

    day: date
    size: int | None = 0
    problem: str | None = None
    version: str | None = None


def read_daily_files(
    spark: SparkSession, paths: str | Sequence[str], labels_from_path: bool = False
) -> DataFrame:
    """Read one or more validated daily files as typed rows with each file's ``partition_date``.

    Fields are mapped to columns by position, regardless of the header names.

    Args:
        labels_from_path: Replace the file's numeric year, month and day with strings from the
            path, as a reader that relies on partition directory names would.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if paths:
        reader = spark.read.schema(to_ddl(SOURCE_COLUMNS)).options(
            **records.PARSER_OPTIONS
        )
        with listing_in_one_wave(spark):
            df = reader.csv(paths, header=True, mode="FAILFAST")
        path_expr = "_metadata.file_path"
    else:
        df, path_expr = (
            create_local_dataframe(spark, [], SOURCE_COLUMNS),
            "CAST(NULL AS string)",
        )
    columns = {"partition_date": layout.extract_path_date(path_expr)}
    if labels_from_path:
        columns.update(
            {
                name: expr(sql)
                for name, sql in layout.build_path_label_exprs(path_expr).items()
            }
        )
    return df.withColumns(columns)


class Source:
    """A directory or base URL with one CSV file per day.

    Args:
        location: Root path or URL of the files. Files at an ``http(s)`` URL are first copied to
            ``landing``; any other location is read in place.
        public_url: The URL to record in the ledger, if different from ``location``.
        landing: Shared storage for fetched files. Defaults to a temporary directory that lasts
            until the application ends.
        any_dialect: Detect each file's delimiter, header and value formats during loading and
            validation (see ``dialects``) instead of requiring the standard format.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        public_url: str | None = None,
        landing: str | None = None,
        any_dialect: bool = False,
    ) -> None:
        self.spark = spark
        self.location = location
        self.public_url = public_url or location
        self.any_dialect = any_dialect
        self._fetches = bool(landing) or is_http_url(location)
        self.folder = (
            (landing or work_folder(spark, "landing")) if self._fetches else location
        )
        self._files = FileSystem(spark, self.folder)

    def url(self, day: date) -> str:
        return join(self.public_url, layout.daily_path(day))

    def path(self, day: date) -> str:
        """Return the path from which Spark reads the day's file."""
        return join(self.folder, layout.daily_path(day))

    def list_days(self) -> list[date]:
        """List the days that have a file. Requires a listable source; loads never need this."""
        matches = FileSystem(self.spark, self.location).glob(
            join(self.location, layout.DAILY_GLOB)
        )
        days = (
            layout.parse_partition_date("/".join(match.split("/")[-4:]))
            for match in matches
        )
        return sorted(filter(None, days))

    def find(self, days: Iterable[date]) -> list[DailyFile]:
        """Return each day's file metadata in date order, without reading or copying files."""
        days = sorted(set(days))
        if not (self._fetches and days):
            return in_parallel(self.spark, self._find_in_place, days)
        return sorted(
            (
                DailyFile(row.partition_date, row.byte_count, version=row.version)
                if row.status == "found"
                else DailyFile(
                    row.partition_date, problem=_format_fetch_error(row.error)
                )
            )
            for row in probe(self._manifest(days)).collect()
        )

    def scan(self, files: Sequence[DailyFile]) -> Scan:
        """Open the available files, first fetching them to the landing directory if needed."""
        errors = {file.day: file.problem for file in files if file.problem}
        days = [file.day for file in files if not file.problem]
        if self._fetches and days:
            failed_df = fetch(self._manifest(days), self.folder).filter(
                "status != 'fetched'"
            )
            errors |= {
                row.partition_date: _format_fetch_error(row.error)
                for row in failed_df.collect()
            }
        samples = {}
        sample_size = dialects.SAMPLED_LINES if self.any_dialect else 1

        def read_sample(day: date) -> None:
            try:
                samples[day] = self._files.first_lines(self.path(day), sample_size)
            except Py4JJavaError as error:
                errors[day] = _format_open_error(error)

        in_parallel(self.spark, read_sample, [day for day in days if day not in errors])
        dialect_by_day = (
            dialects.detect_dialects(self.spark, samples) if self.any_dialect else {}
        )
        opened_files = []
        for day, sample in sorted(samples.items()):
            dialect = dialect_by_day.get(day, STANDARD_DIALECT)
            header = sample[0] if sample and dialect.has_header else ""
            opened_files.append(ReadableFile(day, self.path(day), dialect, header))
        return Scan(self.spark, opened_files, errors)

    def check(self, days: Iterable[date]) -> list[FileCheck]:
        """Return validation results in date order. Invalid files are reported without raising."""
        scan = self.scan(self.find(days))
        return scan.checks(*scan.count_lines())

    def readable_days(self, days: Iterable[date]) -> list[date]:
        return [check.day for check in self.check(days) if check.readable]

    def read(self, days: Collection[date], labels_from_path: bool = False) -> DataFrame:
        """Read typed rows for days already validated as readable in the standard format."""
        paths = [self.path(day) for day in sorted(days)]
        return read_daily_files(self.spark, paths, labels_from_path)

    def text(self, days: Iterable[date]) -> tuple[DataFrame, DataFrame]:
        """Return the ``header`` rows and non-empty data ``line`` rows of the available files."""
        return self.scan(self.find(days)).text()

    def _find_in_place(self, day: date) -> DailyFile:
        try:
            if self._files.is_file(self.path(day)):
                size, mtime = self._files.size_and_time(self.path(day))
                return DailyFile(
                    day, size, version=f"{size} {mtime}" if mtime else None
                )
        except Py4JJavaError as error:
            return DailyFile(day, problem=_format_open_error(error))
        return DailyFile(day, problem=_FILE_NOT_FOUND_MESSAGE)

    def _manifest(self, days: Sequence[date]) -> DataFrame:
        base_url = self.location
        if not is_http_url(base_url):
            base_url = FileSystem(self.spark, base_url).url(base_url)
        rows = [
            (day, layout.daily_path(day), join(base_url, layout.daily_path(day)))
            for day in days
        ]
        columns = {"partition_date": "date", "path": "string", "url": "string"}
        return create_local_dataframe(self.spark, rows, columns)


def _format_fetch_error(error: str | None) -> str:
    return f"cannot fetch the file: {error}" if error else _FILE_NOT_FOUND_MESSAGE


def _format_open_error(error: Py4JJavaError) -> str:
    return f"cannot open the file: {error.java_exception.getMessage()}"

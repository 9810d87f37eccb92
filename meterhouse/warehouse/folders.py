"""Read and write a single table's Parquet folder.

Stored rows are only ever deleted by an overwrite through Spark's writer, even when no new rows
replace them.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.functions.dates import is_in_dates
from meterhouse.schema import Columns, conform_to_schema, to_ddl
from meterhouse.session import (
    in_parallel,
    listing_in_one_wave,
    create_local_dataframe,
    parallelism,
    small_tasks,
)
from meterhouse.storage import FileSystem, join, create_overwrite_writer
from meterhouse.warehouse.tables import Table

# Parquet summary file, which lets Spark infer the schema even when the folder has no rows. It is
# present in a stored table only while the folder is in a consistent state.
SCHEMA_FILE = "_common_metadata"

# The folder name under which Spark stores a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PENDING_SCHEMA_NAME = "_changing"
_WRITE_ID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?=[^/]*$)")
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def create_empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    return create_local_dataframe(spark, [], columns)


def read_folder(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a Parquet file or folder, partitioned or not, with the given schema."""
    with listing_in_one_wave(spark):
        return conform_to_schema(
            spark.read.schema(to_ddl(columns)).parquet(path), columns
        )


class TableFolder:
    """A table's folder, in either the warehouse or a staging folder."""

    def __init__(
        self, spark: SparkSession, fs: FileSystem, parent: str, table: Table
    ) -> None:
        self._spark = spark
        self._files = fs
        self._table = table
        self.path = join(parent, table.name)

    def is_empty(self) -> bool:
        return not self._entries()

    def has_any(self, dates: Collection[date | None] | None) -> bool:
        """Check whether a partition exists for any of ``dates``, or for any date at all if None."""
        return (
            not self.is_empty()
            if dates is None
            else bool(self.dates_with_folders(dates))
        )

    def dates_with_folders(self, dates: Collection[date | None]) -> set[date | None]:
        entries = self._entries()
        return {day for day in dates if self._partition_name(day) in entries}

    def read(self, dates: Collection[date | None] | None = None) -> DataFrame:
        """Read the whole table, or only the given dates without listing other partitions' files."""
        table = self._table
        if dates is not None and table.partitioned:
            return self._read_partitions(dates)
        if not self._files.exists(self.path):
            return create_empty_dataframe(self._spark, table.columns)
        df = read_folder(self._spark, self.path, table.columns)
        return df if dates is None else df.where(is_in_dates(table.date_column, dates))

    def write(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        if self._table.partitioned:
            # Keep tasks small, since each sorts all its rows by date before writing any.
            with small_tasks(df.sparkSession):
                create_overwrite_writer(self._spread(df)).partitionBy(
                    self._table.date_column
                ).parquet(self.path)
        else:
            create_overwrite_writer(df).parquet(self.path)

    def empty(self, dates: Collection[date | None] | None) -> None:
        """Truncate the given partitions, or the whole table, with a single overwrite job."""
        if dates is None or self._entries() <= set(map(self._partition_name, dates)):
            # A partitioned write of zero rows produces no files, not even an empty one.
            empty_df = self._spark.sql("SELECT 0 AS value, 0 AS part WHERE false")
            create_overwrite_writer(empty_df).option(
                _SUCCESS_MARKER, False
            ).partitionBy("part").parquet(self.path)
        elif stored_dates := self.dates_with_folders(dates):
            self._empty_partitions(stored_dates)

    def take_files(
        self, source: TableFolder, dates: Collection[date] | None = None
    ) -> None:
        """Move files here from a folder with the same layout, optionally only for some dates."""

        def move_entry(name: str) -> None:
            self._files.move_into_place(join(source.path, name), join(self.path, name))

        names = source._entries()
        if dates is not None:
            names &= set(map(self._partition_name, dates))
        self._files.make_folder(self.path)
        in_parallel(self._spark, move_entry, names)

    def write_ids(self) -> tuple[str, ...]:
        """Return the distinct write job UUIDs that Spark embeds in the data file names."""
        pattern = join(self.path, "*/part-*" if self._table.partitioned else "part-*")
        return tuple(
            sorted({_WRITE_ID.search(path)[0] for path in self._files.glob(pattern)})
        )

    def write_schema(self, name: str = SCHEMA_FILE) -> None:
        """Write the schema file next to the data, for readers that do not specify a schema."""
        buffer = pa.BufferOutputStream()
        pq.write_metadata(
            to_arrow_schema(StructType.fromDDL(to_ddl(self._table.columns))), buffer
        )
        self._files.write_bytes(join(self.path, name), buffer.getvalue().to_pybytes())

    def keep_schema(self) -> None:
        """Publish the schema file atomically if it does not already exist."""
        if not self._files.exists(join(self.path, SCHEMA_FILE)):
            self.write_schema(_PENDING_SCHEMA_NAME)
            self._files.rename(
                join(self.path, _PENDING_SCHEMA_NAME), join(self.path, SCHEMA_FILE)
            )

    def withdraw_schema(self) -> None:
        """Hide the schema file to mark the folder as incomplete until ``keep_schema`` is called."""
        if self._files.exists(join(self.path, SCHEMA_FILE)):
            self._files.rename(
                join(self.path, SCHEMA_FILE), join(self.path, _PENDING_SCHEMA_NAME)
            )

    def _empty_partitions(self, dates: Collection[date | None]) -> None:
        """Drop partitions by overwriting each with an empty placeholder file.

        A dynamic overwrite replaces only the partitions it writes to, so each gets a single null.
        In CSV this produces a zero-byte file, which Spark's readers skip. The placeholder files
        and the folders created by the overwrite are then deleted.
        """
        column = self._table.date_column
        placeholder_df = create_local_dataframe(
            self._spark, [(day,) for day in dates], {column: "date"}
        )
        (
            create_overwrite_writer(
                placeholder_df.selectExpr(column, "CAST(NULL AS string) AS blank")
            )
            .options(partitionOverwriteMode="dynamic", **{_SUCCESS_MARKER: False})
            .partitionBy(column)
            .csv(self.path, compression="none")
        )

        def remove_partition(partition_path: str) -> None:
            for placeholder_path in self._files.glob(
                join(partition_path, "part-*.csv")
            ):
                self._files.remove(placeholder_path)
            self._files.remove(partition_path, with_contents=False)

        in_parallel(self._spark, remove_partition, self._partition_paths(dates))

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition a summary table by date so its many small files are written in parallel."""
        if self._table.bulk:
            return df
        return df.repartition(parallelism(self._spark), self._table.date_column)

    def _read_partitions(self, dates: Collection[date | None]) -> DataFrame:
        paths = self._partition_paths(dates)
        columns = self._table.columns
        if not paths:
            return create_empty_dataframe(self._spark, columns)
        reader = self._spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        with listing_in_one_wave(self._spark):
            return conform_to_schema(reader.parquet(*paths), columns)

    def _entries(self) -> set[str]:
        """Return the names of the data files or partition folders."""
        return {
            name
            for name in self._files.names(self.path)
            if not name.startswith(("_", "."))
        }

    def _partition_name(self, day: date | None) -> str:
        return f"{self._table.date_column}={day or _NULL_PARTITION}"

    def _partition_paths(self, dates: Collection[date | None]) -> list[str]:
        names = map(self._partition_name, self.dates_with_folders(dates))
        return [join(self.path, name) for name in sorted(names)]

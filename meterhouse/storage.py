"""Utilities for files, Parquet tables and work folders on any file system Spark supports."""

from __future__ import annotations

import atexit
import functools
import itertools
import re
import shutil
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from meterhouse.session import listing_in_one_wave

# On mounted disks Hadoop writes a checksum file for every file. Skip these: Parquet has its own
# checksums, and for date-partitioned tables the extra files take a third of the write time.
_WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_TABLE_FILE = re.compile(r"\.?(part-\d+-.+\.parquet|_SUCCESS|_temporary)(\.crc)?")


def join(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URL."""
    return "/".join([folder.rstrip("/"), *names])


class FileSystem:
    """Hadoop FileSystem wrapper for file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._java("org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme, as it appears in Spark's listings."""
        return self._fs.makeQualified(self._path(path)).toString()

    def url(self, path: str) -> str:
        """Return the absolute URL of a path, with special characters escaped."""
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path(path)).getLen()

    def size_and_time(self, path: str) -> tuple[int, int]:
        """Return the file size in bytes and the modification time in epoch milliseconds."""
        status = self._fs.getFileStatus(self._path(path))
        return status.getLen(), status.getModificationTime()

    def names(self, folder: str) -> list[str]:
        """List the entry names in a folder, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        paths = self._paths(self._fs.listStatus(self._path(folder)))
        return [path.rsplit("/", 1)[-1] for path in paths]

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return self._paths(self._fs.globStatus(self._path(pattern)))

    def holds_parquet(self, folder: str) -> bool:
        """Check recursively whether a folder contains any Parquet files, including hidden ones."""
        files = self._fs.listFiles(self._path(folder), True)
        while files.hasNext():
            if files.next().getPath().getName().endswith(".parquet"):
                return True
        return False

    def _paths(self, statuses) -> list[str]:
        """Return the sorted paths of a listing, fetched from the JVM in one call."""
        if not statuses:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def close_to_others(self, folder: str) -> None:
        """Restrict a folder to its owner and group. Object stores ignore this and use policies."""
        permission = self._java("org.apache.hadoop.fs.permission.FsPermission")("750")
        self._fs.setPermission(self._path(folder), permission)

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def move_into_place(self, source: str, target: str) -> None:
        """Move a file or folder, resuming a partial move on stores that rename file by file."""
        if not self.exists(target):
            self.rename(source, target)
        elif not self.is_file(source):
            for name in self.names(source):
                self.move_into_place(join(source, name), join(target, name))

    def concatenate(self, parts: Sequence[str], target: str) -> bool:
        """Concatenate files into a new one without copying data. Return False if unsupported."""
        if not self._fs.hasPathCapability(
            self._path(target), "fs.capability.paths.concat"
        ):
            return False
        paths = self._gateway.new_array(self._path, len(parts))
        paths[:] = [self._path(part) for part in parts]
        self.write_bytes(target, b"")
        self._fs.concat(self._path(target), paths)
        return True

    def first_lines(self, path: str, max_lines: int) -> list[str]:
        """Read up to ``max_lines`` lines from the start of a text file, as Spark's readers do."""
        line = self._java("org.apache.hadoop.io.Text")()
        lines = []
        reader = self._java("org.apache.hadoop.util.LineReader")(
            self._fs.open(self._path(path))
        )
        try:
            while len(lines) < max_lines and reader.readLine(line):
                lines.append(
                    line.toString().removeprefix("" if lines else "\N{BYTE ORDER MARK}")
                )
        finally:
            reader.close()
        return lines

    def write_line(self, path: str, line: str) -> None:
        """Write a single-line file, overwriting any existing file."""
        self.write_bytes(path, f"{line}\n".encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove_at_exit(self, path: str) -> None:
        self._fs.deleteOnExit(self._path(path))

    def remove(self, path: str, with_contents: bool = True) -> None:
        self._fs.delete(self._path(path), with_contents)


class WorkFolder:
    """A new, uniquely named work folder. No other folder is ever deleted recursively."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self._files = FileSystem(spark, parent)
        self.path = join(parent, f"{purpose}-{uuid.uuid4().hex}")
        self._files.make_folder(self.path)

    def remove(self) -> None:
        self._files.remove(self.path)

    def remove_at_exit(self) -> None:
        self._files.remove_at_exit(self.path)


@functools.cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="meterhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return _get_local_folder()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    folder = WorkFolder(spark, get_shared_folder(spark), purpose)
    folder.remove_at_exit()
    return folder.path


def create_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that overwrites its whole path, regardless of the session's setting."""
    return rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **_WRITE_OPTIONS
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Create or overwrite a Parquet table, and return a DataFrame that reads it back.

    Raises:
        FileExistsError: If the path contains other files, which an overwrite would destroy.
    """
    spark = rows.sparkSession
    if not all(map(_TABLE_FILE.fullmatch, FileSystem(spark, path).names(path))):
        raise FileExistsError(
            f"{path} holds something other than a table that Spark wrote"
        )
    create_overwrite_writer(rows).parquet(path)
    with listing_in_one_wave(spark):
        return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder.

    Unlike a cache, the result survives executor loss, and Spark knows its size when choosing
    between a broadcast join and a shuffle join.
    """
    return write_table(rows, join(work_folder(rows.sparkSession, purpose), "rows"))


class ScratchSpace:
    """Context manager that stores a job step's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = WorkFolder(spark, get_shared_folder(spark), purpose)
        self._names = map(str, itertools.count())
        self._spark = spark
        self._catalog_names: list[str] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error: object) -> None:
        for name in self._catalog_names:
            self._spark.sql(f"DROP TABLE {name}")
        self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, but the result is only readable inside the ``with`` block."""
        return write_table(rows, join(self._folder.path, next(self._names)))

    def keep_in_buckets(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Like ``keep``, but bucketed by the join keys so that repeated joins avoid a shuffle.

        Bucketing metadata requires the catalog, so the table is registered until the block exits.
        """
        num_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"scratch_{uuid.uuid4().hex}"
        path = join(self._folder.path, next(self._names))
        writer = rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
        writer.saveAsTable(
            name, "parquet", path=FileSystem(self._spark, path).qualified(path)
        )
        self._catalog_names.append(name)
        return self._spark.table(name)

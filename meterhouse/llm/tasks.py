"""Helpers for running Python functions over Arrow batches of long texts with bounded memory."""

from __future__ import annotations

import tempfile
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import chain, starmap
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_to: weakref.WeakSet = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the session's Arrow batch size at a few MB.

    A task needs several times its batch size in memory, and Spark's default is 64 MB. The setting
    is not restored, because a DataFrame uses the configuration in effect when its action runs.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    sc = spark.sparkContext
    if sc not in _shipped_to and _PACKAGE_DIR.is_dir():
        archive = Path(
            tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), "meterhouse-tasks.zip"
        )
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in _PACKAGE_DIR.rglob("*.py"):
                zip_file.write(source, source.relative_to(_PACKAGE_DIR.parent))
        sc.addPyFile(str(archive))
        _shipped_to.add(sc)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a generator function to each partition's iterator of non-empty Arrow batches."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _with_memory_release(func(filter(len, batches))), schema
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply a generator function to each non-empty Arrow batch and flatten the results."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def _with_memory_release(results: Iterator) -> Iterator:
    """Release unused memory when a task ends, since its worker stays alive during later stages.

    During the task, Arrow uses the same system allocator as NumPy, so each can reuse memory freed
    by the other.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield from results
    finally:
        pa.set_memory_pool(original_pool)
    original_pool.release_unused()
    pa.system_memory_pool().release_unused()


def coalesce_batches(batches: Batches, min_bytes: int) -> Batches:
    """Concatenate batches until each has at least ``min_bytes``. The last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(part.nbytes for part in pending) >= min_bytes:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an array of the same length."""
    prepare_session(spark)

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_args = (
            arrays if isinstance(arrays, tuple) else (arrays,) for arrays in batches
        )
        yield from _with_memory_release(starmap(func, batch_args))

    return arrow_udf(apply_to_batches, return_type)


def make_struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from named NumPy or Arrow arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(x) for x in fields.values()], list(fields)
    )

"""WARC 1.1 archives stored as seekable Zstandard bundles, with an index for random access.

An archive is a directory containing ``bundles``, each written by one task, and the Parquet table
``index``, which maps each record id to its bundle, frame and offset within that frame. Each task
attempt writes unique file names, and only indexed records belong to the archive. Spark commits the
index, so a failed or retried task can leave an orphaned bundle but never drops or duplicates a
record.

Executors access the bundles through Arrow's file systems: mounted directories, S3, GCS or HDFS.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.llm.seekable import SeekableReader, SeekableWriter
from meterhouse.llm.tables import join_lookup
from meterhouse.llm.tasks import BATCH_BYTES, Batches, map_partitions
from meterhouse.session import parallelism
from meterhouse.storage import FileSystem, ScratchSpace, join, write_table

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int32(),
        "length": pa.int32(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the index.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` becomes a response record and
    the others become revisit records. Rows tied for the smallest id are all responses, and null
    ids sort last. Duplicate rows are written again with the same record id. Spaces and control
    characters in URLs are percent-encoded. Long html is never truncated, and empty input produces
    an empty archive. Other columns are ignored.

    Raises:
        FileExistsError: If the directory already contains an archive.
    """
    spark = pages.sparkSession
    if FileSystem(spark, folder).exists(join(folder, "index")):
        raise FileExistsError(f"{folder} holds an archive already")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    bundle_dir = _bundle_folder(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        records = (
            _build_record(row, warc_date)
            for batch in batches
            for row in batch.to_pylist()
        )
        for entries in batched(
            _write_bundles(records, bundle_dir, frame_bytes, bundle_bytes), 10_000
        ):
            yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)

    df = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        "url",
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    payload_hash = unhex(sha2("payload", 256))
    first_page = min_by(struct("page_id", "url"), "page_id")
    originals = (
        df.where(length("payload") >= min_revisit_bytes)
        .groupBy(payload_hash.alias("key"))
        .agg(first_page.alias("first"), count("*").alias("uses"))
        .where(col("uses") > 1)
        .select("key", "first.*")
    )
    with ScratchSpace(spark, "originals") as scratch:
        df, lookup_col = join_lookup(df, scratch.keep(originals), {"key": payload_hash})
        original = col(lookup_col)
        is_revisit = ~original["page_id"].eqNullSafe(col("page_id"))
        revisit_columns = {
            "refers_to": when(is_revisit, original["page_id"]),
            "original_url": when(is_revisit, original["url"]),
        }
        df = df.withColumns(revisit_columns).drop(lookup_col)
        index = map_partitions(df, write_partition, from_arrow_schema(_INDEX_SCHEMA))
        return write_table(index, join(folder, "index"))


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally only those whose ``record_id`` is in ``record_ids``.

    Only the frames containing those records are fetched, once each.

    Returns:
        ``record_id``, ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original
        page id), the full payload's ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1), and
        ``payload`` (responses only). A task fails if a payload does not match its digest.
    """
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        join(folder, "index")
    )
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    bundle_dir = _bundle_folder(spark, folder)
    # Index entries are far smaller than their records, so Spark must not size partitions by bytes.
    num_partitions = max(
        parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    entries = (
        index.drop("record_id")
        .repartition(num_partitions, "bundle", floor(col("frame") / _FRAMES_PER_READ))
        .sortWithinPartitions("bundle", "frame", "offset")
    )
    return map_partitions(
        entries, partial(_read, folder=bundle_dir), from_arrow_schema(_RECORD_SCHEMA)
    )


def _bundle_folder(spark: SparkSession, folder: str) -> str:
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return re.sub(
        "^s3a:", "s3:", FileSystem(spark, folder).url(join(folder, "bundles"))
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {digest} {url}").urn


def _serialize(fields: dict[str, object], block: bytes) -> bytes:
    fields = {**fields, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _BLANK_LINE])


def _build_record(row: dict, warc_date: str) -> tuple[str, bytes]:
    """Return a page's record id and serialized record.

    Revisit records keep the HTTP header, which preserves the payload length.
    """
    payload = row["payload"]
    digest = _digest(row["payload"])
    record_id = _record_id(row["page_id"], row["url"], digest)
    is_revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": row["url"]
        and _UNSAFE_IN_URI.sub(lambda m: quote(m[0]), row["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = (
            f"<{_record_id(row['refers_to'], row['original_url'], digest)}>"
        )
        fields["Refers-To-Page-ID"] = row["refers_to"]
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return record_id, _serialize(
        fields, http_header if is_revisit else http_header + payload
    )


def _write_bundles(
    records: Iterator[tuple[str, bytes]],
    folder: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[tuple]:
    """Write records to bundles, rolling over at ``bundle_bytes``, and yield their index entries."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    for first_record in records:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            posixpath.join(path, bundle_name), compression=None
        ) as sink:
            writer = SeekableWriter(sink, frame_bytes)
            for record_id, record in chain([first_record], records):
                yield record_id, bundle_name, *writer.add(record), len(record)
                if sink.tell() >= bundle_bytes:
                    break
            writer.finish()


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict:
    """Parse one WARC record into the columns returned by ``read_archive``."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": page_id and int(page_id),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_parse_header_fields(http_header)["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _read_records(entries: Iterable[dict], folder: str) -> Iterator[bytes]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with filesystem.open_input_file(posixpath.join(path, bundle)) as source:
            reader = SeekableReader(source)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                yield from (
                    frame[e["offset"] : e["offset"] + e["length"]]
                    for e in frame_entries
                )


def _read(batches: Batches, folder: str) -> Batches:
    rows, buffered_bytes = [], 0
    for record in _read_records(
        (row for batch in batches for row in batch.to_pylist()), folder
    ):
        rows.append(parse_record(record))
        buffered_bytes += len(record)
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

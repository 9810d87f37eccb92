"""Executor-side functions that copy a file or byte range for the fetch job.

Source errors are retried and then reported as a status; target errors are raised. This module is
pickled by value and sent to the executors, so it must not import from meterhouse.
"""

from __future__ import annotations

import os
import posixpath
import shutil
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from http import HTTPStatus
from http.client import HTTPException
from typing import BinaryIO

from pyarrow import fs

_CHUNK_BYTES = 8 << 20
_TIMEOUT_SECONDS = 60
_ATTEMPTS = 3
_FILE_CHANGED_MESSAGE = "the file changed while it was being copied"


class SourceError(Exception):
    """The source did not deliver a file that it may well have."""


class SourceFileNotFoundError(Exception):
    """The source reported that the file does not exist."""


def probe(url: str) -> dict:
    """Check whether a file exists without reading it, and report its size and version if known."""

    def get_metadata() -> dict:
        source, size, version = _open(url)
        source.close()
        return {"status": "found", "byte_count": size, "version": version}

    return _run_with_retries(get_metadata)


def download(url: str, target: str, max_bytes: float = float("inf")) -> dict:
    """Copy a file, or report it as ``large`` if it exceeds ``max_bytes`` and allows range reads."""

    def copy_file() -> dict:
        source, size, version = _open(url)
        with source:
            if version and size > max_bytes:
                return {"status": "large", "byte_count": size, "version": version}
            with _open_atomic_sink(target) as sink:
                writer = _CountingWriter(sink)
                writer.copy(source, size)
        line_count = writer.lines(at_end_of_file=True)
        return {
            "status": "fetched",
            "byte_count": writer.byte_count,
            "line_count": line_count,
        }

    return _run_with_retries(copy_file)


def copy_range(
    url: str,
    version: str | None,
    start: int,
    length: int,
    is_last: bool,
    target: str,
    offset: int | None,
    receipt: str,
) -> dict:
    """Copy a byte range of one file version. Interrupted reads resume after the last byte copied.

    Args:
        offset: Write offset in a target shared with other tasks, or None if it is not shared.
        receipt: Path prefix of the empty marker file created once the range is persisted. The
            number of lines that end in the range is appended to it.
    """

    def copy_remaining() -> dict:
        source, _, current_version = _open(
            url, range(start + writer.byte_count, start + length)
        )
        with source:
            if version not in (None, current_version):
                raise SourceError(_FILE_CHANGED_MESSAGE)
            writer.copy(source, length)
        # Unlike an HTTP response, an open file can be modified while it is being read.
        if not _is_http_url(url) and version not in (None, _get_file_version(url)):
            raise SourceError(_FILE_CHANGED_MESSAGE)
        return {"status": "fetched"}

    with (
        _open_atomic_sink(target)
        if offset is None
        else _open_sink_at_offset(target, offset)
    ) as sink:
        writer = _CountingWriter(sink)
        result = _run_with_retries(copy_remaining)
    if result["status"] == "fetched":
        filesystem, path = _resolve_filesystem(f"{receipt}{writer.lines(is_last)}")
        filesystem.open_output_stream(path).close()
    return result


def join_parts(parts: list[str], target: str) -> dict:
    """Move a single part to the target, or concatenate multiple parts into it."""
    filesystem, path = _resolve_filesystem(target)
    if len(parts) == 1:
        filesystem.move(_resolve_filesystem(parts[0])[1], path)
    else:
        with _open_atomic_sink(target) as sink:
            for part in parts:
                with filesystem.open_input_stream(
                    _resolve_filesystem(part)[1], compression=None
                ) as source:
                    shutil.copyfileobj(source, sink, _CHUNK_BYTES)
    return {"status": "fetched"}


class _CountingWriter:
    """Writes to a sink while counting bytes and lines."""

    def __init__(self, sink: BinaryIO) -> None:
        self._sink = sink
        self.byte_count = self._line_feeds = 0
        self._ends_a_line = True

    def copy(self, source: BinaryIO, total_bytes: int | None) -> None:
        """Copy until the cumulative byte count reaches ``total_bytes``, or to EOF if it is None."""
        while total_bytes is None or self.byte_count < total_bytes:
            read_size = (
                _CHUNK_BYTES
                if total_bytes is None
                else min(_CHUNK_BYTES, total_bytes - self.byte_count)
            )
            with _wrap_source_errors():
                chunk = source.read(read_size)
            if not chunk:
                break
            self._sink.write(chunk)
            self.byte_count += len(chunk)
            self._line_feeds += chunk.count(b"\n")
            self._ends_a_line = chunk.endswith(b"\n")
        if total_bytes not in (None, self.byte_count):
            raise SourceError(f"got {self.byte_count} of {total_bytes} bytes")

    def lines(self, at_end_of_file: bool) -> int:
        return self._line_feeds + (at_end_of_file and not self._ends_a_line)


def _run_with_retries(func: Callable[[], dict]) -> dict:
    for _ in range(_ATTEMPTS):
        try:
            return func()
        except SourceFileNotFoundError:
            return {"status": "missing"}
        except SourceError as error:
            last_error = str(error)
    return {"status": "failed", "error": last_error}


@contextmanager
def _wrap_source_errors() -> Iterator[None]:
    """Wrap source I/O errors so they can be distinguished from target errors."""
    try:
        yield
    except FileNotFoundError as error:
        raise SourceFileNotFoundError from error
    except urllib.error.HTTPError as error:
        if error.code in (HTTPStatus.NOT_FOUND, HTTPStatus.GONE):
            raise SourceFileNotFoundError from error
        raise SourceError(error) from error
    except (OSError, HTTPException) as error:
        raise SourceError(error) from error


def _open(
    url: str, byte_range: range | None = None
) -> tuple[BinaryIO, int | None, str | None]:
    """Open a file or byte range and return the stream, plus the file's size and version if known.

    The version is None unless the source supports range reads.
    """
    with _wrap_source_errors():
        if _is_http_url(url):
            return _open_web(url, byte_range)
        filesystem, path = _resolve_filesystem(url)
        source = filesystem.open_input_file(path)
        source.seek(byte_range.start if byte_range else 0)
        return source, source.size(), _get_file_version(url)


def _open_web(
    url: str, byte_range: range | None
) -> tuple[BinaryIO, int | None, str | None]:
    range_spec = byte_range and f"{byte_range[0]}-{byte_range[-1]}"
    request = urllib.request.Request(
        url, headers={"Range": f"bytes={range_spec}"} if byte_range else {}
    )
    response = urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS)
    headers = response.headers
    if byte_range:
        content_range, _, size = headers.get("Content-Range", "").partition("/")
        if content_range != f"bytes {range_spec}" or not size.isdigit():
            response.close()
            raise SourceError(f"the source did not deliver the bytes {range_spec}")
    else:
        size = headers.get("Content-Length")
    version_tag = headers.get("ETag") or headers.get("Last-Modified")
    supports_ranges = (
        size and version_tag and (byte_range or headers.get("Accept-Ranges") == "bytes")
    )
    return (
        response,
        size and int(size),
        f"{size} {version_tag}" if supports_ranges else None,
    )


def _get_file_version(url: str) -> str:
    filesystem, path = _resolve_filesystem(url)
    with _wrap_source_errors():
        file_info = filesystem.get_file_info(path)
    return f"{file_info.size} {file_info.mtime_ns}"


def _is_http_url(url: str) -> bool:
    return url.startswith(("http://", "https://"))


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URL to a file system and path, mapping Hadoop's s3a scheme to Arrow's s3."""
    return fs.FileSystem.from_uri(f"s3:{url[4:]}" if url.startswith("s3a:") else url)


@contextmanager
def _open_atomic_sink(target: str) -> Iterator[BinaryIO]:
    """Open a hidden temp file that is renamed to the target on success and deleted on error."""
    filesystem, path = _resolve_filesystem(target)
    parent, name = posixpath.split(path)
    temp_path = posixpath.join(parent, f".{name}.{uuid.uuid4().hex}.partial")
    filesystem.create_dir(parent)
    sink = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with sink:
            yield sink
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


@contextmanager
def _open_sink_at_offset(target: str, offset: int) -> Iterator[BinaryIO]:
    """Open a file on a mounted file system for writing at an offset, without truncating it."""
    with open(
        os.open(_resolve_filesystem(target)[1], os.O_WRONLY | os.O_CREAT, 0o666), "wb"
    ) as sink:
        sink.seek(offset)
        yield sink
        sink.flush()
        os.fsync(sink.fileno())

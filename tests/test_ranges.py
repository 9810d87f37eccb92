"""Tests for fetching large files in byte ranges and retrying only the failed ranges."""

from __future__ import annotations

import io
import os
import random
from pathlib import Path

import pytest

from meterhouse.session import temporary_settings
from meterhouse.sources import assembly, download, layout
from meterhouse.sources.assembly import Range, assemble_files
from meterhouse.sources.fetch import fetch
from tests.compare import assert_rows
from tests.days import JAN1, JAN2, JAN3

# Random bytes with variable-length lines and no trailing newline.
CONTENT = random.Random(0).randbytes(10_000) + b"x"
LINE_COUNT = CONTENT.count(b"\n") + 1
URL = "https://store.example/file"

# Hadoop's RawLocalFileSystem supports file concatenation, like HDFS.
CONCAT_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_files_recursively(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.mark.parametrize(
    ("in_place", "settings"),
    [(("file:",), {}), ((), CONCAT_FS_OPTIONS), ((), {})],
    ids=["mounted disk", "store that joins files", "other store"],
)
def test_large_file_is_copied_by_multiple_tasks(
    spark, folder, tmp_path, monkeypatch, in_place, settings
):
    folder.write(JAN1, []).write_bytes(CONTENT)
    folder.write(JAN2, []).write_bytes(b"small\n")
    landing_dir = tmp_path / "the landing"
    original_on_executors = assembly.on_executors
    task_counts = []

    def run_and_count_tasks(func, *args):
        task_counts.append(len(results := original_on_executors(func, *args)))
        return results

    monkeypatch.setattr(assembly, "on_executors", run_and_count_tasks)
    monkeypatch.setattr(assembly, "WRITABLE_IN_PLACE", in_place)
    with temporary_settings(spark, settings):
        manifest_df = layout.build_manifest(spark, folder.root.as_uri(), JAN1, JAN3)
        results_df = fetch(manifest_df, str(landing_dir), range_bytes=1000)

    assert task_counts == [11, 1]
    assert_rows(
        results_df.drop("path", "error"),
        [
            (JAN1, "fetched", 10_001, LINE_COUNT),
            (JAN2, "fetched", 6, 1),
            (JAN3, "missing", None, None),
        ],
    )
    expected_files = {landing_dir / layout.daily_path(JAN1): CONTENT}
    assert read_files_recursively(landing_dir) == {
        **expected_files,
        landing_dir / layout.daily_path(JAN2): b"small\n",
    }


def test_rerun_copies_only_the_failed_range(spark, tmp_path):
    sources = [tmp_path / name for name in "abc"]
    target = tmp_path / "landing" / "file"
    ranges = {str(target): [Range(path.as_uri(), 2, 2) for path in sources]}
    sources[0].write_bytes(b"..a\n")
    sources[2].write_bytes(b"..cc")
    assert assemble_files(spark, ranges)[str(target)].error and not target.exists()

    for path in sources[::2]:
        path.unlink()
    sources[1].write_bytes(b"..b\n")
    assert assemble_files(spark, ranges) == {str(target): (3, None)}
    assert target.read_bytes() == b"a\nb\ncc"
    # Once a file is assembled, its range completion markers are no longer valid.
    assert (
        assemble_files(spark, ranges)[str(target)].error
        and target.read_bytes() == b"a\nb\ncc"
    )


class FakeWebSource:
    """Fake ``urlopen`` that truncates each response after ``breaks_after`` bytes."""

    def __init__(
        self, breaks_after: int, etag: str = "first", has_ranges: bool = True
    ) -> None:
        self.breaks_after = breaks_after
        self.etag = etag
        self.has_ranges = has_ranges
        self.asked: list[str | None] = []

    def __call__(self, request, timeout) -> io.BytesIO:
        self.asked.append(range_header := request.get_header("Range"))
        body = CONTENT
        headers = {"ETag": self.etag, "Content-Length": str(len(CONTENT))}
        if self.has_ranges:
            headers["Accept-Ranges"] = "bytes"
        if self.has_ranges and range_header:
            first_byte, last_byte = map(
                int, range_header.removeprefix("bytes=").split("-")
            )
            body = CONTENT[first_byte : last_byte + 1]
            headers["Content-Range"] = f"bytes {first_byte}-{last_byte}/{len(CONTENT)}"
        response = io.BytesIO(body[: self.breaks_after])
        response.headers = headers
        return response


def copy_second_range(tmp_path: Path, url: str, version: str) -> dict:
    target = (tmp_path / "whole").as_uri()
    marker_prefix = (tmp_path / "receipt-").as_uri()
    return download.copy_range(
        url, version, 1000, 1000, False, target, 1000, marker_prefix
    )


def test_truncated_read_resumes_from_last_offset(tmp_path, monkeypatch):
    monkeypatch.setattr(
        download.urllib.request, "urlopen", web := FakeWebSource(breaks_after=400)
    )
    version = download.download(URL, (tmp_path / "file").as_uri(), max_bytes=1000)[
        "version"
    ]

    assert copy_second_range(tmp_path, URL, version) == {"status": "fetched"}
    assert web.asked == [None, "bytes=1000-1999", "bytes=1400-1999", "bytes=1800-1999"]
    chunk = CONTENT[1000:2000]
    marker_path = tmp_path / f"receipt-{chunk.count(b'\n')}"
    assert read_files_recursively(tmp_path) == {
        tmp_path / "whole": bytes(1000) + chunk,
        marker_path: b"",
    }


@pytest.mark.parametrize(
    ("web", "cause"),
    [
        (FakeWebSource(10), "got 30 of 1000 bytes"),
        (FakeWebSource(len(CONTENT), etag="second"), "changed"),
        (FakeWebSource(len(CONTENT), has_ranges=False), "did not deliver"),
    ],
)
def test_truncated_or_mismatched_range_writes_no_completion_marker(
    tmp_path, monkeypatch, web, cause
):
    monkeypatch.setattr(download.urllib.request, "urlopen", web)
    assert cause in copy_second_range(tmp_path, URL, f"{len(CONTENT)} first")["error"]
    assert not list(tmp_path.glob("receipt-*"))


def test_range_copy_fails_if_source_file_was_modified(tmp_path):
    (source := tmp_path / "source").write_bytes(CONTENT)
    version = download.download(source.as_uri(), (tmp_path / "file").as_uri(), 1000)[
        "version"
    ]
    os.utime(source, (0, 0))
    assert "changed" in copy_second_range(tmp_path, source.as_uri(), version)["error"]


def test_source_without_range_support_falls_back_to_full_download(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(
        download.urllib.request, "urlopen", FakeWebSource(20_000, has_ranges=False)
    )
    result = download.download(URL, (tmp_path / "file").as_uri(), max_bytes=1000)
    assert result == {
        "status": "fetched",
        "byte_count": len(CONTENT),
        "line_count": LINE_COUNT,
    }
    assert read_files_recursively(tmp_path) == {tmp_path / "file": CONTENT}

"""Tests for CSV parsing, reading and fetching files, and source exploration."""

from __future__ import annotations

import csv
import io
import random
import re
import urllib.error
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from meterhouse.functions import records
from meterhouse.schema import SOURCE_COLUMNS
from meterhouse.session import create_local_dataframe, temporary_settings
from meterhouse.sources import diagnosis, download, layout
from meterhouse.sources.daily_files import read_daily_files
from meterhouse.sources.exploration import compare_path_with_labels, explore
from meterhouse.sources.fetch import fetch
from meterhouse.sources.scan import FileCheck
from tests.compare import assert_rows, rows_of
from tests.days import JAN1, JAN2, JAN3, line, row
from tests.exports import HEADER, MALFORMED_LINES, VALID_EDGE_CASE_LINES, to_line


def parse_line_reference(text: str) -> tuple | None:
    """Parse a line into typed values per the format spec, or return None if it is malformed."""
    if not re.fullmatch(r'(?:(?:"(?:[^"]|"")*"|[^",]*),){14}', text + ","):
        return None

    def parse_field(field: str, data_type: str):
        if data_type == "string":
            return field
        if data_type == "boolean":
            return {"true": True, "false": False}[field.lower()]
        if data_type == "double":
            return float(
                re.fullmatch(r"-?\d+(\.\d+)?([eE][-+]?\d+)?", field, re.ASCII)[0]
            )
        if data_type == "timestamp_ntz":
            pattern = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
            return datetime.fromisoformat(re.fullmatch(pattern, field, re.ASCII)[0])
        number = int(re.fullmatch(r"-?\d+", field, re.ASCII)[0])
        bound = 2**63 if data_type == "bigint" else 2**31
        if not -bound <= number < bound:
            raise OverflowError
        return number

    fields = zip(next(csv.reader([text])), SOURCE_COLUMNS.values())
    try:
        return tuple(
            parse_field(field, data_type) if field else None
            for field, data_type in fields
        )
    except (KeyError, TypeError, ValueError, OverflowError):
        return None


def generate_mutated_lines(count: int) -> list[str]:
    """Generate borderline valid and invalid lines by randomly mutating a few characters."""
    rng, lines = random.Random(0), []
    seed_lines = [
        *VALID_EDGE_CASE_LINES,
        *MALFORMED_LINES[4:],
        line(JAN1, resource_id='a,"b"\\'),
    ]
    for _ in range(count):
        text = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text))
            replacement = rng.choice([*'0123456789",\\ .-eT#\t', '""', "", "\0", "é"])
            text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
        lines.append(text)
    return lines


def test_validation_and_parsing_match_reference_parser(spark, folder):
    lines = [*MALFORMED_LINES, *VALID_EDGE_CASE_LINES, *generate_mutated_lines(20_000)]
    expected = {text: parse_line_reference(text) for text in lines}
    assert not any(map(expected.get, MALFORMED_LINES))
    assert all(map(expected.get, VALID_EDGE_CASE_LINES))

    lines_df = create_local_dataframe(
        spark, [(text,) for text in expected], {"line": "string"}
    ).repartition(4)
    valid_df = lines_df.filter(records.is_well_formed(col("line")))
    parsed_df = valid_df.select("line", records.parse(col("line")).alias("row")).select(
        "line", "row.*"
    )
    well_formed = {text: values for text, values in expected.items() if values}
    assert {record[0]: record[1:] for record in rows_of(parsed_df)} == well_formed

    scanned_df = read_daily_files(spark, str(folder.write(JAN1, well_formed)))
    assert_rows(scanned_df, [(*values, JAN1) for values in well_formed.values()])


def test_special_characters_round_trip(spark, folder):
    texts = [
        "".join(chars) for n in range(1, 6) for chars in product('a", \\\0', repeat=n)
    ]
    rows = [row(JAN1, resource_id=text, currency=text[::-1]) for text in texts]
    assert_rows(
        read_daily_files(spark, [str(folder.write(JAN1, map(to_line, rows)))]), rows
    )


def test_reads_very_long_quoted_field(folder, source):
    resource_id = '"x,' * 200_000
    folder.write(JAN1, [line(JAN1, resource_id=resource_id)])
    assert_rows(
        source.read(source.readable_days([JAN1])), [row(JAN1, resource_id=resource_id)]
    )


def test_header_is_skipped_once_when_file_is_split_across_tasks(spark, folder, source):
    folder.write(
        JAN1, [line(JAN1, user_id=n) for n in range(500)], header=line(JAN1, user_id=0)
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        assert source.check([JAN1]) == [FileCheck(JAN1, 500, 0)]
        assert_rows(source.read([JAN1]), [row(JAN1, user_id=n) for n in range(500)])
        assert source.text([JAN1])[1].count() == 500


def test_handles_byte_order_mark_and_crlf_line_endings(folder, source):
    quoted_header = ",".join(f'"{name}"' for name in SOURCE_COLUMNS)
    folder.write(JAN1, []).write_bytes(
        f"\ufeff{quoted_header}\r\n{line(JAN1)}\r\n".encode()
    )
    assert source.check([JAN1]) == [FileCheck(JAN1, 1, 0)]
    assert_rows(source.read([JAN1]), [row(JAN1)])


def test_date_labels_are_read_from_file_or_as_strings_from_path(folder, source):
    folder.write(JAN1, [line(JAN1), line(JAN1, label=JAN2)])
    label_columns = ["year", "month", "day"]
    assert_rows(
        source.read([JAN1]).select(*label_columns), [(2024, 1, 1), (2024, 1, 2)]
    )
    path_labels_df = source.read([JAN1], labels_from_path=True)
    assert_rows(path_labels_df.select(*label_columns), [("2024", "01", "01")] * 2)
    assert_rows(
        compare_path_with_labels(source, [JAN1]),
        [
            ("2024", "01", "01", 2024, 1, 1, 1, True),
            ("2024", "01", "01", 2024, 1, 2, 1, False),
        ],
    )


def test_partition_date_is_parsed_only_from_exact_daily_paths(spark):
    valid_path = "year=2024/month=02/day=29/billing.csv"
    invalid_paths = [
        valid_path + ".tmp",
        "x/" + valid_path,
        valid_path.replace("02", "2"),
        valid_path.replace("29", "30"),
    ]
    expected = [
        (valid_path, date(2024, 2, 29)),
        *((path, None) for path in invalid_paths),
    ]
    assert [
        (path, layout.parse_partition_date(path)) for path, _ in expected
    ] == expected
    paths_df = create_local_dataframe(spark, expected, {"path": "string"})
    assert_rows(
        paths_df.withColumn("day", layout.parse_partition_date_column(col("path"))),
        expected,
    )


def test_explore_reports_counts_sample_schemas_and_regions(folder, source):
    folder.write_two_days()
    folder.write(JAN3, ["broken"])
    report = explore(source, JAN1, JAN3)

    assert (report.first_file_rows, report.window_rows) == (4, 9)
    assert list(report.sample) == list(report.schema) == list(SOURCE_COLUMNS)
    assert (report.schema["month"], report.schema_from_path["month"]) == (
        "int",
        "string",
    )
    assert_rows(
        report.regions,
        [
            ("north", 5, -168.0, -33.6, 1),
            ("south", 3, -3.0, -1.0, 2),
            ("east", 1, 0.0, 0.0, 3),
        ],
    )


def test_diagnosis_profiles_files_and_overwrites_quarantine(folder, source, tmp_path):
    folder.write(JAN1, [line(JAN1), HEADER, "short"])
    headers_df, lines_df = source.text([JAN1, JAN2])
    profile_df = diagnosis.profile_schemas(headers_df, lines_df).filter(
        "column_name = 'user_id'"
    )
    assert_rows(profile_df, [(JAN1, 3, "user_id", "string", 2, True)])

    quarantine_path = str(tmp_path / "quarantine")
    assert_rows(
        diagnosis.quarantine_lines(lines_df, quarantine_path),
        [
            (JAN1, "bad_value", "timestamp", HEADER),
            (JAN1, "field_count", None, "short"),
        ],
    )
    folder.write(JAN1, [line(JAN1)])
    assert diagnosis.quarantine_lines(source.text([JAN1])[1], quarantine_path).isEmpty()


def test_fetch_copies_exact_bytes_and_is_idempotent(spark, folder, tmp_path):
    content = "not,even\r\n\ncsv 予備".encode()
    folder.write(JAN1, []).write_bytes(content)
    landing_dir = tmp_path / "the landing"
    for _ in range(2):
        results_df = fetch(
            layout.build_manifest(spark, folder.root.as_uri(), JAN1, JAN2),
            str(landing_dir),
        )
        assert_rows(
            results_df.drop("path", "error"),
            [(JAN1, "fetched", len(content), 3), (JAN2, "missing", None, None)],
        )
    copies = {
        path: path.read_bytes() for path in landing_dir.rglob("*") if path.is_file()
    }
    assert copies == {landing_dir / layout.daily_path(JAN1): content}


class FakeResponse(io.BytesIO):
    """Fake HTTP response with a configurable Content-Length header."""

    def __init__(self, body: bytes, length: int) -> None:
        super().__init__(body)
        self.headers = {"Content-Length": str(length)}


def make_http_error(code: int) -> urllib.error.HTTPError:
    return urllib.error.HTTPError("https://store.example/file", code, "no", {}, None)


@pytest.mark.parametrize(
    ("answers", "status"),
    [
        ([make_http_error(404)], "missing"),
        (
            [make_http_error(503), FakeResponse(b"a", 2), FakeResponse(b"a\n", 2)],
            "fetched",
        ),
        ([FakeResponse(b"a", 2) for _ in range(3)], "failed"),
    ],
)
def test_download_retries_and_leaves_no_partial_file(
    tmp_path, monkeypatch, answers, status
):
    def fake_urlopen(*_, **__):
        response = answers.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    monkeypatch.setattr(download.urllib.request, "urlopen", fake_urlopen)
    result = download.download(
        "https://store.example/file", (tmp_path / "file").as_uri()
    )
    assert result["status"] == status and not answers
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"a\n"] * (
        status == "fetched"
    )

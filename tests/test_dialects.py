"""Tests for CSV dialect detection, using synthetic files."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import product

import pytest

from meterhouse.cli import main
from meterhouse.sources.daily_files import Source
from meterhouse.sources.dialects import SEPARATORS
from meterhouse.warehouse import RAW
from tests.compare import assert_rows
from tests.days import JAN1, read_ledger_counts, line, row
from tests.exports import HEADER

BOOLEAN_FORMATS = [("false", "true"), ("f", "t"), ("0", "1"), ("No", "YES")]
TIMESTAMP_FORMATS = [
    (" ", ""),
    ("T", "Z"),
    (" ", " UTC"),
    ("T", "+00:00"),
    (" ", "+00"),
]


def format_csv_line(values: tuple, separator: str, format_index: int = 0) -> str:
    def format_field(value) -> str:
        if isinstance(value, bool):
            return BOOLEAN_FORMATS[format_index % len(BOOLEAN_FORMATS)][value]
        if isinstance(value, datetime):
            time_separator, tz_suffix = TIMESTAMP_FORMATS[
                format_index % len(TIMESTAMP_FORMATS)
            ]
            return value.isoformat(time_separator) + tz_suffix
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if separator in text or '"' in text
            else text
        )

    return separator.join(map(format_field, values[:14]))


def build_edge_case_rows(day: date) -> list[tuple]:
    texts = [
        "".join(chars) for n in (1, 2, 3) for chars in product('a",;\t| \\é', repeat=n)
    ]
    return [
        # Ambiguous as a first line: splitting on commas also yields 14 fields.
        row(day, resource_id="," * 13),
        # This timestamp falls in a DST gap in the session time zone.
        row(day, timestamp=datetime(2024, 3, 31, 2, 30, 0, 1), success=False),
        (*[None] * 14, day),
        *(
            row(day, resource_id=text, region=None, currency=text[::-1])
            for text in texts
        ),
    ]


def test_mixed_dialects_load_in_one_run_and_preserve_values(spark, warehouse, folder):
    dialects = list(product(SEPARATORS, (True, False)))
    expected = []
    for format_index, (separator, has_header) in enumerate(dialects):
        rows = build_edge_case_rows(day := JAN1 + timedelta(days=format_index))
        lines = [HEADER.replace(",", separator)] * has_header
        lines += [format_csv_line(values, separator, format_index) for values in rows]
        line_ending = ("\n", "\r\n", "\r")[format_index % 3]
        folder.write(day, []).write_bytes(
            "".join(text + line_ending for text in lines).encode()
        )
        expected += rows
    empty_day = JAN1 + timedelta(days=len(dialects))
    folder.write(empty_day, []).write_bytes(b"")

    source_args = [
        "--source",
        str(folder.root),
        "--start",
        str(JAN1),
        "--end",
        str(empty_day),
    ]
    assert (
        main(
            ["load", "--warehouse", warehouse.root, *source_args, "--any-dialect"],
            spark,
        )
        == 0
    )
    assert_rows(warehouse.read(RAW), expected)
    assert read_ledger_counts(warehouse)[empty_day] == 0


@pytest.fixture
def any_source(spark, folder) -> Source:
    return Source(spark, str(folder.root), any_dialect=True)


def test_files_matching_no_dialect_are_rejected(folder, any_source):
    pipe_line = format_csv_line(row(JAN1), "|")
    cases = [
        ([pipe_line, pipe_line], None),
        ([pipe_line.replace("-1.0", "much"), pipe_line], "1 of 2 lines are malformed"),
        ([pipe_line] * 20 + [line(JAN1)], "1 of 21 lines are malformed"),
        (
            [HEADER, line(JAN1).replace(":00,", ":00+02:00,")],
            "1 of 1 lines are malformed",
        ),
        ([HEADER, pipe_line], "the header does not have 14 fields"),
        (
            [HEADER.replace(",", "~"), format_csv_line(row(JAN1), "~")],
            "the header does not have 14 fields",
        ),
    ]
    days = [JAN1 + timedelta(days=n) for n in range(len(cases))]
    for day, ((first_line, *remaining_lines), _) in zip(days, cases):
        folder.write(day, remaining_lines, header=first_line)
    assert [check.problem for check in any_source.check(days)] == [
        cause for _, cause in cases
    ]

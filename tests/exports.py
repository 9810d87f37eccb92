"""Small synthetic exports for tests, with deliberately dirty and malformed data."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterhouse.schema import (
    ERASURE_REQUEST_COLUMNS,
    LEDGER_COLUMNS,
    RAW_COLUMNS,
    SOURCE_COLUMNS,
)
from meterhouse.sources.export import FILES, LINES
from meterhouse.sources.layout import daily_path

HEADER = ",".join(SOURCE_COLUMNS)

_ARROW_TYPES = {
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}
_TABLES = {
    "raw_billing": RAW_COLUMNS,
    "processed_partitions": {**LEDGER_COLUMNS, "row_count": "int"},
    "billing_files": FILES.columns,
    "billing_lines": LINES.columns,
    "erasure_requests": ERASURE_REQUEST_COLUMNS,
    "drill_billing": RAW_COLUMNS,
}

# These dates cover both European DST transitions, the retention cutoff and month ends.
_STORED_DAYS = [
    *(date(2024, 1, day) for day in (1, 2, 3, 8, 15, 22, 29, 31)),
    *(date(2024, 2, day) for day in (5, 29)),
    *(date(2024, 3, day) for day in (10, 31)),
    date(2024, 4, 1),
    date(2024, 5, 1),
    *(date(2024, 6, day) for day in (7, 17, 24, 30)),
]
_EDGE_CASE_TEXTS = [
    "",
    " ",
    'a "quoted", name',
    "back\\slash\\",
    "予備",
    "😀",
    "#x",
    "a\u2028b",
    "\\N",
]
_REGIONS = [
    "north",
    "North",
    "north ",
    "fj\u00e4ll",
    "fja\u0308ll",
    "FJ\u00c4LL",
    "south",
]

_VALID_LINE = (
    "2024-07-01 10:00:00,r,1,-1.5,north,basic,create,true,server,i,EUR,2024,7,1"
)
MALFORMED_LINES = [
    " ",
    HEADER,
    _VALID_LINE + ",",
    _VALID_LINE.rsplit(",", 1)[0],
    *(
        _VALID_LINE.replace(valid, invalid, 1)
        for valid, invalid in [
            (",r,", ',r"r,'),
            (",r,", ',"r"r,'),
            (",r,", ',"r,'),
            (",r,", ', "r",'),
            ("2024-07-01", "2023-02-29"),
            ("2024-07-01", "1900-02-29"),
            ("2024-07-01", "2024-04-31"),
            ("2024-07-01", "2024-7-01"),
            ("10:00:00", "24:00:00"),
            ("10:00:00", "10:00:60"),
            ("10:00:00", "10:00:00Z"),
            ("10:00:00", "10:00:00.1234567"),
            ("10:00:00", "10:00"),
            (",1,", ",+1,"),
            (",1,", ", 1,"),
            (",1,", ",1.0,"),
            (",1,", ",\u0661,"),
            (",1,", ",9223372036854775808,"),
            (",1,", ",-9223372036854775809,"),
            ("-1.5", "NaN"),
            ("-1.5", "1.5d"),
            ("-1.5", ".5"),
            ("-1.5", "1."),
            ("-1.5", '"1,5"'),
            ("true", "t"),
            ("true", "1"),
            (",2024,", ",2147483648,"),
            (",7,1", ",7,1\u2028"),
        ]
    ),
]
VALID_EDGE_CASE_LINES = [
    '"2024-02-29T23:59:59.999999","","0009223372036854775807","-1E+2",'
    'x,,"",TRUE,,,EUR,"2024",07,-0',
    '2000-02-29 00:00:00.1,"""",-9223372036854775808,2e-3,'
    '" a ",\\,"\\",fAlSe,",",""",""",JPY,-2147483648,,',
    "1969-12-31 23:59:59.5,#,0,-0.0,north,basic,create,,,,USD,2147483647,13,32",
]


def write_export(folder: Path, **tables: list[tuple]) -> str:
    """Write the given rows as a Parquet export and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in _TABLES.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def to_line(row: tuple) -> str:
    """Serialize a row's source columns as a CSV record."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text
        )

    return ",".join(map(format_field, row[: len(SOURCE_COLUMNS)]))


def generate_dirty_rows(
    rng: random.Random, day: date, count: int, passes_staging: bool = False
) -> list[tuple]:
    """Generate dirty raw rows, skewed so one user and one resource each have about a third."""

    def maybe_corrupt(default, *edge_cases, required: bool = False):
        choices = [
            value
            for value in edge_cases
            if not (value is None and required and passes_staging)
        ]
        return rng.choice(choices) if choices and rng.random() < 0.12 else default

    rows = []
    for _ in range(count):
        event_time = datetime.combine(day, datetime.min.time()) + timedelta(
            minutes=20 * rng.randrange(12)
        )
        shifted_time = event_time - timedelta(days=rng.choice([1, 7, 40, 100, -1, -95]))
        user = 7 if rng.random() < 1 / 3 else rng.randrange(-1, 60)
        resource = (
            "hot" if user == 7 else f"r{user // rng.choice([1, 1, 1, 1, 1, 1, 1, 2])}"
        )
        reported_date = maybe_corrupt(
            day, *(day + timedelta(days=n) for n in (-2, -1, 1, 2))
        )
        edge_case_name = rng.choice(_EDGE_CASE_TEXTS) + str(user % 2 * user or "")
        rows.append(
            (
                maybe_corrupt(
                    event_time,
                    shifted_time,
                    shifted_time,
                    None,
                    datetime(1969, 12, 31, 23, 59),
                    required=True,
                ),
                maybe_corrupt(resource, None, f"i{user}", edge_case_name),
                maybe_corrupt(user, None, 2**62 + user % 3, required=True),
                maybe_corrupt(
                    -rng.randrange(1, 400) / 8,
                    None,
                    0.0,
                    -0.0,
                    12.5,
                    -1e12,
                    required=True,
                ),
                maybe_corrupt(
                    rng.choice(["north", "south"]), None, *_REGIONS, required=True
                ),
                maybe_corrupt(
                    rng.choice(["basic"] * 4 + ["gold"]), None, "Basic", "\uff21", "😀"
                ),
                maybe_corrupt(rng.choice(["create", "meter"]), None, "METER"),
                maybe_corrupt(rng.random() < 0.55, None),
                maybe_corrupt(
                    rng.choice(["server", "volume", "bucket"]), None, "Server"
                ),
                maybe_corrupt(f"i{user}", None, f"i{user + 1}" if user > 40 else None),
                maybe_corrupt(
                    rng.choice(["EUR", "JPY"]),
                    None,
                    "USD",
                    "eur",
                    "USD ",
                    required=True,
                ),
                *maybe_corrupt(
                    (reported_date.year, reported_date.month, reported_date.day),
                    (None, 1, 1),
                    (2024, 0, 107),
                ),
                day,
            )
        )
    return rows + rng.choices(rows, k=count // 8) if rows else rows


def write_dirty_export(folder: Path, seed: int = 1) -> str:
    """Write an export with every data quality issue the jobs are expected to handle."""
    rng = random.Random(seed)
    raw_rows = [
        row for day in _STORED_DAYS for row in generate_dirty_rows(rng, day, 70)
    ]
    raw_rows += [(*row[:-1], _STORED_DAYS[-1]) for row in rng.sample(raw_rows, 20)]
    for amount in (float("nan"), float("inf"), float("-inf")):
        raw_rows += [
            (*row[:3], amount, *row[4:])
            for row in rng.sample(raw_rows, 2)
            for _ in range(2)
        ]
    # The only user in this partition has an erasure request.
    raw_rows += [
        (*row[:2], 3, *row[3:])
        for row in generate_dirty_rows(rng, date(2024, 4, 20), 3)
    ]

    ledger_days = {*_STORED_DAYS, date(2023, 12, 31), date(2024, 1, 4)}
    ledger_days -= {date(2024, 1, 8), date(2024, 2, 29), date(2024, 3, 10)}
    row_counts = Counter(r[14] for r in raw_rows if r[11:14] == r[14].timetuple()[:3])
    ledger = [
        (
            day,
            f"https://store.example/billing/{daily_path(day)}",
            datetime(2024, 3, 31, 2, 30),
            n,
        )
        for day in sorted(ledger_days)
        for n in [row_counts[day] + rng.choice([0, 0, 1])]
    ]

    def generate_valid_lines(day: date) -> list[str]:
        return [
            *map(to_line, generate_dirty_rows(rng, day, 25, passes_staging=True)),
            "",
        ]

    def generate_reissued_lines(day: date) -> list[str]:
        valid_rows = [
            r
            for r in raw_rows
            if r[-1] == day and None not in r and abs(r[3]) < float("inf")
        ]
        return [*map(to_line, valid_rows), *generate_valid_lines(day)]

    quoted_header = ",".join(f'"{name}"' for name in SOURCE_COLUMNS)
    content_by_day = {
        date(2023, 12, 31): (HEADER, generate_valid_lines(date(2023, 12, 31))),
        date(2024, 1, 1): (HEADER, generate_reissued_lines(date(2024, 1, 1))),
        date(2024, 1, 2): (quoted_header, generate_reissued_lines(date(2024, 1, 2))),
        date(2024, 1, 3): (HEADER, []),
        date(2024, 1, 4): (HEADER, [*generate_valid_lines(date(2024, 1, 4)), " "]),
        date(2024, 1, 8): (HEADER, generate_valid_lines(date(2024, 1, 8))),
        date(2024, 1, 9): (HEADER, generate_valid_lines(date(2024, 1, 9))),
        date(2024, 1, 15): (HEADER, [HEADER]),
        date(2024, 2, 29): (HEADER, [""]),
        date(2024, 7, 1): (
            _VALID_LINE,
            [_VALID_LINE, *generate_valid_lines(date(2024, 7, 1))],
        ),
        date(2024, 7, 2): (
            HEADER.upper(),
            [*VALID_EDGE_CASE_LINES, *generate_valid_lines(date(2024, 7, 2))],
        ),
        date(2024, 7, 3): (
            HEADER,
            [*MALFORMED_LINES, *MALFORMED_LINES[:3], _VALID_LINE],
        ),
        date(2024, 7, 4): ("", [_VALID_LINE, _VALID_LINE]),
        date(2024, 7, 5): (
            f'{HEADER},"a ""b"""',
            [f"{_VALID_LINE},1e3", f"{_VALID_LINE},7", "1"],
        ),
        date(2024, 7, 6): ("," * 13, generate_valid_lines(date(2024, 7, 6))),
        date(2024, 7, 7): ("", []),
        date(2024, 7, 31): (HEADER, generate_valid_lines(date(2024, 7, 31))),
        date(2024, 8, 1): (HEADER, generate_valid_lines(date(2024, 8, 1))),
        date(2024, 8, 2): (HEADER, ["," * 13, *generate_valid_lines(date(2024, 8, 2))]),
    }
    files = {daily_path(day): content for day, content in content_by_day.items()}
    for invalid_path in (
        "year=2024/month=7/day=8/billing.csv",
        "year=2024/month=07/day=09/billing.csv.tmp",
        "year=2024/month=02/day=30/billing.csv",
        "old/year=2024/month=07/day=10/billing.csv",
    ):
        files[invalid_path] = (
            HEADER,
            [_VALID_LINE, "x"] if "tmp" in invalid_path else [_VALID_LINE],
        )

    lines = [(path, line) for path, (_, content) in files.items() for line in content]
    lines.append((daily_path(date(2024, 7, 11)), _VALID_LINE))
    numbered_lines = [(3 * index, *line) for index, line in enumerate(lines)]
    rng.shuffle(numbered_lines)
    publish_times = [
        datetime(2024, 7, 8),
        datetime(2024, 7, 8, 0, 0, 1),
        datetime(2024, 7, 25),
    ]
    erasure_user_ids = [3, 3, 11, 41, 42, 50, 2**62, 999, None]
    return write_export(
        folder,
        raw_billing=raw_rows,
        processed_partitions=ledger,
        billing_files=[
            (path, file[0], rng.choice(publish_times)) for path, file in files.items()
        ],
        billing_lines=numbered_lines,
        erasure_requests=[
            (n, user, datetime(2024, 7, 1 + 3 * n))
            for n, user in enumerate(erasure_user_ids)
        ],
    )

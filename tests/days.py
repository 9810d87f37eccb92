"""Two days of synthetic billing data, small enough to verify by hand, and test data helpers."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterhouse.schema import ERASURE_REQUEST_COLUMNS, RAW_COLUMNS
from meterhouse.session import create_local_dataframe
from meterhouse.sources.layout import daily_path
from meterhouse.warehouse import LEDGER, Table, Warehouse
from tests.exports import HEADER, to_line

JAN1, JAN2, JAN3, JAN4 = (date(2024, 1, day) for day in (1, 2, 3, 4))

# Edge cases: a failed operation, a null outcome, the day's last microsecond, an exact duplicate,
# a refund, a late-arriving row and a zero amount.
FIRST_DAY_LINES = [
    "2024-01-01 00:00:00,res-1,1,-10.5,north,basic,create,true,compute,inv-1,EUR,2024,1,1",
    "2024-01-01 12:00:00,res-2,2,-4.5,north,basic,create,false,storage,inv-2,EUR,2024,1,1",
    "2024-01-01 13:00:00,res-1,1,-3.0,north,basic,create,,compute,inv-1,EUR,2024,1,1",
    "2024-01-01 23:59:59.999999,res-3,3,-100,north,premium,resize,true,compute,inv-3,JPY,2024,1,1",
]
SECOND_DAY_LINES = [
    "2024-01-02 08:00:00,res-4,4,-2.25,south,basic,delete,true,network,inv-4,USD,2024,1,2",
    "2024-01-02 08:00:00,res-4,4,-2.25,south,basic,delete,true,network,inv-4,USD,2024,1,2",
    "2024-01-02 09:00:00,res-4,4,1.5,south,basic,delete,true,network,inv-4,USD,2024,1,2",
    "2024-01-01 22:00:00,res-3,3,-50.0,north,premium,resize,false,compute,inv-3,JPY,2024,1,2",
    "2024-01-02 10:00:00,,5,0.0,east,standard,create,,,,EUR,2024,1,2",
]
REGION_ROWS = [
    (JAN1, "north", "EUR", 18.0, 3, 0.5),
    (JAN1, "north", "JPY", 150.0, 2, 0.5),
    (JAN2, "east", "EUR", 0.0, 1, None),
    (JAN2, "south", "USD", 3.0, 3, 1.0),
]
TIER_ROWS = [
    (JAN1, "basic", "create", "EUR", 18.0, 6.0, 3),
    (JAN1, "premium", "resize", "JPY", 150.0, 75.0, 2),
    (JAN2, "basic", "delete", "USD", 3.0, 1.0, 3),
    (JAN2, "standard", "create", "EUR", 0.0, 0.0, 1),
]


def row(on: date, label: date | None = None, **changes) -> tuple:
    """Build a default raw row for ``on``, taking year, month and day from ``label`` if given."""
    label = label or on
    values = (
        datetime(on.year, on.month, on.day, 12),
        "res-9",
        9,
        -1.0,
        "west",
        "basic",
        "create",
    )
    values += (True, "compute", "inv-9", "EUR", label.year, label.month, label.day, on)
    return tuple({**dict(zip(RAW_COLUMNS, values)), **changes}.values())


def line(on: date, label: date | None = None, **changes) -> str:
    return to_line(row(on, label, **changes))


def create_raw_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, RAW_COLUMNS)


def requests(spark: SparkSession, *user_ids: int | None) -> DataFrame:
    rows = [
        (request_id, user_id, datetime(2024, 7, 1))
        for request_id, user_id in enumerate(user_ids)
    ]
    return create_local_dataframe(spark, rows, ERASURE_REQUEST_COLUMNS)


class DailyFolder:
    """A source folder that tests populate with daily files."""

    def __init__(self, root: Path) -> None:
        self.root = root
        root.mkdir()

    def write(self, day: date, lines: Iterable[str], header: str = HEADER) -> Path:
        path = self.root / daily_path(day)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{text}\n" for text in [header, *lines]).encode())
        return path

    def write_two_days(self) -> None:
        self.write(JAN1, FIRST_DAY_LINES)
        self.write(JAN2, SECOND_DAY_LINES)


def read_ledger_counts(warehouse: Warehouse) -> dict[date, int]:
    return {
        entry.partition_date: entry.row_count
        for entry in warehouse.read(LEDGER).collect()
    }


def list_data_files(
    warehouse: Warehouse, table: Table, day: date | None = None
) -> set[Path]:
    """List a table's data files. Spark uses unique file names, so equal sets imply no writes."""
    folder = Path(
        warehouse.root, table.name, f"{table.date_column}={day}" if day else ""
    )
    return set(folder.rglob("*.parquet"))


def corrupt_partition(warehouse: Warehouse, table: Table, day: date) -> None:
    """Overwrite a partition's files with invalid bytes, so that any job that reads it fails."""
    for path in list_data_files(warehouse, table, day):
        path.write_bytes(b"not Parquet")


def read_stored_values(warehouse: Warehouse, column: str) -> set:
    """Read a column's distinct values from all warehouse Parquet files, hidden folders included."""
    tables = (
        pq.ParquetFile(path).read() for path in Path(warehouse.root).rglob("*.parquet")
    )
    return {
        value
        for table in tables
        if column in table.column_names
        for value in table[column].to_pylist()
    }

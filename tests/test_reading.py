"""Tests that readers see a consistent snapshot without coordinating with the writer."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

import pytest

from meterhouse.plans.load import load_typed_rows
from meterhouse.warehouse import LEDGER, RAW, Warehouse
from meterhouse.warehouse.folders import TableFolder
from meterhouse.warehouse.reading import KeptChanging, read_whole
from tests.days import JAN1, JAN2, read_ledger_counts, create_raw_df, row

read_without_backoff = partial(read_whole, pause=timedelta(0))


def store(warehouse: Warehouse, rows_per_day: int) -> None:
    rows = [row(JAN1), row(JAN2)] * rows_per_day
    load_typed_rows(warehouse, create_raw_df(warehouse.spark, rows), "elsewhere")


def counts(warehouse: Warehouse) -> tuple[int, int]:
    """Return the raw row count and the ledger total, using a separate Spark action for each."""
    return warehouse.read(RAW).count(), sum(read_ledger_counts(warehouse).values())


def test_read_retries_when_data_changes_between_actions(warehouse):
    store(warehouse, 1)
    observed_counts = []

    def read_during_write() -> tuple[int, int]:
        raw_count = warehouse.read(RAW).count()
        if not observed_counts:
            store(warehouse, 2)
        observed_counts.append((raw_count, sum(read_ledger_counts(warehouse).values())))
        return observed_counts[-1]

    assert read_without_backoff(warehouse, read_during_write) == (
        4,
        4,
    ) and observed_counts == [(2, 4), (4, 4)]


def test_read_sees_interrupted_write_and_retries_if_recovery_moves_files(
    warehouse, monkeypatch
):
    store(warehouse, 1)
    original_take_files = TableFolder.take_files
    read_attempts = []

    def move_files_or_interrupt(folder: TableFolder, *args) -> None:
        if folder.path == warehouse.folder(RAW).path:
            raise KeyboardInterrupt
        original_take_files(folder, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TableFolder, "take_files", move_files_or_interrupt)
        store(warehouse, 2)
    assert read_without_backoff(warehouse, lambda: counts(warehouse), attempts=1) == (
        4,
        4,
    )

    def read_during_recovery() -> int:
        raw_df = warehouse.read(RAW)
        read_attempts.append(raw_df)
        with warehouse.change():
            pass
        return raw_df.count()

    assert (
        read_without_backoff(warehouse, read_during_recovery) == 4
        and len(read_attempts) == 2
    )


def test_reader_errors_raise_immediately_and_conflicts_raise_after_max_attempts(
    warehouse,
):
    calls = []

    def raise_error() -> None:
        calls.append("failed")
        raise LookupError

    def modify_warehouse() -> None:
        calls.append("changed")
        with warehouse.change() as transaction:
            transaction.replace(LEDGER, None)

    with pytest.raises(LookupError):
        read_without_backoff(warehouse, raise_error)
    with pytest.raises(KeptChanging):
        read_without_backoff(warehouse, modify_warehouse, attempts=2)
    assert calls == ["failed", "changed", "changed"]


def test_concurrent_reader_sees_consistent_snapshots_in_commit_order(spark, warehouse):
    store(warehouse, 1)
    reader = Warehouse(spark.newSession(), warehouse.root)
    observed_counts = []
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            lambda: [store(warehouse, rows_per_day) for rows_per_day in (2, 3)]
        )
        while not write_future.done():
            observed_counts.append(
                read_without_backoff(reader, lambda: counts(reader), attempts=1000)
            )
        write_future.result()
    assert observed_counts == sorted(observed_counts) and set(observed_counts) <= {
        (2, 2),
        (4, 4),
        (6, 6),
    }
    assert len(set(observed_counts)) > 1

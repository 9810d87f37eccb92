"""Test that backfills commit in batches to limit the work lost on interruption."""

from __future__ import annotations

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.plans.load import group_files_by_size, load, recorded_days
from meterhouse.sources.daily_files import DailyFile
from meterhouse.sources.layout import daily_path
from meterhouse.warehouse import RAW, Change, Warehouse
from tests.compare import assert_rows
from tests.days import (
    JAN1,
    JAN2,
    JAN3,
    JAN4,
    read_ledger_counts,
    line,
    row,
    corrupt_partition,
)

ABSENT = -1


@given(st.lists(st.none() | st.integers(ABSENT, 12)), st.integers(0, 20))
def test_batches_are_maximal_and_within_limit_unless_single_file(sizes, limit):
    def is_valid_batch(batch: list[DailyFile]) -> bool:
        file_sizes = [file.size for file in batch if not file.problem]
        return len(file_sizes) < 2 or (
            None not in file_sizes and sum(size or 1 for size in file_sizes) <= limit
        )

    files = [
        DailyFile(day, n, "absent" if n == ABSENT else None)
        for day, n in enumerate(sizes)
    ]
    batches = group_files_by_size(files, limit)
    assert [file for batch in batches for file in batch] == files
    assert all(map(is_valid_batch, batches))
    assert not any(
        is_valid_batch([*batch, next_batch[0]])
        for batch, next_batch in zip(batches, batches[1:])
    )


def test_resumed_backfill_matches_uninterrupted_run(
    spark, warehouse, folder, source, tmp_path, monkeypatch
):
    # Row date labels cover later days in the same batch, days in the next batch, and a day with a malformed file.
    paths = [
        folder.write(JAN1, [line(JAN1, label) for label in (JAN1, JAN2, JAN3, JAN4)]),
        folder.write(JAN2, [line(JAN2, label) for label in (JAN1, JAN2, JAN4)]),
    ]
    folder.write(JAN3, [line(JAN3), "broken"])
    folder.write(JAN4, [line(JAN4)])
    expected = [row(JAN1), row(JAN1, JAN3), row(JAN2, JAN1), row(JAN2), row(JAN4)]
    baseline_warehouse = Warehouse(spark, str(tmp_path / "unbroken"))
    load(baseline_warehouse, source, JAN1, JAN4)
    assert_rows(baseline_warehouse.read(RAW), expected)

    limit = sum(path.stat().st_size for path in paths)
    original_complete = Change.complete
    staged_days = []

    def interrupt_second_commit(change: Change) -> None:
        partition_dirs = Path(warehouse.root, "_staging").glob(
            "*/held-*/*/partition_date=*"
        )
        staged_days.append({int(path.name[-2:]) for path in partition_dirs})
        assert not spark.sparkContext._jsc.getPersistentRDDs()
        if len(staged_days) == 2:
            raise KeyboardInterrupt
        original_complete(change)

    monkeypatch.setattr(Change, "complete", interrupt_second_commit)
    with pytest.raises(KeyboardInterrupt):
        load(warehouse, source, JAN1, JAN4, loss_limit=limit)
    assert staged_days == [{1, 2}, {3, 4}] and recorded_days(warehouse) == {JAN1, JAN2}

    for path in paths:
        path.unlink()
    report = load(warehouse, source, JAN1, JAN4, loss_limit=limit)
    assert (report.loaded, list(report.skipped)) == ([JAN4], [JAN3])
    assert_rows(warehouse.read(RAW), expected)
    assert read_ledger_counts(warehouse) == read_ledger_counts(baseline_warehouse)


def test_later_batches_read_only_partitions_referencing_their_dates(
    warehouse, folder, source
):
    folder.write(JAN1, [line(JAN1)])
    folder.write(JAN2, [line(JAN2), line(JAN2, label=JAN4)])
    folder.write(JAN4, [line(JAN4)])
    original_scan = source.scan

    def corrupt_first_partition_and_scan(files):
        corrupt_partition(warehouse, RAW, JAN1)
        return original_scan(files)

    source.scan = corrupt_first_partition_and_scan
    report = load(warehouse, source, JAN1, JAN4, loss_limit=0)
    assert (report.loaded, report.skipped) == (
        [JAN1, JAN2, JAN4],
        {JAN3: "no such file"},
    )
    assert_rows(warehouse.read(RAW, [JAN2, JAN4]), [row(JAN2), row(JAN4)])


def test_file_deleted_before_scan_affects_only_its_day(folder, source):
    folder.write_two_days()
    files = source.find([JAN1, JAN2])
    (folder.root / daily_path(JAN1)).unlink()
    scan = source.scan(files)
    assert [check.readable for check in scan.checks(*scan.count_lines())] == [
        False,
        True,
    ]

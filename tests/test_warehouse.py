"""Tests that warehouse changes are atomic, regardless of when the writer crashes."""

from __future__ import annotations

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from meterhouse.models.marts import REGION_MART
from meterhouse.session import create_local_dataframe
from meterhouse.storage import FileSystem, write_table
from meterhouse.warehouse import LEDGER, RAW, Warehouse
from meterhouse.warehouse.folders import TableFolder
from tests.compare import assert_rows
from tests.days import (
    JAN1,
    JAN2,
    JAN3,
    JAN4,
    list_data_files,
    read_ledger_counts,
    create_raw_df,
    row,
    read_stored_values,
)

OLD_ROWS = [row(JAN1, user_id=1), row(JAN2, user_id=2), row(JAN3, user_id=3)]
NEW_ROWS = [row(JAN1, user_id=11), row(JAN4, user_id=14)]


class SimulatedCrash(BaseException):
    """Raised to simulate a crash of the writer process."""


def stop(*_, **__):
    raise SimulatedCrash


def create_ledger_df(spark, row_counts):
    entries = [
        (day, "url", datetime(2024, 2, 1), count) for day, count in row_counts.items()
    ]
    return create_local_dataframe(spark, entries, LEDGER.columns)


@pytest.fixture
def filled(spark, warehouse) -> Warehouse:
    return warehouse.restore(
        create_raw_df(spark, OLD_ROWS),
        create_ledger_df(spark, {JAN1: 1, JAN2: 1, JAN3: 1}),
    )


def apply_partition_changes(warehouse: Warehouse, once_staged=lambda: None) -> None:
    spark, days = warehouse.spark, [JAN1, JAN2, JAN4]
    with warehouse.change() as change:
        change.replace(RAW, create_raw_df(spark, NEW_ROWS), days)
        change.replace(
            LEDGER, create_ledger_df(spark, {JAN1: 1, JAN2: 0, JAN4: 1}), days
        )
        change.state.built_through = JAN4
        once_staged()


def assert_changed(warehouse: Warehouse) -> None:
    assert_rows(warehouse.read(RAW), [*NEW_ROWS, OLD_ROWS[2]])
    assert read_ledger_counts(warehouse) == {JAN1: 1, JAN2: 0, JAN3: 1, JAN4: 1}
    assert warehouse.state().built_through == JAN4


def restart_warehouse(warehouse: Warehouse) -> Warehouse:
    restarted = Warehouse(warehouse.spark, warehouse.root)
    with restarted.change():
        pass
    return restarted


def read_users_after_cleanup(warehouse: Warehouse) -> set[int]:
    """Delete the reported leftover directories and return the user IDs in all remaining files."""
    leftover_dirs = warehouse.leftovers()
    assert leftover_dirs
    for directory in leftover_dirs:
        shutil.rmtree(directory.removeprefix("file:"))
    return read_stored_values(warehouse, "user_id")


def test_change_replaces_adds_and_clears_only_target_partitions(filled):
    unchanged_files = list_data_files(filled, RAW, JAN3)
    apply_partition_changes(filled)

    assert_changed(filled)
    assert list_data_files(filled, RAW, JAN3) == unchanged_files
    assert filled.leftovers() == []
    assert read_stored_values(filled, "user_id") == {3, 11, 14}


def test_change_overwrites_existing_partition(spark, filled):
    with filled.change() as change:
        change.replace(RAW, create_raw_df(spark, NEW_ROWS[:1]), [JAN1])
    assert_rows(filled.read(RAW), [NEW_ROWS[0], *OLD_ROWS[1:]])


def test_crash_before_commit_leaves_data_unchanged(filled, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "_commit", stop)
        apply_partition_changes(filled)

    assert_rows(filled.read(RAW), OLD_ROWS)
    assert_rows(restart_warehouse(filled).read(RAW), OLD_ROWS)
    assert read_users_after_cleanup(filled) == {1, 2, 3}


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (Warehouse, "_publish"),
        (TableFolder, "empty"),
        (TableFolder, "take_files"),
        (TableFolder, "keep_schema"),
        (Warehouse, "_write_state"),
    ],
)
def test_next_change_recovers_from_crash_after_commit(filled, monkeypatch, owner, step):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        apply_partition_changes(
            filled, once_staged=lambda: patch.setattr(owner, step, stop)
        )

    assert filled.leftovers() == []
    assert_changed(filled)
    assert_changed(restart_warehouse(filled))
    assert filled.leftovers() == [] and read_stored_values(filled, "user_id") == {
        3,
        11,
        14,
    }


def test_crash_during_overwrite_loses_no_rows(filled, monkeypatch):
    def move_old_files_and_crash(*_):
        staging_dir = Path(filled.root, RAW.name, ".spark-staging-1")
        staging_dir.mkdir()
        for path in list_data_files(filled, RAW, JAN1) | list_data_files(
            filled, LEDGER
        ):
            path.rename(staging_dir / path.name)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(TableFolder, "empty", move_old_files_and_crash)
        apply_partition_changes(filled)

    assert_changed(filled)
    assert_changed(restart_warehouse(filled))
    assert read_users_after_cleanup(filled) == {3, 11, 14}
    assert_changed(filled)


@pytest.mark.parametrize("dates", [[JAN1], None])
def test_rows_are_written_once(spark, filled, dates):
    with filled.change() as change:
        staged = change.replace(RAW, create_raw_df(spark, NEW_ROWS[:1]), dates)
        staged_filenames = {path.name for path in Path(staged.path).rglob("*.parquet")}
    assert {
        path.name for path in list_data_files(filled, RAW, JAN1)
    } == staged_filenames


def test_single_job_clears_any_number_of_partitions(spark, warehouse):
    days = [JAN1 + timedelta(days=n) for n in range(12)]
    warehouse.restore(create_raw_df(spark, map(row, days)))
    unchanged_files = list_data_files(warehouse, RAW, days[-1])
    sc = spark.sparkContext
    for days_to_clear in (days[:1], days[1:-1]):
        with warehouse.change() as change:
            change.replace(RAW, None, days_to_clear)
            sc.setJobGroup(job_group := f"emptying {len(days_to_clear)} days", "")
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 1

    remaining_dirs = Path(warehouse.root, RAW.name).glob("partition_date=*")
    assert {
        path
        for directory in remaining_dirs
        for path in (directory, *directory.iterdir())
    } == {path for file in unchanged_files for path in (file, file.parent)}
    assert_rows(warehouse.read(RAW), [row(days[-1])])


def test_partial_directory_move_is_completed(spark, tmp_path):
    for name in ("staged/a", "staged/b", "table/c"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    FileSystem(spark, str(tmp_path)).move_into_place(
        f"{tmp_path}/staged", f"{tmp_path}/table"
    )
    assert sorted(path.name for path in (tmp_path / "table").iterdir()) == [
        "a",
        "b",
        "c",
    ]


def test_concurrent_writer_conflict_prevents_commit(spark, filled):
    with pytest.raises(RuntimeError, match="another writer"), filled.change() as change:
        change.replace(RAW, create_raw_df(spark, NEW_ROWS[:1]), [JAN1])
        restart_warehouse(filled)
    assert_rows(filled.read(RAW), OLD_ROWS)


@pytest.mark.parametrize("by_date", [False, True])
def test_upsert_matches_null_keys_with_or_without_partitioning(
    spark, warehouse, by_date
):
    table = REGION_MART.table
    warehouse.create([table] if by_date else [])
    first_batch = [
        (None, None, "EUR", 1.0, 1, None),
        (None, "north", "EUR", 2.0, 1, None),
    ]
    second_batch = [
        (None, None, "EUR", 5.0, 2, None),
        (JAN1, "north", "EUR", 3.0, 1, 1.0),
    ]
    for rows in (first_batch, second_batch):
        with warehouse.change() as change:
            change.upsert(
                table,
                create_local_dataframe(spark, rows, table.columns),
                REGION_MART.grain,
            )

    assert_rows(warehouse.read(table), [first_batch[1], *second_batch])
    assert bool(list_data_files(warehouse, table, JAN1)) == by_date


def test_external_table_is_read_only(spark, warehouse, odd_export):
    warehouse.create(external={RAW.name: str(Path(odd_export, "raw_billing.parquet"))})
    with pytest.raises(PermissionError), warehouse.change() as change:
        change.replace(RAW, create_raw_df(spark, []))


def test_directory_with_unrelated_files_is_never_overwritten(spark, tmp_path):
    notes_file = tmp_path / "raw_billing" / "notes.txt"
    notes_file.parent.mkdir()
    notes_file.write_text("keep me")
    for path in (tmp_path, notes_file.parent, notes_file):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path)).restore(create_raw_df(spark, OLD_ROWS))
    assert notes_file.read_text() == "keep me"


def test_restore_fails_if_warehouse_exists(spark, filled):
    with pytest.raises(FileExistsError):
        filled.restore(create_raw_df(spark, []))

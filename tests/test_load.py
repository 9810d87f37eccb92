"""Tests for loading: reruns, backfills, bad files, date labels, forced reloads and failures."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from meterhouse.plans.build import update_marts
from meterhouse.plans.load import load, reload, unload
from meterhouse.plans.refresh import refresh
from meterhouse.sources.daily_files import Source
from meterhouse.sources.scan import Scan
from meterhouse.warehouse import LEDGER, RAW, Warehouse
from tests.compare import assert_rows, rows_of
from tests.days import (
    JAN1,
    JAN2,
    JAN3,
    JAN4,
    list_data_files,
    read_ledger_counts,
    line,
    create_raw_df,
    row,
)
from tests.exports import HEADER, generate_dirty_rows, to_line


@pytest.fixture
def loaded(warehouse, folder, source) -> Warehouse:
    folder.write_two_days()
    load(warehouse, source, JAN1, JAN2)
    return warehouse


def test_initial_load_records_each_day_with_its_url_and_load_time(
    warehouse, folder, source
):
    folder.write_two_days()
    # This timestamp falls in a DST gap in the session time zone.
    loaded_at = datetime(2024, 3, 31, 2, 30)
    report = load(warehouse, source, JAN1, JAN3, clock=loaded_at)

    assert (report.candidate_count, report.processed_count, report.pending_count) == (
        3,
        0,
        3,
    )
    assert report.loaded == [JAN1, JAN2]
    assert report.skipped == {JAN3: "no such file"}
    url = "https://store.example/billing/year=2024/month=01/day=0{}/billing.csv"
    entries = [(JAN1, url.format(1), loaded_at, 4), (JAN2, url.format(2), loaded_at, 5)]
    assert_rows(warehouse.read(LEDGER), entries)
    assert warehouse.read(RAW).count() == 9


def test_rerun_skips_recorded_days_and_writes_nothing(loaded, folder, source):
    files_before = list_data_files(loaded, RAW) | list_data_files(loaded, LEDGER)
    folder.write(JAN1, ["changed"])
    report = load(loaded, source, JAN1, JAN2)

    assert report.checks == []
    assert (
        list_data_files(loaded, RAW) | list_data_files(loaded, LEDGER) == files_before
    )


def test_missing_day_is_backfilled_when_its_file_arrives(loaded, folder, source):
    folder.write(JAN4, [line(JAN4)])
    assert load(loaded, source, JAN1, JAN4).loaded == [JAN4]
    folder.write(JAN3, [line(JAN3)])
    assert load(loaded, source, JAN1, JAN4).loaded == [JAN3]
    assert read_ledger_counts(loaded) == {JAN1: 4, JAN2: 5, JAN3: 1, JAN4: 1}


def test_bad_files_do_not_block_other_days(spark, warehouse, folder, source):
    folder.write(JAN1, [line(JAN1), line(JAN1, credit_usage="much"), ""])
    folder.write(JAN2, [line(JAN2)], header=HEADER + ",discount")
    folder.write(JAN3, [line(JAN3)])
    folder.write(JAN4, []).write_bytes(b"")
    outcomes_df = load(warehouse, source, JAN1, date(2024, 1, 5)).outcomes(spark)

    assert_rows(
        outcomes_df.select("status", "cause", "data_lines", "malformed_lines"),
        [
            ("rejected", "1 of 2 lines are malformed", 2, 1),
            ("rejected", "the header does not have 14 fields", 1, 0),
            ("loaded", None, 1, 0),
            ("rejected", "the header does not have 14 fields", 0, 0),
            ("missing", "no such file", None, None),
        ],
    )
    assert_rows(warehouse.read(RAW), [row(JAN3)])
    assert read_ledger_counts(warehouse) == {JAN3: 1}


def test_forced_reload_overwrites_a_day_unless_its_file_is_rejected(
    loaded, folder, source
):
    folder.write(JAN3, [line(JAN3)])
    load(loaded, source, JAN3, JAN3)
    folder.write(JAN1, [line(JAN1)] * 2)
    folder.write(JAN2, [])
    folder.write(JAN3, ["broken"])
    for _ in range(2):
        assert reload(loaded, source, [JAN1, JAN2, JAN3]).loaded == [JAN1, JAN2]
        assert_rows(loaded.read(RAW), [row(JAN1), row(JAN1), row(JAN3)])
        assert read_ledger_counts(loaded) == {JAN1: 2, JAN2: 0, JAN3: 1}


def test_load_rewrites_only_partitions_with_matching_date_labels(
    warehouse, folder, source
):
    folder.write(JAN1, [line(JAN1)])
    folder.write(JAN2, [line(JAN2), line(JAN2, label=JAN3)])
    load(warehouse, source, JAN1, JAN2)
    files_before = list_data_files(warehouse, RAW, JAN1)
    folder.write(JAN3, [line(JAN3, label=JAN1)])
    load(warehouse, source, JAN1, JAN3)

    assert_rows(warehouse.read(RAW), [row(JAN1), row(JAN2), row(JAN3, label=JAN1)])
    assert list_data_files(warehouse, RAW, JAN1) == files_before
    assert read_ledger_counts(warehouse) == {JAN1: 1, JAN2: 1, JAN3: 0}


def test_date_labels_can_be_ignored(warehouse, folder, source):
    folder.write(JAN1, [line(JAN1, label=JAN2), line(JAN1, label=JAN3)])
    folder.write(JAN2, [])
    load(warehouse, source, JAN1, JAN3, by_label=False)
    folder.write(JAN3, [])
    load(warehouse, source, JAN1, JAN3, by_label=False)
    assert_rows(warehouse.read(RAW), [row(JAN1, label=JAN2), row(JAN1, label=JAN3)])


def test_unloaded_day_is_removed_from_marts_and_is_pending_again(loaded, source):
    update_marts(loaded)
    assert unload(loaded, [JAN2, JAN4]).rows == {JAN2: 5}
    assert read_ledger_counts(loaded) == {JAN1: 4} and loaded.read(RAW).count() == 4
    assert update_marts(loaded) == {JAN1, JAN2}
    assert load(loaded, source, JAN1, JAN2).loaded == [JAN2]
    assert unload(loaded, [JAN4]).rows == {} and loaded.read(RAW).count() == 9


def test_load_after_build_scans_only_partitions_with_matching_date_labels(
    warehouse, folder, source
):
    folder.write(JAN1, [line(JAN1), line(JAN1, label=JAN4)])
    folder.write(JAN2, [line(JAN2), line(JAN2, label=JAN3)])
    refresh(warehouse, source, JAN1, JAN2)
    # Corrupt this partition so the load fails unless it is pruned.
    for path in list_data_files(warehouse, RAW, JAN1):
        path.write_bytes(b"not Parquet")
    folder.write(JAN3, [line(JAN3)])
    load(warehouse, source, JAN1, JAN3)
    assert_rows(warehouse.read(RAW, [JAN2, JAN3]), [row(JAN2), row(JAN3)])


@pytest.mark.parametrize(
    ("seed", "builds_after"), [(1, ()), (2, ()), (3, (0,)), (4, (0, 1))]
)
def test_batch_loads_match_sequential_daily_loads(
    warehouse, folder, source, seed, builds_after
):
    rng = random.Random(seed)
    days = [JAN1 + timedelta(days=n) for n in range(6)]
    expected: list[tuple] = []
    expected_counts = {}
    for run in range(3):
        batch_days = sorted(rng.sample(days, 3))
        for day in batch_days:
            rows = [
                tuple(v if v != "" else None for v in r)
                for r in generate_dirty_rows(rng, day, 30)
            ]
            folder.write(day, map(to_line, rows))
            date_parts = (day.year, day.month, day.day)
            expected = [
                r for r in expected if r[11:14] != date_parts and r[14] != day
            ] + rows
            expected_counts[day] = sum(r[11:14] == date_parts for r in expected)
        reload(warehouse, source, batch_days)
        if run in builds_after:
            update_marts(warehouse)
    assert_rows(warehouse.read(RAW), expected)
    assert read_ledger_counts(warehouse) == expected_counts


def test_failed_write_aborts_the_run_and_changes_nothing(
    loaded, folder, source, monkeypatch
):
    rows_before = rows_of(loaded.read(RAW))
    folder.write(JAN1, [line(JAN1)])
    original_lines = Scan.lines
    failing_filter = "raise_error('made-up disk error') IS NULL"
    monkeypatch.setattr(
        Scan, "lines", lambda scan: original_lines(scan).filter(failing_filter)
    )

    with pytest.raises(Exception, match="disk"):
        reload(loaded, source, [JAN1])
    assert_rows(loaded.read(RAW), rows_before)
    assert read_ledger_counts(loaded) == {JAN1: 4, JAN2: 5}


def test_rows_of_unrecorded_days_are_hidden_until_their_day_loads(
    spark, warehouse, folder, source
):
    warehouse.restore(
        create_raw_df(spark, [row(JAN1, user_id=1), row(JAN2, user_id=1)])
    )
    assert warehouse.recorded_rows().isEmpty()
    folder.write(JAN1, [line(JAN1)])
    load(warehouse, source, JAN1, JAN2)
    assert_rows(warehouse.recorded_rows(), [row(JAN1)])


def test_load_stages_files_in_a_landing_directory(spark, warehouse, folder, tmp_path):
    folder.write_two_days()
    source = Source(spark, str(folder.root), landing=str(tmp_path / "landing"))
    report = load(warehouse, source, JAN1, JAN3)

    assert report.skipped == {JAN3: "no such file"}
    assert read_ledger_counts(warehouse) == {JAN1: 4, JAN2: 5}
    assert len(list((tmp_path / "landing").rglob("billing.csv"))) == 2


def test_reversed_date_range_loads_nothing(warehouse, folder, source):
    folder.write_two_days()
    assert load(warehouse, source, JAN2, JAN1).candidate_count == 0
    assert warehouse.read(RAW).isEmpty()

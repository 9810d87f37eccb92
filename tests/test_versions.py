"""Tests that loads track the versions of validated files and reread only changed files."""

from __future__ import annotations

import json
from datetime import date

import pytest

from meterhouse.cli import main
from meterhouse.models.marts import REGION_MART
from meterhouse.plans import versions
from meterhouse.plans.load import load, load_typed_rows
from meterhouse.plans.refresh import refresh
from meterhouse.sources.daily_files import DailyFile, Source
from meterhouse.sources.scan import FileCheck
from meterhouse.streaming.files import ingest_files
from meterhouse.warehouse import RAW, Change
from meterhouse.warehouse.state import Rejection, State
from tests.compare import assert_rows
from tests.days import (
    FIRST_DAY_LINES,
    JAN1,
    JAN2,
    REGION_ROWS,
    SECOND_DAY_LINES,
    list_data_files,
    read_ledger_counts,
    line,
    create_raw_df,
    row,
)

# A synthetic malformed line that causes its file to be rejected.
BROKEN = "broken"


def track_source_reads(source: Source) -> list[date]:
    """Return a list that records the date of each file the source subsequently copies or opens."""
    read_dates, original_scan = [], source.scan

    def record_and_scan(files):
        read_dates.extend(file.day for file in files if not file.problem)
        return original_scan(files)

    source.scan = record_and_scan
    return read_dates


@pytest.mark.parametrize("fetched", [False, True])
def test_rejection_is_cached_until_file_changes(
    spark, warehouse, folder, tmp_path, fetched
):
    source = Source(
        spark, str(folder.root), landing=str(tmp_path / "landing") if fetched else None
    )
    folder.write(JAN1, [line(JAN1), line(JAN1, success="nope")])
    read_dates = track_source_reads(source)
    first_load, second_load = (load(warehouse, source, JAN1, JAN1) for _ in range(2))
    assert (
        first_load.checks
        == second_load.checks
        == [FileCheck(JAN1, 2, 1, "1 of 2 lines are malformed")]
    )
    assert (read_dates, first_load.unread, second_load.unread) == (
        [JAN1],
        set(),
        {JAN1},
    )

    assert not load(warehouse, source, JAN1, JAN1, force=[JAN1]).unread
    # The corrected file is the same size as the rejected one.
    folder.write(JAN1, [line(JAN1), line(JAN1)])
    assert load(warehouse, source, JAN1, JAN1).loaded == [JAN1]
    assert read_dates == [JAN1] * 3 and not warehouse.state().rejections


def test_refresh_reloads_only_reissued_file_and_updates_marts(
    spark, warehouse, folder, source
):
    folder.write(JAN1, FIRST_DAY_LINES)
    folder.write(JAN2, SECOND_DAY_LINES[:2])
    refresh(warehouse, source, JAN1, JAN2)
    folder.write(JAN2, SECOND_DAY_LINES)
    unchanged_files = list_data_files(warehouse, RAW, JAN1)
    assert not load(warehouse, source, JAN1, JAN2).checks

    path_args = ["--warehouse", warehouse.root, "--source", source.location]
    date_args = ["--start", str(JAN1), "--end", str(JAN2)]
    assert (
        main(["refresh", *path_args, *date_args, "--incremental", "--reissued"], spark)
        == 0
    )
    assert_rows(warehouse.read(REGION_MART.table), REGION_ROWS)
    assert read_ledger_counts(warehouse) == {JAN1: 4, JAN2: 5}
    assert list_data_files(warehouse, RAW, JAN1) == unchanged_files
    assert not load(warehouse, source, JAN1, JAN2, reissued=True).checks


def test_malformed_reissue_or_deleted_file_preserves_stored_rows(
    warehouse, folder, source
):
    folder.write(JAN1, [line(JAN1)])
    deleted_file = folder.write(JAN2, [line(JAN2)])
    load(warehouse, source, JAN1, JAN2)
    folder.write(JAN1, [BROKEN])
    deleted_file.unlink()
    read_dates = track_source_reads(source)
    for _ in range(2):
        assert list(load(warehouse, source, JAN1, JAN2, reissued=True).skipped) == [
            JAN1
        ]
    assert read_dates == [JAN1]
    assert_rows(warehouse.read(RAW), [row(JAN1), row(JAN2)])


def test_unversioned_partition_is_tracked_and_interrupted_reload_is_retried(
    spark, warehouse, folder, source, monkeypatch
):
    load_typed_rows(warehouse, create_raw_df(spark, [row(JAN1)]), "elsewhere")
    folder.write(JAN1, [line(JAN1, user_id=1)])
    assert not load(warehouse, source, JAN1, JAN1, reissued=True).checks

    def raise_interrupt(_) -> None:
        raise KeyboardInterrupt

    folder.write(JAN1, [line(JAN1, user_id=2)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Change, "complete", raise_interrupt)
        load(warehouse, source, JAN1, JAN1, reissued=True)
    assert load(warehouse, source, JAN1, JAN1, reissued=True).loaded == [JAN1]
    assert_rows(warehouse.read(RAW), [row(JAN1, user_id=2)])


def test_stream_ingests_file_corrected_in_place(warehouse, folder, source, tmp_path):
    folder.write(JAN1, [BROKEN])
    ingest_files(warehouse, source, str(tmp_path / "progress")).awaitTermination()
    folder.write_two_days()
    ingest_files(warehouse, source, str(tmp_path / "progress")).awaitTermination()
    assert_rows(warehouse.read(REGION_MART.table), REGION_ROWS)


def test_cached_rejection_requires_same_version_and_validation_rules(spark, source):
    state = State()
    failed_checks = [FileCheck(day, 1, 1, "malformed") for day in (JAN1, JAN2)]
    files = [DailyFile(JAN1, version="a"), DailyFile(JAN2)]
    versions.record_file_checks(state, source, files, failed_checks)
    versions.record_file_checks(
        state, source, files, [FileCheck(JAN1, problem="an outage")]
    )
    assert versions.known_rejections(state, source, files) == {JAN1: failed_checks[0]}
    assert not versions.known_rejections(state, source, [DailyFile(JAN1, version="b")])
    lenient_source = Source(spark, source.location, any_dialect=True)
    assert not versions.known_rejections(state, lenient_source, files)


def test_reissued_days_excludes_expired_partitions(warehouse):
    with warehouse.change() as change:
        change.state.deleted_before = JAN2
        change.state.loaded_versions = {JAN1: "a", JAN2: "a"}
    files = [DailyFile(day, version="b") for day in (JAN1, JAN2)]
    assert versions.reissued_days(warehouse, files) == {JAN2}


def test_state_round_trips_through_json_with_optional_version_fields():
    rejection = Rejection("b", False, 2, 1, "malformed")
    state = State(loaded_versions={JAN1: "a", JAN2: None}, rejections={JAN2: rejection})
    state_json = json.loads(json.dumps(state.to_json()))
    assert State.from_json(state_json) == state
    del state_json["loaded_versions"], state_json["rejections"]
    assert State.from_json(state_json) == State()

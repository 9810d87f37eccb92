"""Tests that erasure removes the erased rows from published marts and changes nothing else."""

from __future__ import annotations

from datetime import datetime

import pytest

from meterhouse.cli import main
from meterhouse.models.extensions import Extensions, CustomMart, define
from meterhouse.models.marts import REGION_MART, TIER_MART
from meterhouse.plans.build import build, update_marts
from meterhouse.plans.load import load, reload, unload
from meterhouse.plans.refresh import refresh
from meterhouse.privacy.erasure import erase_and_correct
from meterhouse.privacy.retention import ANONYMOUS_USER, anonymize_before, delete_before
from meterhouse.quality.quarantine import publish_with_quarantine
from meterhouse.schema import ERASURE_REQUEST_COLUMNS
from meterhouse.streaming.erasure import apply_requests
from meterhouse.streaming.runner import read_parquet_stream
from meterhouse.warehouse import RAW, Warehouse
from meterhouse.warehouse.tables import SUPERSEDED
from tests.compare import assert_rows
from tests.days import (
    JAN1,
    JAN2,
    JAN3,
    REGION_ROWS,
    TIER_ROWS,
    list_data_files,
    line,
    requests,
    row,
    corrupt_partition,
    read_stored_values,
)

USERS_PER_DAY = CustomMart(
    "mart_users", ["operation_date"], {"users": "count(DISTINCT user_id)"}
)
LATE_ROW_VALUES = {"timestamp": datetime(2024, 1, 1, 9), "credit_usage": -500.0}
WITHOUT_USER_2 = [(JAN1, "north", "EUR", 13.5, 2, 1.0), *REGION_ROWS[1:]]


@pytest.fixture
def loaded(warehouse, folder, source) -> Warehouse:
    folder.write_two_days()
    load(warehouse, source, JAN1, JAN2)
    return warehouse


def test_erasure_does_not_publish_rows_blocked_by_validation(
    spark, loaded, folder, source
):
    update_marts(loaded)
    folder.write(
        JAN3,
        [
            line(JAN3, region=None, **LATE_ROW_VALUES),
            line(JAN3, **LATE_ROW_VALUES),
            line(JAN3, user_id=2),
        ],
    )
    assert not refresh(loaded, source, JAN1, JAN3).build.passed

    erase_and_correct(loaded, requests(spark, 2))
    assert_rows(loaded.read(REGION_MART.table), WITHOUT_USER_2)
    tier_row = (JAN1, "basic", "create", "EUR", 13.5, 6.75, 2)
    assert_rows(loaded.read(TIER_MART.table), [tier_row, *TIER_ROWS[1:]])

    folder.write(JAN3, [line(JAN3, **LATE_ROW_VALUES)])
    reload(loaded, source, [JAN3])
    assert build(loaded, incremental=True).passed
    late_row = (JAN1, "west", "EUR", 500.0, 1, 1.0)
    assert_rows(loaded.read(REGION_MART.table), [*WITHOUT_USER_2, late_row])


def test_erasure_removes_user_from_marts_after_reload_superseded_their_rows(
    spark, loaded, folder, source
):
    extensions = Extensions(marts=[USERS_PER_DAY])
    define(loaded, extensions)
    update_marts(loaded)
    folder.write(JAN1, [line(JAN1, region=None)])
    reload(loaded, source, [JAN1])

    erase_and_correct(loaded, requests(spark, 2))
    assert_rows(loaded.read(REGION_MART.table), WITHOUT_USER_2)
    assert_rows(
        loaded.read(extensions.table(spark, USERS_PER_DAY)), [(JAN1, 2), (JAN2, 2)]
    )
    assert "res-2" not in read_stored_values(loaded, "resource_id")

    update_marts(loaded)
    assert not list_data_files(loaded, SUPERSEDED)


def test_retention_applies_to_superseded_rows(loaded):
    update_marts(loaded)
    unload(loaded, [JAN1, JAN2])
    delete_before(loaded, JAN2)
    assert read_stored_values(loaded, "day") == {2}
    anonymize_before(loaded, JAN3)
    assert read_stored_values(loaded, "resource_id") == {None}


def test_mart_correction_reads_only_partitions_with_erased_rows(
    spark, loaded, folder, source, monkeypatch
):
    folder.write(JAN3, [line(JAN3, user_id=None, **LATE_ROW_VALUES)])
    load(loaded, source, JAN1, JAN3)
    publish_with_quarantine(loaded)

    def corrupt_other_partitions(_) -> None:
        for day in (JAN2, JAN3):
            corrupt_partition(loaded, RAW, day)

    # Patch the last erasure step. Both partitions hold late-arriving rows for the erased date.
    monkeypatch.setattr(
        "meterhouse.privacy.erasure.require_no_copies", corrupt_other_partitions
    )
    erase_and_correct(loaded, requests(spark, 2))
    assert_rows(loaded.read(REGION_MART.table), WITHOUT_USER_2)


@pytest.mark.parametrize("way", ["command", "stream"])
def test_erasing_anonymous_id_removes_real_user_and_keeps_anonymized_rows(
    spark, warehouse, folder, source, tmp_path, way
):
    folder.write(JAN1, [line(JAN1), line(JAN1, user_id=ANONYMOUS_USER)])
    folder.write(JAN2, [line(JAN2), line(JAN2, user_id=ANONYMOUS_USER)])
    load(warehouse, source, JAN1, JAN2)
    anonymize_before(warehouse, JAN2)
    unaffected_files = list_data_files(warehouse, RAW, JAN1)
    requests_path = str(tmp_path / "requests")

    requests(spark, ANONYMOUS_USER).write.parquet(requests_path)
    if way == "command":
        assert (
            main(
                ["erase", "--warehouse", warehouse.root, "--requests", requests_path],
                spark,
            )
            == 0
        )
    else:
        requests_stream = read_parquet_stream(
            spark, requests_path, ERASURE_REQUEST_COLUMNS
        )
        apply_requests(
            warehouse, requests_stream, str(tmp_path / "checkpoint")
        ).awaitTermination()

    anonymized_row = row(
        JAN1, user_id=ANONYMOUS_USER, resource_id=None, invoice_id=None
    )
    assert_rows(warehouse.read(RAW), [anonymized_row, anonymized_row, row(JAN2)])
    assert list_data_files(warehouse, RAW, JAN1) == unaffected_files
    assert reload(warehouse, source, [JAN1, JAN2]).withheld == {JAN2: (1, 1)}
    assert_rows(warehouse.read(RAW), [anonymized_row, anonymized_row, row(JAN2)])

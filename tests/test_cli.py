"""CLI tests covering the initial load through erasure and retention."""

from __future__ import annotations

from datetime import datetime

import pytest

from meterhouse.cli import SECRET_VARIABLE, main
from meterhouse.models.marts import REGION_MART, TIER_MART
from meterhouse.warehouse import RAW
from tests.compare import assert_rows
from tests.days import JAN1, JAN3, REGION_ROWS, TIER_ROWS, line, create_raw_df, row
from tests.exports import write_export


def test_warehouse_lifecycle(spark, warehouse, folder, tmp_path, capsys, monkeypatch):
    def run_cli(command: str, *args: str) -> int:
        return main([command, "--warehouse", warehouse.root, *args], spark)

    source_args = [
        "--source",
        str(folder.root),
        "--start",
        "2024-01-01",
        "--end",
        "2024-01-03",
    ]
    folder.write_two_days()
    assert run_cli("refresh", *source_args) == 0
    assert (
        run_cli("sql", "SELECT sum(credit_used) AS all_credits FROM stg_billing") == 0
    )
    assert "171.0" in capsys.readouterr().out

    folder.write(JAN3, [line(JAN3, currency=None)])
    assert run_cli("refresh", *source_args) == 1
    assert run_cli("quarantine") == 0
    assert_rows(warehouse.read(REGION_MART.table), REGION_ROWS)

    erasure_requests = [(1, 3, datetime(2024, 7, 1)), (2, 9, datetime(2024, 7, 1))]
    export_dir = write_export(tmp_path / "export", erasure_requests=erasure_requests)
    assert run_cli("erase", "--requests", f"{export_dir}/erasure_requests.parquet") == 0
    assert_rows(warehouse.read(REGION_MART.table), [REGION_ROWS[0], *REGION_ROWS[2:]])

    assert run_cli("build") == 0
    assert run_cli("expire", "--before", "2024-01-02") == 0
    assert run_cli("anonymize", "--before", "2024-01-03") == 0
    assert_rows(warehouse.read(RAW).select("user_id"), [(-1,)] * 4)

    monkeypatch.setenv(SECRET_VARIABLE, "made up for this test")
    assert run_cli("pseudonymize", "--output", str(tmp_path / "tokens")) == 0
    assert spark.read.parquet(str(tmp_path / "tokens")).count() == 4


def test_erase_updates_marts_published_after_null_quarantine(
    spark, warehouse, folder, tmp_path
):
    def run_cli(command: str, *args: str) -> int:
        return main([command, "--warehouse", warehouse.root, *args], spark)

    folder.write_two_days()
    folder.write(JAN3, [line(JAN1, JAN3, currency=None)])
    source_args = [
        "--source",
        str(folder.root),
        "--start",
        "2024-01-01",
        "--end",
        "2024-01-03",
    ]
    assert run_cli("refresh", *source_args) == 1
    assert run_cli("quarantine") == 0
    export_dir = write_export(
        tmp_path / "export", erasure_requests=[(1, 3, datetime(2024, 7, 1))]
    )
    assert run_cli("erase", "--requests", f"{export_dir}/erasure_requests.parquet") == 0

    assert_rows(warehouse.read(REGION_MART.table), [REGION_ROWS[0], *REGION_ROWS[2:]])
    assert_rows(warehouse.read(TIER_MART.table), [TIER_ROWS[0], *TIER_ROWS[2:]])


def test_expire_retains_rows_missing_from_marts_unless_forced(spark, warehouse):
    warehouse.restore(create_raw_df(spark, [row(JAN1)]))
    expire_args = ["expire", "--warehouse", warehouse.root, "--before", "2024-01-02"]
    assert main(expire_args, spark) == 1 and warehouse.read(RAW).count() == 1
    assert (
        main([*expire_args, "--even-if-marts-lag"], spark) == 0
        and warehouse.read(RAW).isEmpty()
    )


def test_rejects_nonexistent_warehouse(spark, warehouse):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["expire", "--warehouse", warehouse.root, "--before", "2024-01-01"], spark)
    assert not warehouse.exists()


def test_source_commands_print_reports_without_warehouse(spark, folder, capsys):
    folder.write_two_days()
    folder.write(JAN3, ["made-up junk"])
    source_args = [
        "--source",
        str(folder.root),
        "--start",
        "2024-01-01",
        "--end",
        "2024-01-03",
    ]
    assert (
        main(["explore", *source_args], spark)
        == main(["diagnose", *source_args], spark)
        == 0
    )
    stdout = capsys.readouterr().out
    assert "rows in all files: 9" in stdout and "made-up junk" in stdout


def test_query_runs_by_name_or_lists_available_queries(spark, odd_export, capsys):
    assert main(["query", "--export", odd_export, "load_summary"], spark) == 0
    assert "pending_count" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query named"):
        main(["query", "--export", odd_export, "nothing"], spark)
    assert "invoice_totals: " in capsys.readouterr().out

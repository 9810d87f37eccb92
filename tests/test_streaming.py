"""Tests for streaming queries, including checkpoint recovery and micro-batch replay."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from meterhouse.models.marts import REGION_MART, TIER_MART
from meterhouse.plans.load import LOAD_ATTEMPTS
from meterhouse.privacy.erasure import erasure_summary
from meterhouse.schema import ERASURE_REQUEST_COLUMNS, OPERATION_COLUMNS, RAW_COLUMNS
from meterhouse.session import create_local_dataframe
from meterhouse.streaming import aggregates
from meterhouse.streaming.deduplicate import (
    deduplicate,
    read_operations,
    filter_new_operations,
)
from meterhouse.streaming.erasure import apply_requests
from meterhouse.streaming.files import ingest_files
from meterhouse.streaming.runner import read_parquet_stream
from meterhouse.warehouse import RAW
from tests.compare import assert_rows
from tests.days import (
    FIRST_DAY_LINES,
    JAN1,
    JAN2,
    JAN3,
    JAN4,
    REGION_ROWS,
    SECOND_DAY_LINES,
    TIER_ROWS,
    read_ledger_counts,
    line,
    create_raw_df,
    row,
)


def remove_last_commit(checkpoint: Path) -> None:
    """Force a replay of the last batch by simulating a crash between its writes and its commit."""
    commits_dir = checkpoint / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def run_stream_with_replay(
    spark, tmp_path: Path, start_query, columns, *batches
) -> None:
    """Run the streaming query after writing each input batch, forcing a replay of the first."""
    input_dir = tmp_path / "inbox"
    checkpoint = tmp_path / "checkpoint"
    for batch_index, rows in enumerate(batches):
        create_local_dataframe(spark, rows, columns).write.mode("append").parquet(
            str(input_dir)
        )
        start_query(
            read_parquet_stream(spark, str(input_dir), columns), str(checkpoint)
        ).awaitTermination()
        if batch_index == 0:
            remove_last_commit(checkpoint)


def test_files_are_ingested_exactly_once_in_any_order(
    warehouse, folder, source, tmp_path
):
    checkpoint = tmp_path / "checkpoint"
    folder.write(JAN2, SECOND_DAY_LINES)
    folder.write(JAN3, ["broken"])
    misplaced_file = (
        folder.root / "old" / folder.write(JAN1, [line(JAN1)]).relative_to(folder.root)
    )
    misplaced_file.parent.mkdir(parents=True)
    (folder.root / misplaced_file.relative_to(folder.root / "old")).rename(
        misplaced_file
    )
    ingest_files(warehouse, source, str(checkpoint)).awaitTermination()
    assert read_ledger_counts(warehouse) == {JAN2: 5}

    remove_last_commit(checkpoint)
    folder.write(JAN1, FIRST_DAY_LINES)
    ingest_files(warehouse, source, str(checkpoint)).awaitTermination()

    assert warehouse.read(RAW).count() == 9
    assert_rows(warehouse.read(REGION_MART.table), REGION_ROWS)
    assert_rows(warehouse.read(TIER_MART.table), TIER_ROWS)
    rejected_df = warehouse.read(LOAD_ATTEMPTS).filter("status = 'rejected'")
    causes_df = rejected_df.select("partition_date", "cause").distinct()
    assert_rows(causes_df, [(JAN3, "1 of 1 lines are malformed")])


def test_backlog_is_fully_ingested_in_size_limited_batches(
    warehouse, folder, source, tmp_path
):
    files = {
        JAN1: FIRST_DAY_LINES,
        JAN2: SECOND_DAY_LINES,
        JAN3: ["broken"] * 1000,
        JAN4: [],
    }
    sizes = {
        day: folder.write(day, lines).stat().st_size for day, lines in files.items()
    }
    max_bytes = sizes[JAN2] + sizes[JAN4]
    checkpoint = tmp_path / "checkpoint"
    ingest_files(
        warehouse, source, str(checkpoint), batch_bytes=max_bytes
    ).awaitTermination()

    attempts_df = (
        warehouse.read(LOAD_ATTEMPTS)
        .groupBy("run_at")
        .agg({"partition_date": "collect_list"})
    )
    batches = [days for _, days in attempts_df.collect()]
    assert sorted(day for days in batches for day in days) == list(files)
    assert all(
        len(days) == 1 or sum(map(sizes.get, days)) <= max_bytes for days in batches
    )
    assert len(list(checkpoint.glob("commits/[0-9]*"))) == len(batches) >= 3
    assert_rows(warehouse.read(REGION_MART.table), REGION_ROWS)
    assert_rows(warehouse.read(TIER_MART.table), TIER_ROWS)


def test_late_rows_update_earlier_mart_dates(spark, warehouse, tmp_path):
    first_batch = [row(JAN1), row(JAN2, timestamp=None, credit_usage=None)]
    second_batch = [row(JAN3, timestamp=datetime(2024, 1, 1), success=False)]
    run_stream_with_replay(
        spark,
        tmp_path,
        partial(aggregates.maintain_mart, warehouse),
        RAW_COLUMNS,
        first_batch,
        second_batch,
    )
    assert_rows(
        warehouse.read(REGION_MART.table),
        [(JAN1, "west", "EUR", 2.0, 2, 0.5), (None, "west", "EUR", None, 1, 1.0)],
    )


def test_alerts_are_retracted_when_late_rows_lower_failure_rate(
    spark, warehouse, tmp_path
):
    def make_event(minute: int, success: bool) -> tuple:
        return row(JAN1, timestamp=datetime(2024, 1, 1, 12, minute), success=success)

    first_batch = [make_event(0, False)] * 3
    second_batch = [make_event(15, True)] * 4
    run_stream_with_replay(
        spark,
        tmp_path,
        partial(aggregates.watch_failures, warehouse),
        RAW_COLUMNS,
        first_batch,
        second_batch,
    )
    window_bounds = (datetime(2024, 1, 1, 11, 15), datetime(2024, 1, 1, 12, 15))
    assert_rows(
        warehouse.read(aggregates.FAILURE_ALERTS), [("west", *window_bounds, 3, 3, 1.0)]
    )


def test_line_counts_survive_a_restart(spark, warehouse, tmp_path):
    first_batch = [
        ("a", line(JAN1, region=None)),
        ("a", ""),
        ("b", "broken"),
        ("c", ""),
    ]
    second_batch = [
        ("a", line(JAN1, currency="eur", credit_usage=2.0)),
        ("a", "broken"),
    ]
    columns = {"path": "string", "line": "string"}
    run_stream_with_replay(
        spark,
        tmp_path,
        partial(aggregates.monitor_lines, warehouse),
        columns,
        first_batch,
        second_batch,
    )
    expected_counts = [("a", 3, 1, 1, 1, 1), ("b", 1, 1, 0, 0, 0)]
    assert_rows(warehouse.read(aggregates.LINE_QUALITY), expected_counts)


@pytest.mark.parametrize("broadcast_keys", [1000, 0])
def test_deduplicate_emits_each_operation_once(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(
        "meterhouse.streaming.deduplicate.BROADCAST_KEYS", broadcast_keys
    )
    output_dir = str(tmp_path / "operations")
    zero_usage = row(JAN1, credit_usage=0.0)
    null_timestamp = row(JAN1, timestamp=None, credit_usage=float("nan"))
    duplicates = [
        (*r[:11], 2024, 1, 2, JAN2)
        for r in (row(JAN1, credit_usage=-0.0), null_timestamp)
    ]

    def start_query(stream_df, checkpoint):
        return deduplicate(stream_df, output_dir, checkpoint)

    run_stream_with_replay(
        spark,
        tmp_path,
        start_query,
        RAW_COLUMNS,
        [zero_usage, zero_usage, null_timestamp],
        [*duplicates, row(JAN1)],
    )
    assert_rows(
        read_operations(spark, output_dir),
        [r[:11] for r in (zero_usage, null_timestamp, row(JAN1))],
    )


def test_first_batch_is_scanned_once(spark, tmp_path):
    input_dir, output_dir, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "table", "checkpoint")
    )
    distinct_rows = [
        row(JAN1),
        row(JAN1, user_id=None, region=""),
        (None,) * len(RAW_COLUMNS),
    ]
    for rows in ([], distinct_rows * 2):
        create_raw_df(spark, rows).write.mode("append").parquet(input_dir)
        query = deduplicate(
            read_parquet_stream(spark, input_dir, RAW_COLUMNS), output_dir, checkpoint
        )
        query.awaitTermination()
        assert sum(batch.numInputRows for batch in query.recentProgress) == len(rows)
    assert_rows(read_operations(spark, output_dir), [r[:11] for r in distinct_rows])


def test_duplicate_lookup_is_limited_to_stored_dates(spark, tmp_path, monkeypatch):
    input_dir, output_dir, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "table", "checkpoint")
    )
    stored_rows = [row(JAN1), row(JAN1, timestamp=None)]
    create_raw_df(spark, stored_rows).write.parquet(input_dir)
    deduplicate(
        read_parquet_stream(spark, input_dir, RAW_COLUMNS), output_dir, checkpoint
    ).awaitTermination()

    late_rows = [row(JAN1, user_id=None)]
    new_date_rows = [row(JAN2, user_id=user_id) for user_id in range(5)]
    monkeypatch.setattr(F, "broadcast", broadcast_spy := Mock(wraps=broadcast))
    result_df = filter_new_operations(
        spark,
        create_raw_df(spark, stored_rows + late_rows + new_date_rows * 2),
        output_dir,
    )
    assert_rows(
        result_df.select(*OPERATION_COLUMNS),
        [r[:11] for r in late_rows + new_date_rows],
    )
    assert broadcast_spy.call_args.args[0].count() == len(stored_rows + late_rows)


def test_erasures_are_counted_once(spark, warehouse, tmp_path):
    users_by_day = {JAN1: [1, 1, 2, None], JAN2: [2], JAN3: [3]}
    rows = [
        row(day, user_id=user_id)
        for day, user_ids in users_by_day.items()
        for user_id in user_ids
    ]
    warehouse.restore(create_raw_df(spark, rows))
    requested_at = datetime(2024, 7, 1)
    first_batch = [(1, 1, requested_at), (2, None, requested_at)]
    second_batch = [(3, 1, requested_at), (4, 2, requested_at)]
    start_query = partial(apply_requests, warehouse)
    run_stream_with_replay(
        spark, tmp_path, start_query, ERASURE_REQUEST_COLUMNS, first_batch, second_batch
    )
    assert_rows(
        erasure_summary(warehouse), [(JAN1, 3, 2, 1), (JAN2, 1, 1, 0), (JAN3, 0, 0, 1)]
    )

"""Streaming aggregations maintained in warehouse tables.

Each micro-batch emits updated totals for the affected groups rather than deltas, so writes are
idempotent. The state store has one entry per group, not per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions import records
from meterhouse.models.marts import REGION_MART, Mart
from meterhouse.models.views import breaks_a_rule
from meterhouse.operators.joins import join_null_safe
from meterhouse.schema import CURRENCIES
from meterhouse.streaming import runner
from meterhouse.warehouse import Table, Warehouse

FAILURE_ALERTS = Table(
    "failure_alerts",
    {
        "region": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "operation_count": "bigint",
        "failure_count": "bigint",
        "failure_rate": "double",
    },
)

LINE_QUALITY = Table(
    "line_quality",
    {
        "path": "string",
        "line_count": "bigint",
        "malformed_lines": "bigint",
        "null_rule_lines": "bigint",
        "odd_currency_lines": "bigint",
        "refund_lines": "bigint",
    },
)


def maintain_mart(
    warehouse: Warehouse,
    rows: DataFrame,
    checkpoint: str,
    mart: Mart = REGION_MART,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain a mart from a stream of all raw rows, updating past dates as late data arrives."""
    sink = partial(_upsert, warehouse, mart.table, mart.grain)
    return runner.start(
        mart.from_raw(rows), sink, checkpoint, every, "update", state_partitions
    )


def watch_failures(
    warehouse: Warehouse,
    rows: DataFrame,
    checkpoint: str,
    min_failures: int = 3,
    min_rate: float = 0.5,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain ``failure_alerts``: the windows in which a region meets both failure thresholds.

    Windows are one hour long and slide every 15 minutes. An alert is retracted when later rows
    bring its window back below the thresholds.
    """
    windowed_df = (
        rows.dropna(subset=["timestamp", "region", "success"])
        .groupBy("region", window("timestamp", "60 minutes", "15 minutes"))
        .agg(
            count("*").alias("operation_count"),
            count_if(~col("success")).alias("failure_count"),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "window_end": col("window.end"),
                "failure_rate": col("failure_count") / col("operation_count"),
            }
        )
        .select(*FAILURE_ALERTS.columns)
    )
    is_alert = (col("failure_count") >= min_failures) & (
        col("failure_rate") >= min_rate
    )

    def update_alerts(batch: DataFrame) -> None:
        with warehouse.change() as change:
            # Failure counts never decrease, so a window below min_failures has no alert to retract.
            updates_df = change.hold(batch.filter(col("failure_count") >= min_failures))
            stored_df = warehouse.read(FAILURE_ALERTS)
            unchanged_df = join_null_safe(
                stored_df, updates_df, ["region", "window_start"], "left_anti"
            )
            alerts_df = unchanged_df.unionByName(updates_df.filter(is_alert))
            change.replace(FAILURE_ALERTS, alerts_df.hint("rebalance"))

    return runner.start(
        windowed_df, update_alerts, checkpoint, every, "update", state_partitions
    )


def monitor_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain per-file metrics in ``line_quality`` from a stream of ``path`` and ``line``.

    The metrics give early warning of files that will be rejected, or will load but fail the build.
    """
    line = col("line")
    row = when(records.is_well_formed(line), records.parse(line))
    parsed_df = (
        lines.filter(line != "")
        .select("path", row.alias("row"))
        .selectExpr("path", "row IS NULL AS malformed", "row.*")
    )
    counts_df = parsed_df.groupBy("path").agg(
        count("*").alias("line_count"),
        count_if("malformed").alias("malformed_lines"),
        count_if(~col("malformed") & breaks_a_rule()).alias("null_rule_lines"),
        count_if(~col("currency").isin(*CURRENCIES)).alias("odd_currency_lines"),
        count_if(col("credit_usage") > 0).alias("refund_lines"),
    )
    sink = partial(_upsert, warehouse, LINE_QUALITY, ["path"])
    return runner.start(counts_df, sink, checkpoint, every, "update", state_partitions)


def _upsert(
    warehouse: Warehouse, table: Table, keys: Sequence[str], batch: DataFrame
) -> None:
    with warehouse.change() as change:
        change.upsert(table, change.hold(batch), keys)

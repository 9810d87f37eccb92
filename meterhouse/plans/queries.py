"""Queries that run load planning, builds and mart updates against an export."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterhouse.functions.dates import date_literal, is_in_dates
from meterhouse.models import catalog, documentation, examples, lineage
from meterhouse.models.extensions import Extensions, CustomMart, Rule, define
from meterhouse.models.marts import MART_TABLES, REGION_MART, TIER_MART
from meterhouse.models.views import INTERMEDIATE, STAGING
from meterhouse.plans import pending
from meterhouse.plans.build import build, replace_mart, update_marts
from meterhouse.plans.load import load_typed_rows, import_warehouse_rows
from meterhouse.privacy.erasure import erase
from meterhouse.privacy.retention import anonymize_before, delete_before
from meterhouse.quality.quarantine import publish_with_quarantine
from meterhouse.session import create_local_dataframe
from meterhouse.sources.export import (
    attach_export,
    create_temp_warehouse,
    read_ledger,
    read_raw,
    read_requests,
    create_working_copy,
)
from meterhouse.storage import join, work_folder, write_table
from meterhouse.warehouse import LEDGER, RAW, Warehouse

SOURCE_URL = "https://store.example/billing"
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 7, 31)

_GATE_COLUMNS = {
    "build_number": "int",
    "rule": "string",
    "model": "string",
    "status": "string",
    "failures": "bigint",
    "build_passed": "boolean",
}

# Queries all six relations to compare each day's loaded row count with its current metrics.
DAY_OVERVIEW_SQL = """
WITH figures AS (
  SELECT partition_date AS day, 'recorded' AS figure, row_count AS n FROM processed_partitions
  UNION ALL SELECT partition_date, 'stored', count(*) FROM raw_billing GROUP BY ALL
  UNION ALL SELECT operation_date, 'failed', count_if(NOT success) FROM stg_billing GROUP BY ALL
  UNION ALL SELECT operation_date, 'refunds', count_if(credit_used < 0)
    FROM int_billing_enriched GROUP BY ALL
  UNION ALL SELECT operation_date, 'by_region', operation_count FROM mart_daily_usage_by_region
  UNION ALL SELECT operation_date, 'by_tier', operation_count FROM mart_usage_by_service_tier
)
SELECT day,
       sum(n) FILTER (WHERE figure = 'recorded') AS recorded_rows,
       sum(n) FILTER (WHERE figure = 'stored') AS stored_rows,
       sum(n) FILTER (WHERE figure = 'failed') AS failed_operations,
       sum(n) FILTER (WHERE figure = 'refunds') AS refunds,
       sum(n) FILTER (WHERE figure = 'by_region') AS region_mart_operations,
       sum(n) FILTER (WHERE figure = 'by_tier') AS tier_mart_operations
FROM figures
GROUP BY day
"""


def pending_partitions(
    spark: SparkSession,
    export: str,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
    source_url: str = SOURCE_URL,
) -> DataFrame:
    """Return the pending days with their source file URLs."""
    return pending.pending_days(
        read_ledger(spark, export), source_url, start, end
    ).drop("path")


def load_summary(
    spark: SparkSession, export: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Return the number of candidate, processed and pending days for a run."""
    return pending.count_days(read_ledger(spark, export), start, end)


def staged_billing(spark: SparkSession, export: str) -> DataFrame:
    """Return ``stg_billing``: operations with a date, positive credits and a success flag."""
    attach_export(spark, export).expose(RAW)
    STAGING.publish(spark)
    return spark.table(STAGING.name)


def enriched_billing(spark: SparkSession, export: str) -> DataFrame:
    """The view ``int_billing_enriched``, which the marts and analysts read."""
    staged_billing(spark, export)
    INTERMEDIATE.publish(spark)
    return spark.table(INTERMEDIATE.name)


def daily_usage_by_region(spark: SparkSession, export: str) -> DataFrame:
    """Publish credits, operations and success rate per day, region and currency."""
    return replace_mart(attach_export(spark, export), REGION_MART)


def usage_by_service_tier(spark: SparkSession, export: str) -> DataFrame:
    """Publish total and mean credits per day, service tier, operation type and currency."""
    return replace_mart(attach_export(spark, export), TIER_MART)


def mart_preview(spark: SparkSession, export: str, rows: int = 10) -> DataFrame:
    """Publish the region mart and preview a few rows, querying it by name."""
    warehouse = attach_export(spark, export)
    replace_mart(warehouse, REGION_MART)
    return catalog.preview(warehouse, REGION_MART.name, rows)


def adhoc_sql_over_models(
    spark: SparkSession, export: str, sql: str = DAY_OVERVIEW_SQL
) -> DataFrame:
    """Run ad hoc SQL against the raw table, the ledger, both views and both marts."""
    warehouse = attach_export(spark, export, (RAW, LEDGER))
    update_marts(warehouse)
    return catalog.query(warehouse, sql)


def model_catalog(spark: SparkSession, export: str) -> DataFrame:
    """List every table and model column with its description, lineage, rule and null count."""
    warehouse = attach_export(spark, export, (RAW, LEDGER))
    update_marts(warehouse)
    return documentation.describe(warehouse)


def build_and_test_models(spark: SparkSession, export: str) -> DataFrame:
    """Build the models in order, and report each rule as passed, failed or skipped."""
    return build(attach_export(spark, export)).report(spark)


def custom_columns_and_mart(
    spark: SparkSession, export: str, extensions: Extensions = examples.HOURLY_USAGE
) -> DataFrame:
    """Build and document a custom mart with custom columns alongside the built-in models."""
    warehouse = attach_export(spark, export)
    define(warehouse, extensions)
    update_marts(warehouse)
    catalog.create_temp_views(warehouse)
    documentation.publish(warehouse)
    return warehouse.read(extensions.table(spark, extensions.marts[0]))


def derived_column_privacy(
    spark: SparkSession, export: str, extensions: Extensions = examples.ACCOUNT_ACTIVITY
) -> DataFrame:
    """Return a stored custom mart, with a column listing the measures excluded as identifying."""
    warehouse = attach_export(spark, export)
    withheld = define(warehouse, extensions)
    update_marts(warehouse)
    stored_extensions = Extensions.of(warehouse.state())
    mart = stored_extensions.marts[0]
    withheld_names = ",".join(
        item.measure for item in withheld if item.mart == mart.name
    )
    return warehouse.read(stored_extensions.table(spark, mart)).withColumn(
        "withheld_columns", lit(withheld_names)
    )


def custom_rules_gate(
    spark: SparkSession,
    export: str,
    rules: Sequence[Rule] = examples.DATA_RULES,
    gates: Sequence[str] = ("mostly_successful", "unique_operation"),
) -> DataFrame:
    """Evaluate custom rules on rows without nulls, building once per gate. Other rules only warn."""
    warehouse = attach_export(spark, export)
    rule_keys = {(r.model, r.name) for r in rules}
    outcomes = []
    for build_number, gate in enumerate(gates, start=1):
        define(
            warehouse,
            Extensions(rules=[replace(r, gates=r.name == gate) for r in rules]),
        )
        build_result = publish_with_quarantine(warehouse)
        outcomes += [
            (build_number, name, model, status, failures, build_result.passed)
            for model, name, status, _, failures in build_result.results
            if (model, name) in rule_keys
        ]
    return create_local_dataframe(spark, outcomes, _GATE_COLUMNS)


def headcounts_after_anonymization(
    spark: SparkSession, export: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Rebuild a custom mart of daily user and invoice counts after anonymizing old rows."""
    warehouse = create_working_copy(spark, export, with_ledger=False)
    measures = {
        "active_users": "count(DISTINCT user_id)",
        "invoiced_operations": "count(invoice_id)",
        "operation_count": "count(*)",
    }
    mart = CustomMart("mart_daily_users", ["operation_date", "currency"], measures)
    extensions = Extensions(marts=[mart])
    define(warehouse, extensions)
    update_marts(warehouse)
    anonymize_before(warehouse, cutoff)
    # Redefining the marts forces a rebuild of all their dates.
    define(warehouse, extensions)
    update_marts(warehouse)
    return warehouse.read(extensions.table(spark, mart))


def mart_figure_lineage(spark: SparkSession, export: str) -> DataFrame:
    """Trace each row of both marts to its source files. See ``model_definitions`` for the logic."""
    warehouse = attach_export(spark, export, (RAW, LEDGER))
    update_marts(warehouse)
    documentation.publish(warehouse)
    return lineage.trace_figures(warehouse)


def lasting_model_names(
    spark: SparkSession,
    export: str,
    first_new_day: date = date(2024, 6, 1),
    database: str = "billing_preview",
) -> DataFrame:
    """Return catalog view totals read from another session after a build, a load and an erasure."""
    raw = read_raw(spark, export)
    ledger = read_ledger(spark, export)
    is_earlier = col("partition_date") < date_literal(first_new_day)
    reader_session = spark.newSession()

    def snapshot_totals(step: str) -> DataFrame:
        totals = catalog.totals_by_relation(reader_session, database).select(
            lit(step).alias("moment"), "*"
        )
        path = join(work_folder(spark, "names"), step)
        return spark.read.schema(write_table(totals, path).schema).parquet(path)

    warehouse = create_temp_warehouse(spark).restore(
        raw.filter(is_earlier), ledger.filter(is_earlier)
    )
    update_marts(warehouse)
    catalog.register_catalog_views(warehouse, database)
    snapshots = [snapshot_totals("built")]
    import_warehouse_rows(
        warehouse, raw.filter(~is_earlier), ledger.filter(~is_earlier)
    )
    snapshots.append(snapshot_totals("loaded"))
    erase(warehouse, read_requests(spark, export))
    update_marts(warehouse)
    return reduce(DataFrame.union, [*snapshots, snapshot_totals("erased")])


def incremental_mart_update(
    spark: SparkSession, export: str, first_new_day: date = date(2024, 6, 24)
) -> DataFrame:
    """Merge the latest days into the tier mart and return it with rewritten rows flagged."""
    warehouse, new_rows = _build_warehouse_as_of(spark, export, first_new_day)
    load_typed_rows(warehouse, new_rows, SOURCE_URL)
    is_rewritten = is_in_dates("operation_date", update_marts(warehouse))
    return warehouse.read(TIER_MART.table).withColumn("rewritten", is_rewritten)


def refresh_after_retention(
    spark: SparkSession,
    export: str,
    cutoff: date = date(2024, 4, 1),
    first_new_day: date = date(2024, 5, 1),
) -> DataFrame:
    """Expire old raw partitions, load new ones, and return the region mart with frozen history."""
    warehouse, new_rows = _build_warehouse_as_of(spark, export, first_new_day)
    delete_before(warehouse, cutoff)
    load_typed_rows(warehouse, new_rows, SOURCE_URL)
    update_marts(warehouse)
    is_frozen = col("operation_date") < date_literal(warehouse.state().deleted_before)
    return warehouse.read(REGION_MART.table).withColumn(
        "frozen", is_frozen.eqNullSafe(True)
    )


def _build_warehouse_as_of(
    spark: SparkSession, export: str, day: date
) -> tuple[Warehouse, DataFrame]:
    """Return a warehouse and marts built from partitions before ``day``, plus the remaining rows."""
    raw = read_raw(spark, export)
    is_earlier = col("partition_date") < date_literal(day)
    warehouse = create_temp_warehouse(spark).restore(
        raw.filter(is_earlier), partitioned=MART_TABLES
    )
    update_marts(warehouse)
    return warehouse, raw.filter(~is_earlier)

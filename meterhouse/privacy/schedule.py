"""The scheduled privacy job: erasure, mart recomputation and anonymization in one call."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from meterhouse.functions.amounts import credits
from meterhouse.functions.dates import operation_date
from meterhouse.models.marts import MARTS
from meterhouse.plans.build import recompute_erased_dates
from meterhouse.plans.raw import CopiesRemain
from meterhouse.privacy.erasure import erase
from meterhouse.privacy.retention import (
    ANONYMOUS_USER,
    anonymize_before,
    has_identifier,
)
from meterhouse.warehouse import RAW, Warehouse
from meterhouse.warehouse.state import Days
from meterhouse.warehouse.tables import QUARANTINE


@dataclass(frozen=True)
class PrivacyRun:
    """The changes made by one run, excluding recovery of an earlier interrupted run."""

    corrected_dates: Days
    anonymized_partitions: set[date]


def run_privacy_job(
    warehouse: Warehouse, requests: DataFrame, cutoff: date
) -> PrivacyRun:
    """Erase the requesting users, recompute the marts, and anonymize partitions before the cutoff.

    Data quality rules do not block the job. Each step commits one change that records the work
    pending for the next, so rerunning after an interruption completes the job. Erasure runs first,
    while old rows still have their user IDs. Requests for the anonymous sentinel ID are ignored.

    Raises:
        CopiesRemain: After all steps, if a killed run left rows this job cannot clean up.
    """
    # The last step checks for residual copies again, so they need not block the mart recompute.
    with suppress(CopiesRemain):
        erase(warehouse, requests.filter(col("user_id") != ANONYMOUS_USER))
    return PrivacyRun(
        recompute_erased_dates(warehouse), anonymize_before(warehouse, cutoff)
    )


def count_stored_operations(warehouse: Warehouse) -> DataFrame:
    """Total the operations, credits and identifiable operations per table, date and currency."""
    keys = ["relation", "operation_date", "currency"]
    table_dfs = [
        warehouse.read(table).select(
            lit(relation).alias("relation"),
            operation_date().alias("operation_date"),
            "currency",
            lit(1).cast("bigint").alias("operation_count"),
            credits().alias("total_credits"),
            has_identifier().alias("is_identified"),
        )
        for relation, table in (("raw", RAW), ("quarantine", QUARANTINE))
    ]
    table_dfs += [
        warehouse.read(mart.table).select(
            lit(f"{mart.label}_mart"),
            *keys[1:],
            "operation_count",
            "total_credits",
            lit(False),
        )
        for mart in MARTS
    ]
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy(*keys)
        .agg(
            F.sum("operation_count").alias("operation_count"),
            F.sum("total_credits").alias("total_credits"),
            count_if("is_identified").alias("identified_operations"),
        )
    )

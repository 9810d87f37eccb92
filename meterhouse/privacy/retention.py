"""Retention policies for raw rows and their identifiers.

Retention is based only on ``partition_date``. Cutoffs are persisted, only move forward, and also
apply to loads, so a forced reload cannot restore expired data. Like erasure, both jobs finish
their work and then raise ``CopiesRemain`` if a killed run left residual rows.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from meterhouse.functions.dates import date_literal, distinct_dates
from meterhouse.plans.coverage import has_superseded_rows
from meterhouse.plans.raw import (
    compute_footprint,
    record_removal,
    replace_partitions,
    require_no_copies,
)
from meterhouse.privacy.classes import IDENTIFIERS
from meterhouse.warehouse import RAW, Change, Warehouse
from meterhouse.warehouse.state import State
from meterhouse.warehouse.tables import SUPERSEDED

log = logging.getLogger(__name__)

# Sentinel ID for all anonymized users. A null would violate the not-null rule on user_id, and a
# pseudonym would still be personal data.
ANONYMOUS_USER = -1


class MartsLagBehind(Exception):
    """Raised when a deletion would freeze mart dates that do not yet include all their raw rows."""


def delete_before(
    warehouse: Warehouse, cutoff: date, protect_marts: bool = False
) -> set[date]:
    """Delete the raw partitions before the cutoff and return the dates of those that had rows.

    Their ledger entries are retained. Mart dates before the cutoff are frozen from then on, so
    build the marts first if they are stale.

    Raises:
        MartsLagBehind: If the marts are stale before the cutoff and ``protect_marts`` is set.
            Nothing is deleted in that case.
    """
    with warehouse.change() as change:
        cutoff = max(cutoff, change.state.deleted_before or cutoff)
        change.state.deleted_before = cutoff
        footprint = compute_footprint(warehouse.read(RAW).filter(_before(cutoff)))
        if footprint.partitions:
            stale_dates = change.state.stale_dates
            if stale_dates is None or any(map(change.state.is_frozen, stale_dates)):
                if protect_marts:
                    raise MartsLagBehind(f"the marts are not current before {cutoff}")
                log.warning(
                    "The marts are frozen before %s although they are not current",
                    cutoff,
                )
            replace_partitions(change, None, footprint.partitions)
            record_removal(change, footprint)
        _apply_retention_to_superseded(change, _before(cutoff))
    require_no_copies(warehouse)
    return footprint.partitions


def anonymize_before(warehouse: Warehouse, cutoff: date) -> set[date]:
    """Strip identifiers from the raw partitions before the cutoff and return the affected dates.

    No rows are deleted, so the marts are unchanged. Team measures that count identifiers keep
    their published values; see ``plans.headcounts``.
    """
    with warehouse.change() as change:
        cutoff = max(cutoff, change.state.anonymized_before or cutoff)
        change.state.anonymized_before = cutoff
        identifiable_rows = warehouse.read(RAW).filter(
            _before(cutoff) & has_identifier()
        )
        partition_dates = distinct_dates(identifiable_rows, "partition_date")
        if partition_dates:
            replace_partitions(
                change,
                anonymize_rows(warehouse.read(RAW, partition_dates), change.state),
                partition_dates,
            )
        _apply_retention_to_superseded(change, _before(cutoff) & has_identifier())
    require_no_copies(warehouse)
    return partition_dates


def is_expired(state: State) -> Column:
    """Return whether a raw row's partition is before the deletion cutoff."""
    return _before(state.deleted_before)


def is_anonymous(state: State) -> Column:
    """Return whether a raw row has the sentinel user ID. From the cutoff on, it is a regular ID."""
    return _before(state.anonymized_before) & col("user_id").eqNullSafe(ANONYMOUS_USER)


def is_before_anonymization_age(state: State) -> Column:
    """Return whether a raw row is in a partition that has not been anonymized."""
    return ~_before(state.anonymized_before)


def has_identifier() -> Column:
    """Return whether a raw row still identifies its user, resource or invoice."""
    condition = col("user_id") != ANONYMOUS_USER
    for name in IDENTIFIERS:
        if name != "user_id":
            condition |= col(name).isNotNull()
    return condition


def anonymize_rows(
    df: DataFrame, state: State, only: Column | bool = True
) -> DataFrame:
    """Strip identifiers from raw rows before the cutoff that match the ``only`` predicate."""
    if not state.anonymized_before:
        return df
    replacements = {name: lit(None) for name in IDENTIFIERS}
    replacements["user_id"] = when(col("user_id").isNotNull(), ANONYMOUS_USER)
    should_anonymize = _before(state.anonymized_before) & only
    return df.withColumns(
        {
            name: when(should_anonymize, value).otherwise(col(name))
            for name, value in replacements.items()
        }
    )


def _before(cutoff: date | None) -> Column:
    return col("partition_date") < date_literal(cutoff) if cutoff else lit(False)


def _apply_retention_to_superseded(change: Change, is_past_retention: Column) -> None:
    """Apply the cutoffs to superseded rows, kept only because the marts still include them."""
    warehouse = change.warehouse
    if not has_superseded_rows(warehouse):
        return
    if partition_dates := distinct_dates(
        warehouse.read(SUPERSEDED).filter(is_past_retention), "partition_date"
    ):
        retained_rows = warehouse.read(SUPERSEDED, partition_dates).filter(
            ~is_expired(change.state)
        )
        change.replace(
            SUPERSEDED, anonymize_rows(retained_rows, change.state), partition_dates
        )

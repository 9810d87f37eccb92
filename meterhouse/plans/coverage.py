"""Track which raw rows the published marts include when loads run ahead of builds.

After a failed build, the published marts can lag the raw table for days. An erasure must still
remove its rows from them without changing anything else. Loads therefore track the difference: the
partitions loaded since the last publication, and the published rows since removed from the raw
table. Those superseded rows plus all other partitions make up the *published* rows, from which any
mart date can be recomputed exactly. The next publication resets this tracking.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterhouse.functions.dates import is_in_dates
from meterhouse.models.marts import partition_usage_totals
from meterhouse.models.views import breaks_a_rule
from meterhouse.warehouse import RAW, Change, Warehouse
from meterhouse.warehouse.state import Days, State
from meterhouse.warehouse.tables import SUPERSEDED


def unpublished_partitions(state: State) -> Days:
    """Return the raw partitions not yet included in the marts."""
    return state.unpublished_partitions or set()


def save_superseded_rows(
    change: Change, removed_df: DataFrame, partitions: Collection[date]
) -> None:
    """Save the rows that a load is removing but that the published marts still include."""
    unpublished = change.state.unpublished_partitions
    if unpublished is not None and (published := set(partitions) - unpublished):
        change.append(
            SUPERSEDED, removed_df.filter(is_in_dates("partition_date", published))
        )


def record_replaced_partitions(state: State, days: Collection[date]) -> None:
    """Record that a load replaced these partitions. Save their superseded rows first."""
    if state.unpublished_partitions is not None:
        state.unpublished_partitions = state.unpublished_partitions.union(days)


def record_publication(change: Change) -> None:
    """Record that the staged marts are up to date with the raw table."""
    state = change.state
    state.unpublished_partitions, state.stale_dates, state.erased_dates = (
        set(),
        set(),
        set(),
    )
    state.marts_skip_bad_rows = False
    if has_superseded_rows(change.warehouse):
        change.replace(SUPERSEDED, None)


def has_superseded_rows(warehouse: Warehouse) -> bool:
    return not warehouse.folder(SUPERSEDED).is_empty()


def get_published_rows(warehouse: Warehouse) -> DataFrame:
    """Return the rows the published marts include, or will once erased dates are recomputed."""
    state = warehouse.state()
    published_raw_df = warehouse.read(RAW).filter(
        ~is_in_dates("partition_date", unpublished_partitions(state))
    )
    published_df = published_raw_df.unionByName(warehouse.read(SUPERSEDED))
    return (
        published_df.filter(~breaks_a_rule())
        if state.marts_skip_bad_rows
        else published_df
    )


def get_published_totals(change: Change, totals: DataFrame) -> DataFrame:
    """Derive the totals for ``get_published_rows`` from the raw table's totals.

    The input totals may be stale for unpublished partitions.
    """
    totals = totals.filter(
        ~is_in_dates("partition_date", unpublished_partitions(change.state))
    )
    if has_superseded_rows(change.warehouse):
        superseded_totals = partition_usage_totals(change.warehouse.read(SUPERSEDED))
        totals = totals.unionByName(change.hold(superseded_totals))
    return (
        totals.filter(~col("breaks_a_rule"))
        if change.state.marts_skip_bad_rows
        else totals
    )

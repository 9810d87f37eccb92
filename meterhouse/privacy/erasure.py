"""Process erasure requests: delete the users' raw rows and prevent later loads from restoring them."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from meterhouse.functions.dates import distinct_dates, is_in_dates
from meterhouse.operators.bloom import probe_filters
from meterhouse.operators.joins import KeySet
from meterhouse.plans.build import recompute_erased_dates
from meterhouse.plans.coverage import has_superseded_rows
from meterhouse.plans.raw import (
    Footprint,
    compute_footprint,
    index_users,
    record_removal,
    replace_partitions,
    require_no_copies,
)
from meterhouse.privacy.retention import is_before_anonymization_age
from meterhouse.session import create_local_dataframe, run_concurrently
from meterhouse.storage import ScratchSpace
from meterhouse.warehouse import RAW, Change, Table, Warehouse
from meterhouse.warehouse.tables import ERASED_USERS, SUPERSEDED, USER_INDEX

log = logging.getLogger(__name__)

# Cumulative counts of erased rows and users per partition. Contains no user IDs.
ERASURE_LOG = Table(
    "erasure_log",
    {"partition_date": "date", "rows_removed": "bigint", "users_removed": "bigint"},
    "partition_date",
)


def erase(warehouse: Warehouse, requests: DataFrame) -> Footprint:
    """Delete all rows for the requested ``user_id`` values, and return their footprint.

    Only partitions with matching rows are rewritten, and the operation is idempotent. The affected
    mart dates are marked stale; ``recompute_erased_dates`` or a build recomputes them.

    Anonymized partitions are not scanned. Their rows no longer belong to any user, so a request for
    their placeholder ID only erases a real user with that ID in the newer partitions.

    Raises:
        CopiesRemain: After erasing, if a killed run left rows that this job cannot delete.
    """
    with ScratchSpace(
        warehouse.spark, "requests"
    ) as scratch, warehouse.change() as change:
        users = KeySet(scratch.keep(requests.select("user_id").dropna().distinct()))
        candidate_rows = warehouse.read(
            RAW, _partitions_to_search(warehouse, users.keys)
        )
        candidate_rows = candidate_rows.filter(
            is_before_anonymization_age(change.state)
        )
        removed, *_ = run_concurrently(
            change.spark,
            lambda: compute_footprint(users.matching(candidate_rows), count_users=True),
            lambda: _record_erased_users(change, users.keys),
            lambda: _erase_superseded(change, users),
        )
        if removed.partitions:
            change.state.erased_dates |= removed.operation_dates
            affected_rows = candidate_rows.filter(
                is_in_dates("partition_date", removed.partitions)
            )
            retained_rows = users.not_matching(
                affected_rows, cluster_by="partition_date"
            )
            run_concurrently(
                change.spark,
                lambda: replace_partitions(change, retained_rows, removed.partitions),
                lambda: record_removal(change, removed),
                lambda: _log_removal(change, removed),
            )
    log.info(
        "Erased %d rows from %s",
        sum(removed.rows.values()),
        sorted(map(str, removed.rows)),
    )
    require_no_copies(warehouse)
    return removed


def erase_and_correct(warehouse: Warehouse, requests: DataFrame) -> Footprint:
    """Erase users, then correct the published marts even if residual copies cause an error."""
    try:
        return erase(warehouse, requests)
    finally:
        recompute_erased_dates(warehouse)


def erasure_summary(warehouse: Warehouse) -> DataFrame:
    """Return erasure totals and the remaining row count for each partition that has or had rows."""
    remaining_counts = (
        warehouse.read(RAW).groupBy("partition_date").agg(count("*").alias("rows_left"))
    )
    return (
        warehouse.read(ERASURE_LOG)
        .join(remaining_counts, "partition_date", "full")
        .fillna(0)
    )


def build_user_index(warehouse: Warehouse) -> None:
    """Build a Bloom filter index of users per partition, so that erasures can prune partitions.

    The index stores no user IDs, takes two to four bytes per user per day, and is kept up to date
    by all later changes to the raw table.
    """
    with warehouse.change() as change:
        change.replace(USER_INDEX, index_users(warehouse.read(RAW)))


def candidate_partitions(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return the requests' possible (``user_id``, ``partition_date``) matches from the index."""
    return probe_filters(
        warehouse.read(USER_INDEX), requests, "partition_date", "user_id"
    )


def _partitions_to_search(warehouse: Warehouse, users: DataFrame) -> set[date] | None:
    if not warehouse.has(USER_INDEX):
        return None
    return distinct_dates(candidate_partitions(warehouse, users), "partition_date")


def _erase_superseded(change: Change, users: KeySet) -> None:
    """Erase the users' rows that were superseded by loads but still count in the published marts."""
    if not has_superseded_rows(change.warehouse):
        return
    superseded_rows = change.warehouse.read(SUPERSEDED).filter(
        is_before_anonymization_age(change.state)
    )
    removed = compute_footprint(users.matching(superseded_rows))
    if removed.partitions:
        change.state.erased_dates |= removed.operation_dates
        affected_rows = superseded_rows.filter(
            is_in_dates("partition_date", removed.partitions)
        )
        retained_rows = users.not_matching(affected_rows, cluster_by="partition_date")
        change.replace(SUPERSEDED, retained_rows, removed.partitions)


def _record_erased_users(change: Change, users: DataFrame) -> None:
    erased_users = change.warehouse.read(ERASED_USERS)
    new_users = users.join(erased_users, "user_id", "left_anti")
    if not new_users.isEmpty():
        change.replace(
            ERASED_USERS, erased_users.unionByName(new_users).hint("rebalance")
        )


def _log_removal(change: Change, removed: Footprint) -> None:
    """Add the removed row and user counts to the erasure log.

    User counts are additive because each user is erased from all partitions at once.
    """
    entries = (
        (day, row_count, removed.users[day]) for day, row_count in removed.rows.items()
    )
    new_counts = create_local_dataframe(change.spark, entries, ERASURE_LOG.columns)
    cumulative_counts = (
        change.warehouse.read(ERASURE_LOG)
        .unionByName(new_counts)
        .groupBy("partition_date")
        .agg(*(F.sum(name).alias(name) for name in ("rows_removed", "users_removed")))
    )
    change.replace(ERASURE_LOG, cumulative_counts)

"""Quarantine rows that violate a rule so that the marts can still be published."""

from __future__ import annotations

from meterhouse.models.rules import rule_breakers
from meterhouse.models.views import breaks_a_rule
from meterhouse.plans.build import BuildResult, check_and_publish, stage_totals
from meterhouse.session import run_concurrently
from meterhouse.warehouse import RAW, Warehouse
from meterhouse.warehouse.tables import QUARANTINE


def publish_with_quarantine(warehouse: Warehouse) -> BuildResult:
    """Overwrite the quarantine table with invalid rows and rebuild both marts from valid rows.

    The raw table is not modified.
    """
    with warehouse.change() as change:
        raw = warehouse.read(RAW)
        valid_rows = raw.filter(~breaks_a_rule())
        totals, _ = run_concurrently(
            change.spark,
            lambda: stage_totals(change, incremental=False),
            lambda: change.replace(QUARANTINE, rule_breakers(raw).hint("rebalance")),
        )
        result = check_and_publish(
            change, lambda: valid_rows, totals.filter("NOT breaks_a_rule")
        )
        if result.marts_published:
            change.state.marts_skip_bad_rows = True
        # These marts exclude quarantined rows, so later updates must treat every date as stale.
        change.state.stale_dates = None
    return result

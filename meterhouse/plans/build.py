"""Build the models from the raw table, run their validation rules and publish the marts.

A failed rule fails the build and skips all downstream models. A null in staging therefore leaves
the last good marts in place, while a null that violates only a mart's rule is published and
reported. Mart dates before the retention cutoff are frozen and never modified by a build.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.dates import distinct_dates, is_in_dates
from meterhouse.models import rules
from meterhouse.models.extensions import Extensions, CustomMart, check_rules
from meterhouse.models.marts import MARTS, USAGE_TOTALS, Mart, partition_usage_totals
from meterhouse.models.rules import RuleResult
from meterhouse.plans import coverage, headcounts
from meterhouse.session import in_parallel, create_local_dataframe
from meterhouse.warehouse import RAW, Change, Table, Warehouse
from meterhouse.warehouse.state import Days

log = logging.getLogger(__name__)

# Lazily reads the raw rows underlying a build's totals. Only custom marts and rules need them.
RawRows = Callable[[], DataFrame]


class BuildFailed(Exception):
    """Raised when at least one rule fails."""


@dataclass(frozen=True)
class BuildResult:
    results: list[RuleResult]

    @property
    def broken_rules(self) -> list[str]:
        return [
            f"{r.model}.{r.column_name}" for r in self.results if r.status == "fail"
        ]

    @property
    def passed(self) -> bool:
        return not self.broken_rules

    @property
    def marts_published(self) -> bool:
        return all(self.built(mart.name) for mart in MARTS)

    def built(self, model: str) -> bool:
        return not any(r.model == model and r.status == "skipped" for r in self.results)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per rule."""
        return create_local_dataframe(spark, self.results, rules.RESULT_COLUMNS)

    def raise_if_failed(self) -> None:
        if not self.passed:
            raise BuildFailed(f"broken rules: {', '.join(self.broken_rules)}")


def build(
    warehouse: Warehouse, through: date | None = None, incremental: bool = False
) -> BuildResult:
    """Build and validate all models, even without new data, and save the outcome in the state.

    Args:
        through: The last date the raw table is expected to cover, recorded with the marts.
        incremental: Scan only the raw partitions that changed since the last build, and rewrite
            only the affected mart dates. The rules still cover all rows.
    """
    with warehouse.change() as change:
        totals = stage_totals(change, incremental)
        result = check_and_publish(
            change, lambda: warehouse.read(RAW), totals, incremental
        )
        if result.marts_published:
            change.state.built_through = through
    extensions = Extensions.of(change.state)

    def expose_table(table: Table) -> None:
        warehouse.expose(table)
        for view in extensions.views if table is RAW else ():
            if result.built(view.name):
                view.publish(warehouse.spark)

    marts = extensions.mart_tables(warehouse.spark) if result.marts_published else []
    in_parallel(warehouse.spark, expose_table, [RAW, *marts])
    return result


def update_marts(warehouse: Warehouse) -> Days | None:
    """Refresh all marts from the raw table without running validation rules.

    Returns:
        The operation dates that were rewritten, or None after a full rebuild.
    """
    with warehouse.change() as change:
        totals = stage_totals(change, incremental=True)
        return _stage_marts(
            change, lambda: warehouse.read(RAW), totals, incremental=True
        )


def recompute_erased_dates(warehouse: Warehouse) -> Days:
    """Remove erased rows from the published marts, skipping validation, and return their dates.

    Nothing else changes: quarantined rows and rows left unpublished by a failed build remain
    excluded. Only raw partitions with deleted rows are reaggregated. Custom marts have no
    precomputed totals, so they read the partitions containing operations on the affected dates.
    """
    with warehouse.change() as change:
        extensions = Extensions.of(change.state)
        published_marts = [
            mart
            for mart in (*MARTS, *extensions.marts)
            if not warehouse.folder(extensions.table(change.spark, mart)).is_empty()
        ]
        dates = {
            day for day in change.state.erased_dates if not change.state.is_frozen(day)
        }
        change.state.erased_dates = set()
        if not (published_marts and dates):
            return set()
        totals = stage_totals(
            change, incremental=True, skip=coverage.unpublished_partitions(change.state)
        )
        published_totals = coverage.get_published_totals(change, totals)
        _replace_marts(
            change,
            published_marts,
            lambda: coverage.get_published_rows(warehouse),
            published_totals,
            dates,
        )
    return dates


def replace_mart(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Rebuild one mart from the raw table, skipping validation, and return the stored result."""
    with warehouse.change() as change:
        mart_df = mart.from_raw(warehouse.read(RAW))
        if change.state.deleted_before:
            mart_df = change.hold(mart_df)
        _replace_dates(
            change, mart.table, mart_df, _unfrozen_dates(change, mart_df, None)
        )
        # Other marts may be older, so initialize unpublished partition tracking but never reset it.
        change.state.unpublished_partitions = coverage.unpublished_partitions(
            change.state
        )
    return warehouse.read(mart.table)


def draft_mart(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Preview a mart over the current raw rows, including any a failed build left unpublished."""
    if warehouse.state().stale_partitions == set():
        return mart.from_totals(warehouse.read(USAGE_TOTALS))
    return mart.from_raw(warehouse.read(RAW))


def stage_totals(
    change: Change, incremental: bool, skip: Collection[date] = ()
) -> DataFrame:
    """Reaggregate raw partitions as needed and return the totals for the whole table.

    Args:
        skip: Partitions whose totals may remain stale.
    """
    stale = change.state.stale_partitions if incremental else None
    change.state.stale_partitions = set() if stale is None else stale.intersection(skip)
    if stale is not None and not (stale := stale.difference(skip)):
        return change.warehouse.read(USAGE_TOTALS)
    updated_totals = partition_usage_totals(change.warehouse.read(RAW, stale))
    return change.replace(USAGE_TOTALS, updated_totals, stale).read()


def check_and_publish(
    change: Change, read_raw: RawRows, totals: DataFrame, incremental: bool = False
) -> BuildResult:
    """Run the rules on stored totals, and stage the marts unless they are skipped."""
    result = BuildResult(_check_models(Extensions.of(change.state), read_raw, totals))
    change.state.broken_rules = result.broken_rules
    if result.marts_published:
        _stage_marts(change, read_raw, totals, incremental)
    for rule in result.results:
        if rule.status == "warn":
            log.warning(
                "%s.%s has %d failures", rule.model, rule.column_name, rule.failures
            )
    if result.passed:
        log.info("None of %d rules failed", len(result.results))
    else:
        mart_status = "replaced" if result.marts_published else "left as they were"
        log.error(
            "Build failed on %s; the marts are %s",
            ", ".join(result.broken_rules),
            mart_status,
        )
    return result


def _check_models(
    extensions: Extensions, read_raw: RawRows, totals: DataFrame
) -> list[RuleResult]:
    """Validate the models in dependency order, skipping everything downstream of a failure."""
    builtin_results = rules.check(totals)
    results: list[RuleResult] = []
    failed_or_skipped: set[str] = set()
    for model in extensions.models:
        custom_rules = extensions.rules_of(model)
        if model.upstream in failed_or_skipped:
            rule_names = [*model.not_null, *(rule.name for rule in custom_rules)]
            results += [RuleResult(model.name, name, "skipped") for name in rule_names]
            failed_or_skipped.add(model.name)
            continue
        model_results = [
            result for result in builtin_results if result.model == model.name
        ]
        if custom_rules:
            df = (
                model.from_totals(totals)
                if isinstance(model, Mart)
                else extensions.rows(model, read_raw())
            )
            model_results += check_rules(df, custom_rules)
        if any(result.status == "fail" for result in model_results):
            failed_or_skipped.add(model.name)
        results += model_results
    return results


def _stage_marts(
    change: Change, read_raw: RawRows, totals: DataFrame, incremental: bool
) -> Days | None:
    dates = _unfrozen_dates(
        change, totals, change.state.stale_dates if incremental else None
    )
    coverage.record_publication(change)
    if dates is None or dates:
        _replace_marts(
            change,
            [*MARTS, *Extensions.of(change.state).marts],
            read_raw,
            totals,
            dates,
        )
        headcounts.record_measure_definitions(change.state)
    return dates


def _replace_marts(
    change: Change,
    marts: Sequence[Mart | CustomMart],
    read_raw: RawRows,
    totals: DataFrame,
    dates: Days | None,
) -> None:
    extensions = Extensions.of(change.state)

    def rebuild_mart(mart: Mart | CustomMart) -> None:
        if isinstance(mart, Mart):
            mart_df = mart.from_totals(totals)
        else:
            mart_df = extensions.rows(
                mart, _prune_partitions_by_dates(read_raw(), totals, dates)
            )
            mart_df = headcounts.preserve_published_headcounts(change, mart, mart_df)
        _replace_dates(change, extensions.table(change.spark, mart), mart_df, dates)

    in_parallel(change.spark, rebuild_mart, marts)


def _prune_partitions_by_dates(
    raw_df: DataFrame, totals: DataFrame, dates: Days | None
) -> DataFrame:
    """Filter to the raw partitions with operations on the given dates, according to the totals."""
    if dates is None:
        return raw_df
    partitions = distinct_dates(
        totals.filter(is_in_dates("operation_date", dates)), "partition_date"
    )
    return raw_df.filter(is_in_dates("partition_date", partitions))


def _replace_dates(
    change: Change, table: Table, df: DataFrame, dates: Days | None
) -> None:
    if dates is not None:
        df = df.filter(is_in_dates("operation_date", dates))
    change.replace(table, df, dates)


def _unfrozen_dates(change: Change, df: DataFrame, dates: Days | None) -> Days | None:
    """Exclude dates frozen by retention. As input or result, None means all dates."""
    if not change.state.deleted_before:
        return dates
    if dates is None:
        all_dates_df = df.select("operation_date")
        for table in Extensions.of(change.state).mart_tables(change.spark):
            all_dates_df = all_dates_df.union(
                change.warehouse.read(table).select("operation_date")
            )
        dates = distinct_dates(all_dates_df, "operation_date")
    return {day for day in dates if not change.state.is_frozen(day)}

"""Built-in marts and the additive totals used to compute them and evaluate the not-null rules.

Totals contain only sums and counts, so they can be re-aggregated. The warehouse stores them per
raw partition. One scan therefore serves both marts and all rules, and an incremental update scans
only the changed partitions, no matter how many past dates their late-arriving rows affect.

Both marts group by currency, because no exchange rates are available for conversion.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.functions.dates import stray_label
from meterhouse.models.views import INTERMEDIATE, VIEWS, breaks_a_rule, operations
from meterhouse.warehouse import Table

# Every column that a mart groups by.
DIMENSIONS = {
    "operation_date": "date",
    "region": "string",
    "service_tier": "string",
    "operation_type": "string",
    "currency": "string",
}

_NOT_NULL_COLUMNS = dict.fromkeys(column for view in VIEWS for column in view.not_null)

# Aggregate SQL expression for each total, over the intermediate model.
_TOTALS = {
    "credits": "sum(credit_used)",
    "priced_operations": "count(credit_used)",
    "operations": "count(*)",
    "successes": "sum(is_success_int)",
    "known_outcomes": "count(is_success_int)",
    **{f"null_{column}": f"count_if({column} IS NULL)" for column in _NOT_NULL_COLUMNS},
}

# Pre-aggregated totals per raw partition. ``stray_label`` lets a load find the partitions with rows
# labelled with the dates being loaded. ``breaks_a_rule`` is used to filter out quarantined rows.
USAGE_TOTALS = Table(
    "usage_totals",
    {
        "partition_date": "date",
        "stray_label": "bigint",
        "breaks_a_rule": "boolean",
        **DIMENSIONS,
        **{name: "double" if name == "credits" else "bigint" for name in _TOTALS},
    },
    "partition_date",
)


def aggregate_operations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate intermediate model rows into totals by the given keys."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in _TOTALS.items())
    )


def usage_totals(
    raw_df: DataFrame, keys: Sequence[str] = tuple(DIMENSIONS)
) -> DataFrame:
    """Aggregate raw rows into totals by the given dimensions."""
    return aggregate_operations(operations(raw_df), keys)


def partition_usage_totals(raw_df: DataFrame) -> DataFrame:
    """Compute the ``USAGE_TOTALS`` rows for the given raw partitions."""
    quality_columns = {"stray_label": stray_label(), "breaks_a_rule": breaks_a_rule()}
    extra_keys = ("partition_date", *quality_columns)
    operations_df = operations(raw_df.withColumns(quality_columns), *extra_keys)
    return aggregate_operations(operations_df, [*extra_keys, *DIMENSIONS])


def roll_up_totals(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate totals to a coarser grain."""
    return totals_df.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in _TOTALS)
    )


def build_aggregate_sql(
    upstream: str, grain: Sequence[str], measures: Mapping[str, str]
) -> str:
    """Build a mart's SELECT statement from its grain and measure expressions."""
    columns = [*grain, *(f"{sql} AS {name}" for name, sql in measures.items())]
    return f"SELECT {', '.join(columns)} FROM {upstream} GROUP BY {', '.join(grain)}"


@dataclass(frozen=True)
class Mart:
    """An aggregate table with one row per grain key. Null keys form groups but fail its rules.

    Attributes:
        label: Short name used in reports that cover both marts.
        measures: Data type and SQL expression over the totals for each measure.
    """

    name: str
    description: str
    label: str
    grain: tuple[str, ...]
    measures: Mapping[str, tuple[str, str]]

    upstream = INTERMEDIATE.name

    @property
    def not_null(self) -> tuple[str, ...]:
        return self.grain

    @property
    def table(self) -> Table:
        columns = {name: DIMENSIONS[name] for name in self.grain}
        columns.update(
            {name: data_type for name, (data_type, _) in self.measures.items()}
        )
        return Table(self.name, columns, "operation_date")

    def definition(self, column: str) -> str:
        """Return a column's SQL expression over the intermediate model grouped by the grain."""
        if column in self.grain:
            return column
        return re.sub(
            r"\w+", lambda m: _TOTALS.get(m[0], m[0]), self.measures[column][1]
        )

    def sql(self, upstream: str) -> str:
        return build_aggregate_sql(
            upstream, self.grain, {n: self.definition(n) for n in self.measures}
        )

    def from_raw(self, raw_df: DataFrame) -> DataFrame:
        """Build the mart from raw rows (batch or stream) in one partial and one final aggregation."""
        return self._measure(usage_totals(raw_df, self.grain))

    def from_totals(self, totals_df: DataFrame) -> DataFrame:
        return self._measure(roll_up_totals(totals_df, self.grain))

    def _measure(self, totals_df: DataFrame) -> DataFrame:
        measure_exprs = (f"{sql} AS {name}" for name, (_, sql) in self.measures.items())
        return totals_df.selectExpr(*self.grain, *measure_exprs)


# Failed operations are included because they are billed.
REGION_MART = Mart(
    name="mart_daily_usage_by_region",
    description="Daily usage per region and currency, for capacity and revenue trends.",
    label="region",
    grain=("operation_date", "region", "currency"),
    measures={
        "total_credits": ("double", "credits"),
        "operation_count": ("bigint", "operations"),
        "success_rate": ("double", "try_divide(successes, known_outcomes)"),
    },
)

TIER_MART = Mart(
    name="mart_usage_by_service_tier",
    description="Daily usage per service tier, operation type and currency, for finance.",
    label="tier",
    grain=("operation_date", "service_tier", "operation_type", "currency"),
    measures={
        "total_credits": ("double", "credits"),
        "avg_credit_per_operation": (
            "double",
            "try_divide(credits, priced_operations)",
        ),
        "operation_count": ("bigint", "operations"),
    },
)

MARTS = (REGION_MART, TIER_MART)
MART_TABLES = tuple(mart.table for mart in MARTS)


def explode_by_mart(df: DataFrame) -> DataFrame:
    """Emit each row once per ``mart``, setting dimensions outside that mart's grain to null."""
    labels_sql = ", ".join(f"'{mart.label}'" for mart in MARTS)
    dimension_exprs = {
        name: expr(f"CASE WHEN mart IN ({', '.join(mart_labels)}) THEN {name} END")
        for name in DIMENSIONS
        if len(mart_labels := [f"'{m.label}'" for m in MARTS if name in m.grain])
        < len(MARTS)
    }
    return df.selectExpr("*", f"explode(array({labels_sql})) AS mart").withColumns(
        dimension_exprs
    )

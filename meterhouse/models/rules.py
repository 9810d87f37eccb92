"""Not-null rules for all models, evaluated together in a single pass."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, when

from meterhouse.models.marts import (
    DIMENSIONS,
    MARTS,
    Mart,
    roll_up_totals,
    explode_by_mart,
    aggregate_operations,
)
from meterhouse.models.views import (
    NOT_NULL_RAW_COLUMNS,
    VIEWS,
    View,
    breaks_a_rule,
    operations,
)

# Listed in build order.
MODELS = (*VIEWS, *MARTS)

_GROUP_KEYS = ("mart", *DIMENSIONS)


class RuleResult(NamedTuple):
    """A rule's result: ``pass``, ``warn``, ``fail`` or ``skipped`` (which has no counts).

    ``column_name`` holds the checked column for a built-in rule, or the name of a custom rule.
    """

    model: str
    column_name: str
    status: str
    model_rows: int | None = None
    failures: int | None = None


RESULT_COLUMNS = {
    "model": "string",
    "column_name": "string",
    "status": "string",
    "model_rows": "bigint",
    "failures": "bigint",
}


def rule_breakers(raw: DataFrame) -> DataFrame:
    """Return the full raw rows that violate a not-null rule, with a ``null_columns`` array."""
    null_columns = (when(col(name).isNull(), name) for name in NOT_NULL_RAW_COLUMNS)
    return raw.filter(breaks_a_rule()).withColumn(
        "null_columns", array_compact(array(*null_columns))
    )


def count_failures(raw: DataFrame) -> DataFrame:
    """Count the ``failures`` of each rule over raw rows.

    Only rows with a null can fail, so the rest are filtered out first. Parquet statistics let the
    scan skip row groups without nulls, so clean data is never read.
    """
    invalid_df = operations(raw.filter(breaks_a_rule()))
    return _aggregate_by_rule(
        aggregate_operations(explode_by_mart(invalid_df), _GROUP_KEYS)
    ).drop("model_rows")


def _aggregate_by_rule(totals_df: DataFrame) -> DataFrame:
    """Aggregate the marts' group totals into one row per rule with ``model_rows`` and ``failures``.

    Counts refer to operations for a view and to groups for a mart. Empty input still produces a
    row for every rule.
    """
    # Map aggregate SQL to its alias, so an aggregate shared by several rules is computed once.
    aliases: dict[str, str] = {}

    def register_count(model: View | Mart, null_column: str | None) -> str:
        if isinstance(model, Mart):
            predicate = f"{null_column} IS NULL" if null_column else "true"
            sql = f"count_if(mart = '{model.label}' AND {predicate})"
        else:
            # Each mart covers every operation once, so filter to one to avoid double counting.
            total_column = f"null_{null_column}" if null_column else "operations"
            sql = f"coalesce(sum({total_column}) FILTER (WHERE mart = '{MARTS[0].label}'), 0)"
        return aliases.setdefault(sql, f"count_{len(aliases)}")

    rule_exprs = [
        f"'{model.name}', '{column}', {register_count(model, None)}, {register_count(model, column)}"
        for model in MODELS
        for column in model.not_null
    ]
    return totals_df.selectExpr(
        *(f"{sql} AS {alias}" for sql, alias in aliases.items())
    ).selectExpr(
        f"stack({len(rule_exprs)}, {', '.join(rule_exprs)}) AS (model, column_name, model_rows, failures)"
    )


def check(totals_df: DataFrame) -> list[RuleResult]:
    """Evaluate every built-in rule, without skipping models downstream of a failure."""
    rule_counts = _aggregate_by_rule(
        roll_up_totals(explode_by_mart(totals_df), _GROUP_KEYS)
    ).collect()
    return [
        RuleResult(model, column, "fail" if failures else "pass", model_rows, failures)
        for model, column, model_rows, failures in rule_counts
    ]

"""User-defined columns, marts and data quality rules, stored in the warehouse state.

Marts are readable by everyone, are not anonymized, and retain history after the raw rows are
deleted. They must therefore never contain an identifier, even under an alias. Every column of a
custom mart is traced back to the raw columns (see ``origins``) before the mart is accepted.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from meterhouse.models.marts import MARTS, Mart, build_aggregate_sql
from meterhouse.models.origins import origins, create_placeholder_source
from meterhouse.models.rules import RuleResult
from meterhouse.models.views import INTERMEDIATE, STAGING, View
from meterhouse.privacy.classes import is_identifying
from meterhouse.warehouse import RAW, Table, Warehouse
from meterhouse.warehouse.folders import create_empty_dataframe
from meterhouse.warehouse.state import State

log = logging.getLogger(__name__)

_MART_NAME = re.compile(r"mart_[a-z0-9_]+")


@dataclass(frozen=True)
class Rule:
    """A data quality rule. Set exactly one of ``not_null``, ``unique`` and ``condition``.

    Attributes:
        not_null: Column that must not be null. Each null counts as one failure.
        unique: Columns that form a unique key. Each duplicated key counts as one failure.
        condition: SQL predicate. Each row where it evaluates to false counts as one failure.
        where: SQL filter that selects the rows to check.
        gates: If true, a failure fails the build and skips downstream models. Otherwise it warns.
    """

    name: str
    model: str
    not_null: str = ""
    unique: Sequence[str] = ()
    condition: str = ""
    where: str = "true"
    gates: bool = True

    def __post_init__(self) -> None:
        if sum(map(bool, (self.not_null, self.unique, self.condition))) != 1:
            raise ValueError(
                f"rule {self.name} needs one of not_null, unique and condition"
            )

    def result(self, model_rows: int, failures: int) -> RuleResult:
        status = "pass" if not failures else "fail" if self.gates else "warn"
        return RuleResult(self.model, self.name, status, model_rows, failures)


@dataclass(frozen=True)
class CustomMart:
    """An aggregate table over the intermediate model, stored and updated with the built-in marts.

    Attributes:
        name: Table name. Must start with ``mart_`` to avoid collisions with other warehouse tables.
        grain: Grouping columns. Must include ``operation_date``, as marts are updated by date.
        measures: Aggregate SQL expression for each measure column.
    """

    name: str
    grain: Sequence[str]
    measures: Mapping[str, str]
    description: str = ""

    upstream = INTERMEDIATE.name
    not_null = ()

    def definition(self, column: str) -> str:
        return self.measures.get(column, column)

    def sql(self, upstream: str) -> str:
        return build_aggregate_sql(upstream, self.grain, self.measures)

    def select(self, operations_df: DataFrame) -> DataFrame:
        if not self.measures:
            return operations_df.select(*self.grain).distinct()
        measure_exprs = (expr(sql).alias(name) for name, sql in self.measures.items())
        return operations_df.groupBy(*self.grain).agg(*measure_exprs)


Model = View | Mart | CustomMart


class ExcludedMeasure(NamedTuple):
    """A measure excluded from its mart, with the raw columns it derives from."""

    mart: str
    measure: str
    raw_columns: tuple[str, ...]


@dataclass(frozen=True)
class Extensions:
    """User-defined additions to the built-in models.

    Attributes:
        columns: SQL expression over ``stg_billing`` for each new ``int_billing_enriched`` column.
        meanings: Descriptions of the new columns and measures, used in the documentation.
    """

    columns: Mapping[str, str] = field(default_factory=dict)
    marts: Sequence[CustomMart] = ()
    rules: Sequence[Rule] = ()
    meanings: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_dict(cls, config: Mapping) -> Extensions:
        marts = [CustomMart(**mart) for mart in config.get("marts", ())]
        rules = [Rule(**rule) for rule in config.get("rules", ())]
        return cls(**{**config, "marts": marts, "rules": rules})

    @classmethod
    def of(cls, state: State) -> Extensions:
        return cls.from_dict(state.extensions)

    @property
    def views(self) -> tuple[View, View]:
        """The staging and intermediate models."""
        return STAGING, replace(
            INTERMEDIATE, columns={**INTERMEDIATE.columns, **self.columns}
        )

    @property
    def models(self) -> tuple[Model, ...]:
        """All built-in and custom models, in build order."""
        return *self.views, *MARTS, *self.marts

    def rows(self, model: Model, raw_df: DataFrame) -> DataFrame:
        """Build the given model's DataFrame from raw rows."""
        if isinstance(model, Mart):
            return model.from_raw(raw_df)
        staging_df = STAGING.select(raw_df)
        if model.name == STAGING.name:
            return staging_df
        operations_df = self.views[1].select(staging_df)
        return (
            model.select(operations_df)
            if isinstance(model, CustomMart)
            else operations_df
        )

    def origins(
        self, spark: SparkSession, model: Model, through_counts: bool = False
    ) -> dict[str, frozenset[str]]:
        """Trace each column of a model through its upstream models to the raw source columns."""
        raw_df = create_placeholder_source(spark, RAW.columns)
        return origins(self.rows(model, raw_df), raw_df, through_counts)

    def table(self, spark: SparkSession, mart: Mart | CustomMart) -> Table:
        """Return a mart's table definition. A custom mart's schema is inferred from its SQL."""
        if isinstance(mart, Mart):
            return mart.table
        columns = dict(
            self.rows(mart, create_empty_dataframe(spark, RAW.columns)).dtypes
        )
        return Table(mart.name, columns, "operation_date")

    def mart_tables(self, spark: SparkSession) -> list[Table]:
        return [self.table(spark, mart) for mart in (*MARTS, *self.marts)]

    def rules_of(self, model: Model) -> list[Rule]:
        return [rule for rule in self.rules if rule.model == model.name]


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> list[RuleResult]:
    """Evaluate a model's rules in a single pass, plus one aggregation per uniqueness rule."""
    conditions = {
        rule.name: (
            col(rule.not_null).isNotNull() if rule.not_null else expr(rule.condition)
        )
        for rule in rules
        if not rule.unique
    }
    failure_exprs = (
        count_if(expr(r.where) & ~conditions[r.name]) for r in rules if not r.unique
    )
    row_count, *failure_counts = df.agg(count("*"), *failure_exprs).first()
    failures = dict(zip(conditions, failure_counts))
    for rule in rules:
        if rule.unique:
            counts_df = (
                df.filter(rule.where)
                .groupBy(*rule.unique)
                .agg(count("*").alias("_rows"))
            )
            failures[rule.name] = counts_df.filter(col("_rows") > 1).count()
    return [rule.result(row_count, failures[rule.name]) for rule in rules]


def drop_identifying_measures(
    spark: SparkSession, extensions: Extensions
) -> tuple[Extensions, list[ExcludedMeasure]]:
    """Drop measures derived from an identifier, except those that only count it.

    Raises:
        ValueError: If a grain column derives from an identifier, since it cannot be dropped.
    """
    marts, excluded = [], []
    for mart in extensions.marts:
        lineage = extensions.origins(spark, mart).items()
        identifying = {
            name: tuple(sorted(sources))
            for name, sources in sorted(lineage)
            if is_identifying(sources)
        }
        if identifying_keys := [
            name for name in identifying if name not in mart.measures
        ]:
            reasons = (
                f"{name} derives from {' and '.join(identifying[name])}"
                for name in identifying_keys
            )
            raise ValueError(
                f"{mart.name} is grouped by an identifier: {', '.join(reasons)}"
            )
        excluded += [ExcludedMeasure(mart.name, *item) for item in identifying.items()]
        allowed = {
            name: sql for name, sql in mart.measures.items() if name not in identifying
        }
        marts.append(replace(mart, measures=allowed))
    return replace(extensions, marts=marts), excluded


def define(warehouse: Warehouse, extensions: Extensions) -> list[ExcludedMeasure]:
    """Replace the warehouse's extensions. They take effect at the next build, in every session.

    Returns:
        The measures excluded as identifying. They are not saved, so no job ever computes them.

    Raises:
        ValueError: If a name is already in use or unknown, or a mart is grouped by an identifier.
        AnalysisException: If a SQL expression cannot be resolved against its model.
    """
    _validate_names(extensions)
    extensions, excluded = drop_identifying_measures(warehouse.spark, extensions)
    for mart, measure, raw_columns in excluded:
        log.warning(
            "%s.%s is withheld: it derives from %s",
            mart,
            measure,
            ", ".join(raw_columns),
        )
    empty_df = create_empty_dataframe(warehouse.spark, RAW.columns)
    for model in extensions.models:
        model_df = extensions.rows(model, empty_df)
        if rules := extensions.rules_of(model):
            check_rules(model_df, rules)
    with warehouse.change() as change:
        change.state.extensions = asdict(extensions)
        # Mark all dates as stale, since a new or changed mart needs a full refresh.
        if extensions.marts:
            change.state.stale_dates = None
    return excluded


def _validate_names(extensions: Extensions) -> None:
    model_names = [model.name for model in extensions.models]
    rule_names = [rule.name for rule in extensions.rules]
    conflicts = {name.lower() for name in extensions.columns} & STAGING.columns.keys()
    mart_columns = (
        [name.lower() for name in (*m.grain, *m.measures)] for m in extensions.marts
    )
    for names in (model_names, rule_names, *mart_columns):
        conflicts |= {name for name in names if names.count(name) > 1}
    if conflicts:
        raise ValueError(f"these names are taken: {', '.join(sorted(conflicts))}")
    if unknown_models := {rule.model for rule in extensions.rules}.difference(
        model_names
    ):
        raise ValueError(f"there is no model named {', '.join(sorted(unknown_models))}")
    for mart in extensions.marts:
        if not _MART_NAME.fullmatch(mart.name) or "operation_date" not in mart.grain:
            raise ValueError(
                f"{mart.name} must be named mart_... and have operation_date as grain"
            )

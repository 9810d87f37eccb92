"""Preserve user, resource and invoice counts in custom marts after raw rows are anonymized.

A mart may contain such a *headcount*, but it cannot be recomputed without the identifiers: a
rebuild would count one user on every anonymized date. Dates before the anonymization cutoff
therefore keep the last published value, while the mart's other measures still reflect late-arriving
rows and erasures. The headcount is null if no value was published under the same definition.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from meterhouse.functions.dates import date_literal
from meterhouse.models.extensions import Extensions, CustomMart
from meterhouse.operators.joins import join_null_safe
from meterhouse.privacy.classes import is_identifying
from meterhouse.warehouse import Change
from meterhouse.warehouse.state import State


def find_identifier_measures(
    spark: SparkSession, extensions: Extensions, mart: CustomMart
) -> list[str]:
    """Return the measures that depend on an identifier, including via aliases or expressions."""
    lineage = extensions.origins(spark, mart, through_counts=True)
    return [name for name in mart.measures if is_identifying(lineage[name])]


def preserve_published_headcounts(
    change: Change, mart: CustomMart, df: DataFrame
) -> DataFrame:
    """Return the rebuilt mart rows with the published headcounts restored for anonymized dates."""
    state = change.state
    extensions = Extensions.of(change.state)
    if not state.anonymized_before or not (
        measures := find_identifier_measures(change.spark, extensions, mart)
    ):
        return df
    is_anonymized = col("operation_date") < date_literal(state.anonymized_before)
    published_defs = state.published_measures.get(mart.name, {})
    current_defs = _measure_definitions(extensions, mart)
    aliases = {
        name: f"_published_{name}"
        for name in measures
        if published_defs.get(name) == current_defs[name]
    }
    joined_df = df
    if aliases:
        stored_df = change.warehouse.read(extensions.table(change.spark, mart)).filter(
            is_anonymized
        )
        history_df = stored_df.select(*mart.grain, *aliases).withColumnsRenamed(aliases)
        joined_df = join_null_safe(df, history_df, mart.grain, "left")
    measure_exprs = {
        name: when(
            is_anonymized, col(aliases[name]) if name in aliases else None
        ).otherwise(col(name))
        for name in measures
    }
    return joined_df.withColumns(measure_exprs).select(*df.columns)


def record_measure_definitions(state: State) -> None:
    """Record the measure definitions of the custom marts being published."""
    extensions = Extensions.of(state)
    definitions = {
        mart.name: _measure_definitions(extensions, mart) for mart in extensions.marts
    }
    state.published_measures = state.published_measures | definitions


def _measure_definitions(
    extensions: Extensions, mart: CustomMart
) -> dict[str, list[str]]:
    """Return each measure's SQL: its expression, the grain and any custom columns they use."""

    def resolve_definition(sql: str) -> list[str]:
        expressions = [sql, *sorted(mart.grain)]
        unvisited = {
            name.lower(): column for name, column in extensions.columns.items()
        }
        for expression in expressions:
            tokens = re.findall(r"\w+", expression.lower())
            expressions.extend(
                unvisited.pop(token) for token in tokens if token in unvisited
            )
        return expressions

    return {name: resolve_definition(sql) for name, sql in mart.measures.items()}

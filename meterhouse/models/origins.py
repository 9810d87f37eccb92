"""Column-level lineage: trace a DataFrame's columns back to their source columns.

Lineage is extracted from Spark's analyzed logical plan, where ``*`` is expanded and every column
reference is resolved to an expression ID. The result therefore does not depend on column names or
on how the SQL is written, and no data is read.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from meterhouse.schema import Columns, empty_relation_sql

# Origin reported for values that come from any relation other than the source.
EXTERNAL_ORIGIN = "another relation"

# Aggregates that count values without exposing them.
_COUNT_AGGREGATES = {"Count", "CountIf", "HyperLogLogPlusPlus", "RegrCount"}

# An expression ID or an origin name.
_Input = int | str


def create_placeholder_source(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty source DataFrame on which to define the columns to trace."""
    return spark.sql(empty_relation_sql(columns))


def origins(
    df: DataFrame, source_df: DataFrame, through_counts: bool = False
) -> dict[str, frozenset[str]]:
    """Map each column to the source columns it derives from, ignoring count aggregates.

    Anything that determines a value is a dependency, including conditions, filters and orderings.

    Args:
        source_df: The ``create_placeholder_source`` DataFrame that ``df`` is built on.
        through_counts: Also include source columns that are only counted.
    """
    opaque_types = () if through_counts else _COUNT_AGGREGATES
    dependencies: dict[int, set[_Input]] = {}
    for operator in json.loads(_analyzed_plan(df).toJSON()):
        field_inputs = {
            name: _trace_field_inputs(value, dependencies, opaque_types)
            for name, value in operator.items()
        }
        # Generators such as explode are the only way to define columns without an alias.
        for output_id in field_inputs.get("generatorOutput", ()):
            dependencies[output_id] = field_inputs["generator"]
    dependencies.update(
        {expr_id: {name} for name, expr_id in _column_ids(source_df).items()}
    )

    @cache
    def resolve_origins(node: _Input) -> frozenset[str]:
        if isinstance(node, str):
            return frozenset([node])
        return frozenset().union(
            *map(resolve_origins, dependencies.get(node, {EXTERNAL_ORIGIN}) - {node})
        )

    return {name: resolve_origins(expr_id) for name, expr_id in _column_ids(df).items()}


def _analyzed_plan(df: DataFrame):
    return df._jdf.queryExecution().analyzed()


def _column_ids(df: DataFrame) -> dict[str, int]:
    output = _analyzed_plan(df).output()
    return {
        name: output.apply(index).exprId().id() for index, name in enumerate(df.columns)
    }


def _trace_field_inputs(
    value: object, dependencies: dict[int, set[_Input]], opaque_types: Collection[str]
) -> set[_Input]:
    """Return the inputs used in a plan operator's field, recording aliases in ``dependencies``.

    Args:
        opaque_types: Expression types that do not propagate lineage from their arguments.
    """
    if not isinstance(value, list) or not value:
        return set()
    if isinstance(value[0], dict) and "num-children" in value[0]:
        return _trace_expression_inputs(iter(value), dependencies, opaque_types)
    return set().union(
        *(_trace_field_inputs(item, dependencies, opaque_types) for item in value)
    )


def _trace_expression_inputs(
    nodes: Iterator[dict],
    dependencies: dict[int, set[_Input]],
    opaque_types: Collection[str],
) -> set[_Input]:
    """Return the inputs of a pre-order expression tree, recording aliases in ``dependencies``."""
    node = next(nodes)
    node_type = node["class"].rsplit(".", 1)[-1]
    child_inputs = (
        _trace_expression_inputs(nodes, dependencies, opaque_types)
        for _ in range(node["num-children"])
    )
    inputs = set().union(*child_inputs)
    if node_type == "AttributeReference":
        return {node["exprId"]["id"]}
    if node_type == "Alias":
        dependencies.setdefault(node["exprId"]["id"], set()).update(inputs)
    if "plan" in node:
        inputs.add(EXTERNAL_ORIGIN)
    return set() if node_type in opaque_types else inputs

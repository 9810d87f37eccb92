"""Helpers for joining small results back to a large corpus, avoiding a shuffle where safe."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

BROADCAST_ROWS = 1_000_000
BROADCAST_THRESHOLD_BYTES = 24 << 20


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized DataFrame is small enough, else a sort-merge join.

    Both strategies return the same rows. Unlike a hash join, a sort-merge join can spill to disk,
    and adaptive query execution splits skewed keys on the other side.
    """
    row_json = to_json(struct(*df.columns))
    can_broadcast = (
        df.count() <= BROADCAST_ROWS
        and (df.agg(F.sum(octet_length(row_json))).first()[0] or 0)
        <= BROADCAST_THRESHOLD_BYTES
    )
    return df.hint("broadcast" if can_broadcast else "merge")


def unused_column_name(rows: DataFrame) -> str:
    """Return a column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    name = "_found"
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left join a materialized lookup table as a single struct column.

    Args:
        join_keys: Maps each column of the lookup table's unique key to an expression on ``rows``.

    Returns:
        The joined DataFrame and the name of the struct column.
    """
    struct_col = unused_column_name(rows)
    right = with_join_hint(lookup).select(struct(*lookup.columns).alias(struct_col))
    return (
        rows.join(
            right,
            [col(struct_col)[key] == expr for key, expr in join_keys.items()],
            "left",
        ),
        struct_col,
    )


def row_keys() -> dict[str, Column]:
    """Return the composite row key: the ID, plus a text hash to distinguish rows sharing an ID."""
    return {"doc_id": col("doc_id"), "version": xxhash64("text")}


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text`` for rows with a non-null ID."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint").alias("doc_id"),
        row_keys()["version"].alias("version"),
        "text",
    )


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, however many filters and columns use it.

    The optimizer would otherwise inline it into downstream filters, and each copy of a Python UDF
    needs its own worker process. Exploding a single-element array acts as an optimization barrier,
    because the optimizer does not inline through generators.
    """
    return explode(array(expr))


def with_struct_fields(rows: DataFrame, struct_expr: Column, *fields: str) -> DataFrame:
    """Add struct fields as top-level columns, overwriting any columns with the same names."""
    struct_col = unused_column_name(rows)
    columns = {field: col(struct_col)[field] for field in fields}
    return (
        rows.withColumn(struct_col, evaluate_once(struct_expr))
        .withColumns(columns)
        .drop(struct_col)
    )

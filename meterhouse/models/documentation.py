"""Data catalog for the warehouse: column descriptions, lineage and null counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from meterhouse.models.catalog import create_temp_views
from meterhouse.models.extensions import Extensions, Model
from meterhouse.privacy.classes import COLUMN_CLASSES, classify_origins, is_identifying
from meterhouse.session import create_local_dataframe
from meterhouse.warehouse import LEDGER, RAW, Table, Warehouse
from meterhouse.warehouse.folders import create_empty_dataframe

# Model documentation for clients that can only access the warehouse's files.
MODEL_DEFINITIONS = Table(
    "model_definitions",
    {
        "model": "string",
        "description": "string",
        "upstream": "string",
        "sql": "string",
        "columns": "array<struct<name:string,meaning:string>>",
    },
)

# A column name has the same meaning in every table and model.
COLUMN_DESCRIPTIONS = {
    "timestamp": "The time of the operation, without a zone.",
    "resource_id": "The resource that was billed.",
    "user_id": "The user who was billed.",
    "credit_usage": "The amount in the source's sign: below zero for use, above it for a refund.",
    "region": "The code of the region that served the operation.",
    "service_tier": "The tier that the resource was in at the time.",
    "operation_type": "What was done.",
    "success": "The outcome. Failed operations are billed too.",
    "resource_type": "The kind of resource.",
    "invoice_id": "The invoice that the amount goes on.",
    "currency": "The currency of the amount. Amounts in different ones cannot be added.",
    "year": "The year of the day that the row claims to belong to.",
    "month": "The month of that day.",
    "day": "Its day of the month.",
    "partition_date": "The date of a daily file.",
    "url": "The address that the file was loaded from.",
    "loaded_at": "The time of the load.",
    "row_count": "How many stored rows of the file are labelled with its date.",
    "operation_at": "The timestamp, renamed.",
    "operation_date": "The calendar date of the timestamp.",
    "credit_used": "The negated amount: above zero for use, below it for a refund.",
    "is_success_int": "The outcome as 1 or 0, for averaging.",
    "total_credits": "The sum of credit_used.",
    "operation_count": "The number of operations, repeats and failures included.",
    "success_rate": "The share of successes among the operations with a known outcome.",
    "avg_credit_per_operation": "The mean of credit_used.",
}


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return one row per model, with the ``sql`` that builds it from its ``upstream`` relation."""
    extensions = Extensions.of(warehouse.state())
    empty_df = create_empty_dataframe(warehouse.spark, RAW.columns)
    descriptions = {**COLUMN_DESCRIPTIONS, **extensions.meanings}

    def build_model_row(model: Model) -> tuple:
        column_names = extensions.rows(model, empty_df).columns
        columns = [
            {"name": name, "meaning": descriptions.get(name)} for name in column_names
        ]
        return (
            model.name,
            model.description,
            model.upstream,
            model.sql(model.upstream),
            columns,
        )

    return create_local_dataframe(
        warehouse.spark,
        map(build_model_row, extensions.models),
        MODEL_DEFINITIONS.columns,
    )


def publish(warehouse: Warehouse) -> None:
    """Write the model descriptions and SQL to the ``model_definitions`` table."""
    with warehouse.change() as change:
        change.replace(MODEL_DEFINITIONS, describe_models(warehouse).coalesce(1))
    warehouse.expose(MODEL_DEFINITIONS)


def describe(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of the raw table, the ledger and each model.

    The result includes lineage: ``upstream`` is the relation a model is built from, and
    ``definition`` is the column's SQL over that relation. ``raw_columns`` lists the source columns
    it derives from, excluding those that are only counted. ``privacy_class`` is the most
    restrictive class among them.
    """
    create_temp_views(warehouse)
    extensions = Extensions.of(warehouse.state())
    relations = [
        (RAW.name, None),
        (LEDGER.name, None),
        *((m.name, m) for m in extensions.models),
    ]
    catalog_dfs = (
        _describe_columns(warehouse, *relation, extensions) for relation in relations
    )
    return reduce(DataFrame.union, catalog_dfs)


def _describe_columns(
    warehouse: Warehouse, relation: str, model: Model | None, extensions: Extensions
) -> DataFrame:
    df = warehouse.spark.table(relation)
    descriptions = {**COLUMN_DESCRIPTIONS, **extensions.meanings}
    if model:
        lineage = extensions.origins(warehouse.spark, model)
    else:
        lineage = {name: COLUMN_CLASSES.keys() & {name} for name in df.columns}
    upstream, not_null = (model.upstream, model.not_null) if model else (None, ())
    definitions = {name: model and model.definition(name) for name in df.columns}
    column_metadata = (
        struct(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            lit(descriptions.get(name)).cast("string").alias("meaning"),
            lit(definitions[name]).cast("string").alias("definition"),
            lit(name in not_null).alias("has_not_null_rule"),
            lit(", ".join(sorted(lineage[name]))).alias("raw_columns"),
            lit(classify_origins(lineage[name]).value).alias("privacy_class"),
            lit(is_identifying(lineage[name])).alias("is_personal"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(array(*column_metadata).alias("facts")).select(
        lit(relation).alias("relation"),
        lit(upstream).cast("string").alias("upstream"),
        inline("facts"),
    )

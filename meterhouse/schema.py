"""Billing data schemas, as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

# Attributes of a billed operation. Rows that match on all of these are duplicates.
OPERATION_COLUMNS: Columns = {
    "timestamp": "timestamp_ntz",
    "resource_id": "string",
    "user_id": "bigint",
    "credit_usage": "double",
    "region": "string",
    "service_tier": "string",
    "operation_type": "string",
    "success": "boolean",
    "resource_type": "string",
    "invoice_id": "string",
    "currency": "string",
}

# Date labels supplied by the source. They may differ from the row's timestamp and file date.
LABEL_COLUMNS: Columns = {"year": "int", "month": "int", "day": "int"}

# Fields of a daily source file, mapped by position.
SOURCE_COLUMNS: Columns = {**OPERATION_COLUMNS, **LABEL_COLUMNS}

# The raw table also stores the date of each row's source file.
RAW_COLUMNS: Columns = {**SOURCE_COLUMNS, "partition_date": "date"}

LEDGER_COLUMNS: Columns = {
    "partition_date": "date",
    "url": "string",
    "loaded_at": "timestamp_ntz",
    "row_count": "bigint",
}

ERASURE_REQUEST_COLUMNS: Columns = {
    "request_id": "bigint",
    "user_id": "bigint",
    "requested_at": "timestamp_ntz",
}

# Supported billing currencies. There are no exchange rates between them.
CURRENCIES = ("EUR", "JPY", "USD")


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def cast_expressions(columns: Columns) -> list[str]:
    """Build SQL expressions that cast each column to its declared type."""
    return [f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items()]


def empty_relation_sql(columns: Columns) -> str:
    """Build a SQL query that returns an empty result with the given schema."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return f"SELECT {', '.join(null_exprs)} WHERE false"


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select exactly the given columns, in order and cast to their declared types."""
    return (
        df
        if df.dtypes == list(columns.items())
        else df.selectExpr(*cast_expressions(columns))
    )

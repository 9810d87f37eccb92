"""Publish minimized, pseudonymized and access-restricted tables derived from the raw table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    concat,
    count,
    count_if,
    dayofmonth,
    lit,
)

from meterhouse.functions.amounts import credits
from meterhouse.functions.dates import operation_month
from meterhouse.functions.text import keyed_token
from meterhouse.privacy.classes import COLUMN_CLASSES, PrivacyClass
from meterhouse.schema import LABEL_COLUMNS
from meterhouse.storage import FileSystem, join, write_table

_TOKENS = {
    "user_token": "user_id",
    "resource_token": "resource_id",
    "invoice_token": "invoice_id",
}


def select_allowed_columns(
    rows: DataFrame,
    allowed_classes: Collection[PrivacyClass] = (PrivacyClass.NOT_PERSONAL,),
) -> DataFrame:
    """Select the columns in the allowed privacy classes. Unclassified columns are dropped."""
    return rows.select(
        *(name for name in rows.columns if COLUMN_CLASSES.get(name) in allowed_classes)
    )


def publish_minimized(raw: DataFrame, path: str) -> DataFrame:
    """Overwrite the unrestricted operations table, keeping only non-personal columns."""
    return write_table(select_allowed_columns(raw), path)


def pseudonymize(raw: DataFrame, secret: str) -> DataFrame:
    """Replace each operation's identifiers with keyed tokens.

    A token depends only on the secret and the identifier's type and value, so tables published on
    different days can be joined, and a guessed identifier cannot be verified without the secret.
    """
    if not secret:
        raise ValueError("tokens need a secret")
    token_columns = (
        keyed_token(
            raw.sparkSession,
            secret,
            concat(lit(f"{column}:"), col(column).cast("string")),
        ).alias(token_name)
        for token_name, column in _TOKENS.items()
    )
    return raw.select(
        *token_columns, *select_allowed_columns(raw).drop(*LABEL_COLUMNS).columns
    )


def publish_pseudonymized(raw: DataFrame, secret: str, path: str) -> DataFrame:
    """Overwrite the pseudonymized operations table for analysts. The secret is never persisted."""
    return write_table(pseudonymize(raw, secret), path)


def monthly_user_usage(raw: DataFrame) -> DataFrame:
    """Total credits, operations, failures, resources and active days by user, month and currency."""
    keys = ["user_id", "usage_month", "currency"]
    # Track a month's active days in a bitmap to avoid a second distinct aggregation.
    day_bit = call_function("shiftleft", lit(1).cast("bigint"), dayofmonth("timestamp"))
    resource_usage = (
        raw.dropna(subset=["user_id", "timestamp"])
        .withColumn("usage_month", operation_month())
        .groupBy(*keys, "resource_id")
        .agg(
            F.sum(credits()).alias("credits"),
            count("*").alias("operations"),
            count_if(~col("success")).alias("failures"),
            bit_or(day_bit).alias("days"),
        )
    )
    return resource_usage.groupBy(*keys).agg(
        F.sum("credits").alias("total_credits"),
        F.sum("operations").alias("operation_count"),
        F.sum("failures").alias("failed_count"),
        count("resource_id").alias("resource_count"),
        bit_count(bit_or("days")).cast("bigint").alias("active_days"),
    )


def publish_user_usage(raw: DataFrame, restricted_dir: str) -> DataFrame:
    """Overwrite ``user_usage`` outside the warehouse, with access limited to owner and group.

    Directory permissions are set before writing, so the table is never world-readable, even if
    the job is interrupted.
    """
    fs = FileSystem(raw.sparkSession, restricted_dir)
    fs.make_folder(restricted_dir)
    fs.close_to_others(restricted_dir)
    return write_table(monthly_user_usage(raw), join(restricted_dir, "user_usage"))

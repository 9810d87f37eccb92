"""Row-level models, defined as views with one row per billed operation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterhouse.warehouse import RAW


@dataclass(frozen=True)
class View:
    """A projection of an upstream relation.

    Attributes:
        columns: SQL expression for each column, or None for a pass-through column.
        not_null: Columns in which any null fails the build.
    """

    name: str
    description: str
    upstream: str
    columns: Mapping[str, str | None]
    not_null: tuple[str, ...]

    def select(self, upstream_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Apply the view's projection to a DataFrame, passing through any extra columns."""
        return upstream_df.selectExpr(*self._select_list(), *extra_columns)

    def publish(self, spark: SparkSession) -> None:
        """Create the temp view. It is defined in SQL, so reads reflect current upstream data."""
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {self.name} AS {self.sql(self.upstream)}"
        )

    def sql(self, upstream: str) -> str:
        return f"SELECT {', '.join(self._select_list())} FROM {upstream}"

    def definition(self, column: str) -> str:
        """Return a column's SQL expression."""
        return self.columns[column] or column

    def _select_list(self) -> list[str]:
        return [
            f"{sql} AS {name}" if sql else name for name, sql in self.columns.items()
        ]


STAGING = View(
    name="stg_billing",
    description="Raw operations with a date, positive credits and a numeric success flag.",
    upstream=RAW.name,
    columns={
        "operation_at": "`timestamp`",
        "operation_date": "CAST(`timestamp` AS date)",
        "resource_id": None,
        "user_id": None,
        # Subtract from zero because unary minus can produce negative zero.
        "credit_used": "0D - credit_usage",
        "region": None,
        "service_tier": None,
        "operation_type": None,
        "success": None,
        "is_success_int": "CAST(success AS int)",
        "resource_type": None,
        "invoice_id": None,
        "currency": None,
        "year": None,
        "month": None,
        "day": None,
    },
    not_null=(
        "operation_at",
        "operation_date",
        "credit_used",
        "region",
        "currency",
        "user_id",
    ),
)

# ``models.extensions`` adds custom business columns to this view.
INTERMEDIATE = View(
    name="int_billing_enriched",
    description="The operations as the marts and analysts read them, without the files' labels.",
    upstream=STAGING.name,
    columns={
        name: None for name in STAGING.columns if name not in ("year", "month", "day")
    },
    not_null=("operation_date", "credit_used", "currency"),
)

VIEWS = (STAGING, INTERMEDIATE)

# Required raw columns, each mapped to the first model that fails if it contains a null.
NOT_NULL_RAW_COLUMNS = {
    "timestamp": "stg_billing",
    "user_id": "stg_billing",
    "credit_usage": "stg_billing",
    "region": "stg_billing",
    "currency": "stg_billing",
    "service_tier": "mart_usage_by_service_tier",
    "operation_type": "mart_usage_by_service_tier",
}


def breaks_a_rule() -> Column:
    """Return a predicate matching raw rows that violate any model's not-null rule."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in NOT_NULL_RAW_COLUMNS))


def operations(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the intermediate model from raw rows."""
    return INTERMEDIATE.select(STAGING.select(raw_df, *extra_columns), *extra_columns)

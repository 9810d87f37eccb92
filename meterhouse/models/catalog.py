"""Register the warehouse's tables and models as views for SQL access."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterhouse.models.extensions import Extensions
from meterhouse.models.marts import DIMENSIONS, MARTS
from meterhouse.models.views import VIEWS
from meterhouse.warehouse import LEDGER, RAW, Warehouse


def create_temp_views(warehouse: Warehouse) -> None:
    """Register the raw table, the ledger, both views and all marts as temporary views."""
    extensions = Extensions.of(warehouse.state())
    for table in (RAW, LEDGER, *extensions.mart_tables(warehouse.spark)):
        warehouse.expose(table)
    for view in extensions.views:
        view.publish(warehouse.spark)


def register_catalog_views(warehouse: Warehouse, database: str) -> None:
    """Register the tables and models as persistent views in a database of the session's catalog.

    The views last as long as the catalog and own no data. Every writer using the same catalog
    repoints them, so clients see each change atomically. Registration is idempotent unless the
    extensions have changed.
    """
    with warehouse.change() as transaction:
        transaction.state.databases = sorted({*transaction.state.databases, database})
    spark = warehouse.spark
    extensions = Extensions.of(warehouse.state())
    namespace = warehouse.names(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    namespace.claim()
    for table in (RAW, LEDGER, *extensions.mart_tables(spark)):
        warehouse.folder(table).keep_schema()
        warehouse.publish_name(table, namespace)
    for view in extensions.views:
        namespace.define(view.name, view.sql(namespace.of(view.upstream)))


def totals_by_relation(spark: SparkSession, database: str) -> DataFrame:
    """Return row counts and total credits per relation and currency, using only catalog views."""
    exprs_by_relation = {
        RAW.name: ("currency", "0D - credit_usage"),
        LEDGER.name: ("CAST(NULL AS string)", "CAST(NULL AS double)"),
        **{view.name: ("currency", "credit_used") for view in VIEWS},
        **{mart.name: ("currency", "total_credits") for mart in MARTS},
    }
    statements = (
        f"SELECT '{name}' AS relation, {currency} AS currency, count(*) AS row_count,"
        f" sum({credits}) AS total_credits FROM {database}.{name} GROUP BY 1, 2"
        for name, (currency, credits) in exprs_by_relation.items()
    )
    return spark.sql(" UNION ALL ".join(statements))


def query(
    warehouse: Warehouse, sql: str, recorded_only: bool = False, **parameters: object
) -> DataFrame:
    """Run SQL against the warehouse's views, binding ``parameters`` to ``:name`` markers.

    Args:
        recorded_only: Exclude raw rows for days missing from the ledger, for this query only.
    """
    create_temp_views(warehouse)
    if not recorded_only:
        return warehouse.spark.sql(sql, args=parameters)
    warehouse.recorded_rows().createOrReplaceTempView(RAW.name)
    try:
        return warehouse.spark.sql(sql, args=parameters)
    finally:
        warehouse.expose(RAW)


def preview(warehouse: Warehouse, name: str, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows from a table or model."""
    create_temp_views(warehouse)
    return warehouse.spark.table(name).limit(num_rows)


def union_marts(warehouse: Warehouse) -> DataFrame:
    """Union the stored marts, adding a ``mart`` column that identifies each row's source."""
    mart_dfs = (warehouse.read(m.table).withColumn("mart", lit(m.label)) for m in MARTS)
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), mart_dfs
    )
    measures = dict.fromkeys(name for mart in MARTS for name in mart.measures)
    return combined_df.select("mart", *DIMENSIONS, *measures)

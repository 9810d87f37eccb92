"""Re-identification risk reports, based on shared identifiers and small aggregation groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from meterhouse.functions.dates import operation_date
from meterhouse.models.marts import DIMENSIONS, explode_by_mart
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import join_null_safe
from meterhouse.operators.skew import prepare_for_skewed_join
from meterhouse.storage import materialize


def _prefixed_resource_id() -> Column:
    """Prefix the resource ID so that it cannot collide with an invoice ID."""
    return concat(lit("r"), "resource_id")


def _prefixed_invoice_id() -> Column:
    return concat(lit("i"), "invoice_id")


def _explode_identifiers(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode the resource and invoice IDs into one ``identifier`` column, dropping nulls."""
    exploded = df.select(
        *keep_columns,
        explode(array(_prefixed_resource_id(), _prefixed_invoice_id())).alias(
            "identifier"
        ),
    )
    return exploded.filter(col("identifier").isNotNull())


def linked_users(raw: DataFrame) -> DataFrame:
    """Group users into connected components by shared resources or invoices.

    Users who share an identifier get an edge to its minimum user ID instead of pairwise edges, so
    the edge count stays linear in the row count.
    """
    user_rows = raw.filter(col("user_id").isNotNull())
    user_identifiers = _explode_identifiers(user_rows, "user_id")
    shared_identifiers = (
        user_identifiers.groupBy("identifier")
        .agg(F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"))
        .filter(col("first_user") < col("last_user"))
        .drop("last_user")
    )
    edges = user_identifiers.join(
        materialize(shared_identifiers, "shared"), "identifier"
    )
    components = connected_components(edges.drop("identifier")).toDF(
        "user_id", "group_id"
    )

    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        user_rows.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .select("user_id", coalesce("group_id", "user_id").alias("group_id"))
        .join(prepare_for_skewed_join(group_sizes), "group_id", "left")
        .select(
            "user_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
        )
    )


def erasure_footprint(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each requester's raw rows and the rows that could re-identify them after erasure.

    ``traceable_rows`` counts rows with a different or null user ID that share a resource or an
    invoice with the requester. Inclusion-exclusion avoids enumerating them: sum the row counts of
    the requester's identifiers, then subtract rows matching on both and the requester's own rows.
    """
    requesters = materialize(
        requests.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("request_count"),
            F.min("requested_at").alias("first_requested_at"),
        ),
        "requesters",
    )
    has_identifier = col("resource_id").isNotNull() | col("invoice_id").isNotNull()
    requester_rows = raw.join(requesters, "user_id", "left_semi")
    own_counts = requester_rows.groupBy("user_id").agg(
        count("*").alias("own_rows"),
        count_distinct("partition_date").alias("partition_count"),
        count_if(has_identifier).alias("own_identified"),
    )

    user_identifiers = materialize(
        _explode_identifiers(requester_rows, "user_id").distinct(), "identifiers"
    )
    # Pre-aggregate by identifier pair before joining.
    pair_counts = raw.groupBy("resource_id", "invoice_id").agg(count("*").alias("rows"))
    matching_counts = (
        _count_rows_per_identifier(pair_counts, user_identifiers)
        .unionByName(
            _count_rows_per_identifier_pair(pair_counts, user_identifiers).withColumn(
                "rows", -col("rows")
            )
        )
        .groupBy("user_id")
        .agg(F.sum("rows").alias("sharing_rows"))
    )
    return (
        requesters.join(own_counts, "user_id", "left")
        .join(matching_counts, "user_id", "left")
        .withColumn("traceable_rows", col("sharing_rows") - col("own_identified"))
        .drop("sharing_rows", "own_identified")
        .fillna(0, ["own_rows", "partition_count", "traceable_rows"])
    )


def _count_rows_per_identifier(
    pair_counts: DataFrame, user_identifiers: DataFrame
) -> DataFrame:
    """Return the total row count for each of a user's identifiers."""
    identifier_counts = (
        _explode_identifiers(pair_counts, "rows")
        .join(user_identifiers, "identifier", "left_semi")
        .groupBy("identifier")
        .agg(F.sum("rows").alias("rows"))
    )
    return user_identifiers.join(
        prepare_for_skewed_join(identifier_counts), "identifier"
    ).select("user_id", "rows")


def _count_rows_per_identifier_pair(
    pair_counts: DataFrame, user_identifiers: DataFrame
) -> DataFrame:
    """Return the row count for each (resource, invoice) pair where a user has both identifiers.

    The identifier with fewer users is the join key, and the other is checked with a semi join.
    This avoids a join fan-out between a widely shared resource's users and its invoices.
    """
    user_counts = prepare_for_skewed_join(
        user_identifiers.groupBy("identifier").count()
    )
    pairs = (
        pair_counts.select(
            _prefixed_resource_id().alias("resource"),
            _prefixed_invoice_id().alias("invoice"),
            "rows",
        )
        .join(user_counts.toDF("resource", "resource_holders"), "resource")
        .join(user_counts.toDF("invoice", "invoice_holders"), "invoice")
    )
    resource_is_rarer = col("resource_holders") <= col("invoice_holders")
    resource = col("resource")
    invoice = col("invoice")
    keyed_pairs = pairs.select(
        when(resource_is_rarer, resource).otherwise(invoice).alias("identifier"),
        when(resource_is_rarer, invoice).otherwise(resource).alias("other"),
        "rows",
    )
    return (
        keyed_pairs.join(user_identifiers, "identifier")
        .join(
            user_identifiers.withColumnRenamed("identifier", "other"),
            ["user_id", "other"],
            "left_semi",
        )
        .select("user_id", "rows")
    )


def small_mart_groups(raw: DataFrame, min_users: int = 5) -> DataFrame:
    """Find mart rows with at least one user but fewer than ``min_users``, without exposing IDs.

    User IDs are first hashed into a per-group bitmap, which gives a lower bound on distinct users.
    That rules out most groups, so only the remaining groups' users are shuffled and counted.
    """
    keys = ["mart", *DIMENSIONS]
    mart_operations = explode_by_mart(
        raw.withColumn("operation_date", operation_date())
    ).select(*keys, "user_id")
    has_user = col("user_id").isNotNull()
    # shiftleft uses only the low six bits of the shift amount, so the hash needs no modulo.
    user_bit = call_function("shiftleft", lit(1).cast("bigint"), F.hash("user_id"))
    candidate_groups = (
        mart_operations.filter(has_user)
        .groupBy(*keys)
        .agg(bit_count(bit_or(user_bit)).alias("users_at_least"))
        .filter(col("users_at_least") < min_users)
        .select(*keys)
    )
    return (
        join_null_safe(
            mart_operations, materialize(candidate_groups, "groups"), keys, "left_semi"
        )
        .groupBy(*keys, "user_id")
        .agg(count("*").alias("rows"))
        .groupBy(*keys)
        .agg(
            count("user_id").alias("user_count"),
            F.sum("rows").alias("operation_count"),
            F.max(when(has_user, col("rows"))).alias("top_user_operations"),
        )
        .filter(col("user_count") < min_users)
    )

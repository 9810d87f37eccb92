"""Connected components in a logarithmic number of iterations, regardless of graph diameter.

This is the alternating large-star and small-star algorithm (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014). Both steps only compute a minimum per node and join it back, so
high-degree nodes are handled by map-side aggregation and skew join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from meterhouse.operators.skew import prepare_for_skewed_join
from meterhouse.storage import ScratchSpace, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node ID in its component.

    Args:
        edges_df: Two columns of non-null node IDs. Direction, self-loops and duplicates are ignored.
    """
    src, dst = edges_df.columns
    graph_df = edges_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    with ScratchSpace(edges_df.sparkSession, "components") as scratch:
        graph_df = scratch.keep(graph_df.filter(col("node") != col("root")).distinct())
        while not _is_star_forest(graph_df):
            graph_df = scratch.keep(_small_star(_large_star(graph_df)))
        return materialize(graph_df, "components")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (id, down)")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("down").alias("down"), count("*").alias("links")
    )
    return degrees_df.filter((col("down") == 1) & (col("links") > 1)).isEmpty()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    min_neighbours_df = edges_df.groupBy(col("node").alias("hub")).agg(
        F.min("root").alias("smallest")
    )
    return prepare_for_skewed_join(min_neighbours_df)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df), col("root") == col("hub"), "left"
    )
    return joined_df.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(_min_neighbours(edges_df), col("node") == col("hub"))
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined_df.select(
        node.alias("node"), col("smallest").alias("root")
    ).distinct()

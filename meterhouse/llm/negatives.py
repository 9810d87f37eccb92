"""Mine hard negatives for contrastive training from labelled embeddings.

A useful negative scores close to a positive, but not so close that it is likely to be a mislabelled
positive itself. For each anchor-positive pair, the negatives are the top-scoring rows with another
label that fall within a percentage range of the positive's score. Scores are integer inner
products, so the result is deterministic across machines and partitionings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, size, struct, transform, when

from meterhouse.llm.tables import evaluate_once
from meterhouse.llm.vector_search import Query, as_matrix, search, with_quantized_codes
from meterhouse.session import create_local_dataframe
from meterhouse.storage import ScratchSpace, materialize

BLOCK_BYTES = 32 << 20

# Approximate task memory per anchor-positive pair, excluding the search hits.
_BYTES_PER_POSITIVE = 512
_TRIPLE_COLUMNS = {
    "anchor_id": "bigint",
    "positive_id": "bigint",
    "rank": "int",
    "negative_id": "bigint",
    "positive_score": "bigint",
    "negative_score": "bigint",
}


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top negatives within the score range for each anchor's top positives.

    Each component x is quantized to ``floor(scale * x)``. Rows are ranked by descending score, then
    ascending id. The result is exact: quantized codes only prune rows that cannot qualify.

    Rows with a null id, label or vector, or a null or non-finite component, are excluded. Shorter
    vectors are zero-padded, so an empty vector scores 0. Pairs whose score overflows 64 bits are
    dropped. Duplicate rows count once, and anchors that share an id are deduplicated to the
    smallest (label, vector). A positive that scores below zero has an empty score range. An empty
    table, or one without anchors, returns no rows. Other columns are ignored.

    Args:
        embeddings: Rows with an integer ``vec_id`` and ``label``, and an ``embedding``.
        is_anchor: Predicate that selects the anchors. Each is searched against all rows.
        percent_range: Inclusive score bounds, as percentages of the positive's score.
        block_bytes: Approximate memory limit for a block of anchors on the driver or in a task.
            The index is scanned twice per block.

    Returns:
        ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
        ``positive_score`` and ``negative_score``.
    """
    if min(num_positives, num_negatives) < 1:
        raise ValueError("need at least one positive and one negative per anchor")
    spark = embeddings.sparkSession
    quantized = _quantize_embeddings(embeddings, is_anchor, scale)
    with ScratchSpace(spark, "negatives") as scratch:
        anchors = scratch.keep(_deduplicate_by_id(quantized.filter("is_anchor")))
        # Components beyond the longest anchor do not contribute to any score.
        dimension = anchors.agg(F.max(size("vector"))).first()[0] or 1
        index = scratch.keep(with_quantized_codes(quantized, dimension))
        bytes_per_anchor = 8 * dimension + num_positives * (
            _BYTES_PER_POSITIVE + 16 * num_negatives
        )
        triples = [create_local_dataframe(spark, [], _TRIPLE_COLUMNS)]
        for block in _iter_anchor_blocks(
            anchors, dimension, max(block_bytes // bytes_per_anchor, 1)
        ):
            positive_hits = search(index, block, True, num_positives, scratch)
            negative_hits = search(
                index,
                _with_score_ranges(block, positive_hits, percent_range),
                False,
                num_negatives,
                scratch,
            )
            triples.append(_build_triples(positive_hits, negative_hits))
        return materialize(reduce(DataFrame.union, triples), "negatives")


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Quantize vectors and drop invalid rows. Values stay doubles, exact here at any magnitude."""

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(
            scaled
        )

    # NaN compares greater than any number. The bound keeps sums of squares from overflowing.
    is_finite = forall("vector", lambda x: F.abs(x) < 1e140)
    return (
        embeddings.select(
            col("vec_id").cast("bigint").alias("vec_id"),
            col("label").cast("bigint").alias("label"),
            is_anchor.alias("is_anchor"),
            evaluate_once(transform("embedding", quantize)).alias("vector"),
        )
        .dropna(subset=["vec_id", "label"])
        .filter(is_finite)
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    min_row = F.min(struct("label", "vector")).alias("row")
    return df.groupBy("vec_id").agg(min_row).select("vec_id", "row.*")


def _iter_anchor_blocks(
    anchors: DataFrame, dimension: int, block_size: int
) -> Iterator[list[Query]]:
    """Yield all anchors in id order, in blocks of at most ``block_size``."""
    remaining = anchors
    while len(block := remaining.orderBy("vec_id").limit(block_size).toArrow()):
        ids = block["vec_id"].to_pylist()
        labels = block["label"].to_pylist()
        yield list(
            map(
                Query,
                ids,
                labels,
                as_matrix(block["vector"].combine_chunks(), dimension),
            )
        )
        if len(block) < block_size:
            return
        remaining = anchors.filter(col("vec_id") > ids[-1])


def _with_score_ranges(
    block: list[Query], positive_hits: DataFrame, percent_range: tuple[int, int]
) -> list[Query]:
    """Return the block's queries with one score range per positive, in rank order."""
    low, high = percent_range
    score_ranges: dict[int, list[tuple[int, int]]] = {
        query.vec_id: [] for query in block
    }
    for anchor_id, _, score in sorted(
        positive_hits.select("query_id", "rank", "score").collect()
    ):
        score_ranges[anchor_id].append((-(-low * score // 100), high * score // 100))
    return [query._replace(ranges=score_ranges[query.vec_id]) for query in block]


def _build_triples(positive_hits: DataFrame, negative_hits: DataFrame) -> DataFrame:
    positives = positive_hits.select(
        "query_id",
        (col("rank") - 1).alias("range"),
        col("vec_id").alias("positive_id"),
        col("score").alias("positive_score"),
    )
    renames = {
        "query_id": "anchor_id",
        "vec_id": "negative_id",
        "score": "negative_score",
    }
    joined = negative_hits.join(positives, ["query_id", "range"])
    return joined.withColumnsRenamed(renames).select(*_TRIPLE_COLUMNS)

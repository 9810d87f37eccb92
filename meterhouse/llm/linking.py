"""Cluster similar documents using locality-sensitive hashing (LSH) on banded signatures.

Exact duplicates are first collapsed into one *node*. Nodes with a matching band share a bucket.
Large buckets are split into blocks, and each pair of blocks forms a *tile* of bounded size, which
spreads a hot bucket of near-duplicates across many tasks. Each tile prunes candidate pairs by
signature, then fetches the texts once to verify the remaining pairs. A tile emits one row per node
rather than per pair, with the node's link count and the smallest node reachable within the tile.

If the measure is a metric, near-duplicates in hot buckets are first grouped into cliques (see
``cliques``). No tiles are generated for pairs within a clique.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from meterhouse.llm.cliques import Metric, clique_links, find_cliques
from meterhouse.llm.tables import (
    select_texts_with_id,
    join_lookup,
    row_keys,
    with_join_hint,
)
from meterhouse.llm.tasks import Batches, map_batches
from meterhouse.llm.words import flat_bytes
from meterhouse.operators.components import connected_components
from meterhouse.operators.skew import prepare_for_skewed_join
from meterhouse.storage import ScratchSpace, materialize

BLOCK_NODES = 1024

_BLOCK_TEXT_BYTES = 4 << 20
_PAIRS_PER_BATCH = 1 << 15
# A bucket larger than this fraction of a block is hot, and worth searching for cliques.
_HOT_BUCKET_SHARE = 0.25


class Comparisons(NamedTuple):
    """A tile's texts and the (text index, candidate indices) pairs to compare."""

    texts: pa.Array
    partners: list[tuple[int, np.ndarray]]


class SimilarityMeasure(Protocol):
    """Interface for a text similarity measure. Its methods run on the executors."""

    bands: int
    band_bytes: int

    def sketch(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Return each text's digest, size and signature. Only equivalent texts share a digest."""

    def promising(
        self,
        signatures: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of the candidate pairs that are worth verifying."""

    def verify(self, tiles: Sequence[Comparisons]) -> Iterator[np.ndarray]:
        """Check similarity exactly, yielding the matches for each partner list in tile order."""


def link_similar(
    docs: DataFrame,
    measure: SimilarityMeasure,
    block_nodes: int = BLOCK_NODES,
    metric: Metric | None = None,
) -> DataFrame:
    """Add ``class_id`` and ``n_links`` to each row.

    ``n_links`` is the number of other similar rows, including exact duplicates. ``class_id`` is
    the smallest id in the row's connected component. Rows with a null id are excluded from
    matching and get zero links and a null class.
    """
    joined, lookup_col = join_lookup(
        docs, _find_linked_rows(docs, measure, block_nodes, metric), row_keys()
    )
    return joined.withColumns(
        {
            "class_id": coalesce(
                col(lookup_col)["class_id"], col("doc_id").cast("bigint")
            ),
            "n_links": coalesce(col(lookup_col)["n_links"], lit(0)),
        }
    ).drop(lookup_col)


def select_representatives(classified: DataFrame) -> DataFrame:
    """Return the lowest-id row of each class, deduplicated, plus all unlinked rows."""
    is_representative = (col("n_links") > 0) & (col("doc_id") == col("class_id"))
    representatives = classified.filter(is_representative).dropDuplicates(
        ["doc_id", "text"]
    )
    return classified.filter(col("n_links") == 0).union(representatives)


def _find_linked_rows(
    docs: DataFrame, measure: SimilarityMeasure, block_nodes: int, metric: Metric | None
) -> DataFrame:
    """Return ``class_id`` and ``n_links`` for rows with at least one link."""
    texts = select_texts_with_id(docs)
    with ScratchSpace(docs.sparkSession, "linking") as scratch:
        sketches = scratch.keep(_compute_sketches(texts, measure))
        nodes = scratch.keep(_build_nodes(sketches))
        members = _bucket_members(nodes, measure)
        buckets = scratch.keep(_shared_buckets(members, block_nodes))
        members, cliques = members.join(with_join_hint(buckets), "bucket"), None
        if metric and not buckets.filter("is_crowded").isEmpty():
            members = scratch.keep(members)
            cliques = find_cliques(
                members.filter("is_crowded"), nodes, texts, metric, scratch
            )
        block_assignments = _assign_blocks(members, cliques, block_nodes, scratch)
        tiles = _tiles(block_assignments, _with_cliques(nodes, cliques))
        candidates = scratch.keep(
            map_batches(
                tiles,
                partial(_prune_candidates, measure),
                "tile bigint, node bigint, partners array<bigint>",
            )
        )
        to_verify = nodes.join(candidates.select("node").distinct(), "node")
        to_verify = scratch.keep(
            to_verify.select("node", "copies", "first.doc_id", "first.version")
        )
        node_texts = texts.join(
            with_join_hint(to_verify), ["doc_id", "version"]
        ).dropDuplicates(["node"])
        members_agg = collect_list(struct("node", "copies", "partners", "text")).alias(
            "members"
        )
        links = scratch.keep(
            map_batches(
                candidates.join(node_texts, "node")
                .groupBy("tile")
                .agg(members_agg)
                .select("members"),
                partial(_verify_candidates, measure),
                "node bigint, root bigint, links bigint",
            )
        )
        if cliques is not None:
            links = links.union(scratch.keep(clique_links(cliques, nodes)))
        classes = _assign_classes(nodes, links)
        doc_digests = sketches.select("doc_id", "version", "digest").distinct()
        return materialize(
            doc_digests.join(prepare_for_skewed_join(classes), "digest").drop("digest"),
            "links",
        )


def _compute_sketches(texts: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Batches:
        digests, sizes, signatures = measure.sketch(batch["text"])
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "version", "text_bytes")},
                "digest": pa.array(digests, pa.binary()),
                "size": pa.array(sizes, pa.int64()),
                "signature": pa.array(map(bytes, signatures), pa.binary()),
            }
        )

    return map_batches(
        texts.withColumn("text_bytes", coalesce(octet_length("text"), lit(0))),
        sketch_batch,
        "doc_id bigint, version bigint, text_bytes int, digest binary, size bigint, "
        "signature binary",
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one node per digest. Node ids are nondeterministic, so materialize before use."""
    return (
        sketches.groupBy("digest")
        .agg(
            F.min(struct("doc_id", "version")).alias("first"),
            count("*").alias("copies"),
            *(F.max(name).alias(name) for name in ("text_bytes", "size", "signature")),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _bucket_members(nodes: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    band, width = col("band"), measure.band_bytes
    banded = nodes.withColumn("band", explode(sequence(lit(0), lit(measure.bands - 1))))
    bucket = xxhash64(band, substring("signature", band * width + 1, width))
    return banded.select("node", "text_bytes", "band", bucket.alias("bucket"))


def _shared_buckets(members: DataFrame, block_nodes: int) -> DataFrame:
    """Return the buckets with more than one node and the number of ``blocks`` in each."""
    sizes = members.groupBy("bucket").agg(
        count("*").alias("nodes"), F.sum("text_bytes").alias("text_bytes")
    )
    num_blocks = _block_count(col("nodes"), col("text_bytes"), block_nodes)
    is_hot = col("nodes") > _HOT_BUCKET_SHARE * block_nodes
    shared = sizes.filter(col("nodes") > 1)
    return shared.select(
        "bucket", "nodes", num_blocks.alias("blocks"), is_hot.alias("is_crowded")
    )


def _block_count(nodes: Column, text_bytes: Column, block_nodes: int) -> Column:
    return ceil(greatest(nodes / block_nodes, text_bytes / _BLOCK_TEXT_BYTES))


def _with_cliques(nodes: DataFrame, cliques: DataFrame | None) -> DataFrame:
    """Add a ``clique`` column, treating unassigned nodes as singleton cliques."""
    if cliques is None:
        return nodes.withColumn("clique", col("node"))
    return nodes.join(cliques, "node", "left").withColumn(
        "clique", coalesce("clique", "node")
    )


def _assign_blocks(
    members: DataFrame,
    cliques: DataFrame | None,
    block_nodes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign each member a ``block`` and the number of ``blocks`` to compare it against."""
    columns = ["node", "band", "bucket", "block", "blocks"]
    by_hash = members.withColumn("block", pmod(xxhash64("node"), "blocks"))
    if cliques is None:
        return by_hash.select(columns)
    hot_members = scratch.keep(
        members.filter("is_crowded").join(cliques, "node", "left")
    )
    by_clique = _assign_blocks_by_clique(hot_members, block_nodes).select(columns)
    return by_hash.filter(~col("is_crowded")).select(columns).union(by_clique)


def _assign_blocks_by_clique(members: DataFrame, block_nodes: int) -> DataFrame:
    """Put each bucket's largest clique in trailing blocks that pair only with the other blocks."""
    node_hash = xxhash64("node")
    clique_sizes = members.groupBy("bucket", "clique").agg(
        count("*").alias("nodes"), F.sum("text_bytes").alias("text_bytes")
    )
    largest = F.max(
        when(col("clique").isNotNull(), struct("nodes", "text_bytes", "clique"))
    )
    inner_sizes = {
        name: coalesce(largest[name], lit(0)) for name in ("nodes", "text_bytes")
    }
    layouts = clique_sizes.groupBy("bucket").agg(
        largest["clique"].alias("largest"),
        _block_count(*inner_sizes.values(), block_nodes).alias("inner"),
        _block_count(
            *(F.sum(name) - size for name, size in inner_sizes.items()), block_nodes
        ).alias("outer"),
    )
    inner = col("inner")
    outer = col("outer")
    is_inner = col("clique") == col("largest")
    block = when(is_inner, outer + pmod(node_hash, inner)).otherwise(
        pmod(node_hash, outer)
    )
    num_blocks = when(is_inner, outer).otherwise(outer + inner)
    with_layout = members.join(
        prepare_for_skewed_join(layouts.filter(outer > 0)), "bucket"
    )
    return with_layout.withColumns({"block": block, "blocks": num_blocks})


def _tiles(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per pair of blocks to compare within a bucket, including self-pairs."""
    block, other = col("block"), col("other")
    tile = xxhash64("bucket", least(block, other), greatest(block, other))
    member = struct(
        "node", "clique", "size", "signature", (block > other).alias("second")
    )
    return (
        members.join(nodes.select("node", "clique", "size", "signature"), "node")
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy(tile.alias("tile"), "band", (block == other).alias("within"))
        .agg(collect_list(member).alias("members"))
        .filter(array_min("members.clique") != array_max("members.clique"))
    )


def _iter_pair_batches(
    is_second: np.ndarray, same_block: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (left, right) indices of a tile's pairs in batches of bounded size."""
    indices = np.arange(len(is_second))
    step = max(_PAIRS_PER_BATCH // len(indices), 1)
    for start in range(0, len(indices), step):
        chunk = indices[start : start + step, None]
        left, right = np.nonzero(
            chunk < indices if same_block else is_second[chunk] < is_second
        )
        yield left + start, right


def _prune_candidates(measure: SimilarityMeasure, batch: pa.RecordBatch) -> Batches:
    """Prune pairs by signature and yield each remaining node with the ``partners`` to verify."""
    members = batch["members"].flatten()
    offsets = batch["members"].offsets.to_numpy() - batch["members"].offsets[0].as_py()
    nodes, cliques, sizes, is_second = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "clique", "size", "second")
    )
    signatures = flat_bytes(members.field("signature"))[0].reshape(len(members), -1)
    padded = np.zeros((len(members), measure.bands, 8), np.uint8)
    padded[:, :, : measure.band_bytes] = signatures.reshape(
        len(members), measure.bands, -1
    )
    band_keys = padded.view(np.uint64)[:, :, 0]

    rows = []
    tiles = zip(*(batch[name].to_pylist() for name in ("tile", "band", "within")))
    for (tile, band, same_block), start, end in zip(tiles, offsets, offsets[1:]):
        candidate_pairs = []
        for left, right in _iter_pair_batches(is_second[start:end], same_block):
            is_cross_clique = cliques[left + start] != cliques[right + start]
            left = left[is_cross_clique] + start
            right = right[is_cross_clique] + start
            # Deduplicate pairs that match on several bands by keeping only the first band.
            is_first_band = ~(band_keys[left, :band] == band_keys[right, :band]).any(
                axis=1
            )
            if is_first_band.any():
                left = left[is_first_band]
                right = right[is_first_band]
                pair_indices = measure.promising(signatures, sizes, left, right)
                candidate_pairs.append((left[pair_indices], right[pair_indices]))
        if candidate_pairs:
            left, right = map(np.concatenate, zip(*candidate_pairs))
            node_indices = np.union1d(left, right)
            partners = np.split(nodes[right], np.searchsorted(left, node_indices[1:]))
            rows += [
                (tile, node, partner_ids)
                for node, partner_ids in zip(nodes[node_indices], partners)
            ]
        if rows and (len(rows) >= BLOCK_NODES or end == len(members)):
            types = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
            columns = [
                pa.array(column, dtype) for column, dtype in zip(zip(*rows), types)
            ]
            yield pa.record_batch(columns, ["tile", "node", "partners"])
            rows = []


def _verify_candidates(measure: SimilarityMeasure, batch: pa.RecordBatch) -> Batches:
    """Verify each tile's pairs and yield each node's link count and smallest reachable node."""
    tiles = [tile.values for tile in batch["members"]]
    comparisons = list(map(_build_comparisons, tiles))
    matches, results = measure.verify(comparisons), []
    for members, (_, partners) in zip(tiles, comparisons):
        nodes = members.field("node").to_numpy()
        copies = members.field("copies").to_numpy()
        roots = nodes.copy()
        link_counts = np.zeros(len(nodes), np.int64)
        for index, partner_indices in partners:
            if len(linked := partner_indices[next(matches)]):
                link_counts[index] += copies[linked].sum()
                link_counts[linked] += copies[index]
                merged_roots = np.append(roots[linked], roots[index])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        results.append(np.stack([nodes, roots, link_counts])[:, link_counts > 0])
    yield pa.record_batch(
        list(np.concatenate(results, axis=1)), ["node", "root", "links"]
    )


def _build_comparisons(members: pa.StructArray) -> Comparisons:
    index_by_node = {
        node: index for index, node in enumerate(members.field("node").to_pylist())
    }
    partners = [
        (
            index,
            np.array(
                [index_by_node[node] for node in nodes.values.to_numpy().tolist()]
            ),
        )
        for index, nodes in enumerate(members.field("partners"))
        if len(nodes)
    ]
    return Comparisons(members.field("text"), partners)


def _assign_classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``class_id`` and ``n_links`` for each digest whose rows have links."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        nodes.join(link_counts, "node", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        .filter(col("n_links") > 0)
        .join(connected_components(links.select("node", "root")), "node", "left")
        .select(
            "digest", "n_links", "first.doc_id", coalesce("root", "node").alias("root")
        )
    )
    class_ids = linked.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return linked.join(prepare_for_skewed_join(class_ids), "root").select(
        "digest", "class_id", "n_links"
    )

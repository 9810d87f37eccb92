"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Text is normalized to a *template*, in which each number, name and unit is a typed slot. Sliding
windows (n-grams) of the document templates are hash-joined with those of the items. Aligned matches
are then checked for consistency: each value in the item must map to a single value in the document,
as it does when a question is repeated with different parameters.

Names are detected by capitalization, so every window is also looked up verbatim in lowercase to
catch copies with different casing. Everything here is plain Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    exists,
    explode,
    flatten,
    initcap,
    least,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from meterhouse.llm.tables import (
    select_texts_with_id,
    join_lookup,
    row_keys,
    with_join_hint,
)
from meterhouse.llm.templates import NAME, NUMBER, UNIT, placeholder, tokens
from meterhouse.storage import ScratchSpace, materialize

# Longer than any boilerplate phrase, so a passage shared by several questions still counts.
_PASSAGE_TOKENS = 50
_ITEM_KEYS = ["item_id", "item_length"]
_MATCH_KEYS = ["doc_id", "version", *_ITEM_KEYS]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.75,
    boilerplate_threshold: int = 3,
) -> DataFrame:
    """Add a ``contaminated`` flag and the matching ``item_ids`` to each document.

    A document contains an item if consistent matches cover ``min_tokens`` of the item's tokens, or
    all of a shorter item. Items shorter than half a window, such as "Yes", are common in ordinary
    text, so they must match the whole document. Null or empty texts and items without an ID never
    match. Rows without a ``doc_id`` are not flagged. Long texts are not truncated, duplicate rows
    get the same result, and empty input produces empty output.

    Slots alone would match any tabular text. Aligned matches with changed values must therefore
    contain half a window of literal words, or cover the whole item and contain at least one.

    Args:
        items: Benchmark items, with ``item_id`` and ``text`` columns.
        min_consistency: 1 requires a one-to-one mapping of slot values. The default tolerates some
            coincidences, such as two equal numbers in the item mapping to different values.
        boilerplate_threshold: A window shared by at least this many items with distinct templates
            is boilerplate, such as "which of the following", and its tokens do not count towards
            ``min_tokens``.

    Returns:
        The input rows with those two columns, plus ``item_coverage``, the largest fraction of any
        item that is covered.
    """
    leaks = find_leaks(
        docs, items, window, min_tokens, min_consistency, boilerplate_threshold
    )
    leaks_by_doc = leaks.groupBy("doc_id", "version").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("share"),
    )
    joined, lookup_col = join_lookup(
        docs, materialize(leaks_by_doc, "contamination"), row_keys()
    )
    return joined.withColumns(
        {
            "contaminated": col(lookup_col).isNotNull(),
            "item_ids": coalesce(col(lookup_col)["item_ids"], array()),
            "item_coverage": coalesce(col(lookup_col)["share"], lit(0.0)),
        }
    ).drop(lookup_col)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.75,
    boilerplate_threshold: int = 3,
) -> DataFrame:
    """Return one row per document and leaked item, with the item's ``coverage``.

    A leak is ``reparameterised`` if any slot value differs from the item's.
    """
    with ScratchSpace(docs.sparkSession, "benchmark") as scratch:
        index = scratch.keep(_build_item_index(items, window))
        matches = _match_windows(
            select_texts_with_id(docs), index.drop("family"), window, scratch
        )
        alignments = _score_alignments(matches, window)
        consistent = alignments.filter(col("consistency") >= min_consistency)
        # A list in a verbatim copy also matches itself at other shifts, but only partially.
        longest_changed = max_by("changed", struct(size("places"), "changed"))
        changed = bool_or(col("changed") & col("firm_only")) | longest_changed
        matched_items = consistent.groupBy(*_MATCH_KEYS).agg(
            _collect_union("places").alias("places"), changed.alias("changed")
        )
        boilerplate = with_join_hint(
            scratch.keep(_boilerplate_positions(index, boilerplate_threshold))
        )
        coverage = size("places") / col("item_length")
        leaks = (
            matched_items.join(boilerplate, _ITEM_KEYS, "left")
            .filter(_meets_min_coverage(min_tokens))
            .groupBy("doc_id", "version", "item_id")
            .agg(
                bool_or("changed").alias("reparameterised"),
                F.max(coverage).alias("coverage"),
            )
        )
        return materialize(leaks, "leaks")


def _collect_union(array_col: Column | str) -> Column:
    return array_distinct(flatten(collect_set(array_col)))


def _item_positions() -> Column:
    return sequence("item_place", col("item_place") + size("slots") - 1)


def _boilerplate_positions(index: DataFrame, boilerplate_threshold: int) -> DataFrame:
    """Return the boilerplate token positions (``stock``) of each item that has any."""
    template_counts = (
        index.filter("firm")
        .groupBy("key")
        .agg(count_distinct("family").alias("families"))
    )
    boilerplate = index.join(
        template_counts.filter(col("families") >= boilerplate_threshold), "key", "semi"
    )
    return boilerplate.groupBy(*_ITEM_KEYS).agg(
        _collect_union(_item_positions()).alias("stock")
    )


def _meets_min_coverage(min_tokens: int) -> Column:
    """Check if matched positions (``places``) qualify as a leak, given boilerplate (``stock``)."""
    length = col("item_length")
    boilerplate = coalesce("stock", array())
    content_matches = size(array_except("places", boilerplate))
    content_length = length - size(boilerplate)

    def meets_threshold(count: Column, threshold: int, available: Column) -> Column:
        return (count > 0) & (count >= least(lit(threshold), available))

    return meets_threshold(size("places"), min_tokens, length) & (
        meets_threshold(content_matches, min_tokens, content_length)
        | meets_threshold(size("places"), _PASSAGE_TOKENS, length)
    )


def _hash_tokens(column: str) -> Column:
    """Hash each token up front so that overlapping windows only need to read the hashes."""
    return transform(column, lambda token: xxhash64(token))


def _hash_windows(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Emit two rows per window, with its template hash and its literal word hash as ``key``.

    Windows are generated for each of ``lengths``. A shorter text forms a single window.
    """
    position, length = col("place"), col("length")

    def hash_window(column: str) -> Column:
        return xxhash64(F.slice(f"hashed_{column}", position + 1, length))

    capped_lengths = array_distinct(
        array(*(least(lit(n), size("words")) for n in lengths))
    )
    # Exploding a single-element array stops the optimizer from re-tokenizing at every reference.
    return (
        texts.withColumn("tokens", explode(array(tokens(col("text")))))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", placeholder))
        .withColumns(
            {f"hashed_{name}": _hash_tokens(name) for name in ("template", "words")}
        )
        .withColumn("length", explode(array_remove(capped_lengths, 0)))
        .withColumn("place", explode(sequence(lit(0), size("words") - length)))
        .withColumn(
            "key", explode(array(hash_window("template"), hash_window("words")))
        )
        .withColumn("values", F.slice("words", position + 1, length))
        .drop("text", "tokens")
    )


def _build_item_index(items: DataFrame, window: int) -> DataFrame:
    """Index item windows by hash key, with the hash of the item's full template as ``family``.

    ``firm`` windows are verbatim or at most half slots. ``bare`` windows contain only slots.
    """
    texts = items.select("item_id", "text").dropna().distinct()
    template_hash = xxhash64(
        transform(tokens(col("text")), lambda t: placeholder(t, lower(t)))
    )
    # Casing determines which words merge into one name, so case variants tokenize differently.
    case_variants = array_distinct(array("text", lower("text"), initcap("text")))
    variant_texts = texts.withColumn("family", template_hash).select(
        "item_id", "family", posexplode(case_variants).alias("recased", "text")
    )
    window_template = F.slice("template", col("place") + 1, col("length"))
    slot_mask = transform(window_template, lambda token: token.isin(NUMBER, NAME, UNIT))
    is_literal = col("key") == xxhash64(_hash_tokens("values"))
    n_slots = size(array_remove("slots", False))
    return (
        _hash_windows(variant_texts, [window])
        .filter((col("recased") == 0) | is_literal)
        .withColumn("item_length", size("words"))
        .groupBy("key", *_ITEM_KEYS, "family", "place", "values")
        .agg(min_by(slot_mask, "recased").alias("slots"))
        .withColumns(
            {
                "firm": is_literal | (2 * n_slots <= size("slots")),
                "bare": ~is_literal & (n_slots == size("slots")),
            }
        )
        .withColumnsRenamed({"place": "item_place", "values": "item_values"})
    )


def _match_windows(
    texts: DataFrame, index: DataFrame, window: int, scratch: ScratchSpace
) -> DataFrame:
    """Return item windows that match a text, with their ``shift`` and the text's ``values``.

    Slot-only windows would match anywhere in tabular text, so they are only checked at shifts where
    a literal word of the same item matches. They could not count at any other shift.
    """
    shift = (col("place") - col("item_place")).alias("shift")
    columns = [
        *_MATCH_KEYS,
        shift,
        "item_place",
        "item_values",
        "values",
        "slots",
        "firm",
    ]
    # Each distinct short-item length adds another join key per document token.
    lengths = {
        window,
        *(row[0] for row in index.select(size("slots")).distinct().collect()),
    }
    lengths = sorted(length for length in lengths if 2 * length >= window)
    matches = (
        _hash_windows(texts, lengths)
        .join(with_join_hint(index.filter(~col("bare"))), "key")
        .select(columns)
    )
    slot_only_windows = index.filter("bare")
    if slot_only_windows.isEmpty():
        return matches

    matches = scratch.keep(matches)
    shifts = (
        matches.filter(array_contains("slots", False))
        .select(*_MATCH_KEYS, "shift")
        .distinct()
    )
    candidate_windows = scratch.keep(
        shifts.join(with_join_hint(slot_only_windows), _ITEM_KEYS)
        .withColumn("place", col("shift") + col("item_place"))
        .drop("shift")
    )
    doc_keys = list(row_keys())
    candidate_texts = texts.join(
        with_join_hint(scratch.keep(candidate_windows.select(doc_keys).distinct())),
        doc_keys,
        "semi",
    )
    slot_only_matches = _hash_windows(candidate_texts, lengths).join(
        with_join_hint(candidate_windows), [*doc_keys, "place", "key"]
    )
    return matches.unionByName(slot_only_matches.select(columns))


def _score_alignments(matches: DataFrame, window: int) -> DataFrame:
    """Compute the matched item positions and slot consistency per document, item and shift.

    Each shift is scored on all its windows, if they have enough literal words to rule out tabular
    text. It is also scored on its ``firm`` windows alone, so that a quotation still counts when
    unrelated values follow it.
    """
    slot_pairs = F.filter(
        arrays_zip("slots", "item_values", "values"), lambda slot: slot["slots"]
    )
    positions = _item_positions()
    literal_positions = F.filter(positions, lambda _, i: ~col("slots")[i])
    firm_only = explode(array_distinct(array(lit(False), "firm")))
    pairs = col("pairs")
    n_literals = col("literals")
    is_full_match = size("places") == col("item_length")

    def count_distinct_values(field: str) -> Column:
        return size(array_distinct(pairs[field]))

    consistency = try_divide(
        least(count_distinct_values("item_values"), count_distinct_values("values")),
        size(pairs),
    )
    return (
        matches.withColumn("firm_only", firm_only)
        .groupBy(*_MATCH_KEYS, "shift", "firm_only")
        .agg(
            _collect_union(positions).alias("places"),
            _collect_union(slot_pairs).alias("pairs"),
            size(_collect_union(literal_positions)).alias("literals"),
        )
        .filter(
            col("firm_only")
            | (n_literals >= window / 2)
            | (is_full_match & (n_literals > 0))
        )
        .withColumn("consistency", coalesce(consistency, lit(1.0)))
        .withColumn(
            "changed", exists(pairs, lambda pair: pair["item_values"] != pair["values"])
        )
    )

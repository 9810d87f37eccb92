"""Map rare spelling variants to much more frequent words at edit distance 1.

Two words are *neighbours* if they differ by one inserted, deleted or substituted code point. They
therefore match before and after any *window* of positions containing their first difference. This
gives a blocking key: a *bucket* holds the words that match outside one window, initially either
half of the word. Oversized buckets are never truncated. Instead, their window is halved again,
which splits the bucket without losing any neighbour pair. Each pair is found in exactly one bucket,
using a bit-sliced index (see ``bit_slices``). Tasks emit only a neighbour count and the best
neighbour per word, never the individual pairs.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    shiftright,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from meterhouse.llm.bit_slices import find_one_edit_neighbours
from meterhouse.llm.tables import with_join_hint
from meterhouse.llm.tasks import Batches, map_partitions
from meterhouse.storage import ScratchSpace, materialize

# ASCII and Latin-1 letters, for use inside a regex character class.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
BUCKET_WORDS = 2048

_BUCKET_KEYS = ["start", "width", "outside"]


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal sequence of at least ``min_length`` letters.

    Only A-Z are lowercased. Null or empty text yields no rows, long texts are not truncated, and
    input rows are not deduplicated.
    """
    token = col("run")
    matches = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}"), 0)
    lowered = when(octet_length(token) == length(token), lower(token)).otherwise(
        translate(token, string.ascii_uppercase, string.ascii_lowercase)
    )
    exploded = docs.select("doc_id", explode(matches).alias("run"))
    return exploded.select("doc_id", lowered.alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
    bucket_words: int = BUCKET_WORDS,
) -> DataFrame:
    """Map each distinct ``word`` that meets the length and count thresholds to its canonical form.

    Null and empty words are ignored, as are other columns. Each row counts as one occurrence.
    There is no maximum word length. Empty input gives empty output.

    Args:
        occurrences: One row per occurrence of a ``word``, e.g. from ``extract_words``.
        ratio: Minimum ratio of a form's frequency to that of its variant.

    Returns:
        One row per word, with its count ``n`` and neighbour count ``n_near``. ``form`` is the most
        frequent neighbour (ties broken by code point order) and ``form_n`` is its count; both are
        null if no neighbour meets ``ratio``. ``root`` is the end of the chain of ``form`` links,
        which may be the word itself.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError(
            "need a ratio above 1, so that forms cannot go in circles, and a length"
        )
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    with ScratchSpace(occurrences.sparkSession, "spelling") as scratch:
        frequent_words = scratch.keep(
            counts.filter(col("n") >= min_count).hint("rebalance")
        )
        words = frequent_words.filter(length("word") >= min_length)
        best_match = when(-col("best.rarity") >= ratio * col("n"), col("best"))
        forms = words.join(
            _find_neighbours(words, bucket_words, scratch), "word", "left"
        ).select(
            "word",
            best_match["word"].alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            (-best_match["rarity"]).alias("form_n"),
        )
        resolved = _with_roots(scratch.keep(forms), scratch)
        return materialize(
            resolved.select("word", "form", "root", "n", "n_near", "form_n"), "forms"
        )


def _find_neighbours(
    words: DataFrame, bucket_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``n_near`` and the ``best`` neighbour (with negated count) for each matched word."""
    members = _bounded_buckets(words, bucket_words, scratch)
    # Sort each bucket by descending frequency, then word, so the first match is also the best.
    sorted_members = members.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS, desc("n"), "word"
    )
    matches = map_partitions(
        sorted_members.withColumns(
            {"inside": _window_substring(), "is_last": _is_last_window()}
        ),
        _search_buckets,
        "word string, n_near bigint, near_word string, near_n bigint",
    )
    sort_key = struct((-col("near_n")).alias("rarity"), col("near_word").alias("word"))
    return matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(sort_key).alias("best")
    )


def _bounded_buckets(
    words: DataFrame, bucket_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign words to buckets, repeatedly splitting any bucket larger than ``bucket_words``.

    Each word is bucketed with words of its own length and, flagged ``longer``, with words one
    character shorter. Windows of width 1 cannot be split, but the alphabet size bounds their buckets.
    """
    exploded = words.select("word", "n", explode(array(lit(0), lit(1))).alias("longer"))
    full_window = {"start": lit(0), "width": length("word") - col("longer")}
    members = _split_windows(exploded.withColumns(full_window).filter(col("width") > 0))
    finalized = None
    while True:
        # Hash collisions are harmless: at worst, both buckets are split.
        bucket_hash = xxhash64(*_BUCKET_KEYS)
        sizes = (
            members.filter(col("width") > 1)
            .groupBy(bucket_hash.alias("crowded"))
            .count()
        )
        oversized = scratch.keep(
            sizes.filter(col("count") > bucket_words).select("crowded")
        )
        if oversized.isEmpty():
            return members if finalized is None else finalized.union(members)
        oversized = with_join_hint(oversized)
        is_oversized = bucket_hash == col("crowded")
        within_limit = members.join(oversized, is_oversized, "anti")
        finalized = within_limit if finalized is None else finalized.union(within_limit)
        members = scratch.keep(
            _split_windows(members.join(oversized, is_oversized, "semi"))
        )


def _split_windows(members: DataFrame) -> DataFrame:
    """Emit one row per non-empty half of each window, with the characters ``outside`` that half."""
    start = col("start")
    width = col("width")
    word = col("word")
    half_width = shiftright(width, 1)
    halves = (
        struct(offset.alias("start"), size.alias("width"))
        for offset, size in (
            (start, half_width),
            (start + half_width, width - half_width),
        )
    )
    outside = concat(left(word, start), substr(word, start + width + col("longer") + 1))
    return (
        members.select("word", "n", "longer", inline(array(*halves)))
        .filter(width > 0)
        .withColumn("outside", outside)
    )


def _window_substring() -> Column:
    return substr("word", col("start") + 1, col("width") + col("longer"))


def _is_last_window() -> Column:
    return length("outside") == col("start")


def _search_buckets(batches: Batches) -> Batches:
    """Search a partition's sorted buckets for neighbours, indexing many small buckets together."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        # Buffer the last bucket, since it may continue in the next batch.
        last_bucket_start = _bucket_starts(batch)[-1]
        yield from _search_whole_buckets(batch.slice(0, last_bucket_start))
        remainder = batch.slice(last_bucket_start)
    if remainder is not None:
        yield from _search_whole_buckets(remainder)


def _search_whole_buckets(batch: pa.RecordBatch) -> Batches:
    for width in pc.unique(batch["width"]):
        members = batch.filter(pc.equal(batch["width"], width))
        # An insertion at the end of a window belongs to the next window, if there is one.
        is_last = members["is_last"].to_numpy(zero_copy_only=False)
        starts = _bucket_starts(members)
        counts, first_matches = find_one_edit_neighbours(
            members["inside"], width.as_py(), starts, is_last
        )
        matched_indices = np.flatnonzero(counts)
        best_matches = members.select(["word", "n"]).take(
            first_matches[matched_indices]
        )
        columns = [
            members["word"].take(matched_indices),
            counts[matched_indices],
            *best_matches.columns,
        ]
        yield pa.record_batch(columns, ["word", "n_near", "near_word", "near_n"])


def _bucket_starts(batch: pa.RecordBatch) -> np.ndarray:
    key_changes = [
        np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
        for key in _BUCKET_KEYS
    ]
    return np.flatnonzero(np.concatenate([[True], np.any(key_changes, axis=0)]))


def _with_roots(forms: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Resolve each word's ``root`` by pointer jumping over the ``form`` links.

    Chains are short because frequency grows by a factor of at least ``ratio`` at each link.
    """
    links = forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        parent_links = links.select(
            col("word").alias("root"), col("root").alias("further")
        )
        joined = scratch.keep(links.join(parent_links, "root", "left"))
        links = joined.select("word", coalesce("further", "root").alias("root"))
        if joined.filter(col("further").isNotNull()).isEmpty():
            return forms.join(links, "word", "left").withColumn(
                "root", coalesce("root", "word")
            )

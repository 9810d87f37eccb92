"""Deduplicate substrings across documents by matching n-grams of doubling length.

A 50-word window can only be a duplicate if the shorter n-grams within it are too, so the search
starts with 13-grams. Only passages around duplicate n-grams advance to the next level, which
doubles the length, until no candidates remain or the full window length is reached. Longer
duplicates are detected as chains of full windows.

Below the full length, each full window is represented by one *anchor*: its n-gram with the minimum
hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows have identical anchors,
so there are no false negatives, and the first level shuffles only one key per 20 words.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from meterhouse.llm.tables import (
    select_texts_with_id,
    join_lookup,
    evaluate_once,
    row_keys,
    with_join_hint,
)
from meterhouse.llm.tasks import Batches, make_arrow_udf, map_batches, make_struct_array
from meterhouse.llm.words import (
    TokenizedTexts,
    as_bytes,
    rolling_reduce,
    mix64,
    rolling_hashes,
)
from meterhouse.operators.skew import prepare_for_skewed_join
from meterhouse.storage import ScratchSpace, materialize

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_MAX_SPAN_END = 2**31 - 1
_PASSAGE_KEY = ["doc_id", "passage"]


def remove_repeats(
    docs: DataFrame, window: int = 50, first_length: int = 13
) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a lower ID.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, so the first document containing a passage always keeps it.
    Duplicates within a document, or among rows with the same ID, are retained. Rows with a null ID
    are left unchanged and excluded from matching. Long texts are not truncated, and empty input
    gives empty output.

    Args:
        window: Window length, in words.
        first_length: N-gram length at the first level. Affects performance only.

    Returns:
        The input rows with deduplicated ``text``, the original word count ``n_words``,
        ``n_removed``, and ``removed``, the word spans from ``start`` to ``end`` (exclusive).
        Retained segments keep their internal whitespace and are joined with newlines. Text with
        nothing to remove is unchanged, and null stays null.
    """
    joined, result_col = join_lookup(
        docs, _find_repeated_spans(docs, window, first_length), row_keys()
    )
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_remove_spans, window=window),
        "text string, n_words bigint, n_removed bigint, removed array<struct<start:int,end:int>>",
    )
    result = col(result_col)
    columns = {name: result[name] for name in ("n_words", "n_removed", "removed")}
    return (
        joined.withColumn(
            result_col, evaluate_once(remove_spans_udf("text", result["spans"]))
        )
        .withColumns({"text": coalesce(result["text"], "text"), **columns})
        .drop(result_col)
    )


def level_lengths(first_length: int, window: int) -> list[int]:
    """Return the n-gram length of each level, doubling each time and capped at ``window``."""
    if first_length < 1 or window < 1:
        raise ValueError("windows need at least one word")
    lengths = [min(first_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def _find_repeated_spans(docs: DataFrame, window: int, first_length: int) -> DataFrame:
    """Return the ``spans`` to remove, keyed by ``doc_id`` and ``version``."""
    spark = docs.sparkSession
    texts = select_texts_with_id(docs)
    with ScratchSpace(spark, "repeats") as scratch:
        # Later exact duplicates are removed in full and add no new windows, so they skip the search.
        duplicates = scratch.keep(
            _find_later_duplicates(scratch.keep(_compute_digests(texts)))
        )
        passages = texts.withColumns({"passage": col("version"), "start": lit(0)})
        for level, ngram_length in enumerate(level_lengths(first_length, window)):
            anchors = _extract_anchors(passages, ngram_length, window)
            if level == 0:
                duplicate_keys = with_join_hint(duplicates).withColumnRenamed(
                    "version", "passage"
                )
                anchors = anchors.join(duplicate_keys, _PASSAGE_KEY, "left_anti")
            with ScratchSpace(spark, "anchors") as level_scratch:
                matches = level_scratch.keep(
                    _find_repeated_offsets(
                        level_scratch.keep(anchors), only_later=ngram_length == window
                    )
                )
                candidates = _trim_to_anchor_windows(
                    passages.join(with_join_hint(matches), _PASSAGE_KEY),
                    ngram_length,
                    window,
                )
                passages = scratch.keep(candidates)
            if passages.isEmpty():
                break
        spans = passages.select("doc_id", "version", "start", "end").unionByName(
            duplicates.withColumns({"start": lit(0), "end": lit(_MAX_SPAN_END)})
        )
        sorted_spans = sort_array(collect_set(struct("start", "end")))
        spans_by_row = spans.groupBy("doc_id", "version").agg(
            sorted_spans.alias("spans")
        )
        return materialize(spans_by_row, "repeats")


def _compute_digests(texts: DataFrame) -> DataFrame:
    digest = unhex(sha2(col("text").cast("binary"), 256))
    return texts.select("doc_id", "version", digest.alias("digest"))


def _find_later_duplicates(digests: DataFrame) -> DataFrame:
    first_doc_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return (
        digests.join(prepare_for_skewed_join(first_doc_ids), "digest")
        .filter(col("doc_id") > col("first"))
        .select("doc_id", "version")
        .distinct()
    )


def _extract_anchors(passages: DataFrame, ngram_length: int, window: int) -> DataFrame:
    """Return the anchors of all full windows. At the full length, each window is its own anchor."""

    def extract_batch_anchors(batch: pa.RecordBatch) -> Batches:
        words = TokenizedTexts(batch["text"])
        hashes = rolling_hashes(words.hashes, ngram_length)
        ngrams_per_window = window - ngram_length + 1
        min_hashes = rolling_reduce(
            hashes, ngrams_per_window, np.minimum
        ) * words.starts_run(window)
        # An n-gram is an anchor only if its hash equals the largest minimum of its enclosing windows.
        is_anchor = (
            rolling_reduce(min_hashes[::-1], ngrams_per_window, np.maximum)[::-1]
            == hashes
        )
        positions = np.flatnonzero(is_anchor)
        row_indices = words.owners[positions]
        # Hash collisions only cost time at earlier levels but would delete text at the final
        # level, so extend the key by 32 bits there.
        check_hashes = (
            rolling_hashes(mix64(words.hashes), ngram_length)[positions]
            if ngram_length == window
            else positions * 0
        )
        yield pa.record_batch(
            {
                "key": hashes[positions].view(np.int64),
                "check": check_hashes.astype(np.int32),
                "doc_id": batch["doc_id"].take(row_indices),
                "passage": batch["passage"].take(row_indices),
                "offset": (positions - words.bounds[row_indices]).astype(np.int32),
            }
        )

    schema = "key bigint, check int, doc_id bigint, passage bigint, offset int"
    return map_batches(
        passages.select(*_PASSAGE_KEY, "text"), extract_batch_anchors, schema
    )


def _find_repeated_offsets(anchors: DataFrame, only_later: bool) -> DataFrame:
    """Return, per passage, the ``offsets`` of anchors that also occur in another document.

    If ``only_later`` is set, the other document must have a lower ID.
    """
    doc_id_ranges = anchors.groupBy("key", "check").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_keys = doc_id_ranges.filter(col("first") != col("last")).drop("last")
    matches = anchors.join(
        prepare_for_skewed_join(shared_keys).hint("shuffle_hash"), ["key", "check"]
    )
    if only_later:
        matches = matches.filter(col("doc_id") > col("first"))
    return matches.groupBy(*_PASSAGE_KEY).agg(collect_set("offset").alias("offsets"))


def _trim_to_anchor_windows(
    passages: DataFrame, ngram_length: int, window: int
) -> DataFrame:
    """Trim passages to the segments covered by full windows containing a duplicate anchor."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "version": pa.int64(),
            "start": pa.int32(),
            "end": pa.int32(),
            "text": pa.string(),
        }
    )

    def extract_segments(batch: pa.RecordBatch) -> Batches:
        segments = []
        rows = batch.select(["doc_id", "version", "start"]).to_pylist()
        for row, text, offsets in zip(rows, as_bytes(batch["text"]), batch["offsets"]):
            words = text.split()
            sorted_offsets = np.sort(offsets.values.to_numpy())
            starts = np.maximum(sorted_offsets - (window - ngram_length), 0)
            ends = np.minimum(sorted_offsets + window, len(words))
            has_gap = starts[1:] > ends[:-1]
            for start, end in zip(
                starts[np.r_[True, has_gap]], ends[np.r_[has_gap, True]]
            ):
                span = {"start": row["start"] + start, "end": row["start"] + end}
                segments.append({**row, **span, "text": b" ".join(words[start:end])})
        yield pa.RecordBatch.from_pylist(segments, schema)

    segments = map_batches(
        passages.select("doc_id", "version", "start", "text", "offsets"),
        extract_segments,
        "doc_id bigint, version bigint, start int, end int, text string",
    )
    return segments.withColumn("passage", xxhash64("version", "start"))


def _remove_spans(texts: pa.Array, spans: pa.Array, window: int) -> pa.Array:
    """Return each text with its spans removed, plus removal stats. Unchanged ``text`` is null."""
    cleaned_texts = []
    word_counts = []
    removed_spans = []
    for text, row_spans in zip(as_bytes(texts), spans.to_pylist()):
        n_words = len(text.split())
        ranges = (
            [(s["start"], min(s["end"], n_words)) for s in row_spans or ()]
            if n_words >= window
            else []
        )
        cleaned_texts.append(
            _remove_word_ranges(text, ranges, n_words) if ranges else None
        )
        word_counts.append(n_words)
        removed_spans.append(ranges)
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return make_struct_array(
        text=pa.array(cleaned_texts, pa.string()),
        n_words=pa.array(word_counts, pa.int64()),
        n_removed=pa.array(
            [sum(b - a for a, b in ranges) for ranges in removed_spans], pa.int64()
        ),
        removed=pa.array(removed_spans, pa.list_(span_type)),
    )


def _remove_word_ranges(
    text: bytes, ranges: list[tuple[int, int]], n_words: int
) -> bytes:
    bounds = [0, *(bound for span in ranges for bound in span), n_words]
    retained_ranges = [
        (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]
    word_spans = (
        [word.span() for word in _WORD.finditer(text)] if retained_ranges else []
    )
    return b"\n".join(
        text[word_spans[start][0] : word_spans[end - 1][1]]
        for start, end in retained_ranges
    )

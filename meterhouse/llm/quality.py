"""A quality classifier: a support vector machine over Naive Bayes log-count ratios (NBSVM).

Each text is represented by binary n-gram features, scaled by the log ratio of each n-gram's
likelihood in good versus bad texts (Wang and Manning, "Baselines and Bigrams", 2012). A linear
model with hinge loss is fitted to those vectors by dual coordinate descent (Hsieh et al., 2008).

The features are word unigrams and bigrams, plus n-grams of up to three *word shapes*. A shape
encodes a word's punctuation and case, and whether it starts a phrase seen earlier in the text.
Shapes generalize low-quality signals to unseen words. Binary features cannot represent counts, so
the fraction of such repeats is also encoded as one threshold feature per 5% step.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, posexplode, xxhash64

from meterhouse.llm.tables import with_join_hint, with_struct_fields
from meterhouse.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    map_partitions,
    make_struct_array,
)
from meterhouse.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    distinct,
    hash_strings,
    mix64,
    rolling_hashes,
)
from meterhouse.storage import ScratchSpace

log = logging.getLogger(__name__)

_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_WORD_SHAPE_PATTERNS = ((r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0"))
_PHRASE_WORDS = 4
_REPEAT_LEVELS = 20
_MAX_EPOCHS = 30
_GRADIENT_TOLERANCE = 0.05
# Sigmoid slope that maps a margin of 1 to a score of 0.95.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """A text's margin is ``bias + sum(weights * ratios) / norm(ratios)`` over its features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    docs: DataFrame, labels: DataFrame, max_fit_rows: int = 20_000, cost: float = 1.0
) -> QualityModel:
    """Train on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    Conflicting labels are resolved by majority vote, and ties are dropped. Null ids and other label
    values are ignored. With no labelled rows, as with an empty table, the model scores every text
    0.5. Long texts are not truncated. Duplicate rows all count in the ratios but are deduplicated
    for the fit. If the fit has not converged after 30 epochs, it is returned with a warning.

    Args:
        max_fit_rows: Approximate sample size for fitting the hinge-loss model, sampled by a hash
            of the id and text. Each sampled row takes 8 bytes of memory per distinct n-gram. The
            ratios are computed over all labelled rows.
        cost: The weight of the loss relative to the regularization (the SVM's C parameter).
    """
    votes = (
        labels.filter(col("quality").isin(0, 1)).groupBy("doc_id").agg(avg("quality"))
    )
    good = (col("avg(quality)") > 0.5).alias("good")
    with ScratchSpace(docs.sparkSession, "quality") as scratch:
        majority_labels = scratch.keep(
            votes.filter(col("avg(quality)") != 0.5).select("doc_id", good)
        )
        examples = docs.select("doc_id", "text").join(
            with_join_hint(majority_labels), "doc_id"
        )
        counts, num_examples = _count_features(examples)
        sample_hash = pmod(xxhash64("doc_id", "text"), lit(1 << 32))
        sample = examples.filter(
            sample_hash < (1 << 32) * max_fit_rows / max(num_examples, 1)
        )
        sample_features = scratch.keep(
            map_batches(
                sample.select(sample_hash.alias("draw"), "good", "text"),
                _with_features,
                "draw bigint, good boolean, features binary",
            ).distinct()
        )
        rows = sorted(map(tuple, sample_features.toLocalIterator()))
    return _fit(
        counts, [(good, np.frombuffer(data, np.int32)) for _, good, data in rows], cost
    )


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 (higher is better) and ``predicted`` (1 if score >= 0.5).

    The score depends only on the text, so duplicate rows score the same. A null or empty text has
    no n-grams and is scored by the bias. Long texts are not truncated. An empty table stays empty.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = make_arrow_udf(
        spark,
        lambda texts: _score(texts, broadcast_model.value),
        "score double, predicted int",
    )
    return with_struct_fields(docs, score_udf("text"), "score", "predicted")


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each distinct feature, in sorted order."""
    words = TokenizedTexts(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    is_repeat = _starts_repeated_phrase(words)
    shapes = mix64(hash_strings(shapes)[words.codes] + is_repeat)

    key_prefixes = words.owners.astype(np.uint64) << np.uint64(_FEATURE_BITS)
    repeat_fraction = np.bincount(words.owners, is_repeat, len(texts)) / np.maximum(
        words.counts, 1
    )
    text_indices, levels = np.nonzero(
        repeat_fraction[:, None] * _REPEAT_LEVELS > np.arange(_REPEAT_LEVELS)
    )
    key_arrays = [(text_indices << _FEATURE_BITS | levels).astype(np.uint64)]
    for tokens, order in (
        (word_hashes, 1),
        (word_hashes, 2),
        (shapes, 1),
        (shapes, 2),
        (shapes, 3),
    ):
        buckets = rolling_hashes(tokens, order) >> np.uint64(64 - _FEATURE_BITS)
        key_arrays.append(distinct((key_prefixes | buckets)[words.starts_run(order)]))
    keys = distinct(np.concatenate(key_arrays)).view(np.int64)
    return keys >> _FEATURE_BITS, (keys & (_FEATURES - 1)).astype(np.int32)


def _starts_repeated_phrase(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words that start a phrase seen earlier in the same text."""
    phrase_hashes = rolling_hashes(words.hashes, _PHRASE_WORDS) + words.owners.astype(
        np.uint64
    )
    starts_phrase = words.starts_run(_PHRASE_WORDS)
    phrase_ids = (
        pa.array(phrase_hashes[starts_phrase]).dictionary_encode().indices.to_numpy()
    )
    # Ids are assigned in order of first occurrence, so a repeat never raises the running maximum.
    is_repeat = np.zeros(len(starts_phrase), bool)
    is_repeat[starts_phrase] = (
        np.diff(np.maximum.accumulate(phrase_ids), prepend=-1) == 0
    )
    return is_repeat


def _with_features(batch: pa.RecordBatch) -> Batches:
    text_indices, buckets = features(batch["text"])
    offsets = counts_to_offsets(np.bincount(text_indices, minlength=len(batch)))
    packed = pa.array(
        [part.tobytes() for part in np.split(buckets, offsets[1:-1])], pa.binary()
    )
    yield pa.record_batch(
        {"draw": batch["draw"], "good": batch["good"], "features": packed}
    )


def _count_features(examples: DataFrame) -> tuple[np.ndarray, int]:
    """Return per-bucket document frequencies (row 0 bad, row 1 good) and the number of texts."""
    block_size = 1 << 12

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(2 * _FEATURES, np.int64)
        num_texts = 0
        for batch in batches:
            text_indices, buckets = features(batch["text"])
            good = batch["good"].to_numpy(zero_copy_only=False)
            counts += np.bincount(
                good[text_indices] * _FEATURES + buckets, minlength=len(counts)
            )
            num_texts += len(batch)
        if num_texts:
            blocks = [*counts.reshape(-1, block_size), np.array([num_texts])]
            yield pa.record_batch(
                {"block": np.arange(len(blocks)), "counts": pa.array(blocks)}
            )

    totals = (
        map_partitions(
            examples.select("good", "text"),
            count_partition,
            "block bigint, counts array<bigint>",
        )
        .select("block", posexplode("counts"))
        .filter(col("col") > 0)
        .groupBy((col("block") * block_size + col("pos")).alias("cell"))
        .agg(F.sum("col").alias("count"))
        .toArrow()
    )
    counts = np.zeros(2 * _FEATURES + 1)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts[:-1].reshape(2, _FEATURES), int(counts[-1])


def log_count_ratios(
    bad: np.ndarray, good: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Compute log-count ratios, smoothed with two pseudocounts split in proportion to ``totals``.

    This keeps unseen n-grams neutral regardless of class imbalance.
    """
    prior = 2 * totals / totals.sum()
    return np.log((good + prior[1]) / totals[1]) - np.log((bad + prior[0]) / totals[0])


def _fit(
    counts: np.ndarray, examples: list[tuple[bool, np.ndarray]], cost: float
) -> QualityModel:
    totals = counts.sum(axis=1) + 1

    def vectorize(good: bool, buckets: np.ndarray) -> np.ndarray:
        # Use leave-one-out counts to match inference, where a text's own n-grams are not counted.
        bad_counts = counts[0, buckets] - (not good)
        good_counts = counts[1, buckets] - good
        ratios = log_count_ratios(bad_counts, good_counts, totals)
        return (ratios / _clipped_norm(ratios @ ratios)).astype(np.float32)

    vectors = [(buckets, vectorize(good, buckets)) for good, buckets in examples]
    labels = [1 if good else -1 for good, _ in examples]
    weights, bias = dual_coordinate_descent(vectors, labels, _FEATURES, cost)
    return QualityModel(log_count_ratios(*counts, totals), weights, bias)


def _clipped_norm(squared_norm: np.ndarray) -> np.ndarray:
    """Return an L2 norm smoothed to be at least 1, so normalizing never amplifies weak signals."""
    return np.sqrt(1 + squared_norm)


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Minimise ``(|w|^2 + b^2) / 2 + cost * sum(hinge)`` over sparse (indices, values) vectors."""
    weights, bias = np.zeros(num_features), 0.0
    alphas = [0.0] * len(vectors)
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[row]
            gradient = labels[row] * (float(weights[indices] @ values) + bias) - 1
            alpha = min(max(alphas[row] - gradient / hessian_diag[row], 0.0), cost)
            if step := (alpha - alphas[row]) * labels[row]:
                weights[indices] += step * values
                bias += step
                alphas[row] = alpha
                max_gradient = max(max_gradient, abs(step) * hessian_diag[row])
        if max_gradient < _GRADIENT_TOLERANCE:
            break
    else:
        log.warning(
            "The quality model has not converged: a gradient of %.3f is left",
            max_gradient,
        )
    return weights, bias


def _score(texts: pa.Array, model: QualityModel) -> pa.Array:
    text_indices, buckets = features(texts)
    ratios = model.ratios[buckets]
    dot_products = np.bincount(
        text_indices, ratios * model.weights[buckets], len(texts)
    )
    margins = (
        dot_products / _clipped_norm(np.bincount(text_indices, ratios**2, len(texts)))
        + model.bias
    )
    scores = (1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2
    return make_struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))

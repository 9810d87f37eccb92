"""Language identification with support for multilingual documents.

Each language is a distribution over the character n-grams of words. A document is a mixture: each
span of a few words comes from one language, and expectation-maximisation (EM) estimates the
proportions. Languages are selected greedily in descending order of proportion, as long as each
improves the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, "Automatic
Detection and Language Identification of Multilingual Documents", 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.tables import with_struct_fields
from meterhouse.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_partitions,
    make_struct_array,
)
from meterhouse.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    flat_bytes,
    rolling_hashes,
)

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 3, 4)
_MIN_BUCKETS, _MAX_BUCKETS = 1 << 8, 1 << 16
# Model size budget (64 MB). With more than 256 languages, each gets fewer hash buckets to fit.
_MODEL_ENTRIES = 1 << 24
_SMOOTHING = 0.01
_SPAN_WORDS = 8
# EM has converged for a text once an iteration gains fewer nats of log-likelihood than this.
_EM_TOLERANCE = 0.01
_LIKELIHOODS_PER_BATCH = 1 << 22
# Hashing n-grams uses about 60 times the size of the input words in memory.
_NGRAM_BYTES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each n-gram bucket (columns) in each language (rows)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train(docs: DataFrame) -> LanguageModel:
    """Train a model on ``text`` n-gram counts per ``lang``, skipping rows where either is null.

    Rows are not deduplicated, and long texts are not truncated. Empty input produces a model with
    no languages. Any number of languages is supported: the model stays within 64 MB for up to
    65,536 languages, and grows by 1 KB for each additional one.
    """
    labelled_df = docs.select("lang", "text").dropna()
    bucket_budget = _MODEL_ENTRIES // max(
        labelled_df.select("lang").distinct().count(), 1
    )
    bucket_count = min(max(bucket_budget, _MIN_BUCKETS), _MAX_BUCKETS)
    count_ngrams = partial(_count_ngrams, bucket_count)
    count_table = (
        map_partitions(
            labelled_df, count_ngrams, "lang string, bucket int, count bigint"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(count_table["lang"].unique().to_pylist())
    rows = pc.index_in(count_table["lang"], pa.array(languages, pa.string())).to_numpy()
    counts = np.zeros((len(languages), bucket_count))
    counts[rows, count_table["bucket"].to_numpy()] = count_table["count"].to_numpy()
    # Smooth in proportion to each total so that rare n-grams don't favour low-resource languages.
    probabilities = (
        counts / counts.sum(axis=1, keepdims=True) + _SMOOTHING / bucket_count
    )
    return LanguageModel(tuple(languages), np.log(probabilities).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 8.0) -> DataFrame:
    """Add each text's ``languages`` with proportions, primary language ``lang_pred`` and ``score``.

    Proportions only count words that contain a letter.

    The score is the primary language's proportion, multiplied by that language's probability if
    the text is monolingual, so it is low for both mixed texts and short, ambiguous ones. Ties are
    broken by language name. Null texts, texts with no letters, and all texts under an empty model
    get ``und``, no languages and a score of 0. Long texts are not truncated, and duplicate rows
    get the same result. Empty input produces an empty DataFrame.

    Args:
        penalty: Log-likelihood gain, in nats, required to select another language. Half the log of
            the span count is added, as in the Bayesian information criterion.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    identify_udf = make_arrow_udf(
        spark,
        lambda texts: _identify(texts, broadcast_model.value, penalty),
        "lang_pred string, score double, languages map<string, double>",
    )
    return with_struct_fields(
        docs, identify_udf("text"), "lang_pred", "score", "languages"
    )


def _normalize_words(tokens: TokenizedTexts) -> pa.Array:
    """Lowercase the vocabulary and strip everything except letters and combining marks."""
    return pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+", ""
    )


def _batch_slices(words: pa.Array) -> list[slice]:
    """Slice words into batches whose n-grams fit in memory."""
    byte_offsets = flat_bytes(words)[1][:-1] + 2 * np.arange(len(words))
    starts = np.flatnonzero(np.diff(byte_offsets // _NGRAM_BYTES_PER_BATCH, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(words)])]


def _hash_ngrams(
    words: pa.Array, bucket_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per order, the word index and bucket of each UTF-8 byte n-gram.

    Words are padded with spaces so that the n-grams capture word boundaries.
    """
    data, offsets = flat_bytes(pc.binary_join_element_wise(" ", words, " ", ""))
    sizes = np.diff(offsets)
    word_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    remaining_bytes = np.where(sizes > 2, offsets[1:], 0)[word_ids] - np.arange(
        len(data)
    )
    symbols = data.astype(np.uint64)
    for order in _NGRAM_ORDERS:
        in_bounds = remaining_bytes >= order
        buckets = rolling_hashes(symbols + np.uint64(order << 8), order) % np.uint64(
            bucket_count
        )
        yield word_ids[in_bounds], buckets[in_bounds].astype(np.int32)


def _count_ngrams(bucket_count: int, batches: Batches) -> Batches:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(bucket_count))
    for batch in batches:
        for language in batch["lang"].unique():
            tokens = TokenizedTexts(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            word_counts = np.bincount(tokens.codes, minlength=len(tokens.vocabulary))
            words = _normalize_words(tokens)
            total = totals[language.as_py()]
            for word_slice in _batch_slices(words):
                for word_ids, buckets in _hash_ngrams(words[word_slice], bucket_count):
                    total += np.bincount(
                        buckets, word_counts[word_slice][word_ids], bucket_count
                    )
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets.astype(np.int32),
                "count": counts[buckets].astype(np.int64),
            }
        )


def _identify(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    # With many languages, split the batch recursively to keep the likelihood matrix small.
    if (
        len(texts) > 1
        and texts.nbytes // 8 * len(model.languages) > _LIKELIHOODS_PER_BATCH
    ):
        halves = texts[: len(texts) // 2], texts[len(texts) // 2 :]
        return pa.concat_arrays([_identify(half, model, penalty) for half in halves])

    labels = np.array([*model.languages, UNDETERMINED])
    all_proportions = np.zeros((len(texts), len(labels)))
    score = np.zeros(len(texts))
    primary = np.full(len(texts), len(model.languages))
    log_likelihoods, span_counts = _span_likelihoods(texts, model)
    non_empty = np.flatnonzero(span_counts)
    if len(non_empty) and model.languages:
        proportions, confidence = infer_mixtures(
            log_likelihoods, span_counts[non_empty], penalty
        )
        all_proportions[non_empty, :-1] = proportions
        primary[non_empty] = proportions.argmax(axis=1)
        score[non_empty] = np.clip(proportions.max(axis=1) * confidence, 0, 1)
    rows, columns = np.nonzero(all_proportions)
    languages = pa.MapArray.from_arrays(
        counts_to_offsets((all_proportions > 0).sum(axis=1)).astype(np.int32),
        pa.array(labels[columns], pa.string()),
        all_proportions[rows, columns],
    )
    return make_struct_array(
        lang_pred=pa.array(labels[primary], pa.string()),
        score=score,
        languages=languages,
    )


def _span_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihoods by language (rows) and span (columns), and each text's span count."""
    tokens = TokenizedTexts(texts)
    words = _normalize_words(tokens)
    has_letter = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
    token_mask = has_letter[tokens.codes]
    word_ids = tokens.codes[token_mask]
    text_ids = tokens.owners[token_mask]
    word_counts = np.bincount(text_ids, minlength=len(texts))
    starts = np.flatnonzero(
        (np.arange(len(word_ids)) - counts_to_offsets(word_counts)[text_ids])
        % _SPAN_WORDS
        == 0
    )
    by_span = [
        np.add.reduceat(row[word_ids], starts)
        for row in _word_likelihoods(words, model)
    ]
    return np.reshape(by_span, (len(by_span), len(starts))), -(
        -word_counts // _SPAN_WORDS
    )


def _word_likelihoods(words: pa.Array, model: LanguageModel) -> Iterator[np.ndarray]:
    """Yield word log-likelihoods per language, computing one shard of languages at a time."""
    shard_size = max(_LIKELIHOODS_PER_BATCH // max(len(words), 1), 1)
    for start in range(0, len(model.languages), shard_size):
        shard = model.log_probabilities[start : start + shard_size]
        by_word = np.zeros((len(shard), len(words)))
        for word_slice in _batch_slices(words):
            for word_ids, buckets in _hash_ngrams(words[word_slice], shard.shape[1]):
                for total, log_probabilities in zip(by_word[:, word_slice], shard):
                    total += np.bincount(
                        word_ids, log_probabilities[buckets], len(total)
                    )
        # Average over n-gram orders, as each counts every letter and they are highly correlated.
        by_word /= len(_NGRAM_ORDERS)
        yield from by_word


def infer_mixtures(
    log_likelihoods: np.ndarray, span_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's languages and return their proportions and a confidence.

    The confidence is the selected language's probability for monolingual texts, and 1 otherwise.

    Args:
        log_likelihoods: One row per language and one column per span, ordered by text.
        span_counts: Number of spans in each text; must be at least one.
    """
    relative_ll = log_likelihoods - log_likelihoods.max(axis=0)
    # Clamp so that a single outlier span cannot rule out a language.
    relative_ll = np.maximum(relative_ll, -penalty)
    likelihoods = np.exp(relative_ll)
    n_languages = len(likelihoods)
    n_texts = len(span_counts)
    full_mixture, _ = _run_em(likelihoods, span_counts, np.ones((n_languages, n_texts)))
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)

    monolingual_ll = np.add.reduceat(
        relative_ll, counts_to_offsets(span_counts)[:-1], axis=1
    )
    proportions = (ranks == 0).astype(float)
    best_ll = (monolingual_ll * proportions).sum(axis=0)
    odds = np.exp(monolingual_ll - monolingual_ll.max(axis=0))
    confidence = (odds * proportions).sum(axis=0) / odds.sum(axis=0)
    min_gain = penalty + np.log(span_counts) / 2

    active = np.arange(n_texts)
    for n_components in range(2, n_languages + 1):
        # The best language per span scores 0 on this scale, an upper bound for any mixture.
        active = active[-best_ll[active] > min_gain[active]]
        if not len(active):
            break
        span_mask = np.repeat(np.isin(np.arange(n_texts), active), span_counts)
        language_mask = ranks[:, active] < n_components
        mixture, mixture_ll = _run_em(
            likelihoods[:, span_mask], span_counts[active], language_mask
        )
        improved = mixture_ll - best_ll[active] > min_gain[active]
        active = active[improved]
        proportions[:, active], best_ll[active] = (
            mixture[:, improved],
            mixture_ll[improved],
        )
        confidence[active] = 1
    return proportions.T, confidence


def _run_em(
    likelihoods: np.ndarray, span_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all texts at once and return their language proportions and log-likelihoods.

    Each text iterates to convergence, which is guaranteed as its likelihood rises and is bounded.
    """
    proportions = language_mask / language_mask.sum(axis=0)
    current_ll = np.full(len(span_counts), -np.inf)
    active = np.arange(len(span_counts))
    while len(active):
        counts = span_counts[active]
        starts = counts_to_offsets(counts)[:-1]
        joint = likelihoods * np.repeat(proportions[:, active], counts, axis=1)
        evidence = joint.sum(axis=0)
        proportions[:, active] = (
            np.add.reduceat(joint / evidence, starts, axis=1) / counts
        )
        previous_ll, current_ll[active] = current_ll[active], np.add.reduceat(
            np.log(evidence), starts
        )
        improved = current_ll[active] - previous_ll >= _EM_TOLERANCE
        active = active[improved]
        likelihoods = likelihoods.compress(np.repeat(improved, counts), axis=1)
    return proportions, current_ll

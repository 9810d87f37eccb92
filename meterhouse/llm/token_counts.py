"""Count tokens for a unigram tokenizer without materializing the tokens.

An Aho-Corasick automaton finds all vocabulary matches in one pass. The Viterbi algorithm then
tracks only the best score and its token count at each position, so no lattice or backtracking is
needed. The behavior matches the unigram model of the ``tokenizers`` library exactly:

* Scores are summed as doubles, and a path is replaced only by a strictly better one. Matches are
  tried from the earliest start, so ties are broken in favor of the longest final piece.
* A character with no single-character piece may be treated as unknown, scoring 10 below the
  minimum score. It counts as one token per UTF-8 byte; without byte fallback, consecutive unknown
  characters count as one token.
"""

from __future__ import annotations

import functools
import math
import re
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from meterhouse.llm.tasks import make_arrow_udf

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_UNKNOWN_PENALTY = 10.0
_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and their log-probabilities. ``SPACE_MARKER`` prefixes a text and replaces spaces."""

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = True


def load_sentencepiece_vocabulary(model: bytes) -> Vocabulary:
    """Load the non-special pieces and their scores from a serialized SentencePiece model.

    Token counts match the model's own if it is a unigram model without text normalization. For
    other models, they reflect the highest-scoring segmentation into the model's pieces.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
    pieces = tuple(
        (processor.id_to_piece(i), processor.get_score(i)) for i in normal_ids
    )
    return Vocabulary(pieces, any(map(processor.is_byte, ids)))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of each untruncated text, or 0 if it is null or empty.

    Duplicate rows get the same count, and empty input gives empty output. No shuffle is required.
    """
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(counter_for(broadcast_vocab.value).count, texts.to_pylist()), pa.int64()
        )

    return docs.withColumn(
        "n_tokens", make_arrow_udf(spark, count_batch, "bigint")("text")
    )


@functools.lru_cache(maxsize=1)
def counter_for(vocabulary: Vocabulary) -> TokenCounter:
    """Return the per-process counter, so that its word cache is reused across tasks."""
    return TokenCounter(vocabulary)


class TokenCounter:
    """Counts tokens per word with an LRU cache, or per text if any piece spans two words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if not vocabulary.pieces:
            raise ValueError("the vocabulary is empty")
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = (
            min(score for _, score in vocabulary.pieces) - _UNKNOWN_PENALTY
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        pieces = {piece for piece, _ in vocabulary.pieces}
        self._characters = {piece for piece in pieces if len(piece) == 1}
        self._words = _build_pretokenizer_pattern(pieces, vocabulary.byte_fallback)
        self._remembered = functools.lru_cache(_CACHED_WORDS)(self._viterbi)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        words = self._words.findall(SPACE_MARKER + text.replace(" ", SPACE_MARKER))
        all_cacheable = max(map(len, words)) <= _MAX_CACHED_WORD_LENGTH
        return sum(map(self._remembered if all_cacheable else self._count_any, words))

    def _count_any(self, word: str) -> int:
        return (
            self._remembered(word)
            if len(word) <= _MAX_CACHED_WORD_LENGTH
            else self._viterbi(word)
        )

    def _viterbi(self, word: str) -> int:
        scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        unknown_ends = set()
        # The automaton yields matches ordered by end position, longest first.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            unknown = (0, self._unknown_score)
            unknown_matches = [
                (i, unknown)
                for i, char in enumerate(word)
                if char not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        for last_index, (length, score) in matches:
            end = last_index + 1
            start = end - (length or 1)
            score += scores[start]
            if score > scores[end]:
                scores[end] = score
                if length:
                    counts[end] = counts[start] + 1
                elif self._byte_fallback:
                    counts[end] = counts[start] + len(word[last_index].encode())
                else:
                    counts[end] = counts[start] + (start not in unknown_ends)
                    unknown_ends.add(end)
        return counts[-1]


def _build_pretokenizer_pattern(pieces: set[str], byte_fallback: bool) -> re.Pattern:
    """Build a regex that splits text only at boundaries shared by every possible segmentation."""
    spans_words = any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces)
    if spans_words or not (byte_fallback or SPACE_MARKER in pieces):
        return re.compile(r"(?s).+")
    if byte_fallback and not any("\n" in piece for piece in pieces):
        return re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}\n]+|{SPACE_MARKER}+|\n")
    return re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+")

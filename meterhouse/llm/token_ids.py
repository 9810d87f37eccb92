"""Encode text with a ``tokenizers`` file, once per distinct word when that gives the same ids."""

from __future__ import annotations

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterhouse.llm.words import TokenizedTexts, as_bytes, counts_to_offsets, flat_bytes

ID_TYPE = np.dtype("<u4")

_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 2_000
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
# Sample inputs used to check that an optimization does not change a tokenizer's output.
_STEM_PROBE = [
    "The.",
    "ÉTÉ,",
    "Größe?!",
    "McDonald'",
    "nothing...",
    "a)",
    "C++",
    "end$$",
]
_SPACING_PROBE = " A line,  and\n\n 12 34 more\twords's \r\n"


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from a local directory, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def as_binary(ids: np.ndarray, id_offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one binary value."""
    byte_offsets = (id_offsets * ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(id_offsets) - 1, buffers)


class Encoder:
    """Encodes text without adding special tokens. Any in the input are treated as plain text."""

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Cache words and their ids in Arrow arrays, which use a sixth of the memory of a dict.
        self._words = pa.array([], pa.string())
        self._ids_of_words = pa.array([], pa.binary())
        per_word_ids = [i for word in _SPACING_PROBE.split() for i in self._ids(word)]
        self._ignores_spacing = per_word_ids == self._ids(_SPACING_PROBE)
        stems, suffixes = (
            part.to_pylist()
            for part in _split_trailing_punctuation(pa.array(_STEM_PROBE))
        )
        per_part_ids = [
            self._ids(stem) + self._ids(suffix) for stem, suffix in zip(stems, suffixes)
        ]
        self._shares_stems = per_part_ids == list(map(self._ids, _STEM_PROBE))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no ids."""
        if not self._ignores_spacing:
            id_arrays = [
                np.array(self._ids(text or ""), ID_TYPE) for text in texts.to_pylist()
            ]
            return np.concatenate(id_arrays), counts_to_offsets(
                [len(ids) for ids in id_arrays]
            )
        words = TokenizedTexts(texts)
        parts = (
            _split_trailing_punctuation(words.vocabulary)
            if self._shares_stems
            else [words.vocabulary]
        )
        encoded = pc.binary_join_element_wise(*map(self._encode_words, parts), b"")
        data, byte_offsets = flat_bytes(encoded.take(words.codes))
        return data.view(ID_TYPE), byte_offsets[words.bounds] // ID_TYPE.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        vocabulary = dict_encoded.dictionary.cast(pa.string())
        hit_mask = pc.is_in(self._words, vocabulary)
        cached_words = self._words.filter(hit_mask)
        cached_ids = self._ids_of_words.filter(hit_mask)
        new_words = vocabulary.filter(pc.invert(pc.is_in(vocabulary, cached_words)))
        new_ids = [
            self._encode_new(new_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        # Frequent words appear early, so a full cache stops growing instead of evicting entries.
        if len(self._words) < _CACHED_WORDS:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids_of_words = pa.concat_arrays([self._ids_of_words, *new_ids])
        indices = pc.index_in(vocabulary, pa.concat_arrays([cached_words, new_words]))
        return pa.concat_arrays([cached_ids, *new_ids]).take(
            indices.take(dict_encoded.indices)
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_new(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            [word.decode(errors="replace") for word in as_bytes(words)],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return as_binary(np.array(encoding.ids, ID_TYPE), counts_to_offsets(counts))


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split Latin-letter words into lowercase stems and trailing punctuation.

    Other words are returned unchanged, with an empty suffix.
    """
    is_latin_word = pc.match_substring_regex(
        words, f"^[{_LATIN_LETTERS}]+[[:punct:]]*$"
    )
    stems = pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation))
    suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
    return pc.if_else(is_latin_word, stems, words), pc.if_else(
        is_latin_word, suffixes, ""
    )

"""Test sequence packing and token counts against sequential bin packing and tokenizer libraries."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from meterhouse.llm import packing, queries, token_counts, token_ids
from meterhouse.llm.token_counts import SPACE_MARKER, TokenCounter, Vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    table,
    add_conflicting_columns,
)

TOKENIZER_EDGE_CASES = [*EDGE_CASE_TEXTS, "It's  ÉCOLE e\u0301 \u0301x ΟΔΟΣ İ 3.14"]
TOKENIZER_EDGE_CASES += ["a <|endoftext|> b", "z" * 5000]
TOKENIZER_EDGE_CASES += [
    "J\u030c. Dog's dogs' 'Tis ÞÝß×. ÀÿµÅ!? a.b. A1. ... x`~_ Ünï-"
]


def encode_with_library(tokenizer_json: bytes, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def count_sequence_tokens(chunks, capacity: int) -> list[int]:
    """Return sorted token counts per sequence, asserting that there are no gaps or overlaps."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(chunks):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert all(end <= capacity for end in end_offsets.values()) and list(
        end_offsets
    ) == list(range(len(end_offsets)))
    return sorted(end_offsets.values())


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    large_items = sorted(n for n in lengths if 3 * n > capacity)
    bins = []
    while large_items:
        bins.append(large_items.pop())
        if paired_item := max(
            (n for n in large_items if bins[-1] + n <= capacity), default=0
        ):
            large_items.remove(paired_item)
            bins[-1] += paired_item
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        best_fit = max((used for used in bins if used + length <= capacity), default=0)
        if best_fit:
            bins.remove(best_fit)
        bins.append(best_fit + length)
    return sorted(bins)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    chunks, ranks = [], defaultdict(list)
    for p in packing.plan(Counter(lengths), 30):
        for n in range(p.sequences * p.per_sequence):
            sequence_index, slot = divmod(n, p.per_sequence)
            offset = p.first_offset + slot * p.length
            chunks.append((p.first_sequence + sequence_index, offset, p.length))
            ranks[p.length].append(p.first_rank + n)
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert count_sequence_tokens(chunks, 30) == pack_sequentially(lengths, 30)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(token_ids, "_CACHED_WORDS", 10)
    tokenizer_json = token_ids.read_tokenizer(name)
    encoder = token_ids.Encoder(tokenizer_json)
    for texts in (
        TOKENIZER_EDGE_CASES,
        [None],
        [generate_text(1, 3000), *TOKENIZER_EDGE_CASES],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
        assert actual == encode_with_library(tokenizer_json, texts)


def test_packed_sequences_preserve_all_document_tokens(
    spark, word_tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "_PIECES_PER_SLICE", 5)
    rows = [
        *enumerate(TOKENIZER_EDGE_CASES),
        (None, "no id"),
        (50, generate_text(1, 20_000)),
    ]
    rows += [(51, "a " * 63)] * 40
    chunks_df = packing.chunk_documents(
        add_conflicting_columns(frame(spark, rows)), word_tokenizer, 64, end_id=0
    )
    packed_df = packing.pack(
        add_conflicting_columns(chunks_df.withColumnRenamed("start", "at")), 64
    )
    sequences = {
        r.sequence_id: bytes(r.ids)
        for r in packing.assemble_sequences(packed_df).collect()
    }
    actual = packed_df.collect()

    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, encode_with_library(word_tokenizer, [text for _, text in rows])
    ):
        ids = np.array([*ids, 0], "<u4")
        for start in range(0, len(ids), 64):
            expected[doc_id, start // 64, start, ids[start : start + 64].tobytes()] += 1
    packed_ids = (
        sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
        for r in actual
    )
    assert (
        Counter((r.doc_id, r.piece, r.at, ids) for r, ids in zip(actual, packed_ids))
        == expected
    )
    sequence_lengths = count_sequence_tokens(
        [(r.sequence_id, r.offset, r.length) for r in actual], 64
    )
    assert sequence_lengths == pack_sequentially([r.length for r in actual], 64)


def test_pack_handles_empty_input_and_rejects_oversized_chunks(spark, word_tokenizer):
    chunks_df = packing.chunk_documents(frame(spark, []), word_tokenizer, 64, end_id=0)
    assert packing.pack(chunks_df, 64).collect() == []
    with pytest.raises(ValueError):
        packing.pack(
            frame(spark, [(1, 0, 65)], "doc_id bigint, piece int, length bigint"), 64
        )


def test_packing_query_uses_near_minimal_sequence_count(spark, corpus, word_tokenizer):
    docs = table(corpus, "documents")
    actual = queries.packed_sequences(spark, corpus).collect()
    expected = {}
    for doc, ids in zip(
        docs, encode_with_library(word_tokenizer, [doc["text"] for doc in docs])
    ):
        ids = np.array([*ids, 0], "<u4")
        for start in range(0, len(ids), 2048):
            expected[doc["doc_id"], start] = zlib.crc32(ids[start : start + 2048])

    assert {(r.doc_id, r.start): r.ids_crc32 for r in actual} == expected
    sequence_lengths = count_sequence_tokens(
        [(r.sequence_id, r.offset, r.length) for r in actual], 2048
    )
    assert len(sequence_lengths) <= sum(sequence_lengths) / 2048 + 2


def count_unigram_tokens(vocabulary: Vocabulary, texts) -> list[int]:
    """Return token counts by fully tokenizing each text with the library's Unigram model."""
    min_score = min(score for _, score in vocabulary.pieces)
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((token, min_score) for token in special_tokens), *vocabulary.pieces]
    model = models.Unigram(pieces, 0, vocabulary.byte_fallback)
    return [
        (
            len(model.tokenize(SPACE_MARKER + text.replace(" ", SPACE_MARKER)))
            if text
            else 0
        )
        for text in texts
    ]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_token_counts_match_library_for_ties_and_unknown_characters(byte_fallback):
    rng = random.Random(0)
    for _ in range(150):
        alphabet = rng.choice([f"ab{SPACE_MARKER}", f"abc{SPACE_MARKER}\n", "abé"])
        sizes = [rng.randint(1, 4) for _ in range(rng.randint(1, 14))]
        pieces = sorted({"".join(rng.choices(alphabet, k=size)) for size in sizes})
        # Length-based scores produce many tied segmentations.
        scored_pieces = tuple(
            (piece, -float(len(piece) + rng.choice([0, 0, 1]))) for piece in pieces
        )
        vocabulary = Vocabulary(scored_pieces, byte_fallback)
        texts = [
            "".join(rng.choices("aaabbc é\n", k=rng.randint(0, 30))) for _ in range(30)
        ]
        assert list(map(TokenCounter(vocabulary).count, texts)) == count_unigram_tokens(
            vocabulary, texts
        )


def test_token_counts_match_library_for_corpus_and_edge_cases(spark, corpus):
    model = token_ids.read_tokenizer(queries.COUNTING_TOKENIZER)
    vocabulary = token_counts.load_sentencepiece_vocabulary(model)
    docs = table(corpus, "documents")
    counts = count_unigram_tokens(vocabulary, [doc["text"] for doc in docs])
    expected = {doc["doc_id"]: count for doc, count in zip(docs, counts)}
    assert dict(queries.unigram_token_counts(spark, corpus).collect()) == expected

    texts = [*TOKENIZER_EDGE_CASES, *TOKENIZER_EDGE_CASES, generate_text(1, 50_000)]
    edge_cases_df = add_conflicting_columns(
        frame(spark, [(None, text) for text in texts])
    )
    actual = token_counts.count_tokens(edge_cases_df, vocabulary).collect()
    assert [r.n_tokens for r in actual] == count_unigram_tokens(vocabulary, texts)
    assert token_counts.count_tokens(frame(spark, []), vocabulary).collect() == []

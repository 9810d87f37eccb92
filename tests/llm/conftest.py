"""Shared corpus and tokenizer fixtures."""

from __future__ import annotations

import pytest

from meterhouse.llm.token_ids import read_tokenizer


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def word_tokenizer() -> bytes:
    return read_tokenizer("word_bpe_49k.json")

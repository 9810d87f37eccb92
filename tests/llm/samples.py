"""Synthetic test data and DataFrame helpers."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide, ignoring case, with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "_found",
    "Version",
    "row",
    "score",
    "class_id",
    "n_links",
    "key",
    "start",
    "n_words",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !!",
    "é 中文 🙂 a\u00a0b\x1cc\x00d",
    "a " * 300,
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    word_chars = (
        rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return text


def frame(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]
    rows = list(rows)
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(names)}
    )
    return spark.createDataFrame(table, schema)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def table(corpus: str, name: str) -> list[dict]:
    return pq.read_table(Path(corpus, f"{name}.parquet")).to_pylist()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def collect_class_assignments(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.select("doc_id", "class_id", "n_links").collect()))

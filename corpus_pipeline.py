"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All but the last preserve the columns of ``docs``. Each
result is materialized as Parquet, so losing an executor recomputes at most one stage.

Every stage handles very long texts without truncation and returns no rows for empty input.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from meterhouse.llm import (
    decontamination,
    jaccard,
    language,
    linking,
    packing,
    queries,
    substrings,
)
from meterhouse.llm.token_ids import read_tokenizer
from meterhouse.storage import ScratchSpace, materialize

log = logging.getLogger(__name__)

# Below this score, either no language covers half of the text or it is too short to classify.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no dominant language, including null texts and texts without letters.

    The model is trained on the input's ``lang`` column. If that column is entirely null, language
    identification is impossible: the stage logs a warning and drops only texts without letters.
    """
    model = language.train(docs)
    if not model.languages:
        log.warning(
            "No document has a language to learn from, so none is rejected for its own"
        )
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified = language.identify(_pack_rows(docs), model)
    return _unpack_rows(identified.filter(col("score") >= MIN_LANGUAGE_SCORE))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Null and empty texts are treated as duplicates of each other.
    """
    return _unpack_rows(
        linking.select_representatives(jaccard.jaccard_join(_pack_rows(docs)))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, and drop documents left with no words.

    Null and empty texts pass through unchanged.
    """
    deduplicated = substrings.remove_repeats(_pack_rows(docs))
    is_modified = col("n_removed") > 0
    retained = deduplicated.filter(~is_modified | (col("n_removed") < col("n_words")))
    overrides = (
        {"n_chars": length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    )
    return _unpack_rows(retained, **overrides)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a corpus benchmark item. Null and empty texts are kept."""
    benchmark = queries.read(spark, sf_dir, "benchmark")
    flagged = decontamination.find_contamination(_pack_rows(docs), benchmark)
    return _unpack_rows(flagged.filter(~col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ``ids`` and assign each a sequence and offset.

    A null or empty text yields one chunk containing only the end-of-document token.
    """
    tokenizer = read_tokenizer(queries.PACKING_TOKENIZER)
    capacity = queries.SEQUENCE_TOKENS
    chunks = packing.chunk_documents(docs, tokenizer, capacity, queries.END_OF_DOCUMENT)
    return packing.pack(chunks, capacity)


STAGES = [
    ("language_id", keep_identified_language),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's output."""
    docs = queries.read(spark, sf_dir, "documents")
    with ScratchSpace(spark, "pipeline") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir), "sequences")


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the rest in a struct to avoid column name collisions."""
    row_struct = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", row_struct.alias("row"))


def _unpack_rows(rows: DataFrame, **overrides: Column) -> DataFrame:
    """Flatten the ``row`` struct, applying the current text and any column overrides."""
    overrides = {"text": col("text"), **overrides}
    names = rows.schema["row"].dataType.names
    return rows.select(
        *(overrides.get(name, col("row")[name]).alias(name) for name in names)
    )

"""Jobs that run the operators on a *corpus*, a directory of Parquet tables.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
* ``labels``: the ``doc_id`` and ``quality`` (0 or 1) of a subset of the documents.
* ``benchmark``: the ``item_id`` and ``text`` of evaluation items.
* ``pages``: the ``page_id``, ``url`` and ``html`` of crawled pages.

Jobs return digests instead of full texts to keep their results small enough to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from meterhouse.llm import (
    decontamination,
    jaccard,
    language,
    packing,
    quality,
    repetition,
    substrings,
    token_counts,
    urls,
    warc,
)
from meterhouse.llm.token_ids import read_tokenizer
from meterhouse.storage import join, work_folder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"

URL_RULES = (
    (urls.ALLOW, "com/"),
    (urls.BLOCK, "example.com/en/"),
    (urls.ALLOW, "www.example.com/en/"),
    (urls.BLOCK, "net/es/"),
    (urls.BLOCK, "net/fr/"),
)


def read(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    return spark.read.parquet(join(corpus, f"{table}.parquet"))


def _read_texts(spark: SparkSession, corpus: str) -> DataFrame:
    return read(spark, corpus, "documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document's id hashes to the given fold. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def packed_sequences(spark: SparkSession, corpus: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    tokenizer = read_tokenizer(PACKING_TOKENIZER)
    pieces = packing.chunk_documents(
        _read_texts(spark, corpus), tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with substituted values."""
    items = read(spark, corpus, "benchmark")
    return decontamination.find_contamination(_read_texts(spark, corpus), items).drop(
        "text"
    )


def archived_pages(spark: SparkSession, corpus: str) -> DataFrame:
    """Round-trip all pages through a WARC archive, storing duplicate payloads as revisits."""
    archive_dir = work_folder(spark, "archive")
    warc.write_archive(read(spark, corpus, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = _read_texts(spark, corpus)
    held_out = _in_fold(1, 3)
    model = quality.train(docs, read(spark, corpus, "labels").filter(~held_out))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def rule_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    return repetition.apply_rules(_read_texts(spark, corpus)).drop("text")


def unigram_token_counts(spark: SparkSession, corpus: str) -> DataFrame:
    """Count the tokens in each document's best segmentation under a 32,000-piece vocabulary."""
    vocabulary = token_counts.load_sentencepiece_vocabulary(
        read_tokenizer(COUNTING_TOKENIZER)
    )
    return token_counts.count_tokens(_read_texts(spark, corpus), vocabulary).drop(
        "text"
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's main language, holding out a quarter of them from training."""
    held_out = _in_fold(2, 4)
    model = language.train(read(spark, corpus, "documents").filter(~held_out))
    return language.identify(_read_texts(spark, corpus), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to host trust and distrust scores."""
    pages = read(spark, corpus, "pages").select("page_id", "url", "html")
    return urls.classify_urls(pages, urls.create_rule_table(spark, URL_RULES)).drop(
        "url", "html"
    )


def near_duplicate_classes(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's class and link count at 0.8 Jaccard similarity on 5-word shingles."""
    return jaccard.jaccard_join(_read_texts(spark, corpus)).drop("text")


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a digest."""
    deduplicated = substrings.remove_repeats(_read_texts(spark, corpus))
    digest = sha2(_normalize_whitespace(coalesce("text", lit(""))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def _normalize_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))

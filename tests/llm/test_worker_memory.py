"""Python workers are reused across tasks, so tasks must keep memory usage low and avoid leaks."""

from __future__ import annotations

import gc

import pyarrow as pa

from meterhouse.llm import packing, queries, token_ids
from meterhouse.llm.tasks import map_partitions


def test_chunking_task_does_not_leak_encoders(spark):
    def count_live_encoders(batches):
        list(batches)
        count = sum(type(obj).__name__ == "Encoder" for obj in gc.get_objects())
        yield pa.record_batch({"encoders": [count]})

    docs_df = spark.range(32, numPartitions=16).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    tokenizer = token_ids.read_tokenizer(queries.PACKING_TOKENIZER)
    assert len(packing.chunk_documents(docs_df, tokenizer, 8, 0).collect()) == 32
    actual = map_partitions(docs_df, count_live_encoders, "encoders bigint").collect()
    assert {row.encoders for row in actual} == {0}


def test_arrow_and_numpy_share_an_allocator_within_a_task(spark):
    def get_allocator_name(batches):
        for _ in batches:
            yield pa.record_batch({"name": [pa.default_memory_pool().backend_name]})

    actual = map_partitions(spark.range(4), get_allocator_name, "name string").collect()
    assert {row.name for row in actual} == {"system"}

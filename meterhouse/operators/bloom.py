"""Per-group Bloom filters, stored as table rows so that no filter has to fit in a single task.

A filter is a list of 64-bit words, and each key sets a few bits of one word (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). All-zero words are omitted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    shiftright,
    xxhash64,
)

# With 16 or more bits per key, the false positive rate is about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def _word(key: str) -> Column:
    return pmod(xxhash64(key), col("words"))


def _bits(group: str, key: str) -> Column:
    """Return the key's bitmask, salted by group to decorrelate false positives across filters."""
    digest = xxhash64(group, key)
    one = lit(1).cast("bigint")
    positions = (shiftright(digest, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY))
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, p.cast("int")) for p in positions),
    )


def apply_bloom_filter(
    df: DataFrame, key: str, keys_df: DataFrame, max_words: int
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    ``keys_df`` should be materialized. The filter is broadcast and capped at ``max_words`` words.
    Beyond four keys per word, the false positive rate keeps rising.
    """
    num_words = lit(min(keys_df.count() // _KEYS_PER_WORD + 1, max_words))
    word_index = pmod(xxhash64(key), num_words)
    mask = _bits(key, key)
    filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(filter_df), might_contain, "left_semi")


def build_filters(df: DataFrame, group: str, key: str) -> DataFrame:
    """Build the filters as rows of group, ``words`` (filter size), ``word`` and ``bits``."""
    members_df = df.select(group, key).filter(col(key).isNotNull()).distinct()
    words_needed = greatest(count("*") / _KEYS_PER_WORD, lit(1.0))
    sizes_df = members_df.groupBy(group).agg(
        F.pow(2, ceil(log2(words_needed))).cast("bigint").alias("words")
    )
    return (
        members_df.join(sizes_df, group)
        .groupBy(group, "words", _word(key).alias("word"))
        .agg(bit_or(_bits(group, key)).alias("bits"))
    )


def probe_filters(
    filters_df: DataFrame, keys_df: DataFrame, group: str, key: str
) -> DataFrame:
    """Return (key, group) pairs where the group might contain the key, with no false negatives.

    Filter sizes are powers of two, so there are few distinct sizes. Each key is looked up once per
    size, using an equi-join that matches one word of each filter.
    """
    sizes = [row.words for row in filters_df.select("words").distinct().collect()]
    lookups_df = (
        keys_df.select(key)
        .filter(col(key).isNotNull())
        .distinct()
        .withColumn("words", explode(lit(sizes).cast("array<bigint>")))
        .withColumn("word", _word(key))
    )
    mask = _bits(group, key)
    might_contain = col("bits").bitwiseAND(mask) == mask
    return (
        lookups_df.join(filters_df, ["words", "word"])
        .filter(might_contain)
        .select(key, group)
    )

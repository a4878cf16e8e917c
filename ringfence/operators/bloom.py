"""A blocked Bloom filter stored as a DataFrame, so both building and probing are distributed.

All bits of a key lie in one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007), which reduces building to aggregation and probing to a join.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from ringfence.functions.measures import floor_div
from ringfence.operators.joins import join_lookup

FILTER_SCHEMA = "page long, word_count long, words array<long>"

_BITS_SET_PER_KEY = 7
_MIN_WORDS = 64
_PAGE_WORDS = 4_096


def _word_index(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), lit(word_count))


def _bits(key: str) -> Column:
    # Each position in the word takes six hash bits, so a single hash supplies all positions.
    hash_expr = f"xxhash64('bits', `{key}`)"
    bit_masks = (
        expr(f"shiftleft(1L, int(shiftright({hash_expr}, {6 * n}) & 63))")
        for n in range(_BITS_SET_PER_KEY)
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)


def build_filter(df: DataFrame, key: str, bits_per_key: int = 24) -> DataFrame:
    """Build a paged Bloom filter of `key`, with about 0.1% false positives at 24 bits per key."""
    keys = df.select(key).dropna().distinct()
    word_count = max(_MIN_WORDS, math.ceil(keys.count() * bits_per_key / 64))
    key_masks = keys.select(
        _word_index(key, word_count).alias("id"), _bits(key).alias("bits")
    )
    zero_words = df.sparkSession.range(word_count).withColumn("bits", lit(0))
    return (
        key_masks.unionByName(zero_words)
        .groupBy("id")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(floor_div("id", _PAGE_WORDS).alias("page"))
        .agg(
            lit(word_count).cast("long").alias("word_count"),
            sort_array(collect_list(struct("id", "bits")))["bits"].alias("words"),
        )
    )


def might_contain(
    df: DataFrame, bloom_filter: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a Bloom filter membership flag. False positives are possible; false negatives are not."""
    word_count = bloom_filter.select("word_count").first().word_count
    words = bloom_filter.select(
        "page", posexplode("words").alias("index", "_set")
    ).select((col("page") * _PAGE_WORDS + col("index")).alias("_word"), "_set")
    probes = df.withColumns(
        {"_word": _word_index(key, word_count), "_bits": _bits(key)}
    )
    all_bits_set = col("_set").bitwiseAND(col("_bits")) == col("_bits")
    return join_lookup(probes, words, ["_word"]).select(
        *df.columns, (col(key).isNotNull() & all_bits_set).alias(name)
    )

"""Exact similarity join for strings at edit distance 1, without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    explode,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    sqrt,
    struct,
    substr,
    when,
    xxhash64,
)

from ringfence.operators.joins import join_lookup
from ringfence.storage import repartition_by_key


def wildcard_hash(text: Column, position: Column, is_full_length: Column) -> Column:
    """Hash the string with a single-character wildcard at the 1-based `position`.

    If `is_full_length`, the character at that position is removed; otherwise it is treated as
    already missing. Two strings share a key only if they are equal or one edit apart.
    """
    masked = when(is_full_length, overlay(text, lit(""), position, lit(1))).otherwise(
        text
    )
    return xxhash64(position, masked)


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Find all pairs of rows whose strings differ by one insertion, deletion or substitution.

    The strings must be distinct. Each column is returned as <name>_a and <name>_b, where a is the
    row whose string sorts first.

    Matching strings are identical outside one short segment. The first stage masks one segment at
    a time and keeps the strings that then match another. The second masks one character at a time
    within that segment. Every remaining match is a result, so no candidate pairs are wasted.

    Both joins are hinted as sort-merge joins. Spark estimates the size of the exploded keys from
    the compressed strings, ignoring the number of keys per string, and would otherwise collect
    them on the driver for a broadcast.
    """
    text = col("_row")[column]
    size = col("_size")
    start = col("_start")
    width = ceil(sqrt(2 * size)).cast("int")
    mask_len = least(width, size - start + 1)
    is_full_length = size == length(text)
    segment_len = mask_len - (~is_full_length).cast("int")

    segments = (
        repartition_by_key(df.dropna(subset=column), column)
        .select(struct(*df.columns).alias("_row"))
        .withColumn("_size", explode(array(length(text), length(text) + 1)))
        .filter(size > 0)
        .withColumn("_start", explode(sequence(lit(1), size, width)))
        .withColumn(
            "_outside",
            xxhash64(size, start, overlay(text, lit(""), start, segment_len)),
        )
    )
    shared_hashes = (
        segments.groupBy("_outside")
        .agg(((count("*") > 1) & bool_or(is_full_length)).alias("_shared"))
        .filter("_shared")
    )
    segment_hash = wildcard_hash(
        substr(text, start, segment_len), col("_gap"), is_full_length
    )
    keyed = (
        join_lookup(segments, shared_hashes.hint("merge"), ["_outside"], "left_semi")
        .withColumn("_gap", explode(sequence(lit(1), mask_len)))
        .select(xxhash64("_outside", segment_hash).alias("_key"), "_row")
    )
    a, b = col("a")[column], col("b")[column]
    pair_cols = (
        col(side)[name].alias(f"{name}_{side}") for name in df.columns for side in "ab"
    )
    return (
        keyed.toDF("_key", "a")
        .join(keyed.toDF("_key", "b").hint("merge"), "_key")
        .filter((a < b) & (levenshtein(a, b, 1) == 1))
        .select(*pair_cols)
        .distinct()
    )

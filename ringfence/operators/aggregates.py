"""Grouped counts, totals and shares."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, try_divide, when

from ringfence.functions.text import is_blank
from ringfence.operators.joins import join_lookup
from ringfence.operators.running import PRECEDING_FRAME, UNBOUNDED_FRAME


def count_attempts(calls: DataFrame, *keys: Column | str) -> DataFrame:
    """Count calls (`attempts`) and answered calls (`answers`) per group, including null keys."""
    return calls.groupBy(*keys).agg(
        F.count("*").alias("attempts"), count_if("answered").alias("answers")
    )


def totals_by_bucket(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Mapping[str, Column],
    count: str,
    value: str,
) -> DataFrame:
    """Sum `count` and `value` for each bucket condition in one pass, as <column>_<bucket>.

    An empty bucket has a count of 0 and a null value.
    """
    sums = []
    for bucket, condition in buckets.items():
        sums.append(
            F.sum(when(condition, col(count)).otherwise(0)).alias(f"{count}_{bucket}")
        )
        sums.append(F.sum(when(condition, col(value))).alias(f"{value}_{bucket}"))
    return df.groupBy(*keys).agg(*sums)


def key_diagnostics(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Count total rows and null, blank and duplicate keys. Repeated nulls count as duplicates."""
    row_count = col("count")

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, row_count)), lit(0))

    total_rows = count_rows_where(lit(True))
    return (
        df.groupBy(*by, key)
        .count()
        .groupBy(*by)
        .agg(
            total_rows.alias("total_rows"),
            count_rows_where(col(key).isNull()).alias("null_keys"),
            count_rows_where(is_blank(key)).alias("blank_keys"),
            (total_rows - F.count("*")).alias("duplicate_keys"),
        )
    )


def filter_by_group_size(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Keep the groups with at least `min_rows` rows, and add their size as `group_rows`."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    large_groups = group_sizes.filter(col("group_rows") >= min_rows)
    return join_lookup(df, large_groups, keys, "inner", match_nulls=True)


def rank_counts(df: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Add each group's sum of `count` as `total` and each row's descending rank as `position`.

    Ties share a rank. The window runs over a group's distinct counts, so its size is bounded by
    sqrt(2 * total) regardless of the number of rows in the group.
    """
    ties = df.groupBy(*keys, count).agg(F.count("*").alias("_ties"))
    window = Window.partitionBy(*keys).orderBy(desc(count))
    total = F.sum(col(count) * col("_ties")).over(window.rowsBetween(*UNBOUNDED_FRAME))
    prior_rows = coalesce(
        F.sum("_ties").over(window.rowsBetween(*PRECEDING_FRAME)), lit(0)
    )
    ranks = ties.select(
        *keys,
        count,
        total.alias("total"),
        (prior_rows + 1).cast("int").alias("position"),
    )
    return join_lookup(df, ranks, [*keys, count], "inner", match_nulls=True)


def with_share(df: DataFrame, key: str, weight: str, name: str = "share") -> DataFrame:
    """Add each row's fraction of its key's total weight, or null if that total is null or 0.

    Multiply a key-level amount by this share to prorate it across the key's rows.
    """
    weight_totals = df.groupBy(key).agg(F.sum(weight).cast("double").alias("_weights"))
    share = try_divide(col(weight).cast("double"), "_weights")
    return (
        join_lookup(df, weight_totals, [key]).withColumn(name, share).drop("_weights")
    )

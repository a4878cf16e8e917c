"""Top-N rows per key, for deduplication, latest state and recent history.

Spark plans a row number with a limit as a `WindowGroupLimit`, which prunes each key to its top rows
before the shuffle. Each task therefore shuffles only a few rows, even for a hot key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    map_from_entries,
    row_number,
    struct,
)

Columns = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Columns, order: Columns, n: int, rank_col: str = "rn"
) -> DataFrame:
    """Return the first `n` rows per key by `order`, ranked from 1. Null keys form a group."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def first_per_key(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Columns, time_col: str, tie_breaker: str
) -> DataFrame:
    """Return the latest row per key. Null times sort last; ties go to the highest `tie_breaker`."""
    return first_per_key(df, keys, [desc(time_col), desc(tie_breaker)])


def rank_recent(
    df: DataFrame, keys: Columns, time_col: str, tie_breaker: str, n: int
) -> DataFrame:
    """Return the `n` latest rows per key, ranked from 1 in column `rn`."""
    return top_per_key(df, keys, [desc(time_col), desc(tie_breaker)], n)


def pivot_ranks(
    ranked: DataFrame, keys: Sequence[str], values: Mapping[str, str], n: int
) -> DataFrame:
    """Pivot the rows ranked 1 to `n` in `rn` into columns, with nulls for missing ranks.

    `values` maps an output prefix to a source column: {"tag": "outcome"} gives tag1 to tag<n>.
    """
    entries = collect_list(struct("rn", struct(*values.values())))
    rank_maps = (
        ranked.filter(col("rn") <= n)
        .groupBy(*keys)
        .agg(map_from_entries(entries).alias("_by_rank"))
    )
    field_exprs = [
        f"_by_rank[{rank}].`{column}` AS `{prefix}{rank}`"
        for rank in range(1, n + 1)
        for prefix, column in values.items()
    ]
    return rank_maps.selectExpr(*keys, *field_exprs)

"""Skew-tolerant many-to-one joins and list membership checks."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, struct, when

from ringfence.operators.columns import union_by_name


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df` to a lookup with one or a few rows per key. Nulls match only with `match_nulls`.

    Adaptive query execution splits a skewed partition only when both sides come directly from a
    shuffle. A plain join to an aggregate on the same key reuses that aggregate's partitioning,
    which sends a hot key to a single task. The null-safe comparison forces a separate shuffle of
    the lookup, which also lets Spark measure its actual size and broadcast it if it is small.
    """
    aliases = {key: f"_matched_{key}" for key in on}
    conditions = [f"`{key}` <=> `{alias}`" for key, alias in aliases.items()]
    if not match_nulls:
        # Reference both sides to prevent predicate pushdown, which would compute the keys twice.
        conditions += [
            f"coalesce(`{key}`, `{alias}`) IS NOT NULL"
            for key, alias in aliases.items()
        ]
    joined = df.join(
        lookup.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def _group_by_join_keys(
    lists: Mapping[str, DataFrame],
) -> dict[tuple[str, ...], dict[str, DataFrame]]:
    groups = defaultdict(dict)
    for name, entries in lists.items():
        groups[tuple(entries.columns)][name] = entries
    return groups


def flag_membership(df: DataFrame, lists: Mapping[str, DataFrame]) -> DataFrame:
    """Add a boolean column per named list, true when the row matches one of its entries.

    All of a list's columns are join keys. Nulls never match, and duplicate entries do not duplicate
    rows. Lists with the same columns are unioned first so that they share one join.
    """
    for keys, group in _group_by_join_keys(lists).items():
        entries = union_by_name(
            entries.withColumn("_list", lit(name)) for name, entries in group.items()
        )
        flags = [bool_or(col("_list") == name).alias(name) for name in group]
        df = join_lookup(df, entries.groupBy(*keys).agg(*flags), keys)
    return df.fillna(False, list(lists))


def exclude_listed_rows(df: DataFrame, lists: Mapping[str, DataFrame]) -> DataFrame:
    """Drop the rows that are on any of the lists, matched as in `flag_membership`."""
    for keys, group in _group_by_join_keys(lists).items():
        df = join_lookup(
            df, union_by_name(group.values()).distinct(), keys, "left_anti"
        )
    return df


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two snapshots and return each key's `change`: insert, update, delete or keep.

    Keys must be unique and non-null in each snapshot. Deleted rows have their old values; all
    other rows have their new values.
    """
    values = struct(*(name for name in new_df.columns if name not in keys))
    before, after = col("_old"), col("_new")
    change = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(before == after, "keep")
        .otherwise("update")
    )
    return (
        old_df.select(*keys, values.alias("_old"))
        .join(new_df.select(*keys, values.alias("_new")), list(keys), "full")
        .select(*keys, coalesce(after, before).alias("_row"), change.alias("change"))
        .select(*keys, "_row.*", "change")
    )

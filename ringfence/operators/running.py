"""Skew-tolerant running totals, row numbers and running min/max.

A window sends each group to a single task, which fails when one phone or one sheet holds a third of
the rows. This module samples the input to find large groups and range-partitions them into slices
by sort key. Each slice runs its own window, then merges in the aggregates of the preceding slices.
Sampling affects only the partitioning, never the result.

The input is read up to four times, so materialize it first unless it is a plain scan.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from ringfence.functions.text import as_column
from ringfence.operators.joins import join_lookup

# Session config key and default for the minimum target number of rows per slice.
MIN_SLICE_ROWS_SETTING = "spark.ringfence.minSliceRows"
MIN_SLICE_ROWS = 10_000

# These bound the size of the sample and the two broadcast tables, regardless of input size.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 32
SLICES_PER_PARTITION = 8

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Fold:
    """An aggregate of `value` over a window frame, whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    frame: tuple[int, int] = CUMULATIVE_FRAME

    def of(self, name: str) -> "Fold":
        """Return a copy of this fold that aggregates the named column."""
        return replace(self, value=col(name))


def _null_safe_add(a: Column, b: Column) -> Column:
    return coalesce(a + b, a, b)


def total(value: Column | str, frame: tuple[int, int] = CUMULATIVE_FRAME) -> Fold:
    """Build a windowed sum of the non-null values, which is null if there are none."""
    return Fold(as_column(value), F.sum, _null_safe_add, frame)


def highest(value: Column | str, frame: tuple[int, int] = CUMULATIVE_FRAME) -> Fold:
    """Build a windowed max, ignoring nulls. For timestamp-first structs, this is the latest."""
    return Fold(as_column(value), F.max, greatest, frame)


def lowest(value: Column | str, frame: tuple[int, int] = CUMULATIVE_FRAME) -> Fold:
    """Build a windowed min, ignoring nulls. For timestamp-first structs, this is the earliest."""
    return Fold(as_column(value), F.min, least, frame)


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    folds: Mapping[str, Fold],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add a column per fold, equivalent to a window partitioned by `keys` and sorted by `order`.

    `order` takes expressions without a sort direction. All sort ascending with nulls first, or the
    reverse if `descending`. Tied rows stay in one slice, so `order` should end in a unique ID.
    With no keys, all rows form one group.
    """
    sort_key = struct(*(as_column(expr).alias(f"_{i}") for i, expr in enumerate(order)))
    sort_exprs = [
        as_column(expr).desc() if descending else as_column(expr) for expr in order
    ]
    # With no keys the group is 0. Using pmod prevents constant folding, so it stays a join key.
    group_key = xxhash64(*keys) if keys else pmod(xxhash64(sort_key), lit(1))
    keyed = df.withColumns({"_group": group_key, "_place": sort_key})

    def apply_window(input_df: DataFrame, partition_col: str) -> DataFrame:
        window = Window.partitionBy(*keys, partition_col).orderBy(*sort_exprs)
        return input_df.withColumns(
            {
                name: fold.aggregate(fold.value).over(window.rowsBetween(*fold.frame))
                for name, fold in folds.items()
            }
        )

    boundaries = _compute_slice_boundaries(keyed)
    if boundaries is None:
        return apply_window(keyed, "_group").drop("_group", "_place")

    slice_carry = _compute_slice_carry(
        boundaries.assign(keyed, "inner"), keys, folds, descending
    )
    partial_aggs = apply_window(boundaries.assign(keyed, "left"), "_slice")
    return (
        join_lookup(
            partial_aggs, broadcast(slice_carry), [*keys, "_slice"], match_nulls=True
        )
        .withColumns({name: _merge_carry(name, fold) for name, fold in folds.items()})
        .drop("_group", "_place", "_slice", "_carry")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group as `position`, and the group's size as `group_rows`."""
    one = lit(1)
    return with_window_aggregates(
        df,
        keys,
        order,
        {"position": total(one), "group_rows": total(one, UNBOUNDED_FRAME)},
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """The sorted slice boundaries of each large group, and the length of the longest list."""

    points: DataFrame
    longest: int

    def assign(self, keyed: DataFrame, how: str) -> DataFrame:
        """Set `_slice` to the number of boundaries at or before each row, using binary search.

        Groups without boundaries get null in a left join and are dropped by an inner join.
        """
        sliced = keyed.join(broadcast(self.points), "_group", how).withColumn(
            "_slice", when(col("_cuts").isNotNull(), 0)
        )
        for bit in reversed(range(self.longest.bit_length())):
            step = 1 << bit
            # Reference `_slice` only twice: the optimizer inlines all steps into one expression.
            next_slice = (
                f"_slice + if(get(_cuts, _slice + {step - 1}) <= _place, {step}, 0)"
            )
            sliced = sliced.withColumn("_slice", F.expr(next_slice))
        return sliced.drop("_cuts")


def _compute_slice_boundaries(keyed: DataFrame) -> _SliceBoundaries | None:
    """Sample slice boundaries for large groups, or return None if no group needs splitting."""
    spark = keyed.sparkSession
    row_count = keyed.count()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = max(
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
        row_count // min(MAX_SLICES, SLICES_PER_PARTITION * num_partitions),
    )
    if row_count < 2 * rows_per_slice:
        return None

    step = min(SAMPLES_PER_SLICE, rows_per_slice)
    sort_keys = array_sort(collect_list("_place"))
    boundaries = (
        keyed.select("_group", "_place")
        .sample(fraction=step / rows_per_slice, seed=0)
        .groupBy("_group")
        .agg(
            F.filter(sort_keys, lambda _, index: (index + 1) % step == 0).alias("_cuts")
        )
        .filter(size("_cuts") > 0)
    )
    # Collect once so that later passes and retried tasks all use the same boundaries.
    collected = boundaries.toArrow()
    max_length = pc.max(pc.list_value_length(collected["_cuts"])).as_py()
    return (
        _SliceBoundaries(
            spark.createDataFrame(collected, boundaries.schema), max_length
        )
        if max_length
        else None
    )


def _compute_slice_carry(
    sliced: DataFrame, keys: Sequence[str], folds: Mapping[str, Fold], descending: bool
) -> DataFrame:
    """Return one row per slice with each fold over the preceding slices or the whole group."""
    slice_aggs = sliced.groupBy("_group", *keys, "_slice").agg(
        *(fold.aggregate(fold.value).alias(name) for name, fold in folds.items())
    )
    order = desc("_slice") if descending else asc("_slice")
    window = Window.partitionBy("_group", *keys).orderBy(order)
    carry_exprs = [
        fold.aggregate(col(name))
        .over(
            window.rowsBetween(
                *(UNBOUNDED_FRAME if fold.frame == UNBOUNDED_FRAME else PRECEDING_FRAME)
            )
        )
        .alias(name)
        for name, fold in folds.items()
    ]
    return slice_aggs.select(*keys, "_slice", struct(*carry_exprs).alias("_carry"))


def _merge_carry(name: str, fold: Fold) -> Column:
    partial = col(name)
    carry = col("_carry")[name]
    return (
        coalesce(carry, partial)
        if fold.frame == UNBOUNDED_FRAME
        else fold.merge(partial, carry)
    )

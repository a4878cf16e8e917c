"""Split ordered groups of rows into numbered batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from ringfence.functions.measures import ceil_div, floor_div
from ringfence.operators.running import with_row_number

# A sizing strategy: maps a group's row count to the number of rows in each full batch.
PartSize = Callable[[Column], Column]


def _require_positive(number: int) -> None:
    if number < 1:
        raise ValueError(f"a part size or count must be at least 1, not {number}")


def fixed_size(size: int) -> PartSize:
    """Use batches of `size` rows, with any remainder in a smaller final batch."""
    _require_positive(size)
    return lambda row_count: lit(size)


def at_most_parts(parts: int) -> PartSize:
    """Use a batch size of ceil(rows / `parts`): 25 rows in 10 parts give 8 of 3 and 1 of 1."""
    _require_positive(parts)
    return lambda row_count: ceil_div(row_count, parts)


def target_size(target: int) -> PartSize:
    """Size batches by dividing the rows by max(rows // `target`, 1), rounding up."""
    _require_positive(target)
    return lambda row_count: ceil_div(
        row_count, greatest(floor_div(row_count, target), lit(1))
    )


def batch(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    part_size: PartSize,
) -> DataFrame:
    """Split each group into consecutive, non-empty batches in the given order.

    Adds the 1-based `position` and `part`, and the row counts `group_rows` and `part_rows`.
    """
    sized = with_row_number(df, keys, order).withColumn(
        "_size", part_size(col("group_rows"))
    )
    size = col("_size")
    remaining_rows = col("group_rows") - (col("part") - 1) * size
    return (
        sized.withColumn("part", ceil_div("position", size))
        .withColumn("part_rows", least(size, remaining_rows))
        .drop("_size")
    )

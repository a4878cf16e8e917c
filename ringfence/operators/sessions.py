"""Gap-based sessionization of events per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor

from ringfence.functions.dates import seconds_between, span


def merge_sessions(
    intervals: DataFrame, key: str, gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (first_at, last_at) at most `gap` apart, summing `sum_cols`.

    A single event is a zero-length interval, so new events can be merged with stored sessions.
    Intervals that start in the same time bucket of width `gap` are merged before the shuffle. The
    window therefore holds at most one row per bucket, even for a hot key.
    """
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    elapsed = seconds_between(expr("TIMESTAMP_NTZ '0001-01-01'"), "first_at")
    buckets = intervals.groupBy(key, floor(elapsed / int(gap.total_seconds()))).agg(
        *agg_exprs
    )

    window = Window.partitionBy(key).orderBy("first_at")
    expiry = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + span(gap)
    return (
        buckets.withColumn("_opens", col("first_at") > expiry)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )

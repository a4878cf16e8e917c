"""As-of and interval joins that avoid many-to-many fan-out.

Joining rows to events on a key and then filtering by time produces rows x events pairs per key.
This module instead unions both sides into one timeline per key and computes a running aggregate,
so the work is linear regardless of skew on either side. Null keys and timestamps never match.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from ringfence.functions.dates import span
from ringfence.operators.filters import combine_conditions
from ringfence.operators.running import (
    Fold,
    with_window_aggregates,
    highest,
    lowest,
    total,
)
from ringfence.storage import materialize


@dataclass(frozen=True)
class Events:
    """An event DataFrame with its join `keys`, `time` column and tie-breaking `id` column."""

    rows: DataFrame
    keys: Sequence[str]
    time: str
    id: str


def asof_join(
    df: DataFrame,
    time_col: str,
    events: Events,
    name: str,
    *,
    forward: bool = False,
    strict: bool = False,
    within: timedelta | None = None,
) -> DataFrame:
    """Join each row to the nearest event with the same keys, added as the struct column `name`.

    By default, matches the latest event at or before `time_col`, breaking ties by highest ID. With
    `forward`, matches the earliest at or after it, breaking ties by lowest ID. `strict` excludes
    exact timestamp matches, and `within` sets the maximum time difference. Unmatched rows get null.
    """
    payload = [
        c
        for c in events.rows.columns
        if c not in (*events.keys, events.time, events.id)
    ]
    event = struct(events.time, events.id, *payload)
    nearest = {name: lowest(event) if forward else highest(event)}
    joined = _aggregate_events(
        df, time_col, events, nearest, forward=forward, strict=strict
    )
    if within is None:
        return joined
    time_diff = F.abs(col(name)[events.time] - col(time_col))
    return joined.withColumn(name, when(time_diff <= span(within), col(name)))


def summarize_interval(
    df: DataFrame,
    time_col: str,
    events: Events,
    duration: timedelta,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Summarize the events within `duration` after each row's timestamp, or before it if negative.

    The interval includes its start and excludes its end. Adds the event count as `events` and, for
    each named condition, a struct with the time and ID of the nearest matching event in the
    interval. Input rows must be distinct.
    """
    forward = duration > timedelta(0)
    anchor = col(time_col)
    cutoff = col(time_col) + span(duration)
    make_fold = lowest if forward else highest
    event = struct(events.time, events.id)
    folds = {
        name: make_fold(when(condition, event))
        for name, condition in conditions.items()
    }

    # The event count is the difference between the running counts at the two endpoints.
    endpoints = df.withColumn("_end", explode(array(anchor, cutoff)))
    folds = {"events": total(lit(1)), **folds}
    aggregated = _aggregate_events(
        endpoints, "_end", events, folds, forward=forward, strict=not forward
    )
    signed_count = when(col("_end") == anchor, col("events")).otherwise(-col("events"))

    def get_event_in_interval(name: str) -> Column:
        event_time = col(name)[events.time]
        return when(event_time < cutoff if forward else event_time >= cutoff, col(name))

    return aggregated.groupBy(*df.columns).agg(
        coalesce(F.sum(signed_count), lit(0)).alias("events"),
        *(F.max(get_event_in_interval(name)).alias(name) for name in conditions),
    )


def _aggregate_events(
    df: DataFrame,
    time_col: str,
    events: Events,
    folds: Mapping[str, Fold],
    *,
    forward: bool,
    strict: bool,
) -> DataFrame:
    """For each row, aggregate same-key events up to its timestamp, or from it if `forward`."""
    # On timestamp ties, events must sort before the rows whose aggregates should include them.
    event_side = -1 if forward == strict else 1
    event_values = events.rows.dropna(subset=events.time).select(
        *events.keys,
        col(events.time).alias(time_col),
        lit(event_side).alias("_side"),
        *(fold.value.alias(f"_{name}") for name, fold in folds.items()),
    )
    # A materialized row ID allows rows with the same key and timestamp to be split across tasks.
    timeline = materialize(
        df.withColumn("_side", lit(0))
        .unionByName(event_values, allowMissingColumns=True)
        .withColumn("_serial", monotonically_increasing_id())
    )
    aggregated = with_window_aggregates(
        timeline,
        events.keys,
        [time_col, "_side", "_serial"],
        {name: fold.of(f"_{name}") for name, fold in folds.items()},
        descending=forward,
    )
    can_match = combine_conditions(
        [col(name).isNotNull() for name in (*events.keys, time_col)]
    )
    return aggregated.filter(col("_side") == 0).select(
        *df.columns, *(when(can_match, col(name)).alias(name) for name in folds)
    )

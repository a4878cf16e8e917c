"""Tests for the generic operators against native window functions and brute-force references."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lit

from ringfence.errors import SchemaError
from ringfence.operators import aggregates, batching, columns, filters, joins, running
from ringfence.operators.sessions import merge_sessions
from ringfence.operators.temporal import Events, asof_join, summarize_interval
from tests.support.compare import assert_same_rows
from tests.support.settings import session_settings
from tests.support.tables import time_from_noon, frame


@pytest.fixture
def tiny_slices(spark):
    with session_settings(spark, {running.MIN_SLICE_ROWS_SETTING: "3"}):
        yield


def make_random_events(spark, seed: int, num_rows: int):
    """Generate (id, key, time, value) rows and a DataFrame with a hot key, tied times and nulls."""
    rng = random.Random(seed)
    rows = [
        (
            event_id,
            rng.choice(["hot"] * 6 + [None] * 2 + ["", f"cold{rng.randrange(20)}"]),
            rng.choice([None] + [time_from_noon(hours=rng.randrange(40))] * 15),
            rng.choice([None, rng.randrange(-9, 9)]),
        )
        for event_id in range(num_rows)
    ]
    return rows, frame(
        spark, "id long, key string, time timestamp_ntz, value long", rows
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("descending", [False, True])
def test_sliced_aggregates_match_native_window(spark, tiny_slices, keys, descending):
    _, df = make_random_events(spark, 1, 600)
    window_aggs = {
        f"{agg_fn.__name__}{n}": agg_fn("value", window_frame)
        for agg_fn in (running.total, running.highest, running.lowest)
        for n, window_frame in enumerate(
            [running.CUMULATIVE_FRAME, running.PRECEDING_FRAME, running.UNBOUNDED_FRAME]
        )
    }
    order_cols = [desc(name) if descending else name for name in ("time", "id")]
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    expected_df = df.withColumns(
        {
            name: agg.aggregate(agg.value).over(window.rowsBetween(*agg.frame))
            for name, agg in window_aggs.items()
        }
    )
    actual_df = running.with_window_aggregates(
        df, keys, ["time", "id"], window_aggs, descending=descending
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_finds_nearest_event(spark, tiny_slices, forward, strict):
    (left_rows, df), (event_rows, events_df) = make_random_events(
        spark, 2, 200
    ), make_random_events(spark, 3, 90)
    tolerance = timedelta(hours=2)

    def find_nearest_event(key, time):
        candidates = [
            (event_time, event_id, value)
            for event_id, event_key, event_time, value in event_rows
            if None not in (key, time, event_time)
            and event_key == key
            and abs(event_time - time) <= tolerance
            if (event_time != time if strict else True)
            and (event_time >= time if forward else event_time <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None, None))

    duplicated_events = Events(events_df.union(events_df), ["key"], "time", "id")
    joined_df = asof_join(
        df,
        "time",
        duplicated_events,
        "near",
        forward=forward,
        strict=strict,
        within=tolerance,
    )
    expected = [(*row, *find_nearest_event(row[1], row[2])) for row in left_rows]
    assert_same_rows(joined_df.select(*df.columns, "near.*").collect(), expected)


@pytest.mark.parametrize("hours", [3, -3])
def test_interval_summary_matches_brute_force(spark, tiny_slices, hours):
    (left_rows, df), (event_rows, events_df) = make_random_events(
        spark, 4, 200
    ), make_random_events(spark, 5, 200)
    duration = timedelta(hours=hours)

    def summarize_events(key, time):
        interval_events = [
            (event_time, event_id, value)
            for event_id, event_key, event_time, value in event_rows
            if None not in (key, time, event_time) and event_key == key
            if min(time, time + duration) <= event_time < max(time, time + duration)
        ]
        positive_events = [
            event[:2] for event in interval_events if (event[2] or 0) > 0
        ]
        return len(interval_events), *(min if hours > 0 else max)(
            positive_events, default=(None, None)
        )

    actual_df = summarize_interval(
        df,
        "time",
        Events(events_df, ["key"], "time", "id"),
        duration,
        {"near": col("value") > 0},
    )
    expected = [(row[0], *summarize_events(row[1], row[2])) for row in left_rows]
    assert_same_rows(actual_df.select("id", "events", "near.*").collect(), expected)


def test_sessions_merge_when_nested_or_exactly_max_gap_apart(spark):
    epsilon = timedelta.resolution
    intervals = [
        (time_from_noon(), time_from_noon(hours=3)),
        (time_from_noon(hours=1), time_from_noon(hours=1)),
        (time_from_noon(hours=3.5), time_from_noon(hours=3.5)),
        (time_from_noon(hours=4) + epsilon, time_from_noon(hours=4) + epsilon),
    ]
    schema = "key string, first_at timestamp_ntz, last_at timestamp_ntz, n long"
    sessions_df = frame(
        spark,
        schema,
        [("a", *interval, 1) for interval in intervals] + [("b", *intervals[1], 1)],
    )
    assert_same_rows(
        merge_sessions(sessions_df, "key", timedelta(minutes=30), ["n"]).collect(),
        [
            ("a", time_from_noon(), time_from_noon(hours=3.5), 3),
            ("a", *intervals[3], 1),
            ("b", *intervals[1], 1),
        ],
    )


@pytest.mark.parametrize(
    "part_size, sizes",
    [
        (batching.fixed_size(500), {1201: [500, 500, 201], 500: [500], 1: [1]}),
        (batching.at_most_parts(10), {25: [3] * 8 + [1], 3: [1, 1, 1], 20: [2] * 10}),
        (batching.at_most_parts(4), {10: [3, 3, 3, 1]}),
        (
            batching.target_size(400),
            {1000: [500, 500], 799: [799], 399: [399], 801: [401, 400]},
        ),
    ],
)
def test_batch_assigns_each_row_once_in_order(spark, tiny_slices, part_size, sizes):
    lists_df = frame(
        spark, "list int, id long", [(n, 7 * i) for n in sizes for i in range(n)]
    )
    expected = []
    for total, part_sizes in sizes.items():
        assignments = [
            (part, row_count)
            for part, row_count in enumerate(part_sizes, 1)
            for _ in range(row_count)
        ]
        expected += [
            (total, 7 * i, i + 1, total, *assignment)
            for i, assignment in enumerate(assignments)
        ]
    assert_same_rows(
        batching.batch(lists_df, ["list"], ["id"], part_size).collect(), expected
    )


def test_fixed_size_rejects_zero():
    with pytest.raises(ValueError):
        batching.fixed_size(0)


def test_membership_ignores_nulls_and_duplicates(spark):
    contacts_df = frame(
        spark,
        "phone string, email string",
        [("1", "a"), ("1", "b"), ("2", None), (None, "c")],
    )
    lookups = {
        "barred": frame(spark, "phone string", [("2",), ("2",), (None,)]),
        "bought": frame(
            spark, "phone string, email string", [("1", "a"), ("1", "a"), ("2", None)]
        ),
    }
    flagged_df = joins.flag_membership(contacts_df, lookups)
    assert_same_rows(
        flagged_df.collect(),
        [
            ("1", "a", False, True),
            ("1", "b", False, False),
            ("2", None, True, False),
            (None, "c", False, False),
        ],
    )
    expected = [("1", "b"), (None, "c")]
    assert_same_rows(
        joins.exclude_listed_rows(contacts_df, lookups).collect(), expected
    )
    assert_same_rows(
        filters.filter_flags(flagged_df, reject=list(lookups)).collect(), expected
    )


def test_diff_snapshots_uses_null_safe_equality(spark):
    old_df = frame(spark, "key int, value string", [(1, None), (2, None), (3, "gone")])
    new_df = frame(spark, "key int, value string", [(1, None), (2, "set"), (4, None)])
    assert_same_rows(
        joins.diff_snapshots(old_df, new_df, ["key"]).collect(),
        [
            (1, None, "keep"),
            (2, "set", "update"),
            (3, "gone", "delete"),
            (4, None, "insert"),
        ],
    )


def test_key_diagnostics_count_null_as_one_value(spark):
    keys_df = frame(spark, "copy string", [("a",), ("a",), (None,), (None,), (" ",)])
    assert aggregates.key_diagnostics(keys_df, "copy").first() == (5, 2, 1, 2)
    assert aggregates.key_diagnostics(keys_df.limit(0), "copy").first() == (0, 0, 0, 0)


def test_shares_are_null_when_weights_sum_to_zero(spark):
    lines_df = frame(
        spark, "id int, price int", [(1, 30), (1, 70), (1, None), (2, 5), (2, -5)]
    )
    shares = aggregates.with_share(lines_df, "id", "price").select("share").collect()
    assert Counter(share for (share,) in shares) == {0.3: 1, 0.7: 1, None: 3}


def test_columns_are_matched_ignoring_case_and_spaces(spark):
    sheet_df = frame(spark, "` Phone_1 ` string, Extra string", [("1", "x")])
    assert columns.map_columns(sheet_df, {"PHONE_1": "phone"}).columns == [
        "phone",
        "extra",
    ]
    assert columns.map_columns(
        sheet_df, {"phone_1": "phone"}, keep_others=False
    ).columns == ["phone"]
    assert columns.normalize_headers(sheet_df, drop=["EXTRA", "absent"]).columns == [
        "phone_1"
    ]
    with pytest.raises(SchemaError, match="no column email"):
        columns.map_columns(sheet_df, {"email": "email"})
    with pytest.raises(SchemaError, match="several columns"):
        columns.normalize_headers(sheet_df.withColumn("extra ", lit(1)))


@pytest.mark.parametrize(
    "segment, kept",
    [
        (filters.Segment(), [1, 2, 3, 4]),
        (filters.Segment(areas="NUTRIÇÃO"), [1]),
        (filters.Segment(areas=["nutrição", "nutricao"], types="b"), [2]),
        (filters.Segment(areas=[]), []),
        (filters.Segment(programs="proenf"), [1]),
        (filters.Segment(program_pattern="proenf|ÓC"), [1, 2, 3]),
    ],
)
def test_segments_ignore_case_but_not_accents_or_spaces(spark, segment, kept):
    leads = frame(
        spark,
        "id int, area string, type string, program string",
        [
            (1, "Nutrição", "A", "PROENF"),
            (2, "Nutricao", "B", "PROENF/TI"),
            (3, "Nutrição ", "B", "proendócrino"),
            (4, None, None, None),
        ],
    )
    assert [row.id for row in filters.filter_segment(leads, segment).collect()] == kept


@pytest.mark.parametrize(
    "cap, inclusive, kept", [(10, True, 3), (10, False, 2), (None, False, 4)]
)
def test_contact_cap_treats_null_count_as_zero(spark, cap, inclusive, kept):
    contacts_df = frame(spark, "sent int", [(None,), (9,), (10,), (11,)])
    assert (
        filters.filter_contact_cap(
            contacts_df, "sent", cap, inclusive=inclusive
        ).count()
        == kept
    )

"""Tests for per-batch I/O cost and edge-case row handling in streaming jobs."""

from datetime import date

from ringfence.sources.tables import Tables
from ringfence.streaming.ingest import CallIngest
from ringfence.streaming.ledger import Ledger
from ringfence.streaming.patterns import MissedCallChats, RedialSessions
from tests.support.compare import assert_same_rows
from tests.support.settings import session_settings
from tests.support.tables import (
    NOON,
    PHONE,
    time_from_noon,
    make_call,
    frame,
    mobile,
    table,
    make_ticket,
)
from tests.support.work import counting_work

DAY = NOON.date()


def store(job, batch_id: int, *inputs):
    """Process one micro-batch, given a list of rows per input, and return its I/O metrics."""
    input_dfs = (
        table(job.spark, name, rows)
        for name, rows in zip(job.inputs, inputs, strict=True)
    )
    with counting_work(job.spark) as metrics:
        job.store(job.prepare(*input_dfs), batch_id)
    return metrics


def test_ledger_deduplicates_and_returns_new_rows_with_their_dates(spark, tmp_path):
    schema = "id long, day date"
    ledger = Ledger(spark, str(tmp_path), schema)
    initial_rows = [
        (1, DAY),
        (2, None),
        (3, date(1, 1, 1)),
        (4, date(1582, 10, 10)),
        (None, DAY),
    ]
    later_rows = [(5, date.max), (None, DAY)]
    batches = [
        (initial_rows * 2, initial_rows),
        ([], []),
        (initial_rows + later_rows, later_rows),
    ]
    for batch_id, (rows, expected) in enumerate(batches):
        new_df, days = ledger.admit(frame(spark, schema, rows), ["id"], batch_id)
        assert_same_rows(new_df.collect(), expected)
        assert days == {day for _, day in expected}


def test_ledger_splits_only_large_partitions_into_multiple_files(spark, tmp_path):
    day_expr = "if(id % 5000 = 0, DATE '2026-05-01', DATE '2026-05-03') AS day"
    df = spark.range(40_000, numPartitions=4).selectExpr("id", day_expr)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        Ledger(spark, str(tmp_path), "id long, day date").append(df, 0)
    small_partition_files, large_partition_files = (
        list(tmp_path.glob(f"day=2026-05-0{n}/*/*.parquet")) for n in (1, 3)
    )
    assert len(small_partition_files) == 1 < len(large_partition_files)


def test_ledger_writes_small_partitions_in_parallel(spark, tmp_path):
    df = spark.range(40).selectExpr("id", "DATE '2026-05-01' + int(id) AS day")
    Ledger(spark, str(tmp_path), "id long, day date").append(df, 0)
    task_ids = {file.name.split("-")[1] for file in tmp_path.glob("day=*/*/*.parquet")}
    assert len(task_ids) >= min(2, spark.sparkContext.defaultParallelism)


def test_redial_sessions_do_not_rescan_batch_for_count_or_dates(spark, tmp_path):
    job = RedialSessions(Tables(spark), str(tmp_path))
    num_calls = 100
    first_batch, second_batch = (
        [
            make_call(
                mobile(n), time_from_noon(hours=hour), call_id=hour * num_calls + n
            )
            for n in range(num_calls)
        ]
        for hour in (0, 1)
    )
    # Calls are read for their ledger and sessionization; sessions for their ledger and the table.
    assert store(job, 0, first_batch)["read"] == 4 * num_calls
    # Later batches also join IDs and phone numbers against stored state.
    assert store(job, 1, second_batch)["read"] == 8 * num_calls
    assert job.result().count() == 2 * num_calls


def test_redial_sessions_handle_duplicates_empty_batches_and_missing_values(
    spark, tmp_path
):
    job = RedialSessions(Tables(spark), str(tmp_path))
    invalid_calls = [
        make_call(None, call_id=1),
        make_call("", call_id=2),
        make_call(start=None, call_id=3),
    ]
    valid_call = make_call(wrap=None, call_id=4)
    later_call = make_call(start=time_from_noon(minutes=30), wrap=5, call_id=5)
    for batch_id, rows in enumerate(
        [
            invalid_calls,
            [valid_call, valid_call],
            [],
            [valid_call],
            [later_call, valid_call, *invalid_calls],
        ]
    ):
        store(job, batch_id, rows)
    assert job.result().collect() == [(PHONE, NOON, time_from_noon(minutes=30), 2, 1)]


def test_timeline_excludes_missed_calls_without_nearby_ticket(spark, tmp_path):
    job = MissedCallChats(Tables(spark), str(tmp_path))
    num_calls = 200
    other_phone_calls = [
        make_call(mobile(n + 2), time_from_noon(hours=-1), call_id=n)
        for n in range(num_calls // 2)
    ]
    other_day_calls = [
        make_call(start=time_from_noon(days=-2), call_id=n)
        for n in range(num_calls // 2, num_calls)
    ]
    missed_call = make_call(start=time_from_noon(hours=-1), call_id=num_calls)
    metrics = store(
        job,
        0,
        [*other_phone_calls, *other_day_calls, missed_call],
        [make_ticket(ticket_id=1)],
    )
    # Unmatched calls are written once for deduplication and once to the ledger.
    assert metrics["written"] < 3 * num_calls
    assert metrics["read"] < 4 * num_calls
    assert job.result().collect() == [
        (1, PHONE, 1, num_calls, time_from_noon(hours=-1))
    ]


def test_missed_call_chats_handle_duplicates_empty_batches_and_missing_values(
    spark, tmp_path
):
    job = MissedCallChats(Tables(spark), str(tmp_path))
    invalid_calls = [
        make_call(None, call_id=7),
        make_call("", call_id=8),
        make_call(start=None, call_id=9),
    ]
    invalid_tickets = [
        make_ticket(phonenumber_clean=None, ticket_id=8),
        make_ticket(start=None, ticket_id=9),
    ]
    previous_day_call = make_call(start=time_from_noon(hours=-24), wrap=None, call_id=1)
    ticket = make_ticket(ticket_id=1)
    late_call = make_call(start=time_from_noon(hours=-13), call_id=2)
    store(
        job, 0, [previous_day_call, previous_day_call, *invalid_calls], invalid_tickets
    )
    store(job, 1, [], [])
    store(job, 2, [], [ticket, ticket])
    assert job.result().collect() == [(1, PHONE, 1, 1, time_from_noon(hours=-24))]
    store(
        job,
        3,
        [late_call, previous_day_call, *invalid_calls],
        [ticket, *invalid_tickets],
    )
    assert job.result().collect() == [(1, PHONE, 2, 2, time_from_noon(hours=-13))]


def test_ingest_classifies_new_calls_for_both_tables_in_one_pass(spark, tmp_path):
    job = CallIngest(Tables(spark), str(tmp_path))
    num_calls = 100
    first_batch, second_batch = (
        [make_call(call_id=start_id + n) for n in range(num_calls)]
        for start_id in (0, num_calls)
    )
    # The batch is read for classification, then the resulting IDs are read for the ledger.
    assert store(job, 0, first_batch)["read"] == 2 * num_calls
    # Later batches also read the day's existing IDs. Only the batch, table and ledger are written.
    metrics = store(job, 1, second_batch)
    assert metrics["read"] == metrics["written"] == 3 * num_calls


def test_ingest_preserves_output_layout_across_invalid_empty_and_replayed_batches(
    spark, tmp_path
):
    job = CallIngest(Tables(spark), str(tmp_path))
    invalid_calls = [
        make_call(None, call_id=1),
        make_call("", call_id=2),
        make_call(start=None, call_id=3),
    ]
    valid_call = make_call(wrap=None, call_id=4)
    for batch_id, rows in [
        (0, invalid_calls * 2),
        (1, []),
        (2, [valid_call, valid_call, *invalid_calls]),
        (2, [valid_call]),
        (3, [valid_call]),
    ]:
        store(job, batch_id, rows)
    expected_verdicts = ["bad_phone", "bad_phone", "no_start", "accepted"]
    assert_same_rows(
        job.result().select("call_id", "verdict").collect(),
        enumerate(expected_verdicts, 1),
    )
    assert job.accepted.batches() == job.quarantine.batches() == [0, 1, 2, 3]
    expected_columns = [
        *table(spark, "calls", []).columns,
        "phone",
        "call_date",
        "verdict",
        "batch",
    ]
    assert spark.read.parquet(f"{tmp_path}/quarantine").columns == expected_columns
    assert spark.read.parquet(f"{tmp_path}/accepted").columns == [
        *expected_columns,
        "month",
    ]

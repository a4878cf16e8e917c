"""Streaming job tests for late data, duplicates, restarts and batch replay."""

import random
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ringfence.catalog import STREAM_JOBS
from ringfence.sinks.stored_tables import KeyedTable
from ringfence.sources.tables import Tables, read_stream
from ringfence.streaming.ingest import CallIngest, InFlight
from ringfence.streaming.job import STATE_STORE_SETTINGS
from ringfence.streaming.patterns import MissedCallChats, RedialSessions
from ringfence.streaming.phones import CallCapAlerts, CallScore, LastContact
from ringfence.streaming.ranking import running_bottom_n
from ringfence.streaming.reports import ChannelRevenue, DialerHourly
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    NOON,
    PHONE,
    make_arrow_table,
    time_from_noon,
    make_call,
    mobile,
    table,
    make_ticket,
    make_upload,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that runs a job over successive input batches, restarting it for each.

    The job crashes twice on the last batch: once before its keyed table is updated, and once after
    all output is written but before Spark commits the batch. The final restart replays that batch.
    """

    def crash(*_):
        raise RuntimeError("crash made up for the test")

    def run_job(job_type, *input_batches, **static_tables):
        lookups = Tables(
            spark,
            **{name: table(spark, name, rows) for name, rows in static_tables.items()},
        )

        class CrashingJob(job_type):
            def store(self, batch, batch_id):
                super().store(batch, batch_id)
                crash()

        def run_once(job_cls):
            job = job_cls(lookups, f"{tmp_path}/out")
            streams = [
                read_stream(spark, name, f"{tmp_path}/{name}") for name in job.inputs
            ]
            job.start(*streams).awaitTermination()
            return job

        for name in job_type.inputs:
            (tmp_path / name).mkdir()
        for batch_no, input_batch in enumerate(input_batches, 1):
            for name, rows in input_batch.items():
                pq.write_table(
                    make_arrow_table(name, rows),
                    tmp_path / name / f"{batch_no}.parquet",
                )
            if batch_no < len(input_batches):
                run_once(job_type)
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "apply", crash)
            with pytest.raises(StreamingQueryException, match="crash made up"):
                run_once(CrashingJob)
        with pytest.raises(StreamingQueryException, match="crash made up"):
            run_once(CrashingJob)
        return run_once(job_type)

    return run_job


def test_each_call_is_accepted_or_quarantined_once(spark, deliver, tmp_path):
    old_call = make_call(start=datetime(2025, 3, 1), call_id=1)
    null_start_call = make_call(start=None, call_id=2)
    later_calls = [
        make_call("123", call_id=3),
        make_call(campaign_id=None, call_id=4),
        make_call(end_agent_date=time_from_noon(seconds=-1), call_id=5),
        *[make_call(wrap=None, call_id=6)] * 2,
    ]
    job = deliver(
        CallIngest,
        {"calls": [old_call, null_start_call]},
        {"calls": [*later_calls, old_call, null_start_call]},
    )
    verdicts = [
        "accepted",
        "no_start",
        "bad_phone",
        "no_campaign",
        "bad_times",
        "accepted",
    ]
    assert_same_rows(
        job.result().select("call_id", "verdict").collect(), enumerate(verdicts, 1)
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/out/accepted").select(
        "month", "disposition_nivel_1"
    )
    assert_same_rows(
        accepted_df.collect(), [(date(2025, 3, 1), "Busy"), (date(2026, 5, 1), "Busy")]
    )


def test_late_call_updates_its_hourly_aggregate(deliver):
    initial_calls = [
        make_call(wrap=5, call_id=1),
        make_call(start=time_from_noon(days=9), call_id=2),
    ]
    late_calls = [
        make_call(start=time_from_noon(minutes=59), wrap=None, call_id=3),
        initial_calls[0],
    ]
    job = deliver(
        DialerHourly,
        {"calls": initial_calls},
        {"calls": [make_call(campaign_id=1)]},
        {"calls": late_calls},
    )
    assert_same_rows(
        job.result().collect(),
        [(1605, NOON, 2, 1, 50.0), (1605, time_from_noon(days=9), 1, 0, 0.0)],
    )


def test_out_of_order_contact_does_not_overwrite_newer_contact(spark, deliver):
    job = deliver(
        LastContact,
        {"chat_tickets": [make_ticket(mobile(n), ticket_id=n + 90) for n in (1, 2)]},
        {
            "calls": [
                make_call(mobile(1), time_from_noon(days=-1), wrap=5),
                make_call(mobile(2), outcome=None, wrap=5),
            ]
        },
    )
    assert_same_rows(
        job.result().collect(),
        [
            (mobile(1), "chat", 91, NOON, "Em negociacao"),
            (mobile(2), "call", 2, NOON, None),
        ],
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_phone_is_unsuppressed_when_score_recovers(deliver):
    failed_calls = [
        make_call(start=time_from_noon(hours=n), outcome="NoAnswer", call_id=n)
        for n in range(7)
    ]
    later_calls = [
        make_call(start=time_from_noon(days=1), call_id=n) for n in range(10, 14)
    ]
    stale_call = make_call(start=time_from_noon(days=-9), outcome="Recusa", call_id=99)
    batches = [
        {"calls": rows}
        for rows in (
            failed_calls,
            [*later_calls, *failed_calls, stale_call],
            later_calls,
        )
    ]
    job = deliver(CallScore, *batches)
    assert job.changes(2).collect() == []
    assert job.changes(0).collect() == [(PHONE, 7, 6, 7, False, True)]
    assert (
        job.changes(1).collect()
        == job.result().collect()
        == [(PHONE, 10, 13, 6, False, False)]
    )


def test_running_bottom_n_isolates_keys_in_sharded_state(spark, tmp_path):
    rng = random.Random(5)
    rows_by_key = defaultdict(list)
    results = {}
    (tmp_path / "in").mkdir()
    stream_df = spark.readStream.schema("key string, a long, b long").parquet(
        f"{tmp_path}/in"
    )
    writer = (
        running_bottom_n(stream_df, "key", [stream_df.a, stream_df.b], 3, shards=4)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{tmp_path}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(
            lambda batch_df, batch_id: results.update({batch_id: batch_df.collect()})
        )
    )

    def get_bottom_n(key: str | None) -> list[list[int]]:
        return [list(row) for row in sorted(set(rows_by_key[key]))[:3]]

    for batch_id in range(3):
        keys = [None, *map(str, rng.sample(range(60), 30))]
        before = {key: get_bottom_n(key) for key in keys}
        values = [-(2**63), -1, 0, 1, 256, 2**63 - 1]
        rows = [
            {"key": key, "a": rng.choice(values), "b": rng.randint(0, 1)}
            for key in keys * 4
        ]
        for row in rows:
            rows_by_key[row["key"]].append((row["a"], row["b"]))
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / "in" / f"{batch_id}.parquet"
        )
        query = writer.start()
        query.awaitTermination()
        expected = [
            (key, len(rows_by_key[key]), before[key], get_bottom_n(key)) for key in keys
        ]
        assert_same_rows(results[batch_id], expected)
        assert query.lastProgress.stateOperators[0].numRowsUpdated == 4


def test_late_call_updates_existing_cap_alert(deliver):
    calls = [make_call(start=time_from_noon(hours=n), call_id=n) for n in range(1, 14)]
    calls_at_cap = [make_call(mobile(2), call_id=100 + n) for n in range(10)]
    late_calls = [
        make_call(f"55{PHONE}", time_from_noon(days=-1), call_id=50),
        calls[-1],
        calls_at_cap[0],
    ]
    job = deliver(CallCapAlerts, {"calls": calls + calls_at_cap}, {"calls": late_calls})
    assert job.table.read(up_to=0).collect() == [
        (PHONE, 13, 11, 1605, time_from_noon(hours=11))
    ]
    assert job.result().collect() == [(PHONE, 14, 10, 1605, time_from_noon(hours=10))]


def test_late_call_extends_or_merges_sessions(deliver):
    initial_calls = [
        make_call(start=time_from_noon(minutes=m), call_id=m) for m in (0, 60, 91)
    ]
    late_calls = [
        make_call(start=time_from_noon(minutes=30), wrap=5, call_id=30),
        make_call(start=time_from_noon(minutes=-5), call_id=5),
    ]
    job = deliver(
        RedialSessions, {"calls": initial_calls}, {"calls": late_calls + initial_calls}
    )
    assert_same_rows(
        job.result().drop("phone").collect(),
        [
            (time_from_noon(minutes=-5), time_from_noon(minutes=60), 4, 1),
            (time_from_noon(minutes=91), time_from_noon(minutes=91), 1, 0),
        ],
    )


def test_session_spans_midnight(deliver):
    before = time_from_noon(hours=11, minutes=45)
    after = time_from_noon(hours=12, minutes=15)
    initial_calls = [
        make_call(start=before, call_id=1),
        make_call(start=time_from_noon(days=-30), call_id=2),
    ]
    batches = [
        {"calls": rows}
        for rows in (initial_calls, initial_calls, [make_call(start=after, call_id=3)])
    ]
    assert_same_rows(
        deliver(RedialSessions, *batches).result().drop("phone").collect(),
        [
            (before, after, 2, 0),
            (time_from_noon(days=-30), time_from_noon(days=-30), 1, 0),
        ],
    )


def test_missed_call_matches_chat_regardless_of_arrival_order(deliver):
    missed_call = make_call(start=time_from_noon(hours=-1), call_id=1)
    late_calls = [
        missed_call,
        make_call(start=time_from_noon(hours=-24), wrap=None, call_id=2),
        make_call(start=time_from_noon(hours=-24, seconds=-1), call_id=3),
        make_call(start=NOON, call_id=4),
        make_call(start=time_from_noon(minutes=-1), wrap=5, call_id=5),
    ]
    job = deliver(
        MissedCallChats,
        {
            "calls": [missed_call, make_call(mobile(2), call_id=6)],
            "chat_tickets": [make_ticket(ticket_id=1)],
        },
        {
            "calls": late_calls,
            "chat_tickets": [
                make_ticket(mobile(2), time_from_noon(hours=20), ticket_id=2)
            ],
        },
    )
    assert_same_rows(
        job.result().collect(),
        [(1, PHONE, 2, 1, time_from_noon(hours=-1)), (2, mobile(2), 1, 6, NOON)],
    )


def test_in_flight_ingest_skips_unreadable_and_duplicate_files(deliver):
    first_upload = make_upload("_a.csv", f"Fone_1\n{PHONE}\n55{PHONE}\n".encode())
    second_upload = {
        **make_upload("b.txt", f"x,Fone_1\n,{PHONE}".encode()),
        "modified_at": time_from_noon(days=-1),
    }
    later_uploads = [make_upload("cut.xlsx", b""), second_upload, first_upload]
    job = deliver(
        InFlight, {"mailing_files": [first_upload]}, {"mailing_files": later_uploads}
    )
    assert job.result().collect() == [(PHONE, 3, 2, time_from_noon(days=-1), NOON)]
    assert [row.path for row in job.problems.read().collect()] == ["upload/cut.xlsx"]


def test_daily_revenue_includes_late_orders_and_ignores_duplicates(deliver):
    def make_order(order_id, total, buyer=1):
        timestamp = datetime(2026, 5, 2, 1)
        return {
            "compraid": order_id,
            "clienteid": buyer,
            "ambiente": "P",
            "datahora": timestamp,
            "valortotal": total,
        }

    job = deliver(
        ChannelRevenue,
        {
            "purchases": [
                make_order(1, Decimal(10)),
                make_order(2, Decimal(99), buyer=2),
            ]
        },
        {
            "purchases": [
                make_order(3, Decimal("-0.5")),
                make_order(4, None),
                make_order(1, Decimal(10)),
            ]
        },
        buyers=[{"nome": "Ana"}, {"nome": "Conta TESTE"}],
    )
    assert job.result().collect() == [
        (date(2026, 5, 1), "eCommerce", 3, Decimal("9.50"))
    ]


@pytest.mark.parametrize("job_type", STREAM_JOBS.values(), ids=STREAM_JOBS)
def test_batch_does_not_read_files_from_unrelated_batches(spark, tmp_path, job_type):
    job = job_type(
        Tables(spark, buyers=table(spark, "buyers", [{"nome": "Ana"}])), f"{tmp_path}/o"
    )

    def run_batch(n: int) -> None:
        phone = mobile(n)
        event_time = time_from_noon(days=3 * n)
        rows_by_table = {
            "calls": [
                make_call(phone, event_time, wrap=k % 2, call_id=100 * n + k)
                for k in range(11)
            ],
            "chat_tickets": [
                make_ticket(phone, time_from_noon(days=3 * n, hours=1), ticket_id=n)
            ],
            "mailing_files": [make_upload(f"{n}.csv", f"Fone_1\n{phone}".encode())],
            "purchases": [
                {"compraid": n, "clienteid": 1, "ambiente": "P", "datahora": event_time}
            ],
        }
        for name in job.inputs:
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows_by_table[name]),
                tmp_path / name / f"{n}.parquet",
            )
        streams = [
            read_stream(spark, name, f"{tmp_path}/{name}") for name in job.inputs
        ]
        job.start(*streams).awaitTermination()

    run_batch(0)
    initial_count = job.result().count()
    original_files = {
        path: path.read_bytes() for path in tmp_path.glob("o/**/*.parquet")
    }
    for path, content in original_files.items():
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(bytes(len(content)))
    run_batch(1)
    for path, content in original_files.items():
        path.write_bytes(content)
    assert job.result().count() == 2 * initial_count > 0

"""Streaming detection of temporal patterns: redial sessions and chats that follow a missed call."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_sub, desc, explode, lit

from ringfence.functions.dates import day_of, span
from ringfence.operators.joins import diff_snapshots, join_lookup
from ringfence.operators.ranking import first_per_key
from ringfence.operators.sessions import merge_sessions
from ringfence.operators.temporal import Events, summarize_interval
from ringfence.plans.events import (
    CALL_CHANNEL,
    CHAT_CHANNEL,
    build_contact_events,
    filter_by_phones,
    get_timestamped_calls,
)
from ringfence.storage import materialize
from ringfence.streaming.job import UpsertJob

REDIAL_SESSION_GAP = timedelta(minutes=30)
ONE_DAY = timedelta(days=1)


class RedialSessions(UpsertJob):
    """Sessionize each phone's calls with a maximum gap of 30 minutes to detect excessive redialing.

    A late call may extend a stored session or merge two, and the superseded sessions are deleted.
    The ledger partitions sessions by the last day on which a call can still extend them, so a batch
    does not read the sessions that closed before its first call.
    """

    keys = ("phone", "first_at")
    schema = "phone string, first_at timestamp_ntz, last_at timestamp_ntz, attempts long, answers long"

    def prepare(self, calls: DataFrame) -> DataFrame:
        day = day_of("start_agent_date").alias("day")
        return get_timestamped_calls(calls).select(
            "call_id", "phone", "start_agent_date", "answered", day
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_calls, days = self.ledger("call_id long, day date").admit(
            batch_df, ["call_id"], batch_id
        )
        single_call_sessions = new_calls.select(
            "phone",
            col("start_agent_date").alias("first_at"),
            col("start_agent_date").alias("last_at"),
            lit(1).alias("attempts"),
            col("answered").cast("int").alias("answers"),
        )
        ledger = self.ledger(f"{self.schema}, change string, day date", "sessions")
        first_day = min(days, default=date.max)
        ledger_keys = [*self.keys, "day"]
        history = ledger.read(
            (day for day in ledger.days() if day >= first_day), before=batch_id
        )
        latest_versions = first_per_key(
            filter_by_phones(history, new_calls), ledger_keys, [desc("batch")]
        )
        is_deleted = col("change") == "delete"
        stored_sessions = latest_versions.filter(~is_deleted).drop("change", "batch")

        intervals = stored_sessions.drop("day").unionByName(single_call_sessions)
        sessions = merge_sessions(
            intervals, "phone", REDIAL_SESSION_GAP, ["attempts", "answers"]
        )
        sessions = sessions.withColumn(
            "day", day_of(col("last_at") + span(REDIAL_SESSION_GAP))
        )
        session_diff = diff_snapshots(stored_sessions, sessions, ledger_keys)
        changes = materialize(session_diff.filter(col("change") != "keep"))
        ledger.append(changes, batch_id)
        # A session that moves to a later day is deleted from its old partition, but not the table.
        self.table.apply(first_per_key(changes, self.keys, [is_deleted]), batch_id)


class MissedCallChats(UpsertJob):
    """Find tickets opened within one day after an unanswered call to the same phone.

    Calls and tickets may arrive out of order, so each batch recomputes the tickets it could affect:
    those for the same phones, on the same day or the next.
    """

    inputs = ("calls", "chat_tickets")
    keys = ("ticket_id",)
    schema = (
        "ticket_id long, phone string, missed_calls long, last_call_id long, "
        "last_call_at timestamp_ntz"
    )

    def prepare(self, calls: DataFrame, tickets: DataFrame) -> DataFrame:
        events = build_contact_events(calls, tickets)
        return events.filter(
            (col("channel") == CHAT_CHANNEL) | ~col("answered")
        ).select(
            "channel",
            "event_id",
            "phone",
            "contact_at",
            day_of("contact_at").alias("day"),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger = self.ledger(batch_df.schema.toDDL())
        new_events, days = ledger.admit(batch_df, ["channel", "event_id"], batch_id)
        ticket_days = {day + n * ONE_DAY for day in days for n in (0, 1)}
        call_days = {day - n * ONE_DAY for day in ticket_days for n in (0, 1)}
        stored_events = ledger.read(call_days, before=batch_id).drop("batch")
        is_ticket = (col("channel") == CHAT_CHANNEL) & col("day").isin(*ticket_days)
        affected_tickets = filter_by_phones(stored_events.filter(is_ticket), new_events)
        tickets = materialize(
            new_events.filter(is_ticket).unionByName(affected_tickets)
        )

        # The timeline is scanned repeatedly, so keep only calls on a ticket's day or the day before.
        lookback_day = explode(array("day", date_sub("day", 1))).alias("day")
        lookback_keys = tickets.select("phone", lookback_day).distinct()
        calls = new_events.unionByName(stored_events).filter(
            col("channel") == CALL_CHANNEL
        )
        missed_calls = join_lookup(calls, lookback_keys, ["phone", "day"], "left_semi")
        ticket_call_stats = summarize_interval(
            tickets.select("phone", "contact_at", "event_id"),
            "contact_at",
            Events(missed_calls, ["phone"], "contact_at", "event_id"),
            -ONE_DAY,
            {"call": lit(True)},
        )
        matches = ticket_call_stats.filter(col("events") > 0).select(
            col("event_id").alias("ticket_id"),
            "phone",
            col("events").alias("missed_calls"),
            col("call.event_id").alias("last_call_id"),
            col("call.contact_at").alias("last_call_at"),
        )
        self.table.apply(matches, batch_id)

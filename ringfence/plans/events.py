"""Call and chat event transformations shared by several jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ringfence.functions import phones
from ringfence.functions.measures import is_answered
from ringfence.operators.joins import join_lookup
from ringfence.operators.temporal import Events

CALL_CHANNEL = "call"
CHAT_CHANNEL = "chat"


def get_dialed_calls(calls: DataFrame) -> DataFrame:
    """Return calls whose number contains a digit, adding canonical `phone` and `answered`."""
    return calls.filter(phones.has_digit("phone_number")).withColumns(
        {"phone": phones.canonical("phone_number"), "answered": is_answered()}
    )


def get_timestamped_calls(calls: DataFrame) -> DataFrame:
    """Return dialed calls with a non-null start time."""
    return get_dialed_calls(calls.filter(col("start_agent_date").isNotNull()))


def deduplicate_calls(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `call_id` and the given columns, dropping duplicate rows.

    Rows with the same ID are exact duplicates, so a distinct over only the required columns is
    enough, and it removes duplicates before the shuffle.
    """
    return calls.select("call_id", *columns).distinct()


def filter_by_phones(df: DataFrame, contacts: DataFrame) -> DataFrame:
    """Keep rows whose `phone` is in `contacts`, to reduce an event log before sorting."""
    return join_lookup(df, contacts.select("phone").distinct(), ["phone"], "left_semi")


def to_call_events(calls: DataFrame) -> Events:
    """Wrap calls as `Events` for lookups by phone and start time."""
    return Events(calls, ["phone"], "start_agent_date", "call_id")


def build_contact_events(calls: DataFrame, tickets: DataFrame) -> DataFrame:
    """Union calls and chats that have a phone and a start time, without deduplicating.

    Columns: phone, channel, event_id, contact_at, outcome, answered. Chats always count as answered.
    """
    call_events = get_timestamped_calls(calls).select(
        "phone",
        lit(CALL_CHANNEL).alias("channel"),
        col("call_id").alias("event_id"),
        col("start_agent_date").alias("contact_at"),
        col("disposition_nivel_1").alias("outcome"),
        "answered",
    )
    is_valid_ticket = (
        phones.has_digit("phonenumber_clean") & col("started_date").isNotNull()
    )
    chat_events = tickets.filter(is_valid_ticket).select(
        phones.canonical("phonenumber_clean").alias("phone"),
        lit(CHAT_CHANNEL).alias("channel"),
        col("ticket_id").alias("event_id"),
        col("started_date").alias("contact_at"),
        col("tag").alias("outcome"),
        lit(True).alias("answered"),
    )
    return call_events.unionByName(chat_events)

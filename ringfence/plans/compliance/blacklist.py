"""Blacklist phone extraction, contact auditing and a shareable Bloom filter export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ringfence.functions import phones
from ringfence.functions.dates import month_of
from ringfence.operators import bloom
from ringfence.operators.joins import join_lookup
from ringfence.plans.events import build_contact_events
from ringfence.sinks.datasets import publish
from ringfence.sources.tables import Tables


def get_blacklisted_phones(blacklist: DataFrame) -> DataFrame:
    """Return the canonical `phone` of each blacklist entry with a digit, keeping duplicates."""
    entries = blacklist.filter(phones.has_digit("telefone"))
    return entries.select(phones.canonical("telefone").alias("phone"))


def blacklisted_contacts_audit(tables: Tables) -> DataFrame:
    """Summarize calls and chats with blacklisted phones by phone, channel and month.

    The blacklist has no dates, so contacts from before a phone was listed are included.
    """
    events = build_contact_events(tables.calls, tables.chat_tickets)
    return (
        join_lookup(
            events,
            get_blacklisted_phones(tables.blacklist).distinct(),
            ["phone"],
            "left_semi",
        )
        .select("phone", "channel", "event_id", "contact_at")
        .distinct()
        .groupBy("phone", "channel", month_of("contact_at").alias("month"))
        .agg(
            count("*").alias("contacts"),
            F.min("contact_at").alias("first_at"),
            F.max("contact_at").alias("last_at"),
        )
    )


def write_blacklist_bloom_filter(blacklist: DataFrame, path: str) -> None:
    """Write a Bloom filter of the blacklist, using three bytes per phone and no raw numbers."""
    publish(bloom.build_filter(get_blacklisted_phones(blacklist), "phone"), path)


def screen_with_bloom_filter(contacts: DataFrame, filter_path: str) -> DataFrame:
    """Add `maybe_blacklisted` by checking the canonical `phone` against a stored Bloom filter.

    The flag is true for every blacklisted phone, with a false positive rate of about 0.1%.
    """
    bloom_filter = contacts.sparkSession.read.schema(bloom.FILTER_SCHEMA).parquet(
        filter_path
    )
    return bloom.might_contain(contacts, bloom_filter, "phone", "maybe_blacklisted")

"""Named queries for blacklist, opt-out and cooldown compliance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ringfence.functions import phones
from ringfence.functions.dates import shift_months
from ringfence.plans.compliance import blacklist, cooldowns
from ringfence.plans.compliance.registry import DoNotCallRegistry
from ringfence.plans.leads.cleaning import raw_phone
from ringfence.rules.scopes import RUN_DATE
from ringfence.sources.tables import Tables
from ringfence.storage import new_scratch_path


def blacklisted_contacts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize calls and chats with blacklisted phones by phone, channel and month."""
    return blacklist.blacklisted_contacts_audit(Tables(spark, data_dir))


def approx_blacklist_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen lead phones against a Bloom filter, which does not list the blacklisted phones."""
    tables = Tables(spark, data_dir)
    bloom_filter_path = f"{new_scratch_path(spark, 'blacklist')}/summary"
    blacklist.write_blacklist_bloom_filter(tables.blacklist, bloom_filter_path)
    lead_phones = (
        tables.leads.filter(phones.has_digit(raw_phone()))
        .groupBy(phones.canonical(raw_phone()).alias("phone"))
        .agg(count("*").alias("lead_rows"))
    )
    return blacklist.screen_with_bloom_filter(lead_phones, bloom_filter_path)


def cooldown_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls made after an opt-out or during the previous answered call's cooldown."""
    return cooldowns.cooldown_violations(Tables(spark, data_dir).calls)


def merge_do_not_call_registry(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Merge a month of new calls into the do-not-call registry and return the snapshot diff."""
    tables = Tables(spark, data_dir)
    registry = DoNotCallRegistry(spark, new_scratch_path(spark, "do-not-call"))
    month_ago = shift_months(as_of, -1)
    for snapshot_date in (month_ago, as_of):
        registry.bring_to(snapshot_date, tables.calls, tables.blacklist)
    return registry.changes(month_ago, as_of)

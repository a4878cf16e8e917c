"""Named queries on the call and chat history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from ringfence.functions.dates import day_label, shift_months
from ringfence.plans.history import backfill, counts, scores, status
from ringfence.rules.scopes import RUN_DATE
from ringfence.sources.tables import Tables
from ringfence.storage import new_scratch_path

BACKFILL_MONTHS = 9


def call_counts(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Count calls by dialed number and outcome over the two-month call cap window."""
    return counts.call_counts(Tables(spark, data_dir).calls, as_of)


def call_score_list(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """List numbers with a refusal or mostly failures in their last ten calls, latest first."""
    suppressed = scores.call_score_list(Tables(spark, data_dir).calls, as_of)
    return suppressed.orderBy(desc_nulls_first("data_tag1"))


def chat_score_list(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """List phones with a refusal or mostly failures in their last ten tickets, latest first."""
    suppressed = scores.chat_score_list(Tables(spark, data_dir).chat_tickets, as_of)
    return suppressed.orderBy(desc_nulls_first("data_tag1"))


def call_history_wide(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Pivot each number's last ten call outcomes and end times into columns."""
    return scores.pivot_history(
        scores.get_call_history(Tables(spark, data_dir).calls, as_of)
    )


def ticket_history_wide(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Pivot each phone's last ten chat tags and close times into columns."""
    return scores.pivot_history(
        scores.get_ticket_history(Tables(spark, data_dir).chat_tickets, as_of)
    )


def last_call_status(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each number's latest answered call with its cooldown days and recontact status."""
    last_calls = status.last_call_status(Tables(spark, data_dir).calls, as_of)
    return last_calls.withColumn("data_contato", day_label("data_contato"))


def last_chat_status(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each contact's latest chat with its cooldown days and recontact status."""
    return status.last_chat_status(Tables(spark, data_dir).chat_tickets, as_of)


def contact_cooldowns(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each phone's call and chat cooldown status and earliest recontact date."""
    tables = Tables(spark, data_dir)
    return status.contact_cooldowns(tables.calls, tables.chat_tickets, as_of)


def calls_with_phone_context(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return last month's calls with per-phone recency rank, call count and latest outcome."""
    return counts.calls_with_phone_context(Tables(spark, data_dir).calls, as_of)


def call_score_backfill(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Backfill month-start snapshots of the call suppression list for the last nine months."""
    return backfill.backfill_call_scores(
        Tables(spark, data_dir).calls,
        shift_months(as_of, -BACKFILL_MONTHS),
        as_of,
        new_scratch_path(spark, "call-scores"),
    )

"""Latest contact status and the resulting cooldown for each phone."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, date_add, lit, when

from ringfence.functions import phones
from ringfence.functions.dates import day_of
from ringfence.operators.filters import filter_scope
from ringfence.operators.ranking import latest_per_key
from ringfence.rules.outcomes import (
    CALL_RECONTACT_RULE,
    CHAT_RECONTACT_RULE,
    RECONTACT_ALLOWED,
    RecontactRule,
)
from ringfence.rules.scopes import CALL_HISTORY, CHAT_HISTORY


def has_opted_out() -> Column:
    """Check whether a `last_call_status` or `last_chat_status` row prohibits further contact."""
    return col("status_retorno") != RECONTACT_ALLOWED


def last_call_status(
    calls: DataFrame, as_of: date, rule: RecontactRule = CALL_RECONTACT_RULE
) -> DataFrame:
    """Return each number's latest answered call with its cooldown days and recontact status."""
    answered_calls = filter_scope(calls, CALL_HISTORY, as_of).filter(
        col("wrap_duration") > 0
    )
    return latest_per_key(
        answered_calls, ["phone_number"], "start_agent_date", "call_id"
    ).select(
        "phone_number",
        phones.last_11_chars("phone_number").alias("phone"),
        "customer_id",
        "disposition_nivel_1",
        day_of("start_agent_date").alias("data_contato"),
        rule.wait_days("disposition_nivel_1").alias("retorno_em_dias"),
        rule.status("disposition_nivel_1").alias("status_retorno"),
    )


def last_chat_status(
    tickets: DataFrame, as_of: date, rule: RecontactRule = CHAT_RECONTACT_RULE
) -> DataFrame:
    """Return each contact's latest chat with its cooldown days and recontact status."""
    chats = filter_scope(tickets, CHAT_HISTORY, as_of)
    return latest_per_key(chats, ["contact_id"], "started_date", "ticket_id").select(
        "contact_id",
        phones.from_chat_id("contact_id").alias("contact_id_trimmed"),
        day_of("started_date").alias("data_contato"),
        "tag",
        rule.wait_days("tag").alias("retorno_em_dias"),
        rule.status("tag").alias("status_retorno"),
    )


def contact_cooldowns(calls: DataFrame, tickets: DataFrame, as_of: date) -> DataFrame:
    """Return each phone's cooldown status on `as_of` and its earliest recontact date.

    A 7-day cooldown still applies on day 7 and expires on day 8. A phone stored in several formats
    has one cooldown per format, and all must have expired. `free_from` is null after an opt-out.
    """
    expiry_date = when(
        ~has_opted_out(), date_add("data_contato", col("retorno_em_dias") + 1)
    )

    def get_cooldowns(status_df: DataFrame, phone_col: str, is_call: bool) -> DataFrame:
        return status_df.filter(phones.has_digit(phone_col)).select(
            phones.canonical(phone_col).alias("phone"),
            lit(is_call).alias("is_call"),
            expiry_date.alias("clears_on"),
        )

    call_cooldowns = get_cooldowns(
        last_call_status(calls, as_of), "phone_number", is_call=True
    )
    chat_cooldowns = get_cooldowns(
        last_chat_status(tickets, as_of), "contact_id_trimmed", is_call=False
    )
    has_expiry = col("clears_on").isNotNull()
    is_expired = has_expiry & (col("clears_on") <= lit(as_of))
    return (
        call_cooldowns.unionByName(chat_cooldowns)
        .groupBy("phone")
        .agg(
            bool_and(is_expired | ~col("is_call")).alias("call_ok"),
            bool_and(is_expired | col("is_call")).alias("chat_ok"),
            bool_and(is_expired).alias("may_contact"),
            when(bool_and(has_expiry), F.max("clears_on")).alias("free_from"),
        )
    )

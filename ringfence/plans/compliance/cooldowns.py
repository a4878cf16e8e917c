"""Detect calls that violated a cooldown period or an opt-out."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, when

from ringfence.functions.dates import day_of
from ringfence.operators.temporal import asof_join
from ringfence.plans.events import (
    to_call_events,
    deduplicate_calls,
    get_timestamped_calls,
)
from ringfence.rules.outcomes import CALL_RECONTACT_RULE, RecontactRule


def cooldown_violations(
    calls: DataFrame, rule: RecontactRule = CALL_RECONTACT_RULE
) -> DataFrame:
    """Return calls where the phone's previous answered call was an opt-out or was too recent.

    Cooldowns are in calendar days and include the last day, so a 0-day cooldown blocks the same day.
    """
    timestamped_calls = get_timestamped_calls(calls)
    answered_calls = timestamped_calls.filter("answered").select(
        "call_id",
        "phone",
        "start_agent_date",
        rule.wait_days("disposition_nivel_1").alias("wait_days"),
        rule.opt_out("disposition_nivel_1").alias("opted_out"),
    )
    attempts = deduplicate_calls(timestamped_calls, "phone", "start_agent_date")
    with_prior_call = asof_join(
        attempts,
        "start_agent_date",
        to_call_events(answered_calls),
        "prior",
        strict=True,
    )
    days_since = datediff(day_of("start_agent_date"), day_of("prior.start_agent_date"))
    reason = when(col("prior.opted_out"), "opt_out").when(
        days_since <= col("prior.wait_days"), "too_soon"
    )
    return with_prior_call.select(
        "call_id",
        "phone",
        col("prior.call_id").alias("prior_call_id"),
        days_since.alias("days_since"),
        "prior.wait_days",
        reason.alias("reason"),
    ).dropna(subset="reason")

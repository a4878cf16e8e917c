"""Dial attempt and answer metrics by hour, list, time slot and attempt number."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    hour,
    least,
    lit,
    max_by,
    rank,
    weekday,
)

from ringfence.functions.dates import day_of, weekday_week_label
from ringfence.functions.measures import is_answered, percent
from ringfence.operators.aggregates import count_attempts
from ringfence.operators.filters import filter_scope
from ringfence.operators.running import with_window_aggregates, total
from ringfence.plans.events import deduplicate_calls, get_timestamped_calls
from ringfence.rules.areas import CAMPAIGN_LIST_TYPE, MAILING_AREA, MAILING_LIST_TYPE
from ringfence.rules.scopes import DIALER_REPORT, SALES_CALLS, Scope
from ringfence.storage import materialize

# The attempt count must exceed this threshold for a rate to be considered reliable.
MIN_ATTEMPTS = 100


def list_type() -> Column:
    """Derive a call's list type from its campaign, falling back to its mailing name."""
    return coalesce(CAMPAIGN_LIST_TYPE("campaign"), MAILING_LIST_TYPE("tablename"))


def dialer_hourly(calls: DataFrame, scope: Scope = DIALER_REPORT) -> DataFrame:
    """Count attempts (tentativas) and answers (atendidas) by hour, campaign, mailing and outcome."""
    hourly_counts = count_attempts(
        filter_scope(calls, scope).withColumn("answered", is_answered()),
        list_type().alias("base_type"),
        "campaign_id",
        "tablename",
        "disposition_nivel_1",
        day_of("start_agent_date").alias("data"),
        hour("start_agent_date").alias("hour"),
    )
    return hourly_counts.withColumnsRenamed(
        {"attempts": "tentativas", "answers": "atendidas"}
    ).select(
        MAILING_AREA("tablename").alias("area"),
        "*",
        weekday_week_label("data").alias("day_week"),
    )


def answer_rate(
    calls: DataFrame, scope: Scope = DIALER_REPORT, min_attempts: int = MIN_ATTEMPTS
) -> DataFrame:
    """Rank areas and list types by the percentage of attempts answered (tx)."""
    scoped_calls = filter_scope(calls, scope).withColumn("answered", is_answered())
    # One row per area and list type, so the unpartitioned window ranks about 100 rows at most.
    rates = (
        count_attempts(scoped_calls, "campaign", "tablename")
        .groupBy(
            MAILING_AREA("tablename").alias("area"), list_type().alias("base_type")
        )
        .agg(F.sum("attempts").alias("tentativas"), F.sum("answers").alias("atendidas"))
        .filter(col("base_type").isNotNull())
        .withColumn("tx", percent("atendidas", "tentativas"))
    )
    return rates.select(
        "*",
        (col("tentativas") > min_attempts).alias("enough_attempts"),
        rank().over(Window.orderBy(desc("tx"))).alias("position"),
    ).orderBy("position", "area", "base_type")


def best_calling_hours(
    calls: DataFrame, scope: Scope = SALES_CALLS, min_attempts: int = MIN_ATTEMPTS
) -> DataFrame:
    """Rank each area's 168 weekday-hour slots by answer rate, those above `min_attempts` first."""
    attempts = deduplicate_calls(
        filter_scope(calls, scope),
        MAILING_AREA("tablename").alias("area"),
        (weekday("start_agent_date") + 1).alias("weekday"),
        hour("start_agent_date").alias("hour"),
        is_answered().alias("answered"),
    )
    rank_window = Window.partitionBy("area").orderBy(
        desc("enough_attempts"), desc("rate")
    )
    return (
        count_attempts(attempts, "area", "weekday", "hour")
        .withColumn("rate", col("answers") / col("attempts"))
        .withColumn("enough_attempts", col("attempts") > min_attempts)
        .withColumn("position", rank().over(rank_window))
    )


def answer_rate_by_attempt(calls: DataFrame, max_attempt_no: int = 21) -> DataFrame:
    """Compute the answer rate by attempt number, numbering each phone's calls chronologically.

    The `max_attempt_no` bucket also includes all later attempts. `first_answers` counts the phones
    first reached on each attempt.
    """
    attempts = materialize(
        deduplicate_calls(
            get_timestamped_calls(calls), "phone", "start_agent_date", "answered"
        )
    )
    numbered = with_window_aggregates(
        attempts,
        ["phone"],
        ["start_agent_date", "call_id"],
        {"number": total(lit(1)), "answers_so_far": total(col("answered").cast("int"))},
    )
    return (
        numbered.groupBy(
            least("number", lit(max_attempt_no)).cast("int").alias("attempt_no")
        )
        .agg(
            count("*").alias("attempts"),
            count_if("answered").alias("answers"),
            count_if(col("answered") & (col("answers_so_far") == 1)).alias(
                "first_answers"
            ),
        )
        .withColumn("rate", col("answers") / col("attempts"))
    )


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """Return each campaign's daily peak concurrency and the time it was first reached.

    Uses a sweep line: starts emit +1 and ends emit -1, so the running sum counts concurrent calls.
    """
    valid_calls = calls.filter(col("end_agent_date") > col("start_agent_date"))
    events = deduplicate_calls(
        valid_calls, "campaign_id", "start_agent_date", "end_agent_date"
    ).selectExpr(
        "campaign_id",
        "stack(2, start_agent_date, 1, end_agent_date, -1) AS (moment, step)",
    )
    deltas = events.groupBy("campaign_id", "moment").agg(
        F.sum("step").alias("change"), count_if(col("step") > 0).alias("starts")
    )
    window_aggs = {"load": total("change")}
    concurrency = with_window_aggregates(
        materialize(deltas), ["campaign_id"], ["moment"], window_aggs
    )
    concurrency_levels = (
        concurrency.filter(col("starts") > 0)
        .groupBy("campaign_id", day_of("moment").alias("day"), "load")
        .agg(F.sum("starts").alias("starts"), F.min("moment").alias("first_at"))
    )
    return concurrency_levels.groupBy("campaign_id", "day").agg(
        F.sum("starts").alias("started"),
        F.max("load").alias("peak"),
        max_by("first_at", "load").alias("peak_at"),
    )

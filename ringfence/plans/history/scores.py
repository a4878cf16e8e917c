"""Score each phone's recent calls or tickets to decide whether to suppress it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, min_by

from ringfence.functions import phones
from ringfence.operators.columns import map_columns
from ringfence.operators.filters import filter_scope
from ringfence.operators.ranking import pivot_ranks, rank_recent
from ringfence.rules.outcomes import CALL_SCORE, CHAT_SCORE, ScoreRule
from ringfence.rules.scopes import CALL_HISTORY, TICKET_HISTORY, Scope


def get_call_history(
    calls: DataFrame, as_of: date, scope: Scope = CALL_HISTORY
) -> DataFrame:
    """Return in-scope calls with columns phone_number, event_id, started_at, ended_at, outcome."""
    column_mapping = {
        "phone_number": "phone_number",
        "call_id": "event_id",
        "start_agent_date": "started_at",
        "end_agent_date": "ended_at",
        "disposition_nivel_1": "outcome",
    }
    return map_columns(
        filter_scope(calls, scope, as_of), column_mapping, keep_others=False
    )


def get_ticket_history(
    tickets: DataFrame, as_of: date, scope: Scope = TICKET_HISTORY
) -> DataFrame:
    """Return in-scope chat tickets with the same columns as `get_call_history`."""
    return filter_scope(tickets, scope, as_of).select(
        phones.last_11_chars("phonenumber_clean").alias("phone_number"),
        col("ticket_id").alias("event_id"),
        col("started_date").alias("started_at"),
        col("closed_date").alias("ended_at"),
        col("tag").alias("outcome"),
    )


def flag_outcomes(history: DataFrame, rule: ScoreRule) -> DataFrame:
    """Replace the potentially long outcome string with `failed` and `refused` scoring flags."""
    flags = {"failed": rule.failure("outcome"), "refused": rule.refusal("outcome")}
    return history.withColumns(flags).drop("outcome")


def is_suppressed(rule: ScoreRule) -> Column:
    return col("nao_acionar") | (col("fail_qtd") >= rule.max_failures)


def get_suppressed_keys(
    flagged: DataFrame, keys: Sequence[str], rule: ScoreRule
) -> DataFrame:
    """Return the keys whose latest flagged events trigger the suppression rule.

    `fail_qtd` counts the failures among those events, `nao_acionar` is true if any is a refusal,
    and `data_tag1` is the end time of the latest event.
    """
    return (
        rank_recent(flagged, keys, "started_at", "event_id", rule.depth)
        .groupBy(*keys)
        .agg(
            count_if("failed").cast("int").alias("fail_qtd"),
            bool_or("refused").alias("nao_acionar"),
            min_by("ended_at", "rn").alias("data_tag1"),
        )
        .filter(is_suppressed(rule))
    )


def call_score_list(
    calls: DataFrame, as_of: date, rule: ScoreRule = CALL_SCORE
) -> DataFrame:
    """Return dialed numbers with a refusal or mostly failures in their latest calls."""
    return get_suppressed_keys(
        flag_outcomes(get_call_history(calls, as_of), rule), ["phone_number"], rule
    )


def chat_score_list(
    tickets: DataFrame, as_of: date, rule: ScoreRule = CHAT_SCORE
) -> DataFrame:
    """Return phones with a refusal or mostly failures in their latest chat tickets."""
    flagged = flag_outcomes(get_ticket_history(tickets, as_of), rule)
    return get_suppressed_keys(flagged, ["phone_number"], rule)


def pivot_history(history: DataFrame, depth: int = 10) -> DataFrame:
    """Pivot the outcomes and end times of the latest `depth` events into one row per phone."""
    ranked = rank_recent(history, ["phone_number"], "started_at", "event_id", depth)
    return pivot_ranks(
        ranked, ["phone_number"], {"tag": "outcome", "data_tag": "ended_at"}, depth
    )

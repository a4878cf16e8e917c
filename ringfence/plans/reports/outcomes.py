"""Call outcome distributions and conversion probabilities."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, struct, trim

from ringfence.functions.dates import day_of, month_label, month_of
from ringfence.functions.matching import Matcher
from ringfence.functions.measures import is_answered, percent
from ringfence.operators.aggregates import rank_counts
from ringfence.operators.filters import filter_scope, filter_time_window
from ringfence.operators.joins import join_lookup
from ringfence.operators.markov import absorption_probability
from ringfence.operators.running import PRECEDING_FRAME, with_window_aggregates, lowest
from ringfence.plans.events import deduplicate_calls, get_timestamped_calls
from ringfence.rules.outcomes import ENROLLED_OUTCOME
from ringfence.rules.scopes import DIALER_REPORT, OUTCOME_REPORT, Scope
from ringfence.storage import materialize

OUTCOME_COLUMN = "disposition_nivel_1"


def disposition_counts(calls: DataFrame, scope: Scope = OUTCOME_REPORT) -> DataFrame:
    """Count calls per month (`data`, formatted as MM/yyyy), outcome and call type."""
    return (
        filter_scope(calls, scope)
        .groupBy(
            month_of("start_agent_date").alias("data"), OUTCOME_COLUMN, "call_type"
        )
        .agg(count("*").alias("call_count"))
        .withColumn("data", month_label("data"))
    )


def disposition_monthly(calls: DataFrame, scope: Scope = OUTCOME_REPORT) -> DataFrame:
    """Count calls per outcome and month, with the monthly total (`total_mes`)."""
    counts = materialize(
        filter_scope(calls, scope)
        .groupBy(OUTCOME_COLUMN, month_of("start_agent_date").alias("data"))
        .agg(count("*").alias("total"))
    )
    monthly_totals = counts.groupBy("data").agg(F.sum("total").alias("total_mes"))
    known_outcomes = counts.filter(col(OUTCOME_COLUMN).isNotNull())
    return join_lookup(known_outcomes, monthly_totals, ["data"], "inner").withColumn(
        "data", month_label("data")
    )


def disposition_share(
    calls: DataFrame, scope: Scope = DIALER_REPORT, day: date | None = None
) -> DataFrame:
    """Compute each outcome's share of daily answered calls, optionally filtered to `day`."""
    scoped_calls = filter_scope(calls, scope).filter(col(OUTCOME_COLUMN).isNotNull())
    if day is not None:
        scoped_calls = filter_time_window(
            scoped_calls, "start_agent_date", day, day + timedelta(days=1)
        )
    counts = scoped_calls.groupBy(
        day_of("start_agent_date").alias("data"), OUTCOME_COLUMN
    ).agg(count_if(is_answered()).alias("quantidade"))
    share = percent("quantidade", "total").alias("share")
    return rank_counts(counts, ["data"], "quantidade").select(
        "data", OUTCOME_COLUMN, "quantidade", "total", share, "position"
    )


def outcome_win_probability(
    calls: DataFrame, win_matcher: Matcher = ENROLLED_OUTCOME
) -> DataFrame:
    """Compute the probability that each outcome eventually leads to an enrollment.

    Outcome transitions between each phone's consecutive answered calls are pooled into a Markov
    chain. The result is the probability of reaching a `win_matcher` state before the sequence ends.
    """
    answered_calls = get_timestamped_calls(calls).filter(
        col("answered") & col(OUTCOME_COLUMN).isNotNull()
    )
    state = lower(trim(OUTCOME_COLUMN)).alias("state")
    call_states = materialize(
        deduplicate_calls(answered_calls, "phone", "start_agent_date", state)
    )
    order_by = ["start_agent_date", "call_id"]
    next_state_agg = {"next": lowest(struct(*order_by, "state"), PRECEDING_FRAME)}
    transitions = (
        with_window_aggregates(
            call_states, ["phone"], order_by, next_state_agg, descending=True
        )
        .groupBy("state", col("next.state").alias("next_state"))
        .count()
    )
    return absorption_probability(transitions, win_matcher).withColumnRenamed(
        "probability", "win_probability"
    )

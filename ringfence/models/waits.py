"""Estimate the best recontact wait for each outcome, to validate the configured wait days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    datediff,
    lower,
    sqrt,
    struct,
    try_divide,
    when,
)

from ringfence.functions.dates import day_of
from ringfence.functions.text import strip
from ringfence.operators.running import PRECEDING_FRAME, with_window_aggregates, highest
from ringfence.plans.events import CALL_CHANNEL, build_contact_events
from ringfence.rules.outcomes import CALL_RECONTACT_RULE, CHAT_RECONTACT_RULE
from ringfence.storage import materialize

# Candidate waits in days. Each defines a bucket of calls with a delay in (wait, next wait].
CANDIDATE_WAITS = (0, 1, 3, 7, 15, 30, 60, 180)
# Minimum sample size for a wait to be considered for an outcome.
MIN_TRIALS = 30
# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def _by_channel(call_value: Column, chat_value: Column) -> Column:
    return when(col("channel") == CALL_CHANNEL, call_value).otherwise(chat_value)


def _wait_bucket(elapsed_days: Column, waits: Sequence[int]) -> Column:
    """Return the longest wait strictly less than `elapsed_days`, or null if there is none."""
    return array_max(array(*(when(elapsed_days > wait, wait) for wait in waits)))


def _wilson_bound(successes: Column, trials: Column, z: float) -> Column:
    """Return a Wilson score interval bound: lower for negative `z`, upper for positive."""
    adjusted_stddev = sqrt(
        try_divide(successes * (trials - successes), trials) + z**2 / 4
    )
    return (successes + z**2 / 2 + z * adjusted_stddev) / (trials + z**2)


def _find_recontacts(calls: DataFrame, tickets: DataFrame) -> DataFrame:
    """Find calls directly after a conversation, with its channel and outcome, delay and success."""
    opted_out = _by_channel(
        CALL_RECONTACT_RULE.opt_out("outcome"), CHAT_RECONTACT_RULE.opt_out("outcome")
    )
    events = materialize(
        build_contact_events(calls, tickets)
        .withColumn("outcome", when(col("answered"), lower(strip("outcome"))))
        .distinct()
        .withColumn("welcome", col("answered") & ~opted_out)
    )
    order_by = ["contact_at", "channel", "event_id"]
    aggregates = {
        "previous": highest(struct(*order_by, "outcome", "welcome"), PRECEDING_FRAME)
    }
    return (
        with_window_aggregates(events, ["phone"], order_by, aggregates)
        .filter(col("channel") == CALL_CHANNEL)
        .filter(col("previous.welcome") & (col("previous.outcome") != ""))
        .select(
            "phone",
            "previous.channel",
            "previous.outcome",
            datediff(day_of("contact_at"), day_of("previous.contact_at")).alias("days"),
            col("welcome").cast("int").alias("success"),
        )
    )


def learn_recontact_waits(
    calls: DataFrame,
    tickets: DataFrame,
    waits: Sequence[int] = CANDIDATE_WAITS,
    min_trials: int = MIN_TRIALS,
) -> DataFrame:
    """Return the current, best observed and recommended wait for each channel and outcome.

    A call succeeds when it is answered and does not end in an opt-out. Each phone counts as one
    trial per wait regardless of call volume, so placeholder and switchboard numbers do not dominate.

    The best wait has the highest Wilson lower bound. Some wait always looks best by chance, so it
    only replaces the current one on a `clear_gain`: its confidence interval lies entirely above that
    of the current wait or, if that has too few trials, of all other waits pooled. Opt-outs are
    excluded. The rates are observational, not experimental, so pilot a change on a few lists first.
    """
    wait_stats = (
        _find_recontacts(calls, tickets)
        .groupBy(
            "channel",
            "outcome",
            _wait_bucket(col("days"), waits).alias("wait"),
            "phone",
        )
        .agg(avg("success").alias("success"))
        .dropna(subset="wait")
        .groupBy("channel", "outcome", "wait")
        .agg(count("*").alias("trials"), F.sum("success").alias("successes"))
    )
    trials = col("trials")
    successes = col("successes")
    configured_wait = _by_channel(
        CALL_RECONTACT_RULE.wait_days("outcome"),
        CHAT_RECONTACT_RULE.wait_days("outcome"),
    )
    is_current = col("wait") == _wait_bucket(col("current_wait_days") + 1, waits)
    lower_bound = F.round(
        _wilson_bound(successes, trials, -CONFIDENCE_Z_SCORE), 9
    ).alias("assured")
    candidate = when(
        trials >= min_trials, struct(lower_bound, "wait", "successes", "trials")
    )
    outcome_stats = (
        wait_stats.withColumn("current_wait_days", configured_wait)
        .groupBy("channel", "outcome", "current_wait_days")
        .agg(
            F.max(candidate).alias("best"),
            F.max(when(is_current, candidate)).alias("current"),
            F.sum(successes).alias("successes"),
            F.sum(trials).alias("trials"),
        )
    )

    best, current = col("best"), col("current")
    baseline_counts = (
        coalesce(current[n], col(n) - best[n]) for n in ("successes", "trials")
    )
    is_significant = (
        best["assured"] > _wilson_bound(*baseline_counts, CONFIDENCE_Z_SCORE)
    ).eqNullSafe(True)
    learned_wait = when(is_significant, best["wait"]).otherwise(
        col("current_wait_days")
    )
    return outcome_stats.select(
        "channel",
        "outcome",
        "trials",
        "current_wait_days",
        (current["successes"] / current["trials"]).alias("current_success_rate"),
        best["wait"].alias("best_wait_days"),
        (best["successes"] / best["trials"]).alias("best_success_rate"),
        is_significant.alias("clear_gain"),
        learned_wait.alias("learned_wait_days"),
    )

"""Named queries for dialer performance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringfence.plans.reports import dialer, estimates, outcomes
from ringfence.rules.scopes import DIALER_REPORT, OUTCOME_REPORT, SALES_CALLS
from ringfence.sources.tables import Tables


def dialer_hourly(
    spark: SparkSession, data_dir: str, *, since: date | None = None
) -> DataFrame:
    """Count hourly attempts and answers by campaign, mailing, outcome, area and list type."""
    return dialer.dialer_hourly(
        Tables(spark, data_dir).calls, DIALER_REPORT.starting(since)
    )


def answer_rate(
    spark: SparkSession, data_dir: str, *, since: date | None = None
) -> DataFrame:
    """Rank areas and list types by answer rate."""
    return dialer.answer_rate(
        Tables(spark, data_dir).calls, DIALER_REPORT.starting(since)
    )


def best_calling_hours(
    spark: SparkSession, data_dir: str, *, since: date | None = None
) -> DataFrame:
    """Rank weekday-hour slots by answer rate per area, for dialer scheduling."""
    return dialer.best_calling_hours(
        Tables(spark, data_dir).calls, SALES_CALLS.starting(since)
    )


def answer_rate_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the answer rate by attempt number, for tuning the per-phone call limit."""
    return dialer.answer_rate_by_attempt(Tables(spark, data_dir).calls)


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent calls per campaign, for line and staff capacity planning."""
    return dialer.peak_concurrent_calls(Tables(spark, data_dir).calls)


def disposition_counts(
    spark: SparkSession, data_dir: str, *, since: date | None = None
) -> DataFrame:
    """Count calls per month, outcome and call type over the long-term history."""
    calls = Tables(spark, data_dir).calls
    return outcomes.disposition_counts(calls, OUTCOME_REPORT.starting(since))


def disposition_monthly(
    spark: SparkSession, data_dir: str, *, since: date | None = None
) -> DataFrame:
    """Count calls per outcome and month, with the monthly total."""
    calls = Tables(spark, data_dir).calls
    return outcomes.disposition_monthly(calls, OUTCOME_REPORT.starting(since))


def disposition_share(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    day: date | None = None
) -> DataFrame:
    """Compute each outcome's share of daily answered calls."""
    calls = Tables(spark, data_dir).calls
    return outcomes.disposition_share(calls, DIALER_REPORT.starting(since), day)


def outcome_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that each call outcome eventually leads to an enrollment."""
    return outcomes.outcome_win_probability(Tables(spark, data_dir).calls)


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct phones dialed and reached per campaign, by month and overall."""
    return estimates.estimate_campaign_reach(Tables(spark, data_dir).calls)


def approx_handling_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 call handling time per campaign and month."""
    return estimates.estimate_handling_quantiles(Tables(spark, data_dir).calls)


def approx_most_dialed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones with a large share of all attempts, such as placeholders and switchboards."""
    return estimates.estimate_most_dialed(Tables(spark, data_dir).calls)

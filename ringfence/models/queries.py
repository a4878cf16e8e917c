"""Named queries that train a model. Most hold out the latest period for evaluation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ringfence.functions.dates import shift_months
from ringfence.models import forecast, offers, propensity, segments, waits
from ringfence.rules.scopes import RUN_DATE
from ringfence.sources.tables import Tables
from ringfence.storage import new_scratch_path


def _model_path(spark: SparkSession, name: str) -> str:
    return f"{new_scratch_path(spark, 'models')}/{name}"


def answer_propensity(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Score last month's calls by answer probability, to prioritise the dialer queue."""
    calls = Tables(spark, data_dir).calls
    cutoff = shift_months(as_of, -1)
    return propensity.answer_propensity(calls, cutoff, _model_path(spark, "answer"))


def enrollment_propensity(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Score the last two months' applications by enrollment probability, to prioritise outreach."""
    applicants = Tables(spark, data_dir).applicants
    cutoff = shift_months(as_of, -2)
    return propensity.enrollment_propensity(
        applicants, cutoff, _model_path(spark, "enrollment")
    )


def payment_default_risk(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Score default risk for instalments due in the latest month with known outcomes."""
    payments = Tables(spark, data_dir).payments
    month = shift_months(as_of, -2)
    return propensity.payment_default_risk(
        payments, month, _model_path(spark, "default")
    )


def contact_segments(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Cluster dialed phones into five segments by call frequency, answer rate and recency."""
    calls = Tables(spark, data_dir).calls
    return segments.contact_segments(calls, as_of, _model_path(spark, "segments"))


def call_volume_forecast(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Backtest each campaign's daily call volume forecast over the last four weeks."""
    return forecast.call_volume_forecast(
        Tables(spark, data_dir).calls, as_of - timedelta(weeks=4)
    )


def next_program_offers(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Recommend three programs per buyer, based on orders up to two months ago."""
    return offers.next_program_offers(Tables(spark, data_dir), shift_months(as_of, -2))


def learn_recontact_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best-performing and configured recontact waits for each call or chat outcome."""
    tables = Tables(spark, data_dir)
    return waits.learn_recontact_waits(tables.calls, tables.chat_tickets)

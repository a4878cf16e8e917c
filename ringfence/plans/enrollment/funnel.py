"""Enrollment funnel metrics: time to first contact and conversion rate."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from ringfence.functions import phones
from ringfence.functions.dates import month_of, seconds_between
from ringfence.functions.measures import floor_div, is_answered
from ringfence.operators.temporal import summarize_interval
from ringfence.plans.enrollment.applications import current_applications
from ringfence.plans.events import to_call_events, deduplicate_calls, filter_by_phones
from ringfence.rules.enrollment import ENROLLED_STAGE, INSTITUTION

CONTACT_WINDOW = timedelta(days=30)


def get_first_contact(
    applicants: DataFrame,
    calls: DataFrame,
    window: timedelta = CONTACT_WINDOW,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the call count, first call and first answered call within `window` of each registration.

    `keep` lists the applicant columns to pass through to the output.
    """
    registrations = applicants.dropna(subset="registration_at").select(
        "row_id",
        "registration_at",
        phones.last_11_digits("phone").alias("phone"),
        *keep,
    )
    dialed_calls = calls.filter(phones.has_digit("phone_number")).withColumns(
        {"phone": phones.last_11_digits("phone_number"), "answered": is_answered()}
    )
    attempts = deduplicate_calls(
        filter_by_phones(dialed_calls, registrations),
        "phone",
        "start_agent_date",
        "answered",
    )
    first_event_conditions = {"call": lit(True), "answer": col("answered")}
    call_summary = summarize_interval(
        registrations,
        "registration_at",
        to_call_events(attempts),
        window,
        first_event_conditions,
    )
    first_call_at = col("call.start_agent_date")
    return call_summary.select(
        "row_id",
        col("events").alias("attempts"),
        first_call_at.alias("first_call_at"),
        col("answer.start_agent_date").alias("first_answer_at"),
        floor_div(seconds_between("registration_at", first_call_at), 60).alias(
            "minutes_to_call"
        ),
        *keep,
    )


def enrollment_funnel(applicants: DataFrame, calls: DataFrame) -> DataFrame:
    """Count total, dialed, reached and enrolled applications per institution and month."""
    applications = current_applications(applicants).withColumns(
        {
            "ies": INSTITUTION("sk_product"),
            "month": month_of("registration_at"),
            "enrolled": col("person_stage") == ENROLLED_STAGE,
        }
    )
    is_reached = col("first_answer_at").isNotNull()
    return (
        get_first_contact(applications, calls, keep=["ies", "month", "enrolled"])
        .groupBy("ies", "month")
        .agg(
            count("*").alias("applications"),
            count_if(col("attempts") > 0).alias("dialed"),
            count_if(is_reached).alias("reached"),
            count_if("enrolled").alias("enrolled"),
            count_if(col("enrolled") & is_reached).alias("enrolled_reached"),
        )
        .withColumn("conversion", col("enrolled") / col("applications"))
    )

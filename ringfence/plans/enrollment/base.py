"""Build the enrollment base: contactable applicants, recoded and enriched with recent calls."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, upper, when

from ringfence.functions import phones
from ringfence.functions.dates import day_of
from ringfence.operators.filters import filter_scope, filter_time_window, is_within_cap
from ringfence.operators.joins import join_lookup
from ringfence.rules import enrollment as rules
from ringfence.rules.scopes import LAST_MONTH_CALLS

RECODED_COLUMNS = (
    "ies",
    "celular",
    "tipo_ingresso",
    "status",
    "qtd_hsm",
    "last_ticket_tag",
)


def recode(applicants: DataFrame) -> DataFrame:
    """Add the RECODED_COLUMNS: institution, phone, admission mode, status, message count and tag."""
    return applicants.withColumns(
        {
            "ies": rules.INSTITUTION("sk_product"),
            "celular": phones.last_11_digits("phone"),
            "tipo_ingresso": rules.ADMISSION_MODE("ingress_mode"),
            "status": rules.STATUS("subscription_status"),
            "qtd_hsm": coalesce("hsm_count", lit(0)),
            "last_ticket_tag": rules.MARK_DO_NOT_CONTACT("last_ticket_tag"),
        }
    )


def summarize_calls(calls: DataFrame, as_of: date) -> DataFrame:
    """Return last month's call count and latest disposition per phone, across all campaigns."""
    latest_disposition = max_by(
        "disposition_nivel_1", struct("start_agent_date", "call_id")
    )
    return (
        filter_scope(calls, LAST_MONTH_CALLS, as_of)
        .filter(phones.has_digit("phone_number"))
        .groupBy(phones.last_11_digits("phone_number").alias("telefone"))
        .agg(count("*").alias("qtd_call"), latest_disposition.alias("last_tab"))
        .withColumn("last_tab", rules.MARK_DO_NOT_CONTACT("last_tab"))
    )


def filter_eligible(recoded: DataFrame) -> DataFrame:
    """Keep applicants of a known institution who are still in the funnel and may be contacted."""
    return recoded.filter(
        (col("person_stage") != rules.ENROLLED_STAGE)
        & col("status").isin(*rules.FUNNEL_STATUSES)
        & ~col("is_high_school_graduate").eqNullSafe(False)
        & col("ies").isNotNull()
        & ~col("last_ticket_tag").eqNullSafe(rules.DO_NOT_CONTACT)
    )


def enrollment_base(
    applicants: DataFrame,
    calls: DataFrame,
    as_of: date,
    intake_start: date = rules.INTAKE_START,
) -> DataFrame:
    """Return the intake's eligible applicants whose last call is not marked do-not-contact.

    Applicants are not deduplicated.
    """
    eligible = filter_eligible(
        recode(filter_time_window(applicants, "registration_at", intake_start))
    )
    call_summary = summarize_calls(calls, as_of).withColumn("celular", col("telefone"))
    return (
        join_lookup(eligible, call_summary, ["celular"])
        .filter(~col("last_tab").eqNullSafe(rules.DO_NOT_CONTACT))
        .select(
            "row_id",
            "ies",
            col("subscription_id").alias("cod_candidato"),
            upper("name").alias("nome"),
            "email",
            "contact_id",
            "cpf",
            "celular",
            day_of("registration_at").alias("data_inscricao"),
            col("campus").alias("polo"),
            col("last_course_name").alias("curso"),
            "tipo_ingresso",
            "status",
            day_of("last_activity_at").alias("data_do_lead"),
            day_of("last_ticket_interaction_at").alias("data_da_tabulacao"),
            "qtd_hsm",
            "last_ticket_tag",
            "telefone",
            "qtd_call",
            "last_tab",
        )
    )


def contact_cap_report(base: DataFrame, cap: int = rules.CONTACT_CAP) -> DataFrame:
    """Count applicants within the contact cap per institution, for messages and calls separately.

    `default_cap` is the counter's maximum across the whole base, and `below_default` counts the
    applicants strictly below that value.
    """
    applicant_count = col("count")
    counters = base.unpivot("ies", ["qtd_hsm", "qtd_call"], "counter", "value").fillna(
        {"value": 0}
    )
    per_institution = (
        counters.groupBy("ies", "counter", "value")
        .count()
        .groupBy("ies", "counter")
        .agg(
            F.sum(applicant_count).alias("applicants"),
            F.sum(
                applicant_count
                * is_within_cap("value", cap, inclusive=True).cast("int")
            ).alias("within_cap"),
            F.sum(
                applicant_count
                * is_within_cap("value", cap, inclusive=False).cast("int")
            ).alias("below_cap"),
            F.max("value").alias("highest"),
            max_by(applicant_count, "value").alias("at_highest"),
        )
    )
    default_cap = F.max("highest").over(Window.partitionBy("counter"))
    count_at_default_cap = when(
        col("highest") == col("default_cap"), col("at_highest")
    ).otherwise(0)
    return (
        per_institution.withColumn("default_cap", default_cap)
        .withColumn("below_default", col("applicants") - count_at_default_cap)
        .drop("highest", "at_highest")
    )

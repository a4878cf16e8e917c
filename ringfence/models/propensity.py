"""Propensity models for call answering, applicant enrollment and payment default.

Each model trains on data before a cutoff and scores the data that follows. History features are
point-in-time, as of the start of each example's month, to avoid training-serving skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    floor,
    greatest,
    hour,
    least,
    lit,
    log2,
    lower,
    regexp_extract,
    weekday,
    when,
)

from ringfence.functions import phones
from ringfence.functions.dates import month_of, shift_months
from ringfence.functions.matching import Contains
from ringfence.functions.measures import is_answered
from ringfence.functions.text import normalize_email
from ringfence.models import logistic
from ringfence.models.logistic import rate_bucket
from ringfence.operators.joins import join_lookup
from ringfence.operators.running import PRECEDING_FRAME
from ringfence.plans.enrollment.applications import current_applications
from ringfence.plans.events import deduplicate_calls
from ringfence.rules.areas import MAILING_LIST_TYPE
from ringfence.rules.enrollment import ENROLLED_STAGE
from ringfence.storage import materialize

BAD_NUMBER = Contains("badnumber")

# An instalment is in default when it is not settled within this many days of its due date.
GRACE_DAYS = 30


def _classify_phone(phone: Column) -> Column:
    return when(phones.is_mobile(phone), "mobile").when(
        phones.is_dialable(phone), "landline"
    )


def _sum_prior_periods(
    events: DataFrame, key: str, count_cols: Sequence[str]
) -> DataFrame:
    """Sum `count_cols` over all prior periods per key and `period` (one row per key and month)."""
    prior_window = (
        Window.partitionBy(key).orderBy("period").rowsBetween(*PRECEDING_FRAME)
    )
    period_sums = (F.sum(col(name).cast("int")).alias(name) for name in count_cols)
    prior_sums = (
        F.sum(name).over(prior_window).alias(f"past_{name}") for name in count_cols
    )
    return (
        events.groupBy(key, "period")
        .agg(*period_sums)
        .select(key, "period", *prior_sums)
    )


def _train_and_score(
    df: DataFrame,
    features: dict[str, Column],
    *,
    keep: Sequence[str],
    label: str,
    is_training: Column,
    model_path: str,
    name: str,
) -> DataFrame:
    feature_cols = {
        f"feature_{feature}": value.cast("string")
        for feature, value in features.items()
    }
    examples = df.withColumns(feature_cols)
    logistic.train(examples.filter(is_training), list(feature_cols), label, model_path)
    scored = logistic.score(examples.filter(~is_training), model_path, name)
    return scored.select(*keep, label, name)


def answer_propensity(calls: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Predict answer probability for calls from `cutoff` on, using time, list and phone features."""
    start = col("start_agent_date")
    is_training = start < lit(cutoff)
    attempts = materialize(
        deduplicate_calls(
            calls.filter(start.isNotNull()),
            phones.canonical("phone_number").alias("phone"),
            start,
            MAILING_LIST_TYPE("tablename").alias("list_type"),
            "call_type",
            is_answered().alias("answered"),
            BAD_NUMBER("disposition_nivel_1").alias("dead"),
        )
    )
    # All scored calls share the last period, so none leaks into another's history features.
    period = when(is_training, month_of(start)).otherwise(lit(cutoff))
    attempts = attempts.withColumns({"period": period, "calls": lit(1)})
    call_history = _sum_prior_periods(attempts, "phone", ["calls", "answered", "dead"])
    features = {
        "hour": hour(start),
        "weekday": weekday(start),
        "list_type": col("list_type"),
        "call_type": col("call_type"),
        "phone_kind": _classify_phone(col("phone")),
        "answers": rate_bucket("past_answered", "past_calls"),
        "dead": rate_bucket("past_dead", "past_calls", bands=3),
    }
    return _train_and_score(
        join_lookup(attempts, call_history, ["phone", "period"]),
        features,
        keep=["call_id"],
        label="answered",
        is_training=is_training,
        model_path=model_path,
        name="p_answer",
    )


def enrollment_propensity(
    applicants: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Predict enrollment probability, as of registration, for applications from `cutoff` on."""
    required_cols = ["registration_at", "person_stage"]
    applications = current_applications(applicants).dropna(subset=required_cols)
    features = {
        "institution": col("sk_product"),
        "campus": col("campus"),
        "course": col("last_course_name"),
        "admission_mode": col("ingress_mode"),
        "graduate": col("is_high_school_graduate"),
        "phone_kind": _classify_phone(phones.canonical("phone")),
        "email_domain": regexp_extract(normalize_email("email"), "@([^@]+)$", 1),
    }
    return _train_and_score(
        applications.withColumn("enrolled", col("person_stage") == ENROLLED_STAGE),
        features,
        keep=["subscription_id"],
        label="enrolled",
        is_training=col("registration_at") < lit(cutoff),
        model_path=model_path,
        name="p_enroll",
    )


def payment_default_risk(
    payments: DataFrame, month: date, model_path: str
) -> DataFrame:
    """Predict default probability for instalments due in `month`, as of the start of that month.

    Trains on instalments due more than a month earlier, whose grace period had expired by then.
    """
    month = month.replace(day=1)
    due_date = col("data_vencto")
    settled_date = col("data_baixa")
    deadline = date_add(due_date, GRACE_DAYS)
    instalments = materialize(
        payments.filter(
            col("cliente").isNotNull() & (due_date < lit(shift_months(month, 1)))
        )
        .withColumn("defaulted", settled_date.isNull() | (settled_date > deadline))
        .distinct()
    ).withColumn("period", month_of(due_date))

    # An outcome is known once the instalment is both due and settled, or once its deadline passes.
    outcome_date = when(col("defaulted"), deadline).otherwise(
        greatest(due_date, settled_date)
    )
    due_events = instalments.select("cliente", "period", lit(1).alias("due"))
    outcome_events = instalments.select(
        "cliente",
        month_of(outcome_date).alias("period"),
        lit(1).alias("known"),
        "defaulted",
        (outcome_date > due_date).alias("late"),
    )
    events = due_events.unionByName(outcome_events, allowMissingColumns=True)
    payment_history = _sum_prior_periods(
        events, "cliente", ["due", "known", "defaulted", "late"]
    )
    open_count = coalesce("past_due", lit(0)) - coalesce("past_known", lit(0))
    features = {
        "product_type": lower("tipo_produto"),
        "amount": floor(log2("valor_total")),
        "defaults": rate_bucket("past_defaulted", "past_known"),
        "lateness": rate_bucket("past_late", "past_known", bands=3),
        "open_bills": least(open_count, lit(3)),
    }
    is_training = due_date < lit(shift_months(month, -1))
    examples = instalments.filter(is_training | (due_date >= lit(month)))
    return _train_and_score(
        join_lookup(examples, payment_history, ["cliente", "period"]),
        features,
        keep=["payment_id", "cliente"],
        label="defaulted",
        is_training=is_training,
        model_path=model_path,
        name="p_default",
    )

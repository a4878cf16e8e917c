"""Lead suppression lists for the eight suppression reasons, and reports on their impact."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    size,
    when,
)

from ringfence.concurrency import run_concurrently
from ringfence.functions import phones
from ringfence.functions.text import normalize_email
from ringfence.operators.filters import combine_conditions
from ringfence.operators.joins import flag_membership
from ringfence.plans.compliance.blacklist import get_blacklisted_phones
from ringfence.plans.history.counts import get_phones_over_call_limit
from ringfence.plans.history.scores import call_score_list, chat_score_list
from ringfence.plans.history.status import (
    has_opted_out,
    last_call_status,
    last_chat_status,
)
from ringfence.plans.leads import cleaning
from ringfence.plans.sales.orders import SALES_TABLES, get_recent_buyers
from ringfence.plans.uploads.in_flight import get_loaded_records, read_uploads
from ringfence.rules.scopes import CALL_LIMIT
from ringfence.sources.drive import file_name
from ringfence.sources.tables import Tables

SUPPRESSION_REASONS = (
    "blacklisted",
    "in_flight",
    "call_score",
    "chat_score",
    "over_called",
    "recent_buyer",
    "call_optout",
    "chat_optout",
)
INPUT_TABLES = ("blacklist", "mailing_files", "calls", "chat_tickets", *SALES_TABLES)


def _select_suppression_keys(
    df: DataFrame, phone_col: str, email_col: str | None = None
) -> DataFrame:
    email_exprs = [normalize_email(email_col).alias("email")] if email_col else []
    return df.select(phones.canonical(phone_col).alias("phone"), *email_exprs)


def _build_warehouse_lists(
    tables: Tables, as_of: date, call_limit: int
) -> dict[str, DataFrame]:
    calls, tickets = tables.calls, tables.chat_tickets
    return {
        "blacklisted": get_blacklisted_phones(tables.blacklist),
        "call_score": _select_suppression_keys(
            call_score_list(calls, as_of), "phone_number"
        ),
        "chat_score": _select_suppression_keys(
            chat_score_list(tickets, as_of), "phone_number"
        ),
        "over_called": get_phones_over_call_limit(calls, as_of, call_limit),
        "recent_buyer": _select_suppression_keys(
            get_recent_buyers(tables, as_of), "celular", "email"
        ),
        "call_optout": _select_suppression_keys(
            last_call_status(calls, as_of).filter(has_opted_out()),
            "phone_number",
            "customer_id",
        ),
        "chat_optout": _select_suppression_keys(
            last_chat_status(tickets, as_of).filter(has_opted_out()),
            "contact_id_trimmed",
        ),
    }


def build_suppression_lists(
    tables: Tables,
    as_of: date,
    call_limit: int = CALL_LIMIT,
    report_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Build a list for each of SUPPRESSION_REASONS, with a canonical phone and optional email.

    Unreadable dialer uploads are reported, in `report_dir` if provided. Inputs are validated
    first, so nothing is written when one is missing.
    """
    tables.require(*INPUT_TABLES)
    uploads, suppression_lists = run_concurrently(
        tables.spark,
        [
            lambda: read_uploads(tables.mailing_files, report_dir),
            lambda: _build_warehouse_lists(tables, as_of, call_limit),
        ],
    )
    suppression_lists["in_flight"] = get_loaded_records(uploads).select("phone")
    return {reason: suppression_lists[reason] for reason in SUPPRESSION_REASONS}


def lead_suppression_flags(
    tables: Tables, as_of: date, call_limit: int = CALL_LIMIT
) -> DataFrame:
    """Flag cleaned leads by suppression reason, setting `callable` when no reason applies."""
    cleaned = cleaning.clean_leads(cleaning.standardize(tables.leads))
    flagged = flag_membership(
        cleaned, build_suppression_lists(tables, as_of, call_limit)
    )
    is_callable = combine_conditions(
        [~col(reason) for reason in SUPPRESSION_REASONS]
    ).alias("callable")
    return flagged.select(
        "row_id", "sheet", "phone", "email", *SUPPRESSION_REASONS, is_callable
    )


def suppression_waterfall(
    tables: Tables, as_of: date, call_limit: int = CALL_LIMIT
) -> DataFrame:
    """Count leads removed and remaining per sheet at each cleaning and suppression step.

    Steps apply cumulatively, so a lead is attributed to the first step that removes it.
    """
    cleaning_counts = cleaning.compute_cleaning_counts(
        cleaning.standardize(tables.leads)
    )
    step_counts = flag_membership(
        cleaning_counts, build_suppression_lists(tables, as_of, call_limit)
    ).withColumns(
        {
            reason: when(
                combine_conditions([~col(r) for r in SUPPRESSION_REASONS[: i + 1]]),
                col("repeated_phone"),
            )
            for i, reason in enumerate(SUPPRESSION_REASONS)
        }
    )
    steps = [*cleaning.CLEANING_STEPS, *SUPPRESSION_REASONS]
    remaining_counts = array(
        *(coalesce(F.sum(step), lit(0)) for step in ["raw", *steps])
    )
    index = col("index")
    count_before = get("left_after", index)
    count_after = get("left_after", index + 1)
    return (
        step_counts.groupBy("sheet")
        .agg(remaining_counts.alias("left_after"))
        .select("*", posexplode(lit(steps)).alias("index", "step"))
        .select(
            "sheet",
            (index + 1).alias("step_no"),
            "step",
            (count_before - count_after).alias("removed"),
            count_after.alias("remaining"),
        )
    )


def suppression_overlap(
    tables: Tables, as_of: date, call_limit: int = CALL_LIMIT
) -> DataFrame:
    """Count leads flagged per sheet and reason, both in total and by that reason alone.

    `only_reason` is the number of leads that removing the rule would make callable. The waterfall
    cannot show this because its counts depend on rule order.
    """
    reasons = array_compact(
        array(*(when(col(reason), reason) for reason in SUPPRESSION_REASONS))
    )
    is_only_reason = (size("reasons") == 1).cast("int")
    return (
        lead_suppression_flags(tables, as_of, call_limit)
        .groupBy("sheet", *SUPPRESSION_REASONS)
        .count()
        .withColumn("reasons", reasons)
        .withColumn("reason", explode("reasons"))
        .groupBy("sheet", "reason")
        .agg(
            F.sum("count").alias("flagged"),
            F.sum(is_only_reason * col("count")).alias("only_reason"),
        )
    )


def dialer_recall_list(
    tables: Tables, as_of: date, call_limit: int = CALL_LIMIT
) -> DataFrame:
    """Return records loaded in the dialer that a new mailing would suppress, with reason flags.

    A mailing is checked only at build time but is dialed for weeks. These records should be removed
    because the contact has since been blacklisted, opted out, purchased or exceeded the call limit.
    """
    suppression_lists = _build_warehouse_lists(
        tables.require(*INPUT_TABLES), as_of, call_limit
    )
    loaded = get_loaded_records(read_uploads(tables.mailing_files)).select(
        file_name().alias("file_name"),
        "row_no",
        "phone",
        normalize_email("e_mail").alias("email"),
    )
    flagged = flag_membership(loaded, suppression_lists).select(
        *loaded.columns, *suppression_lists
    )
    return flagged.filter(array_contains(array(*suppression_lists), True))

"""Per-phone contact profiles and a comparison of phone number formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ringfence.functions import phones
from ringfence.functions.measures import sum_money
from ringfence.operators.columns import union_by_name
from ringfence.plans.events import get_dialed_calls, deduplicate_calls
from ringfence.plans.leads.cleaning import raw_phone
from ringfence.plans.sales.orders import filter_production_orders
from ringfence.sources.tables import Tables


def phone_forms(tables: Tables) -> DataFrame:
    """Apply every normalization rule to each distinct raw phone in calls, the blacklist and buyers."""
    raw_phones = union_by_name(
        df.select(col(column).alias("raw"))
        for df, column in [
            (tables.calls, "phone_number"),
            (tables.blacklist, "telefone"),
            (tables.buyers, "celular"),
        ]
    )
    normalized_columns = {
        "digits": phones.extract_digits("raw"),
        "without_55": phones.without_55("raw"),
        "last_11_digits": phones.last_11_digits("raw"),
        "last_11_chars": phones.last_11_chars("raw"),
        "last_11_stripped": phones.last_11_stripped("raw"),
        "chars_3_to_13": phones.from_chat_id("raw"),
        "canonical": phones.canonical("raw"),
    }
    phone_counts = (
        raw_phones.dropna().groupBy("raw").agg(count("*").alias("occurrences"))
    )
    return phone_counts.withColumns(normalized_columns).withColumn(
        "is_mobile", phones.is_mobile("canonical")
    )


def contact_profile(tables: Tables) -> DataFrame:
    """Aggregate leads, applications, calls, tickets and orders into one row per phone.

    The sources are unioned and summed to avoid join fan-out, which would inflate the counts.
    """
    tables.require(
        "leads", "applicants", "calls", "chat_tickets", "buyers", "purchases"
    )

    def with_canonical_phone(df: DataFrame, phone_column: Column | str) -> DataFrame:
        return df.filter(phones.has_digit(phone_column)).withColumn(
            "phone", phones.canonical(phone_column)
        )

    def make_indicator(name: str) -> Column:
        return lit(1).alias(name)

    calls = deduplicate_calls(
        get_dialed_calls(tables.calls),
        "phone",
        col("start_agent_date").alias("contact_at"),
        col("answered").cast("int").alias("answered_count"),
    )
    tickets = (
        with_canonical_phone(tables.chat_tickets, "phonenumber_clean")
        .select("ticket_id", "phone", col("started_date").alias("contact_at"))
        .distinct()
    )
    order_totals = (
        filter_production_orders(tables.purchases)
        .groupBy("clienteid")
        .agg(count("*").alias("order_count"), F.sum("valortotal").alias("spent"))
    )
    accounts = with_canonical_phone(tables.buyers, "celular").join(
        order_totals, "clienteid", "left"
    )
    facts = union_by_name(
        [
            with_canonical_phone(tables.leads, raw_phone()).select(
                "phone", make_indicator("lead_rows")
            ),
            with_canonical_phone(tables.applicants, "phone").select(
                "phone", make_indicator("applicant_rows")
            ),
            calls.select(
                "phone", "contact_at", "answered_count", make_indicator("call_count")
            ),
            tickets.select("phone", "contact_at", make_indicator("ticket_count")),
            accounts.select("phone", "order_count", "spent"),
        ]
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0)).alias(name)

    return facts.groupBy("phone").agg(
        *map(
            sum_or_zero, ["lead_rows", "applicant_rows", "call_count", "answered_count"]
        ),
        sum_or_zero("ticket_count"),
        F.max("contact_at").alias("last_contact_at"),
        sum_or_zero("order_count"),
        sum_money("spent").alias("spent"),
    )

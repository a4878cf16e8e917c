"""Subscriber reports: active subscriptions, upcoming renewals and monthly growth and churn."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    desc_nulls_first,
    explode,
    greatest,
    last_day,
    least,
    lit,
    lpad,
    min_by,
    sequence,
    trim,
    year,
)

from ringfence.functions import phones
from ringfence.functions.dates import shift_months
from ringfence.functions.measures import MONEY_TOTAL_TYPE
from ringfence.functions.text import contact_key
from ringfence.operators.filters import filter_mobile, filter_time_window
from ringfence.operators.joins import join_lookup, exclude_listed_rows
from ringfence.operators.ranking import first_per_key
from ringfence.operators.running import with_row_number
from ringfence.plans.compliance.blacklist import get_blacklisted_phones
from ringfence.rules import sales as rules
from ringfence.rules.sheets import ACTIVE
from ringfence.sources.tables import Tables
from ringfence.storage import materialize

# Subscriber activity is stored as one bit per month end and must fit in a 64-bit integer.
MAX_TRACKED_MONTHS = 60


def _get_latest_settled_payments(payments: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's latest current settled payment. Null issue dates sort as latest."""
    current_payments = payments.filter(
        col("data_baixa").isNotNull()
        & (
            col("data_vencto")
            >= lit(as_of - timedelta(days=rules.CURRENT_PAYMENT_DAYS))
        )
        & (col("tipo_produto") != rules.COURSE_PAYMENT)
    )
    latest_first = [desc_nulls_first("data_emissao"), desc("payment_id")]
    return first_per_key(current_payments, ["cliente"], latest_first).withColumnRenamed(
        "cliente", "user_id"
    )


def last_settled_payment(tables: Tables, as_of: date) -> DataFrame:
    """Return each customer's latest settled payment and its program from the legacy catalogue."""
    catalogue = tables.products.groupBy(trim("codigo_produto").alias("code")).agg(
        min_by("programa_produto", "produtoid").alias("programa")
    )
    payments = _get_latest_settled_payments(tables.payments, as_of).withColumn(
        "code", lpad("cod_produto", rules.LEGACY_CODE_LENGTH, "0")
    )
    return join_lookup(payments, catalogue, ["code"]).select(
        "user_id", "payment_id", "programa", "valor_total", "data_emissao"
    )


def active_subscribers(tables: Tables, as_of: date) -> DataFrame:
    """List subscriptions not yet due for renewal, with contact details and last settled amount."""
    tables.require("subscriptions", "payments", "buyers")
    latest_payments = _get_latest_settled_payments(tables.payments, as_of).select(
        "user_id", "valor_total"
    )
    profiles = tables.buyers.withColumnRenamed("clienteid", "user_id")
    customers = profiles.join(latest_payments, "user_id", "full")
    active_subscriptions = filter_time_window(
        tables.subscriptions,
        "end_date",
        since=shift_months(as_of, rules.RENEWAL_MONTHS),
    )
    return join_lookup(active_subscriptions, customers, ["user_id"]).select(
        "program",
        "expertise",
        "area",
        "invoice_type",
        "payment_type",
        col("valor_total").alias("value"),
        "start_date",
        "end_date",
        "cpf",
        "email",
        col("cidade").alias("city"),
        "address",
        col("uf").alias("state"),
        phones.build_phone_number("ddd", "phone").alias("phone"),
        phones.build_phone_number("ddd", "phone_alt").alias("phone_alt"),
        "order_id",
        "user_id",
        col("user_name").alias("name"),
        col("user_birth_date").alias("birth_date"),
        "user_age",
    )


def active_subscriber_leads(tables: Tables, as_of: date) -> DataFrame:
    """Format active subscribers as a lead sheet, so their mailing needs no spreadsheet.

    Row ids are assigned by descending end date, so deduplication keeps each person's latest cycle.
    """
    leads = (
        active_subscribers(tables, as_of)
        .withColumn("copy", contact_key("email", "phone"))
        .select(*(col(name).cast("string") for name in ACTIVE.columns))
        .distinct()
    )
    latest_first = [datediff(lit(as_of), "end_date"), *ACTIVE.columns]
    return with_row_number(materialize(leads), [], latest_first).select(
        col("position").alias("row_id"),
        lit(ACTIVE.name).alias("sheet"),
        *ACTIVE.columns,
    )


def renewal_call_list(tables: Tables, as_of: date) -> DataFrame:
    """List reachable subscribers whose latest program cycle expires soon, with overdue balances."""
    tables.require("subscriptions", "payments", "buyers", "blacklist")
    expiring = (
        filter_time_window(tables.subscriptions, "end_date", since=as_of)
        .filter(col("program").isNotNull())
        .groupBy("user_id", "program")
        .agg(F.max("end_date").alias("end_date"))
        .filter(col("end_date") < lit(shift_months(as_of, rules.RENEWAL_MONTHS)))
    )
    contacts = tables.buyers.select(
        col("clienteid").alias("user_id"),
        phones.canonical(phones.build_phone_number("ddd", "phone")).alias("phone"),
    )
    reachable = exclude_listed_rows(
        filter_mobile(contacts),
        {"blacklisted": get_blacklisted_phones(tables.blacklist)},
    )
    overdue_balances = (
        tables.payments.filter(
            col("data_baixa").isNull() & (col("data_vencto") < lit(as_of))
        )
        .select("payment_id", col("cliente").alias("user_id"), "valor_total")
        .distinct()
        .groupBy("user_id")
        .agg(F.sum("valor_total").alias("overdue"))
    )
    return join_lookup(
        expiring,
        reachable.join(overdue_balances, "user_id", "left"),
        ["user_id"],
        "inner",
    ).select(
        "user_id",
        "program",
        "phone",
        "end_date",
        datediff("end_date", lit(as_of)).alias("days_left"),
        coalesce("overdue", lit(0)).cast(MONEY_TOTAL_TYPE).alias("overdue"),
    )


def subscriber_base_by_month(
    subscriptions: DataFrame, as_of: date, months: int = 15
) -> DataFrame:
    """Count active, gained and lost subscribers per program at the last `months` month ends.

    Each cycle is encoded as a bitmask of the month ends it covers, where bit 0 is the month end
    before the reporting period. A bitwise OR of each subscriber's masks merges duplicate and
    overlapping cycles without exploding them to one row per month.
    """
    if not 1 <= months <= MAX_TRACKED_MONTHS:
        raise ValueError(f"months must be from 1 to {MAX_TRACKED_MONTHS}")
    base_month = shift_months(as_of.replace(day=1), -months - 1)

    def mask_month_ends_before(day: Column) -> Column:
        month_offset = (
            (year(day) - base_month.year) * 12 + F.month(day) - base_month.month
        )
        num_bits = least(greatest(month_offset, lit(0)), lit(months + 1))
        return call_function("shiftleft", lit(1).cast("long"), num_bits) - 1

    coverage_mask = mask_month_ends_before(date_add("end_date", 1)).bitwiseAND(
        bitwise_not(mask_month_ends_before(col("start_date")))
    )
    mask_counts = (
        subscriptions.dropna(subset=["user_id", "program", "start_date", "end_date"])
        .groupBy("program", "user_id")
        .agg(bit_or(coverage_mask).alias("mask"))
        .groupBy("program", "mask")
        .count()
    )
    month, user_count = col("month"), col("count")
    is_active = bit_get("mask", month)
    was_active = bit_get("mask", month - 1)
    return (
        mask_counts.withColumn("month", explode(sequence(lit(1), lit(months))))
        .filter(is_active + was_active > 0)
        .groupBy(
            "program", last_day(add_months(lit(base_month), month)).alias("month_end")
        )
        .agg(
            F.sum(user_count * is_active).alias("active"),
            F.sum(user_count * is_active * (1 - was_active)).alias("gained"),
            F.sum(user_count * was_active * (1 - is_active)).alias("lost"),
        )
    )

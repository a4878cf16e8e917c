"""Attribution of orders to preceding calls and abandoned carts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit, nullif

from ringfence.functions import phones
from ringfence.functions.dates import day_of, days_since, parse_sheet_date
from ringfence.functions.text import normalize_email
from ringfence.operators.temporal import Events, asof_join
from ringfence.plans.events import (
    to_call_events,
    filter_by_phones,
    get_timestamped_calls,
)
from ringfence.plans.sales.orders import (
    ordered_at,
    filter_production_orders,
    get_valid_orders,
)
from ringfence.rules.sheets import CART
from ringfence.sources.tables import Tables


def call_to_sale_attribution(
    tables: Tables, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each valid order to the buyer's last answered call within `lookback`, if any."""
    orders = get_valid_orders(
        tables.purchases.dropna(subset="datahora"), tables.buyers
    ).select(
        "compraid",
        ordered_at().alias("ordered_at"),
        "valortotal",
        phones.canonical("celular").alias("phone"),
    )
    answered_calls = filter_by_phones(
        get_timestamped_calls(tables.calls).filter("answered"), orders
    ).select("call_id", "phone", "start_agent_date", "campaign_id", "tablename")
    attributed = asof_join(
        orders, "ordered_at", to_call_events(answered_calls), "call", within=lookback
    )
    return attributed.select(
        "compraid",
        "ordered_at",
        "valortotal",
        "call.call_id",
        "call.campaign_id",
        "call.tablename",
    )


def cart_recovery(tables: Tables, as_of: date, within_days: int = 30) -> DataFrame:
    """Return each abandoned cart's age and first order within `within_days`, matched by email."""
    email = nullif(normalize_email("email"), lit("")).alias("email")
    carts = tables.leads.filter(col("sheet") == CART.name).select(
        "row_id", email, parse_sheet_date("data").cast("timestamp_ntz").alias("left_at")
    )
    orders = (
        filter_production_orders(tables.purchases)
        .join(tables.buyers, "clienteid")
        .select(email, "datahora", "compraid", "valortotal")
    )
    carts_with_orders = asof_join(
        carts,
        "left_at",
        Events(orders, ["email"], "datahora", "compraid"),
        "order",
        forward=True,
        # Carts are timestamped at midnight, so extend the window to include the entire last day.
        within=timedelta(days=within_days + 1) - timedelta.resolution,
    )
    cart_date = day_of("left_at")
    return carts_with_orders.select(
        "row_id",
        cart_date.alias("cart_date"),
        days_since(cart_date, as_of).alias("days_since"),
        "order.compraid",
        datediff(day_of("order.datahora"), cart_date).alias("days_to_order"),
        "order.valortotal",
    )

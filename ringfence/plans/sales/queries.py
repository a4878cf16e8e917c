"""Named queries for orders, revenue and subscribers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringfence.plans.sales import attribution, orders, revenue, subscribers
from ringfence.rules.sales import REPORT_SINCE
from ringfence.rules.scopes import RUN_DATE
from ringfence.sources.tables import Tables


def classify_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order line's business date, sales channel, standard program code and area."""
    return orders.classify_order_lines(Tables(spark, data_dir))


def recent_sales(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the last three months of order lines with buyer, program, prorated value and channel."""
    return orders.recent_sales(Tables(spark, data_dir), as_of)


def daily_sales(
    spark: SparkSession, data_dir: str, *, since: date = REPORT_SINCE
) -> DataFrame:
    """Aggregate program line counts and prorated revenue by business date and channel."""
    return revenue.daily_sales(Tables(spark, data_dir), since)


def hourly_sales_by_area(
    spark: SparkSession, data_dir: str, *, since: date = REPORT_SINCE
) -> DataFrame:
    """Aggregate the daily sales metrics by hour of day, professional area and channel."""
    return revenue.hourly_sales_by_area(Tables(spark, data_dir), since)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile charged totals with reported revenue, by order exclusion reason."""
    return revenue.revenue_reconciliation(Tables(spark, data_dir))


def active_subscribers(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """List subscriptions with at least two months left, with contacts and last settled amount."""
    return subscribers.active_subscribers(Tables(spark, data_dir), as_of)


def active_subscriber_leads(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Build the active-subscriber lead sheet from subscriptions, replacing the manual sheet."""
    return subscribers.active_subscriber_leads(Tables(spark, data_dir), as_of)


def last_settled_payment(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each customer's latest settled payment and its program from the legacy catalogue."""
    return subscribers.last_settled_payment(Tables(spark, data_dir), as_of)


def renewal_call_list(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """List reachable subscribers whose last cycle ends within two months, with overdue balances."""
    return subscribers.renewal_call_list(Tables(spark, data_dir), as_of)


def subscriber_base_by_month(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Count active, gained and lost subscribers per program at the last 15 month ends."""
    return subscribers.subscriber_base_by_month(
        Tables(spark, data_dir).subscriptions, as_of
    )


def call_to_sale_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the buyer's last answered call in the preceding seven days."""
    return attribution.call_to_sale_attribution(Tables(spark, data_dir))


def cart_recovery(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each abandoned cart's age and the customer's first order within 30 days, if any."""
    return attribution.cart_recovery(Tables(spark, data_dir), as_of)

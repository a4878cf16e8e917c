"""Program revenue by day, hour, area and channel, and reconciliation against charged totals."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from ringfence.functions.dates import day_of, hour_label, month_of, utc_to_local
from ringfence.functions.measures import sum_money
from ringfence.operators.aggregates import totals_by_bucket
from ringfence.operators.joins import join_lookup
from ringfence.plans.sales.orders import (
    SALES_TABLES,
    ordered_at,
    get_product_lines,
    get_valid_orders,
)
from ringfence.rules import sales as rules
from ringfence.rules.areas import LISTED_REPORT_AREA, UNLISTED_REPORT_AREA
from ringfence.sources.tables import Tables


def _compute_program_revenue(tables: Tables, since: date) -> DataFrame:
    """Compute the program line count and prorated revenue per valid order and area.

    Only orders in the reporting period are prorated. Lines are pre-aggregated by area, so each
    order's window partition has at most one row per area, regardless of its line count.
    """
    tables.require(*SALES_TABLES)
    area = coalesce(LISTED_REPORT_AREA("area"), UNLISTED_REPORT_AREA("nomeresumido"))
    list_price = col("valor")
    order_price = F.sum("valor").over(Window.partitionBy("compraid"))
    order_cols = ["compraid", "datahora", "codvendedor", "valortotal"]
    orders = get_valid_orders(tables.purchases, tables.buyers, since).select(
        *order_cols
    )
    return (
        join_lookup(
            get_product_lines(tables, rules.PROGRAM), orders, ["compraid"], "inner"
        )
        .groupBy(*order_cols, area.alias("area"))
        .agg(count("*").alias("lines"), F.sum("valor").alias("valor"))
        .withColumn(
            "share", try_divide(list_price.cast("double"), order_price.cast("double"))
        )
        .withColumn("revenue", col("share") * col("valortotal"))
        .withColumn("channel", rules.REPORT_CHANNEL("codvendedor"))
    )


def daily_sales(tables: Tables, since: date = rules.REPORT_SINCE) -> DataFrame:
    """Aggregate lines sold (ven) and revenue (receita) by business date and channel, latest first.

    Inbound sales are included in the call centre bucket (cc). Renewals are included only in the
    overall total (geral).
    """
    channel = col("channel")
    buckets = {
        "cc": channel.isin(rules.CALL_CENTER, rules.INBOUND),
        "representantes": channel == rules.REPRESENTATIVES,
        "site": channel == rules.WEB,
        "geral": lit(True),
    }
    program_sales = (
        _compute_program_revenue(tables, since)
        .withColumn("data", day_of(ordered_at()))
        .withColumnsRenamed({"lines": "ven", "revenue": "receita"})
    )
    return (
        totals_by_bucket(program_sales, ["data"], buckets, count="ven", value="receita")
        .withColumnRenamed("ven_geral", "vendas_geral")
        .orderBy(desc("data"))
    )


def hourly_sales_by_area(tables: Tables, since: date = rules.REPORT_SINCE) -> DataFrame:
    """Aggregate the `daily_sales` metrics by hour (no time zone conversion), area and channel."""
    return (
        _compute_program_revenue(tables, since)
        .groupBy(hour_label("datahora").alias("hr"), "area", "channel")
        .agg(F.sum("lines").alias("line_count"), F.sum("revenue").alias("revenue"))
    )


def revenue_reconciliation(tables: Tables) -> DataFrame:
    """Aggregate order counts and charged totals by month and first matching exclusion reason."""
    tables.require(*SALES_TABLES)
    is_program = col("tipoproduto") == rules.PROGRAM
    line_totals = (
        tables.purchase_items.join(tables.products, "produtoid", "left")
        .groupBy("compraid")
        .agg(
            count_if(is_program).alias("program_lines"),
            F.sum(when(is_program, col("valor"))).alias("list_price"),
        )
    )
    no_list_price = coalesce("list_price", lit(0)) == 0
    reason = (
        when(~col("ambiente").eqNullSafe(rules.PRODUCTION), "not_production")
        .when(col("nome").isNull(), "no_buyer")
        .when(rules.TEST_BUYER("nome"), "test_buyer")
        .when(col("program_lines").isNull(), "no_lines")
        .when(col("program_lines") == 0, "no_program_lines")
        .when(col("valortotal").isNull() | no_list_price, "not_prorated")
        .otherwise("reported")
    )
    return (
        tables.purchases.join(tables.buyers, "clienteid", "left")
        .join(line_totals, "compraid", "left")
        .groupBy(
            month_of(utc_to_local("datahora")).alias("month"), reason.alias("reason")
        )
        .agg(count("*").alias("order_count"), sum_money("valortotal").alias("charged"))
    )

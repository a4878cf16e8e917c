"""Order validation and order line enrichment with date, channel, program and area."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, when

from ringfence.functions import phones
from ringfence.functions.dates import day_of, shift_months, utc_to_local
from ringfence.operators.aggregates import with_share
from ringfence.operators.joins import join_lookup
from ringfence.rules import sales as rules
from ringfence.rules.areas import UNLISTED_LINE_AREA
from ringfence.sources.tables import Tables
from ringfence.storage import materialize

SALES_TABLES = ("purchases", "purchase_items", "products", "buyers")

_SALE_COLUMNS = (
    "item_id valor produtoid tipoproduto nomeresumido area compraid datahora valortotal "
    "formapagamento codvendedor clienteid nome email celular cidade uf"
).split()


def ordered_at() -> Column:
    """Return the order's local timestamp. Only web orders are stored in UTC and need conversion."""
    seller = col("codvendedor")
    is_utc = seller.isNull() | (seller == rules.UTC_SELLER)
    return when(is_utc, utc_to_local("datahora")).otherwise(col("datahora"))


def filter_production_orders(purchases: DataFrame) -> DataFrame:
    return purchases.filter(col("ambiente") == rules.PRODUCTION)


def filter_valid_buyers(buyers: DataFrame) -> DataFrame:
    """Exclude test accounts and accounts with a null name."""
    return buyers.filter(col("nome").isNotNull() & ~rules.TEST_BUYER("nome"))


def get_valid_orders(
    purchases: DataFrame, buyers: DataFrame, since: date | None = None
) -> DataFrame:
    """Return production orders joined to valid buyers.

    `since` is an inclusive lower bound on the local order date. This filter treats the timestamp
    as UTC regardless of seller.
    """
    orders = filter_production_orders(purchases)
    if since is not None:
        # The first filter enables predicate pushdown and is safe because local time is behind UTC.
        start_date = lit(since)
        orders = orders.filter(col("datahora") >= start_date).filter(
            day_of(utc_to_local("datahora")) >= start_date
        )
    return orders.join(filter_valid_buyers(buyers), "clienteid")


def get_product_lines(tables: Tables, *product_types: str) -> DataFrame:
    """Return order lines joined to products of the given types."""
    products = tables.products.filter(col("tipoproduto").isin(*product_types))
    return tables.purchase_items.join(products, "produtoid")


def _line_labels() -> dict[str, Column]:
    return {
        "dt": day_of(ordered_at()),
        "channel": rules.LINE_CHANNEL("codvendedor"),
        "program": rules.STANDARD_PROGRAM("nomeresumido"),
        "area": coalesce("area", UNLISTED_LINE_AREA("nomeresumido")),
    }


def classify_order_lines(tables: Tables) -> DataFrame:
    """Derive the business date, channel, program and area of each line with a matching order."""
    lines = tables.purchase_items.join(tables.purchases, "compraid")
    labels = _line_labels()
    return (
        lines.join(tables.products, "produtoid", "left")
        .withColumns(labels)
        .select("item_id", *labels)
    )


def _get_recent_orders(tables: Tables, as_of: date) -> DataFrame:
    external_orders = tables.purchases.filter(
        ~col("codvendedor").eqNullSafe(rules.INTERNAL_SELLER)
    )
    orders = get_valid_orders(
        external_orders, tables.buyers, shift_months(as_of, -rules.RECENT_MONTHS)
    )
    return orders.withColumns(
        {"celular": phones.last_11_stripped("celular"), "email": lower("email")}
    )


def recent_sales(tables: Tables, as_of: date) -> DataFrame:
    """Return recent program and course lines with buyer details, prorating the full order total."""
    tables.require(*SALES_TABLES)
    lines = get_product_lines(tables, rules.PROGRAM, rules.COURSE)
    # Prorating scans the lines twice, so materialize the small recent subset first.
    recent_lines = materialize(
        lines.join(_get_recent_orders(tables, as_of), "compraid").select(_SALE_COLUMNS)
    )
    return (
        with_share(recent_lines, "compraid", "valor")
        .withColumns(_line_labels())
        .selectExpr(
            "item_id",
            "celular",
            "tipoproduto",
            "dt",
            "compraid AS id",
            "clienteid AS user_id",
            "nome AS name",
            "email",
            "cidade AS city",
            "uf AS state",
            "produtoid AS product_id",
            "program",
            "area",
            "share * valortotal AS value",
            "formapagamento AS payment_type",
            "codvendedor AS channel_id",
            "channel",
        )
    )


def get_recent_buyers(tables: Tables, as_of: date) -> DataFrame:
    """Return `celular` and `email` for each order in `recent_sales`, avoiding proration cost."""
    order_ids = (
        get_product_lines(tables, rules.PROGRAM, rules.COURSE)
        .select("compraid")
        .distinct()
    )
    orders = join_lookup(
        _get_recent_orders(tables, as_of), order_ids, ["compraid"], "left_semi"
    )
    return orders.select("celular", "email")

"""Tests for business dates, proration and consistency across the sales reports."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ringfence.plans.sales import attribution, orders, queries, subscribers
from ringfence.rules.scopes import RUN_DATE
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    PHONE,
    time_from_noon,
    make_call,
    make_lead,
    table,
    make_tables,
)

BUYERS = [{"nome": "Ana", "celular": PHONE, "email": "lead1@example.com"}]


def order(stamp, seller="9001", total=90) -> dict:
    return {
        "clienteid": 1,
        "ambiente": "P",
        "datahora": stamp,
        "codvendedor": seller,
        "valortotal": Decimal(total),
    }


def line(order_id, price, product=1) -> dict:
    return {"compraid": order_id, "produtoid": product, "valor": Decimal(price)}


def test_only_web_orders_are_converted_to_local_time(spark):
    timestamp = datetime(2026, 3, 1, 2, 30)
    inputs = make_tables(
        spark,
        purchases=[order(timestamp, seller) for seller in (None, "8000", "8001")],
        purchase_items=[line(n, 1) for n in (1, 2, 3, 4)],
    )
    actual = {
        row.item_id: row.dt for row in orders.classify_order_lines(inputs).collect()
    }
    assert actual == {1: date(2026, 2, 28), 2: date(2026, 2, 28), 3: date(2026, 3, 1)}


def test_order_total_is_prorated_across_eligible_lines(spark):
    inputs = make_tables(
        spark,
        buyers=BUYERS,
        products=[{"tipoproduto": "P"}, {"tipoproduto": "L"}],
        purchases=[
            order(time_from_noon()),
            order(time_from_noon()),
            order(time_from_noon(), seller="123"),
        ],
        purchase_items=[
            line(1, 30),
            line(1, 70),
            line(1, 500, product=2),
            line(2, 0),
            line(3, 9),
        ],
    )
    actual = {
        row.item_id: row.value
        for row in orders.recent_sales(inputs, RUN_DATE).collect()
    }
    assert actual == {1: pytest.approx(27), 2: pytest.approx(63), 4: None}


def test_daily_hourly_and_reconciliation_revenue_match(spark, data_dir):
    daily_rows = queries.daily_sales(spark, data_dir).collect()
    hourly_rows = queries.hourly_sales_by_area(spark, data_dir).collect()
    reported_df = queries.revenue_reconciliation(spark, data_dir).filter(
        "reason = 'reported' AND month >= DATE '2026-03-01'"
    )
    revenue = sum(row.receita_geral or 0 for row in daily_rows)
    assert sum(row.revenue or 0 for row in hourly_rows) == pytest.approx(revenue)
    assert float(sum(row.charged for row in reported_df.collect())) == pytest.approx(
        revenue
    )
    assert daily_rows == sorted(daily_rows, key=lambda row: row.data, reverse=True)


def test_call_attribution_window_is_exactly_seven_days(spark):
    timestamps = [
        time_from_noon(microseconds=-1),
        time_from_noon(),
        time_from_noon(days=7),
        time_from_noon(days=7, microseconds=1),
    ]
    inputs = make_tables(
        spark,
        buyers=BUYERS,
        purchases=list(map(order, timestamps)),
        calls=[make_call(wrap=5)] * 2,
    )
    attributed_df = attribution.call_to_sale_attribution(inputs).select(
        "compraid", "call_id"
    )
    assert dict(attributed_df.collect()) == {1: None, 2: 2, 3: 2, 4: None}


def test_cart_recovery_window_includes_all_of_day_30(spark):
    carts = [
        make_lead(1, "base_carrinho", data=day)
        for day in ("01/04/2026", "31/03/2026", "ontem")
    ]
    inputs = make_tables(
        spark,
        buyers=BUYERS,
        leads=carts,
        purchases=[order(datetime(2026, 5, 1, 23, 59, 59))],
    )
    recovery_df = attribution.cart_recovery(inputs, RUN_DATE).select(
        "row_id", "days_since", "days_to_order"
    )
    assert_same_rows(recovery_df.collect(), [(1, 61, 30), (2, 62, None), (3, 0, None)])


def test_active_subscriber_is_counted_once_per_month_end(spark):
    cycles = [
        (date(2019, 1, 1), date(2026, 3, 30)),
        (date(2026, 2, 1), date(2026, 2, 28)),
        (date(2026, 5, 31), date(9999, 12, 31)),
        (date(2026, 5, 1), date(2026, 3, 1)),
    ]
    rows = [
        {"user_id": 1, "program": "A", "start_date": start, "end_date": end}
        for start, end in cycles
    ]
    monthly_df = subscribers.subscriber_base_by_month(
        table(spark, "subscriptions", rows), RUN_DATE, 4
    )
    assert_same_rows(
        monthly_df.drop("program").collect(),
        [
            (date(2026, 2, 28), 1, 0, 0),
            (date(2026, 3, 31), 0, 0, 1),
            (date(2026, 5, 31), 1, 1, 0),
        ],
    )

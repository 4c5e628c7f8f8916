"""Hand-worked cases: NULLs, ties, orphans, tolerance boundaries and out-of-calendar rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from martlet.functions.dates import build_calendar
from martlet.operators import kpis, quality

ORDER_SCHEMA = ("order_id bigint, customer_id bigint, date_key int, status string, subtotal decimal(18,2), "
                "tax decimal(18,2), shipping decimal(18,2), total_amount decimal(18,2)")
ITEM_SCHEMA = "order_id bigint, product_id bigint, quantity int, unit_price decimal(18,2), line_total decimal(18,2)"


@pytest.fixture(scope="module")
def star(spark):
    # Made-up customers, products, logins, orders and lines for the test.
    cal = build_calendar(spark, dt.date(2024, 3, 31), 93)
    customers = spark.createDataFrame([(1, "Ada"), (2, "Ben"), (3, "Ben"), (4, "Cy"), (5, "Di")],
                                      "customer_id bigint, customer_name string")
    products = spark.createDataFrame([(10, "Mug"), (11, "Mug"), (12, "Pen"), (13, "Cap")],
                                     "product_id bigint, product_name string")
    logins = spark.createDataFrame([(1, 20240101), (1, 20240102), (4, 20240110), (2, 20240229),
                                    (None, 20240305), (1, 20250101)], "customer_id bigint, date_key int")
    orders = spark.createDataFrame([
        (100, 1, 20231231, "completed", D("10.00"), D("1.00"), D("0.00"), D("11.00")),
        (101, 1, 20240101, "completed", D("1.00"), D("0.00"), D("0.00"), D("1.02")),
        (102, 2, 20240101, "open", D("20.00"), D("2.00"), D("5.00"), D("27.03")),
        (103, 3, 20240115, "completed", D("30.00"), D("-3.00"), D("-1.00"), D("26.00")),
        (104, 99, 20240301, "completed", D("5.00"), None, D("0.00"), D("9.00")),
        (105, 1, 20240301, "completed", None, None, None, None),
        (106, 2, 20250101, "open", D("7.00"), D("0.00"), D("0.00"), D("7.00")),
    ], ORDER_SCHEMA)
    items = spark.createDataFrame([
        (100, 10, 2, D("5.00"), D("10.00")), (101, 12, 1, D("1.00"), D("1.02")),
        (102, 11, 2, D("5.00"), D("10.03")), (999, 12, 3, D("1.00"), D("3.00")),
        (None, 12, 1, None, None), (103, 77, 1, D("30.00"), D("30.00")),
    ], ITEM_SCHEMA)
    return dict(cal=cal, customers=customers, products=products, logins=logins, orders=orders, items=items)


def test_kpi_daily(star):
    got = {(r.date_value, r.orders, r.revenue, r.aov) for r in kpis.kpi_daily(star["orders"], star["cal"]).collect()}
    assert got == {(dt.date(2023, 12, 31), 1, D("11.00"), D("11.000000")),
                   (dt.date(2024, 1, 1), 2, D("28.05"), D("14.025000")),
                   (dt.date(2024, 1, 15), 1, D("26.00"), D("26.000000")),
                   (dt.date(2024, 3, 1), 2, D("9.00"), D("9.000000"))}


def test_kpi_monthly_sorted(star):
    got = [(r.year, r.month, r.orders, r.revenue, r.aov) for r in kpis.kpi_monthly(star["orders"], star["cal"]).collect()]
    assert got == [(2023, 12, 1, D("11.00"), D("11.000000")), (2024, 1, 3, D("54.05"), D("18.016667")),
                   (2024, 3, 2, D("9.00"), D("9.000000"))]


def test_products_and_top(star):
    perf = {(r.product_id, r.units_sold, r.revenue) for r in
            kpis.product_performance(star["items"], star["products"]).collect()}
    assert perf == {(10, 2, D("10.00")), (11, 2, D("10.00")), (12, 5, D("4.00"))}
    top = [r.product_id for r in kpis.product_top20(star["items"], star["products"]).collect()]
    assert top == [10, 11, 12]


def test_customer_value(star):
    got = {(r.customer_id, r.orders, r.total_spend, r.aov) for r in
           kpis.customer_value(star["orders"], star["customers"]).collect()}
    assert got == {(1, 3, D("12.02"), D("6.010000")), (2, 2, D("34.03"), D("17.015000")),
                   (3, 1, D("26.00"), D("26.000000"))}


def test_mau_and_login_to_buy(star):
    mau = [(r.year, r.month, r.mau) for r in kpis.mau_monthly(star["logins"], star["cal"]).collect()]
    assert mau == [(2024, 1, 2), (2024, 2, 1), (2024, 3, 0)]
    ltb = [(r.month, r.users_logged_in, r.buyers, r.login_to_buy_rate) for r in
           kpis.login_to_buy_monthly(star["logins"], star["orders"], star["cal"]).collect()]
    assert ltb == [(1, 2, 3, D("1.5000")), (2, 1, 0, D("0.0000")), (3, 0, 2, None)]


def test_customer_metrics(star):
    got = [(r.customer_id, r.orders_completed, r.lifetime_value_completed) for r in
           kpis.customer_metrics(star["orders"], star["customers"]).collect()]
    assert got == [(3, 1, D("26.00")), (1, 3, D("12.02")), (2, 0, D("0.00")), (4, 0, D("0.00")), (5, 0, D("0.00"))]


def test_quality_counts(star):
    got = {r.check_name: r.violations for r in quality.quality_report(star["orders"], star["items"]).collect()}
    assert got == {"bad_total_rows": 1, "orphan_items": 2, "negative_money_rows": 1, "bad_line_total_rows": 1}


def test_quality_report_on_empty_input(spark):
    orders = spark.createDataFrame([], ORDER_SCHEMA)
    items = spark.createDataFrame([], ITEM_SCHEMA)
    got = {r.check_name: r.violations for r in quality.quality_report(orders, items).collect()}
    assert got == dict.fromkeys(quality.CHECK_NAMES, 0)


def test_quality_accepts_alias_columns(star):
    orders = star["orders"].withColumnRenamed("total_amount", "total")
    items = star["items"].withColumnRenamed("quantity", "qty")
    got = {r.check_name: r.violations for r in quality.quality_report(orders, items).collect()}
    assert got["bad_total_rows"] == 1 and got["bad_line_total_rows"] == 1

"""Cross-query laws and independence from input partitioning."""

from pyspark.sql import functions as F

from martlet.functions.dates import build_calendar
from martlet.operators import activity, kpis, sales
from martlet.sources.tables import read_table


def _cal(spark):
    return build_calendar(spark, "2025-12-31", 731)


def test_daily_sums_to_monthly(spark, odd_dir):
    orders = read_table(spark, odd_dir, "fact_order")
    daily = kpis.kpi_daily(orders, _cal(spark)).groupBy("year", "month").agg(
        F.sum("orders").alias("o"), F.sum("revenue").alias("r"))
    monthly = {(r.year, r.month): (r.orders, r.revenue) for r in kpis.kpi_monthly(orders, _cal(spark)).collect()}
    assert {(r.year, r.month): (r.o, r.r) for r in daily.collect()} == monthly


def test_top20_is_prefix_of_sorted_performance(spark, odd_dir):
    items, products = read_table(spark, odd_dir, "fact_order_item"), read_table(spark, odd_dir, "dim_product")
    perf = kpis.product_performance(items, products).collect()
    ordered = sorted(perf, key=lambda r: (r.revenue is None, -(r.revenue or 0), r.product_id))
    assert [tuple(r) for r in kpis.product_top20(items, products).collect()] == [tuple(r) for r in ordered[:20]]


def test_mau_equals_logged_in_users(spark, odd_dir):
    logins, orders = read_table(spark, odd_dir, "fact_login"), read_table(spark, odd_dir, "fact_order")
    mau = {(r.year, r.month): r.mau for r in kpis.mau_monthly(logins, _cal(spark)).collect()}
    ltb = {(r.year, r.month): r.users_logged_in for r in
           kpis.login_to_buy_monthly(logins, orders, _cal(spark)).collect()}
    assert mau == ltb
    overlap = sales.login_buy_overlap_monthly(logins, orders, _cal(spark)).collect()
    assert all(r.rate is None or r.rate <= 1 for r in overlap)


def test_filled_and_rolling_laws(spark, odd_dir):
    orders, logins = read_table(spark, odd_dir, "fact_order"), read_table(spark, odd_dir, "fact_login")
    filled = {r.date_value: r for r in sales.kpi_daily_filled(orders, _cal(spark)).collect()}
    assert len(filled) == 731
    for r in kpis.kpi_daily(orders, _cal(spark)).collect():
        assert (filled[r.date_value].orders, filled[r.date_value].revenue, filled[r.date_value].aov) == \
            (r.orders, r.revenue, r.aov)
    dau = {r.date_value: r.dau for r in activity.daily_active_users(logins.where("customer_id IS NOT NULL"),
                                                                     _cal(spark)).collect()}
    for r in activity.rolling_active_users(logins, _cal(spark)).collect():
        assert r.active_28d >= dau.get(r.date_value, 0)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    orders = read_table(spark, odd_dir, "fact_order")
    logins = read_table(spark, odd_dir, "fact_login")

    def run(n):
        o, lg = orders.repartition(n), logins.repartition(n)
        return ([tuple(r) for r in kpis.kpi_monthly(o, _cal(spark)).collect()],
                sorted(tuple(r) for r in sales.top_customers_per_month(o, _cal(spark)).collect()),
                sorted(tuple(r) for r in activity.login_sessions(lg).collect()))

    assert run(1) == run(7)

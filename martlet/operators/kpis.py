"""Order, product, customer and login KPIs over the commerce star.

Every KPI pre-aggregates the fact table on its narrowest key first (the
integer day key, the product or customer id), so the shuffle carries one
partial row per key and map task, whatever the skew of the input. The small
aggregated result is then joined to the calendar (broadcast: its size is the
calendar span, not the data) or to a dimension (a shuffle join, or a
broadcast that adaptive execution picks from measured sizes).

Calendar joins are inner: facts whose day key is null, invalid or outside the
calendar drop, and periods without facts get no row. No KPI filters on order
status, and no KPI de-duplicates versions or resends unless its name says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.dates import within_calendar
from martlet.functions.numbers import exact_mean, round_ratio
from martlet.functions.text import strip_text

MONEY_SUM = "decimal(28,2)"
MEAN = "decimal(22,6)"


def _cal(calendar: DataFrame, *cols: str) -> DataFrame:
    return F.broadcast(calendar.select("date_key", *cols))


def _daily_order_partials(orders: DataFrame) -> DataFrame:
    """Per day key: counted orders, revenue and the count of non-null totals."""
    return orders.groupBy("date_key").agg(
        F.count("order_id").alias("orders"),
        F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("n_total"),
    )


def kpi_daily(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Order count, revenue and average order value per calendar day with orders.

    ``orders`` counts non-null order ids, ``revenue`` sums non-null totals
    and ``aov`` is their mean rounded half away from zero to 6 decimals, so
    ``aov`` is not always ``revenue / orders``.
    """
    per_day = _daily_order_partials(within_calendar(orders, calendar)).join(
        _cal(calendar, "date_value", "year", "month", "month_name"), "date_key")
    return per_day.select(
        "date_value", "year", "month", "month_name",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        exact_mean(F.col("revenue"), F.col("n_total"), 6, MEAN).alias("aov"),
    )


def _monthly_order_measures(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    per_day = _daily_order_partials(within_calendar(orders, calendar)).join(
        _cal(calendar, "year", "month", "month_name"), "date_key")
    return per_day.groupBy("year", "month", "month_name").agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("n_total").alias("n_total"),
    )


def kpi_monthly(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """The daily measures per calendar month, in date order."""
    m = _monthly_order_measures(orders, calendar)
    return m.select(
        "year", "month", "month_name",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        exact_mean(F.col("revenue"), F.col("n_total"), 6, MEAN).alias("aov"),
    ).orderBy("year", "month")


def monthly_kpis(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Export feed ``vw_monthly_kpis``: :func:`kpi_monthly` under export names."""
    return kpi_monthly(orders, calendar).select(
        F.col("year").alias("order_year"), F.col("month").alias("order_month"),
        "orders", "revenue", "aov").orderBy("order_year", "order_month")


def line_revenue(items: DataFrame, use_line_total: bool = False) -> Column:
    """Revenue of one order line: quantity x unit price (or the stored line total)."""
    if use_line_total:
        return F.col("line_total")
    return F.col("quantity") * F.col("unit_price")


def product_performance(items: DataFrame, products: DataFrame,
                        use_line_total: bool = False) -> DataFrame:
    """Units and revenue per known product over all order lines.

    Orphan and repeated lines count; lines of unknown products drop; a
    product's revenue is NULL when no line has a price. Lines are summed per
    product before the product join, so a product on a third of all lines
    costs one partial row per map task.
    """
    per_product = items.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum(line_revenue(items, use_line_total)).alias("revenue"),
    )
    return per_product.join(products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name",
        F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def product_top20(items: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-revenue products; NULL revenue last, ties by smaller id.

    Runs as a top-k (``TakeOrderedAndProject``): each task keeps its own best
    ``n`` rows, so no global sort happens.
    """
    return (product_performance(items, products)
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
            .limit(n))


def customer_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """All-time order count, spend and mean order value per known customer."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("total_amount").alias("total_spend"),
        F.count("total_amount").alias("n_total"),
    )
    return per_customer.join(customers.select("customer_id", "customer_name"), "customer_id").select(
        "customer_id", "customer_name",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("total_spend").cast(MONEY_SUM).alias("total_spend"),
        exact_mean(F.col("total_spend"), F.col("n_total"), 6, MEAN).alias("aov"),
    )


def _logins_with_month(logins: DataFrame, calendar: DataFrame) -> DataFrame:
    return within_calendar(logins.select("customer_id", "date_key"), calendar).join(
        _cal(calendar, "year", "month", "month_name"), "date_key")


def mau_monthly(logins: DataFrame, calendar: DataFrame) -> DataFrame:
    """Exact distinct customers who logged in, per calendar month, in date order.

    The distinct count first de-duplicates (month, customer) pairs map-side,
    so a customer with a third of all logins adds one row per map task.
    """
    return (_logins_with_month(logins, calendar)
            .groupBy("year", "month", "month_name")
            .agg(F.countDistinct("customer_id").cast("bigint").alias("mau"))
            .orderBy("year", "month"))


def monthly_mau(logins: DataFrame, calendar: DataFrame) -> DataFrame:
    """Export feed ``vw_monthly_mau``: :func:`mau_monthly` under export names."""
    return mau_monthly(logins, calendar).select(
        F.col("year").alias("login_year"), F.col("month").alias("login_month"),
        "mau").orderBy("login_year", "login_month")


def login_to_buy_monthly(logins: DataFrame, orders: DataFrame,
                         calendar: DataFrame) -> DataFrame:
    """Distinct buyers over distinct logged-in customers per login month.

    Buyers are counted independently of logins, so the rate can exceed 1.
    Months with orders but no login are absent; months with logins and no
    orders have 0 buyers.
    """
    logged = (_logins_with_month(logins, calendar).groupBy("year", "month")
              .agg(F.countDistinct("customer_id").alias("users_logged_in")))
    buyers = (within_calendar(orders.select("customer_id", "date_key"), calendar)
              .join(_cal(calendar, "year", "month"), "date_key")
              .groupBy("year", "month")
              .agg(F.countDistinct("customer_id").alias("buyers")))
    joined = logged.join(buyers, ["year", "month"], "left")
    users = F.col("users_logged_in").cast("bigint")
    b = F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint")
    return joined.select(
        "year", "month", users.alias("users_logged_in"), b.alias("buyers"),
        round_ratio(b, users, 4, "decimal(38,4)").alias("login_to_buy_rate"),
    ).orderBy("year", "month")


def is_completed(status: Column) -> Column:
    """Status equals 'completed', ignoring case and surrounding white space."""
    return F.lower(strip_text(status)) == F.lit("completed")


def customer_metrics(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Export feed ``vw_customer_metrics``: completed orders and value per customer.

    Every customer row appears, with 0 orders and 0.00 value when it has no
    completed order. Highest value first, then smaller customer id.
    """
    done = (orders.where(is_completed(F.col("status")))
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders_completed"),
                 F.sum("total_amount").alias("value")))
    joined = customers.select("customer_id", "customer_name").join(done, "customer_id", "left")
    return joined.select(
        "customer_id", "customer_name",
        F.coalesce(F.col("orders_completed"), F.lit(0)).cast("bigint").alias("orders_completed"),
        F.coalesce(F.col("value"), F.lit(0)).cast(MONEY_SUM).alias("lifetime_value_completed"),
    ).orderBy(F.col("lifetime_value_completed").desc_nulls_last(), F.col("customer_id").asc())

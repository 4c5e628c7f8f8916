"""Commerce-star jobs: each reads a data folder and returns one result.

Every job takes ``(spark, folder)`` plus keyword parameters; the reporting
calendar defaults to the two years 2024-01-01..2025-12-31 and can be moved
with ``end`` and ``days``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import build_calendar
from martlet.operators import activity, attribution, baskets, customers, kpis, predictive, quality, ranking, sales, sketches, store, trends
from martlet.operators.orders import latest_versions
from martlet.session import work_dir
from martlet.sources.tables import read_table

REPORT_END = dt.date(2025, 12, 31)
REPORT_DAYS = 731


def calendar(spark: SparkSession, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    return build_calendar(spark, end, days)


def kpi_daily(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Daily order KPIs for each calendar day that has orders."""
    return kpis.kpi_daily(read_table(spark, folder, "fact_order"), calendar(spark, end, days))


def kpi_monthly(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Monthly order KPIs in date order."""
    return kpis.kpi_monthly(read_table(spark, folder, "fact_order"), calendar(spark, end, days))


def monthly_kpis(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Export feed vw_monthly_kpis."""
    return kpis.monthly_kpis(read_table(spark, folder, "fact_order"), calendar(spark, end, days))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and revenue per product."""
    return kpis.product_performance(read_table(spark, folder, "fact_order_item"),
                                    read_table(spark, folder, "dim_product"))


def product_top20(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The twenty products with the highest line revenue."""
    return kpis.product_top20(read_table(spark, folder, "fact_order_item"),
                              read_table(spark, folder, "dim_product"), n)


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """All-time order count, spend and average order value per known customer."""
    return kpis.customer_value(read_table(spark, folder, "fact_order"),
                               read_table(spark, folder, "dim_customer"))


def mau_monthly(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Exact monthly active users."""
    return kpis.mau_monthly(read_table(spark, folder, "fact_login"), calendar(spark, end, days))


def monthly_mau(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Export feed vw_monthly_mau."""
    return kpis.monthly_mau(read_table(spark, folder, "fact_login"), calendar(spark, end, days))


def login_to_buy_monthly(spark: SparkSession, folder: str, end=REPORT_END,
                         days: int = REPORT_DAYS) -> DataFrame:
    """Distinct buyers over distinct logged-in customers per login month."""
    return kpis.login_to_buy_monthly(read_table(spark, folder, "fact_login"),
                                     read_table(spark, folder, "fact_order"),
                                     calendar(spark, end, days))


def customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Export feed vw_customer_metrics."""
    return kpis.customer_metrics(read_table(spark, folder, "fact_order"),
                                 read_table(spark, folder, "dim_customer"))


# ---------------------------------------------------------------- quality

def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four order data-quality counts."""
    return quality.quality_report(read_table(spark, folder, "fact_order"),
                                  read_table(spark, folder, "fact_order_item"))


def order_subtotal_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders whose subtotal disagrees with the sum of their line totals."""
    return quality.order_subtotal_mismatch(latest_versions(read_table(spark, folder, "fact_order"), columns=["subtotal"]),
                                           read_table(spark, folder, "fact_order_item"))


# ---------------------------------------------------------------- sales

def kpi_daily_filled(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Daily order KPIs for every calendar day, zeros on days without orders."""
    return sales.kpi_daily_filled(read_table(spark, folder, "fact_order"), calendar(spark, end, days))


def monthly_revenue_growth(spark: SparkSession, folder: str, end=REPORT_END,
                           days: int = REPORT_DAYS) -> DataFrame:
    """Month-over-month revenue growth."""
    return sales.monthly_revenue_growth(read_table(spark, folder, "fact_order"), calendar(spark, end, days))


def running_revenue_ytd(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Daily revenue with its running year-to-date total."""
    return sales.running_revenue_ytd(read_table(spark, folder, "fact_order"), calendar(spark, end, days))


def kpi_monthly_current_orders(spark: SparkSession, folder: str, end=REPORT_END,
                               days: int = REPORT_DAYS) -> DataFrame:
    """Monthly order KPIs over the latest version of each order."""
    return sales.kpi_monthly_current_orders(read_table(spark, folder, "fact_order"),
                                            calendar(spark, end, days))


def status_mix_monthly(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Current orders per month and normalised status."""
    return sales.status_mix_monthly(read_table(spark, folder, "fact_order"), calendar(spark, end, days))


def top_customers_per_month(spark: SparkSession, folder: str, end=REPORT_END,
                            days: int = REPORT_DAYS, k: int = 10) -> DataFrame:
    """The ten biggest-spending customers of each month."""
    return sales.top_customers_per_month(read_table(spark, folder, "fact_order"),
                                         calendar(spark, end, days), k)


def new_vs_returning_buyers(spark: SparkSession, folder: str, end=REPORT_END,
                            days: int = REPORT_DAYS) -> DataFrame:
    """Per month: first-time and returning buyers."""
    return sales.new_vs_returning_buyers(read_table(spark, folder, "fact_order"), calendar(spark, end, days))


def order_cohort_retention(spark: SparkSession, folder: str, end=REPORT_END,
                           days: int = REPORT_DAYS) -> DataFrame:
    """Monthly first-purchase cohorts and their repeat buyers."""
    return sales.order_cohort_retention(read_table(spark, folder, "fact_order"), calendar(spark, end, days))


def login_buy_overlap_monthly(spark: SparkSession, folder: str, end=REPORT_END,
                              days: int = REPORT_DAYS) -> DataFrame:
    """Of the customers who logged in each month, how many also bought."""
    return sales.login_buy_overlap_monthly(read_table(spark, folder, "fact_login"),
                                           read_table(spark, folder, "fact_order"),
                                           calendar(spark, end, days))


def category_revenue_rollup(spark: SparkSession, folder: str, end=REPORT_END,
                            days: int = REPORT_DAYS) -> DataFrame:
    """Line revenue and units by category and month, with subtotals and a total."""
    return sales.category_revenue_rollup(read_table(spark, folder, "fact_order_item"),
                                         read_table(spark, folder, "fact_order"),
                                         read_table(spark, folder, "dim_product"),
                                         calendar(spark, end, days))


def approx_order_value_quantiles(spark: SparkSession, folder: str, end=REPORT_END,
                                 days: int = REPORT_DAYS) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per month."""
    return sketches.order_value_quantiles(read_table(spark, folder, "fact_order"), calendar(spark, end, days))


def product_trends(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Revenue per year and monthly revenue trend of every product sold."""
    return trends.product_trends(read_table(spark, folder, "fact_order_item"), read_table(spark, folder, "fact_order"),
                                 read_table(spark, folder, "dim_product"), calendar(spark, end, days))


def repeat_purchase_survival(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Share of customers who have not ordered again after so many days."""
    return trends.repeat_purchase_survival(read_table(spark, folder, "fact_order"), calendar(spark, end, days))


def revenue_by_login_channel(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Monthly orders and revenue by the channel of the login that led to each order."""
    return attribution.revenue_by_login_channel(read_table(spark, folder, "fact_order"), read_table(spark, folder, "fact_login"),
                                                calendar(spark, end, days))


# ---------------------------------------------------------------- activity

def daily_active_users(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Exact daily active users."""
    return activity.daily_active_users(read_table(spark, folder, "fact_login"), calendar(spark, end, days))


def approx_daily_active_users(spark: SparkSession, folder: str, end=REPORT_END,
                              days: int = REPORT_DAYS) -> DataFrame:
    """Approximate daily active users, within 5%."""
    return activity.approx_daily_active_users(read_table(spark, folder, "fact_login"),
                                              calendar(spark, end, days))


def approx_mau_monthly(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Approximate monthly active users, within 5%."""
    return activity.approx_mau_monthly(read_table(spark, folder, "fact_login"), calendar(spark, end, days))


def active_users_any_range(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS, out: str | None = None) -> DataFrame:
    """Active customers in every range of whole months, estimated from stored daily summaries.

    ``out`` names the folder of the summaries; with
    :func:`martlet.operators.sketches.active_users_between` they answer other ranges too.
    """
    cal, path = calendar(spark, end, days), out or f"{work_dir(spark, 'daily-users')}/summaries"
    sketches.daily_user_sketches(read_table(spark, folder, "fact_login"), cal).write.mode("overwrite").parquet(path)
    return sketches.active_users_between(spark.read.parquet(path), sketches.month_ranges(cal))


def rolling_28d_active_users(spark: SparkSession, folder: str, end=REPORT_END,
                             days: int = REPORT_DAYS) -> DataFrame:
    """Distinct customers active in the 28 days ending on each calendar day."""
    return activity.rolling_active_users(read_table(spark, folder, "fact_login"),
                                         calendar(spark, end, days), 28)


def login_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Login counts by weekday and hour."""
    return activity.login_heatmap(read_table(spark, folder, "fact_login"))


def login_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Login sessions split by more than thirty minutes of inactivity."""
    return activity.login_sessions(read_table(spark, folder, "fact_login"), gap_minutes)


# ---------------------------------------------------------------- customers and baskets

def customer_rfm_scores(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per known customer who ordered."""
    return customers.customer_rfm_scores(read_table(spark, folder, "fact_order"),
                                         read_table(spark, folder, "dim_customer"),
                                         calendar(spark, end, days), end)


def surrogate_customer_keys(spark: SparkSession, folder: str, existing_max: int = 0) -> DataFrame:
    """Dense surrogate keys after ``existing_max``, in customer_id order."""
    dims = read_table(spark, folder, "dim_customer").select("customer_id")
    return ranking.surrogate_keys(dims, "customer_key", [F.col("customer_id").asc()], existing_max) \
        .select("customer_id", "customer_key")


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records that probably belong to one person."""
    return customers.customer_identity_groups(read_table(spark, folder, "dim_customer"))


def product_pairs(spark: SparkSession, folder: str, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least five orders."""
    return baskets.product_pairs(read_table(spark, folder, "fact_order_item"), min_orders)


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.002) -> DataFrame:
    """Product sets in at least 0.2% of orders."""
    return baskets.frequent_itemsets(read_table(spark, folder, "fact_order_item"), min_support)


def heavy_hitter_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Products on at least 1% of all order lines."""
    return baskets.heavy_hitter_products(read_table(spark, folder, "fact_order_item"), share)


def store_purchase_sequences(spark: SparkSession, folder: str, share: float = 0.01, least: int = 5) -> DataFrame:
    """Products that store customers buy one after another, on later and later days."""
    return store.purchase_sequences(read_table(spark, folder, "fact_store_sale"), share, least)


def store_product_groups(spark: SparkSession, folder: str, groups: int = 8) -> DataFrame:
    """Groups of products that the same store customers tend to buy."""
    known = store.known_sales(*[read_table(spark, folder, t) for t in ("fact_store_sale", "dim_customer", "dim_product")])
    return store.product_groups(known.checkpoint(), groups)


# ---------------------------------------------------------------- predictive

def _activity(spark: SparkSession, folder: str, end, days, as_of):
    return predictive.customer_activity(read_table(spark, folder, "fact_order"),
                                        read_table(spark, folder, "fact_login"),
                                        read_table(spark, folder, "dim_customer"),
                                        calendar(spark, end, days), as_of)


def customer_segments(spark: SparkSession, folder: str, k: int = 4, end=REPORT_END,
                      days: int = REPORT_DAYS) -> DataFrame:
    """Behavioural k-means segments of every known customer (0 = lowest average spend)."""
    rows, _ = predictive.customer_segments(_activity(spark, folder, end, days, end), k=k)
    return rows


def product_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top products per customer from implicit-feedback ALS over past purchases."""
    bought = predictive.purchases(read_table(spark, folder, "fact_order_item"),
                                  read_table(spark, folder, "fact_order"),
                                  read_table(spark, folder, "dim_product"))
    return predictive.product_recommendations(bought, k=k)


def churn_risk_scores(spark: SparkSession, folder: str, horizon_days: int = 90, end=REPORT_END,
                      days: int = REPORT_DAYS) -> DataFrame:
    """Churn probability per customer: trained on activity before end - horizon and inactivity after it."""
    cal = calendar(spark, end, days)
    cutoff = end - dt.timedelta(days=horizon_days)
    tables = [read_table(spark, folder, n) for n in ("fact_order", "fact_login", "dim_customer")]
    lookback = days - horizon_days
    training = predictive.churn_training_set(*tables, cal, cutoff, horizon_days, lookback)
    model = predictive.churn_model(training)
    return predictive.churn_scores(model, predictive.customer_activity(*tables, cal, end, lookback))


def revenue_forecast(spark: SparkSession, folder: str, horizon: int = 28, end=REPORT_END,
                     days: int = REPORT_DAYS) -> DataFrame:
    """Daily revenue forecast for the 28 days after the calendar ends."""
    daily = sales.kpi_daily_filled(read_table(spark, folder, "fact_order"), calendar(spark, end, days))
    return predictive.revenue_forecast(daily, horizon)


def daily_revenue_anomalies(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Days whose order count or revenue departs from the recent same-weekday pattern."""
    daily = sales.kpi_daily_filled(read_table(spark, folder, "fact_order"), calendar(spark, end, days))
    return predictive.daily_anomalies(daily)

"""Further sales KPIs: gap-free daily series, growth, year-to-date totals,
current-order views, top customers, buyer cohorts and category roll-ups.

Fact tables are reduced to one row per (key, period) before any step whose
cost grows with group size, so results derived from them (months, days,
cohorts) are bounded by the calendar, never by the data.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.dates import within_calendar
from martlet.functions.numbers import exact_mean, round_ratio
from martlet.functions.text import strip_text
from martlet.operators import kpis
from martlet.operators.orders import latest_versions

ZERO = Decimal("0.00")


def _month_index(year: str = "year", month: str = "month"):
    return (F.col(year) * 12 + F.col(month) - 1).cast("int")


def kpi_daily_filled(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per calendar day: orders (0), revenue (0.00) and aov (NULL) on empty days."""
    per_day = within_calendar(orders, calendar).groupBy("date_key").agg(
        F.count("order_id").alias("orders"), F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("n_total"))
    days = calendar.select("date_key", "date_value")
    joined = days.join(per_day, "date_key", "left")
    return joined.select(
        "date_value",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(ZERO)).cast("decimal(28,2)").alias("revenue"),
        exact_mean(F.col("revenue"), F.col("n_total")).alias("aov"),
    )


def monthly_revenue_growth(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Month-over-month revenue growth, rounded half away from zero to 4 decimals.

    The previous month is found by joining the (calendar-bounded) monthly
    result to itself shifted by one month, so no global window is needed.
    """
    monthly = kpis.kpi_monthly(orders, calendar).select(
        "year", "month", "revenue", _month_index().alias("mi"))
    prev = monthly.select((F.col("mi") + 1).alias("mi"), F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(prev, "mi", "left")
    growth = round_ratio(F.col("revenue") - F.col("prev_revenue"),
                         F.when(F.col("prev_revenue") != 0, F.col("prev_revenue")),
                         4, "decimal(38,4)", denominator_scale=2)
    return joined.select("year", "month", "revenue", "prev_revenue",
                         growth.alias("growth")).orderBy("year", "month")


def running_revenue_ytd(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily revenue with its running total since 1 January of the same year.

    The window runs over the daily result, partitioned by year, so each
    window partition holds at most 366 rows.
    """
    daily = kpis.kpi_daily(orders, calendar).select("date_value", "year", "revenue")
    w = Window.partitionBy("year").orderBy("date_value") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd = F.coalesce(F.sum("revenue").over(w), F.lit(ZERO)).cast("decimal(38,2)")
    return daily.select("date_value", "revenue", ytd.alias("ytd_revenue"))


def kpi_monthly_current_orders(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly order KPIs over the latest version of each order."""
    return kpis.kpi_monthly(latest_versions(orders, columns=["date_key", "total_amount"]), calendar)


def normalised_status(col="status"):
    """Status without surrounding white space, lower-cased; NULL becomes 'unknown'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(strip_text(c)), F.lit("unknown"))


def status_mix_monthly(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Current orders per calendar month and normalised status."""
    current = latest_versions(orders, columns=["date_key", "status"]).select("date_key", normalised_status().alias("status"))
    per_day = current.groupBy("date_key", "status").agg(F.count(F.lit(1)).alias("orders"))
    return (per_day.join(F.broadcast(calendar.select("date_key", "year", "month")), "date_key")
            .groupBy("year", "month", "status")
            .agg(F.sum("orders").cast("bigint").alias("orders")))


def top_customers_per_month(orders: DataFrame, calendar: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` biggest-spending customers of each month (ties: smaller id first).

    Spend is summed per (month, customer) first. The ``row_number() <= k``
    filter lets Spark insert a per-partition group limit before the
    shuffle to the month window, so each map task sends at most ``k`` rows
    per month.
    """
    rows = within_calendar(orders, calendar) \
        .where(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull()) \
        .select("customer_id", "date_key", "total_amount") \
        .join(F.broadcast(calendar.select("date_key", "year", "month")), "date_key")
    spend = rows.groupBy("year", "month", "customer_id").agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("spend"))
    w = Window.partitionBy("year", "month").orderBy(F.col("spend").desc(), F.col("customer_id").asc())
    return (spend.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("year", "month", F.col("rank").cast("int").alias("rank"), "customer_id", "spend"))


def customer_months(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per customer with a counted order: the set of calendar month indexes they bought in.

    The set per customer is bounded by the number of calendar months, and
    ``collect_set`` merges partial sets map-side, so a customer with a third
    of all orders still costs one small set per map task.
    """
    rows = within_calendar(orders, calendar).where(F.col("customer_id").isNotNull()) \
        .select("customer_id", "date_key") \
        .join(F.broadcast(calendar.select("date_key", "year", "month")), "date_key")
    return rows.groupBy("customer_id").agg(
        F.collect_set(_month_index()).alias("months"))


def _month_parts(index_col: str, prefix: str = ""):
    return [(F.floor(F.col(index_col) / 12)).cast("int").alias(prefix + "year"),
            (F.col(index_col) % 12 + 1).cast("int").alias(prefix + "month")]


def new_vs_returning_buyers(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per month: buyers, first-time buyers and returning buyers."""
    cm = customer_months(orders, calendar)
    exploded = cm.select(F.explode("months").alias("mi"), F.array_min("months").alias("first"))
    per_month = exploded.groupBy("mi").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("mi") == F.col("first")).alias("new_buyers"))
    return per_month.select(
        *_month_parts("mi"),
        F.col("buyers").cast("bigint").alias("buyers"),
        F.col("new_buyers").cast("bigint").alias("new_buyers"),
        (F.col("buyers") - F.col("new_buyers")).cast("bigint").alias("returning_buyers"),
    ).orderBy("year", "month")


def order_cohort_retention(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Buyers of each first-purchase cohort still buying k months later."""
    cm = customer_months(orders, calendar)
    exploded = cm.select(F.array_min("months").alias("cohort"), F.explode("months").alias("mi"))
    counts = exploded.groupBy("cohort", (F.col("mi") - F.col("cohort")).alias("k")) \
        .agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("k") == 0).select("cohort", F.col("customers").alias("cohort_size"))
    joined = counts.join(sizes, "cohort")
    return joined.select(
        *_month_parts("cohort", "cohort_"),
        F.col("k").cast("int").alias("months_since"),
        F.col("customers").cast("bigint").alias("customers"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        round_ratio(F.col("customers"), F.col("cohort_size"), 4, "decimal(38,4)").alias("retention"),
    )


def login_buy_overlap_monthly(logins: DataFrame, orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Of the customers who logged in each month, how many also bought that month.

    Both sides are reduced to distinct (month, customer) pairs, which hash
    partition them alike, so the join that marks buyers needs no further
    shuffle.
    """
    cal = F.broadcast(calendar.select("date_key", "year", "month"))

    def pairs(df: DataFrame) -> DataFrame:
        return (within_calendar(df, calendar).where(F.col("customer_id").isNotNull())
                .select("customer_id", "date_key")
                .join(cal, "date_key").select(_month_index().alias("mi"), "customer_id")
                .distinct())

    bought = pairs(orders).withColumn("bought", F.lit(1))
    marked = pairs(logins).join(bought, ["mi", "customer_id"], "left")
    per_month = marked.groupBy("mi").agg(
        F.count(F.lit(1)).alias("users"), F.count("bought").alias("buyers"))
    return per_month.select(
        *_month_parts("mi"),
        F.col("users").cast("bigint").alias("users_logged_in"),
        F.col("buyers").cast("bigint").alias("buyers_logged_in"),
        round_ratio(F.col("buyers"), F.col("users"), 4, "decimal(38,4)").alias("rate"),
    )


def order_days(orders: DataFrame) -> DataFrame:
    """One row per order id with its day key (equal on every version of an order)."""
    return orders.where(F.col("order_id").isNotNull()).groupBy("order_id") \
        .agg(F.max("date_key").alias("date_key"))


def category_revenue_rollup(items: DataFrame, orders: DataFrame, products: DataFrame,
                            calendar: DataFrame) -> DataFrame:
    """Units and line revenue by category and month, with category subtotals and a total.

    Lines are reduced to (product, month) sums before the product join, so a
    product on a third of all lines costs one partial row per map task.
    """
    lines = items.select("order_id", "product_id", "quantity",
                         kpis.line_revenue(items).alias("rev"))
    dated = lines.join(order_days(orders), "order_id") \
        .join(F.broadcast(calendar.select("date_key", "year", "month")), "date_key")
    per_product = dated.groupBy("product_id", "year", "month").agg(
        F.sum("quantity").alias("units"), F.sum("rev").alias("revenue"))
    with_cat = per_product.join(products.select("product_id", "category"), "product_id")
    rolled = with_cat.groupingSets(
        [["category", "year", "month"], ["category"], []], "category", "year", "month"
    ).agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
          F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, F.lit("category_month"))
             .when(F.col("gid") == 3, F.lit("category")).otherwise(F.lit("total")))
    return rolled.select(
        level.alias("level"), "category",
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.col("units").cast("bigint").alias("units"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"))

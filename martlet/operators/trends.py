"""Trends over months and time to a second order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.numbers import round_ratio
from martlet.operators.orders import latest_versions


def product_trends(items: DataFrame, orders: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue of each product sold per calendar year and its monthly trend, most growth first.

    The trend is the slope of the least-squares line through the revenue of all
    calendar months, 0 for months without lines. With months numbered from 1 to
    n, twice their distance from the middle is the whole number 2 m - (n + 1),
    so the slope is one exact sum over n (n * n - 1) / 6. Such sums are added up
    before any shuffle.
    """
    months = sorted(tuple(r) for r in calendar.select("year", "month").distinct().collect())  # a few rows, by the calendar
    n = len(months)
    number = F.col("year") * 12 + F.col("month") - (months[0][0] * 12 + months[0][1] - 1)
    days = F.broadcast(calendar.select("date_key", "year", (2 * number - (n + 1)).alias("distance")))
    dated = latest_versions(orders, columns=["date_key"]).join(days, "date_key").select("order_id", "year", "distance")
    revenue = F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0)).cast("decimal(38,2)")
    years = sorted({year for year, _ in months})
    sums = (items.select("order_id", "product_id", revenue.alias("revenue")).join(dated, "order_id")
            .groupBy("product_id", "year", "distance").agg(F.sum("revenue").alias("revenue"))
            .groupBy("product_id").agg(
                *[F.coalesce(F.sum(F.when(F.col("year") == y, F.col("revenue"))), F.lit(0)).cast("decimal(38,2)").alias(f"revenue_{y}") for y in years],
                F.sum((F.col("distance") * F.col("revenue")).cast("decimal(38,2)")).alias("moment")))
    slope = round_ratio(F.col("moment"), F.lit(max(n * (n * n - 1) // 6, 1)), 2, "decimal(38,2)")
    return (sums.join(products.select("product_id", "product_name"), "product_id")
            .select("product_id", "product_name", *[f"revenue_{y}" for y in years], slope.alias("monthly_trend"))
            .orderBy(F.col("monthly_trend").desc(), "product_id"))


def repeat_purchase_survival(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Share of customers who have not ordered again after so many days (Kaplan and Meier).

    Customers with one order count as at risk until the calendar ends. All
    further steps work on one row for each number of days.
    """
    days = F.broadcast(calendar.select("date_key", "date_value"))
    last = calendar.agg(F.max("date_value")).first()[0]
    bought = (latest_versions(orders, columns=["customer_id", "date_key"]).where("customer_id is not null").join(days, "date_key")
              .groupBy("customer_id", "date_value").agg(F.count("*").alias("orders")))
    # A customer has at most one row for each calendar day.
    found = bought.groupBy("customer_id").agg(F.sum("orders").alias("orders"), F.min(F.struct("date_value", "orders")).alias("first"),
                                              F.sort_array(F.collect_list("date_value")).alias("dates"))
    second = F.when(F.col("first.orders") > 1, F.col("first.date_value")).otherwise(F.get("dates", F.lit(1)))
    waits = found.select(F.datediff(F.coalesce(second, F.lit(last)), "first.date_value").alias("days"), second.isNotNull().cast("int").alias("returned"))
    counts = waits.groupBy("days").agg(F.count("*").alias("customers"), F.sum("returned").alias("returned"))
    later = Window.orderBy(F.col("days").desc())
    kept = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return (counts.withColumn("at_risk", F.sum("customers").over(later)).where("returned > 0")
            .select("days", "at_risk", "returned", kept.alias("share_not_returned")).orderBy("days"))

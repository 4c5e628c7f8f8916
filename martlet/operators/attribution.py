"""Which login led to each order: a join on the latest earlier moment.

Logins and orders are put in one sequence per customer and day, where each
order sees the latest login before it. Orders without one on their day look at
the last login of earlier days, of which a customer has one row for each day.
So a customer with a large share of all logins is split by day, and no login is
ever paired with several orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN, NONE = "unknown", "none"


def placed_orders(orders: DataFrame) -> DataFrame:
    """Per order id: the current customer, day and total, and the moment of its first version."""
    current = F.max_by(F.struct("customer_id", "date_key", "total_amount"), "updated_at").alias("current")
    return (orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(current, F.min("updated_at").alias("placed_at")).select("order_id", "current.*", "placed_at"))


def leading_logins(orders: DataFrame, logins: DataFrame) -> DataFrame:
    """Add ``login_ts`` and ``channel`` of the customer's latest login at or before ``placed_at``; null if there is none.

    Of several logins at one moment, the first non-null channel in code point order counts.
    """
    moments = (
        logins.where(F.col("customer_id").isNotNull() & F.col("login_ts").isNotNull()).select(
            "customer_id", F.col("login_ts").alias("at"), F.struct("login_ts", "channel").alias("login"))
        .unionByName(orders.where(F.col("customer_id").isNotNull()).select(
            "customer_id", F.col("placed_at").alias("at"), F.struct("order_id", "date_key", "total_amount").alias("placed")),
            allowMissingColumns=True)
        .withColumn("day", F.to_date("at")))
    # Logins come before orders of the same moment, and the channel that counts comes last.
    in_day = Window.partitionBy("customer_id", "day").orderBy("at", F.col("placed").isNotNull(), F.col("login.channel").desc_nulls_first())
    seen = moments.select("customer_id", "day", "at", "placed", F.last("login", ignorenulls=True).over(in_day).alias("login"),
                          F.lead("at").over(in_day).isNull().alias("is_last"))
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = seen.where("is_last").select("customer_id", "day", F.last("login", ignorenulls=True).over(before).alias("earlier"))
    found = seen.where("placed is not null").join(days, ["customer_id", "day"]).select(
        "customer_id", "placed.*", F.col("at").alias("placed_at"), F.coalesce("login", "earlier").alias("login"))
    without = orders.where(F.col("customer_id").isNull()).select("customer_id", "order_id", "date_key", "total_amount", "placed_at")
    return found.select("customer_id", "order_id", "date_key", "total_amount", "placed_at", "login.login_ts", "login.channel") \
        .unionByName(without, allowMissingColumns=True)


def revenue_by_login_channel(orders: DataFrame, logins: DataFrame, calendar: DataFrame, max_hours: int = 30 * 24) -> DataFrame:
    """Orders and revenue per month and channel of the login that led to them.

    A login leads to an order if it is the customer's latest one and at most
    ``max_hours`` older. Its channel is ``unknown`` if it has none, and that of
    an order without such a login is ``none``.
    """
    days = F.broadcast(calendar.select("date_key", "year", "month"))
    led = leading_logins(placed_orders(orders).join(days.select("date_key"), "date_key", "left_semi"), logins)
    recent = F.col("login_ts") >= F.col("placed_at") - F.expr(f"INTERVAL '{int(max_hours)}' HOUR")
    channel = F.when(recent, F.coalesce("channel", F.lit(UNKNOWN))).otherwise(NONE)
    per_day = led.groupBy("date_key", channel.alias("channel")).agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    return per_day.join(days, "date_key").groupBy("year", "month", "channel").agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))

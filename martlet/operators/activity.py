"""Login activity: daily and rolling active users, heat maps and sessions.

Distinct counts first reduce logins to distinct (period, customer) pairs,
which merge map-side, so the monitoring account that produces a large share
of all logins adds one row per period and map task. Sessionisation splits
each customer's timeline into fixed time buckets so no task ever holds one
customer's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.dates import day_of_week_monday1, within_calendar
from martlet.operators.sketches import SKETCH_BITS


def _cal(calendar: DataFrame, *cols: str) -> DataFrame:
    return F.broadcast(calendar.select("date_key", *cols))


def daily_active_users(logins: DataFrame, calendar: DataFrame) -> DataFrame:
    """Exact distinct customers per calendar day with logins (0 if all are NULL)."""
    per_day = within_calendar(logins, calendar).groupBy("date_key").agg(
        F.countDistinct("customer_id").alias("dau"))
    return per_day.join(_cal(calendar, "date_value"), "date_key").select(
        "date_value", F.col("dau").cast("bigint").alias("dau"))


def estimated_users(bits: int = SKETCH_BITS) -> Column:
    """Distinct customers from a sketch of 2^bits registers, which counts small numbers exactly."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", bits)), F.lit(0)).cast("double")


def approx_daily_active_users(logins: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate of daily active users."""
    per_day = within_calendar(logins, calendar).groupBy("date_key").agg(estimated_users().alias("dau_estimate"))
    return per_day.join(_cal(calendar, "date_value"), "date_key").select("date_value", "dau_estimate")


def approx_mau_monthly(logins: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate of monthly active users; insensitive to resends."""
    rows = within_calendar(logins.select("customer_id", "date_key"), calendar) \
        .join(_cal(calendar, "year", "month"), "date_key")
    return rows.groupBy("year", "month").agg(estimated_users().alias("mau_estimate")).orderBy("year", "month")


def rolling_active_users(logins: DataFrame, calendar: DataFrame, window_days: int = 28) -> DataFrame:
    """For every calendar day, distinct customers with a login in the ``window_days`` ending that day.

    Each customer's active days are merged into covered intervals
    ``[first, last + window_days - 1]``; an interval adds +1 on its first day
    and -1 the day after it ends, and a running sum over the calendar days
    counts the customers covering each day. Work per customer is bounded by
    the calendar length, and the running sum runs over one row per day.
    """
    days = calendar.select("date_key", "date_value") \
        .withColumn("d", F.datediff("date_value", F.lit("1970-01-01")))
    active = (within_calendar(logins.where(F.col("customer_id").isNotNull()), calendar)
              .select("customer_id", "date_key")
              .join(F.broadcast(days.select("date_key", "d")), "date_key")
              .distinct())
    w = Window.partitionBy("customer_id").orderBy("d")
    marked = active.select(
        "customer_id", "d",
        F.lag("d").over(w).alias("prev_d"), F.lead("d").over(w).alias("next_d"))
    starts = marked.where(F.col("prev_d").isNull() | (F.col("d") - F.col("prev_d") > window_days)) \
        .select(F.col("d").alias("day"), F.lit(1).alias("delta"))
    ends = marked.where(F.col("next_d").isNull() | (F.col("next_d") - F.col("d") > window_days)) \
        .select((F.col("d") + window_days).alias("day"), F.lit(-1).alias("delta"))
    deltas = starts.unionByName(ends).groupBy("day").agg(F.sum("delta").alias("delta"))
    per_day = days.join(deltas, days["d"] == deltas["day"], "left") \
        .select("date_value", "d", F.coalesce(F.col("delta"), F.lit(0)).alias("delta"))
    # One row per calendar day: the running sum is bounded by the calendar length.
    run = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("date_value", F.sum("delta").over(run).cast("bigint").alias("active_28d"))


def login_heatmap(logins: DataFrame) -> DataFrame:
    """Logins and distinct customers by weekday (Monday = 1) and hour of ``login_ts``."""
    rows = logins.select(day_of_week_monday1(F.to_date("login_ts")).alias("day_of_week"),
                         F.hour("login_ts").cast("int").alias("hour"), "customer_id")
    return rows.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("logins"), F.countDistinct("customer_id").alias("customers"))


def login_sessions(logins: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Sessions: a login more than ``gap_minutes`` after the customer's previous one starts a new one.

    Logins equal in every column count once. The timeline of each customer is
    cut into buckets of ``bucket_minutes``, at most the gap, so that all logins
    in a bucket belong to one session. Only the first and last login and the
    count of each bucket are put in order, whose number is bounded by the time
    span, not by the number of logins. A session may cross bucket and day
    boundaries.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    width_us = max(min(bucket_minutes, gap_minutes) * 60 * 1_000_000, 1)
    # Nearly all logins differ: dealing them out first spares a table of them in every reading task.
    rows = logins.where(F.col("customer_id").isNotNull() & F.col("login_ts").isNotNull()) \
        .repartition("customer_id", "login_ts").dropDuplicates()
    ts_us = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', login_ts)")
    buckets = rows.groupBy("customer_id", F.floor(ts_us / width_us).alias("b")).agg(
        F.min("login_ts").alias("first"), F.max("login_ts").alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("customer_id").orderBy("b")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first"))
    marked = buckets.withColumn("starts", F.when(pause > gap_us, 1).otherwise(0))
    numbered = marked.withColumn("session", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("customer_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("logins")).drop("session")

"""Approximate quantiles with Spark's mergeable quantile sketch.

``percentile_approx`` keeps a Greenwald-Khanna style summary per group and
map task and merges summaries in the shuffle, so memory per group is bounded
by the accuracy, not the group size. With ``accuracy`` = 10000 the rank
error is at most 1/10000 of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.dates import within_calendar

ACCURACY = 10000


def grouped_quantiles(df: DataFrame, value: str, keys: list[str], probs: dict[str, float],
                      accuracy: int = ACCURACY) -> DataFrame:
    """Per group: n (exact count of non-null values) and one approximate quantile per name."""
    rows = df.where(F.col(value).isNotNull())
    qs = F.percentile_approx(F.col(value), list(probs.values()), accuracy)
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return agg.select(*keys, F.col("n").cast("bigint").alias("n"),
                      *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(probs)])


def order_value_quantiles(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per month: n, p50, p90 and p99 of non-null order totals with a calendar day."""
    rows = within_calendar(orders.select("date_key", "total_amount"), calendar).join(
        F.broadcast(calendar.select("date_key", "year", "month")), "date_key")
    return grouped_quantiles(rows, "total_amount", ["year", "month"],
                             {"p50": 0.5, "p90": 0.9, "p99": 0.99})


# Sketches of 2^14 registers are off by 0.8% on average.
SKETCH_BITS = 14


def daily_user_sketches(logins: DataFrame, calendar: DataFrame) -> DataFrame:
    """One small, mergeable summary of the active customers for each calendar day; null on days without any."""
    days = calendar.select("date_key", "date_value")
    found = (within_calendar(logins.select("date_key", "customer_id"), calendar).where("customer_id is not null")
             .groupBy("date_key").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("users")))
    return days.join(found, "date_key", "left").select("date_value", "users")


def month_ranges(calendar: DataFrame) -> DataFrame:
    """``first_day`` and ``last_day`` of all ranges of whole months in a calendar."""
    months = calendar.groupBy(F.trunc("date_value", "month").alias("first_day")).agg(F.max("date_value").alias("end"))
    last = calendar.agg(F.max("date_value")).first()[0]
    ends = F.explode(F.sequence("first_day", F.trunc(F.lit(last), "month"), F.expr("INTERVAL 1 MONTH")))
    return months.select("first_day", ends.alias("month")).select("first_day", F.last_day("month").alias("last_day"))


def active_users_between(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``active_users`` to ranges of whole months, each from ``first_day`` to ``last_day``, from daily summaries alone.

    Days are merged into months first, so a range merges no more than its months.
    """
    months = sketches.groupBy(F.trunc("date_value", "month").alias("month")).agg(F.hll_union_agg("users").alias("users"))
    within = (F.col("month") >= F.col("first_day")) & (F.col("month") <= F.col("last_day"))
    merged = ranges.join(F.broadcast(months), within, "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("users").alias("users"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).cast("double").alias("active_users"))

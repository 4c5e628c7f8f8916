"""Calendar keys and the generated ``dim_date`` table.

Facts carry an integer ``YYYYMMDD`` day key; date parts come from a small,
generated calendar. Its size is fixed by the requested span (``days`` rows),
never by the data, so it is always safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ["date_key", "date_value", "year", "month", "month_name",
                    "week_of_year", "day_of_week", "day_name"]


def date_key_of(col: Column | str) -> Column:
    """Pack a date into its ``YYYYMMDD`` integer key."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def key_of_date_literal(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def day_of_week_monday1(col: Column | str) -> Column:
    """Monday = 1 ... Sunday = 7."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.weekday(c) + 1).cast("int")


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def calendar_span(end, days: int) -> tuple[dt.date, dt.date]:
    """First and last day of a ``days``-long calendar ending on ``end`` (both included)."""
    last = _as_date(end)
    return last - dt.timedelta(days=days - 1), last


def build_calendar(spark: SparkSession, end=None, days: int = 400) -> DataFrame:
    """One row per day of the ``days`` days ending on ``end`` (default: today in the session's time zone).

    Columns: date_key, date_value, year, month, month_name (full English
    name), week_of_year (ISO 8601 week), day_of_week (Monday = 1) and
    day_name (full English name). The year stays the calendar year even
    where the ISO week belongs to the neighbouring year.
    """
    if days <= 0:
        raise ValueError("days must be positive")
    last = _as_date(end) if end is not None else spark.range(1).select(F.current_date()).first()[0]
    first, _ = calendar_span(last, days)
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    cal = (spark.range(0, days, 1, numPartitions=1)
            .select(d.alias("date_value"))
            .select(
                date_key_of("date_value").alias("date_key"),
                F.col("date_value"),
                F.year("date_value").cast("int").alias("year"),
                F.month("date_value").cast("int").alias("month"),
                F.date_format("date_value", "MMMM").alias("month_name"),
                F.weekofyear("date_value").cast("int").alias("week_of_year"),
                day_of_week_monday1("date_value").alias("day_of_week"),
                F.date_format("date_value", "EEEE").alias("day_name"),
            ))
    cal.key_bounds = (key_of_date_literal(first), key_of_date_literal(last))
    return cal


def calendar_key_bounds(calendar: DataFrame) -> tuple[int, int]:
    """Smallest and largest day key of a calendar (known without a job for built calendars)."""
    bounds = getattr(calendar, "key_bounds", None)
    if bounds is None:
        row = calendar.agg(F.min("date_key"), F.max("date_key")).first()
        bounds = (int(row[0]), int(row[1]))
    return bounds


def within_calendar(df: DataFrame, calendar: DataFrame, key: str = "date_key") -> DataFrame:
    """Keep rows whose day key lies in the calendar's key range.

    Redundant with the calendar join, but a plain range predicate reaches
    the Parquet scan, where row groups outside the span are skipped.
    """
    lo, hi = calendar_key_bounds(calendar)
    return df.where(F.col(key).between(lo, hi))


def month_calendar(calendar: DataFrame) -> DataFrame:
    """Distinct (year, month, month_name) of a calendar, with a month index."""
    return (calendar.select("year", "month", "month_name").distinct()
            .withColumn("month_index", (F.col("year") * 12 + F.col("month") - 1).cast("int")))

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlet.functions.dates import build_calendar
from martlet.functions.numbers import round_ratio
from martlet.functions.text import normalise_text


def test_calendar_span_and_columns(spark):
    cal = build_calendar(spark, dt.date(2024, 12, 31), 400)
    rows = cal.orderBy("date_value").collect()
    assert len(rows) == 400
    assert rows[0].date_value == dt.date(2023, 11, 28)
    assert rows[-1].date_value == dt.date(2024, 12, 31)
    assert cal.columns == ["date_key", "date_value", "year", "month", "month_name", "week_of_year",
                           "day_of_week", "day_name"]


def test_calendar_iso_weeks_and_names(spark):
    cal = build_calendar(spark, dt.date(2024, 12, 31), 1500)
    want = {
        dt.date(2021, 1, 3): (2021, "January", 53, 7, "Sunday"),
        dt.date(2023, 12, 31): (2023, "December", 52, 7, "Sunday"),
        dt.date(2024, 2, 29): (2024, "February", 9, 4, "Thursday"),
        dt.date(2024, 12, 30): (2024, "December", 1, 1, "Monday"),
    }
    got = {r.date_value: (r.year, r.month_name, r.week_of_year, r.day_of_week, r.day_name)
           for r in cal.where(F.col("date_value").isin(list(want))).collect()}
    assert got == want
    keys = cal.where(F.col("date_value") == dt.date(2024, 2, 29)).first().date_key
    assert keys == 20240229


def _half_away(n: Decimal, d: int, scale: int) -> Decimal:
    q = (abs(n) / Decimal(abs(d))).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return -q if (n < 0) != (d < 0) else q


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**7)), min_size=1, max_size=20))
def test_round_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame([(Decimal(n).scaleb(-2), d) for n, d in pairs], "n decimal(18,2), d bigint")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 6, "decimal(30,6)")).collect()]
    assert got == [_half_away(Decimal(n).scaleb(-2), d, 6) for n, d in pairs]


def test_round_ratio_ties_and_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (3, 0), (None, 2), (2, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2, "decimal(10,2)")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), None, None, Decimal("0.67")]


def test_normalise_text(spark):
    df = spark.createDataFrame([("  Ada   LOVELACE\t",), ("ada lovelace",), ("　Ada Lovelace ",), (None,)],
                               "s string")
    got = [r[0] for r in df.select(normalise_text(F.col("s"))).collect()]
    assert got == ["ada lovelace", "ada lovelace", "ada lovelace", None]

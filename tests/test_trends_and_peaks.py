"""Attribution, trends, survival, peaks and day sketches against plain versions on rows the tests build."""

import datetime as dt
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from martlet.functions.dates import build_calendar
from martlet.operators import attribution, sketches, support, trends
from martlet.plans import commerce
from martlet.sources.tables import read_table

START = dt.datetime(2024, 3, 1, 12)
HOUR = dt.timedelta(hours=1)


def test_latest_login_before_each_order(spark):
    r = random.Random(2)
    logins = [(r.choice([1, 1, 1, 2, None]), START + r.randint(-900, 200) * HOUR, r.choice(["web", "ios", "api", None])) for _ in range(60)]
    # Two logins at one moment, one exactly 30 days before an order, and one a second too old.
    logins += [(3, START, "web"), (3, START, "ios"), (3, START, None), (4, START - 720 * HOUR, "api"), (5, START - 720 * HOUR - dt.timedelta(seconds=1), "api")]
    orders = [(100 + i, r.choice([1, 2, 6, None]), START + r.randint(-100, 300) * HOUR) for i in range(60)] + [(i, i, START) for i in (3, 4, 5)]
    versions = [(i, c, 20240301, Decimal(i), t) for i, c, t in orders] + [(i, c, 20240301, Decimal(0), t + 5 * HOUR) for i, c, t in orders[::7]]
    expected = Counter()
    for _, customer, at in orders:
        before = [(t, c) for who, t, c in logins if who is not None and who == customer and at - 720 * HOUR <= t <= at]
        latest = max((t for t, _ in before), default=None)
        named = [c for t, c in before if t == latest and c]
        expected["none" if not before else min(named, default="unknown")] += 1
    found = attribution.revenue_by_login_channel(
        spark.createDataFrame(versions, "order_id bigint, customer_id bigint, date_key int, total_amount decimal(18,2), updated_at timestamp_ntz"),
        spark.createDataFrame(logins + logins[:9], "customer_id bigint, login_ts timestamp_ntz, channel string"), build_calendar(spark, dt.date(2024, 12, 31), 366))
    assert {row.channel: row.orders for row in found.collect()} == expected


def test_trend_equals_the_least_squares_slope(spark):
    r = random.Random(4)
    orders = [(i, 20240000 + r.randint(1, 12) * 100 + 1, START) for i in range(90)]
    lines = [(r.randint(0, 95), r.randint(1, 4), r.randint(-1, 9), r.choice([None, Decimal("0.05"), Decimal("7.35")])) for _ in range(300)]
    day, revenue = dict(o[:2] for o in orders), {}
    for order, product, quantity, price in lines:
        if order in day and product < 4:
            revenue.setdefault(product, Counter())[day[order] // 100 % 100] += Fraction(price or 0) * quantity
    expected = {}
    for product, months in revenue.items():
        slope = sum((m - Fraction(13, 2)) * months[m] for m in range(1, 13)) / sum((m - Fraction(13, 2)) ** 2 for m in range(1, 13))
        cents = Decimal(abs(slope * 100).numerator) / Decimal(abs(slope * 100).denominator)
        expected[product] = (1 if slope >= 0 else -1) * cents.quantize(Decimal(1), ROUND_HALF_UP) / 100
    found = trends.product_trends(
        spark.createDataFrame(lines, "order_id bigint, product_id bigint, quantity int, unit_price decimal(18,2)"),
        spark.createDataFrame(orders, "order_id bigint, date_key int, updated_at timestamp_ntz"),
        spark.createDataFrame([(i, "same name") for i in range(4)], "product_id bigint, product_name string"),
        build_calendar(spark, dt.date(2024, 12, 31), 366)).collect()
    assert {row.product_id: row.monthly_trend for row in found} == expected
    assert [row.monthly_trend for row in found] == sorted(expected.values(), reverse=True)


def test_survival_of_five_customers(spark):
    # Customer 1 returns after 10 days, 2 on the same day, 3 after 10 days; 4 never within 5 days, 5 never within 20.
    days = {1: [1, 11, 30], 2: [5, 5], 3: [2, 12], 4: [26], 5: [11]}
    orders = [(100 * c + i, c, 20240100 + d, START) for c, bought in days.items() for i, d in enumerate(bought)]
    found = trends.repeat_purchase_survival(
        spark.createDataFrame(orders, "order_id bigint, customer_id bigint, date_key int, updated_at timestamp_ntz"), build_calendar(spark, dt.date(2024, 1, 31), 31))
    assert [(r.days, r.at_risk, r.returned, round(r.share_not_returned, 9)) for r in found.collect()] == [(0, 5, 1, 0.8), (10, 3, 2, round(0.8 / 3, 9))]


def test_peaks_equal_a_sweep(spark):
    r = random.Random(7)
    tickets = []
    for i in range(250):
        created = dt.datetime(2023, 12, 25) + dt.timedelta(hours=r.randint(0, 24 * 45))
        tickets.append((r.randint(1, 3), created, r.choice([None, created, created + dt.timedelta(hours=r.randint(-5, 300))])))
    expected = {}
    for service in {s for s, *_ in tickets}:
        spans = [(a, b) for s, a, b in tickets if s == service]
        for month, nextm in ((dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)), (dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1))):
            moments = sorted({month} | {t for span in spans for t in span if t and month <= t < nextm})
            open_at = {t: sum(a <= t and (b is None or t < b) and (b is None or b > a) for a, b in spans) for t in moments}
            most = max(open_at.values())
            expected[month.month, service] = (most, min(t for t in moments if open_at[t] == most))
    table = spark.createDataFrame(tickets, "service_id int, created_ts timestamp_ntz, resolved_ts timestamp_ntz")
    found = support.peak_open_tickets(table, build_calendar(spark, dt.date(2024, 2, 29), 60)).collect()
    assert {(row.month, row.service_id): (row.peak_open, row.peak_at) for row in found} == expected


def test_any_range_is_close_to_the_exact_count(spark, small_dir, tmp_path):
    out = str(tmp_path / "users")
    found = commerce.active_users_any_range(spark, small_dir, out=out).collect()
    rows = {(r.customer_id, r.date_key) for r in read_table(spark, small_dir, "fact_login").select("customer_id", "date_key").distinct().collect()}
    assert len(found) == 300 and spark.read.parquet(out).count() == 731
    key = lambda day: day.year * 10000 + day.month * 100 + day.day
    for row in found:
        exact = len({c for c, d in rows if c is not None and d is not None and key(row.first_day) <= d <= key(row.last_day)})
        assert abs(row.active_users - exact) <= 0.05 * exact
    none = sketches.daily_user_sketches(read_table(spark, small_dir, "fact_login").limit(0), build_calendar(spark, dt.date(2024, 2, 29), 60))
    empty = sketches.active_users_between(none, sketches.month_ranges(build_calendar(spark, dt.date(2024, 2, 29), 60)))
    assert [r.active_users for r in empty.collect()] == [0.0] * 3

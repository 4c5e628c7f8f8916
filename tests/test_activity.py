"""Sessions and rolling active users against brute force on made-up logins."""

import datetime as dt
import random

from martlet.functions.dates import build_calendar
from martlet.operators import activity

LOGIN_SCHEMA = "customer_id bigint, date_key int, login_ts timestamp_ntz, channel string, ingested_at timestamp_ntz"


def _login(c, ts, channel="web"):
    return (c, int(ts.strftime("%Y%m%d")), ts, channel, ts)


def brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    distinct = sorted(set(r for r in rows if r[0] is not None), key=lambda r: (r[0], r[2]))
    out = []
    for r in distinct:
        if out and out[-1][0] == r[0] and r[2] - out[-1][2] <= gap:
            out[-1] = (r[0], out[-1][1], r[2], out[-1][3] + 1)
        else:
            out.append((r[0], r[2], r[2], 1))
    return set(out)


def test_sessions_edges(spark):
    t0 = dt.datetime(2024, 1, 1, 23, 50)
    rows = [
        _login(1, t0), _login(1, t0 + dt.timedelta(minutes=30)),             # exactly 30 minutes: same session
        _login(1, t0 + dt.timedelta(minutes=61)),                           # 31 minutes later: new session
        _login(1, t0 + dt.timedelta(minutes=61)),                           # exact copy counts once
        _login(1, t0 + dt.timedelta(minutes=61), "ios"),                    # same time, other row: counts
        _login(2, t0), (None, 20240101, t0, "web", t0),
    ]
    df = spark.createDataFrame(rows, LOGIN_SCHEMA)
    for bucket in (1, 7, 60, 24 * 60):
        got = {tuple(r) for r in activity.login_sessions(df, 30, bucket).collect()}
        assert got == brute_sessions(rows), bucket


def test_sessions_never_join_or_order_single_logins(spark):
    df = spark.createDataFrame([_login(1, dt.datetime(2024, 1, 1))], LOGIN_SCHEMA)
    plan = activity.login_sessions(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Window [") == plan.count("Window ") > 0
    # What is put in order has been counted by bucket before.
    assert "Aggregate" in plan[plan.rindex("Window "):]


def test_sessions_random(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 3, 1)
    rows = [_login(rng.randint(1, 4), base + dt.timedelta(minutes=rng.randint(0, 3000))) for _ in range(300)]
    df = spark.createDataFrame(rows, LOGIN_SCHEMA)
    for bucket in (13, 60):
        got = {tuple(r) for r in activity.login_sessions(df, 30, bucket).collect()}
        assert got == brute_sessions(rows)


def test_rolling_active_users_brute_force(spark):
    rng = random.Random(5)
    cal = build_calendar(spark, dt.date(2024, 2, 29), 60)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    logins = [(rng.choice([1, 2, 3, 4, 5, None]), int(rng.choice(days).strftime("%Y%m%d"))) for _ in range(80)]
    logins += [(9, 20231231)]  # before the calendar: ignored
    df = spark.createDataFrame(logins, "customer_id bigint, date_key int")
    got = {r.date_value: r.active_28d for r in activity.rolling_active_users(df, cal, 7).collect()}
    assert len(got) == 60
    for d in days:
        window = {(d - dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(7)}
        want = {c for c, k in logins if c is not None and str(k) in window and k >= 20240101}
        assert got[d] == len(want), d

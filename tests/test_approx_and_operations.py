"""Sketch-based answers within their stated error, and support KPIs against a brute-force loader."""

import datetime as dt
import math
import os

import pytest

import pandas as pd
from pyspark.sql import functions as F

from martlet.functions.dates import build_calendar
from martlet.operators import activity, kpis, sketches
from martlet.plans import operations
from martlet.sources.tables import read_table


def test_approx_mau_within_five_percent(spark, odd_dir):
    logins = read_table(spark, odd_dir, "fact_login")
    cal = build_calendar(spark, "2025-12-31", 731)
    exact = {(r.year, r.month): r.mau for r in kpis.mau_monthly(logins, cal).collect()}
    approx = {(r.year, r.month): r.mau_estimate for r in activity.approx_mau_monthly(logins, cal).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_order_value_quantiles_within_rank_error(spark, odd_dir):
    orders = read_table(spark, odd_dir, "fact_order")
    cal = build_calendar(spark, "2025-12-31", 731)
    got = {(r.year, r.month): r for r in sketches.order_value_quantiles(orders, cal).collect()}
    pdf = orders.join(cal.select("date_key", "year", "month"), "date_key") \
        .where(F.col("total_amount").isNotNull()).select("year", "month", "total_amount").toPandas()
    for (y, m), g in pdf.groupby(["year", "month"]):
        values = sorted(float(v) for v in g["total_amount"])
        n = len(values)

        def q(p):
            p = min(max(p, 0.0), 1.0)
            return values[max(math.ceil(p * n), 1) - 1]

        row = got[(y, m)]
        assert row.n == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert q(p - 0.01) <= getattr(row, name) <= q(p + 0.01)


def brute_loaded_tickets(raw: pd.DataFrame, services, teams, agents, days) -> pd.DataFrame:
    """Apply ticket batches one by one in plain pandas."""
    loaded, keep = set(), []
    for b, g in raw.groupby("batch_id", sort=True):
        counts = g["ticket_id"].value_counts(dropna=False)
        bad = 0
        for r in g.itertuples():
            fault = (pd.isna(r.ticket_id) or counts[r.ticket_id] > 1 or r.ticket_id in loaded
                     or r.date_key not in days or r.service_id not in services or r.team_id not in teams
                     or r.agent_id not in agents
                     or any(pd.isna(x) for x in (r.priority, r.status, r.created_ts, r.reopened_flag))
                     or len(r.priority) > 10 or len(r.status) > 15
                     or (not pd.isna(r.resolution_minutes) and not -2**31 <= r.resolution_minutes < 2**31)
                     or not -128 <= r.reopened_flag <= 127
                     or (not pd.isna(r.csat_score) and not -128 <= r.csat_score <= 127))
            bad += bool(fault)
        if bad == 0:
            loaded.update(g["ticket_id"])
            keep.append(g)
    return pd.concat(keep) if keep else raw.iloc[0:0]


@pytest.mark.parametrize("which", ["small", "odd", "sf0.01"])
def test_support_kpis_match_brute_force_loader(spark, small_dir, odd_dir, which):
    odd_dir = {"small": small_dir, "odd": odd_dir}.get(which, os.path.join(os.path.dirname(small_dir), which))
    raw = read_table(spark, odd_dir, "raw_tickets").toPandas()
    days = {int(d.strftime("%Y%m%d")) for d in pd.date_range("2024-01-01", "2025-12-31")}
    seq = {n: set(read_table(spark, odd_dir, n).toPandas()["seq"])
           for n in ("service_catalog", "team_roster", "agent_roster")}
    want = brute_loaded_tickets(raw, seq["service_catalog"], seq["team_roster"], seq["agent_roster"], days)
    got = operations.loaded_tickets(spark, odd_dir).toPandas()
    assert sorted(got["ticket_id"]) == sorted(want["ticket_id"])
    by_month = operations.ticket_kpis_monthly(spark, odd_dir).toPandas()
    assert by_month["tickets"].sum() == len(want)
    report = {r.batch_id: r.accepted for r in operations.ticket_batch_report(spark, odd_dir).collect()}
    assert {b for b, ok in report.items() if ok} == set(want["batch_id"])
    assert dt is not None


def test_ticket_backlog_brute_force(spark):
    from martlet.operators import support

    cal = build_calendar(spark, "2024-01-10", 10)
    t = dt.datetime
    tickets = [
        (1, t(2023, 12, 30, 9), None),                 # created before the calendar, never resolved
        (2, t(2024, 1, 2, 10), t(2024, 1, 2, 18)),     # resolved the same day: never open at a day end
        (3, t(2024, 1, 2, 23, 59), t(2024, 1, 5, 0)),  # resolved at midnight: open at ends of 2, 3, 4
        (4, t(2024, 1, 6, 8), t(2024, 1, 4, 8)),       # resolved before created: never open
        (5, t(2024, 1, 9, 12), t(2024, 1, 20, 1)),     # still open when the calendar ends
    ]
    df = spark.createDataFrame(tickets, "ticket_id bigint, created_ts timestamp_ntz, resolved_ts timestamp_ntz")
    got = {r.date_value: r.backlog for r in support.ticket_backlog_daily(df, cal).collect()}
    for i in range(10):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        want = sum(1 for _, c, r in tickets if c < end and (r is None or r >= end))
        assert got[d] == want, d

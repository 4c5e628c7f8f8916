"""Support KPIs, list loads and daily user estimates against SQL and plain counts."""

import datetime as dt
import math

import duckdb
import pytest

from martlet.functions.dates import build_calendar
from martlet.operators import activity, support
from martlet.plans import operations, setup
from martlet.session import work_dir
from martlet.sources.tables import read_table
from tests.helpers import assert_same_rows, duck, spark_rows

MONTH = "date_key // 10000 AS year, date_key // 100 % 100 AS month"
STATEMENTS = {
    "ticket_kpis_monthly": f"""
        SELECT {MONTH}, service_id, count(*), count(*) FILTER (status = 'Open'), count(*) FILTER (status = 'Resolved'),
               avg(resolution_minutes), count(*) FILTER (reopened_flag = 1) / count(*) FROM tickets GROUP BY ALL""",
    "team_resolution_monthly": f"""
        SELECT {MONTH}, team_id, count(*), avg(resolution_minutes), max(resolution_minutes)
        FROM tickets WHERE resolution_minutes IS NOT NULL GROUP BY ALL""",
    "agent_csat_ranking": """
        WITH a AS (SELECT t.agent_id, r.team_id, count(*) AS n, avg(t.csat_score) AS csat
                   FROM tickets t LEFT JOIN agents r ON r.seq = t.agent_id WHERE t.csat_score IS NOT NULL GROUP BY ALL)
        SELECT agent_id, team_id, n, csat,
               1 + (SELECT count(*) FROM a b WHERE b.team_id IS NOT DISTINCT FROM a.team_id AND b.csat > a.csat) FROM a""",
    "incident_sla_monthly": f"""
        SELECT {MONTH}, service_id, count(*), count(*) FILTER (sla_met = 1), count(*) FILTER (sla_met = 1) / count(*),
               sum(duration_minutes), sum(customers_affected) FROM incidents GROUP BY ALL""",
    "incident_severity_summary": """
        SELECT severity, count(*), avg(duration_minutes), max(duration_minutes), sum(customers_affected) FROM incidents GROUP BY ALL""",
    "tickets_during_incidents": """
        SELECT incident_id, service_id, date_key,
               (SELECT count(*) FROM tickets t WHERE t.service_id = i.service_id AND t.date_key = i.date_key) FROM incidents i""",
    "service_health_daily": """
        SELECT service_id, date_key, sum(tickets), sum(incidents), sum(minutes) FROM (
            SELECT service_id, date_key, 1 AS tickets, 0 AS incidents, 0 AS minutes FROM tickets
            UNION ALL SELECT service_id, date_key, 0, 1, duration_minutes FROM incidents) GROUP BY ALL""",
}


@pytest.fixture(scope="module")
def star(spark, small_dir):
    """Loaded tickets and incidents, in Spark and in DuckDB."""
    frames = {"tickets": operations.loaded_tickets(spark, small_dir), "incidents": operations.loaded_incidents(spark, small_dir),
              "agents": read_table(spark, small_dir, "agent_roster")}
    frames["agents"] = frames["agents"].where("seq % 5 <> 0")
    con = duckdb.connect()
    for name, frame in frames.items():
        con.register(name, frame.toArrow())
    return frames, con


@pytest.mark.parametrize("name", STATEMENTS)
def test_kpi_equals_its_statement(star, name):
    frames, con = star
    inputs = {"agent_csat_ranking": ("tickets", "agents"), "tickets_during_incidents": ("tickets", "incidents"),
              "service_health_daily": ("tickets", "incidents")}.get(name, ("incidents",) if name.startswith("incident") else ("tickets",))
    found = spark_rows(getattr(support, name)(*[frames[i] for i in inputs]))
    assert found
    assert_same_rows(found, [tuple(float(v) if type(v).__name__ == "Decimal" else v for v in row) for row in con.execute(STATEMENTS[name]).fetchall()])


def test_resolution_percentiles_are_close(spark, small_dir, star):
    times = {}
    for team, minutes in star[1].execute("SELECT team_id, resolution_minutes FROM tickets WHERE resolution_minutes IS NOT NULL ORDER BY 2").fetchall():
        times.setdefault(team, []).append(minutes)
    rows = operations.approx_resolution_percentiles(spark, small_dir).collect()
    assert {r.team_id: r.n for r in rows} == {team: len(found) for team, found in times.items()}
    for r in rows:
        exact = lambda q: times[r.team_id][max(math.ceil(q * r.n), 1) - 1]
        assert exact(0.49) <= r.p50 <= exact(0.51) and exact(0.89) <= r.p90 <= exact(0.91)


def test_daily_estimates_are_close(spark, small_dir):
    exact = dict(duck(small_dir).execute("SELECT date_key, count(DISTINCT customer_id) FROM fact_login GROUP BY 1").fetchall())
    rows = activity.approx_daily_active_users(read_table(spark, small_dir, "fact_login"), build_calendar(spark, dt.date(2025, 12, 31), 731)).collect()
    assert len(rows) > 300
    for r in rows:
        n = exact[r.date_value.year * 10000 + r.date_value.month * 100 + r.date_value.day]
        assert abs(r.dau_estimate - n) <= 0.05 * n


def lists(spark, agents: list[tuple], services: list[tuple]) -> str:
    folder = work_dir(spark, "lists")
    spark.createDataFrame(services, "seq int, service_name string, service_category string").write.parquet(f"{folder}/service_catalog.parquet")
    spark.createDataFrame([(2, "North", "EU"), (1, "South", "US")], "seq int, team_name string, region string").write.parquet(f"{folder}/team_roster.parquet")
    spark.createDataFrame(agents, "seq int, agent_name string, team_id int, hire_date string").write.parquet(f"{folder}/agent_roster.parquet")
    return folder


def test_lists_load_whole_or_not_at_all(spark):
    good = lists(spark, [(1, "Ann", 2, "2024-02-29"), (2, "Bo", 1, "2020-01-01")], [(2, "Mail", "Channel"), (1, "Chat", "Channel")])
    assert {tuple(r) for r in setup.load_service_dim(spark, good).collect()} == {(1, "Chat", "Channel"), (2, "Mail", "Channel")}
    assert {tuple(r) for r in setup.load_team_dim(spark, good).collect()} == {(1, "South", "US"), (2, "North", "EU")}
    assert tuple(setup.load_agent_dim(spark, good).first()) == ("dim_agent", 2, 0, True, 2)
    # A name that is too long, an unknown team, an impossible date and a missing one.
    bad = lists(spark, [(1, "A" * 61, 2, "2024-02-28"), (2, "Bo", 9, "2020-01-01"), (3, "Cy", 1, "2023-02-29"), (4, "Di", 1, None), (5, "Ed", 1, "2020-01-01")],
                [(1, None, "Channel"), (2, "Chat", "Channel")])
    assert setup.load_service_dim(spark, bad).count() == 0
    assert tuple(setup.load_agent_dim(spark, bad).first()) == ("dim_agent", 5, 4, False, 0)


def test_whole_operations_warehouse(spark, small_dir, star):
    found = {r[0]: r[1] for r in setup.operations_warehouse_setup(spark, small_dir).collect()}
    assert found["dim_date"] == 731
    assert found["fact_tickets"] == star[0]["tickets"].count() and found["fact_incidents"] == star[0]["incidents"].count()
    assert found["dim_service"] == read_table(spark, small_dir, "service_catalog").count()
    assert found["dim_agent"] == 0

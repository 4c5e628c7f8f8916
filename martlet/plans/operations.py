"""Operations-star jobs: constraint reports, typed tickets, support KPIs.

Raw inputs are the service, team and agent lists (ids are their ``seq``)
and ticket and incident load batches. Analytics read *loaded* rows: the
rows of the batches the batch loader accepts, conformed to the declared
fact types, computed here without writing anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import build_calendar
from martlet.operators import constraints as C
from martlet.operators import sketches, support
from martlet.operators.warehouse import conform, decide_batches, flag_faults
from martlet.schemas import DIM_DATE, FACT_INCIDENTS, FACT_TICKETS
from martlet.sources.tables import read_table

REPORT_END = dt.date(2025, 12, 31)
REPORT_DAYS = 731


def calendar(spark: SparkSession, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    return build_calendar(spark, end, days)


def ticket_parents(spark: SparkSession, folder: str, cal: DataFrame) -> dict[str, DataFrame]:
    """Allowed values of each ticket reference: calendar days and the three lists' seq."""
    return {
        "date_key": cal.select("date_key"),
        "service_id": read_table(spark, folder, "service_catalog").select("seq"),
        "team_id": read_table(spark, folder, "team_roster").select("seq"),
        "agent_id": read_table(spark, folder, "agent_roster").select("seq"),
    }


def incident_parents(spark: SparkSession, folder: str, cal: DataFrame) -> dict[str, DataFrame]:
    return {
        "date_key": cal.select("date_key"),
        "service_id": read_table(spark, folder, "service_catalog").select("seq"),
        "team_id": read_table(spark, folder, "team_roster").select("seq"),
    }


def _accepted_rows(raw: DataFrame, spec, parents: dict, key: str) -> tuple[DataFrame, DataFrame]:
    flagged = flag_faults(raw, spec, parents)
    report, accepted = decide_batches(flagged, key)
    rows = raw.join(accepted, "batch_id", "left_semi")
    return report, conform(rows, spec)


def loaded_tickets(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Typed tickets of the accepted batches: one row per ticket id."""
    raw = read_table(spark, folder, "raw_tickets")
    return _accepted_rows(raw, FACT_TICKETS, ticket_parents(spark, folder, calendar(spark, end, days)),
                          "ticket_id")[1]


def loaded_incidents(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Typed incidents of the accepted batches: one row per incident id."""
    raw = read_table(spark, folder, "raw_incidents")
    return _accepted_rows(raw, FACT_INCIDENTS, incident_parents(spark, folder, calendar(spark, end, days)),
                          "incident_id")[1]


def ticket_batch_report(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Per ticket batch: rows in, bad rows, accepted (decided without writing)."""
    raw = read_table(spark, folder, "raw_tickets")
    return _accepted_rows(raw, FACT_TICKETS, ticket_parents(spark, folder, calendar(spark, end, days)),
                          "ticket_id")[0]


# ---------------------------------------------------------------- constraint reports

def _ops_tables(spark: SparkSession, folder: str, end, days) -> dict[str, DataFrame]:
    names = ("raw_tickets", "raw_incidents", "service_catalog", "team_roster", "agent_roster")
    tables = {n: read_table(spark, folder, n) for n in names}
    tables["dim_date"] = calendar(spark, end, days)
    return tables


def check_primary_keys(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Null or repeated keys of the operations tables and the calendar."""
    keys = [("raw_tickets", "ticket_id"), ("raw_incidents", "incident_id"), ("service_catalog", "seq"),
            ("team_roster", "seq"), ("agent_roster", "seq"), ("dim_date", "date_key")]
    return C.check_primary_keys(_ops_tables(spark, folder, end, days), keys)


def check_foreign_keys(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Non-null references without a parent, for the eight declared foreign keys."""
    t = _ops_tables(spark, folder, end, days)
    cal_keys = t["dim_date"].select("date_key")
    services = t["service_catalog"].select("seq")
    teams = t["team_roster"].select("seq")
    agents = t["agent_roster"].select("seq")
    refs = [("raw_tickets", "date_key", cal_keys), ("raw_tickets", "service_id", services),
            ("raw_tickets", "team_id", teams), ("raw_tickets", "agent_id", agents),
            ("raw_incidents", "date_key", cal_keys), ("raw_incidents", "service_id", services),
            ("raw_incidents", "team_id", teams), ("agent_roster", "team_id", teams)]
    return C.check_foreign_keys(t, refs)


def check_not_null(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Nulls in each of the 29 required columns."""
    cols = [("raw_tickets", c) for c in ("date_key", "service_id", "team_id", "agent_id", "priority",
                                          "status", "created_ts", "reopened_flag")]
    cols += [("raw_incidents", c) for c in ("date_key", "service_id", "team_id", "severity",
                                             "duration_minutes", "customers_affected", "sla_met")]
    cols += [("service_catalog", "service_name"), ("service_catalog", "service_category"),
             ("team_roster", "team_name"), ("team_roster", "region"),
             ("agent_roster", "agent_name"), ("agent_roster", "team_id"), ("agent_roster", "hire_date")]
    cols += [("dim_date", c.name) for c in DIM_DATE.columns if c.name != "date_key"]
    return C.check_not_null(_ops_tables(spark, folder, end, days), cols)


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values that do not fit their declared types."""
    tables = {n: read_table(spark, folder, n) for n in
              ("raw_tickets", "raw_incidents", "service_catalog", "team_roster", "agent_roster")}
    rules = [
        C.max_length_rule("raw_tickets", "priority", 10), C.max_length_rule("raw_tickets", "status", 15),
        C.range_rule("raw_tickets", "resolution_minutes", "int"),
        C.range_rule("raw_tickets", "reopened_flag", "tinyint"),
        C.range_rule("raw_tickets", "csat_score", "tinyint"),
        C.max_length_rule("raw_incidents", "severity", 10),
        C.range_rule("raw_incidents", "duration_minutes", "int"),
        C.range_rule("raw_incidents", "customers_affected", "int"),
        C.range_rule("raw_incidents", "sla_met", "tinyint"),
        C.max_length_rule("service_catalog", "service_name", 50),
        C.max_length_rule("service_catalog", "service_category", 50),
        C.max_length_rule("team_roster", "team_name", 50), C.max_length_rule("team_roster", "region", 30),
        C.max_length_rule("agent_roster", "agent_name", 60),
        C.valid_date_rule("agent_roster", "hire_date"),
    ]
    return C.check_types(tables, rules)


def check_domains(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Values outside the documented value sets; reported, never rejected."""
    t = _ops_tables(spark, folder, end, days)
    rules = [C.domain_rule("raw_tickets", c, FACT_TICKETS.domains[c]) for c in ("priority", "status", "csat_score")]
    rules += [C.domain_rule("raw_incidents", c, FACT_INCIDENTS.domains[c]) for c in ("severity", "sla_met")]
    rules += [C.domain_rule("dim_date", "day_of_week", DIM_DATE.domains["day_of_week"])]
    return C.check_domains(t, rules)


def conform_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ticket rows cast to the declared fact_tickets types, repeats kept."""
    return conform(read_table(spark, folder, "raw_tickets"), FACT_TICKETS, extra={"batch_id": "int"})


# ---------------------------------------------------------------- support KPIs

def ticket_kpis_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ticket volume, open/resolved, mean resolution and reopen rate per service."""
    return support.ticket_kpis_monthly(loaded_tickets(spark, folder))


def team_resolution_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and month: resolved tickets, mean and longest resolution time."""
    return support.team_resolution_monthly(loaded_tickets(spark, folder))


def agent_csat_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """CSAT average per agent, ranked within the agent's team."""
    return support.agent_csat_ranking(loaded_tickets(spark, folder), read_table(spark, folder, "agent_roster"))


def ticket_backlog_daily(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Open ticket backlog at the end of every calendar day."""
    return support.ticket_backlog_daily(loaded_tickets(spark, folder, end, days), calendar(spark, end, days))


def incident_sla_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly incidents, SLA compliance, downtime and impact per service."""
    return support.incident_sla_monthly(loaded_incidents(spark, folder))


def incident_severity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incident count, duration and impact by severity."""
    return support.incident_severity_summary(loaded_incidents(spark, folder))


def tickets_during_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Per incident: tickets for the same service on the same day."""
    return support.tickets_during_incidents(loaded_tickets(spark, folder), loaded_incidents(spark, folder))


def service_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily tickets, incidents and incident minutes per service."""
    return support.service_health_daily(loaded_tickets(spark, folder), loaded_incidents(spark, folder))


def approx_resolution_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of resolution time per team."""
    t = loaded_tickets(spark, folder)
    return sketches.grouped_quantiles(t, "resolution_minutes", ["team_id"], {"p50": 0.5, "p90": 0.9}) \
        .select(F.col("team_id").cast("int").alias("team_id"), "n", "p50", "p90")


def peak_open_tickets(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """The most support tickets open at once, per service and month, and since when."""
    return support.peak_open_tickets(loaded_tickets(spark, folder, end, days), calendar(spark, end, days))

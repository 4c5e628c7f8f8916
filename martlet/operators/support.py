"""Support-operations analytics over loaded tickets and incidents.

Inputs are the rows of accepted load batches, conformed to the declared
fact types (one row per ticket or incident id). Groups are small (service,
team, agent, day), and every aggregate here merges map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month_of_key(key: str = "date_key"):
    return [(F.col(key) / 10000).cast("int").alias("year"),
            ((F.col(key) / 100).cast("int") % 100).cast("int").alias("month")]


def ticket_kpis_monthly(tickets: DataFrame) -> DataFrame:
    """Per month and service: volume, open and resolved counts, mean resolution, reopen rate."""
    rows = tickets.select(*_month_of_key(), "service_id", "status", "resolution_minutes", "reopened_flag")
    agg = rows.groupBy("year", "month", "service_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("status") == "Open").alias("open_tickets"),
        F.count_if(F.col("status") == "Resolved").alias("resolved_tickets"),
        F.avg(F.col("resolution_minutes").cast("double")).alias("avg_resolution_minutes"),
        F.count_if(F.col("reopened_flag") == 1).alias("reopened"))
    return agg.select(
        "year", "month", F.col("service_id").cast("int").alias("service_id"),
        F.col("tickets").cast("bigint").alias("tickets"),
        F.col("open_tickets").cast("bigint").alias("open_tickets"),
        F.col("resolved_tickets").cast("bigint").alias("resolved_tickets"),
        "avg_resolution_minutes",
        (F.col("reopened") / F.col("tickets")).cast("double").alias("reopen_rate"))


def team_resolution_monthly(tickets: DataFrame) -> DataFrame:
    """Per team and month: resolved tickets, mean and longest resolution time."""
    rows = tickets.where(F.col("resolution_minutes").isNotNull()) \
        .select(*_month_of_key(), "team_id", "resolution_minutes")
    return rows.groupBy("year", "month", "team_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("resolved_tickets"),
        F.avg(F.col("resolution_minutes").cast("double")).alias("avg_resolution_minutes"),
        F.max("resolution_minutes").cast("int").alias("max_resolution_minutes"))


def agent_csat_ranking(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """CSAT average per agent, ranked within the agent's team (ties share a rank).

    ``agents`` maps ``seq`` (the agent id) to ``team_id``. The ranking window
    runs over one row per agent.
    """
    per_agent = tickets.where(F.col("csat_score").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("surveys"),
        F.avg(F.col("csat_score").cast("double")).alias("avg_csat"))
    roster = agents.select(F.col("seq").alias("agent_id"), F.col("team_id").cast("int").alias("team_id"))
    joined = per_agent.join(roster, "agent_id", "left")
    w = Window.partitionBy("team_id").orderBy(F.col("avg_csat").desc())
    return joined.select(
        F.col("agent_id").cast("int").alias("agent_id"), "team_id", "surveys", "avg_csat",
        F.rank().over(w).cast("int").alias("team_rank"))


def ticket_backlog_daily(tickets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Open tickets at the end of every calendar day.

    A ticket is open at the end of day d when it was created before d + 1
    and not resolved before d + 1. Each ticket adds +1 on its creation day
    and -1 on its resolution day (a ticket resolved on or before its
    creation day is never open at a day's end); a running sum over the calendar gives the
    backlog, so no ticket is paired with every day it stays open.
    """
    days = calendar.select("date_value")
    d0 = calendar.agg(F.min("date_value")).first()[0]
    spans = tickets.select(F.to_date("created_ts").alias("c"), F.to_date("resolved_ts").alias("r")) \
        .where(F.col("r").isNull() | (F.col("r") > F.col("c")))
    created = spans.select(F.col("c").alias("day"), F.lit(1).alias("delta"))
    closed = spans.where(F.col("r").isNotNull()).select(F.col("r").alias("day"), F.lit(-1).alias("delta"))
    # Changes dated before the calendar start are folded into its first day.
    folded = created.unionByName(closed) \
        .select(F.greatest(F.col("day"), F.lit(d0)).alias("date_value"), "delta") \
        .groupBy("date_value").agg(F.sum("delta").alias("delta"))
    per_day = days.join(folded, "date_value", "left") \
        .select("date_value", F.coalesce(F.col("delta"), F.lit(0)).alias("delta"))
    # One row per calendar day: the running sum is bounded by the calendar length.
    run = Window.orderBy("date_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("date_value", F.sum("delta").over(run).cast("bigint").alias("backlog"))


def incident_sla_monthly(incidents: DataFrame) -> DataFrame:
    """Per month and service: incidents, SLA met, compliance, downtime, customers affected."""
    rows = incidents.select(*_month_of_key(), "service_id", "sla_met", "duration_minutes",
                            "customers_affected")
    agg = rows.groupBy("year", "month", "service_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("sla_met") == 1).alias("sla_met_count"),
        F.sum(F.col("duration_minutes").cast("bigint")).alias("total_duration_minutes"),
        F.sum(F.col("customers_affected").cast("bigint")).alias("customers_affected"))
    return agg.select(
        "year", "month", F.col("service_id").cast("int").alias("service_id"),
        F.col("incidents").cast("bigint").alias("incidents"),
        F.col("sla_met_count").cast("bigint").alias("sla_met_count"),
        (F.col("sla_met_count") / F.col("incidents")).cast("double").alias("compliance"),
        F.col("total_duration_minutes").cast("bigint").alias("total_duration_minutes"),
        F.col("customers_affected").cast("bigint").alias("customers_affected"))


def incident_severity_summary(incidents: DataFrame) -> DataFrame:
    """Per severity: incidents, mean and longest duration, customers affected."""
    return incidents.groupBy("severity").agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.avg(F.col("duration_minutes").cast("double")).alias("avg_duration_minutes"),
        F.max("duration_minutes").cast("bigint").alias("max_duration_minutes"),
        F.sum(F.col("customers_affected").cast("bigint")).cast("bigint").alias("customers_affected"))


def tickets_during_incidents(tickets: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per incident: tickets raised for the same service on the same day.

    Tickets are counted per (service, day) first, so the join carries one
    row per service-day however many tickets or incidents it has.
    """
    counts = tickets.groupBy("service_id", "date_key").agg(F.count(F.lit(1)).alias("tickets"))
    return incidents.select("incident_id", "service_id", "date_key") \
        .join(counts, ["service_id", "date_key"], "left") \
        .select("incident_id", F.col("service_id").cast("int").alias("service_id"),
                F.col("date_key").cast("int").alias("date_key"),
                F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("tickets"))


def service_health_daily(tickets: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per service and day with a ticket or incident: tickets, incidents, incident minutes."""
    t = tickets.groupBy("service_id", "date_key").agg(F.count(F.lit(1)).alias("tickets"))
    i = incidents.groupBy("service_id", "date_key").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum(F.col("duration_minutes").cast("bigint")).alias("incident_minutes"))
    return t.join(i, ["service_id", "date_key"], "full").select(
        F.col("service_id").cast("int").alias("service_id"),
        F.col("date_key").cast("int").alias("date_key"),
        F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint").alias("incidents"),
        F.coalesce(F.col("incident_minutes"), F.lit(0)).cast("bigint").alias("incident_minutes"))


def peak_open_tickets(tickets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per service and calendar month: the most tickets open at once, and when that many were open first.

    A ticket is open from its creation until just before its resolution. Each
    adds one at the first moment and takes it away at the other. The sums run
    within a service's day and start from what its earlier days leave open, so
    no task holds a whole service.
    """
    spans = tickets.where("resolved_ts is null or resolved_ts > created_ts")
    starts = [F.lit(f"{r[0]}-{r[1]:02d}-01 00:00:00").cast("timestamp_ntz") for r in
              calendar.select("year", "month").distinct().collect()]  # a few rows, by the calendar
    moments = (spans.select("service_id", F.col("created_ts").alias("at"), F.lit(1).alias("change"))
               .unionByName(spans.where("resolved_ts is not null").select("service_id", F.col("resolved_ts").alias("at"), F.lit(-1).alias("change")))
               .unionByName(tickets.select("service_id").distinct().select("service_id", F.explode(F.array(*starts)).alias("at"), F.lit(0).alias("change")))
               .groupBy("service_id", "at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at")))
    earlier = Window.partitionBy("service_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("service_id", "day").agg(F.sum("change").alias("change")).select(
        "service_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    in_day = Window.partitionBy("service_id", "day").orderBy("at")
    open_now = moments.withColumn("open", F.sum("change").over(in_day)).join(days, ["service_id", "day"]).select(
        "service_id", F.year("at").alias("year"), F.month("at").alias("month"), "at", (F.col("open") + F.col("before")).alias("open"))
    peak = F.min(F.struct((-F.col("open")).alias("fewer"), "at")).alias("peak")
    return (open_now.join(F.broadcast(calendar.select("year", "month").distinct()), ["year", "month"], "left_semi")
            .groupBy("year", "month", "service_id").agg(peak)
            .select("year", "month", F.col("service_id").cast("int").alias("service_id"), (-F.col("peak.fewer")).cast("long").alias("peak_open"),
                    F.col("peak.at").alias("peak_at")))

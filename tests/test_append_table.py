"""Validated appends: whole-batch rejection and generated keys."""

from martlet.plans.loading import Namespace, append_table
from martlet.schemas import DIM_AGENT, DIM_TEAM, FACT_INCIDENTS
from martlet.session import work_dir

INCIDENT = ("incident_id bigint, date_key int, service_id int, team_id int, severity string, "
            "duration_minutes bigint, customers_affected bigint, sla_met int")


def test_append_table_rejects_whole_batch(spark):
    ns = Namespace(spark, "append_t", work_dir(spark, "append-t"))
    parents = {"date_key": spark.createDataFrame([(20240101,)], "k int"),
               "service_id": spark.createDataFrame([(1,)], "k int"),
               "team_id": spark.createDataFrame([(1,)], "k int")}
    good = spark.createDataFrame([(1, 20240101, 1, 1, "Sev1", 5, 2, 1), (2, 20240101, 1, 1, "Sev2", 9, 0, 0)], INCIDENT)
    assert append_table(ns, FACT_INCIDENTS, good, parents).first().accepted
    again = spark.createDataFrame([(2, 20240101, 1, 1, "Sev1", 5, 2, 1), (3, 20240101, 1, 1, "Sev1", 5, 2, 1)], INCIDENT)
    out = append_table(ns, FACT_INCIDENTS, again, parents).first()
    assert (out.accepted, out.bad_rows) == (False, 1)
    orphan = spark.createDataFrame([(4, 20240101, 7, 1, "Sev1", 5, 2, 1)], INCIDENT)
    assert not append_table(ns, FACT_INCIDENTS, orphan, parents).first().accepted
    long_text = spark.createDataFrame([(5, 20240101, 1, 1, "Severity-One", 5, 2, 1)], INCIDENT)
    assert not append_table(ns, FACT_INCIDENTS, long_text, parents).first().accepted
    assert ns.table("fact_incidents").count() == 2


def test_append_table_generates_keys_after_existing(spark):
    ns = Namespace(spark, "append_keys", work_dir(spark, "append-keys"))
    first = spark.createDataFrame([(2, "B", "East"), (1, "A", "East")], "seq int, team_name string, region string")
    append_table(ns, DIM_TEAM, first, order_by="seq")
    second = spark.createDataFrame([(1, "C", "West")], "seq int, team_name string, region string")
    append_table(ns, DIM_TEAM, second, order_by="seq")
    got = sorted(tuple(r) for r in ns.table("dim_team").collect())
    assert got == [(1, "A", "East"), (2, "B", "East"), (3, "C", "West")]


def test_append_table_rejects_impossible_dates(spark):
    ns = Namespace(spark, "append_dates", work_dir(spark, "append-dates"))
    parents = {"team_id": spark.createDataFrame([(1,)], "k int")}
    agents = "seq int, agent_name string, team_id int, hire_date string"
    bad = spark.createDataFrame([(1, "A", 1, "2024-02-30")], agents)
    assert not append_table(ns, DIM_AGENT, bad, parents, order_by="seq").first().accepted
    good = spark.createDataFrame([(1, "A", 1, "2024-02-29")], agents)
    assert append_table(ns, DIM_AGENT, good, parents, order_by="seq").first().accepted

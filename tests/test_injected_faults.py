"""Constraint and load checks on a copy of the tables with deliberately corrupted rows."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martlet.plans import operations, reference_sql, setup
from martlet.session import work_dir
from martlet.sources.tables import read_table
from tests.helpers import assert_same_rows, duck, spark_rows

TABLES = ("service_catalog", "team_roster", "agent_roster", "raw_tickets", "raw_incidents")


@pytest.fixture(scope="module")
def dirty_dir(spark, small_dir):
    """sf0.001 operations tables with faults injected by row position (made up for the test)."""
    out = work_dir(spark, "dirty")
    for t in TABLES:
        df = read_table(spark, small_dir, t)
        if t == "raw_tickets":
            n = F.col("_n")
            df = df.withColumn("_n", F.row_number().over(
                Window.orderBy("ticket_id", "batch_id")))
            df = (df.withColumn("priority", F.when(n == 3, "Urgent").when(n == 4, None).when(n == 5, "low")
                                .otherwise(F.col("priority")))
                  .withColumn("status", F.when(n == 6, "R" * 25).when(n == 7, "Open ").otherwise(F.col("status")))
                  .withColumn("csat_score", F.when(n == 8, 0).when(n == 9, 6).when(n == 10, 300)
                              .otherwise(F.col("csat_score")))
                  .withColumn("resolution_minutes", F.when(n == 11, F.lit(3_000_000_000))
                              .otherwise(F.col("resolution_minutes")))
                  .withColumn("reopened_flag", F.when(n == 12, None).otherwise(F.col("reopened_flag")))
                  .withColumn("service_id", F.when(n == 13, 99).otherwise(F.col("service_id")))
                  .withColumn("agent_id", F.when(n == 14, 9999).otherwise(F.col("agent_id")))
                  .withColumn("date_key", F.when(n == 15, 20230101).otherwise(F.col("date_key")))
                  .drop("_n"))
        if t == "raw_incidents":
            n = F.col("_n")
            df = df.withColumn("_n", F.row_number().over(
                Window.orderBy("incident_id", "batch_id")))
            df = (df.withColumn("team_id", F.when(n == 2, 0).otherwise(F.col("team_id")))
                  .withColumn("severity", F.when(n == 3, "S" * 14).when(n == 4, "sev1").otherwise(F.col("severity")))
                  .withColumn("sla_met", F.when(n == 5, 2).otherwise(F.col("sla_met")))
                  .withColumn("duration_minutes", F.when(n == 6, -5).otherwise(F.col("duration_minutes")))
                  .withColumn("customers_affected", F.when(n == 7, F.lit(5_000_000_000))
                              .otherwise(F.col("customers_affected")))
                  .drop("_n"))
        df.write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


def _counts(df):
    return {(r.table_name, r.constraint_name): r.violations for r in df.collect()}


def test_domain_and_type_faults_are_counted(spark, small_dir, dirty_dir):
    base = _counts(operations.check_domains(spark, small_dir))
    got = _counts(operations.check_domains(spark, dirty_dir))
    assert got[("raw_tickets", "domain(priority)")] - base[("raw_tickets", "domain(priority)")] == 2
    assert got[("raw_tickets", "domain(status)")] - base[("raw_tickets", "domain(status)")] == 2
    assert got[("raw_tickets", "domain(csat_score)")] - base[("raw_tickets", "domain(csat_score)")] == 3
    assert got[("raw_incidents", "domain(severity)")] - base[("raw_incidents", "domain(severity)")] == 2
    assert got[("raw_incidents", "domain(sla_met)")] - base[("raw_incidents", "domain(sla_met)")] == 1
    types_base = _counts(operations.check_types(spark, small_dir))
    types = _counts(operations.check_types(spark, dirty_dir))
    diff = {k: types[k] - types_base[k] for k in types if types[k] != types_base[k]}
    assert diff == {("raw_tickets", "max_length(status,15)"): 1,
                    ("raw_tickets", "int_range(resolution_minutes)"): 1,
                    ("raw_tickets", "tinyint_range(csat_score)"): 1,
                    ("raw_incidents", "max_length(severity,10)"): 1,
                    ("raw_incidents", "int_range(customers_affected)"): 1}


@pytest.mark.parametrize("job", ["check_primary_keys", "check_foreign_keys", "check_not_null", "check_types",
                                 "check_domains", "conform_tickets"])
def test_checks_match_reference_sql_on_faults(spark, dirty_dir, job):
    df = getattr(operations, job)(spark, dirty_dir)
    expected = duck(dirty_dir).execute(reference_sql.reference_sql(job)).fetchall()
    assert_same_rows(spark_rows(df), expected)


def test_faulty_batches_are_rejected(spark, small_dir, dirty_dir):
    clean = {r.batch_id: r.accepted for r in setup.load_ticket_batches(spark, small_dir).collect()}
    dirty = {r.batch_id: (r.bad_rows, r.accepted) for r in setup.load_ticket_batches(spark, dirty_dir).collect()}
    raw = read_table(spark, dirty_dir, "raw_tickets")
    # Rows 4, 6 and 10 to 15 break load rules; rows 3, 5, 7, 8 and 9 only leave documented value sets.
    hit = raw.withColumn("_n", F.row_number().over(
        Window.orderBy("ticket_id", "batch_id")))
    bad_batches = {r.batch_id for r in hit.where(F.col("_n").isin(4, 6, 10, 11, 12, 13, 14, 15)).collect()}
    for b in bad_batches:
        assert dirty[b][1] is False and dirty[b][0] >= 1
    for b, ok in clean.items():
        if b not in bad_batches and ok:
            assert dirty[b][1] is True

"""Typed conformance of raw rows, and the shared work folder."""

import os

from martlet.operators.warehouse import conform
from martlet.schemas import FACT_TICKETS
from martlet.session import ensure_checkpoint_dir, work_dir

RAW = ("ticket_id bigint, date_key int, service_id int, team_id int, agent_id int, priority string, "
       "status string, created_ts timestamp_ntz, resolved_ts timestamp_ntz, resolution_minutes bigint, "
       "csat_score int")


def test_omitted_flag_takes_its_default_and_values_that_do_not_fit_become_null(spark):
    rows = [(1, 20240101, 1, 1, 1, " Low ", "Resolved", None, None, 3_000_000_000, 300),
            (2, 20240101, 1, 1, 1, "High", "Open", None, None, 42, 5)]
    out = conform(spark.createDataFrame(rows, RAW), FACT_TICKETS, extra={})
    assert out.columns == FACT_TICKETS.names
    got = [(r.ticket_id, r.priority, r.resolution_minutes, r.reopened_flag, r.csat_score) for r in
           out.orderBy("ticket_id").collect()]
    assert got == [(1, " Low ", None, 0, None), (2, "High", 42, 0, 5)]
    assert dict(out.dtypes)["reopened_flag"] == "tinyint"


def test_explicit_null_flag_stays_null(spark):
    df = spark.createDataFrame([(1, None)], "ticket_id bigint, reopened_flag int")
    assert conform(df, FACT_TICKETS).first().reopened_flag is None


def test_work_folders_live_under_the_checkpoint_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert ensure_checkpoint_dir(spark)
    a, b = work_dir(spark, "probe"), work_dir(spark, "probe")
    assert a != b and a.startswith(base.replace("file:", "")) and os.path.isdir(a)

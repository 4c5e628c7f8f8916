"""Streaming jobs over small landing folders written by the test, including restarts."""

import os

import pytest

from pyspark.sql import functions as F

from martlet.functions.dates import build_calendar
from martlet.operators import kpis, quality
from martlet.operators.orders import latest_versions
from martlet.session import work_dir
from martlet.sources.tables import read_table
from martlet.streaming import jobs


def land(df, path, parts):
    """Write ``df`` into ``path`` as ``parts`` files, one write after another."""
    tagged = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        tagged.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(path)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_order_upsert_survives_restart(spark, odd_dir):
    orders = read_table(spark, odd_dir, "fact_order")
    base = work_dir(spark, "stream-upsert")
    landing, state = os.path.join(base, "in"), os.path.join(base, "state")
    first, second = orders.randomSplit([0.6, 0.4], seed=1)
    land(first, landing, 2)
    jobs.stream_order_upsert(spark, landing, state, "stream_upsert_t")
    land(second, landing, 2)
    got = jobs.stream_order_upsert(spark, landing, state, "stream_upsert_t")
    assert rows(got.select(*orders.columns)) == rows(latest_versions(orders))


def test_kpi_daily_and_mau_streams_equal_batch(spark, small_dir):
    orders = read_table(spark, small_dir, "fact_order")
    logins = read_table(spark, small_dir, "fact_login")
    base = work_dir(spark, "stream-kpis")
    land(orders, os.path.join(base, "orders"), 3)
    land(logins, os.path.join(base, "logins"), 3)
    cal = build_calendar(spark, "2025-12-31", 731)
    daily = jobs.stream_kpi_daily(spark, os.path.join(base, "orders"), os.path.join(base, "s1"))
    assert rows(daily) == rows(kpis.kpi_daily(orders, cal))
    mau = jobs.stream_mau_monthly(spark, os.path.join(base, "logins"), os.path.join(base, "s2"))
    assert rows(mau) == rows(kpis.mau_monthly(logins, cal))
    again = jobs.stream_mau_monthly(spark, os.path.join(base, "logins"), os.path.join(base, "s2"))
    assert rows(again) == rows(mau)


def test_login_streams(spark, odd_dir):
    logins = read_table(spark, odd_dir, "fact_login")
    base = work_dir(spark, "stream-logins")
    landing = os.path.join(base, "in")
    land(logins, landing, 3)
    dedup = jobs.stream_login_dedup(spark, landing, "file://" + os.path.join(base, "s1"))
    assert rows(dedup) == rows(logins.distinct())
    late = jobs.stream_late_logins(spark, landing, os.path.join(base, "s2"))
    delay = F.expr("timestampdiff(MICROSECOND, login_ts, ingested_at)")
    want = logins.where(delay > 24 * 3600 * 10**6).select(
        "customer_id", "login_ts", "ingested_at", F.floor(delay / 10**6).cast("bigint").alias("d"))
    assert rows(late) == rows(want)
    hourly = jobs.stream_hourly_logins(spark, landing, "file://" + os.path.join(base, "s3"))
    hour = F.date_trunc("hour", "login_ts").cast("timestamp_ntz")
    want_h = logins.groupBy(hour.alias("h")).agg(F.count(F.lit(1)).cast("bigint"),
                                                 F.countDistinct("customer_id").cast("bigint"))
    assert rows(hourly) == rows(want_h)


def test_quality_stream_equals_batch(spark, odd_dir):
    orders = read_table(spark, odd_dir, "fact_order")
    items = read_table(spark, odd_dir, "fact_order_item")
    base = work_dir(spark, "stream-quality")
    land(orders, os.path.join(base, "o"), 2)
    land(items, os.path.join(base, "i"), 2)
    got = jobs.stream_quality_report(spark, os.path.join(base, "o"), os.path.join(base, "i"),
                                     os.path.join(base, "s"))
    assert rows(got) == rows(quality.quality_report(orders, items))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ticket_batches_stream_equals_batch_loader(spark, small_dir, odd_dir, which):
    from martlet.functions.dates import build_calendar as cal
    from martlet.plans import operations

    folder = small_dir if which == "small" else odd_dir
    raw = read_table(spark, folder, "raw_tickets")
    base = work_dir(spark, "stream-tickets")
    landing, state = os.path.join(base, "in"), os.path.join(base, "state")
    parents = operations.ticket_parents(spark, folder, cal(spark, "2025-12-31", 731))
    batches = sorted(r[0] for r in raw.select("batch_id").distinct().collect())
    first = batches[0]
    expected = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    # The first batch arrives in two files, with a stop between them; then one file per batch, with a restart halfway.
    half = raw.where(F.col("batch_id") == first)
    even = F.coalesce(F.pmod(F.col("ticket_id"), F.lit(2)) == 0, F.lit(True))
    half.where(even).coalesce(1).write.mode("append").parquet(landing)
    early = jobs.stream_ticket_batches(spark, landing, state, "stream_tickets_" + which, parents, expected)
    assert early.count() == 0
    half.where(~even).coalesce(1).write.mode("append").parquet(landing)
    middle = len(batches) // 2 + 1
    for b in batches[1:middle]:
        raw.where(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(landing)
    jobs.stream_ticket_batches(spark, landing, state, "stream_tickets_" + which, parents, expected)
    for b in batches[middle:]:
        raw.where(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(landing)
    got = jobs.stream_ticket_batches(spark, landing, state, "stream_tickets_" + which, parents, expected)
    assert rows(got) == rows(operations.ticket_batch_report(spark, folder))


def test_micro_batches_of_several_files(spark, odd_dir):
    logins = read_table(spark, odd_dir, "fact_login")
    base = work_dir(spark, "stream-several")
    landing = os.path.join(base, "in")
    land(logins, landing, 4)
    hourly = jobs.stream_hourly_logins(spark, landing, os.path.join(base, "hourly"), files=2)
    assert rows(hourly) == rows(jobs.stream_hourly_logins(spark, landing, os.path.join(base, "single")))
    # Each micro-batch leaves one part, which no later one reads or changes.
    assert spark.read.parquet(os.path.join(base, "hourly", "hour_customers_by_epoch")).select("epoch").distinct().count() == 2
    assert rows(jobs.stream_login_dedup(spark, landing, os.path.join(base, "dedup"), files=2)) == rows(logins.distinct())


def test_staged_tickets_lie_by_micro_batch(spark, small_dir):
    from martlet.plans import operations

    raw = read_table(spark, small_dir, "raw_tickets")
    base = work_dir(spark, "stream-staged")
    land(raw, os.path.join(base, "in"), 2)
    parents = operations.ticket_parents(spark, small_dir, build_calendar(spark, "2025-12-31", 731))
    expected = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    found = jobs.stream_ticket_batches(spark, os.path.join(base, "in"), os.path.join(base, "s"), "stream_staged_t", parents, expected, files=2)
    assert rows(found) == rows(operations.ticket_batch_report(spark, small_dir))
    # One folder for the one micro-batch, however many ticket batches it brings.
    assert len({os.path.dirname(f) for f in spark.read.parquet(os.path.join(base, "s", "tickets_by_epoch")).where("epoch = 0").inputFiles()}) == 1


def test_lines_and_orders_meet_in_any_order(spark, small_dir):
    base = work_dir(spark, "stream-lines")
    orders, items = (read_table(spark, small_dir, t) for t in ("fact_order", "fact_order_item"))
    half = lambda df, first: df.where((F.xxhash64(*df.columns) % 2 == 0) == first)
    # Some lines come before their orders, others after; newer versions come in both runs.
    for first in (True, False):
        half(orders, first).write.mode("append").parquet(f"{base}/orders")
        half(items, not first).write.mode("append").parquet(f"{base}/items")
        found = jobs.stream_order_lines_joined(spark, f"{base}/orders", f"{base}/items", f"{base}/state")
        arrived = latest_versions(spark.read.parquet(f"{base}/orders"), columns=["customer_id", "date_key", "status"])
        expected = spark.read.parquet(f"{base}/items").distinct().join(arrived, "order_id").select(found.columns)
        assert expected.count() > 100
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()

"""Streaming jobs over landing folders of order, order-line, login and ticket files.

Every job takes the landing folder(s), a state folder for its checkpoint and
tables, and returns the final result once the stream has caught up. Calling
it again with the same state folder resumes: files already processed are
skipped and nothing is counted twice. A micro-batch takes ``files`` files of each
folder: where many arrive at once, more of them share its fixed costs.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import build_calendar
from martlet.functions.numbers import exact_mean
from martlet.operators import quality
from martlet.plans.incremental import create_current_orders, current_orders, upsert_orders
from martlet.plans.loading import LEDGER, Namespace, load_batches
from martlet.schemas import FACT_TICKETS
from martlet.streaming.common import (file_stream, run_all_until_caught_up, run_until_caught_up, stored,
                                      write_epoch)

REPORT_END = dt.date(2025, 12, 31)
REPORT_DAYS = 731

ORDER_SCHEMA = ("order_id bigint, customer_id bigint, date_key int, status string, subtotal decimal(18,2), "
                "tax decimal(18,2), shipping decimal(18,2), total_amount decimal(18,2), updated_at timestamp_ntz")
ITEM_SCHEMA = ("order_id bigint, line_number int, product_id bigint, quantity int, unit_price decimal(18,2), "
               "line_total decimal(18,2)")
LOGIN_SCHEMA = "customer_id bigint, date_key int, login_ts timestamp_ntz, channel string, ingested_at timestamp_ntz"
TICKET_SCHEMA = ("ticket_id bigint, batch_id int, date_key int, service_id int, team_id int, agent_id int, "
                 "priority string, status string, created_ts timestamp_ntz, resolved_ts timestamp_ntz, "
                 "resolution_minutes bigint, reopened_flag int, csat_score int")


def _ckpt(state: str, name: str) -> str:
    return os.path.join(state, "_checkpoints", name)


def _namespace(spark: SparkSession, state: str, name: str) -> Namespace:
    return Namespace(spark, name, os.path.join(state, "warehouse"))


# ---------------------------------------------------------------- orders

def stream_order_upsert(spark: SparkSession, landing: str, state: str, namespace: str, files: int = 1) -> DataFrame:
    """Apply the order change feed, micro-batch by micro-batch, to ``current_orders``.

    Upserts keep the newest version per order, so a replayed micro-batch, a
    stale version or a resend leaves the table as it is.
    """
    ns = _namespace(spark, state, namespace)
    create_current_orders(ns)
    stream = file_stream(spark, landing, ORDER_SCHEMA, files)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: upsert_orders(ns, df))
    run_until_caught_up(writer, _ckpt(state, "order_upsert"))
    return current_orders(ns)


def stream_kpi_daily(spark: SparkSession, landing: str, state: str, end=REPORT_END,
                     days: int = REPORT_DAYS, files: int = 1) -> DataFrame:
    """Daily order KPIs kept current from the order stream.

    Running per-day partial sums live in the streaming state store (bounded
    by the number of distinct day keys, not rows); every micro-batch writes
    the updated days. No watermark: late rows for old days still count.
    """
    out = os.path.join(state, "kpi_daily_partials")
    stream = file_stream(spark, landing, ORDER_SCHEMA, files)
    partials = stream.groupBy("date_key").agg(
        F.count("order_id").alias("orders"), F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("n_total"))

    def sink(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(out)

    writer = partials.writeStream.outputMode("complete").foreachBatch(sink)
    run_until_caught_up(writer, _ckpt(state, "kpi_daily"))
    cal = build_calendar(spark, end, days)
    per_day = spark.read.parquet(out).join(
        F.broadcast(cal.select("date_key", "date_value", "year", "month", "month_name")), "date_key")
    return per_day.select(
        "date_value", "year", "month", "month_name", F.col("orders").cast("bigint").alias("orders"),
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        exact_mean(F.col("revenue"), F.col("n_total")).alias("aov"))


def stream_quality_report(spark: SparkSession, order_landing: str, item_landing: str, state: str, files: int = 1) -> DataFrame:
    """The four order checks kept current from the order and order-line streams.

    Per micro-batch, each stream stores its violation counts and the order
    keys it saw under its epoch. Orphan lines are judged against every order
    stored so far, so a line whose order arrives later is not an orphan.
    """
    order_counts = os.path.join(state, "order_counts")
    order_keys = os.path.join(state, "order_keys")
    item_counts = os.path.join(state, "item_counts")
    item_keys = os.path.join(state, "item_keys")

    def order_sink(df: DataFrame, epoch: int) -> None:
        df = df.persist()
        write_epoch(df.agg(F.count_if(quality.bad_total()).alias("bad_total_rows"),
                           F.count_if(quality.negative_money()).alias("negative_money_rows")),
                    order_counts, epoch)
        write_epoch(df.where(F.col("order_id").isNotNull()).select("order_id").distinct(), order_keys, epoch)
        df.unpersist()

    def item_sink(df: DataFrame, epoch: int) -> None:
        df = df.persist()
        write_epoch(df.agg(F.count_if(quality.bad_line_total()).alias("bad_line_total_rows")), item_counts, epoch)
        write_epoch(df.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")), item_keys, epoch)
        df.unpersist()

    run_all_until_caught_up([
        (file_stream(spark, order_landing, ORDER_SCHEMA, files).writeStream.foreachBatch(order_sink),
         _ckpt(state, "quality_orders")),
        (file_stream(spark, item_landing, ITEM_SCHEMA, files).writeStream.foreachBatch(item_sink),
         _ckpt(state, "quality_items")),
    ])
    return current_quality_report(spark, state)


def current_quality_report(spark: SparkSession, state: str) -> DataFrame:
    """The four counts from everything the two streams have stored so far."""
    def load(name: str, schema: str) -> DataFrame:
        return stored(spark, os.path.join(state, name), schema + ", epoch int", "epoch").drop("epoch")

    oc = load("order_counts", "bad_total_rows bigint, negative_money_rows bigint")
    ic = load("item_counts", "bad_line_total_rows bigint")
    keys = load("order_keys", "order_id bigint").distinct()
    lines = load("item_keys", "order_id bigint, n bigint")
    nulls = lines.where(F.col("order_id").isNull()).agg(F.sum("n").alias("n"))
    unmatched = lines.where(F.col("order_id").isNotNull()).join(keys, "order_id", "left_anti") \
        .agg(F.sum("n").alias("n"))
    orphans = nulls.unionByName(unmatched).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_items"))
    parts = [
        oc.agg(F.coalesce(F.sum("bad_total_rows"), F.lit(0)).alias("v")).select(F.lit("bad_total_rows").alias("check_name"), "v"),
        orphans.select(F.lit("orphan_items").alias("check_name"), F.col("orphan_items").alias("v")),
        oc.agg(F.coalesce(F.sum("negative_money_rows"), F.lit(0)).alias("v")).select(F.lit("negative_money_rows").alias("check_name"), "v"),
        ic.agg(F.coalesce(F.sum("bad_line_total_rows"), F.lit(0)).alias("v")).select(F.lit("bad_line_total_rows").alias("check_name"), "v"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("v").cast("bigint").alias("violations"))


def stream_order_lines_joined(spark: SparkSession, order_landing: str, item_landing: str, state: str, files: int = 1) -> DataFrame:
    """Join order lines with their orders while both arrive, in any order; the lines with their current orders.

    Spark keeps both sides in its state store, so a line meets every version of
    its order, however late either comes, and no stored table is read again.
    Each meeting is appended to ``order_lines`` as it happens; a newer version
    thus corrects a line. The state grows with both feeds: give the session a
    state store that spills to disk (RocksDB) where it gets large.
    """
    out = os.path.join(state, "order_lines")
    orders = file_stream(spark, order_landing, ORDER_SCHEMA, files).select("order_id", "customer_id", "date_key", "status", "updated_at")
    joined = file_stream(spark, item_landing, ITEM_SCHEMA, files).join(orders, "order_id")
    run_until_caught_up(joined.writeStream.format("parquet").option("path", out).outputMode("append"), _ckpt(state, "order_lines"))
    return current_order_lines(spark.read.schema(joined.schema).parquet(out))


def current_order_lines(meetings: DataFrame) -> DataFrame:
    """Each distinct order line once, with the customer, day and status of its order's newest version."""
    line = [c.split()[0] for c in ITEM_SCHEMA.split(", ")]
    newest = F.max_by(F.struct("customer_id", "date_key", "status"), "updated_at").alias("newest")
    return meetings.groupBy(*line).agg(newest).select(*line, "newest.*")


# ---------------------------------------------------------------- logins

def _new_rows(spark: SparkSession, batch: DataFrame, path: str, cols: list[str], part: str, span: str) -> DataFrame:
    """Rows of ``batch`` (distinct) not yet stored at ``path``, compared null-safely.

    The stored side is pruned to the partitions (``part`` values) present in
    the batch, and to the batch's range of values in ``span``, a column without
    nulls. Appending the result to ``path`` is safe: the stored files are
    listed when the plan is made, before the append writes any.
    """
    fresh = batch.select(*cols, part)
    old = stored(spark, path, fresh.schema, part)
    # As text, bounds reach Spark unchanged whatever the time zone of this process.
    bounds = batch.agg(F.min(span).cast("string"), F.max(span).cast("string")).first()
    old = old.where(F.col(span).between(*[F.lit(x).cast(batch.schema[span].dataType) for x in bounds]))
    old = old.join(F.broadcast(fresh.select(part).distinct()), part, "left_semi")
    both = fresh.withColumn("_stored", F.lit(False)).unionByName(old.withColumn("_stored", F.lit(True)))
    # Grouping takes nulls as equal, and moves each row once. Nearly all rows differ, so they are dealt out first.
    return both.repartition(*cols).groupBy(*cols, part).agg(F.bool_or("_stored").alias("_stored")).where(~F.col("_stored")).drop("_stored")


def stream_login_dedup(spark: SparkSession, landing: str, state: str, files: int = 1) -> DataFrame:
    """Append each distinct login event once to a clean login table.

    Events equal in every column (NULL equal to NULL) are one event. Each
    micro-batch is grouped together with the stored events of the same
    ingestion time, so the table never holds an event twice, even
    when a micro-batch is replayed. Equal events were ingested at the same
    moment; only files that overlap the micro-batch's span of time are read.
    """
    clean = os.path.join(state, "clean_logins")
    cols = ["customer_id", "date_key", "login_ts", "channel", "ingested_at"]

    def sink(df: DataFrame, epoch: int) -> None:
        batch = df.withColumn("ingest_month", F.date_format("ingested_at", "yyyyMM").cast("int"))
        new = _new_rows(spark, batch, clean, cols, "ingest_month", span="ingested_at")
        new.write.mode("append").partitionBy("ingest_month").parquet(clean)

    run_until_caught_up(file_stream(spark, landing, LOGIN_SCHEMA, files).writeStream.foreachBatch(sink),
                        _ckpt(state, "login_dedup"))
    return spark.read.parquet(clean).select(*cols)


def stream_late_logins(spark: SparkSession, landing: str, state: str, max_delay_hours: int = 24, files: int = 1) -> DataFrame:
    """Logins that arrive more than ``max_delay_hours`` after they happened.

    A stateless filter into a file sink; the sink's own commit log gives
    exactly-once output across restarts.
    """
    out = os.path.join(state, "late_logins")
    delay_us = F.expr("timestampdiff(MICROSECOND, login_ts, ingested_at)")
    late = file_stream(spark, landing, LOGIN_SCHEMA, files) \
        .where(delay_us > F.lit(max_delay_hours * 3600 * 1_000_000)) \
        .select("customer_id", "login_ts", "ingested_at",
                F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))
    writer = late.writeStream.format("parquet").option("path", out).outputMode("append")
    run_until_caught_up(writer, _ckpt(state, "late_logins"))
    return spark.read.schema("customer_id bigint, login_ts timestamp_ntz, ingested_at timestamp_ntz, "
                             "delay_seconds bigint").parquet(out)


def stream_mau_monthly(spark: SparkSession, landing: str, state: str, end=REPORT_END,
                       days: int = REPORT_DAYS, files: int = 1) -> DataFrame:
    """Exact monthly active users kept current from the login stream.

    Each micro-batch stores its distinct (month, customer) pairs under its
    epoch and reads nothing stored before, so its cost stays the same however
    long the stream has run. Late logins for old months still count and resends
    add nothing.
    """
    pairs = os.path.join(state, "month_customers_by_epoch")
    cal = build_calendar(spark, end, days)
    months = F.broadcast(cal.select("date_key", ((F.col("year") * 100) + F.col("month")).alias("month_key")))

    def sink(df: DataFrame, epoch: int) -> None:
        write_epoch(df.select("customer_id", "date_key").join(months, "date_key").select("month_key", "customer_id").distinct(), pairs, epoch)

    run_until_caught_up(file_stream(spark, landing, LOGIN_SCHEMA, files).writeStream.foreachBatch(sink),
                        _ckpt(state, "mau_monthly_by_epoch"))
    names = cal.select("year", "month", "month_name").distinct() \
        .withColumn("month_key", F.col("year") * 100 + F.col("month"))
    counts = spark.read.parquet(pairs).select("month_key", "customer_id").distinct().groupBy("month_key").agg(F.count("customer_id").alias("mau"))
    return counts.join(F.broadcast(names), "month_key").select(
        "year", "month", "month_name", F.col("mau").cast("bigint").alias("mau")).orderBy("year", "month")


def stream_hourly_logins(spark: SparkSession, landing: str, state: str, files: int = 1) -> DataFrame:
    """Logins and distinct customers per event-time hour, late rows included.

    Each micro-batch stores its logins per (hour, customer) under its epoch and
    reads nothing stored before, so its cost stays the same however long the
    stream has run. No row is ever dropped for lateness.
    """
    counts = os.path.join(state, "hour_customers_by_epoch")

    def sink(df: DataFrame, epoch: int) -> None:
        # Built from the zone-less fields, so the hour does not depend on the session time zone.
        hour_start = F.make_timestamp_ntz(F.year("login_ts"), F.month("login_ts"), F.dayofmonth("login_ts"),
                                          F.hour("login_ts"), F.lit(0), F.lit(0))
        write_epoch(df.groupBy(hour_start.alias("window_start"), "customer_id").agg(F.count(F.lit(1)).alias("logins")), counts, epoch)

    run_until_caught_up(file_stream(spark, landing, LOGIN_SCHEMA, files).writeStream.foreachBatch(sink),
                        _ckpt(state, "hourly_logins_by_epoch"))
    per_customer = spark.read.parquet(counts).groupBy("window_start", "customer_id").agg(F.sum("logins").alias("logins"))
    return per_customer.groupBy("window_start").agg(F.sum("logins").alias("logins"), F.count("customer_id").alias("customers"))


# ---------------------------------------------------------------- tickets

def stream_ticket_batches(spark: SparkSession, landing: str, state: str, namespace: str,
                          parents: dict[str, DataFrame], expected: DataFrame, files: int = 1) -> DataFrame:
    """Load ticket batches into ``fact_tickets`` as they arrive, in ascending batch order.

    ``expected`` tells how many rows each batch has (``batch_id``, ``rows``).
    Arriving rows are staged by micro-batch until their batch and all earlier ones are
    complete; then they go through the batch loader. Each micro-batch reads the
    row counts of what has arrived, and the rows of newly complete batches only.
    Incomplete batches wait for a later run.
    """
    ns = _namespace(spark, state, namespace)
    ns.create(FACT_TICKETS)
    ns.create_ledger()
    staged, counts = os.path.join(state, "tickets_by_epoch"), os.path.join(state, "ticket_counts_by_epoch")

    def load_complete() -> None:
        arrived = stored(spark, counts, "batch_id int, n bigint, epoch int", "epoch").groupBy("batch_id").agg(F.sum("n").alias("n"))
        progress = expected.join(arrived, "batch_id", "left").select("batch_id", (F.coalesce("n", F.lit(0)) >= F.col("rows")).alias("full"))
        first_open = progress.where(~F.col("full")).agg(F.min("batch_id")).first()[0]
        complete = arrived if first_open is None else arrived.where(F.col("batch_id") < first_open)
        rows = stored(spark, staged, TICKET_SCHEMA + ", epoch int", "epoch").drop("epoch")
        load_batches(ns, FACT_TICKETS, rows, parents, batches=complete)

    def sink(df: DataFrame, epoch: int) -> None:
        write_epoch(df, staged, epoch)
        write_epoch(df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")), counts, epoch)
        load_complete()

    run_until_caught_up(file_stream(spark, landing, TICKET_SCHEMA, files).writeStream.foreachBatch(sink),
                        _ckpt(state, "ticket_batches_by_epoch"))
    # Row counts may have arrived after the rows, and a load may have stopped before its append.
    load_complete()
    return ns.table(LEDGER).where(F.col("table_name") == "fact_tickets").drop("table_name")

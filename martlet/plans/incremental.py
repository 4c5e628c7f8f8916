"""Incremental maintenance: current-orders upserts, a monthly KPI table refreshed
by touched month, and quarantine of orders that fail the money checks.

Both maintained tables are partitioned so a refresh rewrites only what new
rows touch: current orders by a range of order ids, the KPI table by month. New state is computed into a staging folder first and then swapped
in with a dynamic partition overwrite, so a failed refresh leaves the
previous state readable and a rerun reaches the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import build_calendar
from martlet.operators import kpis, quality
from martlet.operators.orders import ORDER_COLUMNS, upsert_latest
from martlet.plans.loading import Namespace
from martlet.plans.setup import fresh_namespace
from martlet.schemas import FACT_ORDER
from martlet.session import staging_dir, work_dir
from martlet.sources.tables import read_table

REPORT_END = dt.date(2025, 12, 31)
REPORT_DAYS = 731
# Order ids grow with time and changes mostly concern recent orders, so they fall into few ranges of this many ids.
ORDERS_PER_RANGE = 10_000_000
CURRENT_ORDERS = "current_orders"
MONTHLY_KPIS = "kpi_monthly_table"
ORDER_FEED = "order_feed"


def _overwrite_partitions(ns: Namespace, df: DataFrame, table: str, purpose: str) -> None:
    """Replace exactly the partitions present in ``df``, via a staging copy.

    Writing the new state to staging first cuts the lineage to the table
    being replaced and makes the final step a plain file swap per partition.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = ns.spark.conf.get(key, "static")
    with staging_dir(ns.spark, purpose) as staging:
        df.write.mode("overwrite").parquet(staging)
        staged = ns.spark.read.schema(df.schema).parquet(staging).select(*ns.table(table).columns)
        ns.spark.conf.set(key, "dynamic")
        try:
            staged.write.insertInto(ns.qualified(table), overwrite=True)
        finally:
            ns.spark.conf.set(key, before)


# ---------------------------------------------------------------- current orders

def create_current_orders(ns: Namespace) -> None:
    ns.spark.sql(f"CREATE TABLE IF NOT EXISTS {ns.qualified(CURRENT_ORDERS)} "
                 f"({FACT_ORDER.ddl()}, `id_range` bigint) USING parquet PARTITIONED BY (id_range)")


def upsert_orders(ns: Namespace, changes: DataFrame, per_range: int = ORDERS_PER_RANGE) -> None:
    """Upsert order versions into ``current_orders``; only ranges of ids with changes are read and rewritten.

    A newer ``updated_at`` replaces the stored row; older or equal versions
    and resends change nothing, so replaying a feed is harmless. A table keeps
    the ``per_range`` that it was first filled with.
    """
    id_range = F.floor(F.col("order_id") / F.lit(per_range)).alias("id_range")
    changes = changes.select(*ORDER_COLUMNS).where(F.col("order_id").isNotNull())
    touched = [r[0] for r in changes.select(id_range).distinct().collect()]  # one number for each range of ids
    stored = ns.table(CURRENT_ORDERS).where(F.col("id_range").isin(touched))
    merged = upsert_latest(stored.drop("id_range"), changes).select("*", id_range)
    # Files of even size, also where one range holds most changes.
    _overwrite_partitions(ns, merged.hint("rebalance", "id_range"), CURRENT_ORDERS, "upsert-staging")


def current_orders(ns: Namespace) -> DataFrame:
    return ns.table(CURRENT_ORDERS).drop("id_range")


def order_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the order change feed into an empty current-orders table; the table after it."""
    ns = fresh_namespace(spark, "orders")
    create_current_orders(ns)
    upsert_orders(ns, read_table(spark, folder, "fact_order"))
    return current_orders(ns)


# ---------------------------------------------------------------- monthly KPI refresh

def create_monthly_kpi_tables(ns: Namespace) -> None:
    """The accumulated order feed (partitioned by month key) and the KPI table (by month)."""
    ns.spark.sql(f"CREATE TABLE IF NOT EXISTS {ns.qualified(ORDER_FEED)} "
                 f"({FACT_ORDER.ddl()}, `month_key` int) USING parquet PARTITIONED BY (month_key)")
    ns.spark.sql(f"CREATE TABLE IF NOT EXISTS {ns.qualified(MONTHLY_KPIS)} "
                 "(`month_name` string, `orders` bigint, `revenue` decimal(28,2), `aov` decimal(22,6), "
                 "`year` int, `month` int) USING parquet PARTITIONED BY (year, month)")


def append_order_chunk(ns: Namespace, chunk: DataFrame) -> None:
    """Append a chunk of order rows to the accumulated feed."""
    rows = chunk.select(*ORDER_COLUMNS).withColumn("month_key", (F.col("date_key") / 100).cast("int"))
    ns.append(rows, ORDER_FEED)


def refresh_monthly_kpis(ns: Namespace, chunk: DataFrame, calendar: DataFrame) -> None:
    """Bring the KPI table up to date after ``chunk`` was appended to the feed.

    Only months that the chunk's rows fall in are recomputed, from all feed
    rows of those months (partition-pruned by month key), and only their
    partitions are replaced. Recomputing instead of adding partial sums makes
    a rerun after a failure land on the same result.
    """
    months = calendar.select("date_key", "year", "month")
    touched = chunk.select("date_key").distinct().join(F.broadcast(months), "date_key") \
        .select(((F.col("year") * 100) + F.col("month")).cast("int").alias("month_key")).distinct()
    feed = ns.table(ORDER_FEED).join(touched, "month_key", "left_semi").drop("month_key")
    fresh = kpis.kpi_monthly(feed, calendar)
    _overwrite_partitions(ns, fresh, MONTHLY_KPIS, "kpi-staging")


def monthly_kpi_table(ns: Namespace) -> DataFrame:
    return ns.table(MONTHLY_KPIS).select("year", "month", "month_name", "orders", "revenue", "aov") \
        .orderBy("year", "month")


def incremental_monthly_kpis(spark: SparkSession, chunks: list[DataFrame], end=REPORT_END,
                             days: int = REPORT_DAYS) -> DataFrame:
    """Apply order chunks one after another, refreshing the KPI table after each; the final table."""
    ns = fresh_namespace(spark, "kpis")
    create_monthly_kpi_tables(ns)
    cal = build_calendar(spark, end, days)
    for chunk in chunks:
        append_order_chunk(ns, chunk)
        refresh_monthly_kpis(ns, chunk, cal)
    return monthly_kpi_table(ns)


# ---------------------------------------------------------------- quarantine

def quarantine_orders(spark: SparkSession, orders: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write passing rows to ``clean_orders`` and failing rows, with reasons, to ``quarantined_orders``.

    Clean plus quarantined rows equal the input, repeats included.
    """
    clean, bad = quality.split_bad_orders(orders)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean_orders")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantined_orders")
    return spark.read.parquet(f"{out_dir}/clean_orders"), spark.read.parquet(f"{out_dir}/quarantined_orders")


def quarantine_bad_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Split orders into clean and quarantined tables; the quarantined rows and reasons."""
    _, bad = quarantine_orders(spark, read_table(spark, folder, "fact_order"), work_dir(spark, "quarantine"))
    return bad.select("order_id", "updated_at", "reasons")

"""Load of the commerce star from its raw feeds.

Dimensions only gain the rows whose keys they lack. Facts are replaced by what
their feeds hold now, without resent rows and old order versions. A fact row
whose reference is null or does not resolve goes to quarantine, with the names
of the columns at fault. Orders are loaded before their lines, so a rejected
order takes its lines with it. Loading the same feeds again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import build_calendar
from martlet.operators.orders import latest_versions
from martlet.operators.warehouse import missing_parent
from martlet.plans.loading import Namespace, append_table
from martlet.plans.setup import fresh_namespace
from martlet.schemas import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_LOGIN, FACT_ORDER, FACT_ORDER_ITEM, TableSpec
from martlet.session import staging_dir
from martlet.sources.tables import read_tables

REPORT_END = dt.date(2025, 12, 31)
REPORT_DAYS = 731

QUARANTINE = "rejected_"
REPORT = "table_name string, rows_in bigint, repeats bigint, rejected bigint, loaded bigint"


def add_dimension_rows(ns: Namespace, spec: TableSpec, feed: DataFrame) -> tuple:
    """Append the rows whose key is new, all or none of them; the report row."""
    ns.create(spec)
    rows_in = feed.count()
    outcome = append_table(ns, spec, feed.join(ns.table(spec.name).select(spec.primary_key), spec.primary_key, "left_anti")).first()
    rejected = 0 if outcome["accepted"] else outcome["rows_in"]
    return spec.name, rows_in, 0, rejected, rows_in - rejected


def replace_facts(ns: Namespace, spec: TableSpec, feed: DataFrame, rows: DataFrame) -> tuple:
    """Replace a fact table and its quarantine by ``rows``, the feed without repeats; the report row."""
    ns.create(spec)
    rejected = f"{QUARANTINE}{spec.name}"
    ns.spark.sql(f"CREATE TABLE IF NOT EXISTS {ns.qualified(rejected)} ({spec.ddl()}, `unresolved` array<string>) USING parquet")
    flags = []
    for key in spec.foreign_keys:
        flags.append(f"_no_{key.column}")
        rows = missing_parent(rows, key.column, ns.table(key.parent).select(key.parent_column), flags[-1])
    unresolved = F.filter(F.array(*[F.when(F.col(f), F.lit(k.column)) for f, k in zip(flags, spec.foreign_keys)]), lambda c: c.isNotNull())
    with staging_dir(ns.spark, f"load-{spec.name}") as staging:
        # Both tables are written from one judgement of the rows.
        rows.select(*spec.names, unresolved.alias("unresolved")).write.mode("overwrite").parquet(staging)
        judged = ns.spark.read.parquet(staging)
        counts = judged.agg(F.count("*").alias("n"), F.count_if(F.size("unresolved") > 0).alias("bad")).first()
        ns.replace(judged.where(F.size("unresolved") == 0), spec.name)
        ns.replace(judged.where(F.size("unresolved") > 0), rejected)
    rows_in = feed.count()
    return spec.name, rows_in, rows_in - counts["n"], counts["bad"], counts["n"] - counts["bad"]


def load_star(ns: Namespace, feeds: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Load the six tables; per table: rows in, repeats left out, rows rejected and rows loaded."""
    orders = feeds["fact_order"].select(*FACT_ORDER.names)
    current = latest_versions(orders).select(*FACT_ORDER.names).unionByName(orders.where("order_id is null"))
    report = [add_dimension_rows(ns, spec, feed.select(*spec.names)) for spec, feed in
              ((DIM_DATE, calendar), (DIM_CUSTOMER, feeds["dim_customer"]), (DIM_PRODUCT, feeds["dim_product"]))]
    report.append(replace_facts(ns, FACT_ORDER, orders, current))
    for spec in (FACT_ORDER_ITEM, FACT_LOGIN):
        feed = feeds[spec.name].select(*spec.names)
        report.append(replace_facts(ns, spec, feed, feed.distinct()))
    return ns.spark.createDataFrame(report, REPORT)


def commerce_warehouse_load(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS, ns: Namespace | None = None) -> DataFrame:
    """Load the commerce star from a folder of feeds, by default into a new namespace; what became of each table's rows."""
    feeds = read_tables(spark, folder, ("dim_customer", "dim_product", "fact_order", "fact_order_item", "fact_login"))
    return load_star(ns or fresh_namespace(spark, "commerce"), feeds, build_calendar(spark, end, days))

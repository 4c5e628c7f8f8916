"""ETL export, KPI view publishing and the CSV round trip.

The export job runs the four order checks, extracts the core tables and any
published export views, and writes each dataset as Parquet and as CSV.
Each dataset is computed once, so both formats hold the same rows; views keep
their row order. The check counts are written beside the datasets. Only they
and the manifest reach the driver.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import build_calendar
from martlet.operators import kpis, quality
from martlet.plans import views
from martlet.session import work_dir
from martlet.sources import catalog, files
from martlet.sources.tables import read_table

REPORT_END = dt.date(2025, 12, 31)
REPORT_DAYS = 731

KPI_VIEWS = ("kpi_daily", "kpi_monthly", "product_performance", "product_top20", "customer_value",
             "mau_monthly", "login_to_buy_monthly")


# The views that the BI report reads, if they are published.
CATALOG_VIEWS = tuple(f"vw_{name}" for name in (*KPI_VIEWS, "monthly_kpis", "customer_metrics", "monthly_mau"))
# Where the ETL job leaves the counts of its checks.
CHECKS = "order_checks"


def kpi_view_frames(tables: dict[str, DataFrame], calendar: DataFrame) -> dict[str, DataFrame]:
    """The seven KPI queries over the commerce tables, keyed ``vw_<name>``."""
    o, i, l = tables["fact_order"], tables["fact_order_item"], tables["fact_login"]
    p, c = tables["dim_product"], tables["dim_customer"]
    return {
        "vw_kpi_daily": kpis.kpi_daily(o, calendar),
        "vw_kpi_monthly": kpis.kpi_monthly(o, calendar),
        "vw_product_performance": kpis.product_performance(i, p),
        "vw_product_top20": kpis.product_top20(i, p),
        "vw_customer_value": kpis.customer_value(o, c),
        "vw_mau_monthly": kpis.mau_monthly(l, calendar),
        "vw_login_to_buy_monthly": kpis.login_to_buy_monthly(l, o, calendar),
    }


def export_view_frames(tables: dict[str, DataFrame], calendar: DataFrame) -> dict[str, DataFrame]:
    """The three export feeds, keyed by their view names."""
    o, l, c = tables["fact_order"], tables["fact_login"], tables["dim_customer"]
    return {
        "vw_monthly_kpis": kpis.monthly_kpis(o, calendar),
        "vw_monthly_mau": kpis.monthly_mau(l, calendar),
        "vw_customer_metrics": kpis.customer_metrics(o, c),
    }


def publish_views(frames: dict[str, DataFrame]) -> list[str]:
    """Register each frame as a temporary SQL view, replacing an earlier definition.

    Views are plans, not results: every read runs the query again.
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view: view_name and the rows a full read returns now."""
    parts = [spark.table(n).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(n).alias("view_name"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def commerce_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in
            ("dim_customer", "dim_product", "fact_order", "fact_order_item", "fact_login")}


def publish_kpi_views(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Publish the seven KPI views over the commerce tables; rows per view.

    The views are SQL text over base views of the table folders, so a later
    read sees the tables' contents at that time.
    """
    names = views.publish_base_views(spark, folder, build_calendar(spark, end, days))
    return view_row_counts(spark, views.publish_kpi_sql_views(spark, names))


def etl_pipeline(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                 view_specs=catalog.EXPORT_VIEWS, parallel: int = 4) -> tuple[list[tuple[str, int]], DataFrame]:
    """Check, extract and export; returns (check counts, manifest).

    Check results never stop the export; they go to ``<out>/order_checks.csv``.
    Every dataset goes out whole, as ``<out>/parquet/<name>.parquet`` and
    ``<out>/<name>.csv``; the manifest lists each dataset with the rows written.
    """
    checks = [(r["check_name"], int(r["violations"])) for r in
              quality.quality_report(tables["fact_order"], tables["fact_order_item"]).collect()]
    files.write_csv(spark.createDataFrame(checks, "check_name string, violations bigint").coalesce(1), files.csv_path(out_dir, CHECKS))
    found = catalog.extract_optional_views(spark, view_specs)

    def export_table(name: str) -> tuple[str, int]:
        path = files.parquet_path(out_dir, name)
        files.write_parquet(tables[name], path)
        written = spark.read.parquet(path)
        files.write_csv(written, files.csv_path(out_dir, name))
        return name, written.count()

    # Datasets are independent: their jobs run side by side and share the cluster.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        manifest = [*pool.map(export_table, tables), *pool.map(lambda name: (name, files.export_in_order(found[name], out_dir, name)), found)]
    return checks, spark.createDataFrame(manifest, "dataset string, rows bigint")


def export_catalog_views(spark: SparkSession, database: str, out_dir: str, names=CATALOG_VIEWS, parallel: int = 4) -> DataFrame:
    """Publish the KPI views and export feeds in a catalog database and export each listed view found there.

    Per listed name: whether there is such a view, and the rows written in each
    format. Tables of that name and views of other databases do not count.
    """
    views.publish_catalog_views(spark, database)
    found = catalog.extract_optional_views(spark, [catalog.ViewSpec(name) for name in names], database)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = dict(zip(found, pool.map(lambda name: files.export_in_order(found[name], out_dir, name), found)))
    return spark.createDataFrame([(name, name in rows, rows.get(name)) for name in names], "view_name string, exported boolean, rows bigint")


def etl_extract_validate_export(spark: SparkSession, folder: str, out_dir: str | None = None,
                                end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Run the order checks, publish the export feeds, export everything; the manifest."""
    cal = build_calendar(spark, end, days)
    tables = catalog.extract_tables(spark, folder, extra={"dim_date": cal})
    publish_views(export_view_frames(tables, cal))
    _, manifest = etl_pipeline(spark, tables, out_dir or work_dir(spark, "export"))
    return manifest


CUSTOMER_SCHEMA = ("customer_id BIGINT, customer_name STRING, email STRING, country STRING, "
                   "created_at TIMESTAMP_NTZ")


def csv_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export dim_customer as CSV and read it back with its declared schema."""
    path = files.csv_path(work_dir(spark, "csv-roundtrip"), "dim_customer")
    files.write_csv(read_table(spark, folder, "dim_customer"), path)
    return files.read_csv_export(spark, path, CUSTOMER_SCHEMA)

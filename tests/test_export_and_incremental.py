"""Export round trips, the ETL pipeline, upserts and the incremental monthly refresh."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from martlet.functions.dates import build_calendar
from martlet.operators import kpis, quality
from martlet.operators.orders import latest_versions, upsert_latest
from martlet.plans import export, incremental
from martlet.plans.setup import fresh_namespace
from martlet.session import work_dir
from martlet.sources import catalog, files
from martlet.sources.tables import COMMERCE_TABLES, read_table
from tests.helpers import assert_same_rows, spark_rows


def test_csv_round_trip_keeps_every_value(spark, odd_dir):
    original = read_table(spark, odd_dir, "dim_customer")
    back = export.csv_export_roundtrip(spark, odd_dir)
    assert back.schema.simpleString() == ("struct<customer_id:bigint,customer_name:string,email:string,"
                                          "country:string,created_at:timestamp_ntz>")
    empty_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in original.dtypes]
    a, b = original.select(*empty_to_null), back.select(*empty_to_null)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_quotes_commas_and_line_breaks(spark):
    # Made-up values that need quoting.
    rows = [(1, 'say "hi", then\nleave', " padded "), (2, "", None)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    path = os.path.join(work_dir(spark, "csv-quotes"), "t.csv")
    files.write_csv(df, path)
    back = {tuple(r) for r in files.read_csv_export(spark, path, "id bigint, a string, b string").collect()}
    assert back == {(1, 'say "hi", then\nleave', " padded "), (2, None, None)}


def test_etl_pipeline_exports_everything_and_replaces(spark, odd_dir):
    out = work_dir(spark, "etl-test")
    first = {r.dataset: r.rows for r in export.etl_extract_validate_export(spark, odd_dir, out).collect()}
    assert set(first) == set(catalog.CORE_TABLES) | {v.name for v in catalog.EXPORT_VIEWS}
    assert first["fact_order"] == read_table(spark, odd_dir, "fact_order").count()
    for name, n in first.items():
        assert spark.read.parquet(files.parquet_path(out, name)).count() == n
        csv = files.read_csv_export(spark, files.csv_path(out, name),
                                    spark.read.parquet(files.parquet_path(out, name)).schema)
        assert csv.count() == n
    second = {r.dataset: r.rows for r in export.etl_extract_validate_export(spark, odd_dir, out).collect()}
    assert second == first
    assert spark.read.parquet(files.parquet_path(out, "dim_date")).count() == 731


def test_missing_table_fails_and_absent_view_is_skipped(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        catalog.extract_tables(spark, str(tmp_path))
    spark.catalog.dropTempView("vw_not_there")
    assert catalog.extract_optional_views(spark, (catalog.ViewSpec("vw_not_there"),)) == {}
    from martlet.plans.loading import Namespace

    ns = Namespace(spark, "view_probe", work_dir(spark, "view-probe"))
    spark.range(3).write.mode("overwrite").saveAsTable(ns.qualified("vw_base_table"))
    assert not catalog.view_exists(spark, "view_probe.vw_base_table")


def test_publish_views_are_queryable_and_replaceable(spark, small_dir):
    first = {r.view_name: r.rows for r in export.publish_kpi_views(spark, small_dir).collect()}
    again = {r.view_name: r.rows for r in export.publish_kpi_views(spark, small_dir).collect()}
    assert first == again and len(first) == 7
    assert spark.sql("SELECT count(*) FROM vw_kpi_monthly").first()[0] == first["vw_kpi_monthly"]


def test_upsert_does_not_depend_on_order(spark, odd_dir):
    feed = read_table(spark, odd_dir, "fact_order")
    want = {tuple(r) for r in latest_versions(feed).collect()}
    empty = spark.createDataFrame([], feed.schema)
    halves = feed.randomSplit([0.5, 0.5], seed=3)
    step = upsert_latest(upsert_latest(empty, halves[1]), halves[0])
    assert {tuple(r) for r in step.select(*feed.columns).collect()} == want
    assert {tuple(r) for r in incremental.order_upsert_latest(spark, odd_dir).select(*feed.columns).collect()} == want


def test_incremental_refresh_matches_full_recompute(spark, odd_dir):
    orders = read_table(spark, odd_dir, "fact_order")
    cal = build_calendar(spark, "2025-12-31", 731)
    want = [tuple(r) for r in kpis.kpi_monthly(orders, cal).collect()]
    for split in ([1.0], [0.2, 0.3, 0.5]):
        chunks = orders.randomSplit(split, seed=9) if len(split) > 1 else [orders]
        got = [tuple(r) for r in incremental.incremental_monthly_kpis(spark, chunks).collect()]
        assert got == want


def test_refresh_rerun_gives_the_same_table(spark, odd_dir):
    orders = read_table(spark, odd_dir, "fact_order")
    cal = build_calendar(spark, "2025-12-31", 731)
    ns = incremental.fresh_namespace(spark, "rerun")
    incremental.create_monthly_kpi_tables(ns)
    incremental.append_order_chunk(ns, orders)
    incremental.refresh_monthly_kpis(ns, orders, cal)
    once = [tuple(r) for r in incremental.monthly_kpi_table(ns).collect()]
    incremental.refresh_monthly_kpis(ns, orders, cal)
    assert [tuple(r) for r in incremental.monthly_kpi_table(ns).collect()] == once


def test_quarantine_splits_without_loss(spark, odd_dir):
    orders = read_table(spark, odd_dir, "fact_order")
    out = work_dir(spark, "quarantine-test")
    clean, bad = incremental.quarantine_orders(spark, orders, out)
    assert clean.count() + bad.count() == orders.count()
    assert clean.unionByName(bad.drop("reasons")).exceptAll(orders).count() == 0


def test_sql_views_equal_the_dataframe_kpis(spark, odd_dir):
    from martlet.plans import commerce

    export.publish_kpi_views(spark, odd_dir)
    for name in export.KPI_VIEWS:
        view = [tuple(r) for r in spark.table(f"vw_{name}").collect()]
        frame = [tuple(r) for r in getattr(commerce, name)(spark, odd_dir).collect()]
        if name in ("kpi_monthly", "mau_monthly", "login_to_buy_monthly", "product_top20"):
            assert view == frame, name
        else:
            assert sorted(view, key=repr) == sorted(frame, key=repr), name


def test_views_see_rows_added_after_publishing(spark, odd_dir):
    folder = work_dir(spark, "live-views")
    for t in ("dim_customer", "dim_product", "fact_order", "fact_order_item", "fact_login"):
        read_table(spark, odd_dir, t).write.parquet(os.path.join(folder, f"{t}.parquet"))
    export.publish_kpi_views(spark, folder)

    def december():
        row = spark.table("vw_kpi_monthly").where("year = 2025 AND month = 12").first()
        return row.orders if row else 0

    before = december()
    extra = read_table(spark, odd_dir, "fact_order").where("date_key = 20240105").withColumn(
        "date_key", F.lit(20251231))
    added = extra.count()
    extra.write.mode("append").parquet(os.path.join(folder, "fact_order.parquet"))
    assert added > 0 and december() == before + added


def test_jobs_read_catalog_sources(spark, small_dir):
    from martlet.plans import commerce
    from martlet.plans.loading import Namespace

    ns = Namespace(spark, "catalog_source", work_dir(spark, "catalog-source"))
    read_table(spark, small_dir, "fact_order").write.saveAsTable(ns.qualified("fact_order"))
    via_catalog = [tuple(r) for r in commerce.kpi_monthly(spark, "catalog:catalog_source").collect()]
    assert via_catalog == [tuple(r) for r in commerce.kpi_monthly(spark, small_dir).collect()]


def test_latest_versions_read_only_the_named_columns(spark, odd_dir, capsys):
    feed = read_table(spark, odd_dir, "fact_order")
    some = latest_versions(feed, columns=["subtotal"])
    assert sorted(map(str, some.collect())) == sorted(map(str, latest_versions(feed).select("order_id", "subtotal").collect()))
    some.explain()
    assert "ReadSchema: struct<order_id:" in (plan := capsys.readouterr().out) and "total_amount" not in plan


def test_order_checks_are_kept_beside_the_export(spark, odd_dir):
    out = work_dir(spark, "etl-checks")
    export.etl_extract_validate_export(spark, odd_dir, out)
    found = {r[0]: r[1] for r in files.read_csv_export(spark, files.csv_path(out, export.CHECKS), "check_name string, violations bigint").collect()}
    report = quality.quality_report(*(read_table(spark, odd_dir, t) for t in ("fact_order", "fact_order_item")))
    assert found == {r[0]: r[1] for r in report.collect()} and any(found.values())


def test_exported_rows_keep_their_order_over_several_files(spark, odd_dir):
    out = work_dir(spark, "ordered")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        view = kpis.customer_metrics(read_table(spark, odd_dir, "fact_order"), read_table(spark, odd_dir, "dim_customer"))
        assert files.export_in_order(view, out, "metrics") == view.count()
        expected = [r.customer_id for r in view.collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    parts = sorted(glob.glob(os.path.join(files.csv_path(out, "metrics").removeprefix("file:"), "part-*")))
    assert len(parts) > 1
    # Names with line breaks go over several lines, so the csv module reads them.
    rows = [row for part in parts for row in list(csv.reader(open(part, newline="")))[1:]]
    assert [int(row[0]) for row in rows] == expected


def test_views_of_a_catalog_database(spark, odd_dir):
    ns, other = fresh_namespace(spark, "views"), fresh_namespace(spark, "others")
    for name in COMMERCE_TABLES:
        read_table(spark, odd_dir, name).write.saveAsTable(ns.qualified(name))
    calendar = build_calendar(spark, export.REPORT_END, export.REPORT_DAYS)
    calendar.write.saveAsTable(ns.qualified("dim_date"))
    spark.range(3).write.saveAsTable(ns.qualified("vw_monthly_mau"))
    spark.sql(f"CREATE VIEW {other.qualified('vw_elsewhere')} AS SELECT 1 AS one")
    out, names = work_dir(spark, "views-out"), (*export.CATALOG_VIEWS, "vw_elsewhere")
    for _ in range(2):
        found = {r.view_name: (r.exported, r.rows) for r in export.export_catalog_views(spark, ns.name, out, names).collect()}
    assert found["vw_monthly_mau"] == found["vw_elsewhere"] == (False, None)
    tables = export.commerce_tables(spark, odd_dir)
    frames = export.kpi_view_frames(tables, calendar) | export.export_view_frames(tables, calendar)
    for name in set(names) - {"vw_monthly_mau", "vw_elsewhere"}:
        written = spark.read.parquet(files.parquet_path(out, name))
        assert found[name] == (True, frames[name].count())
        assert_same_rows(spark_rows(written), spark_rows(frames[name].select(written.columns)))
    # The seven views also work over the tables of a catalog.
    assert export.publish_kpi_views(spark, f"catalog:{ns.name}").count() == 7


def test_upsert_leaves_other_id_ranges_untouched(spark):
    ns = fresh_namespace(spark, "ranges")
    incremental.create_current_orders(ns)
    money = "cast(1 as decimal(18,2))"
    orders = spark.range(40).selectExpr(
        "id as order_id", "id as customer_id", "20240101 as date_key", "'paid' as status", f"{money} as subtotal", f"{money} as tax",
        f"{money} as shipping", f"{money} as total_amount", "timestamp_ntz'2024-01-01 00:00:00' as updated_at")
    incremental.upsert_orders(ns, orders, per_range=10)
    files = lambda: {tuple(r) for r in ns.table("current_orders").select("id_range", F.input_file_name()).collect()}
    before = files()
    newer = orders.where("order_id = 35").withColumn("status", F.lit("shipped")).withColumn(
        "updated_at", F.expr("timestamp_ntz'2024-01-02 00:00:00'"))
    incremental.upsert_orders(ns, newer, per_range=10)
    assert {id_range for id_range, _ in before ^ files()} == {3}
    assert incremental.current_orders(ns).count() == 40
    assert [r[0] for r in incremental.current_orders(ns).where("status = 'shipped'").select("order_id").collect()] == [35]

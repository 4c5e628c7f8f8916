"""Load of the commerce star: cascading rejections, quarantine and repeated loads."""

import datetime as dt

from pyspark.sql import functions as F

from martlet.plans import star
from martlet.plans.setup import fresh_namespace
from martlet.session import work_dir
from martlet.sources.tables import read_table

TABLES = ("dim_date", "dim_customer", "dim_product", "fact_order", "fact_order_item", "fact_login")


def contents(ns) -> dict:
    names = [*TABLES, *(f"{star.QUARANTINE}{t}" for t in TABLES if t.startswith("fact"))]
    return {name: sorted(map(repr, ns.table(name).collect())) for name in names}


def test_rejected_orders_take_their_lines_along(spark):
    folder, at = work_dir(spark, "star"), dt.datetime(2024, 5, 1)
    day = dt.timedelta(days=1)
    feeds = {
        "dim_customer": ([(1, "A"), (2, None)], "customer_id bigint, customer_name string"),
        "dim_product": ([(7, "P")], "product_id bigint, product_name string"),
        # Order 10 moved to an unknown customer; 11 was sent twice; 12 has an impossible day and no customer.
        "fact_order": ([(10, 1, 20240501, at), (10, 9, 20240501, at + day), (11, 2, 20240501, at), (11, 2, 20240501, at), (12, None, 20240230, at)],
                       "order_id bigint, customer_id bigint, date_key int, updated_at timestamp_ntz"),
        "fact_order_item": ([(10, 1, 7), (11, 1, 7), (11, 1, 7), (11, 2, 8), (None, 1, 8), (99, 1, 7)], "order_id bigint, line_number int, product_id bigint"),
        "fact_login": ([(1, 20240501, at), (1, 20240501, at), (None, 20240501, at)], "customer_id bigint, date_key int, login_ts timestamp_ntz"),
    }
    for name, (rows, schema) in feeds.items():
        table = spark.createDataFrame(rows, schema)
        spec = next(s for s in (star.DIM_CUSTOMER, star.DIM_PRODUCT, star.FACT_ORDER, star.FACT_ORDER_ITEM, star.FACT_LOGIN) if s.name == name)
        table.select("*", *[F.lit(None).cast(c.type).alias(c.name) for c in spec.columns if c.name not in table.columns]).write.parquet(f"{folder}/{name}.parquet")
    ns = fresh_namespace(spark, "star")
    report = {r[0]: tuple(r)[1:] for r in star.commerce_warehouse_load(spark, folder, ns=ns).collect()}
    assert report == {"dim_date": (731, 0, 0, 731), "dim_customer": (2, 0, 0, 2), "dim_product": (1, 0, 0, 1), "fact_order": (5, 2, 2, 1),
                      "fact_order_item": (6, 1, 4, 1), "fact_login": (3, 1, 1, 1)}
    found = {(r.order_id, r.product_id): r.unresolved for r in ns.table("rejected_fact_order_item").collect()}
    assert found == {(10, 7): ["order_id"], (11, 8): ["product_id"], (None, 8): ["order_id", "product_id"], (99, 7): ["order_id"]}


def test_loading_again_changes_nothing(spark, odd_dir):
    ns = fresh_namespace(spark, "star")
    first = star.commerce_warehouse_load(spark, odd_dir, ns=ns).collect()
    before = contents(ns)
    assert star.commerce_warehouse_load(spark, odd_dir, ns=ns).collect() == first
    assert contents(ns) == before
    assert ns.table("fact_order").exceptAll(read_table(spark, odd_dir, "fact_order").select(*star.FACT_ORDER.names)).count() == 0

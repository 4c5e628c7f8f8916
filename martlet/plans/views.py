"""The KPI views and export feeds as SQL text, so every read re-resolves the base tables.

A temporary view made from a DataFrame keeps the plan, and with it the file
listing, of the moment it was made. These views are SQL text instead: each
read re-analyses them, and the base views they name read their Parquet
folders afresh, so a read sees the tables' current contents. The bodies
compute exactly what the DataFrame KPIs in :mod:`martlet.operators.kpis`
compute (the test suite compares them), including exact half-away-from-zero
rounding of means and rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.sources.tables import table_path


def _mean(total: str, count: str, scale: int, result: str) -> str:
    """SQL for ``total / count`` rounded half away from zero, in integer arithmetic."""
    n = f"CAST(CAST({total} AS DECIMAL(38,{scale})) * {10 ** scale} AS DECIMAL(38,0))"
    d = f"CAST(NULLIF({count}, 0) AS DECIMAL(38,0))"
    q = f"CAST(({n} - {n} % {d}) / {d} AS DECIMAL(38,0))"
    bump = f"CASE WHEN abs({n} % {d}) * 2 >= {d} THEN CASE WHEN {n} < 0 THEN -1 ELSE 1 END ELSE 0 END"
    unit = f"CAST(1E-{scale} AS DECIMAL({scale + 1},{scale}))"
    return f"CAST(CAST({q} + {bump} AS DECIMAL(38,0)) * {unit} AS {result})"


VIEW_SQL = {
    "vw_kpi_daily": f"""
        SELECT c.date_value, c.year, c.month, c.month_name,
               CAST(p.orders AS BIGINT) AS orders, CAST(p.revenue AS DECIMAL(28,2)) AS revenue,
               {_mean("p.revenue", "p.n", 6, "DECIMAL(22,6)")} AS aov
        FROM (SELECT date_key, count(order_id) AS orders, sum(total_amount) AS revenue,
                     count(total_amount) AS n
              FROM {{fact_order}} GROUP BY date_key) p
        JOIN {{dim_date}} c ON c.date_key = p.date_key""",
    "vw_kpi_monthly": f"""
        SELECT year, month, month_name, CAST(orders AS BIGINT) AS orders,
               CAST(revenue AS DECIMAL(28,2)) AS revenue, {_mean("revenue", "n", 6, "DECIMAL(22,6)")} AS aov
        FROM (SELECT c.year, c.month, c.month_name, sum(p.orders) AS orders, sum(p.revenue) AS revenue,
                     sum(p.n) AS n
              FROM (SELECT date_key, count(order_id) AS orders, sum(total_amount) AS revenue,
                           count(total_amount) AS n
                    FROM {{fact_order}} GROUP BY date_key) p
              JOIN {{dim_date}} c ON c.date_key = p.date_key
              GROUP BY c.year, c.month, c.month_name) m
        ORDER BY year, month""",
    "vw_product_performance": """
        SELECT p.product_id, p.product_name, CAST(s.units_sold AS BIGINT) AS units_sold,
               CAST(s.revenue AS DECIMAL(38,2)) AS revenue
        FROM (SELECT product_id, sum(quantity) AS units_sold, sum(quantity * unit_price) AS revenue
              FROM {fact_order_item} GROUP BY product_id) s
        JOIN {dim_product} p ON p.product_id = s.product_id""",
    "vw_product_top20": """
        SELECT * FROM {vw_product_performance}
        ORDER BY revenue DESC NULLS LAST, product_id ASC LIMIT 20""",
    "vw_customer_value": f"""
        SELECT c.customer_id, c.customer_name, CAST(s.orders AS BIGINT) AS orders,
               CAST(s.total_spend AS DECIMAL(28,2)) AS total_spend,
               {_mean("s.total_spend", "s.n", 6, "DECIMAL(22,6)")} AS aov
        FROM (SELECT customer_id, count(order_id) AS orders, sum(total_amount) AS total_spend,
                     count(total_amount) AS n
              FROM {{fact_order}} GROUP BY customer_id) s
        JOIN {{dim_customer}} c ON c.customer_id = s.customer_id""",
    "vw_mau_monthly": """
        SELECT c.year, c.month, c.month_name, CAST(count(DISTINCT l.customer_id) AS BIGINT) AS mau
        FROM {fact_login} l JOIN {dim_date} c ON c.date_key = l.date_key
        GROUP BY c.year, c.month, c.month_name
        ORDER BY c.year, c.month""",
    "vw_login_to_buy_monthly": f"""
        SELECT li.year, li.month, CAST(li.users AS BIGINT) AS users_logged_in,
               CAST(coalesce(bu.buyers, 0) AS BIGINT) AS buyers,
               {_mean("coalesce(bu.buyers, 0)", "li.users", 4, "DECIMAL(38,4)")} AS login_to_buy_rate
        FROM (SELECT c.year, c.month, count(DISTINCT l.customer_id) AS users
              FROM {{fact_login}} l JOIN {{dim_date}} c ON c.date_key = l.date_key
              GROUP BY c.year, c.month) li
        LEFT JOIN (SELECT c.year, c.month, count(DISTINCT o.customer_id) AS buyers
                   FROM {{fact_order}} o JOIN {{dim_date}} c ON c.date_key = o.date_key
                   GROUP BY c.year, c.month) bu
          ON bu.year = li.year AND bu.month = li.month
        ORDER BY li.year, li.month""",
}

# Export feeds: the monthly KPIs under export names, and completed orders per customer.
FEED_SQL = {
    "vw_monthly_kpis": """
        SELECT year AS order_year, month AS order_month, orders, revenue, aov FROM {vw_kpi_monthly}
        ORDER BY order_year, order_month""",
    "vw_customer_metrics": r"""
        SELECT c.customer_id, c.customer_name, CAST(coalesce(d.orders, 0) AS BIGINT) AS orders_completed,
               CAST(coalesce(d.value, 0) AS DECIMAL(28,2)) AS lifetime_value_completed
        FROM {dim_customer} c
        LEFT JOIN (SELECT customer_id, count(*) AS orders, sum(total_amount) AS value FROM {fact_order}
                   WHERE lower(regexp_replace(status, r'(?U)^\s+|\s+$', '')) = 'completed' GROUP BY customer_id) d
          ON d.customer_id = c.customer_id
        ORDER BY lifetime_value_completed DESC NULLS LAST, c.customer_id""",
}

BASE_TABLES = ("dim_customer", "dim_product", "fact_order", "fact_order_item", "fact_login")


def publish_base_views(spark: SparkSession, folder: str, calendar: DataFrame, prefix: str = "src_") -> dict:
    """Name each raw table (read afresh on every use) and the calendar; returns the names."""
    names = {}
    for t in BASE_TABLES:
        name = f"{prefix}{t}"
        if folder.startswith("catalog:"):
            names[t] = qualified(folder[len("catalog:"):], t)
            continue
        path = table_path(folder, t).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{path}`")
        names[t] = name
    names["dim_date"] = f"{prefix}dim_date"
    calendar.createOrReplaceTempView(names["dim_date"])
    return names


def qualified(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def publish_kpi_sql_views(spark: SparkSession, names: dict) -> list[str]:
    """Create or replace the seven ``vw_*`` views over the named base relations."""
    names = names | {view: view for view in VIEW_SQL}
    for view, body in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {body.format(**names)}")
    return list(VIEW_SQL)


def publish_catalog_views(spark: SparkSession, database: str) -> list[str]:
    """Create or replace lasting KPI views and export feeds in a catalog database, over its own tables."""
    bodies = VIEW_SQL | FEED_SQL
    names = {name: qualified(database, name) for name in (*BASE_TABLES, "dim_date", *bodies)}
    for view, body in bodies.items():
        spark.sql(f"CREATE OR REPLACE VIEW {names[view]} AS {body.format(**names)}")
    return list(bodies)

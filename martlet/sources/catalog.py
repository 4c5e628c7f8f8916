"""Extract datasets from a source: a folder of Parquet tables, a catalog database or JDBC.

Core tables must exist (a missing one is an error). Optional views are
looked up by name and silently skipped when absent; a base table with the
view's name does not count as the view.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.sources.tables import read_table

CORE_TABLES = ("dim_date", "dim_customer", "dim_product", "fact_order", "fact_order_item", "fact_login")


@dataclass(frozen=True)
class ViewSpec:
    """An optional view to export and the columns its rows are sorted by."""
    name: str
    order_by: tuple = ()


# Export feeds and their sort orders (``-`` marks descending).
EXPORT_VIEWS = (
    ViewSpec("vw_monthly_kpis", ("order_year", "order_month")),
    ViewSpec("vw_monthly_mau", ("login_year", "login_month")),
    ViewSpec("vw_customer_metrics", ("-lifetime_value_completed", "customer_id")),
)


def extract_tables(spark: SparkSession, folder: str, names=CORE_TABLES,
                   extra: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """One lazy DataFrame per core table; tables in ``extra`` (e.g. a generated calendar) win.

    Raises ``FileNotFoundError`` naming the first missing table.
    """
    out = {}
    for name in names:
        if extra and name in extra:
            out[name] = extra[name]
            continue
        try:
            out[name] = read_table(spark, folder, name)
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                raise
            raise FileNotFoundError(f"missing table {name!r} in {folder}") from exc
    return out


def view_exists(spark: SparkSession, name: str) -> bool:
    """True when ``name``, alone or as ``database.name``, is a view (temporary or persistent), not a base table."""
    if not spark.catalog.tableExists(name):
        return False
    table = spark.catalog.getTable(name)
    return (table.tableType or "").upper() in ("VIEW", "TEMPORARY")


def _sort_column(spec: str):
    return F.col(spec[1:]).desc_nulls_last() if spec.startswith("-") else F.col(spec).asc()


def extract_optional_views(spark: SparkSession, specs=EXPORT_VIEWS, database: str | None = None) -> dict[str, DataFrame]:
    """Each listed view that exists, sorted by its order columns, or in its own order if it has none.

    With ``database``, only views of that catalog database count; else
    temporary views and those of the session's current database.
    """
    out = {}
    for spec in specs:
        name = f"`{database}`.`{spec.name}`" if database else spec.name
        if view_exists(spark, name):
            df = spark.table(name)
            if spec.order_by:
                df = df.orderBy(*[_sort_column(c) for c in spec.order_by])
            out[spec.name] = df
    return out

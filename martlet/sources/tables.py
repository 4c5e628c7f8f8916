"""Read the raw tables of a source.

A source is one of:

* a folder holding one Parquet dataset per table, ``<folder>/<table>.parquet``;
* ``catalog:<database>``: tables of a catalog database;
* a ``jdbc:`` URL: tables of a database, each read whole in one query
  (use :func:`martlet.sources.jdbc.jdbc_scan` directly for parallel ranges).

Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martlet.sources.jdbc import jdbc_scan

COMMERCE_TABLES = ("dim_customer", "dim_product", "fact_order", "fact_order_item", "fact_login")
OPERATIONS_TABLES = ("service_catalog", "team_roster", "agent_roster", "raw_tickets", "raw_incidents")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read table ``name`` of the source ``folder``."""
    if folder.startswith("catalog:"):
        return spark.table(f"{folder[len('catalog:'):]}.{name}")
    if folder.startswith("jdbc:"):
        return jdbc_scan(spark, folder, name)
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}

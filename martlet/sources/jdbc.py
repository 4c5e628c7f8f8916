"""Whole-table reads over JDBC, split into parallel ranges of a numeric column.

Spark's JDBC source turns ``lowerBound``/``upperBound``/``numPartitions``
into range predicates whose first partition also takes values below the
lower bound and NULLs, and whose last takes values above the upper bound,
so the bounds only split the work: every row is read exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10000, custom_schema: str | None = None) -> DataFrame:
    """Read every row and column of ``table`` at ``url``.

    With ``partition_column`` the read runs as ``num_partitions`` parallel
    range queries; without it, as one query. ``custom_schema`` (e.g.
    ``"total_amount DECIMAL(18,2)"``) pins column types the driver maps
    loosely.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        if upper_bound <= lower_bound:
            upper_bound = lower_bound + 1
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()

"""Dense positions over a total order, computed without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows
are range-partitioned on the sort key, numbered inside each partition, and
shifted by the row counts of the partitions before them; the per-partition
counts are one row per partition, so broadcasting them is always safe. The
numbered rows are checkpointed once so the counts and the numbering read
identical partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_positions(df: DataFrame, order_by: list[Column], name: str = "position",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order_by``, which must be a total order.

    The result does not depend on how the input is split or ordered.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    numbered = ranged.select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    base = (F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window and the broadcast are bounded by the partition count.
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + base + 1)
            .drop("_pid", "_mid", "_offset"))


def surrogate_keys(df: DataFrame, key: str, order_by: list[Column], existing_max: int = 0,
                   num_partitions: int | None = None) -> DataFrame:
    """Dense surrogate keys ``existing_max + 1 ..`` in ``order_by`` order (a total order)."""
    out = dense_positions(df, order_by, "_pos", num_partitions)
    return out.withColumn(key, (F.col("_pos") + F.lit(existing_max)).cast("bigint")).drop("_pos")


def quantile_scores(df: DataFrame, order_by: list[Column], name: str, buckets: int = 5,
                    total: int | None = None) -> DataFrame:
    """Score 1..``buckets`` from the position p in ``order_by`` order: floor(buckets (p-1) / N) + 1."""
    n = total if total is not None else df.count()
    ranked = dense_positions(df, order_by, "_p")
    score = F.expr(f"({int(buckets)} * (_p - 1)) div {max(int(n), 1)}") + 1
    return ranked.withColumn(name, score.cast("int")).drop("_p")

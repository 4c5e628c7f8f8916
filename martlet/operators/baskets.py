"""Market-basket analysis: heavy-hitter products, co-purchased pairs and itemsets.

A basket is the set of distinct products on the lines of one order. Pairs
are counted by joining the lines of each order with each other. Frequent sets are mined with Spark's parallel FP-growth, which never lists
all pairs of a basket: it ships each basket's prefix to the partition of
every frequent item and grows conditional trees there. The frequent single
items it gathers are bounded by ``1 / min_support``.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(items: DataFrame) -> DataFrame:
    """One row per non-null order id: the distinct products of its lines."""
    return items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()) \
        .groupBy("order_id").agg(F.collect_set("product_id").alias("items"))


def frequent_itemsets(items: DataFrame, min_support: float = 0.002,
                      min_count: int | None = None) -> DataFrame:
    """All product sets in at least ``min_support`` x B baskets (or ``min_count`` baskets).

    ``items`` holds the product ids in ascending order; ``freq`` counts baskets.
    """
    b = baskets(items).checkpoint(eager=True)
    total = b.count()
    if total == 0:
        return b.sparkSession.createDataFrame([], "items array<bigint>, freq bigint")
    need = min_count if min_count is not None else math.ceil(Fraction(str(min_support)) * total)
    need = max(int(need), 1)
    # Half a basket below the threshold keeps FP-growth's own ceil() exact.
    support = (need - 0.5) / total
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0,
                     numPartitions=int(b.sparkSession.conf.get("spark.sql.shuffle.partitions"))).fit(b)
    sets = model.freqItemsets
    return sets.where(F.col("freq") >= need).select(
        F.array_sort("items").cast("array<bigint>").alias("items"),
        F.col("freq").cast("bigint").alias("freq"))


def product_pairs(items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` baskets.

    Counts pairs only, never larger sets. A product in fewer baskets than that
    has no such pair, so its lines are left out before pairs are made.
    """
    lines = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    often = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    lines = lines.join(often, "product_id", "left_semi")
    first = lines.select("order_id", F.col("product_id").alias("product_a"))
    second = lines.select("order_id", F.col("product_id").alias("product_b"))
    pairs = first.join(second, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")) \
        .where(F.col("orders_together") >= min_orders)


def heavy_hitter_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counts are exact: one hash aggregate over the lines keeps one partial
    count per product and map task. The total line count is the sum of the
    per-product counts (the NULL product group included), so the line table
    is scanned once; the per-product counts, one row per product, are kept
    for the filter.
    """
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines")).persist()
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    # Exact: count >= share x total, compared in integers (count x den >= num x total).
    frac = Fraction(str(share))
    keep = F.col("est_lines").cast("decimal(38,0)") * F.lit(frac.denominator) \
        >= F.lit(frac.numerator * total).cast("decimal(38,0)")
    return counts.where(F.col("product_id").isNotNull() & keep).select(
        "product_id", F.col("est_lines").cast("bigint").alias("est_lines"))

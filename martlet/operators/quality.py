"""Order data-quality checks.

Each check counts violating rows; none blocks anything. Money is compared
exactly in decimal, so a difference of exactly 0.02 passes the 0.02
tolerance. The two order checks share one scan of the order table, and the
orphan check anti-joins line keys against the distinct order keys, whose
aggregation already hash-partitions them for the join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.schemas import FACT_ORDER, FACT_ORDER_ITEM, resolve_aliases

TOLERANCE = Decimal("0.02")
MONEY = ("subtotal", "tax", "shipping", "total_amount")
CHECK_NAMES = ("bad_total_rows", "orphan_items", "negative_money_rows", "bad_line_total_rows")


def bad_total(tol: Decimal = TOLERANCE) -> Column:
    """Total differs from subtotal + tax + shipping by more than ``tol`` (all four non-null)."""
    diff = F.col("total_amount") - (F.col("subtotal") + F.col("tax") + F.col("shipping"))
    all_set = F.col("subtotal").isNotNull() & F.col("tax").isNotNull() \
        & F.col("shipping").isNotNull() & F.col("total_amount").isNotNull()
    return all_set & (F.abs(diff) > F.lit(tol))


def negative_money() -> Column:
    """At least one money value below zero; NULL is not negative."""
    cond = F.lit(False)
    for c in MONEY:
        cond = cond | F.coalesce(F.col(c) < 0, F.lit(False))
    return cond


def bad_line_total(tol: Decimal = TOLERANCE) -> Column:
    """Line total differs from quantity x unit price by more than ``tol`` (all non-null)."""
    diff = F.col("line_total") - F.col("quantity") * F.col("unit_price")
    all_set = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() \
        & F.col("line_total").isNotNull()
    return all_set & (F.abs(diff) > F.lit(tol))


def _as_rows(counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of named counts into ``(check_name, violations)`` rows."""
    stacked = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in counts.columns)
    return counts.selectExpr(f"stack({len(counts.columns)}, {stacked}) AS (check_name, violations)")


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row ``('orphan_items', n)``: lines whose order id is NULL or matches no order.

    NULL keys are counted on their own instead of being shuffled: in a hash
    exchange they would all land in one task.
    """
    keyed = items.select("order_id")
    nulls = keyed.where(F.col("order_id").isNull()).agg(F.count(F.lit(1)).alias("n"))
    order_keys = orders.select("order_id").where(F.col("order_id").isNotNull()) \
        .distinct()
    unmatched = keyed.where(F.col("order_id").isNotNull()) \
        .join(order_keys, "order_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    return nulls.unionByName(unmatched).agg(F.sum("n").cast("bigint").alias("orphan_items"))


def bad_total_rows(orders: DataFrame, tol: Decimal = TOLERANCE) -> DataFrame:
    """One row ``bad_total_rows``: orders whose total disagrees with its parts."""
    orders = resolve_aliases(orders, FACT_ORDER)
    return orders.agg(F.count_if(bad_total(tol)).cast("bigint").alias("bad_total_rows"))


def negative_money_rows(orders: DataFrame) -> DataFrame:
    """One row ``negative_money_rows``: orders with a negative money value, once per row."""
    return orders.agg(F.count_if(negative_money()).cast("bigint").alias("negative_money_rows"))


def bad_line_total_rows(items: DataFrame, tol: Decimal = TOLERANCE) -> DataFrame:
    """One row ``bad_line_total_rows``: lines whose total disagrees with quantity x price."""
    items = resolve_aliases(items, FACT_ORDER_ITEM)
    return items.agg(F.count_if(bad_line_total(tol)).cast("bigint").alias("bad_line_total_rows"))


def quality_report(orders: DataFrame, items: DataFrame, tol: Decimal = TOLERANCE) -> DataFrame:
    """The four order checks as rows ``(check_name, violations)``; always four rows."""
    orders = resolve_aliases(orders, FACT_ORDER)
    items = resolve_aliases(items, FACT_ORDER_ITEM)
    order_counts = orders.agg(
        F.count_if(bad_total(tol)).alias("bad_total_rows"),
        F.count_if(negative_money()).alias("negative_money_rows"))
    item_counts = items.agg(F.count_if(bad_line_total(tol)).alias("bad_line_total_rows"))
    rows = (_as_rows(order_counts).unionByName(_as_rows(orphan_items(items, orders)))
            .unionByName(_as_rows(item_counts)))
    return rows


def check_reasons(tol: Decimal = TOLERANCE) -> Column:
    """Names of the failed order checks, in alphabetical order."""
    return F.array_compact(F.array(
        F.when(bad_total(tol), F.lit("bad_total")),
        F.when(negative_money(), F.lit("negative_money")),
    ))


def split_bad_orders(orders: DataFrame, tol: Decimal = TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, failing rows with a ``reasons`` array)."""
    tagged = orders.withColumn("reasons", check_reasons(tol))
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return clean, bad


def order_subtotal_mismatch(current_orders: DataFrame, items: DataFrame,
                            tol: Decimal = TOLERANCE) -> DataFrame:
    """Orders whose subtotal differs from the sum of their line totals by more than ``tol``.

    ``current_orders`` holds one row per order (its latest version). Lines are
    summed per order first; both sides are then hash-partitioned on order_id.
    """
    line_sums = items.where(F.col("order_id").isNotNull()).groupBy("order_id") \
        .agg(F.sum("line_total").alias("items_total"))
    joined = current_orders.select("order_id", "subtotal") \
        .where(F.col("subtotal").isNotNull()) \
        .join(line_sums, "order_id", "left")
    items_total = F.coalesce(F.col("items_total"), F.lit(Decimal("0.00"))).cast("decimal(28,2)")
    return joined.select(
        "order_id", "subtotal", items_total.alias("items_total"),
        (F.col("subtotal") - items_total).cast("decimal(29,2)").alias("difference"),
    ).where(F.abs(F.col("difference")) > F.lit(tol))

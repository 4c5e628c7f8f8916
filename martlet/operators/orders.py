"""Order change feed: current state of each order and its derived KPIs.

``fact_order`` is a change feed: an order may arrive in several versions
(later ``updated_at``) and some rows are resent verbatim. The current state
of an order is its row with the greatest ``updated_at``; rows tied on
(order_id, updated_at) are identical, so the pick is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ["order_id", "customer_id", "date_key", "status", "subtotal", "tax",
                 "shipping", "total_amount", "updated_at"]


def latest_versions(rows: DataFrame, key: str = "order_id", version: str = "updated_at",
                    columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest version column.

    ``columns`` names the columns to return beside the key (all by default);
    only these and the version are read and shuffled.

    Runs as an aggregate of ``max_by``, which keeps one partial winner per key
    and map task, so a key with very many versions never gathers all of them
    in one task.
    """
    cols = [c for c in (columns or rows.columns) if c != key]
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version))
    return (rows.where(F.col(key).isNotNull())
            .groupBy(key).agg(winner.alias("_w"))
            .select(key, *[F.col("_w." + c).alias(c) for c in cols]))


def upsert_latest(target: DataFrame, changes: DataFrame, key: str = "order_id",
                  version: str = "updated_at") -> DataFrame:
    """Apply ``changes`` as upserts to ``target``: newer versions replace older ones.

    An older or equal version never replaces the stored row, so replaying the
    same feed, or any order of it, gives the same table.
    """
    cols = target.columns
    return latest_versions(target.unionByName(changes.select(*cols)), key, version).select(*cols)

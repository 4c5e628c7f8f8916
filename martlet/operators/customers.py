"""Customer-level analytics: RFM scores and identity groups.

Identity groups are the connected components of a link graph. Records that
share a normalised e-mail, or a normalised name together with a country,
are linked through a node for that shared value (a star, never all pairs of
the group). Components are then found by alternating min-label propagation
between records and shared values, checkpointing each round so the plan
stays short however many rounds it takes.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.text import normalise_text
from martlet.operators.orders import latest_versions
from martlet.operators.ranking import quantile_scores


def customer_rfm_scores(orders: DataFrame, customers: DataFrame, calendar: DataFrame,
                        as_of: dt.date, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary measures and their 1..``buckets`` scores.

    Orders are the latest version of each order id, kept when their day is in
    the calendar and their customer is known. The best customers sort last:
    recency descending, frequency and monetary ascending, ties by customer id.
    """
    current = latest_versions(orders, columns=["customer_id", "date_key", "total_amount"])
    kept = current.join(F.broadcast(calendar.select("date_key", "date_value")), "date_key") \
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    measures = kept.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("date_value")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(Decimal("0.00"))).cast("decimal(28,2)").alias("monetary"),
    ).checkpoint(eager=True)
    n = measures.count()
    cid = F.col("customer_id").asc()
    scored = quantile_scores(measures, [F.col("recency_days").desc(), cid], "r_score", buckets, n)
    scored = quantile_scores(scored, [F.col("frequency").asc(), cid], "f_score", buckets, n)
    scored = quantile_scores(scored, [F.col("monetary").asc(), cid], "m_score", buckets, n)
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def identity_links(customers: DataFrame) -> DataFrame:
    """(customer_id, link) pairs: one per record and shared value it carries."""
    email = normalise_text(F.col("email"))
    name = normalise_text(F.col("customer_name"))
    by_email = customers.where(email.isNotNull()).select(
        "customer_id", F.concat(F.lit("e:"), email).alias("link"))
    by_name = customers.where(name.isNotNull() & F.col("country").isNotNull()).select(
        "customer_id", F.concat(F.lit("n:"), F.col("country"), F.lit("\u0000"), name).alias("link"))
    return by_email.unionByName(by_name)


def connected_components(edges: DataFrame, node: str = "customer_id", link: str = "link") -> DataFrame:
    """Label every node of a bipartite node-link graph with the smallest node of its component.

    Each round gives every link the smallest label of its nodes, then every
    node the smallest label of its links and of its label's own label (a
    shortcut that halves chains); it stops when no label changes.
    Both steps are hash aggregates, so a link shared by very many nodes is
    reduced map-side.
    """
    edges = edges.select(node, link).distinct().checkpoint(eager=True)
    labels = edges.select(node).distinct().withColumn("label", F.col(node)).checkpoint(eager=True)
    while True:
        link_label = edges.join(labels, node).groupBy(link).agg(F.min("label").alias("label"))
        stepped = (edges.join(link_label, link).groupBy(node).agg(F.min("label").alias("new_label"))
                   .join(labels, node)
                   .select(node, F.least("label", "new_label").alias("label"),
                           (F.col("new_label") < F.col("label")).alias("changed")))
        # Shortcut: a node also takes its label's label, which halves long chains each round.
        hop = labels.select(F.col(node).alias("label"), F.col("label").alias("_hop"))
        new = (stepped.join(hop, "label", "left")
               .select(node, F.least("label", F.coalesce("_hop", "label")).alias("label"),
                       (F.col("changed") | (F.coalesce("_hop", "label") < F.col("label"))).alias("changed"))
               .checkpoint(eager=True))
        changed = new.where("changed").limit(1).count()
        labels = new.drop("changed")
        if changed == 0:
            return labels


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Customers in groups of two or more: customer_id, group_id (smallest id), group_size."""
    links = identity_links(customers.where(F.col("customer_id").isNotNull()))
    labels = connected_components(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes.where(F.col("group_size") >= 2), "label").select(
        "customer_id", F.col("label").alias("group_id"),
        F.col("group_size").cast("bigint").alias("group_size"))

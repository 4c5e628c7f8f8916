"""Exact Jaccard join of whole texts on word shingles, as components of near duplicates.

Most documents share nothing, so distances between them are all one and a
document makes a poor pivot for the whole corpus. Single shingles part it
instead: two sets with a Jaccard similarity of t or more share one of the
first (1 - t) of their shingles, in any common order. Each document is
therefore replicated to the regions of that share of its rarest shingles.
Within a region, the most central document is the pivot. Documents that it links need no
test among themselves, and the triangle inequality rules out pairs whose
distances to the pivot differ by more than a link allows. What is left is
compared pair by pair, if the places of the shingles that name their regions
leave room for a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from martlet.llm.common import broadcast_if_small, map_texts, with_text, written
from martlet.llm.shingles import shingle_sets
from martlet.operators.customers import connected_components

# Counters that tell common shingles from rare ones. They only order shingles; the join is exact with any order.
SLOTS = 1 << 22
# Tasks pass their counters on in so many compressed blocks.
BLOCKS = 64


def slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(42)).astype(np.int64)


def texts_of(part: pa.RecordBatch) -> list[str]:
    return part.column(part.schema.get_field_index("text")).to_pylist()


def commonness(docs: DataFrame) -> np.ndarray:
    """For each slot, the magnitude, in eighths of a power of two, of the number of documents that hold its shingles."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                sets = list(shingle_sets(texts_of(batch.slice(at, 1000))))
                total += np.bincount(slots(np.concatenate(sets)), minlength=SLOTS)
        blocks = [pa.compress(b.tobytes(), "zstd", asbytes=True) for b in np.split(total, BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS)), pa.array(blocks)], names=["block", "counts"])

    def add(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SLOTS // BLOCKS, np.int64)
        for counts in group["counts"]:
            total += np.frombuffer(pa.decompress(counts, total.nbytes, "zstd"), np.int64)
        return pd.DataFrame({"block": [key[0]], "counts": [(8 * np.log2(total + 1)).astype(np.uint8).tobytes()]})

    schema = "block long, counts binary"
    found = docs.select("text").mapInArrow(count, schema).groupBy("block").applyInPandas(add, schema).collect()  # SLOTS bytes
    return np.frombuffer(b"".join(r["counts"] for r in sorted(found)), np.uint8) if found else np.zeros(SLOTS, np.uint8)


def set_id(shingles: np.ndarray) -> int:
    """A fingerprint of a set, which stands for all documents that have it."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketches(docs: DataFrame, percent: int) -> DataFrame:
    """Per document: the size and fingerprint of its shingle set, and the rarest shingles that name its regions."""
    common = commonness(docs)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        sizes, ids, regions = [], [], []
        for s in shingle_sets(texts_of(part)):
            first = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
            rarest = np.lexsort((s, common[slots(s)]))[:first]
            sizes.append(len(s))
            ids.append(set_id(s))
            regions.append(s[rarest].view(np.int64))
        ends = np.cumsum([0, *map(len, regions)], dtype=np.int32)
        return [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(regions)))]

    fields = [StructField("n_shingles", LongType()), StructField("node", LongType()), StructField("regions", ArrayType(LongType()))]
    return map_texts(docs, fields, compute, keep=["doc_id"])


def shingle_table(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The whole shingle sets of the given nodes, each from one of its documents."""
    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        sets = list(shingle_sets(texts_of(part)))
        return [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]

    fields = [StructField("node", LongType()), StructField("shingles", BinaryType())]
    chosen = docs.join(broadcast_if_small(nodes.select("doc_id")), "doc_id")
    return map_texts(chosen, fields, compute, keep=[])


def distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``union`` and ``shared`` sizes of each pair of nodes ``a`` and ``b``."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = [[np.frombuffer(x, np.uint64) for x in batch[c].to_pylist()] for c in ("of_a", "of_b")]
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*of)], np.int64)
            union = np.array([len(x) + len(y) for x, y in zip(*of)], np.int64) - shared
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(shared), pa.array(union)],
                                             names=["a", "b", "shared", "union"])

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compute, "a long, b long, shared long, union long")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id that links lead to.

    Documents link if their sets of five-word shingles share ``percent`` or
    more of their union. A text of fewer words is one shingle; one without
    words, or null, links with nothing. Rows that repeat are each returned, in
    one component. Rows without an id are returned without a component.
    """
    texts = with_text(docs.select("doc_id", "text"))
    docs = texts.where("doc_id is not null")
    found = written(sketches(docs, percent), "jaccard-sketches")

    # One document stands for all that have the same set. ``left`` counts its shingles from the region's own on.
    nodes = written(found.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "jaccard-nodes")
    placed = (found.join(broadcast_if_small(nodes.select("node", "doc_id")), ["node", "doc_id"], "left_semi")
              .select("node", F.col("n_shingles").alias("n"), F.posexplode("regions").alias("at", "region"))
              .select("region", "node", "n", (F.col("n") - F.col("at")).alias("left")).repartition("region"))
    # Edited copies have shingles of their own, which are rare and come first. So the document with most shingles
    # left is closest to the original, and the best pivot; the low bits of the node settle ties alike in all regions.
    order = F.shiftleft("left", 32).bitwiseOR(F.col("node").bitwiseAND(0xFFFFFFFF))
    shared = (placed.groupBy("region").agg(F.max_by("node", order).alias("pivot"), F.min("node").alias("first"),
                                           F.max("node").alias("last")).where("first <> last").select("region", "pivot"))
    members = written(placed.join(shared, "region"), "jaccard-regions")

    def least_shared(m: Column, n: Column) -> Column:
        """How many shingles linked sets of m and n shingles share at least."""
        return F.ceil(percent * (m + n) / (100 + percent))

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = written(pairs, "jaccard-pairs")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sets = written(shingle_table(docs, nodes.join(ends, "node")), "jaccard-sets")
        return written(distances(pairs, sets), "jaccard-distances")

    # Each document is compared with the pivot that it meets most. Near copies meet the same one in most regions.
    linked = F.col("shared") * 100 >= percent * F.col("union")
    met = members.where("node <> pivot").groupBy("pivot", "node").agg(
        F.count("*").alias("common"), F.max("left").alias("left"), F.first("n").alias("n"))
    sizes = found.select(F.col("node").alias("pivot"), F.col("n_shingles").alias("n_pivot")).distinct()
    most = (met.join(sizes, "pivot").where(F.least("left", "n_pivot") >= least_shared(F.col("n"), F.col("n_pivot")))
            .groupBy(F.col("node").alias("b")).agg(F.max(F.struct("common", "pivot")).alias("met")))
    to_pivot = compared(most.select(F.col("met.pivot").alias("a"), "b"))
    labels = connected_components(_as_edges(to_pivot.where(linked)), "node", "link")

    # Pairs that no pivot has joined yet, within reach of each other by their distances to the pivot. The first
    # shingle that two linked sets share leaves enough others after it in both.
    known = to_pivot.select(F.col("a").alias("near"), F.col("b").alias("node"), (1 - F.col("shared") / F.col("union")).alias("far"))
    rest = (members.join(known.join(labels, "node", "full"), "node", "left")
            .select("region", "node", "n", "left", F.when(F.col("near") == F.col("pivot"), F.col("far")).alias("far"),
                    F.coalesce("label", "node").alias("label")))
    x, y = rest.alias("x"), rest.alias("y")
    left = F.least("x.left", "y.left")
    within = F.coalesce(F.abs(F.col("x.far") - F.col("y.far")) <= 1 - percent / 100 + 1e-9, F.lit(True))
    near = ((F.col("x.region") == F.col("y.region")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.label") != F.col("y.label"))
            & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) & (left >= least_shared(F.col("x.n"), F.col("y.n"))))
    # A pair out of reach in one region is out of reach in all, so it loses nothing if only some regions tell.
    others = (x.join(y, near).groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
              .agg(F.min(within).alias("within"), (F.count("*") - 1 + F.min(left)).alias("most"),
                   F.first(least_shared(F.col("x.n"), F.col("y.n"))).alias("least"))
              .where("within and most >= least").select("a", "b"))
    links = to_pivot.where(linked).unionByName(compared(others).where(linked))
    labels = connected_components(_as_edges(links), "node", "link")

    # Only documents with copies or links need to learn their lowest id. Large groups are not gathered for it.
    linked_nodes = nodes.join(labels, "node")
    lowest = linked_nodes.groupBy("label").agg(F.min("doc_id").alias("lowest"))
    names = (nodes.where("copies > 1").join(labels, "node", "left_anti").select("node", F.col("doc_id").alias("lowest"))
             .unionByName(linked_nodes.join(broadcast_if_small(lowest), "label").select("node", "lowest")))
    result = found.join(broadcast_if_small(written(names, "jaccard-names")), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))
    without_id = sketches_without_id(texts)
    return result.unionByName(without_id)


def sketches_without_id(texts: DataFrame) -> DataFrame:
    count = lambda part: [pa.array([len(s) for s in shingle_sets(texts_of(part))], pa.int64())]
    rows = map_texts(texts.where("doc_id is null"), [StructField("n_shingles", LongType())], count, keep=["doc_id"])
    return rows.select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"))


def _as_edges(links: DataFrame) -> DataFrame:
    """Both ends of each link, named after its first end."""
    return links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("link"))

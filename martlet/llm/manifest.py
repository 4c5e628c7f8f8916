"""A Merkle manifest of a corpus: one digest for each source and one for all, with a proof for every document.

Each source is a tree whose nodes have 16 children. Builders take aligned runs
of 4096 leaves and append each node to their log when it is complete, so a log
is its tree in postorder, and the root of a run is the last entry. The number
of leaves gives the place of every node, which is where proofs find siblings.
Roots of runs are the leaves of the next builders, and those of sources the
leaves of the last tree. No task sees more than one run at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.common import broadcast_if_small, written
from martlet.operators.ranking import dense_positions

CHILDREN = 16
HEIGHT = 3
RUN = CHILDREN ** HEIGHT

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BESIDE = "array<struct<before:string,after:string>>"


def digest(hex_digests: str) -> str:
    return hashlib.sha256(hex_digests.encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """A digest of some values: ``-`` for null, else their size in bytes, a colon and their text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height(leaves: int) -> int:
    """Levels above the leaves of a run: all if other runs follow, else up to the single root."""
    levels = 0
    while leaves > 1 and levels < HEIGHT:
        leaves, levels = -(-leaves // CHILDREN), levels + 1
    return levels


def build(leaves: list[str], levels: int) -> list[str]:
    """The log of one run: each node follows its last child."""
    log, open_nodes = [], [[] for _ in range(levels + 1)]
    for i, leaf in enumerate(leaves):
        node, last = leaf, i == len(leaves) - 1
        for level in range(levels + 1):
            log.append(node)
            open_nodes[level].append(node)
            if level == levels or not (last or len(open_nodes[level]) == CHILDREN):
                break
            node = digest("".join(open_nodes[level]))
            open_nodes[level] = []
    return log


def place(level: int, k: int, leaves: int, levels: int) -> int:
    """Where the log of a run has node ``k`` of a level."""
    end = min((k + 1) * CHILDREN ** level, leaves)
    below = sum(-(-end // CHILDREN ** lower) for lower in range(level))
    return below + k + sum(k // CHILDREN ** up for up in range(1, levels - level + 1))


def siblings(log: list[str], leaves: int, levels: int) -> list[list[tuple[str, str]]]:
    """For each level of a run: what stands before and after each node among the children of its parent."""
    found = []
    for level in range(levels):
        nodes = [log[place(level, k, leaves, levels)] for k in range(-(-leaves // CHILDREN ** level))]
        runs = [nodes[i:i + CHILDREN] for i in range(0, len(nodes), CHILDREN)]
        found.append([("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
    return found


RUNS = "tree string, size long, run long, log array<string>, ids array<long>, seen array<string>"
PROOFS = f"tree string, id long, leaf string, seen string, subroot string, root string, beside {BESIDE}"


def append_logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the leaves of each run by its log."""
    for batch in batches:
        runs = zip(batch["size"].to_pylist(), batch["log"].to_pylist())
        logs = [build(leaves, HEIGHT if size > RUN else height(len(leaves))) for size, leaves in runs]
        at = batch.schema.get_field_index("log")
        yield batch.set_column(at, "log", pa.array(logs, batch.schema.field(at).type))


def grown(leaves: DataFrame) -> DataFrame:
    """The runs of some trees with their logs, the root of their tree and what stands beside the path up to it.

    A leaf has its ``tree``, the ``size`` of that, its place ``at`` there and its digest ``node``; ``id`` and ``seen`` go along.
    """
    run = F.col("at") - F.col("at") % RUN
    gathered = (leaves.groupBy("tree", "size", (run / RUN).cast("long").alias("run"))
                .agg(F.sort_array(F.collect_list(F.struct("at", "node", "id", F.coalesce("seen", F.lit("")).alias("seen")))).alias("leaves"))
                .select("tree", "size", "run", F.col("leaves.node").alias("log"), F.col("leaves.id").alias("ids"), F.col("leaves.seen").alias("seen")))
    logs = written(gathered.mapInArrow(append_logs, RUNS), "merkle-logs").withColumn("root", F.element_at("log", -1))
    none = F.array().cast(BESIDE)
    if (logs.agg(F.max("size")).first()[0] or 0) <= RUN:
        return logs.withColumn("above", none)
    roots = logs.where(F.col("size") > RUN).select(
        "tree", F.ceil(F.col("size") / RUN).alias("size"), F.col("run").alias("at"), F.col("root").alias("node"), F.col("run").alias("id"),
        F.lit(None).cast("string").alias("seen"))
    upper = proven(grown(roots).withColumn("subroot", F.col("root"))).select("tree", F.col("id").alias("run"), F.col("root").alias("top"), "beside")
    return logs.join(upper, ["tree", "run"], "left").select(
        *[c for c in logs.columns if c != "root"], F.coalesce("top", "root").alias("root"), F.coalesce("beside", none).alias("above"))


def proven(runs: DataFrame) -> DataFrame:
    """A row for each leaf of some runs, with all that stands beside its path to the root."""
    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (row for batch in batches for row in batch.to_pylist()):
            leaves = len(run["ids"])
            levels = HEIGHT if run["size"] > RUN else height(leaves)
            inside = siblings(run["log"], leaves, levels)
            above = [(b["before"], b["after"]) for b in run["above"]]
            for start in range(0, leaves, 512):
                part = range(start, min(start + 512, leaves))
                beside = [pair for i in part for pair in (*(inside[k][i // CHILDREN ** k] for k in range(levels)), *above)]
                pairs = pa.StructArray.from_arrays([pa.array([p[side] for p in beside], pa.string()) for side in (0, 1)], ["before", "after"])
                ends = pa.array([k * (levels + len(above)) for k in range(len(part) + 1)], pa.int32())
                same = [pa.array([run[c]] * len(part), pa.string()) for c in ("tree", "subroot", "root")]
                yield pa.RecordBatch.from_arrays([
                    same[0], pa.array([run["ids"][i] for i in part], pa.int64()),
                    pa.array([run["log"][place(0, i, leaves, levels)] for i in part], pa.string()),
                    pa.array([run["seen"][i] or None for i in part], pa.string()), *same[1:], pa.ListArray.from_arrays(ends, pairs)],
                    names=["tree", "id", "leaf", "seen", "subroot", "root", "beside"])

    return runs.select("size", "tree", "log", "ids", "seen", "subroot", "root", "above").mapInArrow(prove, PROOFS)


def prove_documents(docs: DataFrame, seen: Column | None = None) -> DataFrame:
    """Per document: ``doc_id``, its ``leaf`` digest, the ``subroot`` of its source, the ``root`` of all and its proof.

    The proof, ``beside``, lists for each level what stands before and after
    the document's branch; :func:`folded` leads from a leaf to the root. A leaf
    covers the columns of :data:`FIELDS`, nulls included; other columns do not
    count. Leaves stand in order of ``doc_id`` (null first), then digest, so
    repeated rows are leaves of their own. Documents without a source form one.
    ``seen`` goes along: a :func:`leaf_digest` of the row as found elsewhere.
    """
    # Null becomes the empty key, which sorts first and can be joined on.
    tree = F.coalesce(F.concat(F.lit(":"), docs["source"].cast("string")), F.lit(""))
    rows = written(docs.select(
        tree.alias("tree"), docs["doc_id"].cast("long").alias("id"), leaf_digest(*[docs[c] for c in FIELDS]).alias("node"),
        (F.lit(None).cast("string") if seen is None else seen).alias("seen")), "merkle-leaves")
    placed = dense_positions(rows, [F.col(c) for c in ("tree", "id", "node", "seen")])
    sizes = placed.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    runs = grown(placed.join(broadcast_if_small(sizes), "tree").withColumn("at", F.col("position") - F.col("first")))

    sources = dense_positions(runs.where("run = 0").select("tree", "root"), [F.col("tree")])
    top = proven(grown(sources.select(
        F.lit("").alias("tree"), F.lit(sources.count()).cast("long").alias("size"), (F.col("position") - 1).alias("at"), F.col("root").alias("node"),
        F.col("position").alias("id"), F.lit(None).cast("string").alias("seen"))).withColumn("subroot", F.col("root")))
    tops = sources.select("tree", F.col("position").alias("id")).join(top.select("id", F.col("root").alias("top"), "beside"), "id")
    whole = runs.join(tops, "tree").select(
        "run", "tree", "size", "log", "ids", "seen", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("above", "beside").alias("above"))
    # Proofs are far larger than logs, so the runs are dealt to as many tasks as there may be.
    dealt = whole.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "tree", "run")
    return proven(dealt).select(F.col("id").alias("doc_id"), "leaf", "seen", "subroot", "root", "beside")


def folded(leaf: Column, beside: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(beside, leaf, lambda node, b: F.sha2(F.concat(b["before"], node, b["after"]), 256))


def proof_checks(docs: DataFrame, seen: Column | None = None) -> DataFrame:
    """Per document: the digests of :func:`prove_documents`, one of its proof, and whether the row as seen belongs to the root."""
    found = prove_documents(docs, seen)
    proof = F.array_join(F.transform("beside", lambda b: F.concat(b["before"], b["after"])), "")
    checked = found.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                           folded(F.coalesce("seen", "leaf"), F.col("beside")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))

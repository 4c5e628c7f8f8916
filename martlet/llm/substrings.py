"""Removal of every stretch of bytes that occurs twice in a corpus.

This is suffix sorting with a difference cover, cut off at the length that
counts. Positions are sampled by a perfect difference set, so that any two
occurrences of a long string have sampled positions at the same distance from
their starts. Sorting the sampled tuples and naming them shows which occur
twice. Only suffixes near those are merged in: they are sorted by the name of
their prefix of full length, and neighbours with equal prefixes are repeats.
Names are 64-bit hashes, as only equality matters.

Texts stay where they are, packed into a bucketed table. Just the names
travel, in sorted runs, and come back as one bit each.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import shared_folder, with_text
from martlet.llm.shingles import LONGEST, Rolling, long_hashes

LENGTH = LONGEST

# A perfect difference set: each distance modulo PERIOD is the difference of two members.
COVER = np.array([0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109])
PERIOD = 133
# Bytes from a sampled position that any repeated string of LENGTH still holds.
TUPLE = LENGTH - PERIOD + 1

PACK_BYTES = 4 << 20
# Names that one task sorts, on average.
NAMES_A_TASK = 2_000_000

PACKED = "pack long, doc_ids array<long>, sizes array<long>, data binary"
NAMES = "bucket long, pack long, n long, names binary"
ANSWERS = "pack long, bucket long, n long, again binary, first binary"
RESULT = "doc_id long, n_bytes long, spans array<struct<start:long,length:long>>, kept binary"


class Pack:
    """The texts of some documents, end to end, and what is known about them."""

    def __init__(self, row: dict):
        self.id, self.doc_ids = row["pack"], row["doc_ids"]
        self.sizes = np.array(row["sizes"], np.int64)
        self.stops = np.cumsum(self.sizes)
        self.starts = self.stops - self.sizes
        self.data = np.frombuffer(pa.decompress(row["data"], int(self.sizes.sum()), "zstd"), np.uint8)
        self.rolling = Rolling(self.data)
        self.answers = [row[c] for c in ("copies", "tuples", "prefixes") if c in row]

    @cached_property
    def texts(self) -> np.ndarray:
        """A name for each whole text."""
        return long_hashes(self.data, self.starts, self.stops)

    def copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Which documents have an equal elsewhere, and which of those are not its first occurrence."""
        names, at, which = np.unique(self.texts, return_index=True, return_inverse=True)
        again, first = read_answer(self.answers[0], len(names))
        own = np.bincount(which, minlength=len(names)) > 1
        return (again | own)[which], ~(first[which] & (at[which] == np.arange(len(which))))

    def sampled(self) -> np.ndarray:
        """Sampled positions of all texts but later copies."""
        _, later = self.copies()
        open_texts = np.flatnonzero((self.sizes >= LENGTH) & ~later)
        found = [a + (np.arange(0, n, PERIOD)[:, None] + COVER).ravel()
                 for a, n in zip(self.starts[open_texts], self.sizes[open_texts])]
        return np.concatenate([f[f + TUPLE <= stop] for f, stop in zip(found, self.stops[open_texts])] or [np.zeros(0, np.int64)])

    def tuples(self) -> np.ndarray:
        at = self.sampled()
        return self.rolling.hashes(at, at + TUPLE)

    def merged(self) -> np.ndarray:
        """Starts of full length within reach of a sampled tuple that occurs again."""
        at = self.sampled()[self.repeated(self.tuples(), 1)]
        text = np.searchsorted(self.stops, at, "right")
        reach = np.zeros(len(self.data) + 1, np.int64)
        low = np.maximum(at - PERIOD + 1, self.starts[text])
        high = np.minimum(at + 1, self.stops[text] - LENGTH + 1)
        np.add.at(reach, low[low < high], 1)
        np.add.at(reach, high[low < high], -1)
        return np.flatnonzero(np.cumsum(reach) > 0)

    def prefixes(self) -> np.ndarray:
        at = self.merged()
        return self.rolling.hashes(at, at + LENGTH)

    def repeated(self, names: np.ndarray, known: int) -> np.ndarray:
        found, which, counts = np.unique(names, return_inverse=True, return_counts=True)
        return (read_answer(self.answers[known], len(found))[0] | (counts > 1))[which]

    def covered(self) -> np.ndarray:
        """Where each byte lies in a string of full length that occurs again."""
        change = np.zeros(len(self.data) + 1, np.int64)
        at = self.merged()
        at = at[self.repeated(self.rolling.hashes(at, at + LENGTH), 2)]
        change[at] += 1
        change[at + LENGTH] -= 1
        copied, _ = self.copies()
        whole = copied & (self.sizes >= LENGTH)
        np.add.at(change, self.starts[whole], 1)
        np.add.at(change, self.stops[whole], -1)
        return np.cumsum(change[:-1]) > 0


def read_answer(answer: list[dict] | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of a pack's sorted names: whether other packs have it, and whether this is the first pack with it."""
    bits = [[np.unpackbits(np.frombuffer(a[c], np.uint8), count=a["n"]) for a in answer or []] for c in ("again", "first")]
    again, first = (np.concatenate(b).astype(bool) if b else np.zeros(size, bool) for b in bits)
    return again, first


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join texts into packs of a few megabytes; a longer text has a pack of its own."""
    ids, texts, size = [], [], 0

    def close() -> pa.RecordBatch:
        row = {"pack": uuid.uuid4().int >> 65, "doc_ids": ids, "sizes": [len(t) for t in texts],
               "data": pa.compress(b"".join(texts), "zstd", asbytes=True)}
        types = [("pack", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("data", pa.binary())]
        return pa.RecordBatch.from_pylist([row], pa.schema(types))

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            if texts and size + len(text) > PACK_BYTES:
                yield close()
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
    if texts:
        yield close()


def answered(packs: DataFrame, names_of: Callable[[Pack], np.ndarray], column: str, buckets: int, width: str) -> DataFrame:
    """Add what other packs say about each pack's names: sorted by Spark in buckets, compared with their neighbours."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            names = np.unique(names_of(Pack(row)))
            bucket = (names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            runs = [r for r in np.split(names, cuts) if len(r)]
            yield pa.RecordBatch.from_arrays([
                pa.array(bucket[np.concatenate([[0], cuts])] if len(names) else [], pa.int64()),
                pa.array([row["pack"]] * len(runs), pa.int64()), pa.array([len(r) for r in runs], pa.int64()),
                pa.array([r.astype(width).tobytes() for r in runs], pa.binary())], names=["bucket", "pack", "n", "names"])

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pack")
        names = np.concatenate([np.frombuffer(n, width) for n in group["names"]])
        order = np.argsort(names, kind="stable")
        same = names[order][1:] == names[order][:-1]
        again, first = np.zeros(len(names), bool), np.ones(len(names), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        first[order[1:][same]] = False
        cuts = np.cumsum(group["n"])[:-1]
        pack_bits = lambda x: [np.packbits(b).tobytes() for b in np.split(x, cuts)]
        return pd.DataFrame({"pack": group["pack"], "bucket": key[0], "n": group["n"], "again": pack_bits(again), "first": pack_bits(first)})

    answers = (packs.mapInArrow(send, NAMES).groupBy("bucket").applyInPandas(compare, ANSWERS)
               .groupBy("pack").agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "again", "first"))).alias(column)))
    return packs.join(answers, "pack", "left")


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    A byte goes if a string of 200 bytes over it also starts anywhere else, in
    the same text or another; matches never cross texts. Null texts are empty,
    and repeated rows are copies of each other. Other columns are left out.
    The packed texts remain as files below ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    texts = with_text(docs).select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"packed_texts_{uuid.uuid4().hex}"
    (texts.mapInArrow(packed, PACKED).write.bucketBy(tasks, "pack")
     .option("path", shared_folder(spark, "packed-texts")).saveAsTable(name))
    packs = spark.table(name)
    # The catalog only had to tell how the files are bucketed; they stay where they are.
    spark.sql(f"DROP TABLE {name}")

    buckets = max(tasks, size // (NAMES_A_TASK * 10))
    # A tuple's name only sorts out what cannot repeat, so half of it will do within its bucket.
    for names_of, column, width in ((lambda pack: pack.texts, "copies", "<u8"), (Pack.tuples, "tuples", "<u4"), (Pack.prefixes, "prefixes", "<u8")):
        packs = answered(packs, names_of, column, buckets, width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack in (Pack(r) for batch in batches for r in batch.to_pylist()):
            covered, rows = pack.covered(), []
            for doc_id, a, b in zip(pack.doc_ids, pack.starts, pack.stops):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], covered[a:b].view(np.int8), [0]])))
                spans = [{"start": s, "length": e - s} for s, e in edges.reshape(-1, 2).tolist()]
                rows.append({"doc_id": doc_id, "n_bytes": b - a, "spans": spans, "kept": pack.data[a:b][~covered[a:b]].tobytes()})
            types = [("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                     ("spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), ("kept", pa.binary())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(types))

    return packs.mapInArrow(cut, RESULT)


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many of them go and in how many spans, and a digest of those that stay."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return remove_repeated_substrings(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))

"""Benchmark decontamination: find documents that hold benchmark items, also reworded.

Items and passages are TF-IDF vectors over hashed words. A randomised SVD of
the items gives a latent space, in which each passage of every document is
compared with each item by cosine. The longest common subsequence of words,
and the item's answer if it has one, then settle each candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import with_text
from martlet.llm.shingles import word_hashes

FEATURES = 1 << 18
# Items are searched in blocks of this many, each with a latent space of as many dimensions.
BLOCK = 256
# Words in the shortest passages; lengths double up to the longest item. Each passage begins half a length after the one before.
SHORTEST = 16
LEAST_COSINE = 0.5
# Share of an item's words that a document has in the same order, near the passage.
LEAST_COMMON = 0.6

split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
LEAKS = "doc_id long, item_id long, cosine double, common double"


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    hashes, ends = word_hashes(texts)
    return (hashes >> np.uint64(46)).astype(np.int64), ends


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each feature, from all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                texts = batch["text"].slice(at, 1000).to_pylist()
                found, ends = features(texts)
                owner = np.searchsorted(ends, np.arange(len(found)), "right")
                held += np.bincount(np.unique(owner * FEATURES + found) % FEATURES, minlength=FEATURES)
                rows += len(texts)
        # The last row counts the documents themselves.
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(held, rows))], names=["feature", "n"])

    found = (docs.select("text").mapInArrow(count, "feature long, n long")
             .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())  # FEATURES + 1 rows
    n = np.zeros(FEATURES + 1)
    n[found["feature"]] = found["n"]
    return np.log((n[-1] + 1) / (n[:-1] + 1)).astype(np.float32) + 0.01


class Vocabulary:
    """The words of a block of items: the dimensions that its vectors have."""

    def __init__(self, texts: list[str], weights: np.ndarray):
        self.used = np.unique(features(texts)[0])
        self.weights = weights
        self.column = np.full(FEATURES, -1, np.int32)
        self.column[self.used] = np.arange(len(self.used))

    def vectors(self, texts: list[str]) -> np.ndarray:
        found, ends = features(texts)
        out = np.zeros((len(texts), len(self.used)), np.float32)
        np.add.at(out, (np.searchsorted(ends, np.arange(len(found)), "right"), self.column[found]), self.weights[found])
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def latent_space(items: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> np.ndarray:
    """The leading right singular vectors of the items' vectors, by randomised subspace iteration.

    Each task multiplies its own rows; Spark sums the products by word.
    """
    def add(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(r, np.float32) for r in group["row"]], axis=0)
        return pd.DataFrame({"column": [key[0]], "row": [total.tobytes()]})

    basis = np.random.default_rng(0).standard_normal((len(vocabulary.used), BLOCK)).astype(np.float32)
    for _ in range(rounds):
        def multiply(batches: Iterator[pd.DataFrame], basis: np.ndarray = basis) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = vocabulary.vectors(batch["text"].tolist())
                yield pd.DataFrame({"column": range(len(basis)), "row": [r.tobytes() for r in rows.T @ (rows @ basis)]})

        schema = "column long, row binary"
        product = items.mapInPandas(multiply, schema).groupBy("column").applyInPandas(add, schema).toPandas()  # a row for each word
        rows = np.stack([np.frombuffer(r, np.float32) for r in product.sort_values("column")["row"]])
        left, size, _ = np.linalg.svd(rows, full_matrices=False)
        basis = np.ascontiguousarray(left[:, size > 1e-5 * size[0]])
    return basis


def common_words(item: list[str], passage: list[str]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[str, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for word in passage:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


class Search:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[dict], vocabulary: Vocabulary, basis: np.ndarray):
        self.items = [{**i, "words": split_words(i["text"].lower())} for i in items]
        self.vocabulary, self.targets = vocabulary, vocabulary.vectors([i["text"] for i in items]) @ basis
        self.basis = basis * vocabulary.weights[vocabulary.used, None]
        self.lengths = [SHORTEST]
        while self.lengths[-1] < max(len(i["words"]) for i in self.items):
            self.lengths.append(2 * self.lengths[-1])

    def candidates(self, texts: list[str]) -> dict[tuple[int, int], list[tuple[float, int, int]]]:
        """For each text and item that may match: the cosine of each close passage, and where it begins and ends in the text's words."""
        found, ends = features(texts)
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        owner = np.searchsorted(ends, np.arange(len(found)), "right")
        at = np.arange(len(found)) - begins[owner]
        squares, columns = self.vocabulary.weights[found].astype(np.float64)**2, self.vocabulary.column[found]
        mass, inside = (np.concatenate([[0], np.cumsum(x)]) for x in (squares, np.where(columns >= 0, squares, 0)))
        close: dict[tuple[int, int], list[tuple[float, int, int]]] = {}
        for length in self.lengths:
            starts = np.flatnonzero(at % (length // 2) == 0)
            stops = np.minimum(starts + length, ends[owner[starts]])
            size = np.maximum(mass[stops] - mass[starts], 1e-9)
            # A cosine is at most the share of a passage that lies on the items' own words.
            hopeful = np.flatnonzero(inside[stops] - inside[starts] >= LEAST_COSINE**2 * size)
            for part in np.array_split(hopeful, len(hopeful) * length // 128_000 + 1):
                if not len(part):
                    continue
                known = [(c := columns[a:b])[c >= 0] for a, b in zip(starts[part], stops[part])]
                offsets = np.cumsum([0, *map(len, known[:-1])])
                latent = np.add.reduceat(self.basis[np.concatenate(known)], offsets, axis=0)
                cosines = latent @ self.targets.T / np.sqrt(size[part])[:, None]
                for row, item in np.argwhere(cosines >= LEAST_COSINE):
                    a, b, doc = starts[part[row]], stops[part[row]], owner[starts[part[row]]]
                    close.setdefault((doc, item), []).append((float(cosines[row, item]), int(a - begins[doc]), int(b - begins[doc])))
        return close

    def leaks(self, doc_ids: list[int | None], texts: list[str]) -> Iterator[tuple]:
        words: dict[int, list[str]] = {}
        for (doc, item), passages in sorted(self.candidates(texts).items()):
            if doc not in words:
                words[doc] = split_words(texts[doc].lower())
            target = self.items[item]
            answer = set(split_words((target.get("answer") or "").lower()))
            # The closest passage may hold the item's words in another order, and a later one the item itself.
            for cosine, start, stop in sorted(passages, reverse=True):
                near = words[doc][max(0, start - len(target["words"])):stop + len(target["words"])]
                common = common_words(target["words"], near) / len(target["words"])
                if common >= LEAST_COMMON and answer <= set(near):
                    yield doc_ids[doc], target["item_id"], min(cosine, 1.0), common
                    break


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds: both ids, the cosine, and the share of common words.

    ``benchmark`` has ``item_id``, ``text`` and perhaps ``answer``, whose words
    must then occur near the match. Items without words match nothing, and
    neither do null or empty documents. Repeated documents each get their rows.
    """
    docs = with_text(docs.select("doc_id", "text"))
    items = with_text(benchmark).select("item_id", "text", *[c for c in benchmark.columns if c == "answer"]).where(r"text rlike '\\S'")
    weights = word_weights(docs)
    found = docs.sparkSession.createDataFrame([], LEAKS)
    count = items.count()
    blocks = -(-count // BLOCK)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(2 * blocks, 1) if blocks > 1 else 1))
    for n in range(2 * blocks if blocks > 1 else blocks):
        chosen = items.where(block == n)
        listed = [r.asDict() for r in chosen.collect()]  # one block
        if not listed:
            continue
        vocabulary = Vocabulary([i["text"] for i in listed], weights)
        search = Search(listed, vocabulary, latent_space(chosen, vocabulary))

        def scan(batches: Iterator[pa.RecordBatch], search: Search = search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    rows = list(search.leaks(part["doc_id"].to_pylist(), part["text"].to_pylist()))
                    types = pa.int64(), pa.int64(), pa.float64(), pa.float64()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=["doc_id", "item_id", "cosine", "common"])

        found = found.unionByName(docs.mapInArrow(scan, LEAKS))
    return found

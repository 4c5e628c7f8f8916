"""Toxicity scores from two Kneser-Ney language models, one per class.

The models give the probability of each word in toxic and in ordinary text. A
word's count in a class is discounted; what that frees goes to the class's
distribution of word beginnings, which in turn backs off to counts that both
classes share. So a rare word weighs nothing of its own, and an inflected form
of a telling one is still noticed. A document's score is its log-likelihood
ratio per word, over the words that tell the classes apart.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from martlet.llm.common import broadcast_if_small, map_texts, with_text, written

# Characters of a word that its beginning has.
BEGINNING = 6
# Taken off each count: what a class has seen in so few documents is left to the shared counts.
DISCOUNT = 4.0
# Log ratio from which a word tells the classes apart.
TELLING = 1.0
# Size of the two tables of log ratios that each worker gets; words that share a slot share their mean.
SLOTS = 1 << 20
# Steps of the ratio per word among which the boundary between the classes is sought.
STEPS, STEP = 2_000, 0.002

WORD = r"\p{L}+"


class Ratios(dict):
    """Log ratios by word: of the word itself where known, else of its beginning."""

    find = re.compile(r"[^\W\d_]+").findall

    def __init__(self, words: np.ndarray, beginnings: np.ndarray):
        super().__init__()
        self.tables = words, beginnings

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        slot = lambda w: zlib.crc32(w.encode()) % SLOTS
        own = self.tables[0][slot(word)]
        self[word] = value = float(self.tables[1][slot(word[:BEGINNING])] if np.isnan(own) else own)
        return value

    def per_word(self, text: str) -> float:
        words = self.find(text.lower())
        return sum(map(self.__getitem__, words)) / max(len(words), 1)


def word_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """In how many toxic and ordinary documents each word occurs, over all labelled documents."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    return (with_text(docs).select("doc_id", "text").join(broadcast_if_small(known), "doc_id")
            .select("toxic", F.explode(words).alias("word"))
            .groupBy("word").agg(F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0")))


def log_ratios(counts: DataFrame) -> Ratios:
    """Fit both models to word counts; the log ratios of all telling words and beginnings."""
    beginning = F.substring("word", 1, BEGINNING).alias("beginning")
    begun = counts.groupBy(beginning).agg(F.sum("n1").alias("b1"), F.sum("n0").alias("b0"), F.count("*").alias("types"))
    sums = lambda df, a, b: df.agg(*[F.coalesce(f, F.lit(0)).cast("double") for c in (a, b) for f in (
        F.sum(c), F.sum(F.least(F.col(c), F.lit(DISCOUNT))))]).first()
    (total1, cut1, total0, cut0), (_, b_cut1, _, b_cut0) = sums(counts, "n1", "n0"), sums(begun, "b1", "b0")
    total1, total0 = max(total1, 1.0), max(total0, 1.0)

    def smoothed(count: str, total: float, cut: float, backoff: Column) -> Column:
        return F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) / total + max(cut, 1.0) / total * backoff

    # A word that neither class knows has this ratio, which stems from the sizes of the classes alone.
    even = lambda a, b: float(np.log(max(a, 1.0) / total1) - np.log(max(b, 1.0) / total0))
    shared = (F.col("b1") + F.col("b0") + 0.5) / (total1 + total0)
    begun = begun.select("beginning", "types", smoothed("b1", total1, b_cut1, shared).alias("p1"),
                         smoothed("b0", total0, b_cut0, shared).alias("p0"))
    begun = begun.withColumn("ratio", F.log(F.col("p1") / F.col("p0")) - even(b_cut1, b_cut0))
    word = [smoothed(f"n{c}", total, cut, F.col(f"p{c}") / (F.col("types") + 1))
            for c, total, cut in ((1, total1, cut1), (0, total0, cut0))]
    # Only a word that toxic text holds beyond the discount, or whose beginning tells, can differ from zero.
    words = (counts.withColumn("beginning", beginning).join(begun, "beginning")
             .where((F.col("n1") > DISCOUNT) | (F.col("ratio") > TELLING))
             .select("word", "ratio", (F.log(word[0] / word[1]) - even(cut1, cut0) - even(b_cut1, b_cut0)).alias("own"))
             .where(f"own > {TELLING} or ratio > {TELLING}"))

    def table(rows: DataFrame, key: str, ratio: str, empty: float) -> np.ndarray:
        slot = (F.crc32(F.col(key).cast("binary")) % SLOTS).alias("slot")
        telling = F.when(F.col(ratio) > TELLING, F.col(ratio)).otherwise(0.0)
        found = rows.groupBy(slot).agg(F.avg(telling).alias("ratio")).toPandas()  # at most SLOTS rows
        out = np.full(SLOTS, empty, np.float32)
        out[found["slot"].to_numpy(np.int64)] = found["ratio"]
        return out

    return Ratios(table(words, "word", "own", np.nan), table(begun.where(f"ratio > {TELLING}"), "beginning", "ratio", 0.0))


def boundary(scored: DataFrame, labels: DataFrame) -> float:
    """The ratio per word that parts the labelled documents with the fewest errors."""
    step = F.least(F.floor(F.col("ratio") / STEP), F.lit(STEPS)).cast("int").alias("step")
    found = (scored.join(labels.where("toxic is not null").dropDuplicates(["doc_id"]), "doc_id")
             .groupBy(step).agg(F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0")).collect())  # at most STEPS + 1 rows
    toxic, ordinary = np.zeros(STEPS + 2), np.zeros(STEPS + 2)
    for row in found:
        toxic[row["step"]], ordinary[row["step"]] = row["n1"], row["n0"]
    errors = np.cumsum(toxic)[:-1] + ordinary.sum() - np.cumsum(ordinary)[:-1]  # with all steps up to here ordinary
    return (int(np.argmin(errors)) + 1) * STEP


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Callable[[Column], Column]) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` from 0 to 1, and ``predicted`` (1 from 0.5 on).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); those for whose id
    ``held_out`` holds are never learnt from. Texts without words, null ones
    included, score 0. Repeated rows are scored each. If several labels name a
    document, one that calls it toxic counts. Without any labels, every score is 0.
    """
    learnt = labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    ratios = log_ratios(written(word_counts(docs, learnt), "toxicity-words"))

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        texts = part.column(part.schema.get_field_index("text")).to_pylist()
        return [pa.array([ratios.per_word(t) for t in texts], pa.float64())]

    scored = written(map_texts(with_text(docs.select("doc_id", "text")), [StructField("ratio", DoubleType())],
                               compute, keep=["doc_id"]), "toxicity-scores")
    score = F.col("ratio") / (F.col("ratio") + boundary(scored, learnt))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))

"""From raw documents to token ids: filter, de-duplicate, decontaminate and encode a corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.bpe import encode_documents
from martlet.llm.common import broadcast_if_small, written
from martlet.llm.decontamination import find_leaks
from martlet.llm.jaccard import near_duplicates
from martlet.llm.lines import drop_repeated_lines
from martlet.llm.quality import keep_good
from martlet.sources.tables import read_table


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not among ``ids``."""
    return docs.join(broadcast_if_small(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good(docs)


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop three-line passages that occurred before; ``n_chars`` follows the text.

    Texts of which three quarters occurred before are copies. They stay whole, so that the next stage knows them.
    """
    left = drop_repeated_lines(docs, most=0.75).select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates."""
    return without(docs, written(near_duplicates(docs).where("doc_id <> component_id").select("doc_id"), "near-duplicates"))


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    return without(docs, written(find_leaks(docs, read_table(spark, sf_dir, "benchmark")), "leaks"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document that is left."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(docs, tokenizer).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", remove_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

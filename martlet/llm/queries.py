"""Corpus jobs ``(spark, folder) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import bpe, decontamination, jaccard, lines, personal, quality, secrets, substrings, token_files, toxicity
from martlet.sources.tables import read_table


def tokenizer(name: str) -> str:
    """The file of a published tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again with the 50k byte-level vocabulary."""
    return bpe.encoding_digests(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as it stands in flat token files of the 49k word vocabulary."""
    return token_files.token_file_digests(
        read_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), end_id=2)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_digests(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts they look at."""
    return quality.judge(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the three-line passages that occurred before."""
    return lines.drop_repeated_lines(read_table(spark, folder, "documents"))


def fifth(doc_id: Column) -> Column:
    """A fifth of all documents, by the checksum of their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), fifth)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose word shingles agree by four fifths."""
    return jaccard.near_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    return substrings.removal_digests(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal.personal_data_digests(read_table(spark, folder, "documents"))

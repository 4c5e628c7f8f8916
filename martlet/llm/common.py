"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martlet.session import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A name for a new folder that every executor can reach."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, and a result that
    several later steps use is computed once.
    """
    spark = df.sparkSession
    path = shared_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_text(docs: DataFrame) -> DataFrame:
    """The documents with null texts read as empty ones."""
    return docs.withColumn("text", F.coalesce(docs["text"].cast("string"), F.lit("")))


def map_texts(docs: DataFrame, fields: list[StructField], compute: Callable[[pa.RecordBatch], list[pa.Array]],
              rows: int = 1000, keep: list[str] | None = None) -> DataFrame:
    """Append Arrow-computed columns to each document.

    ``compute`` gets up to ``rows`` documents at a time and returns one array
    for each of ``fields``. Input columns of the same names are replaced;
    ``keep`` names the input columns to return (all by default).
    """
    kept = docs.drop(*[f.name for f in fields])
    names = [c for c in kept.columns if keep is None or c in keep]
    schema = StructType([kept.schema[c] for c in names] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                columns = [part.column(part.schema.get_field_index(c)) for c in names]
                yield pa.RecordBatch.from_arrays(columns + compute(part), names=schema.names)

    return kept.mapInArrow(run, schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once, although the body may use it often."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def broadcast_if_small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Mark a table of a few narrow columns for broadcast if it has at most ``rows`` rows; else joins shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df

"""Shared streaming plumbing: file sources, run-to-completion, epoch-partitioned sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType | str,
                max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files arriving in ``path``, oldest first, a few files per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .option("latestFirst", "false")
            .parquet(path))


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (a restart resumes from ``checkpoint``)."""
    run_all_until_caught_up([(writer, checkpoint)])


def run_all_until_caught_up(writers) -> None:
    """Start independent streaming queries side by side and wait until each has caught up.

    ``writers`` holds ``(DataStreamWriter, checkpoint folder)`` pairs whose
    sinks write to different places.
    """
    queries = [w.option("checkpointLocation", c).trigger(availableNow=True).start() for w, c in writers]
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Store one micro-batch's output under ``epoch=<id>``, replacing an earlier attempt of it."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        (df.withColumn("epoch", F.lit(int(epoch_id)))
         .write.mode("overwrite").partitionBy("epoch").parquet(path))
    finally:
        spark.conf.set(key, before)


def stored(spark: SparkSession, path: str, schema: StructType | str, *parts: str) -> DataFrame:
    """The table kept at ``path``, partitioned by ``parts``; created empty if it is new.

    Only Spark touches the path, so it may lie in any store that Spark reaches.
    """
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(path)
    return spark.read.schema(schema).parquet(path)

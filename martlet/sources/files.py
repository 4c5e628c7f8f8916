"""CSV and Parquet export, and reading a CSV export back.

CSV is written the way spreadsheet and pandas users expect: one header row,
no index column, fields holding the delimiter, quotes or line breaks quoted,
embedded quotes doubled, nothing trimmed, timestamps to the microsecond.
Each output path is a folder of part files written in parallel.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.session import staging_dir

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}


def csv_path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, f"{name}.csv")


def parquet_path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, "parquet", f"{name}.parquet")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV at ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def export_csv(dfs: dict[str, DataFrame], out_dir: str) -> None:
    """Write every dataset as ``<out_dir>/<name>.csv``."""
    for name, df in dfs.items():
        write_csv(df, csv_path(out_dir, name))


def export_parquet(dfs: dict[str, DataFrame], out_dir: str) -> None:
    """Write every dataset as ``<out_dir>/parquet/<name>.parquet``."""
    for name, df in dfs.items():
        write_parquet(df, parquet_path(out_dir, name))


def export_in_order(df: DataFrame, out_dir: str, name: str) -> int:
    """Write ``df`` in both formats, computed once, its rows in order over all part files; the number of rows."""
    place = "_" + max(df.columns, key=len)
    with staging_dir(df.sparkSession, f"export-{name}") as staging:
        df.withColumn(place, F.monotonically_increasing_id()).write.mode("overwrite").parquet(staging)
        rows = df.sparkSession.read.parquet(staging).orderBy(place)
        write_parquet(rows.drop(place), parquet_path(out_dir, name))
        write_csv(rows.drop(place), csv_path(out_dir, name))
        return rows.count()


def read_csv_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export with an explicit schema; never infers types.

    Records may span lines (quoted line breaks). An empty field reads as
    NULL, so an exported empty string comes back as NULL.
    """
    opts = dict(CSV_OPTIONS)
    opts.update({"multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"})
    return spark.read.schema(schema).options(**opts).csv(path)

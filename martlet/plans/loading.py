"""Warehouse loads: a namespace of declared tables, dimension loads and batch loads.

Tables are Parquet tables inside a catalog database whose location is a
folder every executor can reach. Loads validate first and write second:

* a dimension load appends the whole list with generated ids, or nothing;
* a batch load decides every pending batch (see
  :func:`martlet.operators.warehouse.decide_batches`), records the decisions
  in a load ledger, appends the accepted rows and notes which batches were
  appended. A rerun reads only batches with work left, and a run that stopped
  between these writes is completed by the next one, so no batch is applied
  twice or lost.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.ranking import surrogate_keys
from martlet.operators.warehouse import (conform, decide_batches, flag_faults, invalid_iso_date,
                                         missing_parent, value_faults)
from martlet.schemas import OPERATIONS_SPECS, TableSpec

LEDGER = "load_ledger"
LEDGER_DDL = "table_name string, batch_id int, rows_in bigint, bad_rows bigint, accepted boolean"
# Accepted batches whose rows are in their target.
APPENDED = "load_appended"
APPENDED_DDL = "table_name string, batch_id int"


class Namespace:
    """A catalog database at ``location`` holding the warehouse tables."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"invalid namespace name: {name!r}")
        self.spark = spark
        self.name = name
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{self.location}'")

    def qualified(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def create(self, spec: TableSpec) -> None:
        """Create ``spec``'s table if absent (idempotent)."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({spec.ddl()}) USING parquet")

    def create_ledger(self) -> None:
        for table, ddl in ((LEDGER, LEDGER_DDL), (APPENDED, APPENDED_DDL)):
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({ddl}) USING parquet")

    def create_all(self) -> None:
        for spec in OPERATIONS_SPECS:
            self.create(spec)
        self.create_ledger()

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def append(self, df: DataFrame, name: str) -> None:
        df.select(*self.table(name).columns).write.insertInto(self.qualified(name))

    def replace(self, df: DataFrame, name: str) -> None:
        df.select(*self.table(name).columns).write.insertInto(self.qualified(name), overwrite=True)

    def row_counts(self, names) -> DataFrame:
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), F.col("rows").cast("bigint").alias("rows")) for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def load_dimension(ns: Namespace, spec: TableSpec, rows: DataFrame, order_by: str = "seq",
                   parents: dict[str, DataFrame] | None = None,
                   date_columns: tuple[str, ...] = ()) -> DataFrame:
    """Append a whole list to a dimension with generated ids, or nothing on any bad row.

    Returns one row: table_name, rows_in, bad_rows, accepted, rows_written.
    Ids continue after the highest id already in the table, in ``order_by``
    order.
    """
    flagged = rows.withColumn("_fault", value_faults(rows, spec))
    for i, (column, keys) in enumerate((parents or {}).items()):
        flagged = missing_parent(flagged, column, keys, f"_m{i}")
        flagged = flagged.withColumn("_fault", F.col("_fault") | F.col(f"_m{i}")).drop(f"_m{i}")
    for column in date_columns:
        flagged = flagged.withColumn("_fault", F.col("_fault") | invalid_iso_date(F.col(column)))
    counts = flagged.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if("_fault").alias("bad_rows")).first()
    rows_in, bad = int(counts["rows_in"]), int(counts["bad_rows"])
    accepted = bad == 0
    key = next(c.name for c in spec.columns if c.generated)
    if accepted and rows_in:
        existing = ns.table(spec.name).agg(F.max(key)).first()[0] or 0
        keyed = surrogate_keys(rows, key, [F.col(order_by).asc()], int(existing))
        ns.append(conform(keyed, spec), spec.name)
    return ns.spark.createDataFrame(
        [(spec.name, rows_in, bad, accepted, rows_in if accepted else 0)],
        "table_name string, rows_in bigint, bad_rows bigint, accepted boolean, rows_written bigint")


def load_calendar(ns: Namespace, calendar: DataFrame) -> None:
    """Write the calendar, replacing an earlier one."""
    ns.replace(calendar, "dim_date")


def open_batches(ns: Namespace, spec: TableSpec, batches: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Those of ``batches`` with work left: not decided yet, or accepted but not known to be in the target."""
    of_table = F.col("table_name") == spec.name
    appended = ns.table(APPENDED).where(of_table).select(batch)
    settled = (ns.table(LEDGER).where(of_table & ~F.col("accepted")).select(batch)).unionByName(appended)
    return batches.select(batch).where(F.col(batch).isNotNull()).distinct().join(settled, batch, "left_anti")


def rows_of_batches(rows: DataFrame, batches: DataFrame, batch: str = "batch_id") -> DataFrame:
    """The rows of ``batches``.

    The lowest and highest of them go into the scan as constants, so Spark
    skips the partitions, files and row groups that hold only other batches.
    """
    low, high = batches.agg(F.min(batch), F.max(batch)).first()
    return rows.where(F.col(batch).between(F.lit(low), F.lit(high))).join(batches, batch, "left_semi")


def load_batches(ns: Namespace, spec: TableSpec, raw: DataFrame, parents: dict[str, DataFrame],
                 batch: str = "batch_id", batches: DataFrame | None = None) -> DataFrame:
    """Validate and append load batches in ascending order; returns the ledger rows of these batches.

    ``batches`` lists the batches to load, by default all in ``raw``. Bad rows
    reject their whole batch. Only batches with work left are read: those in the
    ledger are not decided again, and accepted ones whose rows are missing from
    the target (a run that stopped after writing the ledger) are completed
    first. Only whole batches are appended, with as many rows as were decided
    on: rows that turn up after their batch was decided never reach the target.
    Rows without a batch are left out.
    """
    ledger = ns.table(LEDGER).where(F.col("table_name") == spec.name)
    batches = raw if batches is None else batches
    waiting = open_batches(ns, spec, batches, batch).checkpoint(eager=True)
    stopped = ledger.join(waiting, batch, "left_semi").select(batch, "rows_in")
    if not stopped.isEmpty():
        stopped = stopped.checkpoint(eager=True)
        _complete_stopped(ns, spec, raw, stopped, batch)
        waiting = waiting.join(stopped, batch, "left_anti")
    if not waiting.isEmpty():
        rows = rows_of_batches(raw, waiting, batch)
        report, _ = decide_batches(flag_faults(rows, spec, parents), spec.primary_key, batch,
                                   loaded_keys=ns.table(spec.name).select(spec.primary_key))
        report = report.checkpoint(eager=True)
        ns.append(report.select(F.lit(spec.name).alias("table_name"), "*"), LEDGER)
        _append_whole(ns, spec, rows, report.where("accepted").select(batch, "rows_in"), batch)
    return ns.table(LEDGER).where(F.col("table_name") == spec.name) \
        .join(batches.select(batch).distinct(), batch, "left_semi").drop("table_name")


def _append_whole(ns: Namespace, spec: TableSpec, rows: DataFrame, accepted: DataFrame, batch: str) -> None:
    """Append those ``accepted`` batches that have as many rows as were decided on, and note them."""
    counts = rows.groupBy(batch).agg(F.count(F.lit(1)).alias("_n"))
    whole = accepted.join(counts, batch).where(F.col("_n") == F.col("rows_in")).select(batch).checkpoint(eager=True)
    ns.append(conform(rows.join(whole, batch, "left_semi"), spec), spec.name)
    _note_appended(ns, spec, whole)


def _note_appended(ns: Namespace, spec: TableSpec, batches: DataFrame) -> None:
    ns.append(batches.select(F.lit(spec.name).alias("table_name"), "*"), APPENDED)


def _complete_stopped(ns: Namespace, spec: TableSpec, raw: DataFrame, stopped: DataFrame, batch: str) -> None:
    """Append accepted batches that a stopped run left out; of those that it did append, only the note is missing.

    No key of an accepted batch was in the target before, so any that is there now came with its batch.
    """
    rows = rows_of_batches(raw, stopped.select(batch), batch)
    key = spec.primary_key
    held = (rows.select(batch, key).join(ns.table(spec.name).select(key), key, "left_semi")
            .select(batch).distinct().checkpoint(eager=True))
    _note_appended(ns, spec, held)
    _append_whole(ns, spec, rows, stopped.join(held, batch, "left_anti"), batch)


def append_table(ns: Namespace, spec: TableSpec, df: DataFrame, parents: dict[str, DataFrame] | None = None,
                 order_by: str | None = None) -> DataFrame:
    """Create ``spec``'s table if absent and append ``df`` as one batch, or nothing.

    The batch is rejected whole when any row breaks a declared rule: a value
    that does not fit its type or length, a NULL in a required column, a
    primary key that is NULL, repeats inside the batch or already exists in
    the table, or a reference with no parent in ``parents``. A generated key
    is numbered after the table's highest key in ``order_by`` order.
    Returns one row: table_name, rows_in, bad_rows, accepted, rows_written.
    """
    ns.create(spec)
    generated = next((c.name for c in spec.columns if c.generated), None)
    key = None if generated else spec.primary_key
    flagged = flag_faults(df, spec, parents or {})
    if key is not None:
        repeats = flagged.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
        existing = ns.table(spec.name).select(key).distinct().withColumn("_old", F.lit(True))
        flagged = (flagged.join(repeats, key, "left").join(existing, key, "left")
                   .withColumn("_fault", F.col("_fault") | F.col(key).isNull() | (F.col("_k") > 1)
                               | F.col("_old").isNotNull()))
    counts = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if("_fault").alias("bad")).first()
    rows_in, bad = int(counts["n"]), int(counts["bad"])
    accepted = bad == 0
    if accepted and rows_in:
        rows = df
        if generated:
            existing_max = ns.table(spec.name).agg(F.max(generated)).first()[0] or 0
            rows = surrogate_keys(df, generated, [F.col(order_by or df.columns[0]).asc()], int(existing_max))
        ns.append(conform(rows, spec), spec.name)
    return ns.spark.createDataFrame(
        [(spec.name, rows_in, bad, accepted, rows_in if accepted else 0)],
        "table_name string, rows_in bigint, bad_rows bigint, accepted boolean, rows_written bigint")

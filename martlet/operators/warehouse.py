"""Typed loads into the warehouse tables, with whole-batch rejection.

``conform`` casts raw input to a declared :class:`~martlet.schemas.TableSpec`
(values that do not fit become NULL, omitted columns take their default).
``row_faults`` flags the raw values that would break a declared constraint
before they are cast. ``decide_batches`` applies load batches in ascending
order: a batch with any bad row is rejected whole, and a key counts as
already loaded only if an earlier *accepted* batch (or the target table)
holds it.

Batch decisions are set-based. Batches that share no key with another
candidate batch or with the target are decided in one pass; only the few
batches that do share keys (resends) go through a short fixed-point loop,
one checkpointed round per dependency level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.schemas import TableSpec, resolve_aliases

INT_RANGE = (-2147483648, 2147483647)
TINYINT_RANGE = (-128, 127)
_RANGES = {"int": INT_RANGE, "tinyint": TINYINT_RANGE, "smallint": (-32768, 32767)}


def conform(df: DataFrame, spec: TableSpec, extra: dict | None = None) -> DataFrame:
    """Cast ``df`` to ``spec``'s columns and types without dropping rows.

    A value that does not fit its type becomes NULL; strings are kept as
    they are (no trimming or truncation). A column absent from the input
    takes its declared default, or NULL; an explicit NULL keeps NULL.
    ``extra`` maps further pass-through columns to their types; they come
    right after the first column.
    """
    df = resolve_aliases(df, spec)
    out = []
    for i, c in enumerate(spec.columns):
        if c.name in df.columns:
            out.append(F.col(c.name).try_cast(c.type).alias(c.name))
        elif c.has_default:
            out.append(F.lit(c.default).cast(c.type).alias(c.name))
        else:
            out.append(F.lit(None).cast(c.type).alias(c.name))
        if i == 0:
            for name, type_ in (extra or {}).items():
                out.append(F.col(name).try_cast(type_).alias(name))
    return df.select(*out)


def out_of_range(col: Column, type_: str) -> Column:
    """Non-null value outside the integer range of ``type_``."""
    lo, hi = _RANGES[type_]
    return col.isNotNull() & ((col < F.lit(lo)) | (col > F.lit(hi)))


def too_long(col: Column, n: int) -> Column:
    """Non-null string longer than ``n`` characters."""
    return col.isNotNull() & (F.char_length(col) > F.lit(n))


def invalid_iso_date(col: Column) -> Column:
    """Non-null string that is not a real date written yyyy-MM-dd."""
    strict = col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    parsed = F.try_to_date(col, "yyyy-MM-dd")
    return col.isNotNull() & (~strict | parsed.isNull())


def value_faults(df: DataFrame, spec: TableSpec, required_present: bool = True) -> Column:
    """True where a raw row breaks a per-value rule of ``spec``.

    Rules: a required column is NULL (an omitted column with a default is
    fine); a string is longer than its declared length; an integer does not
    fit its declared type; a string is no real date for a date column. Keys, references and calendar days are checked
    separately.
    """
    cond = F.lit(False)
    for c in spec.columns:
        if c.generated:
            continue
        if c.name not in df.columns:
            if not c.nullable and not c.has_default:
                cond = cond | F.lit(True)
            continue
        col = F.col(c.name)
        if not c.nullable:
            cond = cond | col.isNull()
        if c.max_length is not None:
            cond = cond | too_long(col, c.max_length)
        if c.type in _RANGES:
            cond = cond | out_of_range(col, c.type)
        if c.type == "date" and df.schema[c.name].dataType.typeName() == "string":
            cond = cond | invalid_iso_date(col)
    return cond


def missing_parent(df: DataFrame, column: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``column`` is NULL or matches no value of ``parent_keys``."""
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("_pk")).distinct() \
        .withColumn(flag + "_hit", F.lit(True))
    joined = df.join(parents, df[column] == parents["_pk"], "left")
    return joined.withColumn(flag, F.col(flag + "_hit").isNull()).drop("_pk", flag + "_hit")


def flag_faults(raw: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``_fault``: the row breaks a value rule or names a missing parent.

    ``parents`` maps a column to a one-column DataFrame of allowed values.
    """
    rows = raw.withColumn("_fault", value_faults(raw, spec))
    for i, (column, keys) in enumerate(parents.items()):
        flag = f"_orphan{i}"
        rows = missing_parent(rows, column, keys, flag)
        rows = rows.withColumn("_fault", F.col("_fault") | F.col(flag)).drop(flag)
    return rows


def decide_batches(rows: DataFrame, key: str, batch: str = "batch_id",
                   loaded_keys: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide which load batches are accepted, in ascending batch order.

    ``rows`` carries a boolean ``_fault`` (value and reference rules). A row
    is also bad when its key is NULL, repeats inside its batch, or is
    already loaded: held by ``loaded_keys`` or by an earlier accepted batch.

    Returns ``(report, accepted)``: one row per batch (batch, rows_in,
    bad_rows, accepted) and the one-column frame of accepted batch ids.
    """
    # Everything below derives from this one aggregate, computed once: one row
    # per (batch, key) with its row count and its rows with a value fault.
    per_key = rows.groupBy(batch, key).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_fault")).alias("_nf"))
    per_key = per_key.withColumn(
        "_intrinsic", (F.col("_nf") > 0) | F.col(key).isNull() | (F.col("_n") > 1)).checkpoint(eager=True)
    per_batch = per_key.groupBy(batch).agg(F.max(F.col("_intrinsic").cast("int")).alias("_bad"))
    candidates = per_batch.where(F.col("_bad") == 0).select(batch)
    pairs = per_key.join(candidates, batch, "left_semi").select(key, batch)

    # Keys that can make a candidate batch depend on another: shared by two
    # candidate batches, or already in the target.
    shared = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") > 1).select(key)
    if loaded_keys is not None:
        # Only loaded keys that occur in the pending rows matter.
        pending_keys = per_key.select(key).where(F.col(key).isNotNull())
        pre = loaded_keys.select(F.col(loaded_keys.columns[0]).alias(key)) \
            .join(pending_keys, key, "left_semi").distinct()
        conflict_keys = shared.unionByName(pre).distinct()
    else:
        pre = None
        conflict_keys = shared
    # Only batches sharing keys need the loop. Each round's state is
    # checkpointed: it joins the previous state twice, so an uncut plan
    # would double in size every round.
    conflict_pairs = pairs.join(conflict_keys, key, "left_semi").checkpoint(eager=True)
    involved = conflict_pairs.select(batch).distinct()

    status = involved.withColumn("_s", F.lit(None).cast("string"))
    if pre is not None:
        blocked = conflict_pairs.join(pre, key, "left_semi").select(batch).distinct() \
            .withColumn("_pre", F.lit(True))
        status = status.join(blocked, batch, "left").select(
            batch, F.when(F.col("_pre"), F.lit("R")).alias("_s"))
    status = status.checkpoint(eager=True)
    undecided = status.where(F.col("_s").isNull()).count()
    # The earliest undecided batch is settled in each round, so this ends.
    while undecided:
        live = conflict_pairs.join(status.where(F.col("_s").isNull() | (F.col("_s") != "R")), batch) \
            .select(key, batch)
        first = live.groupBy(key).agg(F.min(batch).alias("_first"))
        first_status = status.select(F.col(batch).alias("_first"), F.col("_s").alias("_fs"))
        verdict = (live.join(first, key).join(first_status, "_first", "left")
                   .groupBy(batch).agg(
                       F.min((F.col("_first") == F.col(batch)).cast("int")).alias("_own"),
                       F.max(((F.col("_first") < F.col(batch)) & (F.col("_fs") == "A")).cast("int"))
                       .alias("_blk")))
        status = status.join(verdict, batch, "left").select(
            batch,
            F.when(F.col("_s").isNotNull(), F.col("_s"))
            .when(F.col("_own") == 1, F.lit("A"))
            .when(F.col("_blk") == 1, F.lit("R")).alias("_s"))
        status = status.checkpoint(eager=True)
        undecided = status.where(F.col("_s").isNull()).count()

    accepted = candidates.join(status, batch, "left") \
        .where(F.col("_s").isNull() | (F.col("_s") == "A")).select(batch)
    # Already loaded: the key is in the target, or in an earlier accepted batch.
    first_accepted = pairs.join(accepted, batch, "left_semi").groupBy(key) \
        .agg(F.min(batch).alias("_first_acc"))
    marked = per_key.join(first_accepted, key, "left")
    already = F.col("_first_acc") < F.col(batch)
    if pre is not None:
        marked = marked.join(pre.withColumn("_pre", F.lit(True)), key, "left")
        already = already | F.col("_pre").isNotNull()
    marked = marked.withColumn("_bad_key", F.coalesce(already, F.lit(False)) | (F.col("_n") > 1)
                               | F.col(key).isNull())
    # A (batch, key) group with a bad key makes all its rows bad; otherwise
    # only its rows with a value fault are.
    bad = F.when(F.col("_bad_key"), F.col("_n")).otherwise(F.col("_nf"))
    report = (marked.groupBy(batch).agg(F.sum("_n").alias("rows_in"), F.sum(bad).alias("bad_rows"))
              .join(accepted.withColumn("accepted", F.lit(True)), batch, "left")
              .select(F.col(batch).cast("int").alias(batch),
                      F.col("rows_in").cast("bigint").alias("rows_in"),
                      F.col("bad_rows").cast("bigint").alias("bad_rows"),
                      F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted")))
    return report, accepted

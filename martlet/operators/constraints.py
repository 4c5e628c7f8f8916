"""Table-level constraint checks: keys, references, required values, types, value sets.

Spark's file tables do not enforce primary keys, foreign keys or NOT NULL,
so these checks count violations as jobs. Each returns rows
``(table_name, constraint_name, violations)``. Checks on one table share a
single scan: all of its per-column counts are one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.operators.warehouse import invalid_iso_date, out_of_range, too_long

REPORT_SCHEMA = "table_name string, constraint_name string, violations bigint"


def _stack(table: str, counts: DataFrame) -> DataFrame:
    names = counts.columns
    args = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {args}) AS (constraint_name, violations)") \
        .select(F.lit(table).alias("table_name"), "constraint_name", "violations")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_rules(tables: dict[str, DataFrame], rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Count rows matching each ``(table, constraint_name, condition)``; one scan per table."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in rules):
        aggs = [F.count_if(cond).alias(name) for t, name, cond in rules if t == table]
        parts.append(_stack(table, tables[table].agg(*aggs)))
    return _union(parts)


def check_primary_keys(tables: dict[str, DataFrame], keys: list[tuple[str, str]]) -> DataFrame:
    """Per (table, key): rows with a NULL key plus, per key value, its rows minus one."""
    parts = []
    for table, column in keys:
        per_value = tables[table].groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        v = per_value.agg(F.coalesce(F.sum(
            F.when(F.col(column).isNull(), F.col("_n")).otherwise(F.col("_n") - 1)), F.lit(0))
            .alias(f"primary_key({column})"))
        parts.append(_stack(table, v))
    return _union(parts)


def check_foreign_keys(tables: dict[str, DataFrame],
                       refs: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Per (table, column, parent values): non-NULL values that match no parent."""
    parts = []
    for table, column, parent in refs:
        pk = parent.select(F.col(parent.columns[0]).alias(column)).distinct()
        child = tables[table].select(column).where(F.col(column).isNotNull())
        v = child.join(pk, column, "left_anti").agg(F.count(F.lit(1)).alias(f"foreign_key({column})"))
        parts.append(_stack(table, v))
    return _union(parts)


def check_not_null(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """Per (table, column): rows where the column is NULL (empty strings are not NULL)."""
    return count_rules(tables, [(t, f"not_null({c})", F.col(c).isNull()) for t, c in columns])


def max_length_rule(table: str, column: str, n: int):
    return table, f"max_length({column},{n})", too_long(F.col(column), n)


def range_rule(table: str, column: str, type_: str):
    return table, f"{type_}_range({column})", out_of_range(F.col(column), type_)


def valid_date_rule(table: str, column: str):
    return table, f"valid_date({column})", invalid_iso_date(F.col(column))


def check_types(tables: dict[str, DataFrame], rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Count raw values that do not fit their declared type (see the ``*_rule`` helpers)."""
    return count_rules(tables, rules)


def domain_rule(table: str, column: str, domain: tuple) -> tuple[str, str, Column]:
    """Non-NULL values outside a documented set (exact match) or integer range."""
    col = F.col(column)
    if domain[0] == "in":
        bad = ~col.isin(list(domain[1]))
    else:
        bad = (col < F.lit(domain[1])) | (col > F.lit(domain[2]))
    return table, f"domain({column})", col.isNotNull() & bad


def check_domains(tables: dict[str, DataFrame], rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Count values outside the documented value sets; reports only."""
    return count_rules(tables, rules)

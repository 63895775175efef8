"""Constraint checks: not null, primary key, unique and foreign key.

Each check returns offending-row counts as a small DataFrame with columns
``table_name, constraint_name, offending_rows`` (only constraints with at least
one offending row).  All checks of a load are unioned into one plan and
evaluated with a single action before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.schemas import ForeignKey, TableSpec

RESULT_COLUMNS = ["table_name", "constraint_name", "offending_rows"]


class ConstraintViolation(RuntimeError):
    """Raised by loads that must not write when any constraint is broken."""

    def __init__(self, violations: list):
        self.violations = violations
        super().__init__(f"{len(violations)} constraint(s) violated: {violations[:5]}")


def _result(df: DataFrame, table: str, constraint: str, count_col: str = "n") -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"),
                     F.col(count_col).cast("bigint").alias("offending_rows"))


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One pass over the table counting nulls of every listed column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'not_null:{c}', `{c}`" for c in columns)
    rows = counts.selectExpr(f"stack({len(columns)}, {stack}) as (constraint_name, n)")
    return rows.where("n > 0").select(F.lit(table).alias("table_name"), "constraint_name",
                                      F.col("n").cast("bigint").alias("offending_rows"))


def duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose non-null key value occurs more than once, counted per key value."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return (df.where(cond).groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1"))


def check_unique(df: DataFrame, table: str, columns: Sequence[str], name: str | None = None) -> DataFrame:
    """Count every row whose (non-null) key value occurs more than once."""
    total = duplicate_rows(df, columns).agg(F.sum("n").alias("n")).where("n > 0")
    return _result(total, table, name or "unique:" + "+".join(columns))


def check_primary_key(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Repeated key values; null key values are reported by the not-null check."""
    return check_unique(df, table, columns, "primary_key")


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where("_parent_key is not null")
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def check_foreign_key(child: DataFrame, table: str, fk: ForeignKey, parent: DataFrame) -> DataFrame:
    total = orphans(child, fk.column, parent, fk.parent_column).agg(F.count(F.lit(1)).alias("n")).where("n > 0")
    return _result(total, table, f"foreign_key:{fk.column}")


def check_tables(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec],
                 parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Every constraint of every given table, as one DataFrame of violations.

    ``parents`` supplies parent tables that are referenced but not checked
    themselves (for example rows already stored).
    """
    lookup = dict(parents or {})
    lookup.update(tables)
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        if spec.required:
            parts.append(check_not_null(df, name, spec.required))
        parts.append(check_primary_key(df, name, spec.primary_key))
        for cols in spec.unique:
            parts.append(check_unique(df, name, cols))
        for fk in spec.foreign_keys:
            if fk.parent in lookup:
                parts.append(check_foreign_key(df, name, fk, lookup[fk.parent]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_new_rows(new: Mapping[str, DataFrame], stored: Mapping[str, DataFrame],
                   specs: Mapping[str, TableSpec]) -> DataFrame:
    """Constraint violations caused by ``new`` rows appended to already valid ``stored`` tables.

    Stored rows were checked when they were written, so only the new rows are
    scanned whole; stored tables contribute just their key columns (pruned at
    the scan).  Counts are of offending new rows.
    """
    parts = []
    for name, df in new.items():
        spec = specs[name]
        old = stored.get(name)
        if spec.required:
            parts.append(check_not_null(df, name, spec.required))
        for cols, label in [(spec.primary_key, "primary_key")] + [(u, "unique:" + "+".join(u)) for u in spec.unique]:
            present = df
            for c in cols:
                present = present.where(F.col(c).isNotNull())
            within = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1").agg(
                F.sum("n").alias("n"))
            parts.append(_result(within.where("n > 0"), name, label))
            if old is not None:
                clash = present.join(old.select(*cols).distinct(), list(cols), "left_semi").agg(
                    F.count(F.lit(1)).alias("n")).where("n > 0")
                parts.append(_result(clash, name, label))
        for fk in spec.foreign_keys:
            parents = []
            if fk.parent in new:
                parents.append(new[fk.parent].select(F.col(fk.parent_column).alias("_k")))
            if fk.parent in stored:
                parents.append(stored[fk.parent].select(F.col(fk.parent_column).alias("_k")))
            if not parents:
                continue
            keys = parents[0]
            for extra in parents[1:]:
                keys = keys.unionByName(extra)
            parts.append(check_foreign_key(df, name, fk, keys.withColumnRenamed("_k", fk.parent_column)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "constraint_name").agg(F.sum("offending_rows").cast("bigint").alias(
        "offending_rows"))

"""First-wins and last-wins selection over an ordered feed.

The feeds carry their own order, ``(batch_no, line_no)``.  Picking the first or
last row per key is written as an aggregate of a struct whose leading fields
are the ordering columns, so Spark combines partial results on the map side
before the shuffle: a key holding a third of all rows costs one partial row per
map task, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str],
          agg, alias: str) -> DataFrame:
    fields = list(order) + [c for c in payload if c not in order]
    picked = df.groupBy(*keys).agg(agg(F.struct(*[F.col(c) for c in fields])).alias(alias))
    return picked.select(*keys, *[F.col(f"{alias}.{c}").alias(c) for c in fields])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  payload: Sequence[str] = ()) -> DataFrame:
    """One row per key: the ordering columns and payload of the key's first row."""
    return _pick(df, keys, order, payload, F.min, "_first")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 payload: Sequence[str] = ()) -> DataFrame:
    """One row per key: the ordering columns and payload of the key's last row."""
    return _pick(df, keys, order, payload, F.max, "_last")


def collapse_copies(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """One row per distinct row, with the number of identical copies.

    Grouping on every column is exact for rows that are equal in all columns,
    and its partial aggregation keeps a hot group of copies off a single task.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_col))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating two nulls as equal."""
    return ~a.eqNullSafe(b)

"""Keyed merges: latest-row upserts and type-2 history.

Both are written so that applying deliveries one at a time gives the same
table as one run over all rows: the latest-row merge is "last row per key"
over stored plus incoming rows (associative and idempotent), and the history
merge treats the stored current version as the row just before the delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.ordering import last_per_key
from emporium.operators.sequence import neighbour_values, running_sum


def upsert_latest(stored: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is last in ``order`` among stored and incoming rows.

    The winning row is taken whole, nulls included.  Replaying a delivery
    changes nothing, and a late delivery with an older order never overwrites
    a newer stored row.
    """
    rows = incoming if stored is None else stored.unionByName(incoming.select(*stored.columns))
    payload = [c for c in rows.columns if c not in keys and c not in order]
    return last_per_key(rows, keys, order, payload).select(*rows.columns)


def changes(rows: DataFrame, key: str, order: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Flag rows whose tracked values differ (null-safe) from the previous row of the same key.

    The current version of a history always equals the previous row's tracked
    values (a row either repeats it or opens a new version), so comparing with
    the previous row is exactly "differs from the current version".  The
    previous row comes from a bucketed scan, so a key with very many rows is
    spread over tasks.
    """
    prev = neighbour_values(rows, key, order, tracked, "_prev_")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    opens = ~F.col("_prev_exists") | ~same
    return prev.withColumn("_opens", opens).drop(*[f"_prev_{c}" for c in tracked], "_prev_exists")


def history_from_rows(rows: DataFrame, key: str, order: Sequence[str], tracked: Sequence[str],
                      start_col: str, first_version: int = 1) -> DataFrame:
    """Type-2 versions (version, tracked values, start, end, current) from ordered rows."""
    opening = (changes(rows, key, order, tracked).where("_opens")
               .select(key, *order, *tracked, F.col(start_col).alias("startdate"), F.lit(1).alias("_one")))
    numbered = running_sum(opening, key, order, "_one", "_n").withColumn(
        "version", (F.col("_n") + F.lit(first_version - 1)).cast("int")).drop("_one", "_n")
    ends = neighbour_values(numbered, key, order, ["startdate"], "_next_", following=True)
    return ends.select(key, *order, *tracked, "startdate", "version",
                       F.col("_next_startdate").alias("enddate"), (~F.col("_next_exists")).alias("iscurrent"))


def merge_history(history: DataFrame | None, rows: DataFrame, key: str, order: Sequence[str], tracked: Sequence[str],
                  start_col: str) -> DataFrame:
    """Merge new rows into a stored history: close changed current versions, add new ones.

    The stored current version is put in front of the later rows, so a row
    opens a version exactly when it differs from what is current.  Rows up to
    the opening row of the current version were merged before and are dropped,
    so merging the same rows again changes nothing.  The result is meant to be
    stored before the next merge.
    """
    rows = rows.select(key, *tracked, *order, start_col).distinct()
    if history is None:
        return history_from_rows(rows, key, order, tracked, start_col)
    current, closed = history.where("iscurrent"), history.where("not iscurrent")
    prior = current.select(key, *tracked, *order, F.col("startdate").alias(start_col))
    opened = current.select(key, F.struct(*order).alias("_opened"))
    later = (rows.join(opened, key, "left")
             .where(F.col("_opened").isNull() | (F.struct(*order) > F.col("_opened"))).drop("_opened"))
    fresh = history_from_rows(prior.unionByName(later), key, order, tracked, start_col)
    # A key's stored current version keeps its number.
    fresh = fresh.join(current.select(key, F.col("version").alias("_base")), key, "left").withColumn(
        "version", (F.col("version") + F.coalesce("_base", F.lit(1)) - 1).cast("int"))
    return closed.unionByName(fresh.select(*closed.columns))

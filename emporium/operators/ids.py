"""Gap-free surrogate ids in a given row order.

A global ``row_number()`` runs in a single task.  Instead, rows are cut into
order-preserving buckets (the leading ordering columns plus the last one
divided by a bucket width).  Rows are counted per bucket; a running sum over
that small count table gives each bucket its offset, and ``row_number`` inside
each bucket finishes the id.  Each bucket holds at most ``bucket_width``
distinct values of the last ordering column, so no task sees an unbounded
share of the table.  Groups of identical rows are numbered as a range and
expanded afterwards, so even a hot group of copies is split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 20
COPY_CHUNK = 1 << 16


def number_rows(df: DataFrame, order: Sequence[str], id_col: str = "id", copies_col: str | None = None,
                start: int = 0, bucket_width: int = BUCKET_WIDTH, counted: DataFrame | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows ``start + 1, start + 2, ...`` in ascending ``order``.

    With ``copies_col`` each row stands for that many identical rows and gets
    the first id of its range; :func:`expand_copies` turns it into one row per
    id.  The last ordering column must be integral.  ``counted`` may name a
    cheaper frame with the ordering columns of the same rows, each copy by
    itself; rows are then counted there instead of computing ``df`` twice.
    """
    order = list(order)
    bucket_names = [f"_bucket{i}" for i in range(len(order))]
    bucket_exprs = [F.col(c) for c in order[:-1]] + [F.floor(F.col(order[-1]) / F.lit(bucket_width))]
    weight = F.col(copies_col) if copies_col else F.lit(1).cast("bigint")

    bucketed = df.withColumns(dict(zip(bucket_names, bucket_exprs))).withColumn("_weight", weight)
    if counted is None:
        counts = bucketed.groupBy(*bucket_names).agg(F.sum("_weight").alias("_rows"))
    else:
        counts = counted.select(*[e.alias(n) for n, e in zip(bucket_names, bucket_exprs)]).groupBy(*bucket_names).agg(
            F.count(F.lit(1)).alias("_rows"))
    # The count table has one row per bucket (about rows / bucket_width), so a
    # single ordered window over it is cheap.
    before = Window.orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bucket_names, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))

    within = Window.partitionBy(*bucket_names).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = (bucketed.join(offsets, bucket_names)
                .withColumn(id_col, F.lit(start) + F.col("_offset")
                            + F.sum("_weight").over(within) - F.col("_weight") + F.lit(1)))
    return numbered.drop(*bucket_names, "_weight", "_offset")


def expand_copies(df: DataFrame, copies_col: str, id_col: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Turn a row that stands for ``n`` copies with first id ``i`` into rows ``i .. i+n-1``.

    Copies are expanded in two steps: first into chunks of at most ``chunk``
    rows, which are spread over tasks by a shuffle, then within each chunk.
    Only groups larger than one chunk take the shuffle.
    """
    small = df.where(F.col(copies_col) <= chunk)
    small = small.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col(copies_col) - 1)))
    small = small.withColumn(id_col, F.col(id_col) + F.col("_k")).drop("_k", copies_col)

    large = df.where(F.col(copies_col) > chunk)
    large = large.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(copies_col) - 1) / chunk))))
    large = large.repartition(F.col(id_col), F.col("_chunk"))
    large = large.withColumn("_k", F.explode(F.sequence(
        F.col("_chunk") * chunk,
        F.least(F.col("_chunk") * chunk + chunk, F.col(copies_col)) - 1)))
    large = large.withColumn(id_col, F.col(id_col) + F.col("_k")).drop("_k", "_chunk", copies_col)
    return small.unionByName(large)


def keep_ids(fresh: DataFrame, stored: DataFrame, keys: Sequence[str], last_id: int, id_col: str = "id") -> DataFrame:
    """Rebuilt rows with the ids under which their keys are stored.

    Keys that are not stored are numbered after ``last_id``, in the order of
    their ids in ``fresh``.
    """
    known = fresh.join(stored.select(*keys, F.col(id_col).alias("_stored")), list(keys), "left")
    new = number_rows(known.where("_stored is null"), [id_col], "_new", start=last_id)
    return (known.where("_stored is not null").withColumn(id_col, F.col("_stored"))
            .unionByName(new.withColumn(id_col, F.col("_new")).drop("_new")).select(*fresh.columns))


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """The largest stored id, 0 for an empty table (a single scalar to the driver)."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0

"""Ordered scans per key that stay bounded when one key holds a large share of rows.

A window partitioned by the key alone puts all rows of a hot key in one task.
Here rows are cut into order-preserving buckets of at most ``bucket_width``
values of the last ordering column (the other ordering columns are part of
the bucket).  Within a bucket an ordinary window runs over bounded data; what
crosses a bucket boundary (the last row of the previous bucket, the running
total before the bucket) is computed on the bucket table, which has one row
per key and bucket, and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 20


def _bucketed(df: DataFrame, order: Sequence[str], bucket_width: int) -> DataFrame:
    parts = [F.col(c) for c in order[:-1]] + [F.floor(F.col(order[-1]) / F.lit(bucket_width)).alias("_b_last")]
    return df.withColumn("_bucket", F.struct(*parts))


def neighbour_values(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str], prefix: str,
                     following: bool = False, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the previous (or, with ``following``, next) row of the same key,
    and ``prefix + 'exists'`` telling whether there is such a row.  Ties in ``order`` must not occur."""
    order = list(order)
    b = _bucketed(df, order, bucket_width)
    ordering = [F.col(c).desc() for c in order] if following else [F.col(c) for c in order]
    within = Window.partitionBy(key, "_bucket").orderBy(*ordering)
    marked = b.withColumn("_edge", F.lag(F.lit(1)).over(within).isNull())
    for c in cols:
        marked = marked.withColumn(f"_in_{c}", F.lag(c).over(within))
    picked = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in cols])
    ends = b.groupBy(key, "_bucket").agg((F.min(picked) if following else F.max(picked)).alias("_end"))
    across = Window.partitionBy(key).orderBy(F.col("_bucket").desc() if following else F.col("_bucket"))
    carried = ends.select(key, "_bucket", F.lag("_end").over(across).alias("_carry"))
    joined = marked.join(carried, [key, "_bucket"])
    out = joined
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_edge"), F.col(f"_carry._v_{c}")).otherwise(F.col(f"_in_{c}")))
    out = out.withColumn(prefix + "exists", ~F.col("_edge") | F.col("_carry").isNotNull())
    return out.drop("_bucket", "_edge", "_carry", *[f"_in_{c}" for c in cols])


def running_sum(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                bucket_width: int = BUCKET_WIDTH, ties: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one.

    Rows that are equal in ``order`` follow each other by the columns ``ties``."""
    order = list(order)
    b = _bucketed(df, order, bucket_width)
    totals = b.groupBy(key, "_bucket").agg(F.sum(value).alias("_t"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_bucket", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(key, "_bucket").orderBy(*order, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (b.join(offsets, [key, "_bucket"])
            .withColumn(out, F.col("_off") + F.sum(value).over(within))
            .drop("_bucket", "_off"))

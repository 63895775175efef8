"""As-of lookups: which version of a key held on a given day.

Both the days asked for and the versions are first reduced to one row per key
and day.  A key's window then holds at most two rows for each day of the calendar,
however many events or versions the key has, so a hot key needs no special care.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(moments: DataFrame, versions: DataFrame, keys: Sequence[str], day: str, order: Sequence[str],
          payload: Sequence[str]) -> DataFrame:
    """For each distinct ``(keys, day)`` of ``moments``, the version that held at the end of that day.

    That is the last one in ``order`` among the key's ``versions`` dated on or
    before the day, or the key's first version if all are later.  Keys without
    any version get nulls.  Returns the keys, the day and ``payload``.
    """
    keys = list(keys)
    row = F.struct(*order, *[c for c in payload if c not in order])
    dated = versions.groupBy(*keys, day).agg(F.max(row).alias("_version"))
    asked = moments.select(*keys, day).distinct().withColumn("_asked", F.lit(True))
    days = dated.unionByName(asked, allowMissingColumns=True).groupBy(*keys, day).agg(
        F.max("_version").alias("_version"), F.max("_asked").alias("_asked"))
    until = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = days.withColumn("_version", F.max("_version").over(until)).where("_asked")
    firsts = versions.groupBy(*keys).agg(F.min(row).alias("_first"))
    return held.join(firsts, keys, "left").withColumn("_version", F.coalesce("_version", "_first")).select(
        *keys, day, *[F.col(f"_version.{c}").alias(c) for c in payload])

"""Tables with a key, stored in buckets, of which a merge rewrites only those it touches.

Rows are dealt into buckets by a hash of their key.  Version ``n`` of the table
writes the buckets that have incoming rows below ``rows/version=<n>`` and then
a small list of where each bucket's rows stand.  The version counts once that
list is complete: a merge that stops before leaves the table as it was, and
running it again overwrites what it had written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.streaming.sinks import VersionedTable


class KeyedTable:
    """A stored table merged version by version.

    Its first merge fixes the number of buckets, by default that of the
    session's shuffle partitions, which suits the size of the data.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int | None = None):
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), keys, buckets
        self._places = VersionedTable(spark, f"{self.path}/places")

    def _placed(self, before: int | None = None) -> tuple[dict[int, int], int]:
        """The version that holds each bucket's rows, and the number of buckets."""
        places = self._places.read(before)
        if places is None:
            return {}, self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows = places.collect()
        return {r["bucket"]: r["stored_in"] for r in rows}, rows[0]["buckets"]

    def _rows(self, places: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.path}/rows/version={version}/bucket={bucket}" for bucket, version in sorted(places.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """All rows of the newest version; None before the first merge."""
        return self._rows(self._placed()[0])

    def merge(self, incoming: DataFrame, version: int,
              combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Write version ``version`` as ``combine(stored, incoming)``.

        ``stored`` holds the rows of the version before in the buckets that
        ``incoming`` touches, or is None if there are none.  ``combine`` works
        key by key and may change a key's rows but not remove them all.
        """
        places, buckets = self._placed(before=version)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        incoming = incoming.persist()
        touched = {r[0] for r in incoming.select(bucket).distinct().collect()}
        merged = combine(self._rows({b: v for b, v in places.items() if b in touched}), incoming)
        folder = f"{self.path}/rows/version={version}"
        if touched:
            merged.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy(
                "bucket").parquet(folder)
        elif not places:
            merged.write.mode("overwrite").parquet(f"{folder}/bucket=0")  # no rows yet, but their columns
            touched = {0}
        incoming.unpersist()
        placed = [(*at, buckets) for at in sorted((places | dict.fromkeys(touched, version)).items())]
        self._places.write(self.spark.createDataFrame(placed, "bucket int, stored_in int, buckets int").coalesce(1), version)

"""Relational databases over JDBC: partitioned reads and batched appends.

A table is read in ``partitions`` parallel range scans over a numeric key
(its bounds are read first with one small query), so no single connection
carries the whole table.  Appends go through Spark's JDBC writer, one
connection per partition, in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, key: str = "id", partitions: int = 8,
               properties: dict | None = None) -> DataFrame:
    """Read ``table`` in parallel range scans over the numeric column ``key``."""
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=props).first())
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                           numPartitions=partitions, properties=props)


def append_table(df: DataFrame, url: str, table: str, batch_size: int = 10_000, partitions: int | None = None,
                 properties: dict | None = None) -> None:
    """Append ``df`` to ``table``, one connection per partition, ``batch_size`` rows per round trip."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if partitions is not None:
        df = df.repartition(partitions)
    df.write.mode("append").jdbc(url, table, properties=props)

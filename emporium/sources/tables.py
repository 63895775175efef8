"""Stored tables: Parquet datasets in a folder of the shared file system.

``materialize`` writes an intermediate result once and reads it back, which
cuts the lineage of long plans (a lost executor then recomputes from the
written files, not from the raw feeds) and gives later scans column pruning,
predicate pushdown and real size statistics for adaptive execution.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from emporium.session import work_dir

# Independent writes are submitted as concurrent Spark jobs; the scheduler
# shares the executors between them.
PARALLEL_WRITES = 4


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def materialize(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` below ``folder`` (a fresh shared work folder by default) and read it back."""
    spark = df.sparkSession
    path = f"{folder.rstrip('/')}/{name}" if folder else work_dir(spark, name)
    write_table(df, path)
    return read_table(spark, path)


def materialize_many(frames: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Materialize independent frames concurrently; returns them read back, by name.

    Only for results that do not depend on one another's stored output: the
    order in which they land is not defined.
    """
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = {name: pool.submit(materialize, df, name, folder) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}

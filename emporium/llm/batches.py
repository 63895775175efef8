"""Running per-text functions over DataFrames, and the samples that models are fitted on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Texts turned into Python objects at a time; the rest of an Arrow batch stays in its compact form.
SLICE_ROWS = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns of these names in any case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def set_apart(docs: DataFrame, *own: str) -> DataFrame:
    """The columns ``own``, and all others in one column ``rest``, where no new column can clash with them."""
    rest = [F.col(f"`{c}`") for c in drop_columns(docs, list(own)).columns]
    return docs.select(*own, F.struct(*(rest or [F.lit(0).alias("none")])).alias("rest"))


def put_back(apart: DataFrame, docs: DataFrame, *own: str) -> DataFrame:
    """The columns of ``docs`` again, from what :func:`set_apart` made of it."""
    return apart.select(*[F.col(c) if c in own else F.col(f"rest.`{c}`").alias(c) for c in docs.columns])


def add_text_columns(df: DataFrame, text_col: str, fields: dict[str, str],
                     make: Callable[[], Callable[[str | None], tuple]]) -> DataFrame:
    """Append columns computed from one text column; all other columns pass through as they are.

    ``fields`` maps new column names to SQL types.  ``make()`` runs once per
    task and returns a function from a text to a tuple of the new values.
    Columns of ``df`` that have a new column's name are replaced.
    """
    kept = drop_columns(df, [n for n in fields if n.lower() != text_col.lower()])
    columns = [F.col(f"`{c}`") for c in kept.columns]
    at = [c.lower() for c in kept.columns].index(text_col.lower())
    added = StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in fields.items()))
    schema = kept.schema
    for field in added:
        schema = schema.add(field)
    types = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64(), "int": pa.int32(),
             "boolean": pa.bool_(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
             "array<bigint>": pa.list_(pa.int64())}
    arrow = [types[f.dataType.simpleString()] for f in added]
    names = list(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows = [one(text) for text in part.column(at).to_pylist()]
                new = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(arrow)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=[*part.schema.names, *names])

    return kept.select(*columns).mapInArrow(run, schema)


def fold(column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo the number of folds (null ids: fold 0)."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(df: DataFrame, key: str, group: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of ``group``, or all where there are fewer.

    Rows are picked by a hash of ``key``, so a rerun picks the same ones.
    Groups must be few (class labels, languages).
    """
    counts = df.groupBy(group).count().collect()
    kept = F.lit(False)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30))
    for row in counts:
        if row[0] is not None:
            kept = kept | ((F.col(group) == F.lit(row[0])) & (draw < int((1 << 30) * min(1.0, rows / row["count"]))))
    return df.where(kept)

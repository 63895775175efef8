"""Vectors compressed to a few small codes, computed in whole numbers throughout.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry of that part's codebook.  Codebooks are fitted by rounds of
assigning all parts and averaging those of each entry.

Distances are taken between Walsh-Hadamard transforms, which scale every
squared distance by the padded length of a part.  The first coefficients, those
with few sign changes, usually tell entries apart, so an entry is dropped as
soon as its sum passes the full distance of a good guess.  All arithmetic is on
64-bit integers: results do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.batches import drop_columns, read_table
from emporium.session import work_dir
from emporium.sources.tables import materialize

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Scaled components are held within this bound, and parts may have at most
# LONGEST_PART components: then no sum of squares leaves 64 bits.
LIMIT = 1 << 23
LONGEST_PART = 128
SLICE_ROWS = 8192


def spectrum(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transforms of zero-padded integer rows, coefficients by their number of sign changes."""
    def transform(x: np.ndarray) -> np.ndarray:
        step = 1
        while step < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(x.shape)
            step *= 2
        return x

    width = 1 << (rows.shape[1] - 1).bit_length()
    padded = np.zeros((len(rows), width), np.int64)
    padded[:, :rows.shape[1]] = rows
    waves = transform(np.eye(width, dtype=np.int64))
    changes = np.count_nonzero(np.diff(waves, axis=1), axis=1)
    return transform(padded)[:, np.argsort(changes)]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of the nearest entry, the lower one of ties, and its squared distance."""
    a, b = spectrum(rows), spectrum(entries)
    width = a.shape[1]
    head = max(1, width // 4)
    sums = np.zeros((len(a), len(b)), np.int64)
    for i in range(head):
        sums += (a[:, i, None] - b[None, :, i]) ** 2
    bound = ((a - b[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for i in range(head, width):
        sums += (a[row, i] - b[entry, i]) ** 2
        near = sums <= bound[row]
        row, entry, sums = row[near], entry[near], sums[near]
    distances = np.full((len(a), len(b)), np.iinfo(np.int64).max)
    distances[row, entry] = sums
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(a)), best] // width


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Lists of integers as rows of ``length`` numbers; shorter ones end in zeros."""
    out = np.zeros((len(vectors), length), np.int64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(length) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            yield part, part.column(part.schema.get_field_index(column))


def _part_sums(stored: DataFrame, codebooks: np.ndarray) -> list:
    """Per codebook entry in use: the number of parts assigned to it and their sums by component."""
    parts, entries, length = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, length + 1), np.int64)
        for _, vectors in _slices(batches, "_whole"):
            rows = _matrix(vectors, parts * length)
            for p in range(parts):
                own = np.ones((len(rows), length + 1), np.int64)
                own[:, 1:] = rows[:, p * length:(p + 1) * length]
                np.add.at(sums[p], nearest(own[:, 1:], codebooks[p])[0], own)
        at = np.argwhere(sums[:, :, 0] > 0)
        found = sums[at[:, 0], at[:, 1]]
        columns = [*at.T, *found.T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    names = ["part", "entry", *[f"s{i}" for i in range(length + 1)]]
    partial = stored.select("_whole").mapInArrow(run, ", ".join(f"{n} bigint" for n in names))
    # At most parts x entries rows, whatever the number of vectors.
    return partial.groupBy("part", "entry").agg(*[F.sum(n).alias(n) for n in names[2:]]).collect()


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks on all vectors and encode them.

    Components are multiplied by ``SCALE`` and rounded down.  The codebooks
    start as the parts of the ``entries`` vectors with the smallest ids; each
    round replaces an entry by the mean of its parts, rounded down, and leaves
    unused entries as they are.

    Returns the rows of ``vectors`` without the vector but with ``code``, two
    hexadecimal digits per part, and ``error``, the squared distance between the
    vector and what its code stands for; and the codebooks, an integer array by
    part, entry and component.  Vectors that are null, empty or hold null or
    non-finite components are left out.  Shorter vectors count as padded with
    zeros, as does a length that the parts do not divide.  Repeated rows count
    and come back each time; of equal ids, the smaller vector comes first and
    null ids come last.  Columns named ``code`` or ``error`` are replaced.
    """
    others = drop_columns(vectors, [vector_col, "code", "error"]).columns
    vector = F.col(f"`{vector_col}`")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LIMIT))), F.lit(float(-LIMIT)))).cast("int"))
    stored = vectors.where(finite & (F.size(vector) > 0)).select(
        F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`") for c in others]).alias("_rest"),
        F.col(f"`{id_col}`").alias("_id"), scaled.alias("_whole"))
    stored = materialize(stored, "whole", work_dir(vectors.sparkSession, "vectors"))

    longest = stored.agg(F.max(F.size("_whole"))).first()[0] or 1
    length = -(-longest // parts)
    if length > LONGEST_PART:
        raise ValueError(f"parts of {length} components are too long; use more than {parts} parts")
    first = stored.orderBy(F.col("_id").asc_nulls_last(), "_whole").select("_whole").limit(entries).collect()
    codebooks = _matrix(pa.array([r[0] for r in first], pa.list_(pa.int32())), parts * length)
    codebooks = codebooks.reshape(len(first), parts, length).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        for part, entry, count, *sums in _part_sums(stored, codebooks):
            codebooks[part, entry] = np.array(sums) // count

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in _slices(batches, "_whole"):
            rows = _matrix(whole, parts * length)
            found = [nearest(rows[:, p * length:(p + 1) * length], codebooks[p]) for p in range(parts)]
            codes = np.stack([f[0] for f in found], 1).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(["".join(f"{c:02x}" for c in code) for code in codes], pa.string()),
                 pa.array(sum(f[1] for f in found), pa.int64())], names=["_rest", "code", "error"])

    schema = stored.select("_rest").schema.add("code", "string").add("error", "long")
    coded = stored.select("_rest", "_whole").mapInArrow(encode, schema)
    return coded.select(*[F.col(f"_rest.`{c}`").alias(c) for c in others], "code", "error"), codebooks


def compress_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error summed over its label, and a digest of the codebooks."""
    coded, codebooks = compress(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    coded = materialize(coded, "coded")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))

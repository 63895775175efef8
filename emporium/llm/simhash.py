"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` of 64 bits agree on at
least ``blocks - max_bits`` of any ``blocks`` blocks of bits.  Fingerprints are
joined on every such choice of blocks, and the pairs' Hamming distances are
then checked.  Equal fingerprints are one node from the start, so a group of
thousands of copies costs one row.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from emporium.llm.batches import add_text_columns, drop_columns, read_table
from emporium.operators.graph import smallest_linked
from emporium.session import work_dir
from emporium.sources.tables import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 4
SEED = 42
# Fingerprints that share their chosen blocks with more others than this are
# compared by their close variants instead, which at most 65 can share.
CROWD = 256

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    A-Z are lower-cased, words are separated by ASCII white space, and every
    shingle counts as often as it occurs.  A bit is set if it is set in more
    than half of the shingles' hashes.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist())], np.uint64)
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
    set_bits = (counts.reshape(8, 256) @ _BITS_OF_BYTE).ravel() * 2 > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view(np.int64)[0])


def _fingerprinter(shingle_words: int) -> Callable[[], Callable[[str | None], tuple[int]]]:
    return lambda: lambda text: (fingerprint(text, shingle_words),)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >= 1 << 63 else bits


def _block_masks(max_bits: int, blocks: int) -> list[int]:
    """A mask for every choice of blocks on which close fingerprints may agree."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(block[i] for i in chosen)) for chosen in combinations(range(blocks), blocks - max_bits)]


def _variant_masks(radius: int) -> list[int]:
    return [_signed(sum(1 << i for i in flipped)) for n in range(radius + 1) for flipped in combinations(range(64), n)]


def close_pairs(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct values of ``fp`` that differ in at most ``max_bits`` bits, ``a < b``."""
    def keyed(df: DataFrame, masks: list[int], combine: Callable, first: int) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(first + i).alias("part"), combine(F.lit(m)).alias("key"))
                         for i, m in enumerate(masks)])
        return df.select("fp", F.inline(keys))

    by_block = keyed(distinct, _block_masks(max_bits, blocks), F.col("fp").bitwiseAND, 0)
    sizes = by_block.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = by_block.join(sizes, ["part", "key"])
    crowded = shared.where(F.col("n") > CROWD).select("fp").distinct()
    # Two values within max_bits of each other have a common variant halfway.
    by_variant = keyed(crowded, _variant_masks((max_bits + 1) // 2), F.col("fp").bitwiseXOR, -1)
    by_variant = by_variant.withColumn("part", F.lit(-1))
    groups = shared.where(F.col("n") <= CROWD).select("part", "key", "fp").unionByName(
        by_variant.select("part", "key", "fp"))
    other = groups.withColumnRenamed("fp", "other")
    return (groups.join(other, ["part", "key"])
            .where((F.col("fp") < F.col("other")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits))
            .select(F.col("fp").alias("a"), F.col("other").alias("b")).distinct())


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``text_hash``, ``fingerprint`` and its group's ``component_id`` and ``keeper``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits (null only if no document of the group has an
    id).  ``keeper`` is true for the rows of one document of the group, that
    with this id; rows repeated in the input are repeated here.  Null and blank
    texts have the fingerprint of zeros and belong together.
    """
    folder = work_dir(docs.sparkSession, "simhash")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    rows = add_text_columns(rows, "text", {"fp": "bigint"}, _fingerprinter(shingle_words)).drop("text")
    rows = materialize(rows, "fingerprints", folder)
    # Nulls last: a document without an id stands for its group only if all lack one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first")
    distinct = materialize(rows.groupBy("fp").agg(first), "distinct", folder)
    linked = smallest_linked(close_pairs(distinct.select("fp"), max_bits), "a", "b")
    groups = distinct.join(linked, F.col("fp") == F.col("node"), "left").select(
        "fp", F.coalesce("smallest", "fp").alias("group"), "first")
    firsts = groups.groupBy("group").agg(F.min("first").alias("keep"))
    groups = groups.select("fp", "group").join(firsts, "group").select("fp", "keep")
    groups = materialize(groups, "groups", folder)
    return rows.join(groups, "fp").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("keep.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("text_hash") == F.col("keep.text_hash")))
        .alias("keeper"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest ``doc_id``."""
    keep = near_duplicates(docs).where("keeper").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")) \
        .distinct()
    marked = docs.withColumn("_text_hash", F.xxhash64("text"))
    kept = marked.join(keep, marked["doc_id"].eqNullSafe(keep["_id"]) & (marked["_text_hash"] == keep["_hash"]),
                       "left_semi")
    copy = F.row_number().over(Window.partitionBy("doc_id", "_text_hash").orderBy(F.lit(0)))
    return drop_columns(kept.withColumn("_copy", copy).where("_copy = 1"), ["_copy", "_text_hash"])


def simhash_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates(docs).select("doc_id", "fingerprint", "component_id")

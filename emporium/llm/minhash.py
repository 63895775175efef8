"""Near-duplicate documents by min-max hashing of their word shingles.

Every permutation of the shingles gives two signature values, its smallest and
its largest, so half as many hashes are computed as there are values.  Documents
that agree on a band of values are compared on their full sets of shingles.

Equal sets are one node from the start.  The bands come in two waves: the first
few already join most copies, and the second wave passes over bands whose sets
are all connected by then.  Sets that share a band are compared in blocks
of bounded size, against those not yet connected with the largest component.
Each block reports a spanning forest of its links, not every pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from emporium.llm.batches import add_text_columns, read_table
from emporium.llm.words import window_hashes
from emporium.operators.graph import smallest_linked
from emporium.session import work_dir
from emporium.sources.tables import materialize

SHINGLE_WORDS = 5
PERCENT = 80
BAND_VALUES = 4
# The chance that no band shows a pair that is just similar enough.
MISSED = 1e-6
FIRST_BANDS = 2
# A block holds sets of about this many shingles together; each set counts as
# SET_WEIGHT more, which also bounds the number of sets.
BLOCK_WEIGHT = 1 << 18
SET_WEIGHT = 128

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words_each: int) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes: A-Z lower-cased, words separated by ASCII white space.

    A text with fewer words is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    return np.unique(window_hashes(hashes, min(words_each, len(words)))) if words else hashes


def bands_needed(percent: int) -> int:
    """An even number of bands that miss a pair of ``percent`` similarity with a chance of at most ``MISSED``."""
    pairs = math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_VALUES) / 2
    return 2 * math.ceil(pairs)


class Signer:
    """Band keys of shingle sets; half of the bands hold smallest values, half largest ones."""

    def __init__(self, bands: int):
        count = bands // 2 * BAND_VALUES
        draws = np.array([xxh64_intdigest(f"permutation {i}") for i in range(2 * count)], np.uint64)
        self.flip, self.factor = draws[:count], draws[count:] | np.uint64(1)

    def values(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.full(len(self.flip), np.iinfo(np.uint64).max), np.zeros(len(self.flip), np.uint64)
        for start in range(0, len(hashes), 1024):
            permuted = (hashes[start:start + 1024, None] ^ self.flip) * self.factor
            low, high = np.minimum(low, permuted.min(axis=0)), np.maximum(high, permuted.max(axis=0))
        return low, high

    def bands(self, hashes: np.ndarray) -> list[int]:
        signature = np.concatenate(self.values(hashes)).reshape(-1, BAND_VALUES)
        keys = np.arange(len(signature), dtype=np.uint64)
        for column in signature.T:
            keys = (keys ^ column) * _STEP
            keys ^= keys >> np.uint64(31)
        return keys.view(np.int64).tolist()


def _signed(docs: DataFrame, words_each: int, bands: int) -> DataFrame:
    def make():
        signer = Signer(bands)

        def one(text):
            hashes = shingles(text, words_each)
            return (xxh3_128_digest(hashes.tobytes()), len(hashes), signer.bands(hashes)) if len(hashes) else (None, 0, None)
        return one

    return add_text_columns(docs, "text", {"set_id": "binary", "n_shingles": "bigint", "bands": "array<bigint>"}, make)


def _forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect whatever the symmetric matrix ``near`` connects."""
    edges, unseen = [], np.ones(len(near), bool)
    for root in range(len(near)):
        waiting = [root] if unseen[root] else []
        unseen[root] = False
        while waiting:
            at = waiting.pop()
            found = np.flatnonzero(near[at] & unseen)
            unseen[found] = False
            edges += [(at, i) for i in found.tolist()]
            waiting += found.tolist()
    return edges


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    fresh = np.append(True, flat[1:] != flat[:-1])
    several = ~fresh | np.append(~fresh[1:], False)
    owner, column = owner[several], np.cumsum(fresh[several]) - 1
    common = np.zeros((len(sets), len(sets)))
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        part = np.zeros((len(sets), width))
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return common


def _block_links(percent: int):
    def links(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        size = np.array([len(s) for s in sets])
        common = _common(sets)
        near = 100 * common >= percent * (size[:, None] + size - common)
        edges = _forest(near)
        return pa.Table.from_arrays([pa.array([ids[i] for i, _ in edges], pa.binary()),
                                     pa.array([ids[i] for _, i in edges], pa.binary())], names=["a", "b"])
    return links


def _blocks(total):
    return F.ceil(total / BLOCK_WEIGHT)


def _pairs_of_blocks(members: DataFrame) -> DataFrame:
    """Members dealt to pairs of blocks: the ``lead`` first blocks meet all blocks, the others only those."""
    block, lead, last = F.col("block"), F.col("lead"), F.col("blocks") - 1
    met = F.when(block < lead, F.sequence(F.lit(0).cast("bigint"), last)).otherwise(
        F.sequence(F.lit(0).cast("bigint"), lead - 1))
    return members.select("key", "set_id", "block", F.explode(met).alias("other")).select(
        "key", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"), "set_id")


def _first_wave(shared: DataFrame) -> DataFrame:
    """Sets that share one of the first bands: one block of each band meets all others."""
    shared = shared.where(F.col("band") < FIRST_BANDS)
    sizes = shared.groupBy("key").agg(_blocks(F.sum("weight")).alias("blocks"))
    return shared.join(sizes, "key").select(
        "key", "set_id", "blocks", F.lit(1).cast("bigint").alias("lead"),
        F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("block"))


def _second_wave(shared: DataFrame, linked: DataFrame) -> DataFrame:
    """Sets of bands that hold several components: those outside the largest one meet all others."""
    labelled = shared.join(linked, F.col("set_id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("smallest", "set_id"))
    parts = labelled.groupBy("key", "component").agg(F.sum("weight").alias("weight"))
    sizes = parts.groupBy("key").agg(
        F.count(F.lit(1)).alias("components"), F.sum("weight").alias("total"),
        F.max(F.struct("weight", "component")).alias("largest")).where("components > 1")
    lead, rest = _blocks(F.col("total") - F.col("largest.weight")), _blocks(F.col("largest.weight"))
    sizes = sizes.select("key", F.col("largest.component").alias("main"), lead.alias("lead"), rest.alias("rest"))
    draw = F.xxhash64("set_id")
    return labelled.join(sizes, "key").select(
        "key", "set_id", (F.col("lead") + F.col("rest")).alias("blocks"), "lead",
        F.when(F.col("component") == F.col("main"), F.col("lead") + F.pmod(draw, F.col("rest")))
        .otherwise(F.pmod(draw, F.col("lead"))).alias("block"))


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``n_shingles`` and its group's ``component_id``.

    Two documents are linked if their shingle sets have at least ``percent`` of
    their union in common.  ``component_id`` is the smallest id reachable over links
    (null only if no document of the group has an id).  Documents without words
    are linked with nothing.  Rows repeated in the input are repeated here.
    Links are confirmed on full sets; one is overlooked with a chance below one in a million.
    """
    folder = work_dir(docs.sparkSession, "minhash")
    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    rows = materialize(_signed(docs, shingle_words, bands_needed(percent)).drop("text"), "signed", folder)
    # Nulls last: a document without an id stands for its group only if all lack one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first")
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(
        first, F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands"))
    sets = materialize(sets, "sets", folder)

    banded = sets.select("set_id", (F.col("n") + SET_WEIGHT).alias("weight"), F.posexplode("bands").alias("band", "key"))
    several = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    shared = materialize(banded.join(several, "key"), "shared", folder)

    compared = shared.select("set_id").distinct().join(sets, "set_id").select(
        "set_id", F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    texts = docs.join(compared, docs["doc_id"].eqNullSafe(compared["_id"]) & (docs["text_hash"] == compared["_hash"]))
    contents = add_text_columns(texts.select("set_id", "text"), "text", {"shingles": "binary"},
                                lambda: lambda text: (shingles(text, shingle_words).tobytes(),)).drop("text")
    contents = materialize(contents, "contents", folder)

    def compare(members: DataFrame, name: str) -> DataFrame:
        blocks = _pairs_of_blocks(members).join(contents, "set_id").groupBy("key", "p", "q")
        return materialize(blocks.applyInArrow(_block_links(percent), "a binary, b binary").distinct(), name, folder)

    links = compare(_first_wave(shared), "first_links")
    linked = smallest_linked(links, "a", "b")
    links = links.unionByName(compare(_second_wave(shared, linked), "second_links"))
    linked = smallest_linked(links, "a", "b")

    groups = sets.join(linked, F.col("set_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("smallest", "set_id").alias("group"), "first")
    firsts = groups.groupBy("group").agg(F.min("first").alias("keep"))
    groups = materialize(groups.join(firsts, "group").select("set_id", F.col("keep.doc_id").alias("component_id")),
                         "groups", folder)
    result = ["doc_id", "text_hash", "n_shingles", "component_id"]
    return rows.where("n_shingles > 0").join(groups, "set_id").select(*result).unionByName(
        rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id")).select(*result))


def near_duplicate_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, 85 percent in common."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))

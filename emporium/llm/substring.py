"""Removal of passages that repeat across documents.

A window of 13 words that another document shares contains one of that
document's non-overlapping blocks of 7 words, wherever the window starts.  So
the blocks of every document are indexed, every rolling window of 7 words of
every document is looked up among them, and around the hits the windows of 13
words are compared, which extends each hit to the maximal repeated passage.

Documents are dealt into chunks.  A chunk asks about each of its hashes once,
however many of its documents hold it, so a passage that a third of the corpus
shares costs one entry per chunk.  Questions travel as sorted, packed arrays,
one row for each chunk and slice of the hash range.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.llm.batches import drop_columns, put_back, read_table, set_apart
from emporium.llm.words import covered, window_hashes, word_hashes

WINDOW_WORDS = 13
NO_ID = np.iinfo(np.int64).max
# Blocks are looked up by 40 bits of their hash; the windows around the hits are compared by 64.
BLOCK_HASH_BITS = 40
WORD_WITH_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
_QUESTIONS = pa.schema([("slice", pa.int32()), ("chunk", pa.int32()), ("hashes", pa.binary()), ("notes", pa.binary())])
_ANSWERS = pa.schema([("chunk", pa.int32()), ("hashes", pa.binary()), ("notes", pa.binary())])


def _pack(values: np.ndarray) -> bytes:
    """Numbers by byte plane: shuffle compression then removes the zero bytes of small ones."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, np.int64)


class _Chunk:
    """The words of a chunk's documents, one document after another."""

    def __init__(self, table: pa.Table):
        self.texts = table.column("text").to_pylist()
        self.ids = table.column("doc").to_numpy()
        hashes = [word_hashes(t) for t in self.texts]
        self.sizes = np.array([len(h) for h in hashes], np.int64)
        self.words = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        self.row = np.repeat(np.arange(len(hashes)), self.sizes)
        self.start = np.cumsum(self.sizes) - self.sizes
        self.offset = np.arange(len(self.words)) - self.start[self.row]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and positions of all windows of ``length`` words that lie in one document."""
        hashes = window_hashes(self.words, length)
        at = np.flatnonzero(self.offset[:len(hashes)] + length <= self.sizes[self.row[:len(hashes)]])
        return hashes[at], at


def _questions(chunk: int, hashes: np.ndarray, notes: np.ndarray, slices: int, bits: int) -> pa.Table:
    """One row for each slice of the hash range that the sorted ``hashes`` reach."""
    bounds = np.searchsorted(hashes, np.array([(i << bits) // slices for i in range(slices)], np.uint64)).tolist()
    rows = [(i, chunk, _pack(np.diff(hashes[a:b], prepend=np.uint64(0))), _pack(notes[a:b]))
            for i, (a, b) in enumerate(zip(bounds, [*bounds[1:], len(hashes)])) if b > a]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, _QUESTIONS)],
                                schema=_QUESTIONS)


def _asked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, notes and the asking row of all questions of a slice, sorted by hash."""
    hashes = [np.cumsum(_unpack(x), dtype=np.uint64) for x in table.column("hashes").to_pylist()]
    notes = np.concatenate([_unpack(x) for x in table.column("notes").to_pylist()])
    asker = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    flat = np.concatenate(hashes)
    order = np.argsort(flat, kind="stable")
    return flat[order], notes[order], asker[order]


def _answers(table: pa.Table, asker: np.ndarray, hashes: np.ndarray, notes: np.ndarray) -> pa.Table:
    order = np.argsort(asker, kind="stable")
    bounds = np.searchsorted(asker[order], np.arange(table.num_rows + 1)).tolist()
    hashes, notes = hashes[order], notes[order]
    rows = [(chunk, _pack(hashes[a:b]), _pack(notes[a:b]))
            for chunk, a, b in zip(table.column("chunk").to_pylist(), bounds, bounds[1:]) if b > a]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 3, _ANSWERS)],
                                schema=_ANSWERS)


def _told(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and notes of a chunk's answers, sorted by hash."""
    if not answers.num_rows:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes = np.concatenate([_unpack(x) for x in answers.column("hashes").to_pylist()])
    notes = np.concatenate([_unpack(x) for x in answers.column("notes").to_pylist()])
    order = np.argsort(hashes)
    return hashes[order], notes[order]


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _smallest_ids(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, each with the smallest document id that has it."""
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], ids[order]
    first = _runs(hashes)
    return hashes[first], np.minimum.reduceat(ids, first) if len(first) else ids


def remove_repeats(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove from each text every word inside a window that a document with a smaller id has too.

    Returns the rows of ``docs`` with their kept text (spacing as it was) and
    ``n_words``, ``n_removed`` and ``kept_sha256``, the digest of the kept words
    joined by one space; columns of these names are replaced.  Windows are
    judged on the texts as they come in.  Words are separated by ASCII white
    space and compared exactly.  Null texts stay null and have no words.
    Documents without an id count as later than all others, and neither they
    nor rows with the same id take words from one another.
    """
    block = (window_words + 1) // 2
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    added = {"n_words": "bigint", "n_removed": "bigint", "kept_sha256": "string"}
    others = drop_columns(docs, [text_col, *added])
    dealt = docs.select(F.pmod(F.xxhash64(id_col, text_col), F.lit(parts)).cast("int").alias("chunk"),
                        F.coalesce(F.col(id_col).cast("bigint"), F.lit(int(NO_ID))).alias("doc"),
                        F.col(text_col).alias("text"),
                        F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`") for c in others.columns]).alias("rest"))

    def ask_blocks(table: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        hashes, at = chunk.windows(block)
        hashes >>= np.uint64(64 - BLOCK_HASH_BITS)
        doc = np.unique(chunk.ids, return_inverse=True)[1][chunk.row[at]].astype(np.uint64)
        indexed = (chunk.offset[at] % block == 0).astype(np.uint64)
        low = np.uint64(64 - BLOCK_HASH_BITS)
        entries = np.sort(hashes << low | doc << np.uint64(1) | indexed)
        first = _runs(entries >> low)
        last = np.append(first[1:], len(entries))[:len(first)] - 1
        several = (entries[first] ^ entries[last]) > 1
        known = np.bitwise_or.reduceat(entries & np.uint64(1), first) if len(first) else entries
        return _questions(table.column("chunk")[0].as_py(), entries[first] >> low, known | several * np.uint64(2),
                          parts, BLOCK_HASH_BITS)

    def answer_blocks(table: pa.Table) -> pa.Table:
        """The blocks that two documents have and at least one of them has in the index."""
        hashes, notes, asker = _asked(table)
        first = _runs(hashes)
        sizes = np.diff(np.append(first, len(hashes)))
        notes = np.bitwise_or.reduceat(notes, first)
        shared = np.repeat(((sizes > 1) | (notes > 1)) & (notes & np.uint64(1) > 0), sizes)
        return _answers(table, asker[shared], hashes[shared], np.zeros(shared.sum(), np.uint64))

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, shared = _Chunk(table), np.unique(_told(answers)[0])
        hits = np.zeros(len(chunk.words) + block + 1, np.int64)
        hashes, at = chunk.windows(block)
        hits[at + 1] = _member(hashes >> np.uint64(64 - BLOCK_HASH_BITS), shared)
        hits = np.cumsum(hits)
        hashes, at = chunk.windows(window_words)
        near = hits[at + window_words - block + 1] > hits[at]
        hashes, ids = _smallest_ids(hashes[near], chunk.ids[chunk.row[at[near]]])
        return _questions(table.column("chunk")[0].as_py(), hashes, ids, parts, 64)

    def answer_windows(table: pa.Table) -> pa.Table:
        """For each asked window that an earlier document of another chunk has: the smallest id that has it."""
        hashes, ids, asker = _asked(table)
        first = _runs(hashes)
        least = np.repeat(np.minimum.reduceat(ids, first), np.diff(np.append(first, len(hashes))))
        earlier = least < ids
        return _answers(table, asker[earlier], hashes[earlier], least[earlier])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, (told, least) = _Chunk(table), _told(answers)
        hashes, at = chunk.windows(window_words)
        own = chunk.ids[chunk.row[at]]
        known, ids = _smallest_ids(np.concatenate((hashes, told)), np.concatenate((own, least.astype(np.int64))))
        repeated = at[own > ids[np.searchsorted(known, hashes)]] if len(hashes) else at
        gone = covered(repeated, window_words, len(chunk.words))
        texts, removed, digests = [], [], []
        for text, a, n in zip(chunk.texts, chunk.start.tolist(), chunk.sizes.tolist()):
            cut = gone[a:a + n]
            count = int(cut.sum())
            data = (text or "").encode("utf-8", "replace")
            if count:
                words = WORD_WITH_SPACE.findall(data)
                data = b"".join([words[i] for i in np.flatnonzero(~cut).tolist()])
                text = data.decode("utf-8")
            texts.append(text)
            removed.append(count)
            digests.append(hashlib.sha256(b" ".join(data.split())).hexdigest())
        return pa.Table.from_arrays(
            [table.column("rest"), pa.array(texts, pa.string()), pa.array(chunk.sizes, pa.int64()),
             pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
            names=["rest", "text", *added])

    asked = "slice int, chunk int, hashes binary, notes binary"
    answered = "chunk int, hashes binary, notes binary"
    by_chunk = dealt.groupBy("chunk")
    blocks = by_chunk.applyInArrow(ask_blocks, asked).groupBy("slice").applyInArrow(answer_blocks, answered)
    windows = (by_chunk.cogroup(blocks.groupBy("chunk")).applyInArrow(ask_windows, asked)
               .groupBy("slice").applyInArrow(answer_windows, answered))
    schema = StructType([dealt.schema["rest"], *StructType.fromDDL(
        "text string, " + ", ".join(f"{n} {t}" for n, t in added.items()))])
    result = by_chunk.cogroup(windows.groupBy("chunk")).applyInArrow(remove, schema)
    return result.select(*[F.col(f"rest.`{c}`").alias(c) for c in others.columns], F.col("text").alias(text_col),
                         *added)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed; texts of which nothing is left go."""
    kept = remove_repeats(set_apart(docs, "doc_id", "text", "n_chars")).where("n_removed < n_words or n_words = 0")
    kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return put_back(kept, docs, "doc_id", "text", "n_chars")


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and the digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")

"""Benchmark passages in documents, found by winnowing with DataFrame functions only.

Words are hashed in k-grams of 5, and of every 6 consecutive k-grams the
smallest hash is kept.  Any 10 words that a document shares with an item thus
keep the same fingerprint in both.  Documents are joined with the items on
fingerprints, and the windows of 10 words around each hit are then compared in
full, which extends a hit to the whole shared passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.batches import read_table
from emporium.session import work_dir
from emporium.sources.tables import materialize

WINDOW_WORDS = 10
KGRAM_WORDS = 5
# Benchmark tables of up to so many rows are sent to every task; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of ASCII letters and digits and all non-ASCII characters, A-Z in lower case; null has none."""
    split = F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATORS), "")
    return F.coalesce(split, F.array().cast("array<string>"))


def _over_following(array: Column, count: int, combine) -> Column:
    """``combine`` applied to every ``count`` consecutive elements of an array column."""
    starts = F.slice(array, F.lit(1), F.greatest(F.size(array) - (count - 1), F.lit(0)))
    return F.transform(starts, lambda x, i: combine(x, *[F.get(array, i + j) for j in range(1, count)]))


def _whole_windows(hashes: Column, size: int) -> Column:
    """A mark for every window of ``size`` words, by the hash of all its words."""
    grams = hashes if size == 1 else _over_following(hashes, size, F.xxhash64)
    return F.transform(grams, lambda x, i: F.struct(i.alias("start"), F.lit(1).alias("run"), F.lit(size).alias("size"),
                                                    x.alias("fp")))


def fingerprints(rows: DataFrame, short: list[int]) -> DataFrame:
    """Add ``marks``: fingerprints of the array column ``words``, each with the windows that keep it.

    A mark holds the first window's ``start``, the number ``run`` of
    consecutive windows, their ``size`` in words, and the fingerprint ``fp``.
    Windows of a size in ``short`` are marked by the hash of all their words.

    Expand the marks with an outer generator: for any other, Spark filters the
    scan by the whole expression, with each step's array in it many times over.
    """
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    rows = rows.withColumn("kgrams", _over_following(F.col("hashes"), KGRAM_WORDS, F.xxhash64))
    rows = rows.withColumn("kept", _over_following(F.col("kgrams"), WINDOW_WORDS - KGRAM_WORDS + 1, F.least))
    changes = F.filter(F.transform("kept", lambda x, i: F.when(
        (i == 0) | (F.get("kept", i - 1) != x), F.struct(i.alias("start"), x.alias("fp")))), lambda x: x.isNotNull())
    rows = rows.withColumn("changes", changes)
    marks = [F.transform("changes", lambda x, i: F.struct(
        x["start"].alias("start"),
        (F.coalesce(F.get("changes", i + 1)["start"], F.size("kept")) - x["start"]).alias("run"),
        F.lit(WINDOW_WORDS).alias("size"), x["fp"].alias("fp")))]
    marks += [_whole_windows(F.col("hashes"), size) for size in short]
    return rows.withColumn("marks", F.concat(*marks)).drop("hashes", "kgrams", "kept", "changes")


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def benchmark_overlap(docs: DataFrame, items: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                      item_text_col: str = "text", item_id_col: str = "item_id") -> DataFrame:
    """Documents that share a window with an item: one row for each distinct id and text.

    A window is 10 consecutive words of an item; an item of fewer words is one
    window.  Returns ``doc_id``, ``text_hash``, ``n_hit`` (words inside any
    occurrence of a window) and ``item_ids`` (items with such windows, as
    text; items without an id hit but are not listed).  Null and empty texts
    have no words and share nothing; repeated items and documents change
    nothing.
    """
    folder = work_dir(docs.sparkSession, "benchmark")
    items = items.select(F.col(item_id_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("words"))
    items = materialize(items.where(F.size("words") > 0), "items", folder)
    short = sorted(r[0] for r in items.where(F.size("words") < WINDOW_WORDS).select(F.size("words")).distinct().collect())

    size = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    windows = items.select("item", F.explode_outer(F.transform(starts, lambda i: F.array_join(
        F.slice("words", i, size), " "))).alias("window"))
    windows = materialize(windows.groupBy("window").agg(F.collect_set("item").alias("items")), "windows", folder)
    # An item shorter than a window is marked as a whole, not by its shorter parts.
    known = (fingerprints(items, short).select(F.size("words").alias("n"), F.inline_outer("marks"))
             .where((F.col("size") == WINDOW_WORDS) | (F.col("size") == F.col("n"))).select("size", "fp").distinct())
    known = materialize(known, "fingerprints", folder)

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    marked = fingerprints(docs.select("doc_id", "text_hash", words(F.col("text")).alias("words")), short)
    hits = (marked.select("doc_id", "text_hash", F.inline_outer("marks")).join(_small(known), ["size", "fp"], "left_semi")
            .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "run", "size")).alias("hits")))
    hits = materialize(hits, "hits", folder).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                                                    "hits")

    near = docs.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
    near = near.select("doc_id", "text_hash", "hits", words(F.col("text")).alias("words"))
    at = F.flatten(F.transform("hits", lambda h: F.transform(
        F.sequence(h["start"], h["start"] + h["run"] - 1), lambda s: F.struct(s.alias("start"), h["size"].alias("size")))))
    near = near.withColumn("at", at).select("doc_id", "text_hash", F.explode_outer(F.transform("at", lambda p: F.struct(
        p["start"].alias("start"), p["size"].alias("size"),
        F.array_join(F.slice("words", p["start"] + 1, p["size"]), " ").alias("window")))).alias("w"))
    near = near.select("doc_id", "text_hash", "w.*").join(_small(windows), "window")
    covered = F.flatten(F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)))
    return near.groupBy("doc_id", "text_hash").agg(
        F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that share a window with a benchmark item."""
    hit = benchmark_overlap(docs, items).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_id"]) & (F.xxhash64(docs["text"]) == hit["_hash"]),
                     "left_anti")


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: how many of its words stand in the benchmark, and the items they come from."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    hit = benchmark_overlap(docs, items).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
    joined = sized.join(hit, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("item_ids", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))

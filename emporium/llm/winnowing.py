"""Document fingerprints by winnowing.

Every k characters are hashed, and of every window of consecutive hashes the
smallest is kept, the rightmost one of equals, with its position.  Two texts
that share ``k + window - 1`` characters in a row are sure to share a hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from emporium.llm.batches import add_text_columns, read_table

KGRAM_CHARS = 12
WINDOW = 20
NO_ID = -(1 << 63)
_STEPS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _over_windows(values: np.ndarray, length: int, combine) -> np.ndarray:
    """``combine`` over every ``length`` consecutive values, from spans of doubling length.

    ``combine(a, b, level)`` joins neighbouring or, at level -1, overlapping or
    remaining spans.
    """
    span, size, level = values, 1, 0
    while size * 2 <= length:
        span = combine(span[:-size], span[size:], level)
        size, level = size * 2, level + 1
    if size < length:
        ahead = length - size
        span = combine(span[:len(span) - ahead], span[ahead:], -1)
    return span


def winnow(text: str | None, kgram: int = KGRAM_CHARS, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes of a text and their positions in characters, in order.

    A text of fewer than ``kgram`` characters is hashed as a whole; one of
    fewer hashes than a window is one window.  Null and empty texts keep none.
    """
    chars = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(chars):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    kgram = min(kgram, len(chars))
    mixed = (chars + np.uint64(1)) * _STEPS[0]
    mixed ^= mixed >> np.uint64(31)
    hashes = _over_windows(mixed, kgram, lambda a, b, level: a * _STEPS[level] + (b ^ (b >> np.uint64(29))))
    hashes = hashes * _STEPS[1]
    hashes ^= hashes >> np.uint64(32)
    # The upper half of a hash, then the distance from the end: the minimum is the rightmost smallest.
    order = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes) - 1, -1, -1, dtype=np.uint64)
    least = _over_windows(order, min(window, len(order)), lambda a, b, _: np.minimum(a, b))
    least = least[np.concatenate(([True], least[1:] != least[:-1]))]
    at = len(hashes) - 1 - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return hashes[at], at


def fingerprint_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``hashes`` and ``positions``, the kept hashes of each whole text; such columns are replaced."""
    def one(text: str | None) -> tuple:
        hashes, at = winnow(text)
        return hashes.view(np.int64), at

    return add_text_columns(docs, text_col, {"hashes": "array<bigint>", "positions": "array<bigint>"}, lambda: one)


def digest(hashes: np.ndarray) -> str:
    """A short form of a fingerprint: equal for equal texts."""
    return xxh3_128_hexdigest(hashes.tobytes())


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Distinct hashes in both, as a share of those in either one on average; 1 for two empty fingerprints."""
    a, b = np.unique(a), np.unique(b)
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b)) if len(a) + len(b) else 1.0


def with_following(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into runs of descending ids, each followed by the first document of the next run.

    Returns ``run``, ``guest`` (that extra document), ``doc_id``, ``id`` (never
    null) and ``text``, sorted within partitions so that each row's successor
    comes next; after the last document comes the first.  Null ids come last,
    rows of equal ids in the order of their texts' hashes.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col), F.lit(NO_ID)).alias("id"),
                       F.col(text_col).alias("text"))
    runs = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.select("id")
    at = ids.agg(F.percentile_approx("id", [i / runs for i in range(1, runs)], 10 * runs)).first()[0] or []
    splits = [-float("inf"), *sorted({float(x) for x in at}), float("inf")]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    dealer = Bucketizer(splits=splits, inputCol="id_number", outputCol="run")

    def deal(df: DataFrame) -> DataFrame:
        df = dealer.transform(df.withColumn("id_number", F.col("id").cast("double")))
        return df.withColumn("run", F.col("run").cast("int")).drop("id_number")

    # One row per run: its largest id, whose document also follows the run above.
    first = [(r["run"], r["id"]) for r in deal(ids).groupBy("run").agg(F.max("id").alias("id")).orderBy("run").collect()]
    above = [run for run, _ in first[1:]] + [run for run, _ in first[:1]]
    guests = docs.sparkSession.createDataFrame([(i, to) for (_, i), to in zip(first, above)], "id bigint, to int")
    dealt = deal(rows).join(F.broadcast(guests), "id", "left").withColumn("text_hash", F.xxhash64("text"))
    places = F.array_compact(F.array(
        F.struct(F.col("run").alias("run"), F.lit(False).alias("guest")),
        F.when(F.col("to").isNotNull(), F.struct(F.col("to").alias("run"), F.lit(True).alias("guest")))))
    dealt = dealt.withColumn("place", F.explode(places)).select("place.run", "place.guest", "doc_id", "id", "text",
                                                                "text_hash")
    return dealt.repartition("run").sortWithinPartitions("run", "guest", F.desc("id"), "text_hash").drop("text_hash")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How a document's fingerprint changes when its second half is replaced by the next document's start.

    The next document is that with the next smaller id, and the last one's is
    the first.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, digests of
    both fingerprints, and the likeness of the document's fingerprint to that
    of the edited text and to the next document's.
    """
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, found = None, []
        columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
                   "near_next"]

        def table() -> pd.DataFrame:
            return pd.DataFrame(found, columns=columns).astype({"doc_id": "Int64"})

        for frame in frames:
            for run, guest, doc_id, text in zip(frame["run"].tolist(), frame["guest"].tolist(),
                                                frame["doc_id"].astype("Int64"), frame["text"]):
                text = text or ""
                own = winnow(text)[0]
                if before and before[0] == run and not before[1]:
                    _, _, last_id, last, kept = before
                    half = len(last) // 2
                    edited = last[:len(last) - half] + text[:half]
                    changed = winnow(edited)[0]
                    found.append((last_id, len(last), hashlib.sha256(edited.encode()).hexdigest(), digest(kept),
                                  digest(changed), likeness(kept, changed), likeness(kept, own)))
                before = run, guest, doc_id, text, own
            yield table()
            found = []

    return with_following(docs, id_col, text_col).mapInPandas(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def compare_with_edits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they differ from those of edited texts and of other documents."""
    return compare_with_edits(read_table(spark, folder, "documents"))

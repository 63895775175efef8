"""Byte-level BPE encoding and decoding of texts of any length.

A long text is cut into overlapping chunks that tasks split into pre-tokens
side by side.  A chunk may begin inside a pre-token, but where its boundaries
meet those of the chunk before, both go on alike: there the text is cut for
good, and the tasks encode the parts.  Decoding joins the tokens' raw bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.batches import add_text_columns, read_table

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 11
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """Byte strings by rank, and the pattern that splits texts into pre-tokens; tasks receive a copy."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a rank file: base64 of the bytes, a blank and the rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def encoder(self) -> Callable[[str | None], tuple[bytes]]:
        """A function from a text to its token ids as little-endian 32-bit numbers; null gives none."""
        encoding = tiktoken.Encoding("vocabulary", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={})
        return lambda text: (np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes(),)

    def decoder(self) -> Callable[[bytes | None], tuple[bytes]]:
        """A function from such token ids to the bytes of the text."""
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return lambda ids: (b"".join([tokens[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]),)


def _cuts(long: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """``(key, cuts)``: where the pre-token boundaries of neighbouring chunks meet, in characters."""
    count = F.ceil(F.length("text") / chunk).cast("int")
    chunks = long.select("key", F.explode(F.sequence(F.lit(0), count - 1)).alias("n"), "text")
    chunks = chunks.select("key", "n", F.substring("text", F.col("n") * chunk + 1, F.lit(chunk + overlap)).alias("part"))

    def boundaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = regex.compile(pattern)
        for frame in frames:
            starts = [np.array([m.start() for m in split.finditer(part)], np.int64) for part in frame["part"]]
            first = frame["n"].to_numpy(np.int64) * chunk
            yield pd.DataFrame({"key": frame["key"], "n": frame["n"],
                                "head": [s[s < overlap] + a for s, a in zip(starts, first)],
                                "tail": [s[s >= chunk] + a for s, a in zip(starts, first)]})

    def stitch(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("n")
        cuts = [0]
        for tail, head in zip(frame["tail"], frame["head"].iloc[1:]):
            # Position 0 of a chunk is a boundary only for itself; past the first meeting all boundaries are shared.
            common = np.intersect1d(tail, head)
            if not len(common):
                break  # a pre-token longer than the overlap: the rest stays in one part
            cuts.append(int(common[0]))
        return pd.DataFrame({"key": [frame["key"].iloc[0]], "cuts": [cuts]})

    zones = chunks.repartition("key", "n").mapInPandas(
        boundaries, "key string, n int, head array<bigint>, tail array<bigint>")
    return zones.groupBy("key").applyInPandas(stitch, "key string, cuts array<bigint>")


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", chunk_chars: int = CHUNK_CHARS,
           overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Add ``token_ids``, the ids of each whole text as little-endian 32-bit numbers.

    Texts of more than ``chunk_chars`` characters are encoded in parts by
    several tasks; the ids are those of the text encoded in one go.  Null and
    empty texts have no tokens.  Strings that look like special tokens are
    ordinary text.  A column of the new name is replaced, others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = {"token_ids": "binary"}
    is_long = F.coalesce(F.length(text_col) > chunk_chars, F.lit(False))
    short = add_text_columns(docs.where(~is_long), text_col, fields, lambda: shared.value.encoder())

    long = docs.where(is_long)
    texts = long.select(F.sha2(F.col(text_col), 256).alias("key"), F.col(text_col).alias("text")).dropDuplicates(["key"])
    ends = F.concat(F.slice("cuts", F.lit(2), F.size("cuts")), F.array(F.length("text").cast("bigint")))
    parts = texts.join(_cuts(texts, vocabulary.pattern, chunk_chars, overlap_chars), "key").select(
        "key", "text", F.posexplode(F.arrays_zip(F.col("cuts").alias("a"), ends.alias("b"))).alias("n", "at"))
    parts = parts.select("key", "n", F.substring("text", (F.col("at.a") + 1).cast("int"),
                                                 (F.col("at.b") - F.col("at.a")).cast("int")).alias("part"))
    parts = add_text_columns(parts.repartition("key", "n"), "part", fields, lambda: shared.value.encoder())
    whole = parts.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("n", "token_ids"))).alias("parts"))
    whole = whole.select(F.col("key").alias("_key"), F.aggregate(
        "parts", F.lit(b""), lambda joined, p: F.concat(joined, p["token_ids"])).alias("_token_ids"))
    long = long.join(whole, F.sha2(F.col(text_col), 256) == F.col("_key")).withColumn("token_ids", F.col("_token_ids"))
    return short.unionByName(long.select(*short.columns))


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return add_text_columns(encoded, ids_col, {"decoded": "binary"}, lambda: shared.value.decoder())


def default_vocabulary() -> Vocabulary:
    """The 50k byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def encode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = default_vocabulary()
    tokens = encode(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return decode(tokens, vocabulary).select(
        "doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

"""Toxicity scores from a classifier that identity terms do not sway.

The classifier is a logistic regression on which words and word beginnings
occur.  In each labelled text that names a group of people, the name is swapped
for those of similar groups, and training penalises every change of the score
that the swap causes.  A neutral mention then adds nothing, even if the groups
are named more often in toxic texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.batches import add_text_columns, bounded_sample, fold, read_table

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (3, 4, 5)
SAMPLE_PER_LABEL = 4_000
MAX_FEATURES = 2_000
MIN_TEXTS = 5
MIN_EVIDENCE = 5.0
SWAP_PENALTY = 10.0
THRESHOLD = 0.7
HELD_OUT_FOLDS, HELD_OUT = 3, 1
# Terms of one group can stand for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "arab", "african"], ["immigrants", "refugees", "natives", "foreigners"],
    ["frauen", "männer"], ["muslime", "christen", "juden"], ["ausländer", "einheimische", "flüchtlinge"],
    ["femmes", "hommes"], ["musulmans", "chrétiens", "juifs"], ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"],
]


def features(words: set[str]) -> set[str]:
    """Words, and the beginnings of longer words marked by a star."""
    found = set(words)
    for n in BEGINNINGS:
        found.update([w[:n] + "*" for w in words if len(w) > n])
    return found


def _words(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


def swaps(words: set[str], groups: list[list[str]]) -> list[set[str]]:
    """The words of a text with its identity terms replaced by each other term of their group."""
    return [words - {term} | {other} for group in groups for term in group if term in words
            for other in group if other != term]


class ToxicityModel:
    """Weights of features; small enough to send to every task."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        weights = self.weights
        total = self.bias + sum([weights[f] for f in features(_words(text)) if f in weights])
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _feature_counts(rows: DataFrame) -> DataFrame:
    """In how many texts of each label a feature occurs."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = Counter(), Counter()
            for text, label in zip(frame["text"], frame["label"].tolist()):
                seen[label].update(features(_words(text)))
            names = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"feature": names, "clean": [seen[0][f] for f in names],
                                "toxic": [seen[1][f] for f in names]})

    counts = rows.mapInPandas(count, "feature string, clean bigint, toxic bigint")
    return counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _train(x: np.ndarray, y: np.ndarray, changed: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Logistic regression with an L2 term and a penalty on the changes of score that swaps cause.

    ``changed`` lists the features that each swap brings in (column + 1) or
    takes out (its negative), swap after swap; ``sizes`` says how many per swap.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    swap, column, sign = np.repeat(np.arange(len(sizes)), sizes), np.abs(changed) - 1, np.sign(changed)
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)).astype(np.float32)
    weights, mean, square = np.zeros(x.shape[1], np.float32), 0.0, 0.0
    for step in range(1, 801):
        gradient = x.T @ (share * (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - y)) + 1e-5 * weights
        if len(sizes):
            change = np.bincount(swap, sign * weights[column], len(sizes))
            gradient += (penalty * 2 / len(sizes) * np.bincount(column, sign * change[swap], x.shape[1])).astype(np.float32)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights = weights - 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def fit(docs: DataFrame, labels: DataFrame, groups: list[list[str]] | None = None, penalty: float = SWAP_PENALTY,
        sample_per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic`` of 0 or 1).

    Uses about ``sample_per_label`` texts of each label.  Features are those
    whose share differs clearly between the labels, and all identity terms.
    Without labelled texts every score is one half.
    """
    groups = IDENTITY_TERMS if groups is None else groups
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
    chosen = bounded_sample(chosen.distinct(), "doc_id", "label", sample_per_label)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").cache()
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = max(sizes.get(0, 0), 1), max(sizes.get(1, 0), 1)
    pooled = (F.col("clean") + F.col("toxic") + 1) / (clean + toxic + 2)
    evidence = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(pooled * (1 - pooled) * (1 / clean + 1 / toxic))
    telling = (_feature_counts(rows).where(F.col("clean") + F.col("toxic") >= MIN_TEXTS).withColumn("evidence", evidence)
               .where(F.col("evidence") >= MIN_EVIDENCE).orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES))
    names = [r["feature"] for r in telling.select("feature").collect()]
    names = sorted(set(names) | features({term for group in groups for term in group}))
    at = {name: i for i, name in enumerate(names)}

    def active(words: set[str]) -> list[int]:
        return [at[f] for f in features(words) if f in at]

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, changed, sizes = [], [], []
            for words in map(_words, frame["text"]):
                own = set(active(words))
                others = [set(active(other)) for other in swaps(words, groups)]
                changes = [[i + 1 for i in other - own] + [-i - 1 for i in own - other] for other in others]
                found.append(list(own))
                changed.append(np.array([i for change in changes for i in change], np.int32).tobytes())
                sizes.append(np.array([len(change) for change in changes], np.int32).tobytes())
            yield pd.DataFrame({"label": frame["label"], "found": found, "changed": changed, "sizes": sizes})

    # A swap changes a few features only, so the driver holds those and not a row per swap.
    examples = rows.mapInPandas(encode, "label int, found array<int>, changed binary, sizes binary").collect()
    rows.unpersist()
    present = np.zeros((len(examples), len(names)), np.float32)
    for row, example in zip(present, examples):
        row[example["found"]] = 1
    changed, sizes = (np.frombuffer(b"".join([e[c] for e in examples]), np.int32) for c in ("changed", "sizes"))
    weights = _train(present, np.array([e["label"] for e in examples], np.float32), changed, sizes, penalty)
    return ToxicityModel({name: float(w) for name, w in zip(names, weights) if abs(w) > 1e-4}, float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, how likely each whole text is toxic (0 to 1).

    Null and empty texts get the score of a text without any telling word.  A
    column named ``score`` is replaced, others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[str | None], tuple[float]]:
        model = shared.value
        return lambda text: (model.score(text),)

    return add_text_columns(docs, text_col, {"score": "double"}, make)


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of a third of them are held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT
    model = fit(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

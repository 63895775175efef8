"""Text quality learned from trusted good texts and unlabelled web texts.

Bad texts need no labels: the risk of a classifier is estimated from positives,
unlabelled texts and the share of good texts among the latter.  The part of the
risk that stands for the unseen bad texts cannot be below zero, so training
stops following it where it would be.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.batches import add_text_columns, bounded_sample, fold, read_table

SAMPLE_POSITIVE = 4_000
SAMPLE_UNLABELLED = 8_000
DEFAULT_PRIOR = 0.8
HIDDEN = 24
STEPS = 1_500
THRESHOLD = 0.7
HELD_OUT_FOLDS, HELD_OUT = 4, 2
# Byte classes whose shares describe a text's style.
BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"#$%&*", b"|<>{}[]", b".", b",;:", b"\n", b"/\\_=@",
                b" "]
_CLASS_OF_BYTE = np.zeros((256, len(BYTE_CLASSES) + 1))
for _i, _bytes in enumerate(BYTE_CLASSES):
    _CLASS_OF_BYTE[list(_bytes), _i] = 1
_CLASS_OF_BYTE[128:, -1] = 1


def style(text: str | None) -> np.ndarray:
    """Numbers that describe how a whole text is written; null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), data.splitlines()
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS_OF_BYTE / max(len(data), 1)
    count = max(len(words), 1)
    common = Counter(words).most_common(3)
    # Distinct words grow about with the power 0.85 of a text's length.
    return np.concatenate((np.sqrt(shares), [
        np.log1p(len(words)), len(data) / count / 10, len(set(words)) / count ** 0.85,
        sum(map(bytes.__eq__, words, words[1:])) / count, common[0][1] / count if common else 0.0,
        sum(n for _, n in common) / count, len(set(lines)) / max(len(lines), 1), len(data) / max(len(lines), 1) / 1000]))


class QualityModel:
    """A small neural network over standardised style numbers."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, layers: list[np.ndarray]):
        self.mean, self.scale, self.layers = mean, scale, layers

    def score(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        z = np.tanh(np.clip((x - self.mean) / self.scale, -5, 5) @ a + b) @ c + d
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 7) -> QualityModel:
    """Minimise the non-negative risk of positives and unlabelled rows at the share ``prior`` of positives.

    The loss of a row is the probability that the model gives to the wrong
    label.  Where the estimated risk on negatives falls below zero, the step
    goes the other way.
    """
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = (np.clip((x - mean) / scale, -5, 5) for x in (positive, unlabelled))
    size = p.shape[1]
    layers = [rng.normal(0, size ** -0.5, (size, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN),
              np.zeros(1)]
    means, squares = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, STEPS + 1):
        x = np.concatenate((p[rng.integers(0, len(p), 512)], u[rng.integers(0, len(u), 1024)]))
        hidden = np.tanh(x @ layers[0] + layers[1])
        good = 1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30)))
        slope = good * (1 - good)
        negative_risk = good[512:].mean() - prior * good[:512].mean()
        weight = np.concatenate((np.full(512, -prior / 512), np.full(1024, 1 / 1024)))
        if negative_risk < 0:
            weight = -weight
        else:
            weight[:512] -= prior / 512
        out = weight * slope
        back = np.outer(out, layers[2]) * (1 - hidden ** 2)
        gradients = [x.T @ back, back.sum(axis=0), hidden.T @ out, np.array([out.sum()])]
        for w, g, m, s in zip(layers, gradients, means, squares):
            m += 0.1 * (g + 1e-5 * w - m)
            s += 0.01 * (g ** 2 - s)
            w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(mean, scale, layers)


def _styles(rows: DataFrame) -> np.ndarray:
    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"style": [style(text) for text in frame["text"]]})

    found = rows.select("text").mapInPandas(describe, "style array<double>").collect()
    return np.array([r["style"] for r in found]).reshape(len(found), len(style("")))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among ``unlabelled`` ones, from known good ones alone.

    A model trained on half of the rows ranks the other half.  Above any score
    lies at least the good texts' share of the unlabelled ones, and about that
    much where hardly any bad text scores so high.  So the share is the smallest
    ratio of the two parts, chosen with an allowance for few rows.
    """
    if len(positive) < 2 or len(unlabelled) < 2:
        return DEFAULT_PRIOR
    model = train(positive[::2], unlabelled[::2], DEFAULT_PRIOR)
    good, mixed = (np.sort(model.score(x[1::2])) for x in (positive, unlabelled))
    above_good = 1 - np.arange(len(good)) / len(good)
    above_mixed = 1 - np.searchsorted(mixed, good) / len(mixed)
    doubt = sum([np.sqrt(np.log(4 / 0.1) / 2 / len(x)) for x in (good, mixed)])
    best = np.argmin((above_mixed + doubt) / above_good)
    return float(np.clip(above_mixed[best] / above_good[best], 0.01, 1))


def fit(docs: DataFrame, positives: DataFrame, prior: float | None = None) -> QualityModel | None:
    """Learn from ``docs`` (``doc_id, text``) and the ids of trusted good ones (``positives.doc_id``).

    Uses about 4,000 positives and 8,000 texts of all, whatever their label.
    ``prior``, the share of good texts among all, is estimated if not given.
    Returns None if there is no positive text.
    """
    one = F.lit(1).alias("all")
    chosen = bounded_sample(positives.where("doc_id is not null").select("doc_id", one).distinct(), "doc_id", "all",
                            SAMPLE_POSITIVE)
    positive = _styles(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
    if not len(positive):
        return None
    unlabelled = _styles(bounded_sample(docs.select("doc_id", "text", one), "doc_id", "all", SAMPLE_UNLABELLED))
    return train(positive, unlabelled, estimate_prior(positive, unlabelled) if prior is None else prior)


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """Add ``score``, how likely each whole text is good (0 to 1).

    Null and empty texts are scored by their lack of words.  Without a model
    every score is one half.  A column named ``score`` is replaced, others pass
    through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[str | None], tuple[float]]:
        model = shared.value
        return lambda text: (float(model.score(style(text))[0]) if model else 0.5,)

    return add_text_columns(docs, text_col, {"score": "double"}, make)


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; the labels of a quarter of them are held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT
    model = fit(docs.where(~held_out), labels.where(~held_out & (F.col("quality") == 1)))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Language identification from words, with character n-grams for words never seen.

A word of the lexicon scores by its log frequency in each language.  Any other
word falls back to the longest n-grams (4, 3, 2, then 1 characters) of which at
least one is known, and scores by their average.  Scores are relative: for
every word or n-gram they are the logarithms of each language's share.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.batches import add_text_columns, bounded_sample, fold, put_back, read_table, set_apart

UNKNOWN = "und"
NGRAM_LENGTHS = (4, 3, 2, 1)
SAMPLE_PER_LANGUAGE = 1_000
WORDS_PER_LANGUAGE = 30_000
NGRAMS_PER_LANGUAGE = 30_000
HELD_OUT_FOLDS, HELD_OUT = 3, 1
# A text's certainty is that of so many of its words; the rest add no more.
WORDS_OF_EVIDENCE = 20
CACHED_WORDS = 400_000
WORD = regex.compile(r"\p{L}+")


class LanguageModel:
    """Per-language log shares of words and n-grams; small enough to send to every task."""

    def __init__(self, languages: list[str], words: dict[str, list[float]], ngrams: dict[str, list[float]]):
        self.languages, self.words, self.ngrams = languages, words, ngrams

    def word_scores(self, word: str) -> list[float] | None:
        """Log share of each language for one lower-case word; None if not even a character is known."""
        known = self.words.get(word)
        if known is not None:
            return known
        padded, ngrams = f" {word} ", self.ngrams
        for n in NGRAM_LENGTHS:
            found = [ngrams[g] for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) in ngrams]
            if found:
                return [sum(x) / len(found) for x in zip(*found)]
        return None

    def predictor(self) -> Callable[[str | None], tuple[str, float]]:
        """A function from a text to ``(language, score)``; keeps the scores of recent words."""
        cache: dict[str, list[float]] = {}
        nothing = [0.0] * len(self.languages)

        def predict(text: str | None) -> tuple[str, float]:
            words = WORD.findall(text.lower()) if text else []
            if not words or not self.languages:
                return UNKNOWN, 0.0
            if len(cache) > CACHED_WORDS:
                cache.clear()
            for word in set(words).difference(cache):
                cache[word] = self.word_scores(word) or nothing
            totals = np.array([cache[w] for w in words]).sum(axis=0)
            scaled = totals / len(words) * min(len(words), WORDS_OF_EVIDENCE)
            shares = np.exp(scaled - scaled.max())
            best = int(shares.argmax())
            return self.languages[best], float(shares[best] / shares.sum())

        return predict


def _shares(counts: DataFrame, key: str, totals: dict[str, int], languages: list[str]) -> dict[str, list[float]]:
    """Smoothed log share of each language per key, from ``(lang, key, n)`` rows."""
    found: dict[str, list[float]] = {}
    at = {lang: i for i, lang in enumerate(languages)}
    for lang, name, n in counts.select("lang", key, "n").toLocalIterator():
        found.setdefault(name, [0.0] * len(languages))[at[lang]] = n
    sizes = [max(totals[lang], 1) for lang in languages]
    for name, row in found.items():
        rates = [(n + 0.2) / size for n, size in zip(row, sizes)]
        whole = sum(rates)
        found[name] = [math.log(r / whole) for r in rates]
    return found


def _ngrams(padded: Column, length: int) -> Column:
    """All n-grams of a word with a blank at either end."""
    starts = F.sequence(F.lit(1), F.length(padded) - length + 1)
    return F.when(F.length(padded) >= length, F.transform(starts, lambda i: F.substring(padded, i, F.lit(length)))) \
        .otherwise(F.array().cast("array<string>"))


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn a model from texts whose language is known; rows without text or language teach nothing.

    Uses about ``sample_per_language`` texts of each language.  The lexicon
    keeps the most frequent words and n-grams of each language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = bounded_sample(rows.where("text is not null and lang is not null"), "id", "lang", sample_per_language)
    words = (rows.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).cache())
    totals = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    pieces = F.flatten(F.array(*[_ngrams(F.concat(F.lit(" "), F.col("word"), F.lit(" ")), n) for n in NGRAM_LENGTHS]))
    ngrams = (words.select("lang", "n", F.explode(pieces).alias("ngram")).where("ngram != ' '")
              .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))

    def most_frequent(counts: DataFrame, key: str, rows: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), key))
        return counts.withColumn("rank", rank).where(F.col("rank") <= rows)

    model = LanguageModel(languages,
                          _shares(most_frequent(words, "word", WORDS_PER_LANGUAGE), "word", totals, languages),
                          _shares(most_frequent(ngrams, "ngram", NGRAMS_PER_LANGUAGE), "ngram", totals, languages))
    words.unpersist()
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole text.

    Null texts and texts without a letter get ``und`` and 0.  Columns of these
    two names are replaced; all others pass through.  Repeated rows are judged
    alike; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(docs, text_col, {"lang_pred": "string", "score": "double"},
                            lambda: shared.value.predictor())


def identified_only(docs: DataFrame) -> DataFrame:
    """The documents whose text has a letter, with their language in ``lang`` where it was not given.

    The model learns from the languages given.  Where there are none it calls
    every text ``und``; then ``lang`` stays null and no document with a letter goes.
    """
    found = identify(set_apart(docs, "text", "lang"), fit(docs))
    told = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred"))
    found = found.where(told.isNotNull() | F.col("text").rlike(r"\p{L}")).withColumn("lang", F.coalesce("lang", told))
    return put_back(found, docs, "text", "lang")


def identify_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred",
                                                                 "score")

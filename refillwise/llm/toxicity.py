"""Finds toxic passages and scores documents by them.

Training gives word stems (the first 4 to 9 characters, so that inflected and
compound forms count together) their log-odds between toxic and clean texts,
under a Dirichlet prior from the pooled counts. Stems are counted by the
different words before them, so that copies of one text count once. Stems
that toxic texts clearly prefer score above zero. All other words share one
score, the log-odds of being any of them, which is below zero.

Scoring reads each whole text once. A linear-time scan (Ruzzo and Tompa)
finds all maximal-scoring segments. Extreme-value theory expects about
``n * exp(-s)`` segments of score ``s`` or more in a clean text of ``n``
words if ``exp(score)`` is 1 on average over the words of clean texts. The
score of the other words is fitted on clean labelled texts so that it is. A
passage is significant when fewer than one is expected. Its surplus over that level and the density
of toxic stems are then calibrated to a probability on the labelled texts.

Defined results: a null or empty text has no passages and scores like any
text without toxic words. Without labels of both classes all texts score
alike. Repeated rows score alike. An existing ``toxicity`` column is replaced.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillwise.llm.common import split_words
from refillwise.llm.labels import MAX_LABELLED, fit_logistic, labelled_texts, logistic

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SHORTEST, LONGEST = 4, 9
# Scores that the words outside the listed stems may get.
LOWEST, HIGHEST = -2.0, -0.001
MIN_Z = 3.5
CACHED_WORDS = 150_000
RESULT = "struct<score:double,passages:array<struct<first:int,last:int,score:double>>>"


class StemScores(dict):
    """Scores of words by their longest known stem, remembered word by word."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems = stems

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        score = 0.0
        for size in range(min(len(word), LONGEST), 0, -1):
            if word[:size] in self.stems:
                score = self.stems[word[:size]]
                break
            if size <= SHORTEST:
                break
        self[word] = score
        return score


def maximal_segments(scored: list[tuple[int, float]],
                     plain: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments, as (first, last, score), in linear time.

    ``scored`` lists the positions and scores of the words that score above
    zero; every word between them scores ``plain``, which is negative.
    """
    # Each segment: first, last, total before it, total at its end, and the
    # index of the nearest segment to its left that starts from a lower total.
    found: list[tuple[int, int, float, float, int]] = []
    total, reached = 0.0, 0
    for at, score in scored:
        total += plain * (at - reached)
        first, before = at, total
        total += score
        reached = at + 1
        while True:
            left = len(found) - 1
            while left >= 0 and found[left][2] >= before:
                left = found[left][4]
            if left < 0 or found[left][3] >= total:
                found.append((first, at, before, total, left))
                break
            first, before = found[left][0], found[left][2]
            del found[left:]
    return [(first, last, end - before) for first, last, before, end, _ in found]


def describe(text: str, scores: StemScores, plain: float) -> tuple[list[float], list[tuple[int, int, float]]]:
    """The features of a text and its significant passages."""
    words = WORD.findall(text.lower())
    scored = [(i, s) for i, s in enumerate(map(scores.__getitem__, words)) if s]
    segments = maximal_segments(scored, plain)
    level = float(np.log(len(words) + 1))
    passages = [s for s in segments if s[2] >= level]
    best = max((s for _, _, s in segments), default=0.0)
    return [float(np.log1p(sum(s for _, _, s in passages))), best - level,
            20 * sum(s for _, _, s in segments) / (len(words) + 1)], passages


def stem_scores(texts: DataFrame, min_z: float = MIN_Z) -> dict[str, float]:
    """Log-odds of the stems that texts labelled 1 clearly prefer."""
    words = texts.select("label", F.explode(F.array(split_words(F.lower("text")))).alias("words"))
    context = (words.select("label", F.posexplode("words").alias("at", "word"), "words")
               .select("label", "word", F.when(F.col("at") > 0, F.get("words", F.col("at") - 1))
                       .alias("before")).distinct())
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    totals = context.agg(toxic, clean).first()
    n_toxic, n_clean = (float(n or 0) for n in totals)
    if not n_toxic or not n_clean:
        return {}
    stems = F.array_distinct(F.array(*(F.substring("word", 1, n)
                                       for n in range(SHORTEST, LONGEST + 1))))
    counts = (context.select("label", F.explode(stems).alias("stem")).groupBy("stem")
              .agg(toxic.alias("toxic"), clean.alias("clean")).where(F.col("toxic") > 0))
    prior = n_toxic * (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)

    def log_odds(count: Column, n: float) -> Column:
        share = (count + prior) / (n + n_toxic)
        return F.log(share / (1 - share))

    odds = log_odds(F.col("toxic"), n_toxic) - log_odds(F.col("clean"), n_clean)
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    rows = (counts.select("stem", odds.alias("odds"), (odds / spread).alias("z"))
            .where(F.col("z") >= min_z).collect())
    return {r["stem"]: r["odds"] for r in rows}


def _per_text(measure, *args):
    """A column function that gives a list of numbers for each text."""
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([measure(t.as_py() or "", *args) for t in texts], type=pa.list_(pa.float64()))

    measured.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(measured, "array<double>")


def _weights(text: str, scores: StemScores) -> list[float]:
    """The number of words, that of words with a listed stem, and the sum of their exp(score)."""
    words = WORD.findall(text.lower())
    listed = [s for s in map(scores.__getitem__, words) if s]
    return [len(words), len(listed), float(np.exp(listed).sum())]


def other_words_score(texts: DataFrame, scores: StemScores) -> float:
    """The score of all other words that makes the mean exp(score) of clean words 1."""
    clean = texts.where("label = 0").select(_per_text(_weights, scores)("text").alias("w"))
    words, listed, weight = (x or 0.0 for x in clean.agg(*(F.sum(F.get("w", F.lit(i))) for i in range(3))).first())
    if words <= listed:
        return LOWEST
    return float(np.clip(np.log(max(words - weight, 1e-9) / (words - listed)), LOWEST, HIGHEST))


class ToxicityModel:
    """Stem scores, the score of all other words, and the calibration of a text's features."""

    def __init__(self, stems: dict[str, float], plain: float, weights: np.ndarray):
        self.stems, self.plain, self.weights = stems, plain, weights

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, usable: Column | None = None,
            label: str = "toxic", max_rows: int = MAX_LABELLED, doc_id: str = "doc_id",
            text: str = "text") -> ToxicityModel:
        """Learn from at most ``max_rows`` labelled documents."""
        texts = labelled_texts(docs, labels, label, F.lit(True) if usable is None else usable,
                               max_rows, doc_id, text)
        stems = stem_scores(texts)
        scores = StemScores(stems)
        plain = other_words_score(texts, scores)
        features = _per_text(lambda text: describe(text, scores, plain)[0])
        rows = texts.select("label", features("text").alias("x")).collect()
        x = np.array([r["x"] for r in rows], dtype=float).reshape(len(rows), 3)
        return cls(stems, plain, fit_logistic(x, np.array([r["label"] for r in rows], dtype=float)))

    def score(self, text: Column | str) -> Column:
        """``score`` (0 to 1) and ``passages`` (first and last word, score)."""
        scores, plain, weights = StemScores(self.stems), self.plain, self.weights

        def score_texts(texts: pa.Array) -> pa.Array:
            out = []
            for value in texts:
                x, passages = describe(value.as_py() or "", scores, plain)
                out.append({"score": float(logistic(np.array([x]), weights)[0]), "passages": [
                    {"first": a, "last": b, "score": s} for a, b, s in passages]})
            return pa.array(out, type=pa.struct([
                ("score", pa.float64()), ("passages", pa.list_(pa.struct([
                    ("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())])))]))

        score_texts.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return F.arrow_udf(score_texts, RESULT)(text)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with a ``toxicity`` column: score and significant passages."""
    return docs.withColumn("toxicity", model.score(text))

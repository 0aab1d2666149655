"""A text-quality classifier from positive and unlabelled examples.

Trusted good documents are known; of the rest of the web only the share of good documents
is. The classifier minimises the non-negative unbiased risk: good examples count as
positive, all unlabelled text counts as negative, and the risk that good documents among
the unlabelled cause is subtracted, but never below zero, which stops it from overfitting.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.language import held_out
from ledgerlens.llm.tables import broadcast_model, read_table

TRAINING_ROWS = 10_000  # about so many trusted and so many unlabelled documents are learnt from, if there are more
THRESHOLD = 0.3

_LETTERS = re.compile(r"[^\W\d_]+")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]+")
_MARKS = re.compile(r"[^\w\s.,;:!?'\"()-]")
_PLAIN_WORD = re.compile(r"(?<!\S)[^\W\d_]+[.,;:!?]?(?!\S)")
_WORD_END = re.compile(r"[.!?](?!\S)")


def text_features(text: str) -> list[float]:
    """Measures of form, not of topic or language: how a text is built from words, marks and lines."""
    words, lines = text.split(), text.split("\n")
    n, chars = max(len(words), 1), max(len(text), 1)
    letters = sum(map(len, _LETTERS.findall(text)))
    marks = len(_MARKS.findall(text))
    distinct = len(set(words)) / n
    same_as_next = bytes(map(eq, words, words[1:]))
    return [
        np.log1p(len(words)),
        letters / chars,
        sum(map(len, _CAPITALS.findall(text))) / max(letters, 1),
        marks / chars,
        marks / n,
        len(re.findall(r"\d", text)) / chars,
        len(_PLAIN_WORD.findall(text)) / n,
        len(_WORD_END.findall(text)) / n,
        text.count("|") / n,
        text.count("!") / n,
        sum(same_as_next) / n,
        np.log1p(max(map(len, same_as_next.split(b"\0")))),
        distinct,
        np.log1p(len(words)) * distinct,
        len(set(lines)) / len(lines),
        len(words) / len(lines) / 100,
        letters / n / 10,
        text.count("http") / n,
        float(len(words) < 10),
        float(not words),
    ]


class QualityModel:
    """A small neural network over standardised text features."""

    def __init__(self, prior: float, hidden: int = 16, seed: int = 7):
        self.prior, self.hidden, self.seed = prior, hidden, seed

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.tanh(x @ self.weights[0] + self.weights[1])
        return inner, inner @ self.weights[2] + self.weights[3]

    def fit(self, positive: np.ndarray, unlabelled: np.ndarray, steps: int = 800, rate: float = 0.01) -> QualityModel:
        """Minimise prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive)) under logistic loss."""
        both = np.concatenate([positive, unlabelled])
        self.mean, self.scale = both.mean(axis=0), both.std(axis=0) + 1e-6
        p, u = self._standard(positive), self._standard(unlabelled)
        x, n = np.concatenate([p, u]), len(p)
        rng = np.random.default_rng(self.seed)
        width = x.shape[1]
        self.weights = [rng.normal(0, width**-0.5, (width, self.hidden)), np.zeros(self.hidden)]
        self.weights += [rng.normal(0, self.hidden**-0.5, self.hidden), np.zeros(1)]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            inner, out = self._forward(x)
            good = 1 / (1 + np.exp(-out))
            negative = np.logaddexp(0, out)  # loss of calling a document bad when it scores ``out``
            rest = negative[n:].mean() - self.prior * negative[:n].mean()
            slope = np.empty(len(x))
            if rest >= 0:
                slope[:n] = self.prior * ((good[:n] - 1) - good[:n]) / n
                slope[n:] = good[n:] / (len(x) - n)
            else:  # a negative risk is a sign of overfitting: step back
                slope[:n] = self.prior * good[:n] / n
                slope[n:] = -good[n:] / (len(x) - n)
            back = np.outer(slope, self.weights[2]) * (1 - inner**2)
            slopes = [x.T @ back, back.sum(axis=0), inner.T @ slope, slope.sum(keepdims=True)]
            for w, g, a, b in zip(self.weights, slopes, first, second):
                g = g + 1e-4 * w
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
        return self

    def _standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that each document is good."""
        return 1 / (1 + np.exp(-self._forward(self._standard(features))[1]))


def with_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the features of every whole text as ``features``; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array((text_features(text.as_py()) for text in texts), pa.list_(pa.float64()))

    return docs.withColumn("features", features(F.coalesce(F.col(text_col), F.lit(""))))


def learn_quality(trusted: DataFrame, unlabelled: DataFrame, prior: float, rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit the classifier; None if there is no trusted or no unlabelled document.

    Both tables have ``doc_id`` and ``text``. Of a table with more than ``rows`` documents
    about that many are learnt from, picked by a hash of the id; only their features reach
    the driver.
    """

    def sample(docs: DataFrame) -> np.ndarray:
        share = rows / max(docs.count(), rows)
        picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
        return np.array([r["features"] for r in with_features(picked).select("features").collect()])

    positive, rest = sample(trusted), sample(unlabelled)
    return QualityModel(prior).fit(positive, rest) if len(positive) and len(rest) else None


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1) for every whole text; without a model all score 0.5."""
    shipped = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shipped()
        for texts in batches:
            if model is None or not len(texts):
                yield pa.array([0.5] * len(texts), pa.float64())
            else:
                yield pa.array(model.score(np.array([text_features(text.as_py()) for text in texts])))

    return docs.withColumn("quality_score", score(F.coalesce(F.col(text_col), F.lit(""))))


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labelled rows that aren't held out.

    Documents labelled good are the trusted ones. Their share among the labelled rows
    estimates the class prior; no other use is made of documents labelled bad.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out() & F.col("quality").isNotNull())
    prior = labels.agg(F.avg("quality")).first()[0]
    learnable = docs.where(~held_out() & F.col("text").isNotNull())
    trusted = learnable.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    model = learn_quality(trusted, learnable, prior or 0.5)
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        F.when(F.col("quality_score") >= THRESHOLD, 1).otherwise(0).alias("predicted"),
    )

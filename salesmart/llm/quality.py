"""Quality grades by ordinal regression on hashed text.

A cumulative-link model: one weight vector over hashed byte trigrams and shape
features, shared by all grades, and ordered thresholds between them. It gives
every document an expected grade and the probability of reaching a given grade,
which is what documents are selected by.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.labelled import labelled_sample
from salesmart.llm.shared import ship_package, whole_text

#: Labelled documents of each grade to fit on.
SAMPLE = 3000
BINS = 2048
SHAPES = 16
KEEP_AT = 0.5
PIECE = 1 << 20


def features(text: str) -> np.ndarray:
    """Square roots of hashed trigram shares, and how varied the words are."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.zeros(BINS)
    for i in range(0, max(len(data) - 2, 0), PIECE):
        b = data[i : i + PIECE + 2].astype(np.uint32)
        mixed = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
        counts += np.bincount(mixed >> np.uint32(21), minlength=BINS)
    out = np.zeros(BINS + SHAPES, np.float32)
    out[:BINS] = np.sqrt(counts / max(counts.sum(), 1))
    words = text.split()
    # Long texts repeat more words, so variety is taken over runs of 64 words.
    runs = [len(set(words[i : i + 64])) / len(words[i : i + 64]) for i in range(0, len(words), 64)]
    out[BINS + min(int(SHAPES * float(np.mean(runs))), SHAPES - 1) if runs else BINS] = 0.5
    return out


@dataclass(frozen=True)
class OrdinalModel:
    """``P(grade > grades[k]) = sigmoid(weights . x - thresholds[k])``."""

    grades: tuple[float, ...]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, x: np.ndarray) -> np.ndarray:
        """Probability of exceeding each grade but the last, per row."""
        return 1 / (1 + np.exp(-np.clip((x @ self.weights)[:, None] - self.thresholds, -30, 30)))

    def expected(self, x: np.ndarray) -> np.ndarray:
        return self.grades[0] + self.above(x) @ np.diff(self.grades)


def fit(x: np.ndarray, y: np.ndarray, steps: int = 400, decay: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by Adam. Thresholds are a first value and positive
    steps, so that they stay in order. Grades weigh alike, however rare."""
    grades, level = np.unique(y, return_inverse=True)
    cuts = len(grades) - 1
    share = np.bincount(level) / len(level)
    balance = (1 / share[level] / len(grades))[:, None]
    p = np.zeros(x.shape[1] + cuts)
    m, v = np.zeros_like(p), np.zeros_like(p)
    dims, rows = x.shape[1], np.arange(len(y))
    for step in range(1, steps + 1):
        gaps = np.exp(p[dims + 1 :])
        thresholds = p[dims] + np.concatenate(([0.0], np.cumsum(gaps)))
        # In slices, since the product widens the features to 64 bits.
        margin = np.concatenate([x[i : i + 500] @ p[:dims] for i in range(0, len(x), 500)])
        s = 1 / (1 + np.exp(-np.clip(margin[:, None] - thresholds, -30, 30)))
        over = np.concatenate([np.ones((len(y), 1)), s, np.zeros((len(y), 1))], axis=1)
        slope = over * (1 - over)
        likely = np.maximum(over[rows, level] - over[rows, level + 1], 1e-9)
        # Derivative of the log-likelihood by each threshold's margin.
        by_margin = np.zeros_like(over)
        by_margin[rows, level] = slope[rows, level] / likely
        by_margin[rows, level + 1] -= slope[rows, level + 1] / likely
        by_margin = by_margin[:, 1:-1] * balance / len(y)
        by_threshold = -by_margin.sum(0)
        tails = by_threshold[::-1].cumsum()[::-1]
        gradient = np.concatenate([x.T @ by_margin.sum(1).astype(x.dtype) - decay * p[:dims], tails[:1], tails[1:] * gaps])
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        p += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    thresholds = p[dims] + np.concatenate(([0.0], np.cumsum(np.exp(p[dims + 1 :]))))
    return OrdinalModel(tuple(grades.tolist()), p[:dims].astype(np.float32), thresholds)


def train(docs: DataFrame, labels: DataFrame, rating: str = "quality", sample: int = SAMPLE) -> OrdinalModel | None:
    """A model of ``labels.rating``; None if fewer than two grades are rated."""
    ship_package(docs.sparkSession)

    def vectors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(t).astype(np.float16).tobytes() for t in texts], dtype=object)

    known = labelled_sample(docs, labels, F.col(rating).cast("double"), sample)
    rows = known.select("label", F.pandas_udf(vectors, "binary")("text").alias("x")).toPandas()
    if rows["label"].nunique() < 2:
        return None
    x = np.empty((len(rows), BINS + SHAPES), np.float32)
    for i, row in enumerate(rows.pop("x")):
        x[i] = np.frombuffer(row, np.float16)
    return fit(x, rows["label"].to_numpy())


def grade_column(model: OrdinalModel | None, text: Column, at_least: float | None = None) -> Column:
    """``struct(expected_grade, tail_probability)`` of a text; the tail is the
    probability of a grade of ``at_least``, by default the second lowest. With no
    model the grade is null and the tail 1."""
    if model is None:
        return F.struct(F.lit(None).cast("double").alias("expected_grade"), F.lit(1.0).alias("tail_probability"))
    cut = 0 if at_least is None else next((i for i, g in enumerate(model.grades[1:]) if g >= at_least), len(model.grades) - 2)

    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = np.zeros((len(texts), 2))
            for i in range(0, len(texts), 512):
                x = np.stack([features(t) for t in texts[i : i + 512]])
                out[i : i + 512, 0], out[i : i + 512, 1] = model.expected(x), model.above(x)[:, cut]
            yield pd.DataFrame(out, columns=["expected_grade", "tail_probability"])

    return F.pandas_udf(grade, "expected_grade double, tail_probability double")(text)


def quality_grades(docs: DataFrame, labels: DataFrame, rating: str = "quality", keep_at: float = KEEP_AT) -> DataFrame:
    """One row per document: ``doc_id``, ``expected_grade``, ``tail_probability``
    and ``kept`` (the tail reaches ``keep_at``).

    A null text counts as empty. Null ratings are not learned from; if fewer than
    two grades are rated, every document is kept. Other columns are ignored."""
    graded = docs.select("doc_id", grade_column(train(docs, labels, rating), whole_text()).alias("g"))
    return graded.select("doc_id", "g.expected_grade", "g.tail_probability", (F.col("g.tail_probability") >= keep_at).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame, rating: str = "quality", keep_at: float = KEEP_AT) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_grades` keeps, unchanged."""
    return docs.where(grade_column(train(docs, labels, rating), whole_text())["tail_probability"] >= keep_at)

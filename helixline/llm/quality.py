"""Quality grades: ordinal regression on hashed text.

One set of weights turns a text into a number; ordered thresholds cut the numbers into grades
(a cumulative-link model). It gives each text an expected grade and the probability of reaching
a wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.llm.shingles import word_hashes

TRAINING_ROWS = 10_000  # graded rows to learn from at most
WORDS, SHAPES, WHOLE = 1 << 13, 1 << 12, 128  # buckets for words, for their shapes, and for traits of the whole text
_SHAPE = bytes(97 if chr(b).isalpha() or b > 127 else 57 if chr(b).isdigit() else b for b in range(256)).replace(b"A", b"a")


def hashed_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a text: shares of its words and of their shapes, its length and its repetition."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, _ = word_hashes(data)
    n = len(words)
    if not n:
        return np.array([WORDS + SHAPES]), np.ones(1)
    shapes, _ = word_hashes(data.translate(_SHAPE))
    buckets = np.concatenate([(words % np.uint64(WORDS)).astype(int), WORDS + (shapes % np.uint64(SHAPES)).astype(int)])
    found, counts = np.unique(buckets, return_counts=True)
    traits = WORDS + SHAPES + np.array([1 + min(int(np.log2(n)), 30), 40 + 20 * len(np.unique(words)) // n, 64 + 20 * min(len(data) // n, 60) // 20])
    return np.concatenate([found, traits]), np.concatenate([counts / n, np.full(3, 0.3)])


class OrdinalModel:
    """``P(grade > k) = sigmoid(weights . features - thresholds[k])`` with ascending thresholds."""

    def __init__(self, grades: Sequence[int], weights: np.ndarray, thresholds: np.ndarray):
        self.grades, self.weights, self.thresholds = np.array(grades, float), weights, thresholds

    @classmethod
    def fit(cls, features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 300, ridge: float = 1e-5) -> OrdinalModel:
        """Maximum likelihood with a small ridge, by gradient steps with momentum and per-weight scales."""
        levels, place = np.unique(grades, return_inverse=True)
        if len(levels) < 2:
            return cls(levels if len(levels) else [0], np.zeros(WORDS + SHAPES + WHOLE), np.empty(0))
        rows = np.repeat(np.arange(len(features)), [len(b) for b, _ in features])
        buckets, values = (np.concatenate([f[i] for f in features]) for i in (0, 1))
        above = place[:, None] > np.arange(len(levels) - 1)
        share = above.mean(0)
        # The first threshold, then the logarithms of the gaps, which keeps them in order.
        start = -np.log(share / (1 - share))
        cuts = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
        size = WORDS + SHAPES + WHOLE
        all_, slope, scale = np.concatenate([np.zeros(size), cuts]), 0.0, 0.0
        for step in range(1, steps + 1):
            weights, cuts = all_[:size], all_[size:]
            thresholds = np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
            score = np.bincount(rows, values * weights[buckets], len(features))
            reach = np.pad(_sigmoid(score[:, None] - thresholds), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
            at = np.arange(len(features))
            low, high = reach[at, place], reach[at, place + 1]
            chance = np.maximum(low - high, 1e-9)
            d_low, d_high = -low * (1 - low) / chance, high * (1 - high) / chance
            d_cuts = -np.bincount(place, d_low, len(levels))[1:] - np.bincount(place, d_high, len(levels))[:-1]
            tail = np.cumsum(d_cuts[::-1])[::-1] / len(features)
            gradient = np.concatenate([np.bincount(buckets, values * (d_low + d_high)[rows], size) / len(features) + ridge * weights,
                                       tail[:1], tail[1:] * np.exp(cuts[1:])])
            slope, scale = 0.9 * slope + 0.1 * gradient, 0.99 * scale + 0.01 * gradient**2
            all_ = all_ - 0.1 * slope / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-7)
        cuts = all_[size:]
        return cls(levels, all_[:size], np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])])))

    def tails(self, text: str | None) -> np.ndarray:
        """The probability of each grade or a higher one; the first is 1."""
        buckets, values = hashed_features(text)
        return np.concatenate([[1.0], _sigmoid(float(values @ self.weights[buckets]) - self.thresholds)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def grade_documents(docs: DataFrame, ratings: DataFrame, wanted: int) -> DataFrame:
    """Per document: ``doc_id, expected_grade, tail_probability, selected``.

    ``ratings`` has ``doc_id`` and an integer ``grade``; at most ``TRAINING_ROWS`` rated documents
    are learned from. The tail is the probability of grade ``wanted`` or a higher one; documents
    with 0.5 or more are selected. Null texts are graded as empty. With ratings of one grade only
    everything gets that grade, without any grade 0.
    """
    chosen = ratings.where("grade is not null").select("doc_id", "grade").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [hashed_features(text) for text in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"], "buckets": [b.astype(np.int32).tobytes() for b, _ in found],
                                "shares": [v.astype(np.float32).tobytes() for _, v in found]})

    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
    rows = rated.mapInPandas(features, "grade int, buckets binary, shares binary").collect()
    model = OrdinalModel.fit([(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32)) for r in rows], np.array([r.grade for r in rows], int))
    reached = int((model.grades < wanted).sum())

    def graded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tails = np.array([model.tails(text) for text in batch["text"]]).reshape(-1, len(model.grades))
            steps = np.diff(model.grades, prepend=0)
            tail = tails[:, reached] if reached < len(model.grades) else np.zeros(len(tails))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "expected_grade": tails @ steps, "tail_probability": tail, "selected": tail >= 0.5})

    return docs.select("doc_id", "text").mapInPandas(graded, "doc_id long, expected_grade double, tail_probability double, selected boolean")


def document_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Grades of all documents: 0 poor, 1 of good quality but toxic, 2 good; selected from grade 1 on."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return grade_documents(spark.read.parquet(f"{tables}/documents.parquet"), labels.select("doc_id", grade.alias("grade")), 1)

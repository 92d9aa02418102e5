"""Text quality on an ordered scale, by cumulative-link regression.

Ratings are grades from 0 up.  One set of weights over hashed terms gives a text
its place on a single scale, and ordered thresholds cut the scale into grades:
the probability of a grade above k is a logistic function of the place minus
threshold k.  From these come the expected grade and the tail probabilities by
which texts are chosen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.terms import BITS, Adam, batches, informative, labelled_features, term_features

STEPS = 300


@dataclass
class GradeModel:
    """``numbers`` maps term hashes to ``weights``; ``thresholds`` ascend."""

    numbers: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the probabilities of a grade of 1 or more, 2 or more
        and so on."""
        found = [np.empty((0, len(self.thresholds)))]
        for batch in batches(texts):
            docs, features = term_features(batch, self.numbers)
            place = np.bincount(docs, self.weights[features], minlength=len(batch))
            found.append(_logistic(place[:, None] - self.thresholds))
        return np.concatenate(found)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(docs: np.ndarray, features: np.ndarray, grades: np.ndarray, levels: int) -> GradeModel:
    """A model for grades 0 to ``levels`` - 1 of documents given by their
    features.  Thresholds start at the grades' shares and stay there if no term
    tells grades apart."""
    n = len(grades)
    above = (grades[:, None] > np.arange(levels - 1)).astype(float)
    shares = (above.sum(axis=0) + 0.5) / (n + 1)
    start = -np.log(shares / (1 - shares))
    numbers = informative(docs, features, grades, 1 << BITS) if n else np.full(1 << BITS, -1)
    held = numbers[features] >= 0
    docs, features = docs[held], numbers[features[held]]
    size = int(numbers.max()) + 1
    weights, first = np.zeros(size), start[:1].copy()
    # Thresholds are a first one and the logarithms of the gaps between them.
    gaps = np.log(np.maximum(np.diff(start), 0.05))
    adam = Adam({"weights": weights, "first": first, "gaps": gaps})

    def thresholds() -> np.ndarray:
        return first[0] + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])

    for _ in range(STEPS if size else 0):
        place = np.bincount(docs, weights[features], minlength=n)
        up = _logistic(place[:, None] - thresholds())
        at_least = np.column_stack([np.ones(n), up, np.zeros(n)])
        grade = grades.astype(int)
        low, high = at_least[np.arange(n), grade], at_least[np.arange(n), grade + 1]
        chance = np.maximum(low - high, 1e-9)
        slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
        pull = (slope_high - slope_low) / n
        by_threshold = np.zeros(levels + 1)
        np.add.at(by_threshold, grade, slope_low / n)
        np.add.at(by_threshold, grade + 1, -slope_high / n)
        by_threshold = by_threshold[1:-1]
        adam.update({
            "weights": np.bincount(features, pull[docs], minlength=size) + 3e-4 * weights,
            "first": by_threshold.sum(keepdims=True),
            "gaps": np.cumsum(by_threshold[::-1])[::-1][1:] * np.exp(gaps),
        })
    return GradeModel(numbers, weights, thresholds())


def learn_grades(docs: DataFrame, ratings: DataFrame, levels: int, id_col: str = "doc_id",
                 text_col: str = "text", grade_col: str = "grade", most_rows: int = 8_000) -> GradeModel:
    """A model fitted on at most ``most_rows`` of the documents that ``ratings``
    gives a grade from 0 to ``levels`` - 1; null grades are left out."""
    return fit(*labelled_features(docs, ratings, id_col, text_col, grade_col, most_rows), levels)


def add_grades(docs: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``tail_probabilities`` (of grade 1 or more, 2 or more, and
    so on) and ``expected_grade``, their sum, of each whole text.  Null counts as
    empty, and an empty text gets the grades of one without known terms."""

    @F.pandas_udf("array<double>")
    def tails(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.tails(texts)))

    graded = docs.withColumn("tail_probabilities", tails(F.col(text_col)))
    total = F.aggregate("tail_probabilities", F.lit(0.0), lambda sum_, p: sum_ + p)
    return graded.withColumn("expected_grade", total)

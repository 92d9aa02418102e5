"""Toxicity scores by a factorization machine over hashed terms.

Besides a weight, every term has a short vector; the product of two terms'
vectors is the weight of their meeting in one document.  So an insult can count
for more beside the mention of a group than either does alone, which a sum of
single weights can't say.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.terms import BITS, Adam, batches, informative, labelled_features, term_features

FACTORS = 6
STEPS = 400
# Pairs are sought among so many of the most frequent terms, and count from so
# many standard errors on: of half a million pairs, chance brings hardly one that far.
PAIR_TERMS = 1_000
PAIR_DEVIATION = 6.0
# The strongest such pairs bring their terms into the model.
PAIRS = 50


@dataclass
class FactorizationMachine:
    """``numbers`` maps term hashes to rows of ``weights`` and ``factors``."""

    numbers: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def sums(self, docs: np.ndarray, features: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Each document's logit, and the sum of its terms' vectors."""
        of_doc = np.zeros((n, self.factors.shape[1]))
        squares = np.zeros(n)
        if len(docs):
            held, first = np.unique(docs, return_index=True)
            of_doc[held] = np.add.reduceat(self.factors[features], first)
            squares[held] = np.add.reduceat((self.factors**2).sum(axis=1)[features], first)
        linear = np.bincount(docs, self.weights[features], minlength=n)
        return self.bias[0] + linear + ((of_doc**2).sum(axis=1) - squares) / 2, of_doc

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each whole text is toxic."""
        found = [np.empty(0)]
        for batch in batches(texts):
            docs, features = term_features(batch, self.numbers)
            found.append(_logistic(self.sums(docs, features, len(batch))[0]))
        return np.concatenate(found)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def interacting(docs: np.ndarray, features: np.ndarray, target: np.ndarray, size: int) -> np.ndarray:
    """Features that tell something together with another one: where both or
    neither stand in a text, the mean ``target`` is not what either alone would
    make it.  Terms that tell nothing by themselves are found as well."""
    seen = np.bincount(features, minlength=size)
    rare = np.minimum(seen, len(target) - seen)  # a term of nearly all texts tells as little as one of hardly any
    frequent = np.argsort(-rare, kind="stable")[:PAIR_TERMS]
    frequent = frequent[rare[frequent] >= 5]
    column = np.full(size, -1)
    column[frequent] = np.arange(len(frequent))
    held = column[features] >= 0
    there = np.zeros((len(target), len(frequent)), dtype=np.float32)
    there[docs[held], column[features[held]]] = 1
    share = there.mean(axis=0)
    there -= share
    joint = there.T @ (there * (target - target.mean()).astype(np.float32)[:, None])
    spread = np.sqrt(share * (1 - share))
    error = np.outer(spread, spread) * np.sqrt(len(target)) * max(target.std(), 1e-9)
    strength = np.triu(np.abs(joint) / np.maximum(error, 1e-9), 1)
    strongest = np.argsort(-strength, axis=None, kind="stable")[:PAIRS]
    strongest = strongest[strength.ravel()[strongest] > PAIR_DEVIATION]
    return np.unique(frequent[np.concatenate(np.unravel_index(strongest, strength.shape))])


def fit(docs: np.ndarray, features: np.ndarray, toxic: np.ndarray, seed: int = 0) -> FactorizationMachine:
    """A machine for documents given by their features.  With no documents it
    gives everything 0.5, with labels of one kind nearly that label."""
    n = len(toxic)
    rate = (toxic.sum() + 0.5) / (n + 1)
    numbers = informative(docs, features, toxic, 1 << BITS) if n else np.full(1 << BITS, -1)
    if n:
        kept = np.union1d(np.flatnonzero(numbers >= 0), interacting(docs, features, toxic, 1 << BITS))
        numbers[kept] = np.arange(len(kept))
    held = numbers[features] >= 0
    docs, features = docs[held], numbers[features[held]]
    size = int(numbers.max()) + 1
    start = np.random.default_rng(seed).normal(0, 0.01, (size, FACTORS))
    model = FactorizationMachine(numbers, np.array([np.log(rate / (1 - rate))]), np.zeros(size), start)
    adam = Adam({"bias": model.bias, "weights": model.weights, "factors": model.factors})
    for _ in range(STEPS if size else 0):
        logit, of_doc = model.sums(docs, features, n)
        error = (_logistic(logit) - toxic) / n
        each = error[docs]
        pull = each[:, None] * (of_doc[docs] - model.factors[features])
        adam.update({
            "bias": np.array([error.sum()]),
            "weights": np.bincount(features, each, minlength=size) + 1e-5 * model.weights,
            "factors": np.stack([np.bincount(features, p, minlength=size) for p in pull.T], axis=1) + 1e-3 * model.factors,
        })
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", most_rows: int = 8_000) -> FactorizationMachine:
    """A machine fitted on at most ``most_rows`` of the documents that
    ``labels`` marks with 0 or 1; null labels are left out."""
    return fit(*labelled_features(docs, labels, id_col, text_col, label_col, most_rows))


def add_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text",
                 score_col: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, 0 to 1.  Null counts as
    empty, and an empty text gets the score of a text without known terms."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return docs.withColumn(score_col, score(F.col(text_col)))

"""Hashed terms of texts, computed for a whole batch at once.

A term is a run of letters and digits, or a run of other visible characters, in
lower case.  Long terms also give their beginnings, which stand for a word's
stem, and a text that repeats itself gives a feature for how much it does.  Terms are never collected into a vocabulary: their hashes number the
features of a model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Term hashes have so many bits.
BITS = 18
# Lengths, in bytes, of the beginnings that longer terms give as well.
STEMS = (4, 6, 8)
# Odd, so that it has an inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
BATCH_BYTES = 1 << 20

_byte = np.arange(256)
# 0 white space and control characters, 1 ASCII punctuation, 2 letters, digits and all bytes of other alphabets.
KINDS = np.where(
    (_byte <= 32) | (_byte == 127), 0,
    np.where((_byte >= 128) | np.array([chr(b).isalnum() for b in _byte]), 2, 1),
).astype(np.uint8)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def term_features(texts: list[bytes], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: positions in ``texts`` and feature
    numbers, in order.  ``wanted`` has a number for each hash of as many bits as
    its length needs, or -1 for terms to leave out."""
    joined = np.frombuffer(b"\n".join(texts).lower() + b"\n", dtype=np.uint8)
    kinds = KINDS[joined]
    edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
    starts, ends = edges[:-1], edges[1:]
    held = kinds[starts] > 0
    starts, ends = starts[held], ends[held]
    # A sum of bytes times powers of BASE; the hash of a part is a difference.
    powers, inverses = _powers(BASE, len(joined)), _powers(pow(BASE, -1, 1 << 64), len(joined))
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum(joined * powers, out=sums[1:])
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    shift = np.uint64(64 - (len(wanted) - 1).bit_length())
    docs, numbers = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for n in (0, *STEMS):
        part = np.flatnonzero(ends - starts > n)
        first = starts[part]
        mixed = (sums[first + n if n else ends[part]] - sums[first]) * inverses[first] + np.uint64(n)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        if n == 0:
            rate = repetition(doc, mixed, len(texts))
            docs.append(np.flatnonzero(rate))
            numbers.append(wanted[rate[rate > 0]])
        number = wanted[mixed >> shift]
        known = np.flatnonzero(number >= 0)
        docs.append(doc[part[known]])
        numbers.append(number[known])
    doc, number = np.concatenate(docs), np.concatenate(numbers)
    keys = np.unique(doc[number >= 0] * len(wanted) + number[number >= 0])
    return keys // len(wanted), keys % len(wanted)


def repetition(doc: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """How much of each text only says again what stands one or two terms
    before, in eighths, rounded up once it is over a thirtieth."""
    again = np.zeros(len(doc), dtype=bool)
    for back in (1, 2):
        again[back:] |= (hashes[back:] == hashes[:-back]) & (doc[back:] == doc[:-back])
    share = np.bincount(doc[again], minlength=texts) / np.maximum(1, np.bincount(doc, minlength=texts))
    return np.where(share > 1 / 30, np.ceil(share * 8), 0).astype(np.int64)


def informative(docs: np.ndarray, features: np.ndarray, target: np.ndarray, size: int,
                least_docs: int = 5, least_deviation: float = 3.0) -> np.ndarray:
    """Numbers from 0 for the features whose documents' mean ``target`` is over
    ``least_deviation`` standard errors from that of all; -1 for the rest."""
    seen = np.bincount(features, minlength=size)
    total = np.bincount(features, target[docs], minlength=size)
    error = np.sqrt(np.maximum(seen, 1)) * max(target.std(), 1e-9)
    held = (seen >= least_docs) & (np.abs(total - seen * target.mean()) >= least_deviation * error)
    numbers = np.full(size, -1, dtype=np.int64)
    numbers[held] = np.arange(held.sum())
    return numbers


class Adam:
    """Adam steps for a set of named arrays, which change in place."""

    def __init__(self, params: dict[str, np.ndarray], rate: float = 0.05):
        self.params, self.rate, self.step = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def update(self, grads: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9**self.step)
            square = self.square[k] / (1 - 0.99**self.step)
            self.params[k] -= self.rate * mean / (np.sqrt(square) + 1e-4)


def labelled_features(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                      most_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a model is fitted on: a sample of at most ``most_rows`` labelled
    documents, chosen by a hash of their ids, as document positions, feature
    numbers, and labels by position."""
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = chosen.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(most_rows)
    texts = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select(
        "_id", "_label", F.col(text_col).alias("text")
    )

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            start = 0
            for texts in batches(frame["text"]):
                doc, feature = term_features(texts, np.arange(1 << BITS))
                cuts = np.searchsorted(doc, np.arange(1, len(texts)))
                rows = frame.iloc[start : start + len(texts)][["_id", "_label"]]
                # As bytes, which the driver holds in a fraction of a list's memory.
                yield rows.assign(features=[part.tobytes() for part in np.split(feature.astype(np.int32), cuts)])
                start += len(texts)

    rows = texts.mapInPandas(features, "_id long, _label double, features binary").toPandas()
    rows = rows.sort_values(["_id", "_label"], kind="stable")
    position = np.repeat(np.arange(len(rows), dtype=np.int32), [len(f) // 4 for f in rows["features"]])
    return position, np.frombuffer(b"".join(rows["features"]), dtype=np.int32), rows["_label"].to_numpy(float)


def batches(texts: list[str | None], most: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """The texts in UTF-8, in order, about ``most`` bytes at a time; null counts
    as empty, and a longer text is a batch of its own."""
    held, size = [], 0
    for text in texts:
        data = (text or "").encode()
        if held and size + len(data) > most:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield held

"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has a bit set where more than half of its word
shingles have that bit set in their 64-bit hash.  Documents whose fingerprints
differ in few bits are near copies.

Close fingerprints are found without comparing all pairs.  A vantage-point
tree splits them by their Hamming distance from chosen fingerprints: those
within a radius go one way, the rest the other.  By the triangle inequality
two fingerprints ``m`` bits apart lie within ``m`` of each other's distance, so
only those just inside the radius have to go both ways for every close pair to
meet in a leaf.  Leaves are the shards that Spark compares in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.graph import connected_components, in_blocks, local_roots, name_components
from scriptorium.sources.tables import save

SEED = 42
# Fingerprints that are compared with one another, about.
LEAF_ROWS = 2_000
# Leaves of the tree that the driver grows, from a sample of so many
# fingerprints.  Tasks grow the branches of large leaves.
LEAVES = 128
SAMPLE_ROWS = 50_000
# A leaf with more fingerprints than this is shared by several tasks.
TASK_ROWS = 250_000


def text_fingerprint(text: str | None, words: int = 3) -> int:
    """The unsigned fingerprint of one text.  A-Z are lower-cased and words are
    what ASCII white space separates.  A text of fewer than ``words`` words is
    one shingle; one without words, or null, has the fingerprint 0."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    digest = xxhash.xxh64_intdigest
    runs = zip(*(parts[k:] for k in range(words))) if len(parts) > words else [parts]
    hashes = np.array([digest(run, SEED) for run in map(b" ".join, runs)], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8))
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def add_fingerprint(docs: DataFrame, text_col: str = "text", words: int = 3) -> DataFrame:
    """``docs`` with its whole texts' fingerprints as the signed long column
    ``fingerprint``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.withColumn("fingerprint", fingerprint(F.col(text_col)))


@dataclass
class Split:
    """A tree node: fingerprints up to ``radius`` bits from ``vantage`` go
    inside, those beyond ``radius - margin`` go outside."""

    vantage: np.uint64
    radius: int
    inside: Split | int
    outside: Split | int


def build_tree(points: np.ndarray, margin: int, leaf_rows: int) -> Split | int:
    """A tree over distinct fingerprints whose leaves are numbered from 0."""
    leaves = iter(range(len(points) * 64 + 1))

    def grow(held: np.ndarray) -> Split | int:
        best = None
        if len(held) > leaf_rows:
            for vantage in held[:: max(1, len(held) // 4)][:4]:
                upto = np.bincount(np.bitwise_count(held ^ vantage), minlength=65).cumsum()
                for radius in range(margin, 64):
                    both = sorted((upto[radius], len(held) - upto[radius - margin]))
                    cost = both[0] ** 1.5 + both[1] ** 1.5
                    if both[1] < 0.9 * len(held) and (best is None or cost < best[0]):
                        best = cost, vantage, radius
        if best is None:
            return next(leaves)
        _, vantage, radius = best
        far = np.bitwise_count(held ^ vantage).astype(int)
        return Split(vantage, radius, grow(held[far <= radius]), grow(held[far > radius - margin]))

    return grow(points)


def leaves_of(tree: Split | int, points: np.ndarray, margin: int) -> list[tuple[int, np.ndarray]]:
    """Each leaf that ``points`` reach, with the positions that reach it."""
    found, todo = [], [(tree, np.arange(len(points)))]
    while todo:
        node, held = todo.pop()
        if len(held) == 0:
            continue
        if not isinstance(node, Split):
            found.append((node, held))
            continue
        far = np.bitwise_count(points[held] ^ node.vantage).astype(int)
        todo.append((node.inside, held[far <= node.radius]))
        todo.append((node.outside, held[far > node.radius - margin]))
    return found


def close_pairs(left: np.ndarray, right: np.ndarray, margin: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs at most ``margin`` bits apart, a slice of
    ``left`` at a time."""
    i, j = [np.empty(0, int)], [np.empty(0, int)]
    step = max(1, 4_000_000 // max(1, len(right)))
    for start in range(0, len(left), step):
        near = np.bitwise_count(left[start : start + step, None] ^ right[None, :]) <= margin
        a, b = np.nonzero(near)
        i.append(a + start)
        j.append(b)
    return np.concatenate(i), np.concatenate(j)


def branch_pairs(points: np.ndarray, left: np.ndarray, right: np.ndarray, margin: int,
                 leaf_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs at most ``margin`` bits apart, one marked in
    ``left`` and the other in ``right``.  Many points are split by a tree of
    their own, so the work stays near their number."""
    step = max(1, len(points) // SAMPLE_ROWS)
    tree = build_tree(np.unique(points[::step]), margin, max(16, leaf_rows // step))
    i, j = [np.empty(0, int)], [np.empty(0, int)]
    for _, held in leaves_of(tree, points, margin):
        low, high = held[left[held]], held[right[held]]
        a, b = close_pairs(points[low], points[high], margin)
        i.append(low[a])
        j.append(high[b])
    return np.concatenate(i), np.concatenate(j)


def near_duplicates(prints: DataFrame, id_col: str = "doc_id", max_bits: int = 2, leaf_rows: int = LEAF_ROWS,
                    sample_rows: int = SAMPLE_ROWS, task_rows: int = TASK_ROWS) -> DataFrame:
    """The id and ``fingerprint`` of each row of ``prints`` with
    ``component_id``: the smallest id reachable over links between fingerprints
    that differ in at most ``max_bits`` bits.

    Equal fingerprints are one tree entry, however many rows share them.  Rows
    with a null id link others and take their group's component, but never name it.  An empty
    table gives an empty result.
    """
    spark = prints.sparkSession
    points = save(prints.groupBy("fingerprint").agg(F.min(id_col).alias("id")), "fingerprints")
    total = points.count()
    sample = points.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample_rows)
    sample = sample.select("fingerprint").toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    share = min(1.0, sample_rows / max(1, total))
    tree = build_tree(sample, max_bits, max(16, int(max(leaf_rows, total / LEAVES) * share)))

    def deal(batches):
        for batch in batches:
            held = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for leaf, at in leaves_of(tree, held, max_bits):
                yield batch.iloc[at].assign(leaf=leaf)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        nodes, block = group["fingerprint"].to_numpy(np.int64), group["block"].to_numpy()
        low, high = (block == group[end].iloc[0] for end in ("low", "high"))
        root = local_roots(len(nodes), *branch_pairs(nodes.view(np.uint64), low, high, max_bits, leaf_rows))
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = points.select("fingerprint").repartition(tasks).mapInPandas(deal, "fingerprint long, leaf long")
    shards = in_blocks(save(members, "leaves"), ["leaf"], "fingerprint", task_rows)
    shards = shards.repartition(tasks, "leaf", "low", "high")
    links = shards.groupBy("leaf", "low", "high").applyInPandas(compare, "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    linked = points.join(roots, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    classes = name_components(linked).select("fingerprint", "component_id")
    return prints.select(id_col, "fingerprint").join(classes, "fingerprint")

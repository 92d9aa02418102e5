"""Near-duplicate vectors by spherical caps.

A cap is the part of the sphere around a direction.  Vectors that point nearly
the same way share many caps; others hardly any.  The directions form a product
code: each half of a direction comes from a small code of its own, so a few
hundred half-directions give tens of thousands of caps, and the caps that hold a
vector are listed from its products with the halves alone.  Vectors that share a
cap are compared exactly.

How many caps there are follows the number of vectors, so that each cap holds
about as many at any scale; how many caps a vector is in follows the chance that
two vectors at the least similarity share one.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.graph import connected_components, in_blocks, local_roots, name_components
from scriptorium.sources.tables import save

# Vectors that a cap should hold, and the chance to miss a pair at the least similarity.
CAP_ROWS = 500
MISS = 1e-4


def plan_caps(vectors: int, min_cosine: float, cap_rows: int = CAP_ROWS, miss: float = MISS) -> tuple[int, float]:
    """The size of each half's code, and the least product, in standard
    deviations of a random direction's, by which a cap holds a vector."""
    normal = NormalDist()
    x = np.linspace(0, 8, 4001)
    density = np.exp(-x * x / 2)
    spread = (1 - min_cosine**2) ** 0.5
    for height in np.arange(0.5, 6, 0.05):
        part = 1 - normal.cdf(height)
        beyond = x >= height
        other = np.array([1 - normal.cdf((height - min_cosine * v) / spread) for v in x[beyond][::20]])
        shared = np.average(other, weights=density[beyond][::20])
        code = int(np.ceil((-np.log(miss) / shared / part) ** 0.5))
        if vectors * part <= cap_rows:
            break
    return code, float(height)


def half_codes(length: int, code: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """For each half of a vector, ``code`` directions: rows of random
    orthogonal matrices and their opposites, scaled to fit into a unit vector."""
    rng = np.random.default_rng(seed)
    halves = []
    for size in (length - length // 2, length // 2):
        rows = [np.empty((0, size))]
        while size and sum(map(len, rows)) < code:
            turned = np.linalg.qr(rng.normal(size=(size, size)))[0]
            rows += [turned, -turned]
        halves.append(np.concatenate(rows)[:code] * (size / length) ** 0.5 if size else np.zeros((code, 0)))
    return halves[0], halves[1]


def caps_of(vectors: np.ndarray, codes: tuple[np.ndarray, np.ndarray], height: float) -> list[np.ndarray]:
    """The numbers of all caps that hold each unit vector, ascending."""
    least = height / vectors.shape[1] ** 0.5
    first = vectors[:, : codes[0].shape[1]] @ codes[0].T
    second = vectors[:, codes[0].shape[1] :] @ codes[1].T
    best = second.max(axis=1)
    row, cap = [np.empty(0, int)], [np.empty(0, int)]
    for i in range(len(codes[0])):
        open_ = np.flatnonzero(first[:, i] + best >= least)
        at, j = np.nonzero(second[open_] >= least - first[open_, i, None])
        row.append(open_[at])
        cap.append(i * len(codes[1]) + j)
    row, cap = np.concatenate(row), np.concatenate(cap)
    order = np.lexsort((cap, row))
    return np.split(cap[order], np.searchsorted(row[order], np.arange(1, len(vectors))))


def _unit(rows: pd.Series) -> np.ndarray:
    vectors = np.stack(rows.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    """Not null, nothing null or infinite inside, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label", cap_rows: int = CAP_ROWS) -> DataFrame:
    """One row per vector: its id, ``n_links`` (how many other vectors of its
    label have a cosine of ``min_cosine`` or more with it), ``component_id``
    (the smallest id reachable over such links) and ``kept`` (whether that is
    its own).

    Vectors with a null label, and null, zero or non-finite vectors, link with
    nothing, nor do vectors of different lengths.  Repeats of one vector are
    compared once and counted as often as they occur.  Vectors with a null id
    link others and take their group's component, but never name it.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = F.coalesce(F.col("label").isNotNull() & _usable(F.col("vector")), F.lit(False))
    points = save(
        rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    largest = points.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    code, height = plan_caps(largest, min_cosine, cap_rows)

    def cover(batches):
        for batch in batches:
            lengths = batch["vector"].map(len)
            for length, held in batch.groupby(lengths):
                caps = caps_of(_unit(held["vector"]), half_codes(length, code), height)
                held = held.assign(length=length, caps=caps, cap=caps)
                yield held.explode("cap").dropna(subset="cap").astype({"cap": "int64"})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        unit, copies = _unit(group["vector"]), group["copies"].to_numpy()
        block, (low, high) = group["block"].to_numpy(), group[["low", "high"]].iloc[0]
        near = unit @ unit.T >= min_cosine
        np.fill_diagonal(near, False)
        if low != high:
            near &= block[:, None] != block[None, :]
        i, j = np.nonzero(near)
        root = local_roots(len(group), i, j)
        # A pair counts in the first cap that holds both.
        linked, cap = np.flatnonzero(near.any(axis=1)), group["cap"].iloc[0]
        earlier = [caps[: np.searchsorted(caps, cap)] for caps in group["caps"].iloc[linked]]
        seen, column = np.unique(np.concatenate([np.empty(0, int), *earlier]), return_inverse=True)
        inside = np.zeros((len(linked), len(seen)), dtype=np.float32)
        inside[np.repeat(np.arange(len(linked)), list(map(len, earlier))), column] = 1
        new = near[np.ix_(linked, linked)] & (inside @ inside.T == 0)
        nodes = group["node"].to_numpy()
        return pd.DataFrame({"node": nodes[linked], "links": new @ copies[linked], "root": nodes[root[linked]]})

    fields = "label int, vector array<float>, node long, copies long, length int, caps array<int>, cap long"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = ["label", "length", "cap"]
    members = in_blocks(save(points.drop("id").mapInPandas(cover, fields), "caps"), key, "node", 4 * cap_rows)
    members = members.repartition(tasks, *key, "low", "high")
    found = save(members.groupBy(*key, "low", "high").applyInPandas(compare, "node long, links long, root long"), "found")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = points.join(links, "node", "left").join(roots, "node", "left")
    classes = name_components(linked.withColumn("component", F.coalesce("component", "node"))).select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    return rows.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"),
    )

"""Linked rows: connected components, and pair search inside large groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.sources.tables import save


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two long columns ``a`` and ``b``.  Returns one row per node
    that has a link to another node: ``node`` and ``component``, the smallest
    node reachable.  Links of a node to itself, repeated links and links with
    a null end change nothing; with no links the result is empty.

    Every step points each node at the smallest node known in its
    neighbourhood, first from the smaller end of each link, then from the
    larger.  Links only shrink towards stars around the smallest nodes, so a
    hub never has its neighbours gathered in one task, and the number of
    steps grows with the logarithm of the longest chain.
    """
    edges = save(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    seen = None
    while (state := _state(edges)) != seen:
        seen = state
        ends = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = ends.groupBy("a").agg(F.min("b").alias("low"))
        lowest = lowest.select(F.col("a").alias("b"), F.least("a", "low").alias("root"))
        outer = edges.join(lowest, "b").select("a", F.col("root").alias("b")).distinct()

        lowest = outer.groupBy("a").agg(F.min("b").alias("root"))
        inner = outer.join(lowest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = save(inner.union(lowest.select("a", F.col("root").alias("b"))).distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def name_components(points: DataFrame) -> DataFrame:
    """``points`` with ``component_id``: the smallest ``id`` of all points with
    the same ``component``, null only if all are."""
    names = points.groupBy("component").agg(F.min("id").alias("component_id"))
    return points.join(names, "component")


def _state(edges: DataFrame) -> tuple:
    """Two runs over the same set of links give the same values."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed % 1_000_003)).first())


def in_blocks(members: DataFrame, key: list[str], row_id: str, rows: int) -> DataFrame:
    """Deal groups of more than ``rows`` members into blocks, so that every
    pair of a group's members still meets in some task.

    Adds ``block``, ``low`` and ``high``: members of one group that share
    ``low`` and ``high`` belong together, and where these differ only pairs
    across the two blocks are new.  Groups up to ``rows`` members keep one
    block; a larger one of n members is repeated n / ``rows`` times.
    """
    large = members.groupBy(*key).count().where(F.col("count") > rows)
    blocks = F.coalesce(F.ceil(F.col("count") / rows), F.lit(1)).cast("int")
    dealt = members.join(large, key, "left").withColumn("blocks", blocks)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("count", "blocks", "other")


def local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 linked by the pairs (i, j), the smallest node of
    each one's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new

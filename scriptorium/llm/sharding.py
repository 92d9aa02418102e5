"""Placing documents on storage shards by a tree of weighted hash draws.

Shards stand in racks and racks in regions.  A document descends from the top:
at each level every child draws a number from the hash of the document and the
child, scaled by the weight below it, and the lowest draw wins.  A child's draws
do not depend on its siblings, so a change of weights moves documents only into
or out of the subtrees whose weights changed.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.sources.tables import save


class Shard(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_topology(shards: int, per_rack: int = 2, per_region: int = 4) -> list[Shard]:
    """Equal shards, filling racks and regions in order."""
    return [Shard(f"region{s // per_region}", f"rack{s // per_rack}", s) for s in range(shards)]


def add_shard(topology: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The topology with one more shard in a region of its own, so that
    documents move to the new shard and nowhere else."""
    new = max((s.shard for s in topology), default=-1) + 1
    return [*topology, Shard(f"region-of-{new}", f"rack-of-{new}", new, weight)]


def _draw(key: Column, child: str, weight: float) -> Column:
    """An exponential variate with rate ``weight``, the same on every run."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(child)), 11)
    return -F.log((bits + 1) / F.lit(float(2**53 + 1))) / weight


def shard_of(key: Column, topology: list[Shard]) -> Column:
    """The shard number that ``key`` (null allowed) belongs to.  Only shards of
    positive weight get documents, in proportion to their weights."""

    def descend(shards: list[Shard], level: int, path: str) -> Column:
        if level == 3:
            return F.lit(shards[0].shard)
        children = defaultdict(list)
        for s in shards:
            children[str(s[level])].append(s)
        if len(children) == 1:
            (name, below), = children.items()
            return descend(below, level + 1, f"{path}/{name}")
        draws = [
            F.struct(_draw(key, f"{path}/{name}", sum(s.weight for s in below)).alias("draw"),
                     F.lit(i).alias("child"))
            for i, (name, below) in enumerate(children.items())
        ]
        lowest = F.least(*draws)["child"]
        chosen = None
        for i, (name, below) in enumerate(children.items()):
            found = descend(below, level + 1, f"{path}/{name}")
            chosen = F.when(lowest == i, found) if chosen is None else chosen.when(lowest == i, found)
        return chosen

    held = [s for s in topology if s.weight > 0]
    if not held:
        raise ValueError("the topology has no shard of positive weight")
    return descend(held, 0, "").cast("int")


def with_slots(rows: DataFrame, shard_col: str, id_col: str, rows_per_block: int = 50_000) -> DataFrame:
    """``rows`` with ``slot``: their positions in their shard, from 0 without
    gaps.  Each shard is numbered in blocks of about ``rows_per_block`` rows
    whose first slots come from the blocks' counts, so no task holds a whole
    shard.  Rows with one id stand next to each other."""
    blocks = max(1, -(-rows.count() // rows_per_block))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(id_col), F.lit(blocks)))
    counts = dealt.groupBy(shard_col, "_block").agg(F.count("*").alias("_count"))
    before = Window.partitionBy(shard_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(shard_col, "_block", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy(shard_col, "_block").orderBy(id_col)
    return (
        dealt.withColumn("_row", F.row_number().over(within))
        .join(first, [shard_col, "_block"])
        .withColumn("slot", F.col("_first") + F.col("_row") - 1)
        .drop("_block", "_row", "_first")
    )


def place_documents(docs: DataFrame, topology: list[Shard], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``size`` (UTF-8 bytes plus 1), the text's
    ``text_crc32``, and its ``shard`` and ``slot``; ``grown_shard`` is where it
    would be after ``add_shard``.  A null text counts as empty.  Documents with
    one id share a shard."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col(id_col), topology).alias("shard"),
        shard_of(F.col(id_col), add_shard(topology)).alias("grown_shard"),
    )
    return with_slots(save(rows, "placed"), "shard", id_col)

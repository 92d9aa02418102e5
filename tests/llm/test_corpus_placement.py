"""Shards and source mixes: laws that every result must keep."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scriptorium.llm.mixing import in_mix_order, mix_sources
from scriptorium.llm.sharding import Shard, add_shard, even_topology, place_documents, shard_of


def shards(spark, n, topology):
    return {r.id: r.shard for r in spark.range(n).select("id", shard_of(F.col("id"), topology).alias("shard")).collect()}


def test_shares_follow_weights_and_changes_stay_in_their_subtree(spark):
    topology = [Shard("a", "a1", 0, 1), Shard("a", "a1", 1, 3), Shard("a", "a2", 2, 2), Shard("b", "b1", 3, 4), Shard("b", "b1", 4, 0)]
    before = shards(spark, 20_000, topology)
    share = Counter(before.values())
    assert all(abs(share[s.shard] / 20_000 - s.weight / 10) < 0.012 for s in topology)
    # Weights change inside rack a1 only, whose sum stays.
    after = shards(spark, 20_000, [Shard("a", "a1", 0, 2), Shard("a", "a1", 1, 2), *topology[2:]])
    assert {(before[i], after[i]) for i in before if before[i] != after[i]} == {(1, 0)}


def test_a_new_shard_takes_rows_only_into_itself(spark):
    topology = even_topology(8)
    before = shards(spark, 5000, topology)
    for new in (8, 9, 10):
        topology = add_shard(topology)
        after = shards(spark, 5000, topology)
        assert {after[i] for i in before if before[i] != after[i]} == {new}
        before = after


def test_slots_have_no_gaps(spark):
    rows = [(i, "t" * (i % 5) if i % 7 else None, "x") for i in range(500)] + [(3, "ttt", "x"), (None, "y", "x"), (None, "y", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = place_documents(docs, even_topology(8)).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
        if r.doc_id is not None:
            assert r.size == len(rows[r.doc_id][1] or "") + 1
    assert len(placed) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert place_documents(docs.limit(0), even_topology(8)).count() == 0


def shared_targets(sizes, weights):
    """Targets by handing out and cutting again and again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full, target = sum(sizes.values()), set(), {}
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / free for s in sizes}
        above = {s for s in sizes if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


def mixed(docs, **options):
    return mix_sources(docs, [5, 2, 1], **options)


@pytest.mark.parametrize("hot", [20, 2000])
def test_taken_words_meet_targets(spark, hot):
    rng = random.Random(hot)
    rows = []
    for source, n in [("a", 30), ("b", hot), ("￿", 400), ("\U0001f600", 60), (None, 90), ("empty", 3)]:
        for _ in range(n):
            words = 0 if source == "empty" else min(400, int(rng.expovariate(1 / 40)))
            rows.append((len(rows), source, "w " * words if words else rng.choice([None, "", " \n"]), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    found = mixed(docs).collect()
    assert len(found) == len(rows)
    sizes, taken, shard = Counter(), Counter(), Counter()
    for r in found:
        words = len((rows[r.doc_id][2] or "").split())
        assert r.mix.size == words and len(r.mix.copies) <= 3
        sizes[r.source] += words
        taken[r.source] += words * len(r.mix.copies)
        shard.update(c.shard for c in r.mix.copies)
    target = shared_targets(dict(sizes), [5, 2, 1])
    for r in found:
        assert r.mix.source_size == sizes[r.source] and abs(r.mix.target - target[r.source]) < 1e-6 * sum(sizes.values())
    assert all(abs(taken[s] - target[s]) <= 25 for s in sizes), (taken, target)
    assert set(shard) == set(range(8))
    again = mixed(docs.repartition(5, "text")).collect()
    assert {r.doc_id: r.mix for r in again} == {r.doc_id: r.mix for r in found}
    assert in_mix_order(mixed(docs)).count() == sum(len(r.mix.copies) for r in found)


def test_a_large_source_reaches_all_shards_among_very_many_small_ones(spark):
    small = spark.range(5_000).selectExpr("id AS doc_id", "concat('site', id) AS source", "'one two' AS text")
    large = spark.range(10_000, 30_000).selectExpr("id AS doc_id", "'large' AS source", "'one two' AS text")
    taken = mixed(small.union(large)).select("source", F.explode("mix.copies").alias("copy"))
    found = {r.shard: r.n for r in taken.where("source = 'large'").groupBy("copy.shard").agg(F.count("*").alias("n")).collect()}
    assert len(found) == 8 and min(found.values()) > 0.8 * sum(found.values()) / 8
    assert taken.where("source <> 'large'").select("copy.shard").distinct().count() == 8


def test_mixes_of_odd_tables(spark):
    schema = "doc_id long, source string, text string"
    assert mixed(spark.createDataFrame([], schema)).count() == 0
    nothing = mixed(spark.createDataFrame([(1, None, None), (None, "a", "")], schema)).collect()
    assert len(nothing) == 2 and all(r.mix.target == 0 for r in nothing)
    one = mixed(spark.createDataFrame([(1, "a", "x y"), (1, "a", "x y"), (None, "a", "z")], schema), shards=1).collect()
    assert [len(r.mix.copies) for r in one] == [1, 1, 1]

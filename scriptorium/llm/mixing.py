"""Mixing documents of several sources to target weights.

Each source is cut into blocks by a hash of the document id, in an order that
the hash also shuffles.  A source's target, in words, becomes a quota of whole
blocks plus one cut block; a target above the source's size goes round its
blocks again.  A splitting tree then deals the drawn blocks to output shards:
it halves the shards again and again and each half draws its share from what the
node holds, without replacement, so each source's part of a half follows the
multivariate hypergeometric distribution and block counts stay exact.  Inside a
shard, documents get a shuffled order.

A source has blocks by its number of documents, so that even among very many
sources a large one reaches every shard in proportion.  Texts are never sorted: a
document finds its fate in a table with one row for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.sources.tables import save

# Most times that a mix may repeat a source.
MOST_PASSES = 3
# Blocks that all sources share by their numbers of documents, and the least for
# each shard that a source gets beyond its part, if it has as many documents.
BLOCKS = 8_192
BLOCKS_PER_SHARD = 4
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of words that ASCII white space separates; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most_passes: int = MOST_PASSES) -> DataFrame:
    """Each source's target in words.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code point order,
    null last, take the ``weights`` in turn, and share the words of all sources
    by them.  No target passes ``most_passes`` times its source; what is above
    is shared again among the others by weight.  With sources in order of the
    weight at which they fill up, that end state is one running sum.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    limit = most_passes * F.col("source_size")
    rows = sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("full_at", limit / weight)
    everything = Window.partitionBy()
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / weight_left)
    # The first source that its share does not fill sets the level for the rest.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return rows.select(
        "source", "source_size",
        F.least(F.col("limit").cast("double"), level * F.col("weight")).alias("target"),
    )


def deal_to_shards(slots: DataFrame, shards: int, seed: int) -> DataFrame:
    """``slots`` (drawn blocks) with ``shard``, by a tree that halves the
    shards.  Every node's blocks are put in random order and cut in proportion
    to the shards on either side, which draws each side without replacement."""
    dealt = slots.withColumns({"shard": F.lit(0), "width": F.lit(shards)})
    for level in range((shards - 1).bit_length()):
        order = F.xxhash64("source", "block", "pass", F.lit(seed), F.lit(level))
        rank = F.row_number().over(Window.partitionBy("shard").orderBy(order, "source", "block", "pass"))
        held = F.count("*").over(Window.partitionBy("shard"))
        half = F.floor((F.col("width") + 1) / 2).cast("int")
        right = (F.col("width") > 1) & (rank > F.round(held * half / F.col("width")))
        dealt = dealt.withColumn("right", right).select(
            *slots.columns,
            F.when(F.col("right"), F.col("shard") + half).otherwise(F.col("shard")).alias("shard"),
            F.when(F.col("right"), F.col("width") - half).otherwise(half).alias("width"),
        )
    return dealt.drop("width")


def mix_sources(docs: DataFrame, weights: list[float], shards: int = 8, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                most_passes: int = MOST_PASSES) -> DataFrame:
    """``docs`` with what the mix takes of each document.

    Adds ``mix``, a struct of ``size`` (words), ``source_size``, ``target``
    (both of the whole source), and ``copies``: for each time the document is
    taken, its ``shard`` and its ``position``, by which a shard's rows are to be
    sorted.  An empty list means that the mix leaves the document out.

    The last, partly drawn block of a source ends at the document nearest to
    the target, and then the one document that best closes the remaining gap
    changes sides.  Null texts and ids are allowed; rows with one id are taken
    together.  Equal inputs give equal mixes, in any order and partitioning.
    """
    order = F.xxhash64(F.col(id_col), F.lit(seed))
    sizes = save(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "sizes",
    ).withColumn("order", F.xxhash64("id", F.lit(seed)))
    counted = save(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")), "sources")
    part = F.ceil(BLOCKS * F.col("docs") / F.sum("docs").over(Window.partitionBy()))
    number = F.least("docs", F.greatest(part, F.lit(BLOCKS_PER_SHARD * shards))).cast("int")
    targets = save(_same_source(
        source_targets(counted, weights, most_passes), counted.select("source", number.alias("blocks"))
    ), "targets")
    # Each pass takes blocks in the order of their numbers, which are hashes.
    sizes = _same_source(sizes, targets.select("source", "blocks")).withColumn("block", F.pmod("order", "blocks"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        sizes.groupBy("source", "block").agg(F.sum("size").alias("words"))
        .withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    )
    plan = save(_same_source(blocks, targets), "blocks")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    plan = plan.withColumn("passes", passes.cast("int"))
    plan = plan.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))

    # The block in which the last pass ends is cut between two documents.
    cut_here = (F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("words"))
    cut_blocks = plan.where(cut_here).select("source", "block", "start", "rest")
    in_order = Window.partitionBy("source").orderBy("order")  # rows with one id end together
    cut_rows = _same_source(sizes, cut_blocks, "block").withColumn("end", F.col("start") + F.sum("size").over(in_order))
    cuts = cut_rows.where(F.col("end") - F.col("size") / 2 <= F.col("rest")).groupBy("source").agg(
        F.max("order").alias("cut"), F.max("end").alias("end")
    )
    cuts = _same_source(cut_blocks.withColumnRenamed("block", "cut_block"), cuts, how="left").select(
        "source", "cut_block", "cut", (F.col("rest") - F.coalesce("end", "start")).alias("gap")
    )
    cuts = save(cuts, "cuts")
    drawn = _drawn(F.col("block"), F.col("order"))
    closer = F.abs(F.abs("gap") - F.col("size"))
    swaps = (
        _same_source(sizes, cuts)
        .where((drawn == (F.col("gap") < 0)) & (closer < F.abs("gap")))
        .groupBy("source").agg(F.min(F.struct(closer, "order", "id"))["id"].alias("swap"))
    )
    cuts = _same_source(cuts, swaps, how="left")

    # One slot for each pass over each block, dealt to the shards.
    slots = plan.select("source", "block", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1))).alias("pass"), "passes")
    slots = slots.where(F.col("pass") <= F.col("passes")).drop("passes")
    dealt = deal_to_shards(slots, shards, seed).groupBy("source", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pass", "shard"))), lambda x: x["shard"]).alias("shards")
    )
    every = targets.select("source", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    by_block = _same_source(every, dealt, "block", how="left").groupBy("source").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("block", "shards"))), lambda x: x["shards"]).alias("shards")
    )
    fate = _same_source(_same_source(targets.withColumn("passes", passes.cast("int")), by_block), cuts, how="left")
    fate = save(fate.select(F.struct(*fate.columns).alias("fate")), "fates")
    if (targets.agg(F.sum("blocks")).first()[0] or 0) <= 4 * BLOCKS:
        fate = F.broadcast(fate)

    block = F.pmod(order, F.col("fate.blocks"))
    mine = F.col("fate.source").eqNullSafe(F.col(source_col))
    last = _drawn(block, order, "fate.")
    swapped = F.coalesce(F.col("fate.swap") == F.col(id_col), F.lit(False))
    times = F.col("fate.passes") + F.when(last != swapped, 1).otherwise(0)
    copies = F.transform(
        F.slice(F.get("fate.shards", block), 1, times),
        lambda shard, i: F.struct(shard.alias("shard"), F.xxhash64(F.col(id_col), shard, i).alias("position")),
    )
    mix = F.struct(word_count(F.col(text_col)).alias("size"), F.col("fate.source_size").alias("source_size"),
                   F.col("fate.target").alias("target"), copies.alias("copies"))
    return docs.join(fate, mine).select(*(docs[c] for c in docs.columns), mix.alias("mix"))


def _drawn(block: Column, order: Column, prefix: str = "") -> Column:
    """Whether the last, partial pass over a source reaches a document."""
    cut_block, cut = F.col(prefix + "cut_block"), F.col(prefix + "cut")
    return F.coalesce((block < cut_block) | ((block == cut_block) & (order <= cut)), F.lit(False))


def _same_source(left: DataFrame, right: DataFrame, *also: str, how: str = "inner") -> DataFrame:
    """A join by source, for which null is a source like any other."""
    right = right.withColumnsRenamed({c: f"_{c}" for c in ("source", *also)})
    same = F.col("source").eqNullSafe(F.col("_source"))
    for c in also:
        same = same & (F.col(c) == F.col(f"_{c}"))
    return left.join(right, same, how).drop("_source", *(f"_{c}" for c in also))


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The rows of the mix itself: each document as often as it is taken, with
    its ``shard``, dealt out and sorted so that sources are shuffled within
    every part of a shard."""
    columns = [c for c in mixed.columns if c != "mix"]
    rows = mixed.select(*columns, F.explode("mix.copies").alias("_copy"))
    tasks = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, "_copy").sortWithinPartitions("_copy")
    return rows.select(*columns, F.col("_copy.shard").alias("shard"))

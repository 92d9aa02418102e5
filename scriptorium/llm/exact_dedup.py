"""Exact duplicate documents by merging sorted runs of digests.

Every document becomes a digest row.  Rows are dealt into runs; each run is
reduced to one entry per text, and then runs merge in rounds, several into one,
until a single run is left, spread over all tasks by digest.  Every merge
compares a second, independent digest and the byte length with the first, so an
entry stands for one text only, and keeps the identifier that survives.  No
text is moved between tasks, and a text with millions of copies is already one
entry per run before the first exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.sources.tables import save

RUNS = 64
FAN_IN = 8
# What makes two digest rows the same text.
TEXT_KEY = ["digest", "check", "n_bytes"]


def add_digests(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its texts' digests; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns(
        {"digest": F.unhex(F.sha2(text, 256)), "check": F.xxhash64(text), "n_bytes": F.octet_length(text).cast("long")}
    )


def merge_runs(rows: DataFrame, id_col: str, keep: str = "smallest", runs: int = RUNS,
               fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct text of the digest rows: ``keep_id`` (its smallest
    or ``largest`` identifier; null only if all are) and ``group_size``."""
    best = {"smallest": F.min, "largest": F.max}[keep]
    # The identifier rides in a struct, for which Spark merges sorted rows
    # rather than hashing them.
    merged = rows.select(
        *TEXT_KEY,
        F.pmod(F.xxhash64(id_col), F.lit(runs)).alias("run"),
        F.struct(F.col(id_col).isNull().alias("no_id") if keep == "smallest" else F.col(id_col).isNotNull().alias("has_id"),
                 F.col(id_col).alias("id")).alias("kept"),
        F.lit(1).cast("long").alias("group_size"),
    )
    while True:
        merged = merged.groupBy("run", *TEXT_KEY).agg(
            best("kept").alias("kept"), F.sum("group_size").alias("group_size")
        )
        if runs == 1:
            return merged.select(*TEXT_KEY, F.col("kept.id").alias("keep_id"), "group_size")
        runs = -(-runs // fan_in)
        merged = merged.withColumn("run", F.floor(F.col("run") / fan_in))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest") -> DataFrame:
    """One row per document: its id, ``keep_id`` (the document that stays of
    those with the same text), ``group_size``, ``kept`` and ``text_sha256``.

    Rows repeated with one id are all kept when that id is; a row without an id
    stays only if no row of its group has one.
    """
    rows = save(add_digests(docs, text_col).select(id_col, *TEXT_KEY), "digests")
    groups = merge_runs(rows, id_col, keep)
    return rows.join(groups, TEXT_KEY).select(
        id_col,
        "keep_id",
        "group_size",
        F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

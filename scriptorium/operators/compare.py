"""How a newer speech model's transcripts differ from the finished ones."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from scriptorium.functions.paths import strip_file_scheme
from scriptorium.functions.text import has_text
from scriptorium.operators.history import WORD
from scriptorium.schema import COMPLETED


def compare_transcripts(ledger: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per new reply whose path has a finished text: ``words`` of that
    text, ``edits`` (words to insert, delete or replace to get the reply), and
    ``error_rate``, their ratio.

    ``replies`` has volume_path, reply and errorMessage; repeated rows count once
    and a null reply has no words.  A failed one has its message as ``error`` and
    no edits; a text without words has no rate.  Of several finished texts the
    latest counts, then the smallest.  Paths compare without 'file:'; letter case
    and punctuation don't matter.
    """
    replies = replies.select("volume_path", "reply", "errorMessage").distinct().withColumn("_path", strip_file_scheme("volume_path"))
    finished = ledger.where((F.col("parse_status") == COMPLETED) & has_text("parsed_content")).select(
        strip_file_scheme("volume_path").alias("_path"), "upload_timestamp", "parsed_content"
    )
    # A row without a time is older than any other.
    age = F.coalesce(-F.unix_micros("upload_timestamp"), F.lit(2**63 - 1))
    texts = finished.join(replies.select("_path"), "_path", "left_semi").groupBy("_path").agg(
        F.min(F.struct(age.alias("age"), "parsed_content"))["parsed_content"].alias("text")
    )
    found = replies.join(texts, "_path").select(
        "volume_path", _words("text").alias("old"), _words("reply").alias("new"), F.col("errorMessage").alias("error")
    )
    words = F.size("old").cast("long")
    edits = F.when(F.col("error").isNull(), _count_edits("old", "new"))
    return found.select("volume_path", words.alias("words"), edits.alias("edits"), "error").select(
        "volume_path", "words", "edits",
        F.when(F.col("words") > 0, F.col("edits") / F.col("words")).alias("error_rate"), "error",
    )


def _words(text: str) -> Column:
    """A text's words in order, in lower case; none for null."""
    found = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return F.coalesce(F.transform(found, F.lower), F.array().cast("array<string>"))


@F.arrow_udf(LongType())
def _count_edits(old: pa.Array, new: pa.Array) -> pa.Array:
    return pa.array((word_edits(a.as_py(), b.as_py()) for a, b in zip(old, new)), pa.int64())


def word_edits(old: Sequence[str], new: Sequence[str]) -> int:
    """The fewest insertions, deletions and replacements that turn ``old`` into
    ``new``.

    The usual table of distances is worked out a column at a time.  Neighbours
    in it differ by one at most, so a column is two integers whose bits mark
    where it rises and where it falls, and long texts take little time and memory.
    """
    start, ends = 0, (len(old), len(new))
    while start < min(ends) and old[start] == new[start]:
        start += 1
    while start < min(ends) and old[ends[0] - 1] == new[ends[1] - 1]:
        ends = ends[0] - 1, ends[1] - 1
    short, long = sorted((old[start : ends[0]], new[start : ends[1]]), key=len)
    if not short:
        return len(long)
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(long):
        places[word] |= 1 << i
    every, last = (1 << len(long)) - 1, len(long) - 1
    rises, falls, distance = every, 0, len(long)
    for word in short:
        same = places.get(word, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls  # no dearer than the cell diagonally before
        up, down = falls | (every & ~(level | rises)), level & rises
        distance += (up >> last & 1) - (down >> last & 1)
        up, down = up << 1 | 1, down << 1
        rises, falls = (down | ~(level | up)) & every, up & level & every
    return distance

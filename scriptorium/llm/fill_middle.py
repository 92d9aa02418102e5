"""Fill-in-the-middle training texts: a text cut into three parts, the middle
one moved to the end.

Cuts fall between lines.  The lines of a whole batch of texts are found at once,
eight bytes at a time: arithmetic on 64-bit words marks the bytes that end a line,
a running sum of the marks per word leads to the word that holds a wanted line
end, and clearing marks from below leads to the byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BATCH_BYTES = 1 << 24

LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
ONE = np.uint64(1)


class LineEnds:
    """The line feeds of some UTF-8 ``data``, by rank and by position."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros(len(data) // 8 * 8 + 8, dtype=np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8") ^ np.uint64(0x0A0A0A0A0A0A0A0A)
        # The top bit of each byte that is now zero, and of no other.
        self.marks = ~(((words & LOW) + LOW) | words | LOW)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """The number of line feeds before each position."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        below = (ONE << (byte * np.uint64(8))) - ONE
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def after(self, rank: np.ndarray) -> np.ndarray:
        """The position behind the line feed of each rank, counted from 1."""
        word = np.searchsorted(self.before, rank) - 1
        marks, left = self.marks[word], rank - self.before[word]
        for step in range(1, 8):
            marks = np.where(left > step, marks & (marks - ONE), marks)
        lowest = marks & (~marks + ONE)
        return word * 8 + (np.bitwise_count(lowest - ONE) >> 3) + 1


def cut_lines(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, one: np.ndarray,
              two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts at ``starts`` to ``ends`` of ``data``: their numbers of lines
    n, and the positions behind as many lines as the smaller and the larger
    of ``one`` and ``two`` are once divided by n + 1, with the rest taken."""
    feeds = LineEnds(data)
    first = feeds.rank(starts)
    whole = feeds.rank(ends) - first
    # A last line may end without a line feed.
    n = whole + ((ends > starts) & (np.append(data, 10)[ends - 1] != 10))
    one, two = one % (n + 1), two % (n + 1)

    def behind(lines: np.ndarray) -> np.ndarray:
        cut = np.where(lines > whole, ends, starts)
        inside = (lines > 0) & (lines <= whole)
        cut[inside] = feeds.after((first + lines)[inside])
        return cut

    return n, behind(np.minimum(one, two)), behind(np.maximum(one, two))


def _runs(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about BATCH_BYTES bytes each; a longer text has its own."""
    start = 0
    while start < len(bounds) - 1:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + BATCH_BYTES, side="right")) - 1)
        yield start, end
        start = end


def parts_of(text: Column, first: Column, second: Column) -> Column:
    """The number ``n`` of lines of each whole text, and its ``prefix``,
    ``middle`` and ``suffix``, cut behind as many lines as the numbers ``first``
    and ``second`` leave when divided by n + 1."""

    @F.arrow_udf("n long, prefix string, middle string, suffix string")
    def parts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        _, offsets, data = texts.cast(pa.large_string()).buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        data, draws = np.frombuffer(data or b"", np.uint8), np.stack([one.to_numpy(), two.to_numpy()])
        n, edges = np.zeros(len(texts), np.int64), np.zeros((len(texts), 3), np.int64)
        for start, end in _runs(bounds):
            at = bounds[start : end + 1]
            n[start:end], low, high = cut_lines(data[at[0] : at[-1]], at[:-1] - at[0], at[1:] - at[0], *draws[:, start:end])
            edges[start:end] = np.column_stack([at[:-1], at[0] + low, at[0] + high])
        # Cut at every edge, the texts are one array; prefix, middle and suffix take turns in it.
        ends = pa.py_buffer(np.append(edges.ravel(), bounds[-1]))
        pieces = pa.LargeStringArray.from_buffers(3 * len(texts), ends, pa.py_buffer(data))
        of_kind = [pieces.take(pa.array(np.arange(k, 3 * len(texts), 3))).cast(pa.string()) for k in range(3)]
        return pa.StructArray.from_arrays([pa.array(n), *of_kind], ["n", "prefix", "middle", "suffix"])

    return parts(text, first, second)


def _draw(digest: Column, group: int) -> Column:
    """The 8-digit ``group`` of a hexadecimal digest as a number."""
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7,
                   percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``docs`` with ``fim``, what training gets to see of each whole text.

    ``fim`` has the number ``n`` of lines, the ``form``, the ``output``, and the
    lengths ``prefix_chars`` and ``middle_chars``.  Forms are ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix, prefix, middle) and ``plain``, the text as it
    is, whose lengths are null.  ``percent`` of the texts are cut, and of these
    ``suffix_first_percent`` get the form ``spm``.  Empty texts and texts that hold
    one of the marks stay plain.  Null counts as empty.

    A digest of ``seed`` and the id draws all this, so reruns agree and equal ids
    with equal texts give equal rows; a null id counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = docs.withColumn("_parts", parts_of(text, _draw(digest, 0), _draw(digest, 1)))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (_draw(digest, 2) % 100 >= percent), "plain")
        .when(_draw(digest, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    p, m, s = F.col("_parts.prefix"), F.col("_parts.middle"), F.col("_parts.suffix")
    output = (
        F.when(F.col("_form") == "plain", text)
        .when(F.col("_form") == "spm", F.concat(F.lit(SUFFIX), s, F.lit(PREFIX), p, F.lit(MIDDLE), m))
        .otherwise(F.concat(F.lit(PREFIX), p, F.lit(SUFFIX), s, F.lit(MIDDLE), m))
    )

    def length(part: Column) -> Column:
        return F.when(F.col("_form") != "plain", F.char_length(part)).cast("long")

    fim = F.struct(
        F.col("_parts.n").alias("n"), F.col("_form").alias("form"), output.alias("output"),
        length(p).alias("prefix_chars"), length(m).alias("middle_chars"),
    )
    return cut.withColumn("_form", form).withColumn("fim", fim).drop("_parts", "_form")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    in_order = F.when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2]))
    return F.when(form == "plain", output).otherwise(in_order)

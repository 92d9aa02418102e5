"""Repairing conversations whose turns break the order of roles.

A sound conversation is empty, or an optional system turn and then pairs of user
and assistant turns.  A generalised LR parser reads each conversation's turns and
tries every edit at every turn: keep, give another role, delete, insert.  Its
stacks form a graph: stacks with the same top are one from there on, and only
the cheapest edits that lead to it are remembered, of equally cheap ones the first
in letter order.  Edits are written as letters, K, R, D and I.

Turns reach the parser as one byte each, sorted by Spark.  Texts move once, when
the edits are carried out, and stream through their task in order.  So a
conversation of any length, even one with a third of all turns, takes no more
memory than a byte or two for each of its turns.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tops of the stack: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# For each role's initial, the tops that it may follow and the one it gives.
SHIFTS = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
INITIALS = "sua"
# A turn's first fault; with the role's initial it makes the turn's code.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
REROLE = INSERT = UNFINISHED = 3
DELETE = 4
# No top is worth more than this above another: so much turns any top into any other.
MOST_APART = 7
# Turns read at once, and edits of such runs that a task remembers.
RUN, MOST_KNOWN = 256, 1 << 16
WHITE = r"\x20\x09-\x0D"


def _offer(tops: dict[int, tuple[int, str]], top: int | None, cost: int, edits: str) -> None:
    """Merge a stack into those with the same top."""
    if top is not None and (top not in tops or (cost, edits) < tops[top]):
        tops[top] = cost, edits


def _insert(tops: dict[int, tuple[int, str]]) -> None:
    """Add the stacks that up to two inserted turns lead to."""
    for role in "uaua":
        for top, (cost, edits) in list(tops.items()):
            _offer(tops, SHIFTS[role].get(top), cost + INSERT, edits + "I")


@lru_cache(MOST_KNOWN)
def _parse(codes: bytes, top: int) -> dict[int, tuple[int, str]]:
    """What a run of turns can make of a stack's top, each with its cost and edits."""
    tops = {top: (0, "")}
    _insert(tops)
    for code in codes:
        fault, role = divmod(code, 4)
        after: dict[int, tuple[int, str]] = {}
        extra = UNFINISHED if fault == TRUNCATED else 0
        for held, (cost, edits) in tops.items():
            _offer(after, held, cost + DELETE, edits + "D")
            if fault < BLANK:
                if role < len(INITIALS):
                    _offer(after, SHIFTS[INITIALS[role]].get(held), cost + extra, edits + "K")
                for new in "ua":
                    _offer(after, SHIFTS[new].get(held), cost + extra + REROLE, edits + "R")
        _insert(after)
        tops = after
    return tops


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The cost and letters of the cheapest edits that repair a conversation."""
    shared, tops = [], {START: (0, "")}
    for at in range(0, len(codes), RUN):
        after: dict[int, tuple[int, str]] = {}
        for top, (cost, edits) in tops.items():
            for new, (more, further) in _parse(codes[at : at + RUN], top).items():
                _offer(after, new, cost + more, edits + further)
        least = min(after.values())[0]
        tops = {top: held for top, held in after.items() if held[0] <= least + MOST_APART}
        # What all stacks begin with is settled.
        settled = os.path.commonprefix([edits for _, edits in tops.values()])
        shared.append(settled)
        tops = {top: (cost, edits[len(settled) :]) for top, (cost, edits) in tops.items()}
    cost, edits = min(tops[top] for top in (START, ASSISTANT) if top in tops)
    return cost, "".join(shared) + edits


def _text_key(role: Column, text: Column) -> Column:
    """Equal for turns with equal role and text only; also orders turns with one number."""
    return F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))


def _in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """Rows with each conversation whole and in order within one partition."""
    return rows.repartition(F.col("conv_id")).sortWithinPartitions(F.col("conv_id"), *order)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 1_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _stream(rows: DataFrame, work, columns: str) -> DataFrame:
    """``work`` applied to each partition's rows, one after the other; what it
    yields has the type of ``conv_id`` and then those in ``columns``."""
    kind = rows.schema["conv_id"].dataType
    id_type = pa.string() if kind.simpleString() == "string" else pa.int64()
    named = [c.split() for c in columns.split(", ")]
    types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([("conv_id", id_type), *((name, types[t]) for name, t in named)])
    return rows.mapInArrow(
        lambda batches: _batches(work(_rows(batches)), schema), f"conv_id {'string' if id_type == pa.string() else 'long'}, {columns}"
    )


def _as_read(turns: DataFrame) -> DataFrame:
    """Only the columns used, null roles and texts as one space."""
    return turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))


def find_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` has ``conv_id`` and ``turn`` (whole numbers; ids may be strings),
    ``role`` and ``text``.  Turns are read in the order of their numbers, nulls
    first; those with one number in a fixed order that keeps equal ones together.
    A null role or text counts as one space.

    One row per ``conv_id``, null included.  ``gaps`` is how many turn numbers are
    missing.  Each turn's first fault counts: ``blank``, ``duplicate`` (role and text
    seen before) or ``truncated`` (no end of sentence at its end).  ``illegal``
    counts neighbours whose roles may not follow each other.  ``edits`` has a
    letter for each turn, K, R or D, and for each inserted one, I; ``cost`` is
    their sum.  Blank and repeated turns are always deleted.
    """
    read = _as_read(turns)
    last = rf"[.!?][{WHITE}]*\z"
    narrow = read.select(
        "conv_id", "turn", _text_key(F.col("role"), F.col("text")).alias("key"),
        F.substring("role", 1, 1).alias("initial"),
        F.when(~F.col("text").rlike(rf"[^{WHITE}]"), BLANK).when(~F.col("text").rlike(last), TRUNCATED).otherwise(SOUND).alias("fault"),
    )
    role = sum((F.when(F.col("initial") == letter, i - 3).otherwise(0) for i, letter in enumerate(INITIALS)), F.lit(3))
    again = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(again & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    codes = narrow.select("conv_id", "turn", (fault * 4 + role).alias("code"), "key")

    def read_all(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, held in groupby(rows, itemgetter(0)):
            seen, numbers, first, last = bytearray(), 0, 0, None
            for _, turn, code, _ in held:
                seen.append(code)
                if turn is not None and turn != last:
                    numbers, first, last = numbers + 1, first if numbers else turn, turn
            gaps = last - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, *_faults(bytes(seen)), *cheapest_edits(bytes(seen))

    found = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"
    return _stream(_in_order(codes, F.col("turn").asc_nulls_first(), F.col("key")), read_all, found)


def _faults(codes: bytes) -> tuple[int, int, int, int]:
    """How many turns are blank, repeated and truncated, and how many
    neighbours' roles don't go together."""
    of_kind = [sum(codes.count(4 * fault + role) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    roles = codes.translate(bytes((INITIALS + "-").encode()[code % 4] for code in range(256)))
    return *of_kind, max(0, len(codes) - 1) - sum(roles.count(pair) for pair in (b"su", b"ua", b"au"))


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 0, ``role``,
    ``text`` and ``edit`` of every turn that stays or is new.

    ``repairs`` is what ``find_repairs`` gave for ``turns``.  Each partition's rows
    come out in order.  New turns have an empty text.
    """
    texts = _as_read(turns).withColumn("edits", F.lit(None).cast("string"))
    nothing = {c: F.lit(None) for c in ("turn", "role", "text")}
    both = texts.unionByName(repairs.select("conv_id", "edits").withColumns(nothing))
    order = [F.col("edits").isNull(), F.col("turn").asc_nulls_first(), _text_key(F.col("role"), F.col("text"))]

    def edit_all(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, held in groupby(rows, itemgetter(0)):
            edits, top, position = next(held)[4], START, 0
            for edit in edits:
                _, _, role, text, _ = (None, None, None, "", None) if edit == "I" else next(held)
                if edit == "D":
                    continue
                if edit != "K":
                    role = "assistant" if top == USER else "user"
                top = SHIFTS[role[0]][top]
                yield conv_id, position, role, text, edit
                position += 1

    rows = _in_order(both.select("conv_id", "turn", "role", "text", "edits"), *order)
    return _stream(rows, edit_all, "position long, role string, text string, edit string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation as ``apply_repairs`` returns it: its turns
    as ``role:text``, one per line."""

    def digest_all(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, held in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for _, position, role, text, _ in held:
                digest.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return _stream(repaired, digest_all, "sha256 string")

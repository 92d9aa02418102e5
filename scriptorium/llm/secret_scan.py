"""Finding secrets in texts: known forms, and strings too random for words.

Known forms are values assigned to telling names, cloud access keys and long
hexadecimal strings.  Beyond these, a window slides over every long unbroken
string; where the Shannon entropy of its characters is higher than texts reach
with the characters that the string is made of, it is likely a key.  Less
entropy will do where pairs of letters are rare in words.  Character counts
change by one in and one out per step, so the scan takes linear time.
What is on an allow-list is let through.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import repeat
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Runs of fewer than 24 characters are no match, and runs can't overlap.
HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Bits per character that a window must reach, by the first class that holds all
# of the string.  Letters alone are words until they hardly repeat.
CLASSES = [
    (re.compile(r"[0-9]+"), 3.2),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.2),
    (re.compile(r"[a-z/_=-]+|[A-Z/_=-]+"), 4.3),
    (re.compile(r"[A-Za-z/_=-]+"), 4.15),
    (re.compile(r"[A-Za-z0-9]+"), 3.7),
    (re.compile(r""), 3.8),
]
# Random letters seldom reach that.  Where so many bits of evidence from pairs of
# neighbouring letters speak against words, fewer bits per character will do.
LEAST_EVIDENCE = 10
UNLIKE_WORDS = 3.0
# For each first letter from a to z, and each second one, how many bits a pair speaks
# for random letters, plus 4.  Counted over the distinct words of program messages in
# English, German, French, Spanish, Italian, Dutch, Portuguese and Polish.
_PAIRS = """
    32224434343120436121344644 27783887378477379457397969 27563772364567269453488975 25652666266555259445466866
    33223435353221436112444455 47764578397577479566599989 25652755386554359445376978 27763876397666369565487978
    23232436544231346322545564 48975899597887689868599998 26673875396666359555476979 25542656276355259644467857
    13662777386646339656477978 25322415254544258522456845 44334445464321437123343766 27663765497467348354487879
    79999999899999999999499999 14431546274434257433355855 25352553273445336532356755 15551664275456259234366846
    34454547464332648233766766 38783889499788489778789999 29774987498786579669699959 67676888698879769875899889
    36565768576655559655686987 37774987498876589878697957
"""
EVIDENCE = {
    first + second: int(bits) - 4
    for first, row in zip(ascii_lowercase, _PAIRS.split())
    for second, bits in zip(ascii_lowercase, row)
}
# What looks random and is no secret: UUIDs, runs of the alphabet or of digits,
# the word that marks samples, and the secret key that cloud manuals print.
ALLOWED = (
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"abcdefghij(klmnopqrstuvwxyz)?|(0123456789|1234567890)+",
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    r"example",
)
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
KINDS = ("assign", "access", "hex", "entropy")


def window_limits(text: str, limit: float, size: int = WINDOW) -> Iterator[float]:
    """The entropy that each window of ``text`` needs: ``limit`` bits, or fewer
    where its letters are unlike words."""
    lower, evidence = text.lower(), 0
    for end in range(2, len(text) + 1):
        evidence += EVIDENCE.get(lower[end - 2 : end], 0)
        if end >= size:
            yield min(limit, UNLIKE_WORDS) if evidence >= LEAST_EVIDENCE else limit
            evidence -= EVIDENCE.get(lower[end - size : end - size + 2], 0)


def entropy_windows(text: str, limit: float | Iterator[float], size: int = WINDOW) -> Iterator[tuple[int, int]]:
    """The parts of ``text`` covered by windows of ``size`` characters whose
    entropy is at least ``limit`` bits, overlapping windows joined.  ``limit``
    may give a number for each window."""
    limits = limit if isinstance(limit, Iterator) else repeat(limit)
    # With counts c that sum up to size, the entropy is log(size) - sum(c log c) / size.
    cost = [0.0] + [c * math.log2(c) for c in range(1, size + 1)]
    counts: dict[str, int] = {}
    total, begin, end = 0.0, None, 0
    for i, c in enumerate(text):
        if i >= size:
            n = counts[text[i - size]]
            counts[text[i - size]] = n - 1
            total += cost[n - 1] - cost[n]
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += cost[n + 1] - cost[n]
        if i >= size - 1 and total <= (math.log2(size) - next(limits)) * size + 1e-9:
            start = i - size + 1
            if begin is not None and start > end:
                yield begin, end
                begin = None
            begin, end = start if begin is None else begin, i + 1
    if begin is not None:
        yield begin, end


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, overlapping ones made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def outside(spans: list[tuple[int, int]], start: int, end: int) -> Iterator[tuple[int, int]]:
    """What the spans, in order and apart, leave of ``start`` to ``end``."""
    for a, b in spans:
        if start < min(a, end):
            yield start, min(a, end)
        start = max(start, b)
    if start < end:
        yield start, end


def find_secrets(text: str | None, allowed: re.Pattern) -> list[dict]:
    """The spans of one whole text, in code points, by start and then kind.
    Known forms and what is ``allowed`` are cut out of the unbroken strings that
    hold them, and what is left on either side is searched for random strings."""
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known, met = joined((a, b) for _, a, b in found), 0
    for m in CANDIDATE.finditer(text):
        while met < len(known) and known[met][1] <= m.start():
            met += 1
        first = met
        while met < len(known) and known[met][1] <= m.end():
            met += 1
        harmless = [a.span() for a in allowed.finditer(text, *m.span()) if a[0]]
        for start, end in outside(joined(known[first : met + 1] + harmless), *m.span()):
            part = text[start:end]
            if len(part) < WINDOW:
                continue
            limit = next(bits for letters, bits in CLASSES if letters.fullmatch(part) or not letters.pattern)
            found += [("entropy", start + a, start + b) for a, b in entropy_windows(part, window_limits(part, limit))]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [dict(zip(("kind", "start", "end"), s)) for s in found]


def add_secrets(docs: DataFrame, text_col: str = "text", allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``: each span's kind (assign, access, hex or
    entropy), start and end (exclusive) in the whole text.  Null and empty texts
    have none.  ``allow`` lists patterns, in either case, of what is never
    reported for its entropy, while the rest of the same string still is; known
    forms are always reported."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        allowed = re.compile("|".join(f"(?:{p})" for p in allow) or r"(?!)", re.IGNORECASE)
        return pa.array((find_secrets(t.as_py(), allowed) for t in texts), pa.list_(SPAN))

    return docs.withColumn("secrets", scan(F.col(text_col)))

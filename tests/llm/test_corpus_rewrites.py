"""Fill-in-the-middle texts, repaired conversations and fingerprints against
plain versions of each."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from scriptorium.llm import dialogue
from scriptorium.llm.dialogue import apply_repairs, cheapest_edits, conversation_digests, find_repairs
from scriptorium.llm.fill_middle import cut_lines, fill_in_middle, restored


def plain_fim(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output), one unit at a time."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_fill_in_middle_equals_cutting_line_by_line(spark):
    rng = random.Random(1)
    texts = [None, "", "\n", "\n\n", "x", "x\n", "a<P>b\n", "\r\n\x0b\n", "\U0001f600\nß\né", "z" * 100_000 + "\n" + "y" * 70_000,
             "<\nS>\n", "\n" * 5_000]
    texts += ["".join(rng.choices("ab\n\nß日\U0001f600< ", k=rng.randrange(60))) for _ in range(500)]
    rows = [(None if i == 20 else i // 2, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim string").repartition(3)
    cut = fill_in_middle(docs).withColumn("back", restored(F.col("fim.output"), F.col("fim.form"))).collect()
    got = sorted((str(r.doc_id), r.text or "", tuple(r.fim[k] for k in ("n", "form", "prefix_chars", "middle_chars", "output"))) for r in cut)
    assert got == sorted((str(i), t or "", plain_fim(i, t)) for i, t, _ in rows)
    assert all(r.back == (r.text or "") for r in cut)
    assert {r.fim.form for r in cut} == {"plain", "psm", "spm"}


def test_texts_that_are_not_cut_stay_plain(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc\n") for i in range(50)], "doc_id long, text string")
    assert {r.fim.form for r in fill_in_middle(docs, percent=0).collect()} == {"plain"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_line_ends_across_word_borders():
    data = np.frombuffer(b"\n" * 9 + b"abcdefg\n" * 3 + b"x", np.uint8)
    starts, ends = np.array([0, 3, 9, 33, 34]), np.array([9, 3, 34, 34, 34])
    n, low, high = cut_lines(data, starts, ends, np.array([7, 5, 4, 1, 0]), np.array([9, 5, 2, 0, 0]))
    assert n.tolist() == [9, 0, 4, 1, 0]
    assert low.tolist() == [7, 3, 25, 33, 34] and high.tolist() == [9, 3, 34, 34, 34]


# -- conversations, all made up for the tests ----------------------------------

def plain_edits(codes):
    """The least (cost, edits) of all ways to edit, with up to two new turns in each gap."""
    best = None
    for own in product("KRD", repeat=len(codes)):
        for new in product(range(3), repeat=len(codes) + 1):
            cost, roles, edits = 0, "", ""
            for i, count in enumerate(new):
                for _ in range(count):
                    roles += "a" if roles.endswith("u") else "u"
                edits, cost = edits + "I" * count, cost + 3 * count
                if i == len(codes):
                    break
                fault, role = divmod(codes[i], 4)
                edits += own[i]
                if own[i] == "D":
                    cost += 4
                    continue
                cost += 3 * (own[i] == "R") + 3 * (fault == dialogue.TRUNCATED) + 100 * (fault > dialogue.TRUNCATED)
                roles += "sua-"[role] if own[i] == "K" else "a" if roles.endswith("u") else "u"
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, edits) < best):
                best = cost, edits
    return best


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(2)
    cases = [b"", *(bytes([c]) for c in range(16)), *(bytes(rng.choices(range(16), weights=[6] * 8 + [1] * 8, k=3)) for _ in range(150))]
    cases += [bytes(rng.choices(range(8), k=4)) for _ in range(12)]
    for codes in cases:
        assert cheapest_edits(codes) == plain_edits(codes), codes


def test_long_conversations_are_parsed_in_runs(monkeypatch):
    rng = random.Random(3)
    cases = [bytes(rng.choices(range(16), weights=[6] * 4 + [2] * 4 + [1] * 8, k=rng.randrange(40))) for _ in range(200)]
    cases += [bytes([1] * 41), bytes([2] * 40), bytes([0, 1, 1, 1] * 9)]
    whole = [cheapest_edits(c) for c in cases]
    monkeypatch.setattr(dialogue, "RUN", 3)
    assert [cheapest_edits(c) for c in cases] == whole


def test_a_very_long_conversation_is_parsed(spark):
    cost, edits = cheapest_edits(bytes([1] * 100_001))
    assert cost == 3 * 50_001 and len(edits) - edits.count("I") == 100_001


def repairs_of(spark, turns):
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, edits string")
    found = find_repairs(rows)
    fixed = apply_repairs(rows, found)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(fixed).collect()}
    kept = {}
    for r in sorted(fixed.collect(), key=lambda r: (str(r.conv_id), r.position)):
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv_id, held in kept.items():
        assert digests[conv_id] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in held).encode()).hexdigest()
    return {r.conv_id: tuple(r)[1:] for r in found.collect()}, kept


def test_conversations_are_repaired(spark):
    found, kept = repairs_of(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 4, "assistant", " \t"), (2, 5, "assistant", "Well"),
        (3, None, None, None), (3, None, "tool", "x."),
        (None, 7, "user", "Still here? \n"), (None, 2**60, "user", "Yes!"),
        (5, 1, "", "No role."),
    ])
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK") and len(kept[1]) == 3
    assert found[2] == (3, 1, 1, 1, 2, 11, "KDDK") and kept[2] == [("user", "Hi?"), ("assistant", "Well")]
    assert found[3][:5] == (0, 1, 0, 0, 1) and 3 not in kept
    assert found[None] == (2**60 - 8, 0, 0, 0, 1, 3, "KR") and kept[None] == [("user", "Still here? \n"), ("assistant", "Yes!")]
    assert found[5] == (0, 0, 0, 0, 0, 4, "D")


def test_no_conversations(spark):
    assert repairs_of(spark, []) == ({}, {})


# -- fingerprints --------------------------------------------------------------

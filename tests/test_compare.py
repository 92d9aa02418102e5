"""Comparing transcripts, and ingesting files that lie in a landing folder."""

from __future__ import annotations

import os
import random

from conftest import table_folder
from helpers import NOW, T0, as_set, ledger, ledger_row, table

from scriptorium import jobs
from scriptorium.operators.compare import compare_transcripts, word_edits


def table_edits(old, new):
    """The edit distance by its full table."""
    row = list(range(len(new) + 1))
    for i, a in enumerate(old, 1):
        before, row = row, [i]
        for j, b in enumerate(new, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return row[-1]


def test_word_edits_equal_the_full_table():
    rng = random.Random(3)
    for _ in range(3_000):
        old, new = ([rng.choice("abcd") for _ in range(rng.randrange(12))] for _ in range(2))
        assert word_edits(old, new) == table_edits(old, new), (old, new)
    old = [rng.choice("abcdefgh") for _ in range(300)]
    for new in (old + old[-9:] * 40, old[5:] + ["x"], rng.sample(old, 300)):
        assert word_edits(old, new) == word_edits(new, old) == table_edits(old, new)


def test_long_texts_with_a_repeated_end():
    text = [str(i) for i in range(30_000)]
    changed = ["first", *text[1:], *text[-3:] * 2_000]
    assert word_edits(text, changed) == 6_001


def test_which_texts_and_replies_count(spark):
    docs = ledger(spark, [
        ledger_row("a", "/s/a.mp3", "completed", "older text here"),
        ledger_row("a", "file:/s/a.mp3", "completed", "Don\'t stop, now", ts=NOW),
        ledger_row("a", "/s/a.mp3", "completed", "zz", ts=NOW),
        ledger_row("a", "/s/a.mp3", "completed", "no time", ts=None),
        ledger_row("b", "/s/b.mp3", "completed", ""), ledger_row("c", "/s/c.mp3", "failed", "text"),
        ledger_row("d", "/s/d.mp3", "completed", "one two"), ledger_row("e", "/s/e.mp3", "completed", "?!", ts=T0),
        ledger_row("f", "/s/f.mp3", "completed", "one two"),
    ])
    replies = [("file:/s/a.mp3", "don t STOP"), ("file:/s/a.mp3", "don t STOP"), ("/s/b.mp3", "x"), ("/s/c.mp3", "x"),
               ("/s/d.mp3", None), ("/s/e.mp3", "new"), ("/s/gone.mp3", "x"), (None, "x")]
    rows = [(p, "speech", 2, r, None) for p, r in replies] + [("/s/f.mp3", "speech", 2, None, "no answer")]
    found = compare_transcripts(docs, table(spark, "recorded_replies", rows))
    assert as_set(found) == [
        ("/s/d.mp3", 2, 2, 1.0, None), ("/s/e.mp3", 0, 1, None, None), ("/s/f.mp3", 2, None, None, "no answer"),
        ("file:/s/a.mp3", 4, 1, 0.25, None),
    ]


def test_most_transcripts_of_the_model_on_trial_are_close(spark):
    rows = jobs.compare_speech_models(spark, table_folder("sf0.01")).collect()
    assert len({r.volume_path for r in rows}) == len(rows) > 0
    answered = [r for r in rows if r.error is None]
    assert sum(r.edits == 0 for r in answered) and sum(r.edits > 0 for r in answered)
    assert all(r.edits >= 0 and (r.error_rate is None) == (r.words == 0) for r in answered)

"""Expected rows, written by hand, for waits, job load, the word index, ledger
repair and retries."""

from __future__ import annotations

import datetime

from helpers import UTC, as_set, ledger, ledger_row, media, table

from scriptorium.operators import history


def at(day, hour=0, minute=0, second=0):
    return datetime.datetime(2024, 6, day, hour, minute, second, tzinfo=UTC)


def test_waits_run_from_first_upload_to_first_text(spark):
    rows = ledger(spark, [
        ledger_row("a", "/s/a.mp3", "completed", ts=at(1, 10)), ledger_row("a", "/s/a.mp3", "processing", ts=at(1, 12)),
        ledger_row("b", "/s/b.mp3", "completed", ts=at(1, 11)), ledger_row("c", "/s/c.mp3", "processing", ts=at(1, 11)),
        ledger_row("d", "/s/d.txt", "error", ftype=".txt", ts=at(2)),
    ])
    updates = table(spark, "status_updates", [
        ("a", "completed", "x", "", at(1, 9)),  # before the upload
        ("a", "completed", "x", "", at(1, 10, 1)), ("a", "completed", "x", "", at(1, 10, 1)),
        ("c", "error", "", "no", at(1, 12)), ("C", "completed", "x", "", at(1, 12)),
    ])
    outcomes = table(spark, "outcomes", [("s", "b", "SUCCEEDED", "x", None, at(1, 11, 0, 30)), ("t", "c", "FAILED", None, "e", at(1, 12))])
    assert as_set(history.time_to_text(rows, updates, outcomes)) == [
        (datetime.date(2024, 6, 1), "audio", 3, 2, 30, 60), (datetime.date(2024, 6, 2), None, 1, 0, None, None)]


def test_load_counts_both_ends_and_midnight(spark):
    def report(job, state, moment):
        return (job, "d", state, None, None, moment)

    outcomes = table(spark, "outcomes", [
        report("a", "PENDING", at(1, 10)), report("a", "PENDING", at(1, 10)), report("a", "SUCCEEDED", at(1, 10, 2)),
        report("a", "FAILED", at(1, 15)),  # later reports of a finished job don't count
        report("b", "RUNNING", at(1, 10, 2)), report("b", "CLOSED", at(1, 10, 59)),
        report("c", "RUNNING", at(1, 23, 58)),  # times out after midnight
        report("d", "RUNNING", at(2, 0, 3)), report("d", "FAILED", at(2, 0, 3)),
    ])
    assert as_set(history.parse_job_load(outcomes)) == [
        (datetime.date(2024, 6, 1), 3, 2, at(1, 10, 2).replace(tzinfo=None)),
        (datetime.date(2024, 6, 2), 2, 2, at(2, 0, 3).replace(tzinfo=None))]


def test_words_are_runs_of_letters_and_numbers(spark):
    texts = spark.createDataFrame([("1", "Don't stop, DON"), ("2", "stop été 日本語 x2"), ("3", "..."), ("4", None)], "document_id string, text string")
    assert as_set(history.word_index(texts)) == [
        ("don", "1", 2, 1), ("stop", "1", 1, 2), ("stop", "2", 1, 2), ("t", "1", 1, 1), ("x2", "2", 1, 1),
        ("été", "2", 1, 1), ("日本語", "2", 1, 1)]


def test_repair_keeps_finished_text_and_every_dropped_copy(spark):
    rows = ledger(spark, [
        ledger_row("a", "file:/s/a.mp3", "completed", "text", ts=at(1)), ledger_row("a", "/s/a.mp3", "processing", ts=at(5)),
        ledger_row("b", "/s/b.mp3", "completed", "", ts=at(1)), ledger_row("b", "/s/b.mp3", "failed", None, ts=at(2)),
        ledger_row("c", "/s/c.mp3", "error", ts=at(1)), ledger_row("c", "/s/c.mp3", "error", ts=at(1)),
        ledger_row("c", "/s/C.mp3", "error", ts=at(1)),
    ])
    kept, dropped = history.repair_ledger(rows)
    assert as_set(kept, "document_id", "volume_path", "parse_status", "copies") == [
        ("a", "/s/a.mp3", "completed", 2), ("b", "/s/b.mp3", "failed", 2), ("c", "/s/C.mp3", "error", 1), ("c", "/s/c.mp3", "error", 2)]
    assert as_set(dropped, "document_id", "parse_status") == [("a", "processing"), ("b", "completed"), ("c", "error")]
    again, none = history.repair_ledger(kept.drop("copies"))
    assert as_set(again.drop("copies")) == as_set(kept.drop("copies")) and none.count() == 0


def test_the_first_success_counts_else_the_last_failure(spark):
    # Made-up replies of an unreliable model.
    replies = table(spark, "model_replies", [
        ("file:/a", 2, "two", None), ("file:/a", 1, None, "busy"), ("file:/a", 3, "three", None),
        ("/b", 1, None, "busy"), ("/b", 4, "part", "cut"), ("/b", 6, "late", None), ("/c", 9, "late", None), ("/d", 5, None, None),
    ])
    assert as_set(history.counting_replies(replies)) == [
        ("/a", 2, "two", None), ("/b", 4, "part", "cut"), ("/d", 5, None, None)]


def test_a_lost_ledger_comes_back_from_saved_replies(spark):
    names = ["a.MP3", "b.mp3", "c.mov", "d.pdf", "e.pdf", "f.mp3", "g.txt", ".mp3"]
    files = media(spark, [(f"file:/s/{n}", b"x") for n in names], mtime=at(1))
    predictions = table(spark, "predictions", [("a", ["hi"]), ("a", ["hello"]), ("c", None), ("d", ["not for documents"])])
    results = table(spark, "model_results", [("file:/s/a.MP3", ("no", None)), ("file:/s/b.mp3", (None, "bad")), ("file:/s/c.mov", ("no", None))])
    trees = table(spark, "parse_trees", [("d", '{"document": {"elements": [{"content": "page"}]}}')])
    rebuilt = history.rebuild_ledger(files, predictions, results, trees)
    assert as_set(rebuilt, "document_id", "file_type", "volume_path", "parsed_content", "parse_status", "parse_metadata") == [
        ("", ".mp3", "/s/.mp3", "", "processing", ""),
        ("a", ".mp3", "/s/a.MP3", "hello", "completed", ""),
        ("b", ".mp3", "/s/b.mp3", None, "failed", "bad"),
        ("c", ".mov", "/s/c.mov", "", "completed", ""),
        ("d", ".pdf", "/s/d.pdf", "page", "completed", ""),
        ("e", ".pdf", "/s/e.pdf", "", "processing", ""),
        ("f", ".mp3", "/s/f.mp3", "", "processing", ""),
    ]

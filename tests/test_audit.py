"""Expected rows, written by hand, for ledger audits and failure reports."""

from __future__ import annotations

import datetime

import pytest
from helpers import as_set, ledger, ledger_row, media

from scriptorium.operators import audit, reports

DAY = datetime.date(2024, 6, 1)


@pytest.fixture(scope="module")
def rows(spark):
    return ledger(spark, [
        ledger_row("a", "file:/s/a.mp3", "completed", "text"),
        ledger_row("a", "/s/a.mp3", "completed", "text"),
        ledger_row("b", "/s/b.mp3", "failed", None, "Trace\n  boom \n\n"),
        ledger_row("c", "/s/c.pdf", "error", "", "boom", ftype=".pdf"),
        ledger_row("d", "/s/d.mp3", "completed", " "),
        ledger_row("e", "/s/gone.mp3", "completed", ""),
        ledger_row("f", "/s/f.mp3", "completed", None),
    ])


@pytest.fixture(scope="module")
def store(spark):
    sizes = {"a.mp3": 1, "b.mp3": 2, "c.pdf": 3, "d.mp3": 4, "f.mp3": 6, "new.MP3": 5, "new.txt": 9}
    return media(spark, [(f"file:/s/{name}", b"x" * n) for name, n in sizes.items()])


def test_paths_on_one_side_only(rows, store):
    assert as_set(audit.reconcile_store_with_ledger(store, rows)) == [
        ("/s/gone.mp3", "ledger_only", 1, None), ("/s/new.MP3", "store_only", 0, 5), ("/s/new.txt", "store_only", 0, 9)]


def test_repeated_ids_and_whether_copies_agree(rows):
    assert as_set(audit.duplicate_ledger_keys(rows)) == [("a", 2, 2, False, ["completed"])]
    same = rows.where("document_id = 'b'")
    assert as_set(audit.duplicate_ledger_keys(same.union(same))) == [("b", 2, 1, True, ["failed"])]


def test_only_the_file_scheme_is_dropped(rows):
    normal = audit.normalize_ledger_paths(rows)
    assert as_set(normal, "volume_path")[:2] == [("/s/a.mp3",), ("/s/a.mp3",)]
    assert as_set(normal.drop("volume_path")) == as_set(rows.drop("volume_path"))


def test_pending_files_by_route_and_state(rows, store):
    assert as_set(audit.pending_work_by_route(store, rows)) == [
        ("audio", "completed", 1, 6), ("audio", "failed", 1, 2), ("audio", "new", 1, 5), ("document", "error", 1, 3)]


def test_failures_by_their_last_line(rows):
    assert as_set(reports.error_message_summary(rows)) == [("error", "boom", 1, [".pdf"]), ("failed", "boom", 1, [".mp3"])]


def test_documents_per_day_and_route(rows):
    assert as_set(reports.daily_ingest_counts(rows)) == [(DAY, "audio", 6, 5, 1, 0, 9), (DAY, "document", 1, 0, 1, 0, 0)]


def test_completed_rows_without_text(rows, store):
    assert as_set(reports.empty_transcript_audit(rows, store)) == [
        ("d", "/s/d.mp3", ".mp3", "blank", False), ("e", "/s/gone.mp3", ".mp3", "empty", False),
        ("f", "/s/f.mp3", ".mp3", "null", True)]

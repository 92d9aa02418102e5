"""Ledger mutations on hand-built rows: merge, updates, settle, delete,
lookup and opening a ledger."""

from __future__ import annotations

import datetime
import os

import pytest

from helpers import NOW, T0, ledger, ledger_row, table


def results(spark, rows):
    return spark.createDataFrame(rows, "volume_path string, parsed_content string, parse_status string, "
                                       "parse_metadata string")


def test_page_queries_on_empty_ledgers_and_ties(spark):
    from scriptorium.operators import reports

    empty = ledger(spark, [])
    assert reports.document_dashboard(empty).count() == 0
    assert [tuple(r) for r in reports.document_stats(empty).collect()] == [(0, 0, 0, 0, False)]
    # Three rows share the threshold time; all of them compete for the last places.
    later = T0 + datetime.timedelta(hours=1)
    rows = ledger(spark, [ledger_row("d", "/m/d.pdf", "completed", ftype=".pdf", ts=later),
                          ledger_row("c", "/m/c.pdf", "processing", ftype=".pdf", ts=T0),
                          ledger_row("a", "/m/a.pdf", "completed", ftype=".pdf", ts=T0),
                          ledger_row("b", "/m/b.mp3", "completed", ts=T0),
                          ledger_row("z", "/m/z.mp3", "completed", ts=T0 - datetime.timedelta(days=1))])
    page = reports.list_documents(rows, 3).collect()
    assert [(r["position"], r["document_id"]) for r in page] == [(1, "d"), (2, "a"), (3, "b")]
    stats = reports.document_stats(rows, limit=3).first()
    assert (stats["total"], stats["pdfs"], stats["audio"], stats["any_processing"]) == (3, 2, 1, False)

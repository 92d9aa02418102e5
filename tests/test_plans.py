"""Whole pipelines on hand-built tables: backfill (with resume) and ingest."""

from __future__ import annotations

import datetime
import os

from helpers import NOW, T0, CountingBackend, as_set, counts, ledger, ledger_row, media, table
from scriptorium.backends.tagged import TaggedAudioExtractor, TaggedDocumentParser, TaggedSpeechModel
from scriptorium.plans.backfill import backfill, backfill_until_stable
from scriptorium.sources.store import StoreMount

NAIVE_NOW = NOW.replace(tzinfo=None)

# Made-up store: tagged-text audio files, one corrupt, one upper-case suffix.
STORE = [
    ("file:/s/new.mp3", b"OK:new text"),
    ("file:/s/failed.mp3", b"OK:second try"),
    ("file:/s/stuck.MP3", b"OK:unstuck"),
    ("file:/s/empty.mp3", b"OK:filled"),
    ("file:/s/done.mp3", b"OK:should not be read"),
    ("file:/s/bad.mp3", b"BAD:\x00"),
    ("file:/s/song.wav", b"OK:not audio we handle"),
]


def base_ledger(spark):
    return ledger(spark, [
        ledger_row("failed", "file:/s/failed.mp3", "failed", None, "corrupt media"),
        ledger_row("stuck", "/s/stuck.MP3", "processing"),
        ledger_row("empty", "/s/empty.mp3", "completed", ""),
        ledger_row("done", "/s/done.mp3", "completed", "finished"),
        ledger_row("gone", "/s/gone.mp3", "error", "", "boom"),
    ])


def expected_backfill():
    return sorted([
        ("failed", "failed.mp3", ".mp3", T0.replace(tzinfo=None), "file:/s/failed.mp3", "second try",
         "completed", "batch_transcribe"),
        ("stuck", "stuck.MP3", ".mp3", T0.replace(tzinfo=None), "/s/stuck.MP3", "unstuck", "completed",
         "batch_transcribe"),
        ("empty", "empty.mp3", ".mp3", T0.replace(tzinfo=None), "/s/empty.mp3", "", "completed", ""),
        ("done", "done.mp3", ".mp3", T0.replace(tzinfo=None), "/s/done.mp3", "finished", "completed", ""),
        ("gone", "gone.mp3", ".mp3", T0.replace(tzinfo=None), "/s/gone.mp3", "", "error", "boom"),
        ("new", "new.mp3", ".mp3", NAIVE_NOW, "/s/new.mp3", "new text", "completed", "batch_transcribe"),
        ("bad", "bad.mp3", ".mp3", NAIVE_NOW, "/s/bad.mp3", None, "failed", "corrupt media"),
    ])


def test_backfill_on_hand_built_store(spark, scratch):
    model = CountingBackend(TaggedSpeechModel(), os.path.join(scratch, "calls"))
    run = backfill(media(spark, STORE), base_ledger(spark), model, NOW)
    assert as_set(run.ledger) == expected_backfill()
    assert (run.pending, run.inserted, run.updated) == (5, 2, 2)
    _, calls, per_file = counts(os.path.join(scratch, "calls"))
    assert calls == 5 and max(per_file.values()) == 1
    assert b"should not be read".hex() not in "".join(per_file)


def test_nothing_pending_writes_nothing(spark, scratch):
    store = media(spark, [("file:/s/done.mp3", b"OK:x")])
    state = os.path.join(scratch, "state")
    run = backfill(store, base_ledger(spark), TaggedSpeechModel(), NOW, state=state)
    assert run.pending == 0 and run.ledger_location is None
    assert not os.path.exists(state)
    assert as_set(run.ledger) == as_set(base_ledger(spark))


def test_resumed_backfill_matches_one_run_and_calls_each_file_once(spark, scratch):
    model = CountingBackend(TaggedSpeechModel(), os.path.join(scratch, "calls"))
    state = os.path.join(scratch, "state")
    store, base = media(spark, STORE), base_ledger(spark)
    first = backfill(store, base, model, NOW, state=state, waves=3, max_waves=1)
    assert not first.complete
    second = backfill(store, base, model, NOW, state=state, waves=3)
    third = backfill(store, base, model, NOW, state=state, waves=3)
    assert as_set(second.ledger) == expected_backfill() == as_set(third.ledger)
    _, calls, per_file = counts(os.path.join(scratch, "calls"))
    assert calls == 5 and max(per_file.values()) == 1


def test_until_stable_settles_and_is_a_fixed_point(spark):
    final, rounds = backfill_until_stable(media(spark, STORE), base_ledger(spark), TaggedSpeechModel(), NOW)
    assert rounds == 2 and as_set(final) == expected_backfill()
    again, rounds_again = backfill_until_stable(media(spark, STORE), final, TaggedSpeechModel(), NOW)
    assert rounds_again == 1 and as_set(again) == as_set(final)


def test_backfill_all_types_routes_each_file(spark):
    store = media(spark, [("file:/s/v.MOV", b"VID:OK:spoken"), ("file:/s/d.pdf", b"OK:a\nb"),
                          ("file:/s/n.mp4", b"OK:no tag"), ("file:/s/t.txt", b"OK:ignored")])
    backends = {"speech": TaggedSpeechModel(), "parser": TaggedDocumentParser(),
                "extractor": TaggedAudioExtractor()}
    run = backfill(store, ledger(spark, []), backends, NOW, suffixes=(".mov", ".pdf", ".mp4"),
                   done_type=None, insert_type=None)
    got = as_set(run.ledger, "document_id", "file_type", "parsed_content", "parse_status", "parse_metadata")
    assert got == [("d", ".pdf", "a\n\nb", "completed", "batch_transcribe"),
                   ("n", ".mp4", None, "failed", "no audio stream"),
                   ("v", ".mov", "spoken", "completed", "batch_transcribe")]


def test_backfill_reads_only_pending_files_from_a_real_store(spark, scratch):
    from scriptorium.sources.media import scan_media

    folder = os.path.join(scratch, "s")
    os.makedirs(folder)
    for path, data in STORE:
        with open(os.path.join(folder, path.rsplit("/", 1)[-1]), "wb") as f:
            f.write(data)
    rows = [(d, os.path.join(folder, n), s, c, m) for d, n, s, c, m in [
        ("failed", "failed.mp3", "failed", None, "corrupt media"),
        ("done", "done.mp3", "completed", "finished", ""),
    ]]
    base = ledger(spark, [ledger_row(d, p, s, c, m) for d, p, s, c, m in rows])
    listing = scan_media(spark, folder)
    model = CountingBackend(TaggedSpeechModel(), os.path.join(scratch, "calls"))
    run = backfill(listing, base, model, NOW, store=StoreMount("/"))
    got = as_set(run.ledger, "document_id", "parsed_content", "parse_status")
    assert got == [("bad", None, "failed"), ("done", "finished", "completed"),
                   ("empty", "filled", "completed"), ("failed", "second try", "completed"),
                   ("new", "new text", "completed"), ("stuck", "unstuck", "completed")]
    _, calls, per_file = counts(os.path.join(scratch, "calls"))
    assert calls == 5 and b"should not be read".hex()[:20] not in "".join(per_file)


def test_store_upload_bytes_round_trips_every_upload(spark):
    import hashlib

    from conftest import table_folder
    from scriptorium import jobs
    from scriptorium.sources.tables import read_table

    folder = table_folder("sf0.01")
    report = jobs.store_upload_bytes(spark, folder).collect()
    uploads = read_table(spark, folder, "uploads").collect()
    first = {}
    for r in sorted(uploads, key=lambda r: r["received_at"]):
        first.setdefault(r["upload_key"], r)
    admitted = {k for k, r in first.items()
                if r["length"] <= 209_715_200 and _suffix(r["filename"]) in ALLOWED}
    assert {r["upload_key"] for r in report} == admitted
    for r in report:
        h = hashlib.md5(r["upload_key"].encode("utf-8")).hexdigest()
        assert r["document_id"] == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
        assert r["written"] and r["error"] is None
        with open(r["volume_path"], "rb") as f:
            assert f.read() == bytes(first[r["upload_key"]]["content"])


ALLOWED = {".pdf", ".png", ".jpg", ".jpeg", ".tiff", ".bmp", ".mp3", ".mp4", ".mov", ".avi", ".webm"}


def _suffix(name):
    name = name.lstrip(" ").rsplit("/", 1)[-1]
    i = name.rfind(".")
    return name[i:].lower() if 0 < i < len(name) - 1 else ""


def test_waves_follow_the_pending_count(spark, scratch):
    model = CountingBackend(TaggedSpeechModel(), os.path.join(scratch, "calls"))
    state = os.path.join(scratch, "state")
    run = backfill(media(spark, STORE), base_ledger(spark), model, NOW, state=state, wave_files=2)
    assert as_set(run.ledger) == expected_backfill()
    saved = [n for n in os.listdir(state) if n.startswith("results-")]
    assert len(saved) == 3
    _, calls, _ = counts(os.path.join(scratch, "calls"))
    assert calls == 5

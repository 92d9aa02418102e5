"""The store as real files: listings, backfills and moves to another root."""

from __future__ import annotations

import os
import tracemalloc
from collections import deque

from pyspark.sql import functions as F

from helpers import NOW, CountingBackend, as_set, counts, ledger, ledger_row, media
from scriptorium.backends.tagged import TaggedSpeechModel
from scriptorium.plans.backfill import backfill
from scriptorium.sources import store
from scriptorium.sources.store import StoreMount, list_store, spread_by_size, store_media
from scriptorium.sources.tables import save

# Made-up files, whose names Spark's own file sources would partly skip or decode.
FILES = {
    "_a.mp3": b"OK:under", ".b.mp3": b"OK:dot", "c d%20[x]{y}*.mp3": b"OK:signs", "ü/ß/é.mp3": b"OK:deep",
    "empty.mp3": b"", "notes.gz": b"not packed", "done.mp3": b"OK:never read",
}


def store_with_files(scratch) -> StoreMount:
    for name, data in FILES.items():
        path = os.path.join(scratch, "old", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return StoreMount("/vol/raw", os.path.join(scratch, "old"))


def test_listing_holds_every_file(spark, scratch):
    listed = list_store(spark, store_with_files(scratch))
    assert as_set(listed) == sorted((f"/vol/raw/{n}", len(d)) for n, d in FILES.items())


def test_listing_an_empty_store(spark, scratch):
    assert list_store(spark, StoreMount("/vol/raw", scratch)).isEmpty()


def small_files(scratch, count: int) -> str:
    folder = os.path.join(scratch, "many")
    os.makedirs(folder)
    for i in range(count):
        with open(os.path.join(folder, f"{i}.mp3"), "wb") as f:
            f.write(b"OK:x")
    return folder


def test_listing_does_not_hold_a_large_folder(scratch):
    folder = small_files(scratch, 5_000)
    deque(store._entries(folder), maxlen=0)  # loads what it needs
    tracemalloc.start()
    deque(store._entries(folder), maxlen=0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000


def test_backfill_of_real_files_skips_one_that_has_gone(spark, scratch):
    mount = store_with_files(scratch)
    base = ledger(spark, [ledger_row("done", "/vol/raw/done.mp3", "completed", "text"),
                          ledger_row("gone", "/vol/raw/gone.mp3", "processing")])
    gone = spark.createDataFrame([("/vol/raw/gone.mp3", 3), ("/vol/raw/late.mp3", 3)], "path string, length long")
    model = CountingBackend(TaggedSpeechModel(), os.path.join(scratch, "calls"))
    run = backfill(list_store(spark, mount).union(gone), base, model, NOW, store=mount)
    assert as_set(run.ledger, "volume_path", "parsed_content", "parse_status") == sorted([
        ("/vol/raw/done.mp3", "text", "completed"), ("/vol/raw/gone.mp3", "", "processing"),
        ("/vol/raw/_a.mp3", "under", "completed"), ("/vol/raw/.b.mp3", "dot", "completed"),
        ("/vol/raw/c d%20[x]{y}*.mp3", "signs", "completed"), ("/vol/raw/ü/ß/é.mp3", "deep", "completed"),
        ("/vol/raw/empty.mp3", None, "failed"),
    ], key=lambda r: tuple((v is not None, str(v)) for v in r))
    assert counts(os.path.join(scratch, "calls"))[1] == 5


def test_waves_take_whole_listing_files(spark, scratch):
    rows = [(f"file:/s/{i}.mp3", f"OK:text {i}".encode()) for i in range(60)]
    listing = save(media(spark, rows).repartition(12), "listing")
    state = os.path.join(scratch, "state")
    run = backfill(listing, ledger(spark, []), TaggedSpeechModel(), NOW, state=state, wave_files=20)
    assert as_set(run.ledger, "parsed_content") == sorted((f"text {i}",) for i in range(60))
    file_of = {r["path"][5:]: r["f"] for r in listing.selectExpr("path", "_metadata.file_path AS f").collect()}
    waves = [n for n in os.listdir(state) if n.startswith("results-")]
    held = [{file_of[r["volume_path"]] for r in spark.read.parquet(os.path.join(state, n)).collect()} for n in waves]
    assert len(waves) == 3 and sum(map(len, held)) == len(set().union(*held)) == 12


def test_many_small_files_share_a_copying_task(spark):
    files = spark.range(40_000).selectExpr("concat('/vol/raw/', id) AS path", "700L AS length")
    assert spread_by_size(files, "path").rdd.getNumPartitions() == 8
    large = files.limit(30).withColumn("length", F.lit(1 << 30))
    assert spread_by_size(large, "path").rdd.getNumPartitions() == 30


def test_tasks_leave_nothing_but_their_files(spark, scratch):
    rows = [(f"/vol/raw/{i % 3}/{i}.mp3", b"OK:x") for i in range(30)]
    written = store_media(spark.createDataFrame(rows, "volume_path string, content binary"), StoreMount("/vol/raw", scratch))
    assert written.where("written").count() == 30
    assert sorted(f"/vol/raw/{d}/{f}" for d in os.listdir(scratch) for f in os.listdir(os.path.join(scratch, d))) == sorted(
        path for path, _ in rows)

"""Behaviour that only shows beyond one task, one file system or clean data."""

from __future__ import annotations

import os
import stat

import pytest
from helpers import NOW, CountingBackend, as_set, counts, ledger, ledger_row, media
from scriptorium.backends.tagged import TaggedSpeechModel
from scriptorium.functions.text import flatten_tree
from scriptorium.operators.reports import list_documents, sample_transcripts_for_review
from scriptorium.plans.backfill import backfill
from scriptorium.sources.media import scan_media
from scriptorium.sources.store import StoreMount, filesystem_of
from scriptorium.sources.tables import committed_folders, file_of_uri, write_new


def test_model_calls_are_spread_over_tasks(spark, scratch):
    store, seen = os.path.join(scratch, "store"), os.path.join(scratch, "seen")
    os.makedirs(store)
    for i in range(40):
        with open(f"{store}/{i}.mp3", "wb") as f:
            f.write(b"OK:%d" % i)
    run = backfill(scan_media(spark, store), ledger(spark, []), CountingBackend(TaggedSpeechModel(), seen), NOW,
                   store=StoreMount("/"))
    opens, calls, _ = counts(seen)
    assert run.inserted == 40
    assert opens >= 4 and sum(counts(seen)[2].values()) == 40


def test_every_selected_suffix_reaches_the_speech_model(spark):
    files = media(spark, [("file:/s/a.wav", b"OK:a"), ("file:/s/.mp3", b"OK:b"), ("file:/s/c.pdf", b"OK:c")])
    run = backfill(files, ledger(spark, []), TaggedSpeechModel(), NOW, suffixes=(".mp3", ".wav"))
    assert as_set(run.ledger, "volume_path", "parsed_content") == [("/s/.mp3", "b"), ("/s/a.wav", "a")]


@pytest.mark.parametrize("path", ["ftp://host/x", "dbfs:/x", "hdfs:/x", "s3a:/x"])
def test_unknown_or_hostless_file_systems_raise(path):
    with pytest.raises(ValueError):
        filesystem_of(path)


def test_local_paths_open_with_and_without_scheme():
    assert {filesystem_of(p)[1] for p in ("/a b/c", "file:/a b/c", "file:///a b/c")} == {"/a b/c"}


def test_odd_folder_names_are_read_back(spark, scratch):
    base = f"{scratch}/a b%41[1]"
    write_new(spark.range(3), f"{base}/part-1")
    assert committed_folders(base, "part-") == [f"{base}/part-1"]
    assert committed_folders(f"{scratch}/none", "part-") == []
    from pyspark.sql import functions as F

    files = {r[0] for r in spark.read.parquet(f"{scratch}/a b%41\\[1\\]/part-1").select(F.input_file_name()).collect()}
    assert spark.read.parquet(*map(file_of_uri, files)).count() == 3


def test_rows_without_a_time_stay_on_the_page(spark):
    rows = [ledger_row(f"d{i:02}", f"/s/{i}.mp3", "completed", ts=NOW if i < 10 else None) for i in range(60)]
    assert list_documents(ledger(spark, rows), 50).count() == 50


def test_samples_do_not_depend_on_how_rows_are_dealt(spark):
    rows = ledger(spark, [ledger_row(f"d{i}", f"/s/{i}.mp3", "completed", f"t{i}") for i in range(3000)])
    first = as_set(sample_transcripts_for_review(rows.repartition(7), 0.1))
    assert first == as_set(sample_transcripts_for_review(rows.coalesce(1), 0.1)) and 200 < len(first) < 400


def test_every_copy_of_a_row_is_drawn_by_itself(spark):
    row = ledger_row("d", "/s/d.mp3", "completed", "text")
    rows = ledger(spark, [row]).crossJoin(spark.range(20_000)).drop("id")
    for seed in range(3):
        found = sample_transcripts_for_review(rows, 0.01, seed).count()
        assert 200 - 56 <= found <= 200 + 56
        assert found == sample_transcripts_for_review(rows.repartition(5), 0.01, seed).count()
    assert sample_transcripts_for_review(rows.limit(0)).count() == 0


def test_one_odd_element_does_not_cost_a_tree_its_text(spark):
    trees = {
        '{"document": {"elements": [1, "x", ["y"], null, {"content": "a"}, {"content": "b"}]}}': "a\n\nb",
        '{"document": {"elements": ["{\\"content\\": \\"no\\"}", {"content": "yes"}]}}': "yes",
        '{"document": {"elements": [{"content": "a"}]}} x': "",
        '{"document": {"elements": [{"content": "a"}]}}{}': "",
        "{'document': {'elements': [{'content': 'a'}]}}": "",
        '{"document": {"elements": [{"content": NaN}]}}': "",
        ' {"document": {"elements": [{"content": 0.12345678901234567890123}, {"content": [1, 2.0, "é"]}]}}\n':
            '0.12345678901234567890123\n\n[1,2.0,"é"]',
        '{"document": {"elements": [{"content": "half \\ud83d and whole \\ud83d\\ude00"}]}}': "half \ufffd and whole \U0001f600",
        '{"document": ' + "[" * 100_000: "", "[]": "", "3": "",
    }
    rows = spark.createDataFrame(list(enumerate(trees)), "i int, tree string")
    found = {r.tree: r.text for r in rows.select("tree", flatten_tree("tree").alias("text")).collect()}
    assert found == trees


def test_trees_with_repeated_keys_and_odd_numbers_keep_their_text(spark):
    trees = {
        '{"x": 1, "x": 2, "document": {"elements": [{"content": "a"}, {"content": 1.50}, {"content": 1e3}]}}': "a\n\n1.50\n\n1e3",
        '{"document": {"elements": [{"content": {"b": 1, "a": [true]}}, {"content": null}, {}, {"content": ""}]}}': '{"b":1,"a":[true]}\n\n',
        '{"document": {"elements": {"content": "a"}}}': "",
        '{"document": {"elements": [{"content": "a"}': "",
        "": "",
    }
    rows = spark.createDataFrame(list(enumerate(trees)), "i int, tree string")
    found = {r.tree: r.text for r in rows.select("tree", flatten_tree("tree").alias("text")).collect()}
    assert found == trees

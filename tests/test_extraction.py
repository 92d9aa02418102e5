"""Extraction and store I/O: one backend start per task, one call per row,
failures kept on their row, bytes round-trip through the store."""

from __future__ import annotations

import os

import pytest

from helpers import CountingBackend, SlowBackend, counts
from scriptorium.backends.tagged import TaggedAudioExtractor, TaggedDocumentParser, TaggedSpeechModel
from scriptorium.operators import extract
from scriptorium.sources.media import scan_named_files
from scriptorium.sources.store import StoreMount, read_media, store_media

# Made-up tagged media for the tests: 'OK:' files carry their text, 'VID:'
# files carry an audio track, anything else is corrupt.
FILES = [("a", b"OK:hello"), ("b", b"BAD:\xff\xfe"), ("c", b"OK:"), ("d", b"OK:\xff"),
         ("e", b""), ("f", b"VID:OK:from video"), ("g", b"VID:BAD")]


def files_df(spark, rows=FILES, parts=3):
    return spark.createDataFrame(rows, "path string, content binary").repartition(parts)


def test_infer_opens_once_per_task_and_calls_once_per_row(spark, scratch):
    backend = CountingBackend(TaggedSpeechModel(), os.path.join(scratch, "count"))
    out = extract.infer(files_df(spark), backend).collect()
    got = {r["path"]: (r["result"], r["errorMessage"]) for r in out}
    assert got == {"a": ("hello", None), "b": (None, "corrupt media"), "c": ("", None),
                   "d": (None, "corrupt media"), "e": (None, "corrupt media"),
                   "f": (None, "corrupt media"), "g": (None, "corrupt media")}
    opens, calls, per_input = counts(os.path.join(scratch, "count"))
    assert calls == len(FILES) and 1 <= opens <= 3
    assert sum(per_input.values()) == len(FILES)


def test_fail_on_error_stops_the_job(spark):
    with pytest.raises(Exception, match="corrupt media"):
        extract.infer(files_df(spark), TaggedSpeechModel(), fail_on_error=True).collect()


def test_extract_text_by_route_isolates_failures(spark):
    rows = [("a.mp3", "audio", b"OK:one\ntwo"), ("v.mp4", "video", b"VID:OK:said"),
            ("w.mov", "video", b"OK:no tag"), ("x.avi", "video", b"VID:BAD"),
            ("d.pdf", "document", b"OK:line 1\nline 2"), ("e.png", "document", b"junk"),
            ("t.txt", None, b"OK:x")]
    df = spark.createDataFrame(rows, "path string, route string, content binary")
    backends = {"speech": TaggedSpeechModel(), "parser": TaggedDocumentParser(),
                "extractor": TaggedAudioExtractor()}
    out = {r["path"]: (r["result"], r["errorMessage"])
           for r in extract.extract_text(df, backends).collect()}
    assert out == {
        "a.mp3": ("one\ntwo", None),
        "v.mp4": ("said", None),
        "w.mov": (None, "no audio stream"),
        "x.avi": (None, "corrupt media"),
        "d.pdf": ("line 1\n\nline 2", None),
        "e.png": (None, "corrupt media"),
        "t.txt": (None, "no extraction route for None"),
    }


def test_a_slow_file_times_out_alone(spark):
    df = files_df(spark, [("a", b"x")], parts=1)
    out = extract.extract_audio(df, SlowBackend(3), timeout_s=0.5).first()
    assert out["audio"] is None and "timed out" in out["error"]


def test_status_triples(spark):
    df = spark.createDataFrame([("x", None), (None, "boom"), (None, None)],
                               "result string, errorMessage string")
    online = [tuple(r) for r in df.select(*extract.online_status()).collect()]
    batch = [tuple(r) for r in df.select(*extract.batch_status()).collect()]
    assert online == [("x", "completed", ""), ("", "error", "boom"), ("", "completed", "")]
    assert batch == [("x", "completed", "batch_transcribe"), (None, "failed", "boom"),
                     (None, "completed", "batch_transcribe")]


def test_store_round_trip_and_overwrite(spark, scratch):
    mount = StoreMount("/vol/raw_media", os.path.join(scratch, "store"))
    rows = [("/vol/raw_media/a.mp3", b"OK:a"), ("/vol/raw_media/empty.pdf", b""),
            ("/vol/raw_media/sub/x.png", bytes(range(256)))]
    df = spark.createDataFrame(rows, "volume_path string, content binary")
    report = store_media(df, mount).collect()
    assert all(r["written"] and r["error"] is None for r in report)
    back = read_media(df.select("volume_path"), mount).collect()
    assert sorted((r["volume_path"], bytes(r["content"])) for r in back) == sorted(rows)
    again = spark.createDataFrame([("/vol/raw_media/a.mp3", b"OK:new")], "volume_path string, content binary")
    store_media(again, mount).collect()
    with open(os.path.join(scratch, "store", "a.mp3"), "rb") as f:
        assert f.read() == b"OK:new"


def test_failed_write_is_reported_per_row(spark, scratch):
    blocker = os.path.join(scratch, "blocked")
    with open(blocker, "w") as f:
        f.write("a file where a folder should be")
    df = spark.createDataFrame([(f"{blocker}/a.mp3", b"x"), (os.path.join(scratch, "ok.mp3"), b"y")],
                               "volume_path string, content binary")
    report = {r["volume_path"].rsplit("/", 1)[-1]: (r["written"], r["error"] is None)
              for r in store_media(df, StoreMount("/unused")).collect()}
    assert report == {"a.mp3": (False, False), "ok.mp3": (True, True)}


def test_scan_named_files_with_pattern(spark, scratch):
    folder = os.path.join(scratch, "media")
    os.makedirs(folder)
    for name, data in [("a.mp3", b"1"), ("B.MP3", b"22"), ("sp ace.Mp3", b"333"), ("c.pdf", b"4"),
                       ("x.wav", b"5"), ("_u.mp3", b"6"), (".h.mp3", b"7")]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    got = sorted((r["name"], r["length"], bytes(r["content"]))
                 for r in scan_named_files(spark, folder, "*.[mM][pP]3").collect())
    assert got == [("B.MP3", 2, b"22"), ("a.mp3", 1, b"1"), ("sp ace.Mp3", 3, b"333")]
    assert len(scan_named_files(spark, folder).collect()) == 5


def test_many_small_files_are_scanned_by_few_tasks(spark, scratch):
    for i in range(1_000):
        with open(os.path.join(scratch, f"{i % 500}.mp{i // 500 + 3}"), "wb") as f:
            f.write(b"OK:x")
    scanned = scan_named_files(spark, scratch, "*.{mp3,wav}")
    assert scanned.rdd.getNumPartitions() == 8
    assert scanned.where("length = 4 AND content = X'4F4B3A78'").count() == 500


def test_a_vanished_file_fails_only_its_row(spark, scratch):
    folder = os.path.join(scratch, "store")
    os.makedirs(folder)
    with open(os.path.join(folder, "here.mp3"), "wb") as f:
        f.write(b"OK:present")
    rows = [(f"{folder}/here.mp3", "audio"), (f"{folder}/gone.mp3", "audio")]
    df = spark.createDataFrame(rows, "volume_path string, route string")
    out = {r["volume_path"].rsplit("/", 1)[-1]: (r["result"], r["errorMessage"])
           for r in extract.extract_text(df, {"speech": TaggedSpeechModel()}, store=StoreMount("/")).collect()}
    assert out["here.mp3"] == ("present", None)
    assert out["gone.mp3"][0] is None and out["gone.mp3"][1]


def test_read_media_cuts_batches_by_bytes(spark, scratch):
    folder = os.path.join(scratch, "many")
    os.makedirs(folder)
    rows = []
    for i in range(12):
        path = os.path.join(folder, f"f{i}.bin")
        with open(path, "wb") as f:
            f.write(bytes([i]) * (100 + i))
        rows.append((path,))
    df = spark.createDataFrame(rows, "volume_path string").coalesce(1)
    out = read_media(df, StoreMount("/"), batch_bytes=250).collect()
    assert sorted((r["volume_path"], bytes(r["content"])) for r in out) == sorted(
        (p, bytes([i]) * (100 + i)) for i, (p,) in enumerate(rows))
    missing = read_media(spark.createDataFrame([("/no/such/file",)], "volume_path string"),
                         StoreMount("/")).first()
    assert missing["content"] is None and missing["read_error"]


def test_callable_backend_builds_once_per_task(spark, scratch):
    from scriptorium.backends import CallableBackend

    backend = CountingBackend(CallableBackend(_upper_factory), os.path.join(scratch, "count"))
    df = spark.createDataFrame([("a", b"x"), ("b", b"yy")], "path string, content binary").coalesce(1)
    got = {r["path"]: r["result"] for r in extract.infer(df, backend).collect()}
    assert got == {"a": "X", "b": "YY"}
    opens, calls, _ = counts(os.path.join(scratch, "count"))
    assert (opens, calls) == (1, 2)


def _upper_factory():
    return lambda data: data.decode("ascii").upper()

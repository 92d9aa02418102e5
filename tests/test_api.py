"""Named operators of the public API on small hand-built rows."""

from __future__ import annotations

import pytest

from helpers import NOW, FlakyBackend, as_set, ledger
from scriptorium.backends import RetryingBackend
from scriptorium.backends.tagged import TaggedAudioExtractor, TaggedSpeechModel
from scriptorium.operators import extract


def test_retries_transient_failures_but_not_bad_media(spark):
    df = spark.createDataFrame([("a", b"xx"), ("b", b"yyy")], "path string, content binary").coalesce(1)
    twice = {r["path"]: (r["result"], r["errorMessage"])
             for r in extract.infer(df, RetryingBackend(FlakyBackend(2), attempts=3)).collect()}
    assert twice == {"a": ("2", None), "b": ("3", None)}
    too_flaky = {r["path"]: r["errorMessage"]
                 for r in extract.infer(df, RetryingBackend(FlakyBackend(3), attempts=3)).collect()}
    assert too_flaky == {"a": "endpoint timed out", "b": "endpoint timed out"}
    bad = extract.infer(spark.createDataFrame([("c", b"BAD")], "path string, content binary"),
                        RetryingBackend(TaggedSpeechModel(), attempts=5)).first()
    assert bad["errorMessage"] == "corrupt media"


def test_transcribe_audio_and_video(spark):
    audio = spark.createDataFrame([("a", b"OK:hi"), ("b", b"nope")], "id string, content binary")
    assert as_set(extract.transcribe_audio(audio, TaggedSpeechModel())) == [
        ("a", "hi", "completed", ""), ("b", "", "error", "corrupt media")]
    video = spark.createDataFrame([("v", b"VID:OK:said"), ("w", b"OK:no"), ("x", b"VID:no")],
                                  "id string, content binary")
    assert as_set(extract.transcribe_video(video, TaggedAudioExtractor(), TaggedSpeechModel())) == [
        ("v", "said", "completed", ""), ("w", "", "error", "no audio stream"),
        ("x", "", "error", "corrupt media")]


def test_result_to_status_modes(spark):
    df = spark.createDataFrame([("p", None, None), ("q", "t", None), ("r", None, "boom")],
                               "path string, result string, errorMessage string")
    assert as_set(extract.result_to_status(df, "online")) == [
        ("p", "", "completed", ""), ("q", "t", "completed", ""), ("r", "", "error", "boom")]
    assert as_set(extract.result_to_status(df, "batch")) == [
        ("p", None, "completed", "batch_transcribe"), ("q", "t", "completed", "batch_transcribe"),
        ("r", None, "failed", "boom")]
    with pytest.raises(ValueError):
        extract.result_to_status(df, "other")


def test_flatten_elements_column(spark):
    df = spark.createDataFrame([("d", '{"document": {"elements": [{"content": "a"}, {"content": "b"}]}}')],
                               "document_id string, tree string")
    assert [tuple(r) for r in extract.flatten_elements(df).collect()] == [("d", "a\n\nb")]

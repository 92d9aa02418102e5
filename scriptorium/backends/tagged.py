"""Backends for tagged-text media.

Tagged-text media is a plain stand-in format for audio, video and documents
whose bytes carry their own transcript: ``OK:`` followed by UTF-8 text is a
readable file whose text is that text; anything else is corrupt.  A video
carries ``VID:`` in front of its audio track.  These backends decode that
format exactly, so a pipeline's output can be predicted from its input; they
decode no real media.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from scriptorium.backends import MediaError

READABLE_TAG = b"OK:"  # a readable file: the text follows
VIDEO_TAG = b"VID:"  # a video: its audio track follows
CORRUPT_MEDIA = "corrupt media"
NO_AUDIO_STREAM = "no audio stream"


def _text_after_tag(data: bytes) -> str:
    if data is None or not data.startswith(READABLE_TAG):
        raise MediaError(CORRUPT_MEDIA)
    try:
        return data[len(READABLE_TAG):].decode("utf-8")
    except UnicodeDecodeError:
        raise MediaError(CORRUPT_MEDIA) from None


@dataclass(frozen=True)
class TaggedSpeechModel:
    """Transcribes tagged audio: the text after ``OK:``."""

    def open(self) -> Callable[[bytes], Any]:
        return _text_after_tag


def _tree_of(data: bytes) -> dict:
    text = _text_after_tag(data)
    return {"document": {"elements": [{"type": "text", "content": line} for line in text.split("\n")]}}


@dataclass(frozen=True)
class TaggedDocumentParser:
    """Parses a tagged document into a tree with one element per line."""

    def open(self) -> Callable[[bytes], Any]:
        return _tree_of


def _audio_of(data: bytes) -> bytes:
    if data is None or not data.startswith(VIDEO_TAG):
        raise MediaError(NO_AUDIO_STREAM)
    return data[len(VIDEO_TAG):]


@dataclass(frozen=True)
class TaggedAudioExtractor:
    """Extracts the audio track of a tagged video: the bytes after ``VID:``."""

    def open(self) -> Callable[[bytes], Any]:
        return _audio_of

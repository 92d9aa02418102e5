"""Extraction backends: the models and codecs that turn a file's bytes into
text, a parse tree or audio.

A backend is a picklable object with ``open()``, called once per Spark task
on the executor, returning the per-file callable ``bytes -> result``.  The
callable raises to report a failed file; the job records the message on that
row and carries on.  Heavy set-up (loading weights, opening a client) belongs
in ``open()``, never in the per-file call.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, Protocol


class Backend(Protocol):
    def open(self) -> Callable[[bytes], Any]: ...


@dataclass(frozen=True)
class CallableBackend:
    """Wraps a picklable zero-argument factory returning the per-file call,
    for example a function that loads a speech model and returns its
    ``transcribe`` method."""

    factory: Callable[[], Callable[[bytes], Any]]

    def open(self) -> Callable[[bytes], Any]:
        return self.factory()


class MediaError(Exception):
    """A file the backend cannot handle; the message is recorded per row."""


@dataclass(frozen=True)
class RetryingBackend:
    """Retries a backend's transient failures (timeouts, throttling,
    unavailable endpoints) up to ``attempts`` calls per file, waiting
    ``backoff_s`` doubled after each failure.  A ``MediaError`` means the
    file itself is bad and is never retried; the last failure is what the
    row records."""

    inner: Any
    attempts: int = 3
    backoff_s: float = 0.0

    def open(self) -> Callable[[bytes], Any]:
        call = self.inner.open()
        attempts = max(1, int(self.attempts))
        backoff = float(self.backoff_s)

        def retried(data: bytes) -> Any:
            for attempt in range(1, attempts + 1):
                try:
                    return call(data)
                except MediaError:
                    raise
                except Exception:
                    if attempt == attempts:
                        raise
                    if backoff > 0:
                        time.sleep(backoff * 2 ** (attempt - 1))
            raise AssertionError("unreachable")

        return retried

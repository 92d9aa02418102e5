"""Small hand-built tables for the tests."""

from __future__ import annotations

import datetime

from scriptorium.schema import LEDGER_SCHEMA, MEDIA_SCHEMA, TABLE_SCHEMAS

UTC = datetime.timezone.utc
NOW = datetime.datetime(2024, 7, 1, tzinfo=UTC)
T0 = datetime.datetime(2024, 6, 1, 12, 0, tzinfo=UTC)


def ledger_row(doc_id, path, status, content="", meta="", ftype=".mp3", name=None, ts=T0):
    return (doc_id, name or path.rsplit("/", 1)[-1], ftype, ts, path, content, status, meta)


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def media(spark, files, mtime=T0):
    """files: (path, bytes)."""
    return spark.createDataFrame([(p, mtime, len(c), c) for p, c in files], MEDIA_SCHEMA)


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def _order(row):
    return tuple((v is not None, str(v)) for v in row)


def as_set(df, *cols):
    """The rows as a sorted list (nulls sort first), for multiset equality."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


class CountingBackend:
    """Wraps a backend and records, in files under ``folder``, every open()
    and every per-file call, so tests can count them across worker
    processes."""

    def __init__(self, inner, folder):
        self.inner = inner
        self.folder = folder

    def open(self):
        import os
        import uuid

        os.makedirs(self.folder, exist_ok=True)
        with open(os.path.join(self.folder, f"open-{uuid.uuid4().hex}"), "w"):
            pass
        call = self.inner.open()
        calls = os.path.join(self.folder, f"calls-{uuid.uuid4().hex}")

        def counted(data):
            with open(calls, "a") as f:
                f.write(data[:40].hex() + "\n")
            return call(data)

        return counted


def counts(folder):
    """(opens, calls, calls per distinct input prefix)."""
    import collections
    import os

    if not os.path.isdir(folder):
        return 0, 0, collections.Counter()
    opens = sum(1 for n in os.listdir(folder) if n.startswith("open-"))
    seen = collections.Counter()
    for n in os.listdir(folder):
        if n.startswith("calls-"):
            with open(os.path.join(folder, n)) as f:
                seen.update(line.strip() for line in f)
    return opens, sum(seen.values()), seen


class SlowBackend:
    """Sleeps before answering, to exercise time limits."""

    def __init__(self, seconds):
        self.seconds = seconds

    def open(self):
        import time

        def call(data):
            time.sleep(self.seconds)
            return "late"

        return call


class FlakyBackend:
    """A made-up intermittently failing model: each file fails ``failures``
    times with a transient error before answering with its length."""

    def __init__(self, failures):
        self.failures = failures

    def open(self):
        seen = {}

        def call(data):
            seen[data] = seen.get(data, 0) + 1
            if seen[data] <= self.failures:
                raise TimeoutError("endpoint timed out")
            return str(len(data))

        return call

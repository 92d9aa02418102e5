"""Queries whose result is an estimate or a sample, checked against a
brute-force computation over the whole sf0.01 ledger and the odd tables."""

from __future__ import annotations

import collections
import math

import pytest

from conftest import table_folder
from scriptorium import jobs
from scriptorium.sources.tables import read_table

ROUTES = {".mp3": "audio", ".mp4": "video", ".mov": "video", ".avi": "video", ".webm": "video",
          ".pdf": "document", ".png": "document", ".jpg": "document", ".jpeg": "document",
          ".tiff": "document", ".bmp": "document"}


def ledger_rows(spark, folder):
    return read_table(spark, table_folder(folder), "ledger").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantiles_are_within_rank_error(spark, folder):
    lengths = collections.defaultdict(list)
    for r in ledger_rows(spark, folder):
        if r["parse_status"] == "completed" and r["parsed_content"] is not None:
            lengths[ROUTES.get((r["file_type"] or "").lower())].append(len(r["parsed_content"]))
    got = {r["route"]: r for r in jobs.transcript_length_quantiles(spark, table_folder(folder)).collect()}
    assert set(got) == set(lengths)
    for route, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[route]["documents"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            estimate = got[route][col]
            assert estimate in values
            exact_rank = math.ceil(q * n)
            lo = values.index(estimate) + 1
            hi = n - values[::-1].index(estimate)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n, (route, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_size_and_membership(spark, folder):
    population = [r for r in ledger_rows(spark, folder)
                  if r["parse_status"] == "completed" and r["parsed_content"] not in (None, "")]
    n = len(population)
    sample = jobs.sample_transcripts_for_review(spark, table_folder(folder)).collect()
    again = jobs.sample_transcripts_for_review(spark, table_folder(folder)).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))
    mean, sd = 0.01 * n, math.sqrt(0.01 * n * 0.99)
    assert mean - 4 * sd <= len(sample) <= mean + 4 * sd
    known = collections.Counter((r["document_id"], r["volume_path"], r["file_type"], r["parsed_content"])
                                for r in population)
    drawn = collections.Counter(tuple(r) for r in sample)
    assert all(known[k] >= c for k, c in drawn.items())


def test_distinct_filenames_within_five_percent(spark):
    rows = ledger_rows(spark, "sf0.01")
    names = collections.defaultdict(collections.Counter)
    for r in rows:
        names[r["file_type"]][r["filename"]] += 1
    got = {r["file_type"]: r for r in jobs.distinct_filename_estimate(spark, table_folder("sf0.01")).collect()}
    for ftype, counter in names.items():
        exact = len(counter)
        assert abs(got[ftype]["distinct_filenames"] - exact) <= 0.05 * exact
        top_count = max(counter.values())
        top = min(n for n, c in counter.items() if c == top_count)
        assert got[ftype]["top_filename"] == top
        assert got[ftype]["rows"] == sum(counter.values())
        assert abs(got[ftype]["top_share"] - top_count / sum(counter.values())) < 1e-12

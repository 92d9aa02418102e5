"""The store backfill: extract text for stored files that are new, failed,
stuck or empty, and upsert the results into the ledger with the guard.

Plan, in Spark terms:

1. List store paths with the wanted suffixes (path column only).
2. Anti-join with the finished paths of the ledger: shuffles path strings.
3. Count the pending paths and stop without writing when there are none;
   otherwise save them.
4. Read the bytes of pending files only: from the store by path, or from a
   listing that holds them, a group of its files at a time.
5. Extract in ``mapInArrow`` tasks, one backend call per pending file, and
   save the per-file results before anything reads them twice.
6. Merge into the ledger (left join + anti-join, see ``operators.merge``)
   and write the new ledger to a new location; the old one stays readable.

With a ``state`` folder the run is resumable: per-file results are saved in
waves, a restarted run skips every file whose result is already saved, and
the final ledger equals that of an uninterrupted run.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.backends import Backend
from scriptorium.functions.paths import strip_file_scheme
from scriptorium.functions.routes import route_of_suffix
from scriptorium.operators.backlog import attach_content, find_unprocessed
from scriptorium.operators.batches import deal_by_bytes
from scriptorium.operators.extract import batch_status, extract_text, spread_files, task_count
from scriptorium.operators.merge import INSERT, UPDATE, change_log_of_merge, changed_rows, merge_results
from scriptorium.operators.reuse import add_digests, extract_once
from scriptorium.schema import AUDIO_TYPES, LEDGER_COLUMNS
from scriptorium.sources.ledger import as_ledger
from scriptorium.sources.media import list_media, listing_part
from scriptorium.sources.store import FILE_GONE, StoreMount
from scriptorium.sources.tables import committed_folders, new_location, write_new

log = logging.getLogger(__name__)

_RESULT_COLUMNS = ["volume_path", "parsed_content", "parse_status", "parse_metadata"]

# Pending files per saved part of a backfill's results, unless set per run.
WAVE_FILES = 250_000


@dataclass
class BackfillRun:
    """What a backfill did.  ``ledger`` is the new ledger (the input ledger
    when nothing was pending); ``complete`` is false when ``max_waves``
    stopped the run before the merge."""

    ledger: DataFrame
    pending: int
    inserted: int
    updated: int
    changed: int
    complete: bool
    ledger_location: str | None
    change_log_location: str | None = None


def _speech_backends(model: Backend | Mapping[str, Backend]) -> dict[str, Backend]:
    return dict(model) if isinstance(model, Mapping) else {"speech": model}


def backfill(media: DataFrame, ledger: DataFrame, model: Backend | Mapping[str, Backend], now, *,
             suffixes: Iterable[str] = AUDIO_TYPES, done_type: str | None = ".mp3",
             insert_type: str | None = ".mp3", state: str | None = None, waves: int | None = None,
             wave_files: int = WAVE_FILES,
             max_waves: int | None = None, change_log: bool = False, count_changes: bool = False,
             overwrite_empty: bool = False, store: StoreMount | None = None,
             once_per_content: bool = False) -> BackfillRun:
    """Run one backfill.

    ``model`` is the speech backend, or a mapping of 'speech', 'extractor'
    and 'parser' backends when ``suffixes`` include videos or documents.
    ``change_log`` writes the exact row changes beside the new ledger;
    ``count_changes`` only counts the rows the merge really changed.
    ``done_type`` limits which ledger rows count as finished (None: any
    type); ``insert_type`` is the type of inserted rows (None: the path's
    lower-case suffix).  ``state`` is a folder kept across restarts.
    Results are saved in ``waves`` parts (by default one per ``wave_files``
    pending files), so a restart redoes at most one part.

    ``media`` is a listing of the store (``sources.media.scan_media`` or a
    saved listing).  With ``store``, the bytes of pending files are read by
    path inside the extraction tasks, so only pending files are ever read
    and the listing's ``content`` column is never scanned; without it, the
    bytes come from the listing's ``content`` column, and each wave takes whole
    files of the listing, so that no byte is scanned twice.  A file that has gone
    from the store by then changes nothing.  With ``store`` and
    ``once_per_content``, files with equal bytes share one model call; every
    pending file is read once more for that.

    The new ledger is written with a column ``action``, which tells what happened
    to each row; ``open_ledger`` and ``BackfillRun.ledger`` leave it out.
    """
    if once_per_content and store is None:
        raise ValueError("once_per_content needs a store to read files from")
    spark = media.sparkSession
    suffixes = tuple(suffixes)
    backends = _speech_backends(model)
    state = state or new_location(spark, "backfill")

    if store is None:
        media = media.withColumn("part", listing_part(media))
    else:
        media = media.withColumn("part", F.xxhash64(strip_file_scheme("path")))
    keep = ["part"] if store is None else ["part", "length"]
    pending = find_unprocessed(list_media(media, suffixes, keep=keep), ledger, done_type)
    saved = committed_folders(state, "results-")
    if saved:
        done_results = spark.read.parquet(*saved).select("volume_path")
        todo = pending.join(done_results, "volume_path", "left_anti")
    else:
        todo = pending
    # Write nothing when nothing is pending; otherwise every wave reads a fixed list.
    pending_count = 0
    if not todo.isEmpty():
        if once_per_content:
            todo = add_digests(spread_files(todo, todo.count()), store)
            todo = todo.withColumn("part", F.xxhash64(F.coalesce("digest", "volume_path")))
        todo = write_new(todo, f"{state}/pending-{uuid.uuid4().hex}")
        pending_count = todo.count()
    total_pending = pending_count + sum(spark.read.parquet(p).count() for p in saved)
    log.info("backfill: %d files pending, %d already extracted", pending_count, total_pending - pending_count)
    if total_pending == 0:
        return BackfillRun(ledger, 0, 0, 0, 0, True, None)

    if waves is None:
        waves = -(-pending_count // max(1, wave_files))
    waves = max(1, waves)
    done_waves = 0
    route = route_of_suffix("volume_path", suffixes)
    for wave in range(waves if pending_count else 0):
        if max_waves is not None and done_waves >= max_waves:
            return BackfillRun(ledger, total_pending, 0, 0, 0, False, None)
        in_wave = F.pmod("part", F.lit(waves)) == wave
        paths = todo.where(in_wave).select("volume_path")
        if store is not None:
            files = todo.where(in_wave).drop("part").withColumn("route", route)
            if once_per_content:
                extracted = extract_once(files, backends, store)
            else:
                files = deal_by_bytes(files, task_count(spark, -(-pending_count // waves)))
                extracted = extract_text(files, backends, keep=["volume_path", "route"], store=store)
            extracted = extracted.where(~F.col("errorMessage").eqNullSafe(FILE_GONE))
        else:
            files = attach_content(paths, media.where(in_wave)).withColumn("route", route)
            extracted = extract_text(files, backends, keep=["volume_path", "route"])
        results = extracted.select("volume_path", *batch_status())
        write_new(results, f"{state}/results-{wave:05d}-{uuid.uuid4().hex}")
        done_waves += 1

    saved = committed_folders(state, "results-")
    results = spark.read.parquet(*saved).select(*_RESULT_COLUMNS)
    merged = merge_results(ledger, results, now, file_type=insert_type,
                           overwrite_empty=overwrite_empty, keep_before=change_log or count_changes)
    # Written once, with what happened to each row: the counts read that column alone.
    location = f"{state}/ledger-{uuid.uuid4().hex}"
    merged = write_new(as_ledger(merged, [c for c in merged.columns if c not in LEDGER_COLUMNS]), location)
    new_ledger = merged.select(*LEDGER_COLUMNS)
    counts = merged.agg(
        F.count_if(F.col("action") == INSERT).alias("ins"),
        F.count_if(F.col("action") == UPDATE).alias("upd"),
    ).first()
    log_location = None
    changed = 0
    if change_log:
        log_location = f"{location}-changes"
        changed = write_new(change_log_of_merge(merged), log_location).count()
    elif count_changes:
        changed = changed_rows(merged).count()
    log.info("backfill: inserted %d rows, updated %d rows", counts["ins"], counts["upd"])
    return BackfillRun(new_ledger, total_pending, int(counts["ins"]), int(counts["upd"]), changed,
                       True, location, log_location)


def backfill_until_stable(media: DataFrame, ledger: DataFrame, model, now, *,
                          max_rounds: int | None = None, **options) -> tuple[DataFrame, int]:
    """Repeat the backfill on its own output until a round changes nothing
    (its output equals its input as a multiset of rows).  Returns the final
    ledger and the number of rounds run, the unchanged one included.
    With ``max_rounds``, raises when that many rounds all changed something."""
    current = ledger
    for rounds in count(1) if max_rounds is None else range(1, max_rounds + 1):
        run = backfill(media, current, model, now, count_changes=True, **options)
        if run.ledger_location is None or run.changed == 0:
            return current if run.ledger_location is None else run.ledger, rounds
        current = run.ledger
    raise RuntimeError(f"the backfill still changed rows after {max_rounds} rounds")


# DuckDB statements of the same results over the input tables, used to check
# the jobs independently of Spark.

def _backfill_sql(path_filter: str, done_filter: str, insert_type_sql: str) -> str:
    from scriptorium.operators.extract import tagged_text_sql, video_audio_sql
    from scriptorium.operators.merge import merge_sql

    results = rf"""
WITH listed AS (
  SELECT regexp_replace(path, '^file:', '') AS vp, content,
    lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '[^/](\.[^./]+)$', 1)) AS t
  FROM media WHERE {path_filter}
), done AS (
  SELECT DISTINCT regexp_replace(volume_path, '^file:', '') AS vp FROM ledger
  WHERE parse_status = 'completed' AND parsed_content IS NOT NULL AND parsed_content <> '' {done_filter}
), p AS (
  SELECT *, CASE WHEN t IN ('.mp4','.mov','.avi','.webm') THEN {video_audio_sql('content')}
                 ELSE content END AS audio,
    t IN ('.mp4','.mov','.avi','.webm') AND {video_audio_sql('content')} IS NULL AS no_audio
  FROM listed WHERE vp NOT IN (SELECT vp FROM done)
), q AS (
  SELECT *, CASE WHEN t IN ('.pdf','.png','.jpg','.jpeg','.tiff','.bmp')
                 THEN replace({tagged_text_sql('audio')}, chr(10), chr(10) || chr(10))
                 ELSE {tagged_text_sql('audio')} END AS txt
  FROM p
)
SELECT vp, CASE WHEN no_audio THEN NULL ELSE txt END AS pc,
  CASE WHEN no_audio OR txt IS NULL THEN 'failed' ELSE 'completed' END AS ps,
  CASE WHEN no_audio THEN 'no audio stream' WHEN txt IS NULL THEN 'corrupt media'
       ELSE 'batch_transcribe' END AS pm
FROM q
"""
    return f"""SELECT document_id, filename, file_type, upload_timestamp, volume_path,
  parsed_content, parse_status, parse_metadata FROM ({merge_sql(results, insert_type_sql)})"""


BACKFILL_AUDIO_SQL = _backfill_sql("lower(path) LIKE '%.mp3'", "AND file_type = '.mp3'", "'.mp3'")

BACKFILL_ALL_TYPES_SQL = _backfill_sql(
    r"regexp_matches(lower(path), '\.(pdf|png|jpg|jpeg|tiff|bmp|mp3|mp4|mov|avi|webm)$')",
    "",
    r"lower(regexp_extract(ltrim(name, ' '), '[^/](\.[^./]+)$', 1))",
)

BACKFILL_CHANGE_LOG_SQL = f"""
WITH a AS ({BACKFILL_AUDIO_SQL}),
d AS (
  SELECT *, 1 AS delta FROM a
  UNION ALL
  SELECT document_id, filename, file_type, upload_timestamp, volume_path, parsed_content,
    parse_status, parse_metadata, -1 FROM ledger
), s AS (
  SELECT document_id, filename, file_type, upload_timestamp, volume_path, parsed_content,
    parse_status, parse_metadata, sum(delta) AS n
  FROM d GROUP BY ALL
)
SELECT document_id, filename, file_type, upload_timestamp, volume_path, parsed_content,
  parse_status, parse_metadata, CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change,
  abs(n)::BIGINT AS copies
FROM s WHERE n <> 0
"""

BACKFILL_UNTIL_STABLE_SQL = f"""
SELECT *, (CASE WHEN (SELECT count(*) FROM ({BACKFILL_CHANGE_LOG_SQL})) > 0 THEN 2 ELSE 1 END)::INTEGER
  AS rounds
FROM ({BACKFILL_AUDIO_SQL})
"""

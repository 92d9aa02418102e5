"""Text extraction: applying models and codecs to files, one row per file.

All backend calls happen in ``mapInArrow`` tasks.  Each task opens every
backend it needs once, then hands each row's bytes to it exactly once; a
failure is captured on that row (``errorMessage``) and never stops the
batch unless ``fail_on_error`` is set.  Parse trees are turned into text in
the same task.

Spark may run a task more than once (retries, speculative copies, a second
action over the same plan), so callers save the output of these operators
(``sources.tables.save``) before more than one action reads it.
"""

from __future__ import annotations

import concurrent.futures
import json
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from scriptorium.backends import Backend
from scriptorium.functions.routes import AUDIO, DOCUMENT, VIDEO
from scriptorium.functions.text import flatten_tree, read_json, tree_text
from scriptorium.operators.admit import ADMITTED_UPLOADS_SQL
from scriptorium.sources.store import StoreMount, read_file
from scriptorium.schema import BATCH_METADATA, COMPLETED, ERROR, FAILED


def _error_text(exc: BaseException) -> str:
    return str(exc) or type(exc).__name__


def _as_text(value: Any) -> str | None:
    """A model reply as text: strings as they are, a list of predictions as
    its first entry ('' for an empty list), anything else as JSON text."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).decode("utf-8")
    if isinstance(value, (list, tuple)):
        if not value:
            return ""
        return _as_text(value[0])
    return json.dumps(value, ensure_ascii=False)


def _as_tree_json(value: Any) -> str | None:
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).decode("utf-8")
    return json.dumps(value, ensure_ascii=False)


def _parsed_text(tree: str | None) -> str:
    """A parser's reply as text; a null one gives ''."""
    if tree is not None and not read_json(tree)[0]:
        raise ValueError("the parser's reply is not JSON")
    return tree_text(tree)


def _with_timeout(call: Callable[[bytes], Any], timeout_s: float | None) -> Callable[[bytes], Any]:
    """Bound one call's wall time; a call over the limit fails that row."""
    if timeout_s is None:
        return call
    pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)

    def bounded(data: bytes) -> Any:
        nonlocal pool
        future = pool.submit(call, data)
        try:
            return future.result(timeout=timeout_s)
        except concurrent.futures.TimeoutError:
            pool.shutdown(wait=False, cancel_futures=True)
            pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)
            raise TimeoutError(f"timed out after {timeout_s:g} s") from None

    return bounded


def infer(df: DataFrame, backend: Backend, content_col: str = "content",
          keep: list[str] | None = None, fail_on_error: bool = False,
          timeout_s: float | None = None) -> DataFrame:
    """Apply ``backend`` to each row's bytes.

    Output: the ``keep`` columns (default: all but the content), then
    ``result`` (the reply as text) and ``errorMessage`` (null on success).
    """
    keep = keep if keep is not None else [c for c in df.columns if c != content_col]
    fields = [df.schema[c] for c in keep]
    out_schema = StructType(fields + [StructField("result", StringType()),
                                      StructField("errorMessage", StringType())])
    source = df.select(*keep, content_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = _with_timeout(backend.open(), timeout_s)
        for batch in batches:
            results, errors = [], []
            for data in batch.column(content_col).to_pylist():
                try:
                    results.append(_as_text(call(data)))
                    errors.append(None)
                except Exception as exc:
                    if fail_on_error:
                        raise
                    results.append(None)
                    errors.append(_error_text(exc))
            cols = [batch.column(c) for c in keep]
            cols += [pa.array(results, pa.string()), pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["result", "errorMessage"])

    return source.mapInArrow(run, out_schema)


def extract_audio(df: DataFrame, extractor: Backend, content_col: str = "content",
                  keep: list[str] | None = None, timeout_s: float | None = 300.0) -> DataFrame:
    """Extract each video's audio track: ``audio`` (null on failure) and
    ``error`` (null on success).  Codec work runs on the executors."""
    keep = keep if keep is not None else [c for c in df.columns if c != content_col]
    fields = [df.schema[c] for c in keep]
    out_schema = StructType(fields + [StructField("audio", BinaryType()),
                                      StructField("error", StringType())])
    source = df.select(*keep, content_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = _with_timeout(extractor.open(), timeout_s)
        for batch in batches:
            audio, errors = [], []
            for data in batch.column(content_col).to_pylist():
                try:
                    audio.append(bytes(call(data)))
                    errors.append(None)
                except Exception as exc:
                    audio.append(None)
                    errors.append(_error_text(exc))
            cols = [batch.column(c) for c in keep]
            cols += [pa.array(audio, pa.binary()), pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["audio", "error"])

    return source.mapInArrow(run, out_schema)


# Files that one extraction task handles, at most about.
FILES_PER_TASK = 64


def task_count(spark: SparkSession, files: int, files_per_task: int = FILES_PER_TASK) -> int:
    """How many tasks should share so many files: every core has work when there
    are files enough, and tasks stay short as the count grows."""
    return max(1, min(files, max(2 * spark.sparkContext.defaultParallelism, -(-files // files_per_task))))


def spread_files(files: DataFrame, count: int, key: str = "volume_path",
                 files_per_task: int = FILES_PER_TASK) -> DataFrame:
    """Deal a table of ``count`` file paths over the cluster before extraction.

    Such rows are tiny, so Spark would pack very many into one task, though
    each stands for a model call.  Uses every core when there are files enough,
    and more, shorter tasks as the count grows.
    """
    return files.repartition(task_count(files.sparkSession, count, files_per_task), key)


def extract_text(df: DataFrame, backends: Mapping[str, Backend], route_col: str = "route",
                 content_col: str = "content", keep: list[str] | None = None,
                 timeout_s: float | None = None, store: StoreMount | None = None,
                 path_col: str = "volume_path") -> DataFrame:
    """Turn each file into text by its route, in one pass.

    ``backends`` maps 'speech' (audio to text), 'extractor' (video to audio)
    and 'parser' (document to parse tree); a route whose backend is missing
    fails its rows.  audio: speech(bytes); video: speech(extractor(bytes)),
    so the audio never leaves the task; document: parser(bytes), flattened
    to text; a reply that is not JSON is an error.  Output: ``keep`` columns, ``result`` and
    ``errorMessage`` (the first error met).

    With ``store``, each file's bytes are read from the store by its path
    inside the task (no content column needed): bytes never pass through
    the JVM, a shuffle or an Arrow batch, only one file at a time is in
    memory, and a read failure is that row's error.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != content_col]
    if route_col not in keep:
        keep = keep + [route_col]
    fields = [df.schema[c] for c in keep]
    out_schema = StructType(fields + [StructField("result", StringType()),
                                      StructField("errorMessage", StringType())])
    source_col = path_col if store is not None else content_col
    source = df.select(*keep, *([source_col] if source_col not in keep else []))
    wanted = dict(backends)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[str, Callable[[bytes], Any]] = {}

        def use(name: str) -> Callable[[bytes], Any]:
            if name not in opened:
                if name not in wanted:
                    raise LookupError(f"no {name} backend configured")
                opened[name] = _with_timeout(wanted[name].open(), timeout_s)
            return opened[name]

        for batch in batches:
            texts, errors = [], []
            routes = batch.column(route_col).to_pylist()
            for route, item in zip(routes, batch.column(source_col).to_pylist()):
                text = error = None
                try:
                    data = read_file(store.physical(item)) if store is not None else item
                    if route == AUDIO:
                        text = _as_text(use("speech")(data))
                    elif route == VIDEO:
                        text = _as_text(use("speech")(use("extractor")(data)))
                    elif route == DOCUMENT:
                        text = _parsed_text(_as_tree_json(use("parser")(data)))
                    else:
                        raise LookupError(f"no extraction route for {route!r}")
                except Exception as exc:
                    error = _error_text(exc)
                texts.append(text)
                errors.append(error)
            cols = [batch.column(c) for c in keep]
            cols += [pa.array(texts, pa.string()), pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["result", "errorMessage"])

    return source.mapInArrow(run, out_schema)


def parse_documents(df: DataFrame, parser: Backend, content_col: str = "content",
                    keep: list[str] | None = None) -> DataFrame:
    """Parse documents and flatten each tree to text; a null tree gives ''.
    Output: ``keep`` columns, ``result`` and ``errorMessage``."""
    routed = df.withColumn("_route", F.lit(DOCUMENT))
    keep = keep if keep is not None else [c for c in df.columns if c != content_col]
    out = extract_text(routed, {"parser": parser}, route_col="_route",
                       content_col=content_col, keep=keep + ["_route"])
    return out.select(*keep, "result", "errorMessage")


def flatten_elements(df: DataFrame, tree_col: str = "tree", out_col: str = "parsed_content") -> DataFrame:
    """Replace a column of parse trees (JSON text) by their flattened text:
    element contents in order, joined by a blank line (see
    ``functions.text.flatten_tree``)."""
    return df.withColumn(out_col, flatten_tree(tree_col)).drop(*([tree_col] if tree_col != out_col else []))


def transcribe_audio(files: DataFrame, model: Backend, content_col: str = "content",
                     keep: list[str] | None = None) -> DataFrame:
    """Transcribe audio files and give each the online status triple
    (parsed_content, parse_status, parse_metadata)."""
    keep = keep if keep is not None else [c for c in files.columns if c != content_col]
    out = extract_text(files.withColumn("_route", F.lit(AUDIO)), {"speech": model},
                       route_col="_route", content_col=content_col, keep=keep + ["_route"])
    return out.select(*keep, *online_status())


def transcribe_video(files: DataFrame, extractor: Backend, model: Backend, content_col: str = "content",
                     keep: list[str] | None = None) -> DataFrame:
    """Extract each video's audio and transcribe it in the same task (the
    audio never returns to the JVM); either step's failure is the row's
    error.  Gives the online status triple."""
    keep = keep if keep is not None else [c for c in files.columns if c != content_col]
    out = extract_text(files.withColumn("_route", F.lit(VIDEO)), {"speech": model, "extractor": extractor},
                       route_col="_route", content_col=content_col, keep=keep + ["_route"])
    return out.select(*keep, *online_status())


def result_to_status(results: DataFrame, mode: str, result: str = "result",
                     error: str = "errorMessage") -> DataFrame:
    """Replace ``result``/``error`` columns by the ledger's content, status
    and metadata: ``mode`` 'online' (failure is 'error' with '' content) or
    'batch' (failure is 'failed', content kept as the model gave it)."""
    if mode not in ("online", "batch"):
        raise ValueError("mode must be 'online' or 'batch'")
    status = online_status(result, error) if mode == "online" else batch_status(result, error)
    others = [c for c in results.columns if c not in (result, error)]
    return results.select(*others, *status)


def online_status(result: Column | str = "result", error: Column | str = "errorMessage") -> list[Column]:
    """The online path's (parsed_content, parse_status, parse_metadata):
    success is ('completed', text or '', ''); failure ('error', '', message)."""
    r = F.col(result) if isinstance(result, str) else result
    e = F.col(error) if isinstance(error, str) else error
    ok = e.isNull()
    return [
        F.when(ok, F.coalesce(r, F.lit(""))).otherwise(F.lit("")).alias("parsed_content"),
        F.when(ok, F.lit(COMPLETED)).otherwise(F.lit(ERROR)).alias("parse_status"),
        F.when(ok, F.lit("")).otherwise(e).alias("parse_metadata"),
    ]


def batch_status(result: Column | str = "result", error: Column | str = "errorMessage") -> list[Column]:
    """The batch path's (parsed_content, parse_status, parse_metadata):
    success is ('completed', result as it is, 'batch_transcribe'); failure
    ('failed', result as it is, message)."""
    r = F.col(result) if isinstance(result, str) else result
    e = F.col(error) if isinstance(error, str) else error
    ok = e.isNull()
    return [
        r.alias("parsed_content"),
        F.when(ok, F.lit(COMPLETED)).otherwise(F.lit(FAILED)).alias("parse_status"),
        F.coalesce(e, F.lit(BATCH_METADATA)).alias("parse_metadata"),
    ]


def first_prediction(predictions: Column | str = "predictions") -> Column:
    """The first prediction of a speech-model reply; '' when the list is
    null, empty or starts with null."""
    p = F.col(predictions) if isinstance(predictions, str) else predictions
    return F.coalesce(F.get(p, 0), F.lit(""))


# DuckDB statements of the same results over the input tables, used to check
# the jobs independently of Spark.  ``tagged_text`` decodes the tagged-text
# media format: the UTF-8 text after 'OK:', else null.

def tagged_text_sql(blob: str) -> str:
    return (f"CASE WHEN starts_with(try(decode({blob})), 'OK:') "
            f"THEN substr(try(decode({blob})), 4) END")


def video_audio_sql(blob: str) -> str:
    return f"CASE WHEN starts_with(hex({blob}), '5649443A') THEN unhex(substr(hex({blob}), 9)) END"


SPEECH_RESULTS_SQL = f"""
SELECT path, {tagged_text_sql('content')} AS result,
  CASE WHEN {tagged_text_sql('content')} IS NULL THEN 'corrupt media' END AS errorMessage
FROM media
"""

ONLINE_AUDIO_STATUS_SQL = f"""
SELECT path,
  CASE WHEN errorMessage IS NULL THEN coalesce(result, '') ELSE '' END AS parsed_content,
  CASE WHEN errorMessage IS NULL THEN 'completed' ELSE 'error' END AS parse_status,
  coalesce(errorMessage, '') AS parse_metadata
FROM ({SPEECH_RESULTS_SQL}) WHERE lower(path) LIKE '%.mp3'
"""

PARSED_DOCUMENTS_SQL = f"""
WITH d AS (
  SELECT path, {tagged_text_sql('content')} AS t FROM media
  WHERE regexp_matches(lower(path), '\\.(pdf|png|jpg|jpeg|tiff|bmp)$')
)
SELECT path, coalesce(replace(t, chr(10), chr(10) || chr(10)), '') AS parsed_content,
  CASE WHEN t IS NULL THEN 'error' ELSE 'completed' END AS parse_status,
  CASE WHEN t IS NULL THEN 'corrupt media' ELSE '' END AS parse_metadata
FROM d
"""

VIDEO_AUDIO_SQL = f"""
SELECT path, {video_audio_sql('content')} AS audio,
  CASE WHEN {video_audio_sql('content')} IS NULL THEN 'no audio stream' END AS error
FROM media WHERE regexp_matches(lower(path), '\\.(mp4|mov|avi|webm)$')
"""

FIRST_PREDICTION_SQL = """
SELECT document_id, coalesce(predictions[1], '') AS parsed_content,
  'completed' AS parse_status, '' AS parse_metadata
FROM predictions
"""

FLATTEN_TREES_SQL = """
SELECT document_id,
  CASE WHEN tree IS NOT NULL AND json_valid(tree)
        AND json_type(tree, '$.document.elements') = 'ARRAY'
       THEN coalesce(array_to_string(list_filter(
              json_extract_string(tree, '$.document.elements[*].content'), lambda x: x IS NOT NULL),
              chr(10) || chr(10)), '')
       ELSE '' END AS parsed_content
FROM parse_trees
"""

BATCH_STATUS_SQL = """
SELECT volume_path, transcription.result AS parsed_content,
  CASE WHEN transcription.errorMessage IS NULL THEN 'completed' ELSE 'failed' END AS parse_status,
  coalesce(transcription.errorMessage, 'batch_transcribe') AS parse_metadata
FROM model_results
"""


def _upload_text_sql(types: str) -> str:
    """Online status of admitted uploads of some types, by the tagged-text
    backends: audio directly, video after its 'VID:' tag, documents with
    each line break doubled."""
    return f"""
WITH a AS (SELECT * FROM ({ADMITTED_UPLOADS_SQL}) WHERE file_type IN ({types})),
v AS (
  SELECT upload_key, document_id, file_type,
    CASE WHEN file_type IN ('.mp4','.mov','.avi','.webm') THEN {video_audio_sql('content')}
         ELSE content END AS audio,
    file_type IN ('.mp4','.mov','.avi','.webm') AND {video_audio_sql('content')} IS NULL AS no_audio
  FROM a
), t AS (
  SELECT *, CASE WHEN file_type IN ('.pdf','.png','.jpg','.jpeg','.tiff','.bmp')
                 THEN replace({tagged_text_sql('audio')}, chr(10), chr(10) || chr(10))
                 ELSE {tagged_text_sql('audio')} END AS txt
  FROM v
)
SELECT upload_key, document_id,
  CASE WHEN no_audio OR txt IS NULL THEN '' ELSE txt END AS parsed_content,
  CASE WHEN no_audio OR txt IS NULL THEN 'error' ELSE 'completed' END AS parse_status,
  CASE WHEN no_audio THEN 'no audio stream' WHEN txt IS NULL THEN 'corrupt media' ELSE '' END
    AS parse_metadata
FROM t
"""


UPLOAD_AUDIO_TRANSCRIPTS_SQL = _upload_text_sql("'.mp3'")
UPLOAD_VIDEO_TRANSCRIPTS_SQL = _upload_text_sql("'.mp4','.mov','.avi','.webm'")
UPLOAD_ALL_TEXT_SQL = _upload_text_sql(
    "'.pdf','.png','.jpg','.jpeg','.tiff','.bmp','.mp3','.mp4','.mov','.avi','.webm'"
)

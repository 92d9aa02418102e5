"""Files with the same bytes: one model call for all of them, and finished text
for those that still await it.

Bytes are compared by their SHA-256.  Only digests and paths are grouped; texts
move for the files that take them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scriptorium.backends import Backend
from scriptorium.functions.paths import strip_file_scheme
from scriptorium.functions.routes import route_of
from scriptorium.functions.text import has_text
from scriptorium.operators.extract import extract_text, spread_files
from scriptorium.schema import COMPLETED, LEDGER_COLUMNS
from scriptorium.sources.store import StoreMount, read_file
from scriptorium.sources.tables import save


def add_digests(files: DataFrame, store: StoreMount, path_col: str = "volume_path") -> DataFrame:
    """``files`` with ``digest``, the SHA-256 of each file's bytes, which are read
    by path in the tasks; null for a file that can't be read."""
    schema = StructType([*files.schema.fields, StructField("digest", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for path in batch.column(path_col).to_pylist():
                try:
                    digests.append(hashlib.sha256(read_file(store.physical(path))).hexdigest())
                except OSError:
                    digests.append(None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())], names=[*batch.schema.names, "digest"])

    return files.mapInArrow(run, schema)


def extract_once(files: DataFrame, backends: Mapping[str, Backend], store: StoreMount) -> DataFrame:
    """Text of each file, with one model call for all files of one content.

    ``files`` has ``volume_path`` and ``route``, and the ``digest`` that
    ``add_digests`` gives if it is known already.  Returns path and route with ``result`` and
    ``errorMessage``, as ``extract.extract_text`` does for each file.  Of files
    with equal bytes and route, that with the smallest path is sent to the
    model.  A file that can't be read is an error of its own.
    """
    if "digest" not in files.columns:
        files = save(add_digests(spread_files(files, files.count()), store), "digests")
    known = files.select("volume_path", "route", F.coalesce("digest", "volume_path").alias("content"))
    firsts = known.groupBy("route", "content").agg(F.min("volume_path").alias("volume_path"))
    firsts = save(firsts, "contents")
    answers = save(extract_text(
        spread_files(firsts, firsts.count()), backends, keep=["volume_path", "route", "content"], store=store
    ).drop("volume_path"), "answers")
    same = known["route"].eqNullSafe(answers["route"]) & (known["content"] == answers["content"])
    return known.join(answers, same).select("volume_path", known["route"], "result", "errorMessage")


def reuse_transcripts(media: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger after documents that await text took that of finished
    documents with the same bytes and route, with what happened in ``reuse``.

    ``reused`` rows are now completed; ``conflict`` marks rows whose equals have
    different texts, which stay as they are, like all others (``none``).  Rows
    whose file is missing have no equals.  A second run reuses nothing.
    """
    path, route = strip_file_scheme("volume_path"), route_of("file_type")
    finished = (F.col("parse_status") == COMPLETED) & has_text("parsed_content")
    awaits = F.coalesce(F.col("parse_status") != COMPLETED, F.lit(False))
    files = media.select(strip_file_scheme("path").alias("path"), F.sha2("content", 256).alias("digest"))
    rows = ledger.where(route.isNotNull() & (finished | awaits)).select(
        path.alias("path"), route.alias("route"), F.when(finished, F.sha2("parsed_content", 256)).alias("text")
    ).distinct()
    rows = save(rows.join(files, "path"), "contents")
    # Of each content, only the least and the greatest text matter: they tell if there is one.
    texts = rows.groupBy("digest", "route").agg(F.min("text").alias("text"), F.max("text").alias("_other"))
    texts = texts.where("text IS NOT NULL").select(
        "digest", "route", F.when(F.col("text") == F.col("_other"), F.col("text")).alias("text")
    )
    takers = save(rows.where("text IS NULL").drop("text").join(texts, ["digest", "route"]).select(
        F.col("path").alias("_path"), F.col("route").alias("_route"), F.col("text").alias("_text")
    ), "takers")
    wanted = takers.select("_text").distinct()
    source = ledger.where(finished).select(F.sha2("parsed_content", 256).alias("_text"), F.col("parsed_content").alias("_content"))
    source = save(source.join(wanted, "_text", "left_semi").dropDuplicates(["_text"]), "texts")
    given = save(takers.join(source, "_text", "left"), "given")
    joined = ledger.join(given, awaits & (path == F.col("_path")) & (route == F.col("_route")), "left")
    reuse = F.when(F.col("_path").isNull(), "none").when(F.col("_text").isNull(), "conflict").otherwise("reused")
    new = {"parsed_content": F.col("_content"), "parse_status": F.lit(COMPLETED), "parse_metadata": F.lit("")}
    return joined.withColumn("reuse", reuse).select(
        *(F.when(F.col("reuse") == "reused", new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in LEDGER_COLUMNS), "reuse"
    )


REUSE_TRANSCRIPTS_SQL = """
WITH m AS (SELECT regexp_replace(path, '^file:', '') AS vp, content FROM media),
l AS (
  SELECT ledger.*, m.content AS bytes, CASE WHEN lower(file_type) = '.mp3' THEN 'audio'
    WHEN lower(file_type) IN ('.mp4','.mov','.avi','.webm') THEN 'video'
    WHEN lower(file_type) IN ('.pdf','.png','.jpg','.jpeg','.tiff','.bmp') THEN 'document' END AS route
  FROM ledger LEFT JOIN m ON regexp_replace(volume_path, '^file:', '') = m.vp
), g AS (
  SELECT bytes, route, count(DISTINCT parsed_content) AS n, min(parsed_content) AS t FROM l
  WHERE parse_status = 'completed' AND parsed_content <> '' AND bytes IS NOT NULL AND route IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT l.*, g.t, CASE WHEN parse_status <> 'completed' AND g.n = 1 THEN 'reused'
    WHEN parse_status <> 'completed' AND g.n > 1 THEN 'conflict' ELSE 'none' END AS reuse
  FROM l LEFT JOIN g ON l.bytes = g.bytes AND l.route = g.route
)
SELECT document_id, filename, file_type, upload_timestamp, volume_path,
  CASE reuse WHEN 'reused' THEN t ELSE parsed_content END AS parsed_content,
  CASE reuse WHEN 'reused' THEN 'completed' ELSE parse_status END AS parse_status,
  CASE reuse WHEN 'reused' THEN '' ELSE parse_metadata END AS parse_metadata, reuse
FROM j
"""

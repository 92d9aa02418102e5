"""Ledger hygiene: store/ledger reconciliation, duplicate keys, path
normalisation, convention checks and the retry backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.ids import has_uuid_layout
from scriptorium.functions.paths import file_suffix, strip_file_scheme
from scriptorium.functions.routes import route_of
from scriptorium.functions.text import has_text
from scriptorium.schema import ALLOWED_TYPES, COMPLETED, ERROR, FAILED, KNOWN_STATUSES, LEDGER_COLUMNS, PROCESSING


def reconcile_store_with_ledger(media: DataFrame, ledger: DataFrame) -> DataFrame:
    """Paths (without 'file:', case kept) present on one side only: store
    files no ledger row knows, and ledger paths whose file is missing.
    A full outer join of two path-keyed aggregates; bytes never move."""
    store = media.select(strip_file_scheme("path").alias("volume_path"), F.col("length").alias("_bytes"))
    rows = ledger.groupBy(strip_file_scheme("volume_path").alias("volume_path")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    joined = store.join(rows, "volume_path", "full_outer")
    return joined.where(F.col("_bytes").isNull() | F.col("_rows").isNull()).select(
        "volume_path",
        F.when(F.col("_rows").isNull(), F.lit("store_only")).otherwise(F.lit("ledger_only")).alias("side"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("ledger_rows"),
        F.col("_bytes").cast("bigint").alias("bytes"),
    )


def duplicate_ledger_keys(ledger: DataFrame) -> DataFrame:
    """Document ids with two or more rows: row count, distinct paths,
    whether all copies are identical (nulls equal), and their statuses.

    Ids are counted first (ids only cross the shuffle, combined map-side);
    only the rows of repeated ids are then compared, so whole rows of the
    healthy majority never move.  Identical means the smallest and largest
    whole row agree."""
    repeated = ledger.groupBy("document_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1") \
        .select("document_id")
    copies = ledger.join(repeated, "document_id", "left_semi")
    row = F.struct(*LEDGER_COLUMNS)
    grouped = copies.groupBy("document_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct("volume_path").cast("bigint").alias("distinct_paths"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
        F.array_sort(F.collect_set("parse_status")).alias("statuses"),
    )
    return grouped.select(
        "document_id", "row_count", "distinct_paths",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        "statuses",
    )


def normalize_ledger_paths(ledger: DataFrame) -> DataFrame:
    """The ledger with 'file:' dropped from the front of every path; other
    schemes and case stay.  Idempotent."""
    return ledger.select(*[
        strip_file_scheme("volume_path").alias(c) if c == "volume_path" else F.col(c)
        for c in LEDGER_COLUMNS
    ])


def ledger_problems(ledger: DataFrame) -> DataFrame:
    """Every ledger row with ``problems``: the sorted names of the ledger
    conventions it breaks (empty when none).

    ``duplicate_id`` needs a count per id.  It is computed as an aggregate
    (combined map-side) of the ids seen more than once, joined back; that
    set is small in a healthy ledger and adaptive execution broadcasts it
    by its measured size."""
    dup_ids = ledger.groupBy("document_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1") \
        .select("document_id", F.lit(True).alias("_dup"))
    joined = ledger.join(dup_ids, "document_id", "left")
    path = strip_file_scheme("volume_path")
    expected_end = F.concat(F.lit("/"), F.col("document_id"), F.col("file_type"))
    checks = [
        F.when(~has_uuid_layout("document_id"), F.lit("id_not_uuid")),
        F.when(~F.coalesce(F.col("file_type").isin(*ALLOWED_TYPES), F.lit(False)), F.lit("unknown_type")),
        F.when(~F.coalesce(F.col("parse_status").isin(*KNOWN_STATUSES), F.lit(False)), F.lit("bad_status")),
        F.when(~F.coalesce(path.endswith(expected_end), F.lit(False)), F.lit("path_mismatch")),
        F.when(F.col("_dup").isNotNull(), F.lit("duplicate_id")),
    ]
    problems = F.array_sort(F.filter(F.array(*checks), lambda p: p.isNotNull()))
    return joined.select(*LEDGER_COLUMNS, problems.alias("problems"))


def validate_ledger_rows(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into (quarantined rows with their problems, passing
    rows)."""
    checked = ledger_problems(ledger)
    bad = checked.where(F.size("problems") > 0)
    good = checked.where(F.size("problems") == 0).select(*LEDGER_COLUMNS)
    return bad, good


def pending_files(media: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored files of an allowed type without finished text (``path`` and
    ``length`` as listed, ``_type``), and what the ledger's rows for them say."""
    files = media.select(
        "path", strip_file_scheme("path").alias("_path"), F.col("length"),
        file_suffix(F.regexp_extract(F.col("path"), r"([^/]*)$", 1)).alias("_type"),
    ).where(F.col("_type").isin(*ALLOWED_TYPES))
    status = F.col("parse_status")
    rows = ledger.groupBy(strip_file_scheme("volume_path").alias("_path")).agg(
        F.lit(True).alias("_known"),
        F.bool_or((status == COMPLETED) & has_text("parsed_content")).alias("_done"),
        F.bool_or(status == PROCESSING).alias("_processing"),
        F.bool_or(status == ERROR).alias("_error"),
        F.bool_or(status == FAILED).alias("_failed"),
        F.bool_or(status == COMPLETED).alias("_completed"),
    )
    return files.join(rows, "_path", "left").where(~F.coalesce(F.col("_done"), F.lit(False)))


def pending_work_by_route(media: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored files of an allowed type still awaiting extraction, counted per
    (route, state).  state is 'new' when no ledger row has the path, else the
    first of processing, error, failed, completed (with empty text) or null
    among its rows."""
    state = (
        F.when(F.col("_known").isNull(), F.lit("new"))
        .when(F.col("_processing"), F.lit(PROCESSING))
        .when(F.col("_error"), F.lit(ERROR))
        .when(F.col("_failed"), F.lit(FAILED))
        .when(F.col("_completed"), F.lit(COMPLETED))
    )
    return pending_files(media, ledger).groupBy(route_of("_type").alias("route"), state.alias("state")).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
    )


# DuckDB statements of the same results over the input tables, used to check
# the jobs independently of Spark.

RECONCILE_SQL = """
WITH s AS (SELECT regexp_replace(path, '^file:', '') AS vp, length FROM media),
l AS (SELECT regexp_replace(volume_path, '^file:', '') AS vp, count(*) AS n FROM ledger GROUP BY 1)
SELECT coalesce(s.vp, l.vp) AS volume_path,
  CASE WHEN l.vp IS NULL THEN 'store_only' ELSE 'ledger_only' END AS side,
  coalesce(l.n, 0)::BIGINT AS ledger_rows, s.length::BIGINT AS bytes
FROM s FULL OUTER JOIN l ON s.vp = l.vp
WHERE s.vp IS NULL OR l.vp IS NULL
"""

DUPLICATE_KEYS_SQL = """
SELECT document_id, count(*)::BIGINT AS row_count, count(DISTINCT volume_path)::BIGINT AS distinct_paths,
  count(DISTINCT (document_id, filename, file_type, upload_timestamp, volume_path, parsed_content,
    parse_status, parse_metadata)) = 1 AS identical,
  list_sort(list_distinct(list_filter(list(parse_status), lambda x: x IS NOT NULL))) AS statuses
FROM ledger GROUP BY document_id HAVING count(*) > 1
"""

NORMALIZED_LEDGER_SQL = """
SELECT document_id, filename, file_type, upload_timestamp, regexp_replace(volume_path, '^file:', '')
  AS volume_path, parsed_content, parse_status, parse_metadata
FROM ledger
"""

LEDGER_PROBLEMS_SQL = r"""
WITH d AS (SELECT document_id FROM ledger GROUP BY 1 HAVING count(*) > 1),
p AS (
  SELECT l.document_id, l.volume_path, list_sort(list_filter([
    CASE WHEN NOT regexp_full_match(l.document_id,
      '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'id_not_uuid' END,
    CASE WHEN l.file_type NOT IN ('.pdf','.png','.jpg','.jpeg','.tiff','.bmp','.mp3','.mp4','.mov','.avi','.webm')
      THEN 'unknown_type' END,
    CASE WHEN l.parse_status IS NULL OR l.parse_status NOT IN ('completed','processing','error','failed')
      THEN 'bad_status' END,
    CASE WHEN NOT ends_with(regexp_replace(l.volume_path, '^file:', ''), '/' || l.document_id || l.file_type)
      THEN 'path_mismatch' END,
    CASE WHEN d.document_id IS NOT NULL THEN 'duplicate_id' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM ledger l LEFT JOIN d ON l.document_id = d.document_id
)
SELECT * FROM p WHERE len(problems) > 0
"""

PENDING_BY_ROUTE_SQL = r"""
WITH f AS (
  SELECT regexp_replace(path, '^file:', '') AS vp, length,
    lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '[^/](\.[^./]+)$', 1)) AS t
  FROM media
), g AS (
  SELECT regexp_replace(volume_path, '^file:', '') AS vp,
    bool_or(parse_status = 'completed' AND parsed_content IS NOT NULL AND parsed_content <> '') AS done,
    bool_or(parse_status = 'processing') AS pr, bool_or(parse_status = 'error') AS er,
    bool_or(parse_status = 'failed') AS fa, bool_or(parse_status = 'completed') AS co
  FROM ledger GROUP BY 1
), j AS (
  SELECT f.*, g.vp AS gvp, g.done, g.pr, g.er, g.fa, g.co FROM f LEFT JOIN g ON f.vp = g.vp
  WHERE f.t IN ('.pdf','.png','.jpg','.jpeg','.tiff','.bmp','.mp3','.mp4','.mov','.avi','.webm')
    AND NOT coalesce(g.done, false)
)
SELECT CASE WHEN t = '.mp3' THEN 'audio' WHEN t IN ('.mp4','.mov','.avi','.webm') THEN 'video'
            ELSE 'document' END AS route,
  CASE WHEN gvp IS NULL THEN 'new' WHEN pr THEN 'processing' WHEN er THEN 'error'
       WHEN fa THEN 'failed' WHEN co THEN 'completed' END AS state,
  count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes
FROM j GROUP BY ALL
"""

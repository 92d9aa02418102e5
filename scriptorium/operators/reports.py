"""Reports over the ledger: the document page (list, counters, labels),
operational views (stuck, failing, daily volume), text search, sampling and
size estimates, and the published text table.

Aggregations use built-in aggregate functions only, so Spark combines them
map-side before the shuffle; a hot key (one file name on a tenth of all
rows, one document on a third) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.labels import (
    char_count,
    content_label,
    date_label,
    error_detail,
    length_label,
    utc_date,
)
from scriptorium.functions.paths import strip_file_scheme
from scriptorium.functions.routes import is_audio, is_image, is_pdf, route_of, type_label
from scriptorium.functions.text import count_occurrences, has_text, is_blank, last_reason_line
from scriptorium.schema import COMPLETED, PARSE_TIMEOUT_SECONDS, PROCESSING
from scriptorium.sources.tables import save

# Copies of one row that a sample draws in one go.
DRAWN_AT_ONCE = 10_000


def _newest_first() -> list:
    return [F.col("upload_timestamp").desc(), F.col("document_id").asc()]


def page_threshold(ledger: DataFrame, limit: int):
    """The upload time of the ``limit``-th newest row, or None when the
    ledger has fewer rows or rows without a time, which sort last, reach into
    the page.  Reads only the two sort columns."""
    keys = ledger.select("upload_timestamp", "document_id").orderBy(*_newest_first()).limit(limit)
    row = keys.agg(F.count("upload_timestamp").alias("n"), F.min("upload_timestamp").alias("t")).first()
    return row["t"] if row["n"] >= limit else None


def list_recent_documents(ledger: DataFrame, limit: int | None = 50) -> DataFrame:
    """Newest rows first (ties by document_id), at most ``limit``, with their
    1-based position and text length in code points.

    ``orderBy`` then ``limit`` is planned as a top-k (TakeOrderedAndProject):
    each task keeps only its best ``limit`` rows, so no full sort happens.
    The page is found in two steps: the ``limit``-th newest upload time is
    taken from the narrow sort columns, then the top-k runs again with
    ``upload_timestamp >= that time`` pushed down to the Parquet scan, so
    row groups older than the page are skipped and the text column is read
    only where the page can be.  Every row of the page passes the filter,
    so the result is the same."""
    source = ledger
    if limit is not None:
        threshold = page_threshold(ledger, limit)
        if threshold is not None:
            source = ledger.where(F.col("upload_timestamp") >= F.lit(threshold))
    rows = source.select(
        "document_id", "filename", "file_type", "upload_timestamp", "parse_status",
        "parsed_content", char_count("parsed_content").alias("content_length"),
    ).orderBy(*_newest_first())
    if limit is not None:
        rows = rows.limit(limit)
    position = F.row_number().over(Window.orderBy(*_newest_first())).cast("int")
    return rows.withColumn("position", position)


def list_documents(ledger: DataFrame, limit: int | None = 50) -> DataFrame:
    return list_recent_documents(ledger, limit).select(
        "position", "document_id", "filename", "file_type", "upload_timestamp", "parse_status",
        "content_length",
    )


def stats_columns() -> list:
    return [
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(is_pdf("file_type")).cast("bigint").alias("pdfs"),
        F.count_if(is_image("file_type")).cast("bigint").alias("images"),
        F.count_if(is_audio("file_type")).cast("bigint").alias("audio"),
        F.coalesce(F.bool_or(F.col("parse_status") == PROCESSING), F.lit(False)).alias("any_processing"),
    ]


def document_stats(ledger: DataFrame, limit: int | None = None) -> DataFrame:
    """One row of page counters: total, pdfs, images, audio (video counts in
    total only) and whether any row is still processing.  Over the whole
    ledger by default; with ``limit``, over the rows the list shows."""
    rows = ledger if limit is None else list_recent_documents(ledger, limit)
    return rows.agg(*stats_columns())


def describe_documents(ledger: DataFrame) -> DataFrame:
    """The page's labels for every row."""
    return ledger.select(
        "document_id",
        type_label("file_type").alias("type_label"),
        date_label("upload_timestamp").alias("date_label"),
        length_label("parsed_content").alias("length_label"),
        content_label("parsed_content").alias("content_label"),
        error_detail("parse_status", "parse_metadata").alias("error_detail"),
    )


def document_dashboard(ledger: DataFrame, limit: int = 50) -> DataFrame:
    """The document page in one frame: the newest ``limit`` rows with labels,
    and the counters over those rows repeated on each.  Both come from the
    same top-k, so the ledger is scanned once."""
    rows = list_recent_documents(ledger, limit)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.select(
        "position", "document_id", "filename", "parse_status",
        type_label("file_type").alias("type_label"),
        date_label("upload_timestamp").alias("date_label"),
        length_label("parsed_content").alias("length_label"),
        F.count(F.lit(1)).over(whole).cast("bigint").alias("total"),
        F.count_if(is_pdf("file_type")).over(whole).cast("bigint").alias("pdfs"),
        F.count_if(is_image("file_type")).over(whole).cast("bigint").alias("images"),
        F.count_if(is_audio("file_type")).over(whole).cast("bigint").alias("audio"),
        F.coalesce(F.bool_or(F.col("parse_status") == PROCESSING).over(whole), F.lit(False))
        .alias("any_processing"),
    )


def stuck_processing_documents(ledger: DataFrame, now,
                               timeout_s: int = PARSE_TIMEOUT_SECONDS) -> DataFrame:
    """'processing' rows at least ``timeout_s`` old at ``now``, every route,
    with their age in whole seconds."""
    now_ts = F.lit(now).cast("timestamp")
    age_us = F.unix_micros(now_ts) - F.unix_micros("upload_timestamp")
    # The age test as a bound on the column itself, so Parquet can use it.
    cutoff = now_ts - F.make_interval(secs=F.lit(int(timeout_s)))
    return ledger.where(
        (F.col("parse_status") == PROCESSING) & (F.col("upload_timestamp") <= cutoff)
    ).select(
        "document_id", "volume_path", "file_type", route_of("file_type").alias("route"),
        F.floor(age_us / 1_000_000).cast("bigint").alias("age_seconds"),
    )


def error_message_summary(ledger: DataFrame) -> DataFrame:
    """Failed rows per (status, reason), reason being the last non-blank
    line of the metadata (a trace's final message), with their file types."""
    failed = ledger.where(F.col("parse_status").isin("error", "failed"))
    return failed.groupBy(
        "parse_status", last_reason_line("parse_metadata").alias("reason")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"),
        F.array_sort(F.collect_set("file_type")).alias("file_types"),
    )


def message_template(reason: Column | str) -> Column:
    """A message with every word that holds a digit or a '/' replaced by '*',
    neighbouring ones by a single '*'.  Spaces and tabs part words."""
    reason = F.col(reason) if isinstance(reason, str) else reason
    words = F.filter(F.split(reason, "[ \t]+"), lambda word: word != "")
    general = F.array_join(F.transform(words, lambda word: F.when(word.rlike("[0-9/]"), "*").otherwise(word)), " ")
    return F.regexp_replace(general, r"(?<![^ ])\*(?: \*)+(?![^ ])", "*")


def failure_templates(ledger: DataFrame, replies: DataFrame) -> DataFrame:
    """Failures of documents and of service replies by cause: messages that
    differ only in numbers, ids or paths have one template.

    Counts ledger rows, replies (copies once) and distinct reasons, and gives the
    smallest reason as an example.  Messages are counted by reason first, so a very
    frequent one is a single row for each task by the time they meet.
    """
    failed = ledger.where(F.col("parse_status").isin("error", "failed")).select(
        last_reason_line("parse_metadata").alias("reason"), F.lit(1).alias("documents"), F.lit(0).alias("replies")
    )
    once = replies.where("errorMessage IS NOT NULL").select("volume_path", "service", "model_version", "errorMessage").distinct()
    answered = once.select(last_reason_line("errorMessage").alias("reason"), F.lit(0).alias("documents"), F.lit(1).alias("replies"))
    reasons = failed.unionByName(answered).groupBy("reason").agg(F.sum("documents").alias("documents"), F.sum("replies").alias("replies"))
    return reasons.groupBy(message_template("reason").alias("template")).agg(
        F.sum("documents").alias("documents"), F.sum("replies").alias("replies"),
        F.count("*").alias("reasons"), F.min("reason").alias("example"),
    )


def daily_ingest_counts(ledger: DataFrame) -> DataFrame:
    """Rows, outcomes and extracted characters per UTC day and route."""
    status = F.col("parse_status")
    done = status == COMPLETED
    return ledger.groupBy(
        utc_date("upload_timestamp").alias("day"), route_of("file_type").alias("route")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"),
        F.count_if(done).cast("bigint").alias("completed"),
        F.count_if(status.isin("error", "failed")).cast("bigint").alias("failed"),
        F.count_if(status == PROCESSING).cast("bigint").alias("pending"),
        F.coalesce(F.sum(F.when(done, F.coalesce(char_count("parsed_content"), F.lit(0)))),
                   F.lit(0)).cast("bigint").alias("chars"),
    )


def search_transcripts(ledger: DataFrame, term: str) -> DataFrame:
    """Rows whose text contains ``term`` ignoring case, with the number of
    non-overlapping matches.  A plain scan with a pushed-down null filter."""
    if not term:
        raise ValueError("the search term must not be empty")
    hits = count_occurrences("parsed_content", term)
    return ledger.where(F.col("parsed_content").isNotNull()).select(
        "document_id", "volume_path", "parse_status", hits.alias("occurrences")
    ).where(F.col("occurrences") > 0)


def empty_transcript_audit(ledger: DataFrame, media: DataFrame) -> DataFrame:
    """'completed' rows whose text is null, '' or blank; ``retried_by_backfill``
    marks the null and empty MP3 rows whose file is in the store (a backfill
    lists them as pending every time, then its guard keeps them)."""
    content = F.col("parsed_content")
    state = (
        F.when(content.isNull(), F.lit("null"))
        .when(content == "", F.lit("empty"))
        .when(is_blank(content), F.lit("blank"))
    )
    rows = ledger.where(F.col("parse_status") == COMPLETED).withColumn("content_state", state) \
        .where(F.col("content_state").isNotNull()) \
        .withColumn("_path", strip_file_scheme("volume_path"))
    stored = media.select(strip_file_scheme("path").alias("_path"), F.lit(True).alias("_stored"))
    joined = rows.join(stored, "_path", "left")
    retried = (
        F.col("content_state").isin("null", "empty")
        & (F.col("file_type") == ".mp3")
        & F.col("_stored").isNotNull()
    )
    return joined.select(
        "document_id", "volume_path", "file_type", "content_state",
        F.coalesce(retried, F.lit(False)).alias("retried_by_backfill"),
    )


def publish_text_table(ledger: DataFrame) -> DataFrame:
    """One row per finished document: its newest completed row with text
    (ties: smallest text in code-point order), with route and size.

    Ids are counted first (only ids cross that shuffle).  A document with
    one finished row is published as it is; only documents with several
    candidates go through the pick, a ``min`` over a struct combined
    map-side.  When the repeated ids are few, Spark broadcasts them and the
    text of single-row documents never moves."""
    candidates = ledger.where((F.col("parse_status") == COMPLETED) & has_text("parsed_content"))
    repeated = candidates.groupBy("document_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1") \
        .select("document_id", F.lit(True).alias("_repeated"))
    flagged = candidates.join(repeated, "document_id", "left")
    single = flagged.where(F.col("_repeated").isNull())
    pick = F.min(F.struct(
        (-F.unix_micros("upload_timestamp")).alias("_newest"),
        F.col("parsed_content"), F.col("filename"), F.col("file_type"), F.col("volume_path"),
        F.col("upload_timestamp"),
    )).alias("_p")
    several = flagged.where(F.col("_repeated")).groupBy("document_id").agg(pick) \
        .select("document_id", "_p.parsed_content", "_p.filename", "_p.file_type", "_p.volume_path",
                "_p.upload_timestamp")
    best = single.select("document_id", "parsed_content", "filename", "file_type", "volume_path",
                         "upload_timestamp").unionByName(several)
    return best.select(
        "document_id", "filename", "file_type",
        strip_file_scheme("volume_path").alias("volume_path"),
        route_of("file_type").alias("route"),
        F.col("parsed_content").alias("text"),
        char_count("parsed_content").alias("chars"),
        F.col("upload_timestamp").alias("uploaded_at"),
    )


def transcript_length_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile text length per route, from
    ``percentile_approx`` (Greenwald-Khanna sketches merged across tasks:
    each estimate is a length that occurs, with rank error at most
    n / ``accuracy``)."""
    population = ledger.where(
        (F.col("parse_status") == COMPLETED) & F.col("parsed_content").isNotNull()
    ).select(route_of("file_type").alias("route"), char_count("parsed_content").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return population.groupBy("route").agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"), q.alias("_q")
    ).select(
        "route", "documents",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def distinct_filename_estimate(ledger: DataFrame) -> DataFrame:
    """Per file type: rows, distinct file names, and the most common name
    (ties: smallest) with its share of rows.

    The per-name counts are needed for the most common name anyway, so the
    distinct count is read off them exactly; a repeated device default name
    is combined map-side and never crowds one task.
    """
    names = ledger.groupBy("file_type", "filename").agg(F.count(F.lit(1)).alias("_n"))
    top = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("filename"))).alias("_top")
    return names.groupBy("file_type").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_filenames"),
        top,
    ).select(
        "file_type", "rows", "distinct_filenames",
        F.col("_top.filename").alias("top_filename"),
        (-F.col("_top._neg") / F.col("rows")).cast("double").alias("top_share"),
    )


def sample_transcripts_for_review(ledger: DataFrame, fraction: float = 0.01,
                                  seed: int = 17) -> DataFrame:
    """A Bernoulli sample of finished transcripts: each row is kept
    with probability ``fraction``, by a hash of the seed, the row and, among
    equal rows, its number.  The same seed and rows give the same sample, however
    the rows are stored or dealt to tasks.

    Only hashes are counted; texts move for the rows drawn.  Equal rows are drawn
    in blocks, so millions of them are no single task's work.
    """
    rows = ledger.where((F.col("parse_status") == COMPLETED) & has_text("parsed_content")).select(
        "document_id", "volume_path", "file_type", "parsed_content", F.xxhash64(*ledger.columns).alias("_row")
    )
    block = F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(DRAWN_AT_ONCE))).alias("_first")
    last = F.least(F.col("_first") + DRAWN_AT_ONCE, F.col("count")) - 1

    def is_drawn(number: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_row", number), 11) / F.lit(float(2**53)) < fraction

    drawn = rows.groupBy("_row").count().select("_row", "count", block).select(
        "_row", F.size(F.filter(F.sequence("_first", last), is_drawn)).alias("_times")
    ).where("_times > 0").groupBy("_row").agg(F.sum("_times").cast("int").alias("_times"))
    found = rows.join(save(drawn, "drawn"), "_row").dropDuplicates(["_row"])
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).drop("_row", "_times", "_copy")


# DuckDB statements of the same results over the input tables, used to check
# the jobs independently of Spark.

_ROUTE_SQL = """CASE WHEN lower(file_type) = '.mp3' THEN 'audio'
       WHEN lower(file_type) IN ('.mp4','.mov','.avi','.webm') THEN 'video'
       WHEN lower(file_type) IN ('.pdf','.png','.jpg','.jpeg','.tiff','.bmp') THEN 'document' END"""

_LENGTH_LABEL_SQL = """CASE WHEN parsed_content IS NULL OR length(parsed_content) = 0 THEN '—'
       WHEN length(parsed_content) < 1000 THEN length(parsed_content)::VARCHAR || ' chars'
       ELSE ((length(parsed_content) + 50) // 1000)::VARCHAR || '.'
         || (((length(parsed_content) + 50) // 100) % 10)::VARCHAR || 'k chars' END"""

_TYPE_LABEL_SQL = """CASE WHEN file_type = '.pdf' THEN 'PDF'
       WHEN file_type IN ('.png','.jpg','.jpeg','.tiff','.bmp') THEN 'Image'
       WHEN file_type = '.mp3' THEN 'Audio' ELSE file_type END"""

_DATE_LABEL_SQL = "coalesce(strftime(upload_timestamp, '%b %-d, %Y, %I:%M %p'), '—')"

_CONTENT_LABEL_SQL = """CASE WHEN parsed_content IS NULL OR parsed_content = '' THEN 'No content'
       ELSE format('{:,}', length(parsed_content)) || ' characters' END"""

_ERROR_DETAIL_SQL = "CASE WHEN parse_status IN ('error', 'failed') THEN parse_metadata END"

RECENT_DOCUMENTS_SQL = """
SELECT row_number() OVER (ORDER BY upload_timestamp DESC, document_id)::INTEGER AS position,
  document_id, filename, file_type, upload_timestamp, parse_status,
  length(parsed_content)::BIGINT AS content_length
FROM ledger ORDER BY upload_timestamp DESC, document_id LIMIT 50
"""

DOCUMENT_STATS_SQL = """
SELECT count(*)::BIGINT AS total,
  count(*) FILTER (WHERE file_type = '.pdf')::BIGINT AS pdfs,
  count(*) FILTER (WHERE file_type IN ('.png','.jpg','.jpeg','.tiff','.bmp'))::BIGINT AS images,
  count(*) FILTER (WHERE file_type = '.mp3')::BIGINT AS audio,
  coalesce(bool_or(parse_status = 'processing'), false) AS any_processing
FROM ledger
"""

DESCRIBE_DOCUMENTS_SQL = f"""
SELECT document_id, {_TYPE_LABEL_SQL} AS type_label, {_DATE_LABEL_SQL} AS date_label,
  {_LENGTH_LABEL_SQL} AS length_label, {_CONTENT_LABEL_SQL} AS content_label,
  {_ERROR_DETAIL_SQL} AS error_detail
FROM ledger
"""

DOCUMENT_DASHBOARD_SQL = f"""
WITH top AS (
  SELECT *, row_number() OVER (ORDER BY upload_timestamp DESC, document_id)::INTEGER AS position
  FROM ledger ORDER BY upload_timestamp DESC, document_id LIMIT 50
)
SELECT position, document_id, filename, parse_status, {_TYPE_LABEL_SQL} AS type_label,
  {_DATE_LABEL_SQL} AS date_label, {_LENGTH_LABEL_SQL} AS length_label,
  (SELECT count(*) FROM top)::BIGINT AS total,
  (SELECT count(*) FROM top WHERE file_type = '.pdf')::BIGINT AS pdfs,
  (SELECT count(*) FROM top WHERE file_type IN ('.png','.jpg','.jpeg','.tiff','.bmp'))::BIGINT AS images,
  (SELECT count(*) FROM top WHERE file_type = '.mp3')::BIGINT AS audio,
  (SELECT coalesce(bool_or(parse_status = 'processing'), false) FROM top) AS any_processing
FROM top
"""

STUCK_PROCESSING_SQL = f"""
SELECT document_id, volume_path, file_type, {_ROUTE_SQL} AS route,
  ((epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(upload_timestamp)) // 1000000)::BIGINT
    AS age_seconds
FROM ledger
WHERE parse_status = 'processing'
  AND epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(upload_timestamp) >= 300000000
"""

FAILURE_TEMPLATES_SQL = r"""
WITH m AS (
  SELECT parse_metadata AS m, 1 AS d, 0 AS r FROM ledger WHERE parse_status IN ('error', 'failed')
  UNION ALL
  SELECT errorMessage, 0, 1 FROM (SELECT DISTINCT volume_path, service, model_version, errorMessage
    FROM recorded_replies WHERE errorMessage IS NOT NULL)
), w AS (
  SELECT coalesce(trim(list_filter(string_split(m, chr(10)), lambda x: trim(x) <> '')[-1]), '') AS reason, d, r FROM m
), t AS (
  SELECT *, list_transform(list_filter(regexp_split_to_array(reason, '[ \t]+'), lambda x: x <> ''),
    lambda x: CASE WHEN regexp_matches(x, '[0-9/]') THEN '*' ELSE x END) AS words FROM w
)
SELECT array_to_string(list_filter(words, lambda x, i: x <> '*' OR i = 1 OR words[i - 1] <> '*'), ' ') AS template,
  sum(d)::BIGINT AS documents, sum(r)::BIGINT AS replies, count(DISTINCT reason)::BIGINT AS reasons, min(reason) AS example
FROM t GROUP BY 1
"""

ERROR_SUMMARY_SQL = r"""
WITH f AS (
  SELECT parse_status, file_type,
    coalesce(trim(list_filter(string_split(parse_metadata, chr(10)), lambda x: trim(x) <> '')[-1]), '')
      AS reason
  FROM ledger WHERE parse_status IN ('error', 'failed')
)
SELECT parse_status, reason, count(*)::BIGINT AS documents, list_sort(list_distinct(list(file_type)))
  AS file_types
FROM f GROUP BY ALL
"""

DAILY_INGEST_SQL = f"""
SELECT CAST(upload_timestamp AS DATE) AS day, {_ROUTE_SQL} AS route,
  count(*)::BIGINT AS documents,
  count(*) FILTER (WHERE parse_status = 'completed')::BIGINT AS completed,
  count(*) FILTER (WHERE parse_status IN ('error', 'failed'))::BIGINT AS failed,
  count(*) FILTER (WHERE parse_status = 'processing')::BIGINT AS pending,
  coalesce(sum(CASE WHEN parse_status = 'completed' THEN coalesce(length(parsed_content), 0) END), 0)::BIGINT
    AS chars
FROM ledger GROUP BY ALL
"""

SEARCH_TRANSCRIPTS_SQL = """
SELECT document_id, volume_path, parse_status,
  ((length(lower(parsed_content)) - length(replace(lower(parsed_content), lower('schö'), '')))
    // length(lower('schö')))::BIGINT AS occurrences
FROM ledger WHERE parsed_content IS NOT NULL AND contains(lower(parsed_content), lower('schö'))
"""

EMPTY_TRANSCRIPT_AUDIT_SQL = r"""
WITH e AS (
  SELECT *, CASE WHEN parsed_content IS NULL THEN 'null' WHEN parsed_content = '' THEN 'empty'
                 WHEN regexp_full_match(parsed_content, '\s+') THEN 'blank' END AS content_state
  FROM ledger WHERE parse_status = 'completed'
)
SELECT document_id, volume_path, file_type, content_state,
  content_state IN ('null', 'empty') AND file_type = '.mp3'
    AND regexp_replace(volume_path, '^file:', '') IN (SELECT regexp_replace(path, '^file:', '') FROM media)
    AS retried_by_backfill
FROM e WHERE content_state IS NOT NULL
"""

PUBLISH_TEXT_TABLE_SQL = f"""
SELECT document_id, filename, file_type, regexp_replace(volume_path, '^file:', '') AS volume_path,
  {_ROUTE_SQL} AS route, parsed_content AS text, length(parsed_content)::BIGINT AS chars,
  upload_timestamp AS uploaded_at
FROM ledger
WHERE parse_status = 'completed' AND parsed_content IS NOT NULL AND parsed_content <> ''
QUALIFY row_number() OVER (PARTITION BY document_id
  ORDER BY upload_timestamp DESC, parsed_content, filename, file_type, volume_path) = 1
"""

DISTINCT_FILENAMES_SQL = """
WITH n AS (SELECT file_type, filename, count(*) AS c FROM ledger GROUP BY ALL)
SELECT file_type, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_filenames,
  arg_min(filename, (-c, filename)) AS top_filename, (max(c) / sum(c))::DOUBLE AS top_share
FROM n GROUP BY file_type
"""



def _document_detail_sql() -> str:
    from scriptorium.operators.updates import LOOKUP_DOCUMENTS_SQL

    found = "status = 'found'"
    return f"""
SELECT *, CASE WHEN {found} THEN {_TYPE_LABEL_SQL} END AS type_label,
  CASE WHEN {found} THEN {_DATE_LABEL_SQL} END AS date_label,
  CASE WHEN {found} THEN {_CONTENT_LABEL_SQL} END AS content_label,
  CASE WHEN {found} THEN {_ERROR_DETAIL_SQL} END AS error_detail
FROM ({LOOKUP_DOCUMENTS_SQL})
"""


DOCUMENT_DETAIL_SQL = _document_detail_sql()

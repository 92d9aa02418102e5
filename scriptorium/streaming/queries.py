"""Stream pipelines over the ledger and its inputs.

Each stream keeps its progress in a Structured Streaming checkpoint under
``<state>/checkpoint`` and writes its micro-batch outputs to epoch tables
under ``<state>`` (see ``epochs``).  Keyed state lives in Spark's state
store: the stateful aggregations keep exactly one row per key (the latest
update, the earliest final job report, the earliest upload of a key), so a
replayed or late row only changes state when it wins.

The ledger itself is not rewritten per micro-batch.  Each stream produces
a small per-key change table, and the ledger view is the base ledger with
the changes applied on read (``*_view`` functions): one pass over the
ledger when it is read, instead of one full rewrite per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from scriptorium.backends import Backend
from scriptorium.functions.labels import utc_hour
from scriptorium.functions.paths import has_suffix, strip_file_scheme
from scriptorium.functions.routes import route_of_suffix
from scriptorium.operators.extract import batch_status, extract_text, spread_files
from scriptorium.operators.reports import stats_columns
from scriptorium.schema import FINAL_STATES, LEDGER_COLUMNS, LEDGER_SCHEMA, PARSE_TIMEOUT_SECONDS
from scriptorium.sources.media import join_in_place
from scriptorium.sources.store import StoreMount, store_media
from scriptorium.sources.tables import file_of_uri

BatchHook = Callable[[int], None]
_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"


def _run(stream: DataFrame, sink, state: str, output_mode: str = "append",
         available_now: bool = True) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", f"{state}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def await_stream(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- status updates ----------------------------------------------------------

_UPDATE_SCHEMA = StructType([
    StructField("document_id", StringType()),
    StructField("sent_at", TimestampType()),
    StructField("_new_parsed_content", StringType()),
    StructField("_new_parse_status", StringType()),
    StructField("_new_parse_metadata", StringType()),
])


# -- parse-job reports ------------------------------------------------------

_REPORT_SCHEMA = StructType([
    StructField("document_id", StringType()),
    StructField("polled_at", TimestampType()),
    StructField("statement_id", StringType()),
    StructField("state", StringType()),
    StructField("result", StringType()),
    StructField("error", StringType()),
])


# -- page counters -----------------------------------------------------------


# -- hourly upload counts ----------------------------------------------------

_FIRST_UPLOAD_SCHEMA = StructType([
    StructField("upload_key", StringType()),
    StructField("received_at", TimestampType()),
    StructField("route", StringType()),
    StructField("length", LongType()),
])


# -- store backfill ----------------------------------------------------------

_RESULT_SCHEMA = StructType([
    StructField("volume_path", StringType()),
    StructField("parsed_content", StringType()),
    StructField("parse_status", StringType()),
    StructField("parse_metadata", StringType()),
])


# -- upload ingest -----------------------------------------------------------

_INGESTED_SCHEMA = StructType(list(LEDGER_SCHEMA.fields) + [StructField("upload_key", StringType())])


_WRITTEN_SCHEMA = StructType([
    StructField("upload_key", StringType()),
    StructField("volume_path", StringType()),
    StructField("written", BooleanType()),
    StructField("error", StringType()),
])



# DuckDB statement of the hourly counts over the input tables, used to check
# the stream independently of Spark.

HOURLY_UPLOADS_SQL = r"""
WITH d AS (
  SELECT *, lower(regexp_extract(ltrim(filename, ' '), '[^/](\.[^./]+)$', 1)) AS t FROM uploads
  QUALIFY row_number() OVER (PARTITION BY upload_key ORDER BY received_at) = 1
)
SELECT date_trunc('hour', received_at) AS hour,
  CASE WHEN t = '.mp3' THEN 'audio' WHEN t IN ('.mp4','.mov','.avi','.webm') THEN 'video'
       WHEN t IN ('.pdf','.png','.jpg','.jpeg','.tiff','.bmp') THEN 'document' ELSE 'rejected' END AS route,
  count(*)::BIGINT AS uploads, sum(length)::BIGINT AS bytes
FROM d GROUP BY ALL
"""

"""Schemas and fixed values shared by every job.

The ledger is the one table every job reads or rewrites: one row per
document, eight nullable columns, no declared key.  Two logical keys are in
use: ``document_id`` for lookups, updates and deletes, and ``volume_path``
for the store backfill.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LEDGER_SCHEMA = StructType(
    [
        StructField("document_id", StringType()),
        StructField("filename", StringType()),
        StructField("file_type", StringType()),
        StructField("upload_timestamp", TimestampType()),
        StructField("volume_path", StringType()),
        StructField("parsed_content", StringType()),
        StructField("parse_status", StringType()),
        StructField("parse_metadata", StringType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# A whole-file listing of the store, as Spark's binaryFile source returns it.
MEDIA_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

UPLOADS_SCHEMA = StructType(
    [
        StructField("upload_key", StringType()),
        StructField("filename", StringType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
        StructField("received_at", TimestampType()),
    ]
)

PARSE_TREES_SCHEMA = StructType(
    [StructField("document_id", StringType()), StructField("tree", StringType())]
)

PREDICTIONS_SCHEMA = StructType(
    [
        StructField("document_id", StringType()),
        StructField("predictions", ArrayType(StringType())),
    ]
)

TRANSCRIPTION_TYPE = StructType(
    [StructField("result", StringType()), StructField("errorMessage", StringType())]
)
MODEL_RESULTS_SCHEMA = StructType(
    [
        StructField("volume_path", StringType()),
        StructField("transcription", TRANSCRIPTION_TYPE),
    ]
)

MODEL_REPLIES_SCHEMA = StructType(
    [
        StructField("volume_path", StringType()),
        StructField("attempt", LongType()),
        *TRANSCRIPTION_TYPE.fields,
    ]
)

RECORDED_REPLIES_SCHEMA = StructType(
    [
        StructField("volume_path", StringType()),
        StructField("service", StringType()),
        StructField("model_version", LongType()),
        StructField("reply", StringType()),
        StructField("errorMessage", StringType()),
    ]
)

OUTCOMES_SCHEMA = StructType(
    [
        StructField("statement_id", StringType()),
        StructField("document_id", StringType()),
        StructField("state", StringType()),
        StructField("result", StringType()),
        StructField("error", StringType()),
        StructField("polled_at", TimestampType()),
    ]
)

STATUS_UPDATES_SCHEMA = StructType(
    [
        StructField("document_id", StringType()),
        StructField("parse_status", StringType()),
        StructField("parsed_content", StringType()),
        StructField("parse_metadata", StringType()),
        StructField("sent_at", TimestampType()),
    ]
)

DOC_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("action", StringType()),
        StructField("document_id", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "ledger": LEDGER_SCHEMA,
    "media": MEDIA_SCHEMA,
    "uploads": UPLOADS_SCHEMA,
    "parse_trees": PARSE_TREES_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "model_results": MODEL_RESULTS_SCHEMA,
    "model_replies": MODEL_REPLIES_SCHEMA,
    "recorded_replies": RECORDED_REPLIES_SCHEMA,
    "outcomes": OUTCOMES_SCHEMA,
    "status_updates": STATUS_UPDATES_SCHEMA,
    "doc_requests": DOC_REQUESTS_SCHEMA,
}

# Admission limits: the file types the service accepts (lower-case suffix
# with its dot) and the largest accepted upload, 200 MiB inclusive.
DOCUMENT_TYPES = (".pdf", ".png", ".jpg", ".jpeg", ".tiff", ".bmp")
IMAGE_TYPES = (".png", ".jpg", ".jpeg", ".tiff", ".bmp")
AUDIO_TYPES = (".mp3",)
VIDEO_TYPES = (".mp4", ".mov", ".avi", ".webm")
ALLOWED_TYPES = (
    ".pdf", ".png", ".jpg", ".jpeg", ".tiff", ".bmp", ".mp3", ".mp4", ".mov", ".avi", ".webm",
)
MAX_UPLOAD_BYTES = 209_715_200

# Parse status values.  Online failures are 'error', batch failures 'failed'.
COMPLETED = "completed"
PROCESSING = "processing"
ERROR = "error"
FAILED = "failed"
KNOWN_STATUSES = (COMPLETED, PROCESSING, ERROR, FAILED)

# Metadata written by a successful batch transcription.
BATCH_METADATA = "batch_transcribe"

# Remote parse jobs: terminal states, the message for a failure without one,
# and the message and age (seconds) after which an unfinished job times out.
SUCCEEDED_STATE = "SUCCEEDED"
FINAL_STATES = ("SUCCEEDED", "FAILED", "CANCELED", "CLOSED")
DEFAULT_JOB_ERROR = "Query failed"
TIMEOUT_MESSAGE = "Parsing timed out after 5 minutes"
PARSE_TIMEOUT_SECONDS = 300

# Default store root: uploads are stored as <root>/<document_id><file_type>.
DEFAULT_STORE_ROOT = "/vol/raw_media"

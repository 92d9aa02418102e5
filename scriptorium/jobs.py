"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the tables
(``ledger.parquet``, ``media.parquet``, ``uploads.parquet``, ...), runs one
operator or pipeline with its standard parameters and returns a DataFrame.
Jobs that change the ledger or the store write their outputs to fresh
folders under ``spark.checkpoint.dir`` and return what they wrote.

Extraction jobs use the tagged-text backends (``backends.tagged``): the
store's files carry their own transcript, so no model is needed to run
them.  Swap in real backends through the operator and plan functions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.backends.tagged import (
    TaggedAudioExtractor,
    TaggedDocumentParser,
    TaggedSpeechModel,
)
from scriptorium.functions.ids import canonical_id, is_valid_id
from scriptorium.functions.labels import content_label, date_label, error_detail
from scriptorium.functions.paths import file_suffix, has_suffix, strip_file_scheme
from scriptorium.functions.routes import type_label
from scriptorium.functions.text import flatten_tree
from scriptorium.operators import admit, audit, backlog, batches, compare, extract, history, merge, reports, reuse, timeline, updates
from scriptorium.plans.backfill import backfill, backfill_until_stable as _until_stable
from scriptorium.plans.ingest import ingest, register_documents, store_uploads
from scriptorium.schema import (
    ALLOWED_TYPES,
    AUDIO_TYPES,
    DEFAULT_STORE_ROOT,
    DOCUMENT_TYPES,
    LEDGER_COLUMNS,
    VIDEO_TYPES,
)
from scriptorium.sources.ledger import as_ledger, open_ledger as _open_ledger
from scriptorium.sources.media import list_media
from scriptorium.sources.store import StoreMount
from scriptorium.sources.tables import new_location, read_table, save, table_path, write_new

# The clock every job uses for age rules and new rows.
NOW = datetime(2024, 7, 1, tzinfo=timezone.utc)
SEARCH_TERM = "schö"

SPEECH = TaggedSpeechModel()
PARSER = TaggedDocumentParser()
EXTRACTOR = TaggedAudioExtractor()
ALL_BACKENDS = {"speech": SPEECH, "parser": PARSER, "extractor": EXTRACTOR}


def work_mount(spark: SparkSession, name: str) -> StoreMount:
    """The store root mounted on a fresh folder of the shared work folder."""
    return StoreMount(DEFAULT_STORE_ROOT, new_location(spark, name))


# -- admission ---------------------------------------------------------------

def admit_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload row with its file type, whether it is admitted, why not ('type' or 'size'), and
    a readable size."""
    return admit.admission_report(read_table(spark, folder, "uploads"))


def upload_rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct uploads and their reported bytes per file type and admission outcome: what clients
    send that is refused."""
    return admit.upload_rejection_counts(read_table(spark, folder, "uploads"))


def assign_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each admitted upload key's stable document id (MD5 of the key in UUID layout) and store
    path, so a retry never makes a second document."""
    rows = admit.admitted_uploads(read_table(spark, folder, "uploads"))
    return rows.select("upload_key", "document_id", "file_type", "volume_path")


def store_upload_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Write each admitted upload's bytes into a fresh store folder and
    report per upload key whether the write succeeded."""
    mount = work_mount(spark, "store")
    report = store_uploads(read_table(spark, folder, "uploads"), StoreMount(mount.location),
                           new_location(spark, "store-report"))
    return report.select("upload_key", "document_id", "volume_path", "written", "error")


def register_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Append a 'processing' row per admitted upload to a new ledger and return the upload
    receipts."""
    rows = admit.admitted_uploads(read_table(spark, folder, "uploads"))
    receipts, registered = register_documents(read_table(spark, folder, "ledger"), rows, NOW)
    write_new(registered, new_location(spark, "registered"))
    return receipts


def route_media(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger document with the extraction route its file type takes (document parser, speech
    model, or video then speech)."""
    return admit.route_media(read_table(spark, folder, "ledger")).select(
        "document_id", "volume_path", "file_type", "route"
    )


def validate_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Flag requested ids that are not UUIDs, with their canonical spelling, before they reach a
    lookup or delete."""
    return read_table(spark, folder, "doc_requests").select(
        "request_id", "document_id",
        is_valid_id("document_id").alias("valid"),
        canonical_id("document_id").alias("canonical_id"),
    )


# -- store listings ----------------------------------------------------------

def list_audio_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store paths ending in .mp3 in any letter case, without the file: scheme."""
    return list_media(read_table(spark, folder, "media"), AUDIO_TYPES)


def identity_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger identity (id, name, type, time) of each stored MP3, derived from its path alone."""
    files = list_media(read_table(spark, folder, "media"), AUDIO_TYPES)
    return backlog.identity_from_path(files, NOW).select(
        "volume_path", "document_id", "filename", "file_type", "upload_timestamp"
    )


def completed_audio_paths(spark: SparkSession, folder: str) -> DataFrame:
    """MP3 paths the ledger already holds finished transcripts for, so a backfill skips them."""
    return backlog.completed_paths(read_table(spark, folder, "ledger"), ".mp3")


def find_unprocessed_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Stored MP3 files still needing transcription: new, failed, stuck, or completed with empty
    text."""
    listed = list_media(read_table(spark, folder, "media"), AUDIO_TYPES)
    return backlog.find_unprocessed(listed, read_table(spark, folder, "ledger"), ".mp3")


def attach_media_content(spark: SparkSession, folder: str) -> DataFrame:
    """The bytes of each pending MP3 path; paths whose file has gone drop out."""
    media = read_table(spark, folder, "media")
    return backlog.attach_content(find_unprocessed_audio(spark, folder), media)


# -- extraction --------------------------------------------------------------

def infer_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The speech model applied to every stored file, with a result or an error per file."""
    media = read_table(spark, folder, "media").select("path", "content")
    return save(extract.infer(media, SPEECH), "inferred")


def online_result_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stored MP3 files transcribed and mapped to the online path's content, status and metadata."""
    media = read_table(spark, folder, "media").where(
        has_suffix("path", AUDIO_TYPES)
    ).select("path", "content")
    results = save(extract.infer(media, SPEECH), "online-results")
    return results.select("path", *extract.online_status())


def parse_documents_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stored PDFs and images parsed into trees and flattened to text, with parse failures per
    file."""
    media = read_table(spark, folder, "media").where(
        has_suffix("path", DOCUMENT_TYPES)
    ).select("path", "content")
    results = save(extract.parse_documents(media, PARSER), "parsed")
    return results.select("path", *extract.online_status())


def flatten_parse_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw parse tree's element contents joined, in order, by a blank line."""
    trees = read_table(spark, folder, "parse_trees")
    return trees.select("document_id", flatten_tree("tree").alias("parsed_content"))


def extract_video_audio(spark: SparkSession, folder: str) -> DataFrame:
    """The audio track of each stored video, or the extraction error, with a 300 s limit per file."""
    media = read_table(spark, folder, "media").where(
        has_suffix("path", VIDEO_TYPES)
    ).select("path", "content")
    return save(extract.extract_audio(media, EXTRACTOR, timeout_s=300.0), "audio")


def first_prediction_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw speech-model reply as a document status: its first prediction, an empty reply
    counting as success."""
    return read_table(spark, folder, "predictions").select(
        "document_id",
        extract.first_prediction("predictions").alias("parsed_content"),
        F.lit("completed").alias("parse_status"),
        F.lit("").alias("parse_metadata"),
    )


def _transcribe_uploads(spark: SparkSession, folder: str, types, name: str) -> DataFrame:
    # Bytes are written to a store where they are read, and one upload per key is
    # chosen by its metadata, so no byte is shuffled and no key is sent twice.
    uploads = read_table(spark, folder, "uploads").where(file_suffix("filename").isin(*types))
    mount = work_mount(spark, name)
    stored = admit.route_media(store_uploads(uploads, mount, new_location(spark, f"{name}-report")))
    files = extract.spread_files(stored.select("upload_key", "document_id", "volume_path", "route"), stored.count())
    out = extract.extract_text(files, ALL_BACKENDS, keep=["upload_key", "document_id", "route"], store=mount)
    return save(out.select("upload_key", "document_id", *extract.online_status()), f"{name}-texts")


def transcribe_audio_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted MP3 uploads transcribed from their bytes, with the online status triple."""
    return _transcribe_uploads(spark, folder, AUDIO_TYPES, "audio-uploads")


def transcribe_video_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted video uploads: audio extracted and transcribed in one task, either failure being
    the row's error."""
    return _transcribe_uploads(spark, folder, VIDEO_TYPES, "video-uploads")


def batch_result_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch transcription result mapped to the ledger's content, status and metadata."""
    results = read_table(spark, folder, "model_results")
    return results.select(
        "volume_path", *extract.batch_status("transcription.result", "transcription.errorMessage")
    )


# -- merge and backfill ------------------------------------------------------

def _model_results(spark: SparkSession, folder: str) -> DataFrame:
    return batch_result_status(spark, folder)


def merge_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after upserting one run's transcription results by path with the guard, each row
    labelled."""
    ledger = read_table(spark, folder, "ledger")
    return merge.merge_results(ledger, _model_results(spark, folder), NOW)


def merge_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many ledger rows that merge inserted and updated."""
    return merge.merge_summary(merge_transcripts(spark, folder))


def backfill_audio_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Transcribe stored MP3 files that are new, failed, stuck or empty and upsert the results into
    a new ledger."""
    media, ledger = read_table(spark, folder, "media"), read_table(spark, folder, "ledger")
    run = backfill(media, ledger, SPEECH, NOW)
    return run.ledger


def backfill_all_media_types(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill over every allowed file type, so failed or stuck documents and videos are
    retried too."""
    media, ledger = read_table(spark, folder, "media"), read_table(spark, folder, "ledger")
    run = backfill(media, ledger, ALL_BACKENDS, NOW,
                   suffixes=ALLOWED_TYPES, done_type=None, insert_type=None)
    return run.ledger


def backfill_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat the audio backfill until a run changes nothing; the settled ledger with the number of
    runs."""
    media, ledger = read_table(spark, folder, "media"), read_table(spark, folder, "ledger")
    final, rounds = _until_stable(media, ledger, SPEECH, NOW)
    return final.withColumn("rounds", F.lit(rounds).cast("int"))


def ledger_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly which ledger rows an audio backfill added or removed, written beside the new ledger."""
    media, ledger = read_table(spark, folder, "media"), read_table(spark, folder, "ledger")
    run = backfill(media, ledger, SPEECH, NOW, change_log=True)
    if run.change_log_location is None:
        empty = read_table(spark, folder, "ledger").limit(0)
        return empty.select(*LEDGER_COLUMNS, F.lit("added").alias("change"),
                            F.lit(0).cast("bigint").alias("copies"))
    return spark.read.parquet(run.change_log_location)


# -- ledger mutations --------------------------------------------------------

def open_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with its fixed eight-column schema (created empty when the location holds none)."""
    return _open_ledger(spark, table_path(folder, "ledger"))


def settle_parse_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Final statuses from polled remote parse-job reports, timing out jobs that never finished."""
    first, second = read_table(spark, folder, "ledger"), read_table(spark, folder, "outcomes")
    return updates.settle_parse_jobs(first, second, NOW)


def apply_status_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with each document's latest sent status change applied."""
    first, second = read_table(spark, folder, "ledger"), read_table(spark, folder, "status_updates")
    return updates.apply_status_updates(first, second)


def record_parse_job_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with each still-processing document's first remote parse job id in its metadata."""
    first, second = read_table(spark, folder, "ledger"), read_table(spark, folder, "outcomes")
    return updates.record_parse_job_ids(first, second)


def delete_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Delete requests carried out: the ledger without the named documents
    (written to a new location), the list of their store files to remove, with
    whether the store still lists them, written beside it, and one report row
    per request."""
    report, removed, kept = updates.delete_documents(
        read_table(spark, folder, "ledger"), read_table(spark, folder, "doc_requests")
    )
    location = new_location(spark, "delete")
    doomed = removed.select("document_id", strip_file_scheme("volume_path").alias("volume_path")).distinct()
    listed = list_media(read_table(spark, folder, "media"), [""]).withColumn("listed", F.lit(True))
    files = doomed.join(listed, "volume_path", "left").select(
        "document_id", "volume_path", F.coalesce("listed", F.lit(False)).alias("present")
    )
    write_new(files, f"{location}/files-to-remove")
    write_new(as_ledger(kept), f"{location}/ledger")
    return write_new(report, f"{location}/report")


def ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """A batch of uploads admitted, stored, registered and extracted by route; the ledger with
    their final statuses."""
    mount = work_mount(spark, "ingest-store")
    run = ingest(read_table(spark, folder, "uploads"), read_table(spark, folder, "ledger"), ALL_BACKENDS, NOW, mount)
    return run.ledger


# -- lookups and reports -----------------------------------------------------

def lookup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Get requests answered with every matching ledger row, telling invalid ids from missing ones."""
    first, second = read_table(spark, folder, "ledger"), read_table(spark, folder, "doc_requests")
    return updates.lookup_documents(first, second)


def document_detail_report(spark: SparkSession, folder: str) -> DataFrame:
    """Get requests answered with the document detail view: the stored row and its labels, or why
    nothing was found."""
    rows = lookup_documents(spark, folder)
    found = F.col("status") == "found"
    return rows.select(
        "*",
        F.when(found, type_label("file_type")).alias("type_label"),
        F.when(found, date_label("upload_timestamp")).alias("date_label"),
        F.when(found, content_label("parsed_content")).alias("content_label"),
        F.when(found, error_detail("parse_status", "parse_metadata")).alias("error_detail"),
    )


def list_recent_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 newest documents with status and text length, as the document list shows them."""
    return reports.list_documents(read_table(spark, folder, "ledger"), 50)


def document_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Page counters over the whole ledger: total, PDFs, images, audio, and whether anything is
    processing."""
    return reports.document_stats(read_table(spark, folder, "ledger"))


def describe_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The labels the document page shows for every row: type, date, length, character count, error
    detail."""
    return reports.describe_documents(read_table(spark, folder, "ledger"))


def document_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The document page in one frame: the 50 newest documents with labels and the counters over
    them."""
    return reports.document_dashboard(read_table(spark, folder, "ledger"), 50)


def stuck_processing_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents processing for at least the parse timeout, every route, so operators can retry
    them."""
    return reports.stuck_processing_documents(read_table(spark, folder, "ledger"), NOW)


def error_message_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failed documents counted by status and final error line, with the file types affected."""
    return reports.error_message_summary(read_table(spark, folder, "ledger"))


def daily_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, outcomes and extracted characters per UTC day and route."""
    return reports.daily_ingest_counts(read_table(spark, folder, "ledger"))


def search_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose text contains the search term, ignoring case, with the number of matches."""
    return reports.search_transcripts(read_table(spark, folder, "ledger"), SEARCH_TERM)


def empty_transcript_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Completed documents whose text is missing or blank, and which of them the backfill keeps re-
    sending."""
    first, second = read_table(spark, folder, "ledger"), read_table(spark, folder, "media")
    return reports.empty_transcript_audit(first, second)


def publish_text_table(spark: SparkSession, folder: str) -> DataFrame:
    """The published text table: one row per finished document with its text, written to a new
    location."""
    return save(reports.publish_text_table(read_table(spark, folder, "ledger")), "text-table")


def transcript_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile text length per route, for sizing downstream text jobs."""
    return reports.transcript_length_quantiles(read_table(spark, folder, "ledger"))


def distinct_filename_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per file type: rows, distinct file names and the most common name with its share."""
    return reports.distinct_filename_estimate(read_table(spark, folder, "ledger"))


def sample_transcripts_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded one-percent Bernoulli sample of finished transcripts for manual review."""
    return reports.sample_transcripts_for_review(read_table(spark, folder, "ledger"), 0.01, seed=17)


# -- ledger hygiene ----------------------------------------------------------

def reconcile_store_with_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Stored files no ledger row knows, and ledger paths whose file is missing."""
    first, second = read_table(spark, folder, "media"), read_table(spark, folder, "ledger")
    return audit.reconcile_store_with_ledger(first, second)


def duplicate_ledger_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Document ids with more than one ledger row, and whether the copies agree."""
    return audit.duplicate_ledger_keys(read_table(spark, folder, "ledger"))


def normalize_ledger_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with the local file: scheme dropped from every path, written to a new location."""
    rows = audit.normalize_ledger_paths(read_table(spark, folder, "ledger"))
    return write_new(rows, new_location(spark, "normalized-ledger"))


def validate_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the ledger's conventions, with reasons; they are quarantined and the rest
    kept."""
    bad, good = audit.validate_ledger_rows(read_table(spark, folder, "ledger"))
    location = new_location(spark, "validated")
    quarantined = write_new(bad, f"{location}/quarantine")
    write_new(good, f"{location}/ledger")
    return quarantined.select("document_id", "volume_path", "problems")


def pending_work_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """The retry backlog: stored files per route and state that still await extraction, with their
    bytes."""
    first, second = read_table(spark, folder, "media"), read_table(spark, folder, "ledger")
    return audit.pending_work_by_route(first, second)


def repair_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document, its best copy with the number of rows it stands for; the copies left
    out are written to quarantine."""
    kept, dropped = history.repair_ledger(read_table(spark, folder, "ledger"))
    location = new_location(spark, "repaired")
    write_new(dropped, f"{location}/quarantine")
    return write_new(kept, f"{location}/ledger")


def rebuild_lost_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """A lost ledger rebuilt from the store's files and the saved model and parser replies, written
    to a new location."""
    tables = (read_table(spark, folder, n) for n in ("media", "predictions", "model_results", "parse_trees"))
    return save(history.rebuild_ledger(*tables), "rebuilt-ledger")


# -- waits, load and retries -------------------------------------------------

def time_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """How long documents wait from upload to text, per upload day and route."""
    tables = (read_table(spark, folder, name) for name in ("ledger", "status_updates", "outcomes"))
    return history.time_to_text(*tables)


def parse_job_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's number of remote parse jobs and the most that ran at once."""
    return history.parse_job_load(read_table(spark, folder, "outcomes"))


def build_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """The word index of the published text table, for ranked searches, written to a new location."""
    texts = reports.publish_text_table(read_table(spark, folder, "ledger"))
    return save(history.word_index(texts), "word-index")


def flaky_model_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Pending audio tried up to five times against an unreliable model's recorded replies; the
    ledger with each file's last reply, written to a new location."""
    ledger = read_table(spark, folder, "ledger")
    replies = history.counting_replies(read_table(spark, folder, "model_replies"))
    replies = save(replies.join(find_unprocessed_audio(spark, folder), "volume_path", "left_semi"), "replies")
    merged = merge.merge_results(ledger, replies.select("volume_path", *extract.batch_status()), NOW)
    attempts = replies.select(F.col("volume_path").alias("_path"), F.col("attempt").alias("attempts"))
    rows = merged.join(attempts, strip_file_scheme(merged.volume_path) == F.col("_path"), "left")
    return save(rows.select(*LEDGER_COLUMNS, "attempts"), "retried-ledger")


# -- planning and looking back -------------------------------------------------

def plan_backfill_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All files that await text, split into 64 batches of nearly equal bytes, so that separate
    runs share the backlog evenly."""
    media, ledger = read_table(spark, folder, "media"), read_table(spark, folder, "ledger")
    return batches.plan_batches(audit.pending_files(media, ledger), 64)


def document_list_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole document list, newest first, in pages of 50; written in order, so that reading
    one page opens only the part that holds it."""
    pages = batches.document_pages(read_table(spark, folder, "ledger"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return save(pages.repartitionByRange(tasks, "page").sortWithinPartitions("position"), "pages")


def reuse_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that await text take the finished text of documents whose files hold the same
    bytes; the new ledger, written to a new location."""
    return save(reuse.reuse_transcripts(read_table(spark, folder, "media"), read_table(spark, folder, "ledger")), "reused-ledger")


def status_at_request(spark: SparkSession, folder: str) -> DataFrame:
    """What each get request's sender could see: the latest status sent by that moment."""
    return timeline.status_at_request(read_table(spark, folder, "doc_requests"), read_table(spark, folder, "status_updates"))


def document_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's periods of one status, to look up any past moment; written to a new
    location."""
    tables = (read_table(spark, folder, name) for name in ("ledger", "outcomes", "status_updates"))
    return save(timeline.status_history(*tables), "status-history")


def failure_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Failure messages of documents and services by cause, whatever numbers, ids and paths they
    name."""
    return reports.failure_templates(read_table(spark, folder, "ledger"), read_table(spark, folder, "recorded_replies"))


def compare_speech_models(spark: SparkSession, folder: str) -> DataFrame:
    """How far the speech model on trial departs, word by word, from the finished transcripts, to
    decide whether to switch to it."""
    trial = read_table(spark, folder, "recorded_replies").where("service = 'speech' AND model_version = 2")
    return compare.compare_transcripts(read_table(spark, folder, "ledger"), trial)

"""What ledgers and job reports tell over time: waits for text, the load of
remote parse jobs, the word index, and the repair or rebuilding of ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.labels import utc_date
from scriptorium.functions.paths import base_name, strip_file_scheme
from scriptorium.functions.routes import DOCUMENT, route_of
from scriptorium.functions.text import flatten_tree, has_text
from scriptorium.operators.extract import batch_status, first_prediction
from scriptorium.schema import (
    ALLOWED_TYPES,
    COMPLETED,
    FINAL_STATES,
    LEDGER_COLUMNS,
    PARSE_TIMEOUT_SECONDS,
    PROCESSING,
)

# Ranks are exact: the smallest wait that at least this share of waits reach.
MEDIAN, MOST = 0.5, 0.95
WORD = r"[\p{L}\p{N}]+"
HOUR = 3600 * 1_000_000


def time_to_text(ledger: DataFrame, status_updates: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per UTC day of upload and route: how many documents came, how many got
    their text, and the median and 95th percentile wait in seconds.  A document
    is finished by the first completed update or succeeded job not before its
    upload.  Repeated rows change nothing."""
    docs = ledger.groupBy("document_id", route_of("file_type").alias("route")).agg(
        F.min("upload_timestamp").alias("uploaded")
    )
    ends = status_updates.where(F.col("parse_status") == COMPLETED).select("document_id", F.col("sent_at").alias("at"))
    ends = ends.union(outcomes.where("state = 'SUCCEEDED'").select("document_id", "polled_at")).distinct()
    wait = F.floor((F.unix_micros("at") - F.unix_micros("uploaded")) / 1_000_000).cast("bigint")
    waits = docs.join(ends, "document_id", "left").groupBy("document_id", "route", "uploaded").agg(
        F.min(F.when(F.col("at") >= F.col("uploaded"), wait)).alias("wait")
    )
    ranked = [
        F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY wait)").cast("bigint").alias(name)
        for q, name in ((MEDIAN, "p50_seconds"), (MOST, "p95_seconds"))
    ]
    return waits.groupBy(utc_date("uploaded").alias("day"), "route").agg(
        F.count("*").alias("documents"), F.count("wait").alias("finished"), *ranked
    )


def parse_job_load(outcomes: DataFrame, timeout_s: int = PARSE_TIMEOUT_SECONDS) -> DataFrame:
    """Per UTC day: how many remote jobs ran, the most at one moment, and the
    first such moment.  A job runs from its first report to its first final
    one, both included, or for ``timeout_s`` seconds.

    Runs are cut at every hour, so starts and ends are summed up within hours
    side by side, however many jobs a day has."""
    at = F.unix_micros("polled_at")
    runs = outcomes.groupBy("statement_id").agg(
        F.min(at).alias("start"), F.min(F.when(F.col("state").isin(*FINAL_STATES), at)).alias("final")
    ).withColumn("end", F.coalesce("final", F.col("start") + timeout_s * 1_000_000))
    first, last = (F.floor(F.col(c) / HOUR) for c in ("start", "end"))
    parts = runs.withColumn("hour", F.explode(F.sequence(first, last))).withColumns({
        "start": F.greatest("start", F.col("hour") * HOUR),
        # A job counts once a day: in its first hour of that day.
        "new": ((F.col("hour") == first) | (F.col("hour") % 24 == 0)).cast("int"),
    })
    starts = parts.groupBy("hour", F.col("start").alias("at")).agg(F.count("*").alias("change"), F.sum("new").alias("jobs"))
    ends = parts.where(F.col("hour") == last).groupBy("hour", F.col("end").alias("at")).agg(
        (-F.count("*")).alias("change"), F.lit(0).cast("bigint").alias("jobs")
    )
    # At one moment starts come before ends, as a job still runs at its end.
    order = Window.partitionBy("hour").orderBy("at", F.col("change").desc()).rowsBetween(Window.unboundedPreceding, 0)
    running = starts.union(ends).withColumn("running", F.sum("change").over(order))
    day = F.timestamp_micros(F.floor(F.col("hour") / 24) * 24 * HOUR)
    peak = F.min(F.struct((-F.col("running")).alias("n"), "at"))
    return running.groupBy(utc_date(day).alias("day")).agg(
        F.sum("jobs").alias("jobs"), (-peak["n"]).alias("peak"), F.timestamp_micros(peak["at"]).alias("peak_at")
    )


def word_index(texts: DataFrame, id_col: str = "document_id", text_col: str = "text") -> DataFrame:
    """One row per word and document that holds it: ``occurrences`` there, and
    ``documents`` with the word at all.  Words are runs of letters and numbers,
    put in lower case."""
    words = texts.select(id_col, F.explode(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.groupBy(F.lower("word").alias("word"), id_col).agg(F.count("*").alias("occurrences"))
    documents = counts.groupBy("word").agg(F.count("*").alias("documents"))
    return counts.join(documents, "word").select("word", id_col, "occurrences", "documents")


def repair_ledger(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ledger with one row per document, and the copies left out.

    Rows are copies when their ids and their paths without 'file:' are equal.
    The best one has finished text, then the latest upload, then the smallest
    values.  The first result has ``copies``, the number of rows it stands for.
    """
    values = ["filename", "file_type", "parsed_content", "parse_status", "parse_metadata"]
    finished = (F.col("parse_status") == COMPLETED) & has_text("parsed_content")
    rank = F.struct(
        F.when(finished, 0).otherwise(1).alias("open"), (-F.unix_micros("upload_timestamp")).alias("age"),
        *values, "upload_timestamp", "volume_path",
    )
    key = ["document_id", "_path"]
    keyed = ledger.withColumn("_path", strip_file_scheme("volume_path"))
    best = keyed.groupBy(*key).agg(F.min(rank).alias("_best"), F.count("*").alias("copies"))
    columns = {c: F.col(f"_best.{c}") for c in LEDGER_COLUMNS if c != "document_id"}
    repeated = best.where("copies > 1")
    rows = keyed.join(repeated.select(*key), key, "left_semi").select(*LEDGER_COLUMNS)
    dropped = rows.exceptAll(repeated.select("document_id", *(v.alias(c) for c, v in columns.items())).select(*LEDGER_COLUMNS))
    columns["volume_path"] = F.col("_path")
    kept = best.select("document_id", *(v.alias(c) for c, v in columns.items()), "copies")
    return kept.select(*LEDGER_COLUMNS, "copies"), dropped


def counting_replies(replies: DataFrame, most_attempts: int = 5) -> DataFrame:
    """The reply that counts for each path when a failing model is asked again:
    its first success within ``most_attempts`` attempts, else its last failure.
    Paths lose their 'file:'; repeated rows count once."""
    failed = F.col("errorMessage").isNotNull()
    order = F.when(failed, -F.col("attempt")).otherwise(F.col("attempt"))
    pick = F.min(F.struct(failed.alias("failed"), order.alias("order"), "attempt", "result", "errorMessage"))
    return replies.where(F.col("attempt").between(1, most_attempts)).groupBy(
        strip_file_scheme("volume_path").alias("volume_path")
    ).agg(pick.alias("_r")).select("volume_path", "_r.attempt", "_r.result", "_r.errorMessage")


def rebuild_ledger(media: DataFrame, predictions: DataFrame, model_results: DataFrame,
                   parse_trees: DataFrame) -> DataFrame:
    """A ledger from the store's listing and saved replies, without any model.

    Audio and video take their speech reply, audio without one its batch result,
    and documents their parse tree's text; files without a reply are in
    processing, as after an upload.  Of different texts for one document, the
    longest counts, then the smallest.
    """
    path = strip_file_scheme("path")
    name = base_name(path)
    file_type = F.coalesce(*(F.when(F.lower(name).endswith(t), F.lit(t)) for t in ALLOWED_TYPES))
    files = media.select(
        F.substring(name, F.lit(1), F.length(name) - F.length(file_type)).alias("document_id"),
        name.alias("filename"), file_type.alias("file_type"), F.col("modificationTime").alias("upload_timestamp"),
        path.alias("volume_path"), (route_of(file_type) == DOCUMENT).alias("parsed"),
    ).where("file_type IS NOT NULL")
    texts = predictions.select("document_id", first_prediction().alias("text"), F.lit(False).alias("parsed")).union(
        parse_trees.select("document_id", flatten_tree("tree"), F.lit(True))
    )
    best = F.min(F.struct((-F.char_length("text")).alias("n"), "text"))["text"]
    replies = texts.groupBy("document_id", "parsed").agg(best.alias("_text"))
    batch = model_results.select(
        strip_file_scheme("volume_path").alias("volume_path"), F.lit(True).alias("_batch"),
        *batch_status("transcription.result", "transcription.errorMessage"),
    )
    replied = F.col("_text").isNotNull()
    from_batch = (F.col("file_type") == ".mp3") & F.col("_batch")

    def either(column: str, online: Column, none: str) -> Column:
        return F.when(replied, online).when(from_batch, F.col(column)).otherwise(F.lit(none)).alias(column)

    return files.join(replies, ["document_id", "parsed"], "left").join(batch, "volume_path", "left").select(
        *LEDGER_COLUMNS[:5], either("parsed_content", F.col("_text"), ""),
        either("parse_status", F.lit(COMPLETED), PROCESSING), either("parse_metadata", F.lit(""), ""),
    )

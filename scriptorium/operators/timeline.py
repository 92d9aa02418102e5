"""What was known about a document at a given moment.

Looking up the last event before a moment needs each document's events in
order.  A window over a document would put all of them into one task, and one
document may hold a third of all events, so days are sorted on their own and a
small table with one row for each document and day carries the last value over
from the days before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.labels import utc_date
from scriptorium.schema import COMPLETED, ERROR, FINAL_STATES, PROCESSING, SUCCEEDED_STATE


def last_before(rows: DataFrame, key: str, order: list[str], value: Column, name: str, ahead: bool = False) -> DataFrame:
    """``rows`` with ``name``: the last ``value`` that is not null among the
    earlier rows with the same ``key``; with ``ahead``, the first among the later ones.

    ``order`` begins with a timestamp; its further columns settle ties.
    """
    rows = rows.withColumns({"_day": utc_date(order[0]), "_value": value})
    sorts = [F.desc(c) if ahead else F.asc(c) for c in order]
    in_day = Window.partitionBy(key, "_day").orderBy(*sorts).rowsBetween(Window.unboundedPreceding, -1)
    known = rows.where(F.col("_value").isNotNull()).groupBy(key, "_day")
    nearest = F.min_by if ahead else F.max_by
    days = rows.select(key, "_day").distinct().join(
        known.agg(nearest("_value", F.struct(*order)).alias("_edge")), [key, "_day"], "left"
    )
    day_order = Window.partitionBy(key).orderBy(F.desc("_day") if ahead else F.asc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col(key).alias("_key"), F.col("_day").alias("_of"), F.last("_edge", ignorenulls=True).over(day_order).alias("_edge"))
    near = rows.withColumn("_near", F.last("_value", ignorenulls=True).over(in_day))
    joined = near.join(days, (F.col(key) == F.col("_key")) & F.col("_day").eqNullSafe(F.col("_of")), "left")
    return joined.withColumn(name, F.coalesce("_near", "_edge")).drop("_key", "_of", "_near", "_edge", "_day", "_value")


def status_at_request(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Each get request with the latest status sent for its document by then.

    Ids are compared as they are.  An update sent at the very moment of the
    request counts.  Without any, the update's columns are null.  Only times are
    sorted; texts are fetched for the updates found.
    """
    asked = requests.where(F.col("action") == "get").select(
        "request_id", F.col("document_id").alias("requested_id"), "requested_at",
        F.col("requested_at").alias("_at"), F.lit(None).cast("timestamp").alias("_sent"), F.lit(1).alias("_asks"),
    )
    sent = updates.select(
        F.lit(None).cast("bigint").alias("request_id"), F.col("document_id").alias("requested_id"),
        F.lit(None).cast("timestamp").alias("requested_at"), F.col("sent_at").alias("_at"), F.col("sent_at").alias("_sent"),
        F.lit(0).alias("_asks"),
    ).where("requested_id IS NOT NULL").distinct()
    found = last_before(asked.unionByName(sent), "requested_id", ["_at", "_asks"], F.col("_sent"), "_found").where("_asks = 1")
    columns = ["sent_at", "parse_status", "parsed_content", "parse_metadata"]
    once = updates.select("document_id", *columns).dropDuplicates(["document_id", "sent_at"])
    same = (F.col("requested_id") == F.col("document_id")) & (F.col("_found") == F.col("sent_at"))
    return found.join(once, same, "left").select("request_id", "requested_id", "requested_at", *columns)


def status_history(ledger: DataFrame, outcomes: DataFrame, updates: DataFrame) -> DataFrame:
    """Each document's periods of one status, from its upload, the final reports
    of its parse jobs and the status changes sent for it.

    Only documents with a report or a change have a history.  Of events at one
    moment the last counts: the upload, then reports by statement id, then the
    change.  ``valid_to`` is null for the period that still lasts.
    """
    reported = F.when(F.col("state") == SUCCEEDED_STATE, COMPLETED).otherwise(ERROR)

    def events(rows: DataFrame, at: Column, rank: int, status: Column, tie: Column = F.lit("")) -> DataFrame:
        last = F.struct(F.lit(rank).alias("rank"), tie.alias("tie"), status.cast("string").alias("status"))
        return rows.select("document_id", at.alias("valid_from"), last.alias("_event"))

    known = events(updates, F.col("sent_at"), 2, F.col("parse_status")).unionByName(
        events(outcomes.where(F.col("state").isin(*FINAL_STATES)), F.col("polled_at"), 1, reported, F.col("statement_id"))
    )
    uploaded = ledger.groupBy("document_id").agg(F.min("upload_timestamp").alias("_first")).where("_first IS NOT NULL")
    uploaded = events(uploaded, F.col("_first"), 0, F.lit(PROCESSING)).join(known.select("document_id").distinct(), "document_id", "left_semi")
    moments = known.unionByName(uploaded).groupBy("document_id", "valid_from").agg(F.max("_event")["status"].alias("parse_status"))
    # In a struct, a null status is a value like any other.
    status = F.struct("parse_status")
    changes = last_before(moments, "document_id", ["valid_from"], status, "_previous").where(~F.col("_previous").eqNullSafe(status))
    periods = last_before(changes, "document_id", ["valid_from"], F.col("valid_from"), "valid_to", ahead=True)
    return periods.select("document_id", "parse_status", "valid_from", "valid_to")


STATUS_AT_REQUEST_SQL = """
WITH u AS (SELECT document_id, sent_at, any_value(struct_pack(s := parse_status, c := parsed_content, m := parse_metadata)) AS v
           FROM status_updates GROUP BY ALL)
SELECT r.request_id, r.document_id AS requested_id, r.requested_at, u.sent_at, v.s AS parse_status,
  v.c AS parsed_content, v.m AS parse_metadata
FROM (SELECT * FROM doc_requests WHERE action = 'get') r
ASOF LEFT JOIN u ON r.document_id = u.document_id AND r.requested_at >= u.sent_at
"""

STATUS_HISTORY_SQL = """
WITH k AS (
  SELECT document_id, sent_at AS t, 2 AS rank, '' AS tie, parse_status AS s FROM status_updates
  UNION ALL
  SELECT document_id, polled_at, 1, statement_id, CASE state WHEN 'SUCCEEDED' THEN 'completed' ELSE 'error' END
  FROM outcomes WHERE state IN ('SUCCEEDED', 'FAILED', 'CANCELED', 'CLOSED')
), e AS (
  SELECT * FROM k UNION ALL
  SELECT document_id, min(upload_timestamp), 0, '', 'processing' FROM ledger
  WHERE document_id IN (SELECT document_id FROM k) GROUP BY 1
), m AS (
  SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY document_id, t ORDER BY rank DESC, tie DESC) = 1
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER w AS n, lag(s) OVER w AS before FROM m WINDOW w AS (PARTITION BY document_id ORDER BY t))
  WHERE n = 1 OR before IS DISTINCT FROM s
)
SELECT document_id, s AS parse_status, t AS valid_from, lead(t) OVER (PARTITION BY document_id ORDER BY t) AS valid_to FROM c
"""

"""Running totals over a whole sorted table, and what follows from them: work
cut into equal parts, and lists numbered in pages.

Spark would bring every row into one task for a window without partitions.
Here the table is range-partitioned and saved, each part adds up its own rows,
and a table with one row for each part says what lies before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.labels import char_count
from scriptorium.sources.tables import save

PAGE_ROWS = 50
# A file over this part of a task's mean bytes gets a task of its own.
LARGE_PART = 0.2


def running_totals(rows: DataFrame, order: list[Column], size: str, before: str = "before",
                   total: str = "total") -> DataFrame:
    """``rows`` with the sum of the whole numbers in ``size`` over all rows that
    come earlier in ``order``, and over all.  Rows that ``order`` does not tell
    apart come in any fixed order.  Wide columns are best left out, as the
    rows are sorted and saved once."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ties are dealt at random, so that rows equal in everything can be parted.
    ranged = rows.withColumn("_tie", F.rand(0)).repartitionByRange(tasks, *order, F.col("_tie"))
    ranged = save(ranged.withColumn("_part", F.spark_partition_id()), "ranges")
    parts = ranged.groupBy("_part").agg(F.sum(size).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
        F.sum("_sum").over(Window.partitionBy()).alias(total),
    )
    within = Window.partitionBy("_part").orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn("_inside", F.coalesce(F.sum(size).over(within), F.lit(0)))
    # One row for each range-partition.
    placed = inside.join(F.broadcast(parts), "_part")
    return placed.withColumn(before, F.col("_start") + F.col("_inside")).drop("_part", "_tie", "_start", "_inside")


def plan_batches(files: DataFrame, batches: int = 64) -> DataFrame:
    """Files (``path``, ``length``) in ``batches`` of nearly equal bytes.

    Batches follow the order of paths.  ``bytes_before`` is the length of all
    files with a smaller path.  No batch holds more than its part of all bytes and
    its last file, so behind a huge file some numbers may stay unused.
    """
    placed = running_totals(files.select("path", "length"), [F.col("path")], "length", "bytes_before")
    # As decimals: the product may pass what a long holds.
    number = F.expr(f"cast(bytes_before AS decimal(38, 0)) * {int(batches)} div total") + 1
    batch = F.when(F.col("total") == 0, 1).otherwise(F.least(number, F.lit(batches)))
    return placed.select("path", "length", "bytes_before", batch.cast("bigint").alias("batch"))


def deal_by_bytes(files: DataFrame, tasks: int, key: str = "volume_path") -> DataFrame:
    """``files`` (with ``length``) dealt to tasks of nearly equal bytes, for work
    that takes longer the larger a file is.

    ``tasks`` sets the mean.  A task holds at most 1.2 times that, or one
    file: files over a fifth of the mean get tasks of their own, and the rest is
    cut where the running sum of bytes passes the next multiple.
    """
    known = files.withColumn("length", F.greatest(F.coalesce("length", F.lit(0)), F.lit(1)))
    total = known.agg(F.sum("length")).first()[0] or 1
    mean = max(1, -(-total // tasks))
    large = F.col("length") > LARGE_PART * mean
    small = running_totals(known.where(~large), [F.col(key)], "length")
    small = small.withColumn("_task", F.expr(f"before div {mean}").cast("int")).drop("before", "total")
    alone = running_totals(known.where(large).withColumn("_one", F.lit(1)), [F.col(key)], "_one")
    alone = alone.withColumn("_task", (F.col("before") + tasks).cast("int")).drop("_one", "before", "total")
    dealt = save(small.unionByName(alone), "dealt")
    last = dealt.agg(F.max("_task")).first()[0] or 0
    return dealt.repartitionById(last + 1, "_task").drop("_task")


def document_pages(ledger: DataFrame, page_rows: int = PAGE_ROWS) -> DataFrame:
    """The whole document list, newest first, numbered and cut into pages.

    Ties in ``upload_timestamp`` are sorted by the other columns; rows equal in all
    of them take neighbouring positions.
    """
    rows = ledger.select(
        "document_id", "filename", "file_type", "upload_timestamp", "parse_status",
        char_count("parsed_content").cast("bigint").alias("content_length"), F.lit(1).alias("_one"),
    )
    order = [F.desc("upload_timestamp"), *(F.asc(c) for c in ("document_id", "filename", "file_type", "parse_status", "content_length"))]
    placed = running_totals(rows, order, "_one")
    position = F.col("before") + 1
    return placed.select(
        position.cast("bigint").alias("position"), F.expr(f"before div {int(page_rows)} + 1").alias("page"),
        "document_id", "filename", "file_type", "upload_timestamp", "parse_status", "content_length",
    )


BACKFILL_BATCHES_SQL = r"""
WITH done AS (
  SELECT DISTINCT regexp_replace(volume_path, '^file:', '') AS vp FROM ledger
  WHERE parse_status = 'completed' AND parsed_content <> ''
), f AS (
  SELECT path, length FROM media
  WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '[^/](\.[^./]+)$', 1))
      IN ('.pdf','.png','.jpg','.jpeg','.tiff','.bmp','.mp3','.mp4','.mov','.avi','.webm')
    AND regexp_replace(path, '^file:', '') NOT IN (SELECT vp FROM done WHERE vp IS NOT NULL)
), s AS (
  SELECT *, coalesce(sum(length) OVER (ORDER BY path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b,
    sum(length) OVER () AS total FROM f
)
SELECT path, length, b::BIGINT AS bytes_before,
  CASE WHEN total = 0 THEN 1 ELSE least(64, 1 + 64 * b // total) END::BIGINT AS batch
FROM s
"""

DOCUMENT_PAGES_SQL = """
WITH r AS (SELECT *, length(parsed_content) AS n FROM ledger),
p AS (SELECT *, row_number() OVER (ORDER BY upload_timestamp DESC NULLS LAST, document_id NULLS FIRST,
  filename NULLS FIRST, file_type NULLS FIRST, parse_status NULLS FIRST, n NULLS FIRST) AS position FROM r)
SELECT position::BIGINT AS position, ((position - 1) // 50 + 1)::BIGINT AS page, document_id, filename, file_type,
  upload_timestamp, parse_status, n::BIGINT AS content_length
FROM p
"""

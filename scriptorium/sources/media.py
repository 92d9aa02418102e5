"""The store as a table of files: whole-file scans and suffix listings."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.paths import base_name, has_suffix, strip_file_scheme
from scriptorium.schema import MEDIA_SCHEMA
from scriptorium.sources.store import StoreMount, list_store, read_media, spread_by_size
from scriptorium.sources.tables import glob_regex, save

# Names that Spark's file sources skip.
SKIPPED_NAMES = r"^\.|^_[^=]*$|\._COPYING_$"

# Keys that are broadcast at once to a scan of file contents.
BROADCAST_KEYS = 500_000


def scan_media(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Whole files under ``path`` as rows of path, modificationTime, length
    and content, optionally only those whose base name matches ``glob``.

    Spark's binaryFile source prunes ``content`` when it is not selected and
    pushes ``length`` filters into the listing.  Like every Hadoop file
    listing it skips names starting with '_' or '.', and it does not return
    empty files.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def stream_media(spark: SparkSession, path: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing under ``path`` as a stream of rows with the binaryFile
    schema.  Each file is delivered once; select ``path`` only and the
    bytes are never read by the stream."""
    reader = spark.readStream.format("binaryFile").schema(MEDIA_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def scan_named_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """The files of one folder as name (base name), length and content: the same
    ones as ``scan_media`` finds there.

    The folder is listed and its files are read in tasks, so that many small files
    neither pass the driver nor make a task for every few of them.
    """
    files = list_store(spark, StoreMount(path), deep=False).where("length > 0").withColumn("name", base_name("path"))
    files = files.where(~F.col("name").rlike(SKIPPED_NAMES))
    if glob:
        files = files.where(F.col("name").rlike(glob_regex(glob)))
    content = F.when(F.col("read_error").isNull(), F.col("content")).otherwise(F.raise_error("read_error").cast("binary"))
    return read_media(spread_by_size(files, "path"), StoreMount(path), "path").select("name", "length", content.alias("content"))


def list_media(media: DataFrame, suffixes: Iterable[str] = (".mp3",), keep: Iterable[str] = ()) -> DataFrame:
    """Store paths ending in one of ``suffixes`` in any letter case, as
    ``volume_path`` without a leading 'file:', with the ``keep`` columns.
    Reads no others, so a whole-file listing never touches the bytes."""
    return media.where(has_suffix("path", tuple(suffixes))).select(
        strip_file_scheme("path").alias("volume_path"), *keep
    )


def listing_part(files: DataFrame) -> Column:
    """A number for each row of a listing, the same for all rows of one listing
    file, so that Spark opens only the files that hold a wanted number.  A
    listing that isn't read from files has a number per row."""
    try:
        files.select("_metadata.file_path")
    except AnalysisException:
        return F.xxhash64(*(c for c in files.columns if c != "content"))
    return F.xxhash64("_metadata.file_path")


def join_in_place(files: DataFrame, keys: DataFrame, on: str, at_once: int = BROADCAST_KEYS,
                  how: str = "inner") -> DataFrame:
    """The rows of ``files`` that match the rows of ``keys`` on one column, with
    the columns of both; or, with ``how`` 'left_anti', those that match none.
    ``files`` holds file contents or long texts, which are never shuffled.

    Up to ``at_once`` keys are broadcast.  More are broadcast in groups: first
    keys alone are matched to find out which listing files hold them, then every
    group of listing files is scanned against its own keys.
    """
    keys = save(keys, "keys")
    groups = -(-keys.count() // at_once)
    if groups <= 1:
        return files.join(F.broadcast(keys), on, how)
    files = files.withColumn("_group", F.pmod(listing_part(files), F.lit(groups)))
    placed = save(keys.join(files.select(on, "_group").distinct(), on), "placed-keys")
    found = [
        files.where(F.col("_group") == g).drop("_group")
        .join(F.broadcast(placed.where(F.col("_group") == g).drop("_group")), on, how)
        for g in range(groups)
    ]
    return reduce(DataFrame.unionByName, found)

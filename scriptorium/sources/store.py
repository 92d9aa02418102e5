"""The store: a folder of raw files addressed by volume path.

Bytes are written and read on the executors, one file at a time,
inside ``mapInArrow``; only paths and small status columns travel through
Spark.  Any filesystem ``pyarrow.fs`` can open works (local, HDFS, S3, GCS).

A ``StoreMount`` maps the logical root that volume paths are written under
(for example ``/vol/raw_media``) onto the physical location that holds the
files, so ledger paths stay stable when the store moves.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StringType, StructField, StructType

from scriptorium.sources.tables import save

# What pyarrow opens besides local files.
REMOTE_SCHEMES = ("s3", "gs", "hdfs", "viewfs", "abfs", "abfss")


@dataclass(frozen=True)
class StoreMount:
    """Volume paths under ``root`` live under ``location``.  With no
    location, volume paths are physical paths."""

    root: str
    location: str | None = None

    def physical(self, volume_path: str) -> str:
        p = volume_path[5:] if volume_path.startswith("file:") else volume_path
        if self.location is None:
            return p
        root = self.root.rstrip("/")
        if p == root or p.startswith(root + "/"):
            return self.location.rstrip("/") + p[len(root):]
        return p


def filesystem_of(path: str):
    """A pyarrow filesystem and the path inside it.  Paths without a scheme are
    local; a scheme that pyarrow has no file system for, or one that needs a
    host and has none, raises instead of reaching some other place."""
    from pyarrow import fs

    scheme = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):", path)
    if scheme is None:
        return fs.LocalFileSystem(), path
    kind, rest = scheme[1].lower(), path[scheme.end() :]
    if kind == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    kind = {"s3a": "s3", "s3n": "s3", "gs": "gs"}.get(kind, kind)
    if kind not in REMOTE_SCHEMES:
        raise ValueError(f"no file system for {path!r}")
    if not re.match(r"//[^/]", rest):
        raise ValueError(f"{path!r} names no host or bucket")
    return fs.FileSystem.from_uri(f"{kind}:{rest}")


class _Staging:
    """Where one task writes files before it moves them into place.

    On local file systems that is a folder of the task's own beside the files:
    tasks that fill one folder would else wait for each other twice for every
    file.  These folders are removed when the task ends.
    """

    def __init__(self):
        self.folders: dict[str, str] = {}

    def __enter__(self) -> _Staging:
        return self

    def __exit__(self, *_) -> None:
        from pyarrow import fs

        for folder in self.folders.values():
            try:
                fs.LocalFileSystem().delete_dir(folder)
            except Exception:
                pass

    def path_for(self, filesystem, target: str) -> str:
        """A new private path for what is to be moved to ``target``, whose folder is made."""
        from pyarrow import fs

        parent = target.rsplit("/", 1)[0]
        if not isinstance(filesystem, fs.LocalFileSystem):
            if parent:
                filesystem.create_dir(parent, recursive=True)
            return f"{target}.part-{uuid.uuid4().hex}"
        if parent not in self.folders:
            folder = f"{parent}/.part-{uuid.uuid4().hex}"
            filesystem.create_dir(folder, recursive=True)
            self.folders[parent] = folder
        return f"{self.folders[parent]}/{uuid.uuid4().hex}.part"


def _write_file(path: str, data: bytes, staging: _Staging) -> None:
    """Write the bytes to a private file near ``path``, then move it into
    place: two tasks writing the same upload (a retry, a speculative copy or
    a repeated upload row) each replace the file whole, never interleave."""
    filesystem, inner = filesystem_of(path)
    staged = staging.path_for(filesystem, inner)
    try:
        with filesystem.open_output_stream(staged, compression=None) as out:
            out.write(data)
        filesystem.move(staged, inner)
    except Exception:
        _discard_own(filesystem, staged)
        raise
    info = filesystem.get_file_info(inner)
    if info.size != len(data):
        raise OSError(f"wrote {info.size} of {len(data)} bytes to {path}")


def _discard_own(filesystem, staged: str) -> None:
    """Remove a staged file this task created, after its write failed."""
    try:
        filesystem.delete_file(staged)
    except Exception:
        pass


# The error of a file that isn't there when its bytes are due.
FILE_GONE = "the file has gone"


def read_file(path: str) -> bytes:
    filesystem, inner = filesystem_of(path)
    try:
        with filesystem.open_input_stream(inner, compression=None) as src:
            return src.read()
    except FileNotFoundError:
        raise FileNotFoundError(FILE_GONE) from None


def _error_text(exc: BaseException) -> str:
    return str(exc) or type(exc).__name__


STORE_REPORT_FIELDS = [StructField("written", BooleanType()), StructField("error", StringType())]


def store_media(df: DataFrame, mount: StoreMount, path_col: str = "volume_path",
                content_col: str = "content") -> DataFrame:
    """Write each row's bytes to its volume path, overwriting.

    Returns every column except the content, plus ``written`` (the file now
    holds exactly the bytes) and ``error`` (null when written).  A failed
    write is reported on its row and never stops the others.
    """
    keep = [f for f in df.schema.fields if f.name != content_col]
    out_schema = StructType(keep + STORE_REPORT_FIELDS)
    keep_names = [f.name for f in keep]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _Staging() as staging:
            yield from (write_batch(batch, staging) for batch in batches)

    def write_batch(batch: pa.RecordBatch, staging: _Staging) -> pa.RecordBatch:
        paths = batch.column(path_col).to_pylist()
        contents = batch.column(content_col).to_pylist()
        written, errors = [], []
        for path, data in zip(paths, contents):
            try:
                if path is None or data is None:
                    raise ValueError("missing path or content")
                _write_file(mount.physical(path), data, staging)
                written.append(True)
                errors.append(None)
            except Exception as exc:
                written.append(False)
                errors.append(_error_text(exc))
        cols = [batch.column(n) for n in keep_names]
        cols += [pa.array(written, pa.bool_()), pa.array(errors, pa.string())]
        return pa.RecordBatch.from_arrays(cols, names=keep_names + ["written", "error"])

    return df.mapInArrow(write_batches, out_schema)


# Largest amount of file bytes one output batch of ``read_media`` holds.
READ_BATCH_BYTES = 64 * 1024 * 1024


def read_media(df: DataFrame, mount: StoreMount, path_col: str = "volume_path",
               batch_bytes: int = READ_BATCH_BYTES) -> DataFrame:
    """Add ``content`` (the file's bytes, read on the executor) and
    ``read_error``; a file that cannot be read keeps a null content.
    Output batches are cut at about ``batch_bytes`` of content, so large
    files never pile up in one Arrow batch."""
    out_schema = StructType(
        list(df.schema.fields)
        + [StructField("content", BinaryType()), StructField("read_error", StringType())]
    )
    names = df.columns

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, held, contents, errors = 0, 0, [], []
            paths = batch.column(path_col).to_pylist()
            for i, path in enumerate(paths):
                try:
                    data = read_file(mount.physical(path))
                    contents.append(data)
                    errors.append(None)
                    held += len(data)
                except Exception as exc:
                    contents.append(None)
                    errors.append(_error_text(exc))
                if held >= batch_bytes or i == len(paths) - 1:
                    part = batch.slice(start, i + 1 - start)
                    cols = [part.column(n) for n in names]
                    cols += [pa.array(contents, pa.binary()), pa.array(errors, pa.string())]
                    yield pa.RecordBatch.from_arrays(cols, names=names + ["content", "read_error"])
                    start, held, contents, errors = i + 1, 0, [], []

    return df.mapInArrow(read_batches, out_schema)


# Entries of a folder that one batch of a listing holds.
LISTED_AT_ONCE = 10_000


def _entries(path: str) -> Iterator[tuple[str, int | None, bool]]:
    """The name, size and whether it is a folder of all that a folder holds.
    A local folder is read bit by bit, so its files never pile up in memory."""
    from pyarrow import fs

    filesystem, inner = filesystem_of(path)
    if not isinstance(filesystem, fs.LocalFileSystem):
        for info in filesystem.get_file_info(fs.FileSelector(inner)):
            yield info.base_name, info.size, info.type == fs.FileType.Directory
        return
    with os.scandir(inner) as entries:
        for entry in entries:
            try:
                yield entry.name, entry.stat().st_size if not entry.is_dir() else None, entry.is_dir()
            except FileNotFoundError:  # gone since, or a link to nothing
                pass


def list_store(spark: SparkSession, mount: StoreMount, deep: bool = True) -> DataFrame:
    """Every file of the store as ``path`` (its volume path) and ``length``;
    without ``deep``, only those that lie directly under its root.

    No file is opened, and unlike with Spark's file sources none is left out for
    its name or for being empty.  Folders are listed level by level, those of one
    level in parallel.
    """
    root = mount.root.rstrip("/")

    def list_folder(folder: str) -> Iterator[pa.RecordBatch]:
        entries = _entries(mount.physical(folder))
        while held := list(islice(entries, LISTED_AT_ONCE)):
            names, sizes, folders = zip(*held)
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{name}" for name in names], pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(folders, pa.bool_())],
                names=["path", "length", "is_folder"],
            )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                try:
                    yield from list_folder(folder)
                except FileNotFoundError:
                    if folder == root:
                        raise

    tasks = spark.sparkContext.defaultParallelism
    folders, levels = spark.createDataFrame([(root,)], "path string"), []
    while not levels or not folders.isEmpty():
        level = folders.repartition(tasks, "path").mapInArrow(list_folders, "path string, length long, is_folder boolean")
        level = save(level, "store-listing")
        levels.append(level.where("NOT is_folder").select("path", "length"))
        if not deep:
            break
        folders = level.where("is_folder").select("path")
    files = levels[0]
    for level in levels[1:]:
        files = files.union(level)
    return files


# Files and bytes that one task copies or reads, about: a small file takes far less time than a task's start.
FILES_PER_TASK = 5_000
BYTES_PER_TASK = 1 << 30


def spread_by_size(files: DataFrame, key: str, length_col: str = "length") -> DataFrame:
    """Deal a table of file paths and lengths over the cluster before the files
    are copied or read.  Many small files share a task, large ones are few in one."""
    count, total = files.agg(F.count("*"), F.sum(length_col)).first()
    tasks = max(2 * files.sparkSession.sparkContext.defaultParallelism, -(-count // FILES_PER_TASK),
                -(-(total or 0) // BYTES_PER_TASK))
    return files.repartition(max(1, min(count, tasks)), key)


COPY_CHUNK_BYTES = 8 * 1024 * 1024


def _chunks(filesystem, path: str) -> Iterator[bytes]:
    with filesystem.open_input_stream(path, compression=None) as src:
        while chunk := src.read(COPY_CHUNK_BYTES):
            yield chunk


def _copy_file(source: str, target: str, staging: _Staging) -> None:
    """Copy a file a chunk at a time, and move the copy into place once it reads
    back as the original."""
    (old, old_path), (new, new_path) = filesystem_of(source), filesystem_of(target)
    staged = staging.path_for(new, new_path)
    original, copy = hashlib.sha256(), hashlib.sha256()
    try:
        with new.open_output_stream(staged, compression=None) as out:
            for chunk in _chunks(old, old_path):
                original.update(chunk)
                out.write(chunk)
        for chunk in _chunks(new, staged):
            copy.update(chunk)
        if copy.digest() != original.digest():
            raise OSError(f"the copy of {source} differs from it")
        new.move(staged, new_path)
    except Exception:
        _discard_own(new, staged)
        raise


def copy_files(files: DataFrame, old: StoreMount, new: StoreMount, path_col: str = "path") -> DataFrame:
    """Copy each file, named by its path in the ``old`` store, to the same place
    in the ``new`` one, overwriting.  Adds ``copied`` and ``error`` (null when
    copied); a file that can't be copied never stops the others."""
    start, root = len(old.root.rstrip("/")), new.root.rstrip("/")
    return _copy_each(files, [path_col], lambda path: (old.physical(path), new.physical(root + path[start:])))


def copy_into_store(files: DataFrame, mount: StoreMount, source_col: str, path_col: str = "volume_path") -> DataFrame:
    """Copy the file at each row's ``source_col`` to its volume path, reporting
    as ``copy_files`` does.  The sources stay as they are."""
    return _copy_each(files, [source_col, path_col], lambda source, path: (source, mount.physical(path)))


def _copy_each(files: DataFrame, columns: list[str], places: Callable[..., tuple[str, str]]) -> DataFrame:
    """Copy one file for each row; ``places`` makes its source and target of the
    values of ``columns``."""

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _Staging() as staging:
            yield from (copy_batch(batch, staging) for batch in batches)

    def copy_batch(batch: pa.RecordBatch, staging: _Staging) -> pa.RecordBatch:
        errors = []
        for values in zip(*(batch.column(c).to_pylist() for c in columns)):
            try:
                if None in values:
                    raise ValueError("missing path")
                _copy_file(*places(*values), staging)
                errors.append(None)
            except Exception as exc:
                errors.append(_error_text(exc))
        report = [pa.array([e is None for e in errors], pa.bool_()), pa.array(errors, pa.string())]
        return pa.RecordBatch.from_arrays([*batch.columns, *report], names=[*batch.schema.names, "copied", "error"])

    fields = [StructField("copied", BooleanType()), StructField("error", StringType())]
    return files.mapInArrow(copy_batches, StructType([*files.schema.fields, *fields]))


def files_to_remove(df: DataFrame, mount: StoreMount, path_col: str = "volume_path") -> DataFrame:
    """The store files a delete leaves behind, for the store's own clean-up
    (lifecycle rules or an operator): each row's physical path, whether the
    file is there (``present``) and a per-row ``error`` when it is missing or
    cannot be checked.  Only reads metadata; never deletes anything."""
    out_schema = StructType(
        list(df.schema.fields)
        + [StructField("physical_path", StringType()), StructField("present", BooleanType()),
           StructField("error", StringType())]
    )
    names = df.columns

    def check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            physical, present, errors = [], [], []
            for path in batch.column(path_col).to_pylist():
                where = mount.physical(path) if path is not None else None
                found, error = False, None
                try:
                    if where is None:
                        raise ValueError("missing path")
                    filesystem, inner = filesystem_of(where)
                    if filesystem.get_file_info(inner).type == fs.FileType.NotFound:
                        raise FileNotFoundError(f"no such file: {where}")
                    found = True
                except Exception as exc:
                    error = _error_text(exc)
                physical.append(where)
                present.append(found)
                errors.append(error)
            cols = [batch.column(n) for n in names]
            cols += [pa.array(physical, pa.string()), pa.array(present, pa.bool_()),
                     pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(cols, names=names + ["physical_path", "present", "error"])

    return df.mapInArrow(check_batches, out_schema)

"""Reading the input tables with their declared schemas, and writing results
to fresh locations in the shared work folder."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from scriptorium.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table from ``folder``, read with its declared schema so that
    nothing is inferred and column pruning reaches the Parquet scan."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate results are written there so they survive executor loss and
    cut long lineages.  The setting is required; no machine-local fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return qualified(root.rstrip("/"))


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared work folder."""
    return f"{work_root(spark)}/scriptorium/{name}-{uuid.uuid4().hex}"


def write_new(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` to a location that must not exist yet, then return the
    written rows read back with the same schema.  Never overwrites, so a
    table is never rewritten while it is being read."""
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(escaped_glob(location))


def save(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` in a fresh folder of the shared work folder and
    return it read back: later actions reuse the saved rows instead of
    recomputing them (a model is never called twice for one row), and the
    lineage is cut."""
    return write_new(df, new_location(df.sparkSession, name))


def committed_folders(base: str, prefix: str) -> list[str]:
    """Folders below ``base`` named ``prefix*`` (which may begin with ``*/`` for
    one level more) whose Spark write committed: they hold a ``_SUCCESS``
    marker.  In name order.  A write that stopped part way leaves no marker and
    is ignored.  Spark's own file systems are asked, so every path that Spark
    can write to works, and means the same."""
    pattern = f"{escaped_glob(base.rstrip('/'))}/{prefix}*/_SUCCESS"
    filesystem, path = _hadoop(pattern)
    depth = 3 if prefix.startswith("*/") else 2
    found = filesystem.globStatus(path) or []
    return sorted(base.rstrip("/") + "/" + "/".join(str(f.getPath()).split("/")[-depth:-1]) for f in found)


def escaped_glob(path: str) -> str:
    """A path that file listings take literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_regex(glob: str) -> str:
    """A regular expression for whole names that match ``glob`` as Spark's file sources read it."""
    pattern = SparkContext.getOrCreate()._jvm.org.apache.hadoop.fs.GlobPattern(glob).compiled().pattern()
    return f"(?s)^(?:{pattern})$"


def file_of_uri(uri: str) -> str:
    """A source file as ``input_file_name`` gives it (percent-encoded), as a
    path that readers take literally."""
    return escaped_glob(unquote(uri))


def qualified(path: str) -> str:
    """``path`` with the file system that Spark finds it in, so that executors
    opening it without Spark look in the same place; local paths stay as they
    are."""
    filesystem, inner = _hadoop(path)
    full = filesystem.makeQualified(inner).toString()
    return path if full.startswith("file:") else full


def _hadoop(path: str):
    """Hadoop's file system for ``path``, and the path for its calls."""
    context = SparkContext.getOrCreate()
    inner = context._jvm.org.apache.hadoop.fs.Path(path)
    return inner.getFileSystem(context._jsc.hadoopConfiguration()), inner

"""Column expressions over file names and store paths.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation and push no Python into the hot path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last suffix of a path's final component, as pathlib reads it: a dot
# that is not the first character of the name, followed by at least one
# character that is neither a dot nor a slash.  '.mp3', 'noext' and 'a.'
# have none; 'a.tar.mp3' gives '.mp3'.
_SUFFIX_PATTERN = r"[^/](\.[^./]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_file_scheme(path: Column | str) -> Column:
    """Drop a leading ``file:`` so store listings and ledger paths compare;
    other schemes stay."""
    return F.regexp_replace(_col(path), r"^file:", "")


def base_name(path: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def raw_suffix(name: Column | str) -> Column:
    """The last suffix of a file name with its dot, case kept; '' if none.
    Leading spaces of the name do not count."""
    return F.regexp_extract(F.ltrim(_col(name)), _SUFFIX_PATTERN, 1)


def file_suffix(name: Column | str) -> Column:
    """The lower-case last suffix of a file name, with its dot; '' if none."""
    return F.lower(raw_suffix(name))


def stem(name: Column | str) -> Column:
    """A base name without its last suffix: 'a.b.mp3' gives 'a.b'."""
    n = _col(name)
    return n.substr(F.lit(1), F.length(n) - F.length(raw_suffix(n)))


def has_suffix(path: Column | str, suffixes: Iterable[str]) -> Column:
    """True when the lower-case path ends with one of ``suffixes``."""
    low = F.lower(_col(path))
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | low.endswith(s.lower())
    return cond

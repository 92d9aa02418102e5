"""Text expressions: flattening parse trees, counting matches, picking the
reason line out of an error trace."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


class _Number(str):
    """A number as the JSON text writes it."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def read_json(text: str | None) -> tuple[bool, object]:
    """Whether the whole text is one JSON value, and that value, its numbers
    as they are written.  Of repeated keys the last one counts."""
    try:
        return text is not None, text and json.loads(text, parse_float=_Number, parse_int=_Number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return False, None


def json_text(value: object) -> str:
    """A value from ``read_json`` as JSON text without spaces."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return value if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)


def tree_text(tree: str | None, separator: str = "\n\n") -> str:
    """One parse tree's text, see ``flatten_tree``."""
    value = read_json(tree)[1]
    for key in ("document", "elements"):
        value = value.get(key) if isinstance(value, dict) else None
    contents = [e.get("content") for e in value if isinstance(e, dict)] if isinstance(value, list) else []
    text = separator.join(c if isinstance(c, str) else json_text(c) for c in contents if c is not None)
    # Half of a surrogate pair is no character.
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def flatten_tree(tree_json: Column | str, separator: str = "\n\n") -> Column:
    """Join the ``content`` of each element of ``document.elements``, in
    order, with a blank line.

    Strings are kept as they are; numbers, booleans, arrays and objects become
    their JSON text, without spaces, keys in their order and numbers as written.
    Null or missing contents and elements that are no objects are skipped, and
    '' is kept.  A null tree, one that is not JSON as a whole, or whose elements
    are missing or not an array, gives ''.  Spark's own JSON functions accept
    text behind a value and rewrite numbers, so trees are read in Arrow batches.
    """

    @F.arrow_udf("string")
    def flatten(trees: pa.Array) -> pa.Array:
        return pa.array((tree_text(t.as_py(), separator) for t in trees), pa.string())

    return flatten(_col(tree_json))


def count_occurrences(text: Column | str, term: str) -> Column:
    """Non-overlapping matches of ``term`` in ``text``, scanning left to
    right, both compared in Unicode lower case; null text gives null."""
    t = F.lower(_col(text))
    needle = F.lower(F.lit(term))
    removed = F.char_length(t) - F.char_length(F.replace(t, needle, F.lit("")))
    return F.floor(removed / F.char_length(needle)).cast("bigint")


def last_reason_line(message: Column | str) -> Column:
    """The last line of a message that is not empty once spaces are trimmed,
    trimmed; '' when there is none or the message is null."""
    lines = F.filter(F.split(_col(message), "\n"), lambda line: F.trim(line) != "")
    return F.coalesce(F.trim(F.try_element_at(lines, F.lit(-1))), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """True for text made only of white space (at least one character)."""
    return _col(text).rlike(r"^\s+$")


def has_text(text: Column | str) -> Column:
    """Content counts as finished text when it is neither null nor ''.
    Text of only spaces counts."""
    c = _col(text)
    return c.isNotNull() & (c != "")

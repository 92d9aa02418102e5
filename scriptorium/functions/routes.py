"""Media classes: which extraction route a file type takes, and the labels
and counters the document page uses for each class."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scriptorium.schema import (
    AUDIO_TYPES,
    DOCUMENT_TYPES,
    IMAGE_TYPES,
    VIDEO_TYPES,
)

AUDIO = "audio"
VIDEO = "video"
DOCUMENT = "document"
ROUTES = (AUDIO, VIDEO, DOCUMENT)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_of(file_type: Column | str) -> Column:
    """'audio', 'video' or 'document' for an allowed type, compared in lower
    case; null for anything else, null included."""
    t = F.lower(_col(file_type))
    return (
        F.when(t.isin(*AUDIO_TYPES), F.lit(AUDIO))
        .when(t.isin(*VIDEO_TYPES), F.lit(VIDEO))
        .when(t.isin(*DOCUMENT_TYPES), F.lit(DOCUMENT))
    )


def route_of_suffix(path: Column | str, suffixes: Iterable[str], other: str = AUDIO) -> Column:
    """The route of a path that was selected for ending in one of ``suffixes``
    (any case), by the longest that fits; a suffix that is no known type takes
    ``other``.  Unlike ``route_of``, a file named just '.mp3' has a route."""
    known = {t: r for r, types in ((AUDIO, AUDIO_TYPES), (VIDEO, VIDEO_TYPES), (DOCUMENT, DOCUMENT_TYPES)) for t in types}
    low, route = F.lower(_col(path)), F.lit(None).cast("string")
    for s in sorted(map(str.lower, suffixes), key=len):
        route = F.when(low.endswith(s), F.lit(known.get(s, other))).otherwise(route)
    return route


def is_pdf(file_type: Column | str) -> Column:
    return _col(file_type) == ".pdf"


def is_image(file_type: Column | str) -> Column:
    return _col(file_type).isin(*IMAGE_TYPES)


def is_audio(file_type: Column | str) -> Column:
    return _col(file_type).isin(*AUDIO_TYPES)


def type_label(file_type: Column | str) -> Column:
    """'PDF', 'Image' or 'Audio'; any other type shows as itself."""
    t = _col(file_type)
    return (
        F.when(is_pdf(t), F.lit("PDF"))
        .when(is_image(t), F.lit("Image"))
        .when(is_audio(t), F.lit("Audio"))
        .otherwise(t)
    )

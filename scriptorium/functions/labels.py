"""Display labels of the document page, as integer arithmetic so that every
engine rounds alike (half up, one decimal)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "—"  # shown for a missing value


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _tenths(n: Column, unit: int) -> Column:
    """n / unit rounded half up to one decimal, as 'X.Y'."""
    t = F.floor((n * 10 + unit // 2) / unit).cast("bigint")
    return _decimal_tenths(t)


def _decimal_tenths(t: Column) -> Column:
    """A count of tenths as 'X.Y'."""
    return F.concat(F.floor(t / 10).cast("string"), F.lit("."), (t % 10).cast("string"))


def size_label(length: Column | str) -> Column:
    """'N B' under 1,024; 'X.Y KB' under 1,048,576; else 'X.Y MB'."""
    n = _col(length).cast("bigint")
    return (
        F.when(n < 1024, F.concat(n.cast("string"), F.lit(" B")))
        .when(n < 1048576, F.concat(_tenths(n, 1024), F.lit(" KB")))
        .otherwise(F.concat(_tenths(n, 1048576), F.lit(" MB")))
    )


def char_count(text: Column | str) -> Column:
    """Unicode code points, as bigint; null for null."""
    return F.char_length(_col(text)).cast("bigint")


def length_label(text: Column | str) -> Column:
    """'—' for null or empty text, 'N chars' under 1,000, else 'X.Yk chars'
    with the thousands rounded half up (1,150 gives '1.2k chars')."""
    n = char_count(text)
    k = _decimal_tenths(F.floor((n + 50) / 100).cast("bigint"))
    return (
        F.when(n.isNull() | (n == 0), F.lit(DASH))
        .when(n < 1000, F.concat(n.cast("string"), F.lit(" chars")))
        .otherwise(F.concat(k, F.lit("k chars")))
    )


def content_label(text: Column | str) -> Column:
    """'1,234 characters', or 'No content' for null or empty text."""
    n = char_count(text)
    return F.when(n.isNull() | (n == 0), F.lit("No content")).otherwise(
        F.concat(F.format_number(n, 0), F.lit(" characters"))
    )


def utc_wall_clock(ts: Column | str) -> Column:
    """Shift an instant so that rendering it in the session time zone shows
    its UTC wall-clock time, whatever the session time zone is."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def date_label(ts: Column | str) -> Column:
    """'Jan 5, 2024, 03:04 PM' in UTC; '—' for null."""
    return F.coalesce(F.date_format(utc_wall_clock(ts), "MMM d, yyyy, hh:mm a"), F.lit(DASH))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour."""
    return F.from_utc_timestamp(F.date_trunc("hour", utc_wall_clock(ts)), F.current_timezone())


def error_detail(status: Column | str, metadata: Column | str) -> Column:
    """The metadata of a failed row ('error' or 'failed'), else null."""
    return F.when(_col(status).isin("error", "failed"), _col(metadata))

"""Date parsing that returns null on bad input instead of failing (ANSI mode stays on)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_prefix(c) -> Column:
    """The first ten characters read as a ``yyyy-MM-dd`` date, else null.

    Offsets and times after the date are ignored, so the local calendar day of
    an ISO-8601 text is kept whatever its zone.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def lenient_iso_date(c) -> Column:
    """``yyyy-M-d`` after trimming, optionally followed by a space or 'T' and anything."""
    text = F.trim(_col(c))
    pattern = r"(?s)^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$"
    ymd = F.concat_ws(
        "-",
        F.regexp_extract(text, pattern, 1),
        F.regexp_extract(text, pattern, 2),
        F.regexp_extract(text, pattern, 3),
    )
    return F.when(text.rlike(pattern), F.try_to_date(ymd, "yyyy-M-d"))


# Accepted shop date layouts, tried in this order: day/month/year, day-month-year, ISO.
SHOP_DATE_FORMATS = [
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    (r"^\d{2}-\d{2}-\d{4}$", "dd-MM-yyyy"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
]


def multi_format_date(c, formats=SHOP_DATE_FORMATS) -> Column:
    """The whole text read with the first matching layout, else null."""
    text = _col(c)
    return F.coalesce(*[
        F.when(text.rlike(regex), F.try_to_date(text, fmt)) for regex, fmt in formats
    ])


def iso_instant(c) -> Column:
    """An ISO-8601 date and time, with its offset if it has one, read as an instant; null when unreadable."""
    text = _col(c)
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{1,2}:\d{2}"), text.try_cast("timestamp"))


def day_name(c) -> Column:
    """Full English weekday name."""
    return F.date_format(_col(c), "EEEE")


def weekend_flag(c) -> Column:
    """1 on Saturday or Sunday, 0 otherwise, null for a null date."""
    d = _col(c)
    return F.when(d.isNull(), F.lit(None).cast("int")) \
        .when(F.dayofweek(d).isin(1, 7), F.lit(1)).otherwise(F.lit(0))

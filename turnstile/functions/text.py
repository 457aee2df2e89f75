"""Text helpers: names, numbers written with a decimal comma, paths and display formats."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def opponent_of(name) -> Column:
    """The text after the last ``' - '`` of a ``HOME - AWAY`` name (the whole name if none)."""
    return F.substring_index(_col(name), " - ", -1)


def decimal_comma(c, precision: int = 18, scale: int = 2) -> Column:
    """A signed decimal written with a decimal comma; thousands separators give null."""
    text = F.regexp_replace(_col(c), ",", ".")
    plain = text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$")
    return F.when(plain, text.try_cast(f"decimal({precision},{scale})"))


def glob_regex(pattern: str) -> str:
    """Anchored regular expression for a glob where ``*`` matches anything, ``/`` included."""
    return "^" + ".*".join(re.escape(part) for part in pattern.split("*")) + "$"


def base_name(path) -> Column:
    """The text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def strip_gz(name) -> Column:
    """Drop a final ``.gz`` in any case."""
    return F.regexp_replace(_col(name), r"(?i)\.gz$", "")


def money_text(c) -> Column:
    """Whole euros with a space as thousands separator: ``1 234 568 €``."""
    return F.concat(F.regexp_replace(F.format_number(_col(c), 0), ",", " "), F.lit(" €"))


def signed_money_text(c) -> Column:
    """Whole euros with their sign: ``+1 234 €``, ``-5 €``, and ``0 €`` without one."""
    amount = _col(c)
    return F.concat(F.when(F.round(amount, 0) > 0, "+").otherwise(""), money_text(amount))


def difference_text(c) -> Column:
    """Whole euros that always show their sign: ``+5 €``, ``-12 340 €``, ``+0 €``."""
    return F.concat(F.when(_col(c) >= 0, "+").otherwise(""), money_text(c))


# French month names, January to December.
FRENCH_MONTHS = ["Janvier", "Février", "Mars", "Avril", "Mai", "Juin",
                 "Juillet", "Août", "Septembre", "Octobre", "Novembre", "Décembre"]


def french_month(month) -> Column:
    """French month name of a month number 1-12, null for anything else."""
    m = _col(month).cast("int")
    return F.when(m.between(1, 12), F.try_element_at(F.array(*[F.lit(x) for x in FRENCH_MONTHS]), m))


def sentence_case(c) -> Column:
    """First character kept, the rest lower-cased."""
    text = _col(c)
    return F.concat(F.substring(text, 1, 1), F.lower(text.substr(F.lit(2), F.length(text))))


def joined_ids(c) -> Column:
    """An array of ids as decimal text joined by ``;``; null or empty gives ``''``."""
    return F.coalesce(F.concat_ws(";", _col(c).cast("array<string>")), F.lit(""))

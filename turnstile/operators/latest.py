"""Latest version of each record.

Exports are re-delivered with changes, so each record keeps the version from the
greatest file name; within one file the earliest position wins. The choice is an
aggregate (``max_by``) rather than a ``row_number`` window: partial aggregation
reduces every key to one row per task before the shuffle, so a hot key (for
example all rows with a null id) never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, key: str, newest_first: list[Column | str] | None = None,
                earliest_first: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """One row per distinct ``key`` (nulls form one group), returned whole.

    ``newest_first`` columns are compared in order, greatest wins (default
    ``source_file``); ``earliest_first`` columns break the remaining ties, the
    smallest wins. ``keep`` lists the returned columns (default: all but helper
    columns starting with ``_``).
    """
    newest = [F.col(c) if isinstance(c, str) else c for c in (newest_first or ["source_file"])]
    earliest = [(-F.col(c)).alias(f"_neg_{c}") for c in (earliest_first or [])]
    columns = keep or [c for c in df.columns if not c.startswith("_")]
    rank = F.struct(*newest, *earliest)
    rest = [c for c in columns if c != key]
    # Grouping on the key column itself keeps the output hash-partitioned by it,
    # so a later join or aggregate on the same key needs no further shuffle.
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), rank).alias("_w"))
        .select(*[F.col(key) if c == key else F.col(f"_w.{c}") for c in columns])
    )

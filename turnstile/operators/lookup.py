"""Dimension lookups whose strategy Spark picks from measured sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that ``small_enough`` accepts for shipping whole to every task.
# Such sides are narrow (a key and one to three short columns): about ten megabytes.
BROADCAST_ROW_LIMIT = 250_000
# Tasks over which fact rows with a null key are spread in a shuffled join.
NULL_KEY_SPREAD = 256


def small_enough(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(facts: DataFrame, dim: DataFrame, on: str, how: str = "left",
                spread_by: str | None = None) -> DataFrame:
    """Join ``facts`` to ``dim`` on the key column ``on``.

    Spark ships ``dim`` whole to every task where its size, estimated or measured
    at run time, allows that, and shuffles both sides otherwise. Fact rows with a
    null key never match, yet a shuffle would send them all to one task. For a
    left join, ``spread_by`` names a column with many values, such as the row's
    own id, that spreads them over ``NULL_KEY_SPREAD`` tasks. A hot key is split
    at run time by adaptive execution.
    """
    if spread_by is None:
        return facts.join(dim, on, how)
    salt = F.when(F.col(on).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(NULL_KEY_SPREAD))).otherwise(F.lit(0))
    return facts.withColumn("_salt", salt.cast("int")).join(
        dim.withColumn("_salt", F.lit(0)), [on, "_salt"], how).drop("_salt")

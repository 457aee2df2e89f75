"""Exact deduplication with a separate path for texts that have very many copies.

Texts are equal when they are identical after lower-casing A-Z; of equal texts
the row with the largest ``doc_id`` stays. A plain shuffle by text digest sends
all copies of one text to one task. Here a frequent-items summary (Misra-Gries
counters, merged over all tasks) names the digests that could be that common;
their exact winners and counts, a bounded list, are broadcast, and their losing
copies are settled where they are read. Only the rest is shuffled by digest.

Edge cases: a null text counts as empty; a null ``doc_id`` ranks lowest; of rows
that share text and ``doc_id`` exactly one stays; an empty table gives an empty
result; further columns are carried along untouched.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.frames import stored

# Counters of the frequent-items summary: a digest held by more than one row in
# COUNTERS / 2 is certain to be among the candidates.
COUNTERS = 8192
# Candidates whose exact counts are taken; this bounds what is broadcast.
CANDIDATES = 2000


def text_digest(text: Column) -> Column:
    """SHA-256, in hex, of a text with A-Z lower-cased; null counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered, 256)


def heavy_winners(digests: DataFrame) -> DataFrame:
    """``digest, heavy_id, heavy_size`` of the most frequent digests: their largest id and exact count.

    ``digests`` has ``doc_id, digest``. At most ``CANDIDATES`` rows come back.
    """
    top = digests.agg(F.expr(f"approx_top_k(digest, {CANDIDATES}, {COUNTERS})").alias("top"))
    candidates = top.select(F.explode("top.item").alias("digest"))
    return (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest").agg(F.max("doc_id").alias("heavy_id"), F.count(F.lit(1)).alias("heavy_size"))
        .where(F.col("heavy_size") > 1)
    )


def _settle(rows: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` (``doc_id, digest`` and more) into known losers and the rest, ranked within its digest."""
    known = rows.join(F.broadcast(winners), "digest", "left")
    loses = F.col("heavy_size").isNotNull() & F.coalesce(
        F.col("doc_id") < F.col("heavy_id"), F.col("doc_id").isNull() & F.col("heavy_id").isNotNull())
    copies = Window.partitionBy("digest")
    rest = known.where(~loses).withColumn(
        "place", F.row_number().over(copies.orderBy(F.col("doc_id").desc_nulls_last())))
    return known.where(loses), rest


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    losers, rest = _settle(digests, stored(heavy_winners(digests), "frequent-digests"))
    copies = Window.partitionBy("digest")
    rest = rest.select(
        "doc_id",
        F.coalesce("heavy_id", F.max("doc_id").over(copies)).alias("keep_id"),
        F.coalesce("heavy_size", F.count(F.lit(1)).over(copies)).alias("group_size"),
        (F.col("place") == 1).alias("kept"), F.col("digest").alias("text_sha256"))
    losers = losers.select(
        "doc_id", F.col("heavy_id").alias("keep_id"), F.col("heavy_size").alias("group_size"),
        F.lit(False).alias("kept"), F.col("digest").alias("text_sha256"))
    return rest.unionByName(losers)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id"), text_digest(F.col("text")).alias("digest"))
    winners = stored(heavy_winners(stored(keyed.select("doc_id", "digest"), "digests")), "frequent-digests")
    _, rest = _settle(keyed, winners)
    return rest.where(F.col("place") == 1).select("row.*")

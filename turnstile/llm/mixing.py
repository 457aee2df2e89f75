"""Mixing sources to target weights with Pareto order sampling.

A source's target divided by its size says how often each of its documents is
wanted, say 1.4 times. The whole part is certain: every document once. For the
rest, documents are ranked by random odds ``u / (1 - u)`` divided by their
inclusion odds ``p / (1 - p)``, and the first ones are taken until the words
still missing are filled; one further document closes the remaining gap.
Documents with a higher ``preference`` have higher inclusion odds.

Random numbers are hashes of the document, so a rerun agrees. Each source's cut
is found from word sums over fine rank intervals and a look into the one interval
where the cut lies; no source is ever sorted in one task.

Edge cases: a null text has no words; a null source is a source of its own,
last in order; identical rows are taken or left together; a source without
words has target 0; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.frames import lookup, stored, word_count

# Rank intervals per source.
INTERVALS = 4096
LOWEST = -(2 ** 63)


def source_targets(sources: DataFrame, weights: list[float], total_share: float, most: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``total_share`` of all words. A target stops at ``most`` times its source's
    size; what is left over is shared again by weight among the others. That
    ends at ``min(most * size, level * weight)`` for one common level, which is
    found here by filling the sources in the order in which they reach their limit.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1).cast("int")))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    limit = F.lit(most) * F.col("source_size")
    filled = (
        ranked.withColumn("wanted", F.sum("source_size").over(everything) * F.lit(total_share))
        .withColumn("full_before", F.coalesce(
            F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("wanted") - F.col("full_before")) / F.col("weight_left"))
    )
    # The first source that stays below its limit fixes the level for all after it.
    open_level = F.min(F.when(F.col("level") * F.col("weight") < limit, F.struct(
        F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"]
    return filled.select("source", "source_size", F.least(
        limit, F.coalesce(open_level * F.col("weight"), limit)).cast("double").alias("target"))


def _ticket(seed: int) -> Column:
    """The document's random 64-bit number, the same in every run."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.crc32(F.coalesce("text", F.lit(""))))


def _rank(ticket: Column, share: Column, preference: Column) -> Column:
    """Random odds over inclusion odds, mapped from [0, inf) to [0, 1) with the order kept."""
    u = (F.shiftrightunsigned(ticket, 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
    return u * (1 - share) / (u * (1 - share) + (1 - u) * share * preference)


def plan_mix(docs: DataFrame, weights: list[float], total_share: float, most: float, seed: int = 0,
             preference: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and per source its target and its cut.

    Returns ``(sized, plan)``: ``sized`` has ``doc_id, source, size, ticket,
    preference``, and ``plan`` has ``source, source_size, target, whole, share,
    cut_rank, cut_ticket, extra_ticket``.
    """
    preference = F.lit(1.0) if preference is None else preference
    sized = stored(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), _ticket(seed).alias("ticket"),
        preference.cast("double").alias("preference")), "sized-documents")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = stored(
        source_targets(sources, weights, total_share, most)
        .withColumn("whole", F.floor(wanted)).withColumn("share", wanted - F.floor(wanted))
        .withColumn("budget", F.col("share") * F.col("source_size")), "source-targets")

    drawn = plan.where("share > 0").select(F.col("source").alias("of"), "share", "budget")
    ranked = lookup(sized, drawn, F.col("source").eqNullSafe(F.col("of")), "inner") \
        .withColumn("rank", _rank(F.col("ticket"), F.col("share"), F.col("preference"))) \
        .withColumn("interval", F.floor(F.col("rank") * INTERVALS))

    upto = Window.partitionBy("of").orderBy("interval")
    crossing = stored(
        ranked.groupBy("of", "interval").agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
        .withColumn("before", F.sum("words").over(upto) - F.col("words"))
        .where("before <= budget AND before + words > budget")
        .select(F.col("of").alias("cut_of"), F.col("interval").alias("cut_interval"), "before"), "cut-intervals")
    inside = lookup(ranked, crossing, F.col("of").eqNullSafe(F.col("cut_of"))
                    & (F.col("interval") == F.col("cut_interval")), "inner")
    order = Window.partitionBy("of").orderBy("rank", "ticket")  # equal rows share one running sum
    last = (
        inside.withColumn("taken", F.col("before") + F.sum("size").over(order)).where("taken <= budget")
        .groupBy("of").agg(F.max(F.struct("rank", "ticket")).alias("last"), F.max("taken").alias("taken"))
        .withColumnRenamed("of", "last_of")
    )
    cuts = stored(
        crossing.join(last, F.col("cut_of").eqNullSafe(F.col("last_of")), "left")
        .select("cut_of", F.coalesce("taken", "before").alias("taken"), F.coalesce(
            "last", F.struct((F.col("cut_interval") / INTERVALS).alias("rank"), F.lit(LOWEST).alias("ticket"))
        ).alias("cut")), "cuts")

    gap = F.col("budget") - F.col("taken")
    extra = (
        lookup(ranked, cuts, F.col("of").eqNullSafe(F.col("cut_of")), "inner")
        .where((F.struct("rank", "ticket") > F.col("cut")) & (F.abs(gap - F.col("size")) < gap))
        .groupBy("of").agg(F.min_by("ticket", F.struct(F.abs(gap - F.col("size")), F.col("rank"), F.col("ticket")))
                           .alias("extra_ticket"))
        .withColumnRenamed("of", "extra_of")
    )
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_of")), "left") \
        .join(extra, F.col("source").eqNullSafe(F.col("extra_of")), "left")
    return sized, stored(plan.select(
        "source", "source_size", "target", "whole", "share", F.col("cut.rank").alias("cut_rank"),
        F.col("cut.ticket").alias("cut_ticket"), "extra_ticket"), "mix-plan")


def _copies(ticket: Column, preference: Column) -> Column:
    """How often a document is taken, beside the columns of its source's plan."""
    rank = _rank(ticket, F.col("share"), preference)
    drawn = (rank < F.col("cut_rank")) | ((rank == F.col("cut_rank")) & (ticket <= F.col("cut_ticket"))) \
        | (ticket == F.col("extra_ticket"))
    return (F.col("whole") + F.when(F.coalesce(drawn, F.lit(False)), 1).otherwise(0)).cast("int")


def mix_report(docs: DataFrame, weights: list[float], total_share: float, most: float, seed: int = 0,
               preference: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken`` (words taken, repeats counted)."""
    sized, plan = plan_mix(docs, weights, total_share, most, seed, preference)
    plan = plan.withColumnRenamed("source", "of")
    return lookup(sized, plan, F.col("source").eqNullSafe(F.col("of")), "inner").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * _copies(F.col("ticket"), F.col("preference"))).alias("taken"))


def mix_documents(docs: DataFrame, weights: list[float], total_share: float, most: float, seed: int = 0,
                  preference: Column | None = None) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: a document taken twice is two rows."""
    preference = F.lit(1.0) if preference is None else preference
    _, plan = plan_mix(docs, weights, total_share, most, seed, preference)
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("from"), _ticket(seed).alias("ticket"),
                       preference.cast("double").alias("preference"))
    return (
        lookup(rows, plan, F.col("from").eqNullSafe(F.col("source")), "inner")
        .withColumn("copies", _copies(F.col("ticket"), F.col("preference")))
        .where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
    )

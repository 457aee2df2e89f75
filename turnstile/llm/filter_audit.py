"""What each document filter removes, in every order in which the filters can run.

Filters overlap, so how much one removes depends on those before it. The sets of
filters that have already run form a lattice: from each set, one edge leads on
for each filter still to come. The orders are the paths from the empty set to the
full one. Two sweeps count, for every set, the paths that reach it and the paths
that lead on from it; their product is the number of orders that use an edge.

A document leaves at an edge if it fails that filter and none before it. So the
documents are first counted by the set of filters that they fail, which is all
that the edges need. An edge's removals are then read by every order that uses
it, and its removals times those orders add up to the filter's Shapley value.

Edge cases: a null text counts as empty, a null part as the empty string, and an
unknown condition as passed; a missing ``doc_id`` counts as the smallest; rows that
share the smallest ``doc_id`` of a text are all its first; of several label rows of
a document the greatest values count; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import stored

NO_ID = -2 ** 63


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For each set of ``n`` filters, as a bit mask: the orders that reach it, and those that lead on from it."""
    sets = range(2 ** n)
    reaching, leaving = [0] * len(sets), [0] * len(sets)
    reaching[0] = leaving[-1] = 1
    for done in sets:
        for f in range(n):
            if not done >> f & 1:
                reaching[done | 1 << f] += reaching[done]
    for done in reversed(sets):
        for f in range(n):
            if not done >> f & 1:
                leaving[done] += leaving[done | 1 << f]
    return reaching, leaving


def failed_sets(docs: DataFrame, labels: DataFrame, part: str, failures: dict[str, Column]) -> DataFrame:
    """Documents by part and by the set of filters that they fail: ``part, failed, docs, good, toxic``.

    ``failures`` maps each filter's name to its failure condition, a column over
    ``docs``. One more filter comes last: it removes texts that stand in a row
    with a smaller ``doc_id``, anywhere in the table.
    """
    bits = [F.when(condition, F.lit(1 << i)).otherwise(0) for i, condition in enumerate(failures.values())]
    marked = docs.select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce(part, F.lit("")).alias("part"),
        reduce(Column.__add__, bits, F.lit(0)).alias("failed"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    rows = marked.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]) \
        .groupBy("doc_id", "digest", *kind).agg(F.count(F.lit(1)).alias("n"))
    # One row for each text and kind of document, so copies are counted before they are shuffled by text.
    texts = stored(rows.groupBy("digest", *kind).agg(
        F.min("doc_id").alias("least_id"), F.min_by("n", "doc_id").alias("n_least"), F.sum("n").alias("n")), "judged-texts")
    first = texts.groupBy("digest").agg(F.min("least_id").alias("least_id"), F.lit(True).alias("is_first"))
    counted = texts.join(first, ["digest", "least_id"], "left") \
        .withColumn("n_first", F.when(F.col("is_first"), F.col("n_least")).otherwise(0)) \
        .groupBy(*kind).agg(F.sum("n_first").alias("n_first"), F.sum("n").alias("n"))
    copies = F.struct((F.col("failed") + (1 << len(failures))).alias("failed"), (F.col("n") - F.col("n_first")).alias("n"))
    originals = F.struct("failed", F.col("n_first").alias("n"))
    return counted.select("part", "good", "toxic", F.explode(F.array(originals, copies)).alias("set")) \
        .groupBy("part", "set.failed").agg(
            F.sum("set.n").alias("docs"), F.sum(F.col("set.n") * F.col("good")).alias("good"),
            F.sum(F.col("set.n") * F.col("toxic")).alias("toxic"))


def audit_orders(failed: DataFrame, names: list[str]) -> DataFrame:
    """One row for each part, order of the filters and step, from the counts of ``failed_sets``.

    ``filter_order`` joins the names in the order in which the filters run. At
    ``step`` its filter leaves ``kept`` documents and removes ``removed``, of them
    ``good_lost`` and ``toxic_lost``; ``redundant`` fail it too but are gone already;
    ``unique_fails`` fail no other filter; ``shapley`` is the filter's removals summed
    over all orders. There is one row for each of the n! orders, so n should be small.
    """
    n = len(names)
    reaching, leaving = path_counts(n)
    edges = [(done, f, reaching[done] * leaving[done | 1 << f])
             for done in range(2 ** n) for f in range(n) if not done >> f & 1]
    steps = [("".join(names[f] for f in order), i + 1, sum(1 << f for f in order[:i]), order[i])
             for order in permutations(range(n)) for i in range(n)]
    spark = failed.sparkSession
    steps = spark.createDataFrame(steps, "filter_order string, step int, done int, filter int")
    edge = F.explode(F.array(*[F.struct(F.lit(d).alias("done"), F.lit(f).alias("filter"), F.lit(w).alias("orders"))
                               for d, f, w in edges]))

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    bit = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    present = F.col("failed").bitwiseAND(F.col("done")) == 0
    removals = failed.select("*", edge.alias("edge")).select("part", "failed", "docs", "good", "toxic", "edge.*") \
        .withColumn("bit", bit).groupBy("part", "done", "filter", "orders").agg(
            total("docs", present & ~fails).alias("kept"), total("docs", present & fails).alias("removed"),
            total("docs", ~present & fails).alias("redundant"),
            total("docs", F.col("failed") == F.col("bit")).alias("unique_fails"),
            total("good", present & fails).alias("good_lost"), total("toxic", present & fails).alias("toxic_lost"))
    shapley = removals.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    return removals.join(shapley, ["part", "filter"]).join(F.broadcast(steps), ["done", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions of the usual text filters, by letter.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: more
    than 2 % capital letters. D: markup or symbol characters.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words, capitals = F.size(words), F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": n_words < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * n_words,
            "C": 100 * capitals > 2 * F.length(text), "D": text.rlike(r"[#$%&*|]")}

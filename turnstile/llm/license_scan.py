"""Licence notices in texts: a trained paragraph classifier, confirmed by the usual wordings.

A multinomial logistic regression on words and word pairs, with an L1 penalty
that keeps few of them, is trained on variants of the usual notices against
ordinary sentences, which form the class ``unknown``. A second, one-feature
regression on held-back variants turns its scores into the probability that the
named family is right. A paragraph counts as a notice if that probability is
high enough and it also shares enough words with a notice of that family.

Every line is judged on its own. Notices are often wrapped, so a line that speaks
of licences is also judged together with the words around it, up to the next blank
lines. Such a passage must share word pairs, not just words, with the notice, as
long passages have many common words by chance.

Edge cases: a null or empty text has no notices; a line that speaks of licences
but fits no family, alone or in its passage, counts as ``n_unknown``; a wrapped
notice counts once for each paragraph and family; rows that share a
``doc_id`` are scanned each; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.license_notices import MENTIONS, NOTICES, SIGNS

UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *NOTICES)
FEATURES = 2 ** 14
LEAST_PROBABILITY = 0.5
# Share of a notice's distinct words, or word pairs, that a paragraph must have.
LEAST_SHARED = 0.6
# Words of the same paragraph that are judged before and after a line; no notice is longer.
AROUND = 40
# What may stand around a notice; each notice and sentence is trained with each of these.
SETTINGS = ("{}", "Note: {}", "{} See the file for details.", "(c) 2024 The Authors. {}", "{} Thank you for reading.",
            "Terms of use. {}", "2019-2023. {}", "{} Contact us with any question.")


def training_rows(spark: SparkSession) -> DataFrame:
    """``paragraph, label, held_back``: every notice and every sentence in every setting."""
    sentences = [(text, FAMILIES.index(family)) for family, texts in NOTICES.items() for text in texts]
    sentences += [(text, 0) for text in MENTIONS]
    sentences += [("", 0)]
    rows = [F.struct(F.lit(setting.format(text)).alias("paragraph"), F.lit(float(label)).alias("label"),
                     F.lit(i % 4 == 3).alias("held_back"))
            for text, label in sentences for i, setting in enumerate(SETTINGS)]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _certainty(probability: Column) -> Column:
    """Log odds that a paragraph is a notice of its best family rather than anything else."""
    best = F.array_max(F.slice(probability, 2, len(FAMILIES)))
    return F.log((best + 1e-9) / (1 - best + 1e-9))


def train(spark: SparkSession) -> tuple[PipelineModel, LogisticRegressionModel]:
    """The family classifier and the calibration of its certainty."""
    rows = training_rows(spark).cache()
    words = RegexTokenizer(inputCol="paragraph", outputCol="words", pattern=r"[^\p{L}\p{N}]+")
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    terms = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    counts = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    classifier = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=60,
                                    standardization=False)
    model = Pipeline(stages=[words, pairs, terms, counts, classifier]).fit(rows.where("NOT held_back"))
    held_back = model.transform(rows.where("held_back")).select(
        array_to_vector(F.array(_certainty(vector_to_array("probability")))).alias("features"),
        ((F.col("label") > 0) & (F.col("prediction") == F.col("label"))).cast("double").alias("label"))
    calibration = LogisticRegression(regParam=0.01).fit(held_back)
    rows.unpersist()
    return model, calibration


def _shared(terms: Column, family: Column, n: int) -> Column:
    """Largest share of the distinct runs of ``n`` words of one of the family's notices that ``terms`` has."""
    def distinct(notice: str) -> Column:
        words = re.findall(r"[^\W_]+", notice.lower())
        runs = dict.fromkeys(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
        return F.array(*map(F.lit, runs))

    def share(notice: str) -> Column:
        return F.size(F.array_intersect(terms, distinct(notice))) / F.size(distinct(notice))

    best = F.lit(0.0)
    for i, name in enumerate(FAMILIES[1:], 1):
        best = F.when(family == i, reduce(F.greatest, [share(text) for text in NOTICES[name]], F.lit(0.0))).otherwise(best)
    return best


def _passages(text: Column) -> Column:
    """Each line that has a sign, alone or with the start of the next: ``block, line, passage``.

    ``line`` is null if the sign is cut by the line's end; ``passage`` is null if
    the line is a paragraph of its own.
    """
    def of_block(block: Column, number: Column) -> Column:
        lines = F.split(block, "\n")

        def of_line(line: Column, i: Column) -> Column:
            following = F.coalesce(F.get(lines, i + 1), F.lit(""))
            before = F.array_join(F.slice(lines, F.greatest(i - AROUND + 1, F.lit(1)), F.least(i, F.lit(AROUND))), " ")
            after = F.array_join(F.slice(lines, i + 2, F.lit(AROUND)), " ")
            passage = F.concat_ws(" ", F.substring_index(before, " ", -AROUND), line, F.substring_index(after, " ", AROUND))
            alone = line.rlike(SIGNS)
            cut = ~alone & ~following.rlike(SIGNS) & F.concat_ws(" ", line, following).rlike(SIGNS)
            return F.when(alone | cut, F.struct(
                number.alias("block"), F.when(alone, line).alias("line"),
                F.when(F.size(lines) > 1, passage).alias("passage")))

        return F.filter(F.transform(lines, of_line), lambda x: x.isNotNull())

    one_space = F.regexp_replace(text, r"[ \t\r\f]+", " ")
    blocks = F.split(one_space, r"\n(?: ?\n)+")
    return F.when(F.regexp_replace(text, r"\s+", " ").rlike(SIGNS), F.flatten(F.transform(blocks, of_block)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, families`` (sorted), ``n_notices``, ``n_unknown``."""
    model, calibration = train(docs.sparkSession)
    slope, intercept = float(calibration.coefficients[0]), float(calibration.intercept)
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row_no"), _passages(F.col("text")).alias("found")) \
        .select("doc_id", "row_no", F.posexplode_outer("found").alias("at", "found"))
    both = F.array(F.struct(F.lit(False).alias("wrapped"), F.col("found.line").alias("paragraph")),
                   F.struct(F.lit(True).alias("wrapped"), F.col("found.passage").alias("paragraph")))
    paragraphs = found.select("doc_id", "row_no", "at", "found.block", F.explode_outer(
        F.filter(both, lambda x: x["paragraph"].isNotNull())).alias("p")) \
        .select("doc_id", "row_no", "at", "block", "p.wrapped", F.coalesce("p.paragraph", F.lit("")).alias("paragraph"))
    judged = model.transform(paragraphs)
    probability = 1 / (1 + F.exp(-(_certainty(vector_to_array("probability")) * slope + intercept)))
    family = F.col("prediction")
    shared = F.when(F.col("wrapped"), _shared(F.col("pairs"), family, 2)).otherwise(_shared(F.col("words"), family, 1))
    is_notice = (family > 0) & (probability >= LEAST_PROBABILITY) & (shared >= LEAST_SHARED)
    name = F.element_at(F.array(*map(F.lit, FAMILIES)), family.cast("int") + 1)
    lines = (
        judged.select("doc_id", "row_no", "at", "block", "wrapped", F.when(is_notice, name).alias("family"))
        .groupBy("row_no", "doc_id", "at", "block")
        .agg(F.max(F.when(~F.col("wrapped"), F.col("family"))).alias("alone"),
             F.max(F.when(F.col("wrapped"), F.col("family"))).alias("around"))
    )
    in_passages = F.collect_set(F.when(F.col("around").isNotNull(), F.struct("block", F.col("around").alias("family"))))
    in_lines = F.collect_set(F.when(F.col("alone").isNotNull(), F.struct("block", F.col("alone").alias("family"))))
    return (
        lines.groupBy("row_no", "doc_id")
        .agg(F.count("alone").alias("n_alone"), in_lines.alias("in_lines"), in_passages.alias("in_passages"),
             F.count(F.when(F.col("block").isNotNull() & F.coalesce("alone", "around").isNull(), 1)).alias("n_unknown"))
        .select("doc_id", F.array_sort(F.array_union("in_lines.family", "in_passages.family")).alias("families"),
                (F.col("n_alone") + F.size(F.array_except("in_passages", "in_lines"))).alias("n_notices"), "n_unknown")
    )

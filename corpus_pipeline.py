"""From raw documents to training tokens: filter, deduplicate, mix and encode.

``run(spark, folder)`` applies the stages to the folder's ``documents`` table.
Each stage takes the session, the documents that the stage before it kept, and
the input folder; its result is written as Parquet and read back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.llm import exact_dedup, jaccard_groups, jobs, mixing, quality_model
from turnstile.llm.frames import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality_model.keep_good(docs, jobs.quality_fit(spark, docs, folder), jobs.LEAST_QUALITY)


def exact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def near(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_groups.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions of the target mix; some appear twice."""
    return mixing.mix_documents(docs, **jobs.MIX, preference=jobs.mix_preference())


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded documents."""
    return jobs.token_digests(docs)


STAGES = [("quality", quality), ("exact", exact), ("near", near), ("mix", mix), ("tokens", tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the last stage's result."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return STAGES[-1][1](spark, docs, folder)

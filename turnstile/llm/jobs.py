"""Corpus jobs: each reads the ``documents`` table of a folder and returns its result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import (
    byte_bpe,
    exact_dedup,
    filter_audit,
    jaccard_groups,
    license_scan,
    line_templates,
    mixing,
    periodic_runs,
    quality_model,
    quality_rules,
    sharding,
    simhash_trees,
    token_store,
)
from turnstile.session import fresh_dir

SHARDS = 40
# Weights of the sources in order, the mix's size as a share of the corpus, and how often a source may repeat.
MIX = {"weights": [3, 1, 2], "total_share": 1.5, "most": 2.0}
# Characters from which a document is fully wanted in the mix, and the preference of the shortest ones.
FULL_LENGTH, LEAST_PREFERENCE = 1000, 0.05
LEAST_QUALITY = 0.3
END_ID = 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_fit(spark: SparkSession, docs: DataFrame, folder: str):
    """Quality model from the folder's labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_model.fit(docs, labels, ~held_out(F.col("doc_id")))


def license_families(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families named in each document."""
    return license_scan.scan_licenses(documents(spark, folder))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token store, read it back, and report position, length and checksum of each."""
    path = fresh_dir(spark, "token-store")
    token_store.write_tokens(documents(spark, folder), path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document by the trained classifier."""
    docs = documents(spark, folder)
    return quality_model.with_score(docs, quality_fit(spark, docs, folder), ["doc_id"]).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Basic counts of each document, its divergence from its language, and whether it is kept."""
    return quality_rules.judge(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return jaccard_groups.near_duplicate_groups(documents(spark, folder))


def mix_preference() -> Column:
    """How much the mix prefers a document: in proportion to its length, up to ``FULL_LENGTH``."""
    length = F.coalesce(F.length("text"), F.lit(0))
    return F.greatest(F.least(length / FULL_LENGTH, F.lit(1.0)), F.lit(LEAST_PREFERENCE))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document by a mix of all sources to target weights."""
    return mixing.mix_report(documents(spark, folder), **MIX, preference=mix_preference())


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(documents(spark, folder))


def token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode each document; number of tokens, and digests of the ids and of the decoded text."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_documents(docs, ranks, decoded=True).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level tokens of each document, checked by decoding them."""
    return token_digests(documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of each group of equal texts stays."""
    return exact_dedup.mark_copies(documents(spark, folder))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document, in shards of nearly equal size."""
    return sharding.assign_shards(documents(spark, folder), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def filter_steps(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order and at every step."""
    failures = filter_audit.text_failures(F.col("text"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    failed = filter_audit.failed_sets(documents(spark, folder), labels, "source", failures)
    return filter_audit.audit_orders(failed, [*failures, "E"])


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of documents with similar ones."""
    return simhash_trees.near_duplicate_groups(documents(spark, folder))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, its most repeated run, and digests of all runs and of the rest."""
    best = periodic_runs.most_repeated(F.col("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs.periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

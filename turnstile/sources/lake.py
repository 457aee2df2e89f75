"""Idempotent landing of raw files in the lake.

The lake is an append-only Parquet table of file versions
(``source, file_name, archive, path, sha256, size_bytes, landed_at, content``)
plus its manifest, which lists the same rows without content. A file is
identified by source and base name; a version is appended only when the name
is new or its content digest differs from the current (latest landed)
version. Nothing is ever deleted or rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from turnstile.sources.registry import winning_files

IDENTITY = ["source", "file_name"]
LANDING_COLUMNS = ["source", "file_name", "archive", "path", "sha256", "change"]


def current_versions(manifest: DataFrame) -> DataFrame:
    """Digests of the latest landed version(s) of every identity, lower-cased."""
    latest = manifest.groupBy(*IDENTITY).agg(F.max("landed_at").alias("_latest"))
    return manifest.join(latest, IDENTITY).where(F.col("landed_at") == F.col("_latest")) \
        .select(*IDENTITY, F.lower("sha256").alias("_current"))


def files_to_land(ingested: DataFrame) -> DataFrame:
    """The winning file of each identity of the readable input, with its digest and content."""
    return winning_files(ingested).withColumn("sha256", F.sha2(F.col("content"), 256))


def landing_plan(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """``files`` judged against the lake: ``change`` is new, changed or unchanged.

    The content stays beside it for the writer; a report that leaves it out never reads it.
    """
    current = current_versions(manifest).groupBy(*IDENTITY).agg(F.collect_set("_current").alias("_digests"))
    change = (F.when(F.col("_digests").isNull(), F.lit("new"))
              .when(F.array_contains("_digests", F.col("sha256")), F.lit("unchanged")).otherwise(F.lit("changed")))
    return files.join(current, IDENTITY, "left").select(*LANDING_COLUMNS[:-1], change.alias("change"), "content")


def append_versions(plan: DataFrame, lake_path: str, run_time: dt.datetime) -> int:
    """Append the new and changed files of ``plan`` to the lake, in one commit.

    The lake table holds the manifest columns and the content, so the manifest
    is always exactly what was landed (see ``lake_manifest``). Unchanged files
    are skipped and nothing is touched; re-running with the same inputs after
    a success appends nothing, since every identity is then unchanged.
    Returns the number of appended versions.
    """
    landed = plan.where(F.col("change") != "unchanged").select(
        *IDENTITY, "archive", "path", "sha256",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.lit(run_time).cast("timestamp").alias("landed_at"),
        "content",
    )
    seen = Observation()
    landed.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append") \
        .partitionBy("source").parquet(lake_path)
    return int(seen.get["rows"])


MANIFEST_COLUMNS = ["source", "file_name", "sha256", "size_bytes", "landed_at"]


def lake_manifest(spark, lake_path: str, given: DataFrame | None = None) -> DataFrame:
    """Manifest of the lake at ``lake_path`` (empty if none yet), plus ``given`` earlier rows."""
    from turnstile.session import path_exists
    schema = "source string, file_name string, sha256 string, size_bytes bigint, landed_at timestamp"
    # With its schema given, a lake whose first landing was cut short reads as empty.
    landed = spark.read.schema(schema).parquet(lake_path).select(*MANIFEST_COLUMNS) if path_exists(spark, lake_path) else None
    if given is None:
        return landed if landed is not None else spark.createDataFrame([], schema)
    return given.select(*MANIFEST_COLUMNS).unionByName(landed) if landed is not None else \
        given.select(*MANIFEST_COLUMNS)


def lake_versions(before: DataFrame, landed: DataFrame) -> DataFrame:
    """Every version in the lake: how often it was there before, whether it landed now, and whether it is current.

    ``before`` and ``landed`` are the manifest rows before a landing and those that it
    appended. A version that landed is its file's current one; without any, the latest is.
    """
    version = [*IDENTITY, F.lower("sha256").alias("sha256")]
    rows = before.select(*version, F.lit(1).alias("was"), F.lit(False).alias("now"), "landed_at") \
        .unionByName(landed.select(*version, F.lit(0).alias("was"), F.lit(True).alias("now"), "landed_at"))
    file = Window.partitionBy(*IDENTITY)
    newest = F.struct("landed_now", F.when(~F.col("landed_now"), F.col("latest")).alias("latest"))
    return rows.groupBy(*IDENTITY, "sha256").agg(
        F.sum("was").alias("landed_before"), F.max("now").alias("landed_now"), F.max("landed_at").alias("latest"),
    ).select(*IDENTITY, "sha256", "landed_before", "landed_now", (newest == F.max(newest).over(file)).alias("is_current"))

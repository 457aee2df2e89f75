"""Source registry and raw-file ingest.

A registry lists where each source's files come from: entries inside archives
(``zip``) or files in a drop folder (``path``). Ingest turns a table of raw
entries into one row per named file with inflated content; entries that cannot
be inflated are kept with status ``rejected`` so the run goes on without them.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions import base_name, glob_regex, strip_gz

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveSource:
    """Entries of archives whose inner path matches ``pattern``."""
    name: str
    pattern: str
    kind: str = "zip"


@dataclass(frozen=True)
class FolderSource:
    """Loose files (no archive) whose full path matches ``pattern``."""
    name: str
    pattern: str
    kind: str = "path"


@dataclass(frozen=True)
class ApiSource:
    """An HTTP endpoint fetched once per run; see ``turnstile.sources.api``."""
    name: str
    url: str
    auth_env_var: str | None = None
    kind: str = "api"


# The club's delivered sources: order exports (archives and a drop folder),
# food-and-drink transactions and shop sales with credit notes.
DEFAULT_REGISTRY = (
    ArchiveSource("orders", "export/sftp/orders/*.json.gz"),
    FolderSource("orders", "/landing/drop/orders/ORDERS_*.json"),
    ArchiveSource("fb_transactions", "export/sftp/fb_transactions.csv"),
    ArchiveSource("boutique_ventes_avoirs", "export/sftp/boutique_ventes_avoirs.csv"),
)

INGEST_COLUMNS = ["source", "archive", "path", "file_name", "content", "status"]


def registry_filter(registry) -> Column:
    """True for raw entries that some file-based registry entry selects."""
    cond = F.lit(False)
    for entry in registry:
        if entry.kind == "zip":
            located = F.col("archive").isNotNull()
        elif entry.kind == "path":
            located = F.col("archive").isNull()
        else:
            log.warning("source %s: type %s is not a file source, skipped", entry.name, entry.kind)
            continue
        cond = cond | ((F.col("source") == F.lit(entry.name)) & located
                       & F.col("path").rlike(glob_regex(entry.pattern)))
    return cond


_INFLATED = T.StructType([
    T.StructField("data", T.BinaryType()),
    T.StructField("ok", T.BooleanType()),
])
# Inflated bytes after which the inflate step hands over what it has, so that a
# task's memory depends on its largest file and not on how many files it gets.
INFLATED_AT_ONCE = 8 << 20


def _make_gunzip():
    """Build the inflate UDF; the function is nested so it ships to Python workers by value.

    Declared non-deterministic so the optimizer never duplicates the Python call
    (a filter on the status would otherwise be pushed below it and re-run it).
    """
    most = INFLATED_AT_ONCE

    def inflate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Inflate gzip bytes; ``ok`` is false when the stream is corrupt or cut short."""
        import gzip
        import zlib

        def piece(data, ok):
            return pa.StructArray.from_arrays([pa.array(data, pa.binary()), pa.array(ok, pa.bool_())], ["data", "ok"])

        for contents in batches:
            data, ok, size = [], [], 0
            for content in contents:
                blob, readable = content.as_py(), True
                if blob is not None:
                    try:
                        blob = gzip.decompress(blob)
                    except (OSError, EOFError, zlib.error):
                        blob, readable = None, False
                data.append(blob)
                ok.append(readable)
                size += len(blob or b"")
                if size >= most:
                    yield piece(data, ok)
                    data, ok, size = [], [], 0
            if data:
                yield piece(data, ok)
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(inflate, _INFLATED).asNondeterministic()


gunzip = _make_gunzip()


def select_entries(raw: DataFrame, registry=DEFAULT_REGISTRY) -> DataFrame:
    """Raw entries that the registry selects, with their file name (base name, ``.gz`` dropped)."""
    return raw.where(registry_filter(registry)).withColumn("file_name", base_name(strip_gz(F.col("path"))))


def inflate(entries: DataFrame) -> DataFrame:
    """``source, archive, path, file_name, content, status``: gzip entries inflated, failures rejected."""
    is_gz = F.lower(F.col("path")).endswith(".gz")
    return (
        entries.withColumn("_inflated", gunzip(F.when(is_gz, F.col("content"))))
        .select(
            "source", "archive", "path", "file_name",
            F.when(is_gz, F.col("_inflated.data")).otherwise(F.col("content")).alias("content"),
            F.when(is_gz & ~F.col("_inflated.ok"), F.lit("rejected")).otherwise(F.lit("ok")).alias("status"),
        )
    )


def ingest_raw_files(raw: DataFrame, registry=DEFAULT_REGISTRY) -> DataFrame:
    """One row per distinct selected raw entry: file name, inflated content, status.

    ``raw`` has ``source, archive, path, modified_at, content``. Exact repeats of
    an entry count once (compared through a content digest, so the bytes are not
    a grouping key). Entries are dealt by ``(source, file_name)`` before the
    inflate step, over as many tasks as their size calls for.
    """
    picked = (
        select_entries(raw, registry)
        .withColumn("_digest", F.sha2(F.col("content"), 256))
        .repartition("source", "file_name")
        .dropDuplicates(["source", "file_name", "archive", "path", "modified_at", "_digest"])
    )
    return inflate(picked)


def ingest_summary(ingested: DataFrame) -> DataFrame:
    """Number of readable files and their total inflated size, as one row."""
    ok = ingested.where(F.col("status") == "ok")
    return ok.agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.coalesce(F.sum(F.octet_length("content")), F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def winning_files(ingested: DataFrame) -> DataFrame:
    """One ok file per (source, file_name): the greatest path, then the greatest archive.

    Null archives rank lowest. Done as an aggregate, so repeated names combine
    before the shuffle.
    """
    ok = ingested.where(F.col("status") == "ok")
    rank = F.struct(F.col("path"), F.col("archive").isNotNull(), F.col("archive"))
    keep = F.struct("archive", "path", "content")
    return (
        ok.groupBy("source", "file_name")
        .agg(F.max_by(keep, rank).alias("_w"))
        .select("source", "file_name", "_w.archive", "_w.path", "_w.content")
    )

"""Upsert sink for streams without a transactional table format.

Every micro-batch writes its changed rows to its own folder ``batch_id=N``,
overwriting that folder only; a replayed batch therefore rewrites, never adds.
The current table is the row from the greatest batch of each key. Readers use
``current``; a compaction job may rewrite the table as one batch at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.sources.parquet import table_locations


def batch_writer(path: str):
    """A ``foreachBatch`` function appending each batch's rows under ``path/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def current(spark: SparkSession, path: str, keys: list[str], columns: list[str], before: int | None = None) -> DataFrame:
    """The latest written version of every key (an aggregate, so hot keys combine map-side).

    With ``before``, only versions of batches with a smaller number count.
    """
    from turnstile.session import path_exists
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    rows = spark.read.parquet(path)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    keep = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id"))
    return rows.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]) \
        .agg(keep.alias("_w")).select("_w.*")


def file_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files of one table in ``folder``.

    The table is a folder of Parquet files, ``<table>.parquet/`` or ``<table>/``,
    into which new files are dropped, or the one file ``<table>.parquet``. The
    schema is taken from the files present when the stream starts.
    """
    from turnstile.session import is_folder, path_exists
    location = next((path for path in table_locations(folder, table) if path_exists(spark, path)), None)
    if location is None:
        raise FileNotFoundError(f"table {table} not found under {folder}")
    reader = spark.readStream.schema(spark.read.parquet(location).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, location):
        return reader.parquet(location)
    # Spark streams folders only: of the one that holds the file, take just this file.
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)

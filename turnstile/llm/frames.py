"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnstile.session import fresh_dir

# Words are runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PACKAGE = Path(__file__).resolve().parents[1]
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1_000
# Largest lookup side, in rows, that is shipped whole to every task.
BROADCAST_ROWS = 100_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a re-read of the table, not a
    second pass over the texts, and every later step sees the same rows.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(rows: DataFrame, side: DataFrame, condition: Column | str, how: str = "left") -> DataFrame:
    """Join a stored, usually small ``side``: broadcast up to ``BROADCAST_ROWS`` rows, shuffled beyond."""
    small = side.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(side) if small else side, condition, how)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


_shipped: set[str] = set()  # applications whose executors have this package


def _ship_package(spark: SparkSession) -> None:
    """Let Spark send this package to its Python workers, which then import it like the driver does."""
    if spark.sparkContext.applicationId in _shipped or not PACKAGE.is_dir():
        return
    archive = f"{tempfile.mkdtemp(prefix='package-')}/{PACKAGE.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(PACKAGE.rglob("*.py")):
            out.write(source, source.relative_to(PACKAGE.parent))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(spark.sparkContext.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` for functions that use modules of this package.

    Rows hold whole texts, so from here on the session sends at most ``BATCH_ROWS`` of them at
    once. A worker gives unused memory back when its task ends.
    """
    spark = df.sparkSession
    _ship_package(spark)
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


TABLE_SCHEMA = "key string, counts binary"


def table_rows(tables: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Tables of counts as rows of ``TABLE_SCHEMA``, compressed."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.RecordBatch.from_arrays([
        pa.array(tables, pa.string()),
        pa.array([pack(t.astype(np.uint64).tobytes()) for t in tables.values()], pa.binary())], ["key", "counts"])


def summed_tables(partial: DataFrame) -> dict[str, np.ndarray]:
    """Sum the tables that tasks made with ``table_rows`` by key; keys and table sizes must be bounded."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, totals = zstandard.ZstdDecompressor().decompress, {}
        for batch in batches:
            for key, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.frombuffer(unpack(counts), np.uint64)
                totals[key] = totals[key] + counts if key in totals else counts
        yield table_rows(totals)

    unpack = zstandard.ZstdDecompressor().decompress
    rows = map_batches(partial.repartition("key"), add, TABLE_SCHEMA).collect()
    return {r["key"]: np.frombuffer(unpack(bytes(r["counts"])), np.uint64) for r in rows}

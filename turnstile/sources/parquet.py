"""Parquet tables that may live in one of several places, as a directory or as one file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.session import path_exists


def table_locations(root: str, name: str) -> list[str]:
    """Where a table called ``name`` may be under ``root``: ``name.parquet`` or ``name/``."""
    root = root.rstrip("/")
    return [f"{root}/{name}.parquet", f"{root}/{name}"]


def read_first(spark: SparkSession, name: str, *roots: str) -> DataFrame:
    """Read ``name`` from the first root that holds it (for example the live warehouse, then a snapshot)."""
    for root in roots:
        for location in table_locations(root, name):
            if path_exists(spark, location):
                return spark.read.parquet(location)
    raise FileNotFoundError(f"table {name} not found under {', '.join(roots)}")

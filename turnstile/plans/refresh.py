"""The daily refresh: ingest, land, stage, warehouse and mart in one run.

Every step writes its tables under the run's output folder, replacing the
previous version of that table (the lake is append-only instead). Steps run
in order; the first failure stops the run and is recorded with the step name.
A stopped run is simply run again: writes overwrite whole tables and landing
skips content already in the lake, so a rerun gives the same tables as one
clean run.
"""

from __future__ import annotations

import datetime as dt
import time
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.operators import keep_latest
from turnstile.plans import audits, revenue, staging
from turnstile.sources import delimited, lake, registry
from turnstile.sources.folder import read_folder
from turnstile.tables import Tables

WAREHOUSE_TABLES = ["dim_match", "dim_customer", "dim_date", "fact_tickets", "fact_concessions",
                    "fact_shop", "fact_charges", "fact_payments"]


def write_table(df: DataFrame, path: str) -> int:
    """Overwrite the Parquet table at ``path`` and return its row count (observed while writing)."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def write_tables(tables: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> dict[str, int]:
    """Write independent tables as concurrent Spark jobs; row count per table.

    The plans are built on the calling thread first, so lazily built shared
    inputs are created once; only the writes run concurrently.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write_table, df, f"{out_dir}/{name}") for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def build_warehouse(tables: Tables, out_dir: str) -> DataFrame:
    """Write the eight warehouse tables and return each one's row count."""
    counts = write_tables({name: getattr(tables, name) for name in WAREHOUSE_TABLES}, out_dir)
    return tables.spark.createDataFrame([(name, counts[name]) for name in WAREHOUSE_TABLES],
                                        "table_name string, row_count bigint")


def stage_exports(tables: Tables, out_dir: str) -> dict[str, int]:
    """Write the ten staged tables of the order exports and the rejects.

    Flat child tables keep each element's array index (``_item``, ``_sub``)
    next to the documented columns, so versions can be chosen again from the
    written tables with the same tie-breaks.
    """
    staged = {
        **{name: tables.staged(name) for name in ("orders", "products", "tickets", "charges", "payments")},
        **{name: tables.reference(name) for name in ("sessions", "venues", "events", "competitions", "teams")},
        "rejected_exports": staging.rejected_documents(tables.parsed),
    }
    return write_tables(staged, out_dir)


def stage_tables(tables: Tables, out_dir: str) -> dict[str, int]:
    """Write the staged tables of the order exports and of the two delimited sources."""
    return stage_exports(tables, out_dir) | write_tables({
        "fb_transactions": delimited.stage_concession_csv(tables.ingested),
        "boutique_ventes_avoirs": delimited.stage_shop_csv(tables.ingested)}, out_dir)


def daily_refresh(spark: SparkSession, data_dir: str, out_dir: str,
                  run_time: dt.datetime | None = None) -> DataFrame:
    """Run every step in order and return the revenue mart as written.

    Writes ``raw_files/`` (inflated entries with their status) and
    ``rejects/``, ``lake/`` (append-only; its manifest is the given one plus
    what it holds), ``staging/``, ``warehouse/``, ``mart/``, ``gold/`` and
    appends one row per step to ``runs/`` (step, status, seconds, error).
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log = []

    def step(name, fn):
        start = time.time()
        try:
            fn()
        except Exception as exc:
            log.append((name, "failed", time.time() - start, str(exc)[:2000], run_time))
            _record(spark, log, out_dir)
            raise RuntimeError(f"daily refresh stopped at step {name}") from exc
        log.append((name, "ok", time.time() - start, None, run_time))

    lake_dir = f"{out_dir}/lake"
    raw_dir = f"{out_dir}/raw_files"
    # Every selected entry is inflated once and written with its status; the
    # later steps read that table (rejects included), which also cuts the lineage.
    def ingest():
        write_table(Tables(spark, data_dir).ingested, raw_dir)
        spark.read.parquet(raw_dir).where(F.col("status") == "rejected").drop("content") \
            .write.mode("overwrite").parquet(f"{out_dir}/rejects/ingest")

    step("ingest", ingest)
    tables = Tables(spark, data_dir, ingested_dir=raw_dir)
    step("land", lambda: lake.append_versions(
        lake.landing_plan(lake.files_to_land(tables.ingested),
                          lake.lake_manifest(spark, lake_dir, tables.raw("lake_manifest"))),
        lake_dir, run_time))
    step("stage", lambda: stage_tables(tables, f"{out_dir}/staging"))
    # From here on the plans start from the written staging tables: the lineage
    # is cut at the staging boundary and no parsed document is kept in memory.
    staged = Tables(spark, data_dir, staging_dir=f"{out_dir}/staging")
    step("warehouse", lambda: build_warehouse(staged, f"{out_dir}/warehouse"))
    step("mart", lambda: write_table(staged.revenue_per_match, f"{out_dir}/mart/revenue_per_match"))
    step("export", lambda: revenue.write_revenue_export(
        revenue.revenue_export(spark.read.parquet(f"{out_dir}/mart/revenue_per_match")), f"{out_dir}/gold/revenue_export"))
    _record(spark, log, out_dir)
    return spark.read.parquet(f"{out_dir}/mart/revenue_per_match")


def folder_refresh(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Revenue per match from nothing but the files of a drop folder, the stands' sales included.

    Writes ``raw_files/`` (inflated, with status), ``rejects/``, ``staging/fb_transactions``
    and ``mart/revenue_per_match``. Files that no source expects are passed over, and
    unreadable ones are set aside.
    """
    write_table(registry.ingest_raw_files(read_folder(spark, root)), f"{out_dir}/raw_files")
    tables = Tables(spark, root, ingested_dir=f"{out_dir}/raw_files")
    write_table(delimited.typed_concessions(delimited.stage_concession_csv(tables.ingested)), f"{out_dir}/staging/fb_transactions")
    tables.given["concession_rows"] = spark.read.parquet(f"{out_dir}/staging/fb_transactions")
    write_table(audits.rejected_inputs(tables.ingested, tables.parsed), f"{out_dir}/rejects")
    write_table(tables.revenue_per_match, f"{out_dir}/mart/revenue_per_match")
    return spark.read.parquet(f"{out_dir}/mart/revenue_per_match")


def latest_tables(parsed: DataFrame) -> dict[str, tuple[DataFrame, str, list[str]]]:
    """The ten staged tables of parsed exports at their latest versions, each with its key and tie-breaks.

    The tie-breaks stay in the tables, so later exports can be merged by the same rules.
    """
    rows = staging.order_rows(parsed)
    flat = {"orders": staging.flatten_orders(rows), "products": staging.flatten_products(rows, with_index=True),
            "tickets": staging.flatten_tickets(rows, with_index=True), "charges": staging.flatten_charges(rows, with_index=True),
            "payments": staging.flatten_payments(rows, with_index=True)}
    found = {f"latest_{name}": (df, *staging.LATEST_RULES[name]) for name, df in flat.items()}
    found |= {f"staged_{name}": (staging.reference_rows(parsed, name), "id", ["_idx"]) for name in schemas.REFERENCE_LISTS}
    return {name: (keep_latest(df, key, earliest_first=ties, keep=df.columns), key, ties) for name, (df, key, ties) in found.items()}


def merge_exports(documents: DataFrame, out_dir: str, staged_dir: str | None = None) -> DataFrame:
    """Merge arriving export documents into the ten staged tables and report what each table gained.

    Reads the tables of ``staged_dir``, if given, and writes the merged ones to
    ``out_dir``; of the exports, only ``documents`` are parsed. A late export replaces no
    row of one with a greater name, so the result is that of a full rebuild. Unreadable
    documents go to ``out_dir/rejected_exports``.
    """
    spark, path = documents.sparkSession, f"{out_dir}/parsed"
    staging.parse_documents(documents).write.parquet(path)
    parsed = spark.read.parquet(path)
    write_table(staging.rejected_documents(parsed), f"{out_dir}/rejected_exports")
    reports = []
    for name, (arriving, key, ties) in latest_tables(parsed).items():
        before = spark.read.parquet(f"{staged_dir}/{name}") if staged_dir else arriving.limit(0)
        merged = keep_latest(before.unionByName(arriving), key, earliest_first=ties, keep=arriving.columns)
        merged.write.parquet(f"{out_dir}/{name}")
        old = before.select(F.col(key).alias("old_key"), F.col("source_file").alias("old_file"))
        both = spark.read.parquet(f"{out_dir}/{name}").select(key, "source_file") \
            .join(old, F.col(key).eqNullSafe(F.col("old_key")), "left")
        was_there = F.col("old_file").isNotNull()
        reports.append(both.agg(
            F.lit(name).alias("table_name"), F.count_if(was_there).alias("rows_before"), F.count_if(~was_there).alias("inserted"),
            F.count_if(F.col("old_file") != F.col("source_file")).alias("replaced"), F.count(F.lit(1)).alias("rows_after")))
    return reduce(DataFrame.unionByName, reports)


def _record(spark: SparkSession, log, out_dir: str) -> None:
    spark.createDataFrame(log, "step string, status string, seconds double, error string, run_time timestamp") \
        .write.mode("append").parquet(f"{out_dir}/runs")

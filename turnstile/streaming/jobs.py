"""Streaming jobs: latest tickets, running concession revenue, continuous landing.

Each ``run_*`` function starts (or resumes) a query over a folder of arriving
Parquet files, runs it until the files present are processed
(``availableNow``), and returns the resulting table as a DataFrame. A stopped
query is resumed by calling the function again with the same checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import lenient_iso_date
from turnstile.operators import small_enough
from turnstile.plans import staging
from turnstile.plans.warehouse import unique_match_by_date
from turnstile.sources import lake
from turnstile.sources.registry import DEFAULT_REGISTRY, inflate, select_entries
from turnstile.streaming.upsert import batch_writer, current, file_stream

TICKET_COLUMNS = ["source_file", "position", "order_id", "order_product_id", "ticket_id", "amount", "session_id"]


def _inflated(raw: DataFrame, registry=DEFAULT_REGISTRY) -> DataFrame:
    """Selected raw entries, inflated; repeats are kept (harmless for the maxima the streams keep)."""
    return inflate(select_entries(raw, registry))


def _parsed_exports(spark: SparkSession, folder: str, checkpoint: str, documents: str,
                    max_files: int | None = None) -> DataFrame:
    """Parse the order exports that have arrived into the table ``documents``; returns a stream over that table.

    Parsing and flattening in one query would make Spark work through the large
    parsing expressions again for every column taken from them.
    """
    raw = file_stream(spark, folder, "export_files", max_files)
    parsed = staging.parse_documents(
        _inflated(raw).where((F.col("status") == "ok") & (F.col("source") == "orders")
                             & F.col("file_name").rlike(staging.EXPORT_NAME))) \
        .select("file_name", "path", "archive", "orders")
    query = (parsed.writeStream.format("parquet").option("path", documents)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    reader = spark.readStream.schema(parsed.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(documents)


def run_latest_tickets(spark: SparkSession, folder: str, checkpoint: str, table: str,
                       max_files: int | None = None) -> DataFrame:
    """Keep the latest version of every ticket as export files stream in.

    Spark's state store holds, per (ticket, export name), the version from the
    file with the greatest path (then the lowest position), and per export name
    the winning file itself. The current table keeps only versions from each
    name's winning file, then the greatest name per ticket. So the result equals
    the batch rule whatever the arrival order, including a resent file that
    drops a ticket; repeated entries change nothing, as a maximum ignores
    repeats.

    A first stream parses each export once and appends it to ``<table>-documents``;
    the second one takes the tickets from there. Each has its own checkpoint.
    """
    docs = _parsed_exports(spark, folder, f"{checkpoint}/documents", f"{table}-documents", max_files)
    files = docs.select(F.lit("file").alias("kind"), F.lit(None).cast("bigint").alias("ticket_id"),
                        F.col("file_name").alias("source_file"), "path", "archive",
                        F.lit(0).cast("bigint").alias("position"), F.lit(0).alias("_item"), F.lit(0).alias("_sub"),
                        *[F.lit(None).cast(t).alias(c) for c, t in
                          [("order_id", "bigint"), ("order_product_id", "bigint"), ("amount", "decimal(18,2)"),
                           ("session_id", "bigint")]])
    orders = docs.select(F.col("file_name").alias("source_file"), "path", "archive",
                         F.posexplode("orders").alias("position", "o"))
    products = orders.select("source_file", "path", "archive", F.col("position").cast("bigint").alias("position"),
                             F.col("o.order_id").alias("order_id"),
                             F.posexplode("o.products").alias("_item", "p"))
    tickets = products.select("*", F.col("p.order_product_id").alias("order_product_id"),
                              F.posexplode("p.tickets").alias("_sub", "t")).select(
        F.lit("ticket").alias("kind"), F.col("t.ticket_id").alias("ticket_id"), "source_file", "path", "archive",
        "position", "_item", "_sub", "order_id", "order_product_id",
        F.col("t.amount").alias("amount"), F.col("t.session_id").alias("session_id"))
    rank = F.struct(F.col("path"), F.col("archive").isNotNull(), F.col("archive"),
                    -F.col("position"), -F.col("_item"), -F.col("_sub"))
    version = F.struct("path", "archive", "position", "_item", "_sub", "order_id", "order_product_id",
                       "amount", "session_id")
    best = files.unionByName(tickets).groupBy("kind", "ticket_id", "source_file") \
        .agg(F.max_by(version, rank).alias("_v")).select("kind", "ticket_id", "source_file", "_v.*")
    query = (best.writeStream.outputMode("update").foreachBatch(batch_writer(table))
             .option("checkpointLocation", f"{checkpoint}/tickets").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_latest_tickets(spark, table)


def current_latest_tickets(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of every ticket from the stream's upsert table."""
    cols = ["kind", "ticket_id", "source_file", "path", "archive", "position", "_item", "_sub", "order_id",
            "order_product_id", "amount", "session_id"]
    state = current(spark, table, ["kind", "ticket_id", "source_file"], cols)
    winners = state.where(F.col("kind") == "file").select(
        "source_file", F.col("path").alias("_wpath"), F.col("archive").alias("_warchive"))
    versions = state.where(F.col("kind") == "ticket").join(winners, "source_file") \
        .where((F.col("path") == F.col("_wpath")) & F.col("archive").eqNullSafe(F.col("_warchive")))
    rank = F.struct("source_file", -F.col("position"), -F.col("_item"), -F.col("_sub"))
    return versions.groupBy("ticket_id").agg(
        F.max_by(F.struct(*[c for c in TICKET_COLUMNS if c != "ticket_id"]), rank).alias("_w")) \
        .select(*[F.col("ticket_id") if c == "ticket_id" else F.col(f"_w.{c}") for c in TICKET_COLUMNS])


def run_concession_revenue(spark: SparkSession, folder: str, matches: DataFrame, checkpoint: str, table: str,
                           max_files: int | None = None) -> DataFrame:
    """Running transactions and revenue per match as concession rows stream in.

    ``matches`` is the match dimension, a fixed lookup joined to each
    micro-batch; rows whose date has no single match are dropped.
    """
    rows = file_stream(spark, folder, "concession_rows", max_files)
    by_date = unique_match_by_date(matches)
    if small_enough(by_date):
        by_date = F.broadcast(by_date)
    attached = rows.select(lenient_iso_date("date_match").alias("match_date"), "montant").join(by_date, "match_date")
    running = attached.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.coalesce(F.sum("montant"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("concession_revenue"))
    query = (running.writeStream.outputMode("update").foreachBatch(batch_writer(table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return current(spark, table, ["session_id"], ["session_id", "transactions", "concession_revenue"])


def run_land_exports(spark: SparkSession, folder: str, manifest: DataFrame, work: str,
                     run_time: dt.datetime | None = None, max_files: int | None = None) -> DataFrame:
    """Land export files continuously; the result equals a batch landing of everything received.

    Per micro-batch: inflate, choose the best file per (source, file_name)
    among the batch and the winners so far (kept in ``work/winners``), land the
    new winners whose (identity, digest) the lake does not hold yet, and judge
    new/changed/unchanged against ``manifest`` as it stood before the stream
    began. Replays are idempotent: winners are rewritten per batch and landing
    skips pairs already present.
    """
    raw = file_stream(spark, folder, "export_files", max_files)
    winners_path, lake_path = f"{work}/winners", f"{work}/lake"
    stamp = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    before = lake.current_versions(manifest)

    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Written once for the batch: read for the winners and again for the content to land.
        inflated, winners = f"{work}/inflated/batch_id={batch_id}", f"{winners_path}/batch_id={batch_id}"
        _inflated(batch).where(F.col("status") == "ok").withColumn("sha256", F.sha2("content", 256)) \
            .write.mode("overwrite").parquet(inflated)
        ok = session.read.parquet(inflated)
        rank = F.struct(F.col("path"), F.col("archive").isNotNull(), F.col("archive"))
        fresh = ok.groupBy("source", "file_name").agg(
            F.max_by(F.struct("archive", "path", "sha256"), rank).alias("_w")) \
            .select("source", "file_name", "_w.archive", "_w.path", "_w.sha256")
        if batch_id:
            # Of earlier batches only: a repeated batch replaces what it wrote when it was cut short.
            known = current(session, winners_path, ["source", "file_name"],
                            ["source", "file_name", "archive", "path", "sha256"], before=batch_id)
            pool = known.unionByName(fresh)
        else:
            pool = fresh
        best = pool.groupBy("source", "file_name").agg(
            F.max_by(F.struct("archive", "path", "sha256"), rank).alias("_w")) \
            .select("source", "file_name", "_w.archive", "_w.path", "_w.sha256")
        cols = ["source", "file_name", "archive", "path", "sha256"]
        same = [best[c].eqNullSafe(fresh[c]) for c in cols]
        best.join(fresh, same, "left_semi").write.mode("overwrite").parquet(winners)
        changed = session.read.parquet(winners)
        landed = lake.lake_manifest(session, lake_path, manifest) \
            .select("source", "file_name", F.lower("sha256").alias("sha256"))
        content = ok.select("source", "file_name", F.col("archive").alias("_archive"), "path", "content")
        to_land = changed.join(landed, ["source", "file_name", "sha256"], "left_anti") \
            .join(content, ["source", "file_name", "path"]) \
            .where(F.col("archive").eqNullSafe(F.col("_archive"))) \
            .dropDuplicates(["source", "file_name", "sha256"]) \
            .select("source", "file_name", "archive", "path", "sha256", "content")
        lake.append_versions(to_land.withColumn("change", F.lit("new")), lake_path, stamp)

    query = (raw.writeStream.foreachBatch(land).option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    winners = current(spark, winners_path, ["source", "file_name"], ["source", "file_name", "archive", "path", "sha256"])
    judged = winners.join(before, ["source", "file_name"], "left").groupBy(
        "source", "file_name", "archive", "path", "sha256").agg(
        F.count("_current").alias("_versions"), F.max(F.col("_current") == F.col("sha256")).alias("_same"))
    change = (F.when(F.col("_versions") == 0, F.lit("new"))
              .when(F.col("_same"), F.lit("unchanged")).otherwise(F.lit("changed")))
    return judged.select("source", "file_name", "archive", "path", "sha256", change.alias("change"))

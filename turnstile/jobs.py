"""Jobs over one input folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each builds its own
``Tables`` over the folder's raw Parquet tables and returns a lazy plan; the
builders they call live in ``turnstile.plans`` and take DataFrames.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans import audits, briefs, integrity, model, refresh, restatements, revenue, staging, warehouse
from turnstile.session import fresh_dir, work_dir
from turnstile.sources import api, delimited, lake, registry
from turnstile.streaming import jobs as streams
from turnstile.tables import Tables


def _output_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder of one job's written result, the same in every run over ``data_dir``."""
    return f"{work_dir(spark)}/{name}-{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def _saved(table: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Write a job's table to its own folder, replacing that of an earlier run, and read it back."""
    path = _output_dir(table.sparkSession, name, data_dir)
    refresh.write_table(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


# ingest and staging
def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry scan of archive entries and drop files, gzip inflated, unreadable ones flagged."""
    files = Tables(spark, data_dir).ingested.select(*registry.INGEST_COLUMNS)
    _saved(files.where(F.col("status") == "rejected").drop("content"), "rejected_files", data_dir)
    return files


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and total inflated size of the readable ingested files."""
    return registry.ingest_summary(Tables(spark, data_dir).ingested)


def stage_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten staged tables and the rejects; status (ok, salvaged, rejected) and order count of every export."""
    t = Tables(spark, data_dir)
    refresh.stage_exports(t, _output_dir(spark, "staging", data_dir))
    return staging.export_status(t.parsed)


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported order as one 35-column row."""
    return staging.flatten_orders(Tables(spark, data_dir).order_rows)


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported product with its parent order id."""
    return staging.flatten_products(Tables(spark, data_dir).order_rows)


def flatten_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported ticket with both parent keys and its seat."""
    return staging.flatten_tickets(Tables(spark, data_dir).order_rows)


def flatten_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported delivery charge."""
    return staging.flatten_charges(Tables(spark, data_dir).order_rows)


def flatten_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported payment attempt."""
    return staging.flatten_payments(Tables(spark, data_dir).order_rows)


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each order."""
    return Tables(spark, data_dir).latest_orders


def latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each order product."""
    return Tables(spark, data_dir).latest_products


def latest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each ticket."""
    return Tables(spark, data_dir).latest_tickets


def latest_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each delivery charge."""
    return Tables(spark, data_dir).latest_charges


def latest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each payment attempt."""
    return Tables(spark, data_dir).latest_payments


def staged_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each match session of the side-loaded reference data."""
    return _saved(Tables(spark, data_dir).reference("sessions"), "staged_sessions", data_dir)


def staged_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each venue."""
    return _saved(Tables(spark, data_dir).reference("venues"), "staged_venues", data_dir)


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each season event."""
    return _saved(Tables(spark, data_dir).reference("events"), "staged_events", data_dir)


def staged_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each competition."""
    return _saved(Tables(spark, data_dir).reference("competitions"), "staged_competitions", data_dir)


def staged_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each team."""
    return _saved(Tables(spark, data_dir).reference("teams"), "staged_teams", data_dir)


# warehouse
def dim_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match dimension."""
    return _saved(Tables(spark, data_dir).dim_match, "dim_match", data_dir)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed customer dimension over orders, concessions and the shop."""
    return _saved(Tables(spark, data_dir).dim_customer, "dim_customer", data_dir)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension of the 2025-2026 seasons."""
    return Tables(spark, data_dir).dim_date


def fact_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live tickets with the buyer's key."""
    return _saved(Tables(spark, data_dir).fact_tickets, "fact_tickets", data_dir)


def fact_concessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food-and-drink transactions attached to a match by date."""
    return _saved(Tables(spark, data_dir).fact_concessions, "fact_concessions", data_dir)


def fact_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop lines, attributed to a match when the buyer saw exactly one."""
    return _saved(Tables(spark, data_dir).fact_shop, "fact_shop", data_dir)


def fact_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery charges at order level."""
    return _saved(Tables(spark, data_dir).fact_charges, "fact_charges", data_dir)


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful payments."""
    return _saved(Tables(spark, data_dir).fact_payments, "fact_payments", data_dir)


# revenue analytics
def revenue_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue mart: one row per match."""
    return _saved(Tables(spark, data_dir).revenue_per_match, "revenue_per_match", data_dir)


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI summary of the home competitions over the 2025-2026 season."""
    return revenue.revenue_kpis(Tables(spark, data_dir).revenue_per_match)


def match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-match training history of the revenue model."""
    return _saved(Tables(spark, data_dir).match_history, "match_history", data_dir)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meetings and last meeting per opponent."""
    return Tables(spark, data_dir).head_to_head


def revenue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold export rows of revenue per match, chronological; also written as CSV in the work folder."""
    rows = revenue.revenue_export(Tables(spark, data_dir).revenue_per_match)
    revenue.write_revenue_export(rows, _output_dir(spark, "gold-export", data_dir))
    return rows


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter value domains of the mart."""
    return revenue.value_domains(Tables(spark, data_dir).revenue_per_match)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue over the calendar."""
    t = Tables(spark, data_dir)
    return revenue.revenue_by_month(t.revenue_per_match, t.dim_date)


def concession_family_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concession sales per match and product family."""
    t = Tables(spark, data_dir)
    return revenue.concession_family_mix(t.fact_concessions, t.dim_match)


def ticket_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live tickets and revenue per match and seat category."""
    t = Tables(spark, data_dir)
    return revenue.ticket_revenue_by_category(t.fact_tickets, t.dim_match)


def shop_attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop sales per attributed match plus the unattributed row."""
    return revenue.shop_attribution_summary(Tables(spark, data_dir).fact_shop)


def customer_spend_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend of each conformed customer across the three sources."""
    t = Tables(spark, data_dir)
    return revenue.customer_spend(t.dim_customer, t.fact_tickets, t.fact_concessions, t.fact_shop)


def customer_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct matches per ticket buyer."""
    return warehouse.customer_matches(Tables(spark, data_dir).fact_tickets)


def returning_buyers_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning buyers of each match."""
    t = Tables(spark, data_dir)
    return revenue.returning_buyers(t.fact_tickets, t.dim_match)


def concession_date_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check of the date-based match lookup of concessions."""
    t = Tables(spark, data_dir)
    return revenue.concession_date_mapping(t.fact_concessions, t.dim_match)


def revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per competition, venue, weekday and month, and what each factor explains of the variance."""
    return revenue.revenue_drivers(Tables(spark, data_dir).match_history)


def concession_uptake_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ticket buyers of each match also buy food and drink there, and what they spend."""
    t = Tables(spark, data_dir)
    return revenue.concession_uptake(t.fact_tickets, t.fact_concessions, t.dim_match)


def ticket_revenue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger of the exports that changed a match's ticket revenue."""
    t = Tables(spark, data_dir)
    return restatements.ticket_revenue_changes(t.staged("tickets"), t.staged("products"))


def ticket_sales_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live tickets by days before the match, with the running total."""
    t = Tables(spark, data_dir)
    return revenue.ticket_sales_pace(t.fact_tickets, t.dim_match)


def approx_distinct_buyers_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per match."""
    t = Tables(spark, data_dir)
    return revenue.approx_distinct_buyers(t.fact_tickets, t.dim_match)


def approx_ticket_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of ticket prices per match."""
    t = Tables(spark, data_dir)
    return revenue.approx_amount_quantiles(t.fact_tickets, t.dim_match)


# delimited sources, landing, HTTP snapshots, rejects
def stage_concession_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food-and-drink CSV files split into staged text records."""
    return _saved(delimited.stage_concession_csv(Tables(spark, data_dir).ingested), "stage_concession_csv", data_dir)


def stage_shop_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop CSV files split into staged text records."""
    return _saved(delimited.stage_shop_csv(Tables(spark, data_dir).ingested), "stage_shop_csv", data_dir)


def typed_concession_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food-and-drink CSV records with typed quantity and amounts, written as a table."""
    return _saved(delimited.typed_concessions(stage_concession_csv(spark, data_dir)), "typed_concession_csv", data_dir)


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new and changed files in the folder's lake; each file's change against the folder's manifest.

    Files are inflated once, into a table that both the lake and the report are
    made from. Files that an earlier run has landed are not landed again.
    """
    return _land(spark, data_dir)[0]


def _land(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The landing report of ``land_raw_files`` and the lake's folder."""
    t = Tables(spark, data_dir)
    given, lake_dir, found = t.raw("lake_manifest"), _output_dir(spark, "lake", data_dir), fresh_dir(spark, "to-land")
    lake.files_to_land(t.ingested).write.parquet(found)
    files = spark.read.parquet(found)
    lake.append_versions(lake.landing_plan(files, lake.lake_manifest(spark, lake_dir, given)), lake_dir,
                         dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return lake.landing_plan(files, given).select(*lake.LANDING_COLUMNS), lake_dir


def lake_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file version of the lake after a landing, read back from it: landed before, landed now, current."""
    report, lake_dir = _land(spark, data_dir)
    due = report.where(F.col("change") != "unchanged").select(*lake.IDENTITY, "sha256")
    landed = lake.lake_manifest(spark, lake_dir).join(due, [*lake.IDENTITY, "sha256"], "left_semi")
    return lake.lake_versions(Tables(spark, data_dir).raw("lake_manifest"), landed)


def snapshot_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful HTTP snapshots, named by source and request time."""
    return api.snapshot_files(Tables(spark, data_dir).raw("api_responses"))


def rejected_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input that could not be used, with the stage and reason."""
    t = Tables(spark, data_dir)
    return _saved(audits.rejected_inputs(t.ingested, t.parsed), "rejected_inputs", data_dir)


# audits
def reexported_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders exported in several files, and whether they changed."""
    return audits.reexported_orders(staging.flatten_orders(Tables(spark, data_dir).order_rows))


def cancelled_payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled payment attempts per order and whether they were retried."""
    return audits.cancelled_payment_audit(Tables(spark, data_dir).latest_payments)


def customer_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys mapped to several ticketing customer ids."""
    return audits.customer_id_conflicts(Tables(spark, data_dir).latest_orders)


def double_sold_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats that count twice in a match's ticket revenue."""
    t = Tables(spark, data_dir)
    tickets = t.latest_columns("tickets", ["order_id", "order_product_id", "session_id", "seat_id", "amount", "source_file"])
    live = warehouse.live_tickets(tickets, t.latest_columns("products", ["is_cancelled"]))
    return integrity.double_sold_seats(live, t.latest_columns("orders", ["source_file"]), t.dim_match)


def order_payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products plus charges against successful payments, per order."""
    t = Tables(spark, data_dir)
    products = t.latest_columns("products", ["order_id", "amount_inc_tax", "is_cancelled"])
    return audits.order_payment_balance(t.order_heads, products, t.fact_charges, t.fact_payments)


def related_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders linked by related-order references, grouped into connected chains."""
    work_dir(spark)
    return audits.related_order_groups(Tables(spark, data_dir).latest_orders)


# warehouse writers
def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight warehouse tables, replacing those of an earlier run over the folder; row counts."""
    return refresh.build_warehouse(Tables(spark, data_dir), _output_dir(spark, "warehouse", data_dir))


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then count its fact rows that link to no match, customer or day."""
    out = _output_dir(spark, "warehouse", data_dir)
    refresh.build_warehouse(Tables(spark, data_dir), out)
    return integrity.warehouse_integrity({name: spark.read.parquet(f"{out}/{name}") for name in refresh.WAREHOUSE_TABLES})


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full daily run into a folder of the work folder kept per input folder; the mart rows."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return refresh.daily_refresh(spark, data_dir, f"{work_dir(spark)}/daily-{key}")


# revenue model
def _training(spark: SparkSession, data_dir: str, tables: Tables | None = None):
    """The model's training rows, checkpointed: one row per match, read by many small model steps."""
    work_dir(spark)
    return model.training_rows((tables or Tables(spark, data_dir)).match_history).checkpoint()


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form design matrix of the revenue model."""
    return model.design_matrix(_training(spark, data_dir))


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients at penalty 1.0."""
    return model.ridge_fit(_training(spark, data_dir), 1.0)


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out error per penalty of the grid, and the chosen penalty."""
    return model.penalty_search(_training(spark, data_dir))


def train_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate and save the model in a fresh folder of the work folder; its coefficients."""
    t = Tables(spark, data_dir)
    out = fresh_dir(spark, "model")
    model.save_model(_training(spark, data_dir, t), t.match_history, out)
    return spark.read.parquet(f"{out}/coefficients")


def nested_loo_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested leave-one-out predictions of every training match."""
    return _saved(model.nested_loo_predictions(_training(spark, data_dir)), "nested_loo_predictions", data_dir)


def validate_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, R² and relative MAE of the nested leave-one-out predictions."""
    return _saved(model.validation_metrics(model.nested_loo_predictions(_training(spark, data_dir))), "validate_revenue_model", data_dir)


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted revenue of every fixture scenario."""
    trained = model.train(_training(spark, data_dir))
    scenarios = Tables(spark, data_dir).raw("scenarios")
    return model.score(scenarios, trained.coefficients).select("scenario_id", "predicted_revenue")


def _forecasts(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    rows = _training(spark, data_dir, t)
    trained = model.train(rows)
    mae = model.validation_metrics(model.nested_loo_predictions(rows)).first()["mae"]
    out = model.forecast_vs_last_meeting(t.raw("scenarios"), t.head_to_head, trained.coefficients, mae)
    return out, rows


def forecast_vs_last_meeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario forecast against the last meeting with its opponent."""
    return _forecasts(spark, data_dir)[0]


def revenue_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """French text summaries of the season KPIs and of every forecast scenario."""
    t = Tables(spark, data_dir)
    kpis = revenue.revenue_kpis(t.revenue_per_match)
    first, last = revenue.DEFAULT_SEASON
    forecasts, rows = _forecasts(spark, data_dir)
    return briefs.kpi_briefs(kpis, first, last, revenue.DEFAULT_COMPETITIONS) \
        .unionByName(briefs.forecast_briefs(forecasts, rows.count()))


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario's forecast figures as display text."""
    t = Tables(spark, data_dir)
    rows = _training(spark, data_dir, t)
    mae = model.validation_metrics(model.nested_loo_predictions(rows)).first()["mae"]
    return model.forecast_report(
        model.forecast_vs_last_meeting(t.raw("scenarios"), t.head_to_head, model.train(rows).coefficients, mae), mae)


# Last day of the season whose matches the season forecast learns from.
SEASON_END = dt.date(2026, 6, 30)


def forecast_next_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue forecast of every match after the finished season."""
    work_dir(spark)
    return model.forecast_season(Tables(spark, data_dir).match_history.checkpoint(), SEASON_END)


# streams
# Files taken per micro-batch, so a backlog is worked through in bounded batches.
STREAM_FILES_PER_BATCH = 64
# Layout version of each stream's state; a new layout gets a new checkpoint folder,
# since a checkpoint cannot be resumed by a query with a different state schema.
STREAM_LAYOUT = {"latest_tickets": 3, "concession_revenue": 1, "land_exports": 1}


def _stream_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """A stable folder per stream, state layout and input folder, so a rerun resumes from its checkpoint."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/streams/{name}-v{STREAM_LAYOUT[name]}-{key}"


def stream_latest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ticket versions kept by a resumable stream over the export files."""
    base = _stream_dir(spark, "latest_tickets", data_dir)
    return streams.run_latest_tickets(spark, data_dir, f"{base}/checkpoint", f"{base}/tickets",
                                      max_files=STREAM_FILES_PER_BATCH)


def stream_concession_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running concession revenue per match kept by a resumable stream."""
    base = _stream_dir(spark, "concession_revenue", data_dir)
    matches = Tables(spark, data_dir).dim_match
    return streams.run_concession_revenue(spark, data_dir, matches, f"{base}/checkpoint", f"{base}/revenue",
                                          max_files=STREAM_FILES_PER_BATCH)


def stream_land_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous, resumable landing of the export files against the folder's manifest."""
    base = _stream_dir(spark, "land_exports", data_dir)
    return streams.run_land_exports(spark, data_dir, Tables(spark, data_dir).raw("lake_manifest"), base,
                                    max_files=STREAM_FILES_PER_BATCH)


def skipped_api_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTTP endpoints whose answer was not kept, with the reason (missing token, no answer, HTTP error)."""
    return api.skipped_snapshots(Tables(spark, data_dir).raw("api_responses"))


def opponent_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponents met, in French alphabetical order with their rank, as a selection list shows them."""
    return revenue.sorted_labels(Tables(spark, data_dir).match_history, "opponent", "fr")

"""Lazily built, shared DataFrames of one daily input folder.

A folder holds the raw tables as Parquet (``export_files``, ``concession_rows``,
``shop_rows``, ``lake_manifest``, ``api_responses``, ``scenarios``). ``Tables``
builds every staged, warehouse and mart DataFrame from them on first use and
keeps each one, so that one job parses each export document once even when it
derives several tables from it: the parsed documents are written to a new folder
of the work folder, and the ten staged tables read the columns they need from
there. Nothing stays cached in the session, so a later job sees replaced input.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import keep_latest
from turnstile.plans import revenue, staging, warehouse
from turnstile.session import fresh_dir
from turnstile.sources import registry
from turnstile.sources.parquet import read_first


class Tables:
    """Staged, warehouse and mart tables of the raw tables in ``data_dir``.

    With ``staging_dir`` the staged tables are read from that folder (as the
    daily refresh writes them) instead of being derived from the exports, so
    the warehouse plan starts from Parquet and nothing large is cached; with
    ``ingested_dir`` the ingested raw files are read from a written table
    instead of being inflated again. ``given`` tables stand in for those of the folder.
    """

    def __init__(self, spark: SparkSession, data_dir: str, staging_dir: str | None = None,
                 ingested_dir: str | None = None, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.staging_dir = staging_dir.rstrip("/") if staging_dir else None
        self.ingested_dir = ingested_dir.rstrip("/") if ingested_dir else None
        self.given = given or {}

    def raw(self, name: str) -> DataFrame:
        """A raw input table of the folder (``name.parquet`` or a folder ``name/``)."""
        return self.given[name] if name in self.given else read_first(self.spark, name, self.data_dir)

    # ingest and staging
    @cached_property
    def ingested(self) -> DataFrame:
        if self.ingested_dir:
            return self.spark.read.parquet(self.ingested_dir)
        return registry.ingest_raw_files(self.raw("export_files"))

    @cached_property
    def parsed(self) -> DataFrame:
        path = fresh_dir(self.spark, "parsed-exports")
        staging.parse_documents(staging.order_documents(self.ingested)).write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def order_rows(self) -> DataFrame:
        return staging.order_rows(self.parsed)

    def staged(self, name: str) -> DataFrame:
        """A staged flat table (orders, products, tickets, charges, payments) with element indices."""
        if self.staging_dir:
            return self.spark.read.parquet(f"{self.staging_dir}/{name}")
        flatten = {"orders": staging.flatten_orders, "products": staging.flatten_products,
                   "tickets": staging.flatten_tickets, "charges": staging.flatten_charges,
                   "payments": staging.flatten_payments}[name]
        return flatten(self.order_rows) if name == "orders" else flatten(self.order_rows, with_index=True)

    @cached_property
    def latest_orders(self) -> DataFrame:
        return staging.keep_latest_rows(self.staged("orders"), "orders")

    @cached_property
    def latest_products(self) -> DataFrame:
        return staging.keep_latest_rows(self.staged("products"), "products")

    @cached_property
    def latest_tickets(self) -> DataFrame:
        return staging.keep_latest_rows(self.staged("tickets"), "tickets")

    @cached_property
    def latest_charges(self) -> DataFrame:
        return staging.keep_latest_rows(self.staged("charges"), "charges")

    @cached_property
    def latest_payments(self) -> DataFrame:
        return staging.keep_latest_rows(self.staged("payments"), "payments")

    def latest_columns(self, table: str, columns: list[str]) -> DataFrame:
        """Latest version per key of a staged table, carrying only ``columns`` through the shuffle."""
        key, ties = staging.LATEST_RULES[table]
        needed = list(dict.fromkeys([key, *columns, "source_file", *ties]))
        return keep_latest(self.staged(table).select(*needed), key, earliest_first=ties,
                           keep=list(dict.fromkeys([key, *columns])))

    @cached_property
    def order_heads(self) -> DataFrame:
        """Latest orders reduced to what the facts and the customer dimension read."""
        return self.latest_columns("orders", ["ext_id", "customer_id", "creation_date"])

    def reference(self, name: str) -> DataFrame:
        if self.staging_dir:
            return self.spark.read.parquet(f"{self.staging_dir}/{name}")
        return staging.reference_table(self.parsed, name)

    # warehouse
    @cached_property
    def dim_match(self) -> DataFrame:
        return warehouse.dim_match(self.reference("sessions"), self.reference("venues"),
                                              self.reference("competitions"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return warehouse.dim_customer(self.order_heads, self.raw("concession_rows"), self.raw("shop_rows"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date(self.spark)

    @cached_property
    def fact_tickets(self) -> DataFrame:
        tickets = self.latest_columns("tickets", ["order_id", "order_product_id", "session_id", "category_id",
                                                  "amount", "creation_date"])
        products = self.latest_columns("products", ["is_cancelled"])
        return warehouse.fact_tickets(tickets, products, self.order_heads)

    @cached_property
    def fact_concessions(self) -> DataFrame:
        return warehouse.fact_concessions(self.raw("concession_rows"), self.dim_match)

    @cached_property
    def fact_shop(self) -> DataFrame:
        return warehouse.fact_shop(self.raw("shop_rows"), self.fact_tickets)

    @cached_property
    def fact_charges(self) -> DataFrame:
        return warehouse.fact_charges(self.latest_charges, self.order_heads)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return warehouse.fact_payments(self.latest_payments, self.order_heads)

    # marts
    @cached_property
    def revenue_per_match(self) -> DataFrame:
        # One row per match: small whatever the data size, and read by most reports.
        return revenue.revenue_per_match(self.dim_match, self.fact_tickets, self.fact_concessions)

    @cached_property
    def match_history(self) -> DataFrame:
        return revenue.match_history(self.revenue_per_match)

    @cached_property
    def head_to_head(self) -> DataFrame:
        return revenue.head_to_head(self.match_history)

"""Star schema: three dimensions and five facts, built from staged tables.

Builders take DataFrames, not paths, so the same code serves files, fixtures
and tests. Dimensions are joined with a size-checked broadcast; facts are
never filtered by a status other than the documented cancellation flags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import (
    date_prefix, decimal_comma, iso_instant, lenient_iso_date, multi_format_date,
)
from turnstile.operators import lookup_join

MONEY = "decimal(18,2)"


def dim_match(sessions: DataFrame, venues: DataFrame, competitions: DataFrame) -> DataFrame:
    """Each staged session with its date, venue, capacity and competition; nothing filtered."""
    venue = venues.select(F.col("id").alias("venue_id"), F.col("name").alias("venue_name"),
                          F.col("capacity").alias("venue_capacity"))
    competition = competitions.select(F.col("id").alias("competition_id"),
                                      F.col("name").alias("competition_name"))
    base = sessions.select(
        F.col("id").alias("session_id"), "name", "label",
        date_prefix("start_at").alias("match_date"),
        iso_instant(F.col("start_at")).alias("start_at"),
        iso_instant(F.col("end_at")).alias("end_at"),
        "is_away", "venue_id", "competition_id",
    )
    joined = lookup_join(lookup_join(base, venue, "venue_id", spread_by="session_id"), competition,
                         "competition_id", spread_by="session_id")
    return joined.select("session_id", "name", "label", "match_date", "start_at", "end_at", "is_away",
                         "venue_id", "venue_name", "venue_capacity", "competition_id", "competition_name")


def customer_keys(orders: DataFrame, concessions: DataFrame, shop: DataFrame) -> DataFrame:
    """(ext_id, customer_id) pairs from all three sources; only orders carry a customer id."""
    def usable(c):
        return F.col(c).isNotNull() & (F.col(c) != "")
    return (
        orders.where(usable("ext_id")).select("ext_id", "customer_id")
        .unionByName(concessions.where(usable("ext_id"))
                     .select("ext_id", F.lit(None).cast("bigint").alias("customer_id")))
        .unionByName(shop.where(usable("vente_client"))
                     .select(F.col("vente_client").alias("ext_id"),
                             F.lit(None).cast("bigint").alias("customer_id")))
    )


def dim_customer(orders: DataFrame, concessions: DataFrame, shop: DataFrame) -> DataFrame:
    """One row per customer key seen anywhere, with the smallest ticketing customer id."""
    return customer_keys(orders, concessions, shop).groupBy("ext_id") \
        .agg(F.min("customer_id").alias("customer_id"))


def dim_date(spark: SparkSession, first: dt.date = dt.date(2025, 7, 1),
             last: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Calendar of every day from ``first`` to ``last`` inclusive (day_of_week: Sunday = 1)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.dayofmonth("date").alias("day"),
        F.dayofweek("date").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )


def live_tickets(tickets: DataFrame, products: DataFrame) -> DataFrame:
    """Those of the latest tickets whose product's latest version is known not to be cancelled."""
    live = products.where(F.col("is_cancelled") == F.lit(False)).select("order_product_id")
    return tickets.join(live, "order_product_id", "left_semi")


def fact_tickets(tickets: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Latest tickets of live products, with the buyer's key.

    Versions are chosen before the cancellation filter, so a product cancelled
    in a later export drops its tickets; a null flag counts as not live.
    """
    buyers = orders.where(F.col("order_id").isNotNull()).select("order_id", "ext_id")
    return (
        live_tickets(tickets, products)
        .join(buyers, "order_id", "left")
        .select("ticket_id", "order_id", "order_product_id", "session_id", "ext_id", "category_id",
                "amount", date_prefix("creation_date").alias("ticket_date"))
    )


def unique_match_by_date(matches: DataFrame) -> DataFrame:
    """Dates played by exactly one session, with that session (key recovery by date)."""
    return (
        matches.where(F.col("match_date").isNotNull())
        .groupBy("match_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("session_id").alias("session_id"))
        .where(F.col("_n") == 1)
        .select("match_date", "session_id")
    )


def fact_concessions(concessions: DataFrame, matches: DataFrame) -> DataFrame:
    """Every food-and-drink transaction, attached to the only match of its date.

    The stand system's own match code is unreliable and ignored. A date with
    no match or with several gets no session.
    """
    rows = concessions.select(
        "transaction_id",
        F.when(F.col("ext_id") == "", F.lit(None)).otherwise(F.col("ext_id")).alias("ext_id"),
        F.col("famille").alias("family"), F.col("quantite").alias("quantity"),
        F.col("prix_unitaire").alias("unit_price"), F.col("montant").alias("amount"),
        F.col("moyen_paiement").alias("payment_method"),
        lenient_iso_date("date_match").alias("match_date"),
    )
    return lookup_join(rows, unique_match_by_date(matches), "match_date", spread_by="transaction_id").select(
        "transaction_id", "session_id", "ext_id", "family", "quantity", "unit_price", "amount",
        "payment_method", "match_date")


def customer_matches(tickets: DataFrame) -> DataFrame:
    """Per buyer key: distinct matches of their live tickets, and the match when only one."""
    per_pair = tickets.where(F.col("ext_id").isNotNull()) \
        .groupBy("ext_id", "session_id").agg(F.lit(1).alias("_one"))
    return per_pair.groupBy("ext_id").agg(
        F.count("session_id").cast("bigint").alias("matches"),
        F.min("session_id").alias("_only"),
    ).select("ext_id", "matches",
             F.when(F.col("matches") == 1, F.col("_only")).alias("single_session_id"))


def single_match_buyers(tickets: DataFrame) -> DataFrame:
    """Buyer keys whose live tickets cover exactly one (non-null) match.

    ``min == max`` over non-null sessions is exactly "one distinct value" and
    needs a single partial aggregate, so a buyer with a huge share of tickets
    (the box office) is reduced map-side.
    """
    return (
        tickets.where(F.col("ext_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy("ext_id")
        .agg(F.min("session_id").alias("lo"), F.max("session_id").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("ext_id", F.col("lo").alias("session_id"))
    )


def fact_shop(shop: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every shop line; a match only when the buyer's live tickets cover exactly one.

    The sale date plays no part in the attribution. Totals use a decimal comma;
    thousands separators and junk give null, as do unreadable dates.
    """
    rows = shop.select(
        F.col("ligne_ligne").alias("line_id"), F.col("vente_vente").alias("sale_id"),
        F.when(F.col("vente_client") == "", F.lit(None)).otherwise(F.col("vente_client")).alias("ext_id"),
        F.col("ligne_famille").alias("family"), F.col("ligne_designation").alias("description"),
        F.col("ligne_quantite").alias("quantity"),
        decimal_comma("ligne_total").alias("total"),
        multi_format_date("vente_date").alias("sale_date"),
    )
    return lookup_join(rows, single_match_buyers(tickets), "ext_id", spread_by="line_id").select(
        "line_id", "sale_id", "ext_id", "session_id", "family", "description", "quantity", "total",
        "sale_date")


def fact_charges(charges: DataFrame, orders: DataFrame) -> DataFrame:
    """Latest delivery charges at order level; never attributed to a match."""
    heads = orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "ext_id", date_prefix("creation_date").alias("order_date"))
    return charges.join(heads, "order_id", "left").select(
        "charge_id", "order_id", "ext_id", "delivery_mode_id", "amount", "order_date")


def fact_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Latest payments known not to be cancelled (a cancelled one failed or was repeated)."""
    heads = orders.where(F.col("order_id").isNotNull()).select("order_id", "ext_id")
    return (
        payments.where(F.col("is_cancelled") == F.lit(False))
        .join(heads, "order_id", "left")
        .select("payment_id", "order_id", "ext_id", "payment_type_id", "amount",
                date_prefix("date").alias("payment_date"))
    )

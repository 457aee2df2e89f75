"""Checks of the warehouse before it is used: facts without a match, customer or day, and seats sold twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# Per fact table: its amount, and its keys with the dimension and column that each one must be found in.
LINKS = {
    "fact_tickets": ("amount", {"session_id": ("dim_match", "session_id"), "ext_id": ("dim_customer", "ext_id"),
                                "ticket_date": ("dim_date", "date")}),
    "fact_concessions": ("amount", {"session_id": ("dim_match", "session_id"), "ext_id": ("dim_customer", "ext_id"),
                                    "match_date": ("dim_date", "date")}),
    "fact_shop": ("total", {"session_id": ("dim_match", "session_id"), "ext_id": ("dim_customer", "ext_id"),
                            "sale_date": ("dim_date", "date")}),
    "fact_charges": ("amount", {"ext_id": ("dim_customer", "ext_id"), "order_date": ("dim_date", "date")}),
    "fact_payments": ("amount", {"ext_id": ("dim_customer", "ext_id"), "payment_date": ("dim_date", "date")}),
}


def warehouse_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact table and key: its rows, those without a value or whose value the dimension lacks, and their amount.

    Each fact is read once and counted by key value, so that a value with very many
    rows is one row before the dimensions are asked.
    """
    counted = []
    for fact, (amount, keys) in LINKS.items():
        values = F.explode(F.array(*[
            F.struct(F.lit(key).alias("key_column"), F.lit(dim).alias("dimension"), F.col(key).cast("string").alias("value"))
            for key, (dim, _) in keys.items()]))
        counted.append(
            tables[fact].select(F.col(amount).alias("amount"), values.alias("key"))
            .groupBy("key.key_column", "key.dimension", "key.value")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")).withColumn("fact_table", F.lit(fact)))
    dims = {dim: column for _, keys in LINKS.values() for dim, column in keys.values()}
    known = reduce(DataFrame.unionByName, [
        tables[dim].select(F.lit(dim).alias("dimension"), F.col(column).cast("string").alias("value")).distinct()
        for dim, column in dims.items()]).withColumn("known", F.lit(True))
    checks = tables["dim_match"].sparkSession.createDataFrame(
        [(fact, key) for fact, (_, keys) in LINKS.items() for key in keys], "fact_table string, key_column string")
    unlinked = F.col("known").isNull()
    found = reduce(DataFrame.unionByName, counted).join(known, ["dimension", "value"], "left").groupBy("fact_table", "key_column").agg(
        F.sum("n").alias("fact_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(F.col("value").isNotNull() & unlinked, F.col("n"))).alias("orphan_rows"),
        F.sum(F.when(unlinked, F.col("amount"))).alias("unlinked_amount"))
    return checks.join(found, ["fact_table", "key_column"], "left").select(
        "fact_table", "key_column", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("fact_rows", "null_rows", "orphan_rows")],
        F.coalesce("unlinked_amount", F.lit(0)).cast(MONEY).alias("unlinked_amount"))


def double_sold_seats(tickets: DataFrame, orders: DataFrame, matches: DataFrame) -> DataFrame:
    """Seats of a match with two or more live tickets, and how many of these were dropped from their order.

    ``tickets`` are live tickets with their seat and ``source_file``; ``orders`` has the
    ``source_file`` of each order's latest version. An order that was exported again
    without a ticket leaves that ticket behind with an older file.
    """
    seat = ["session_id", "seat_id"]
    seated = tickets.where(F.col("ticket_id").isNotNull() & F.col("seat_id").isNotNull()) \
        .join(matches.select("session_id"), "session_id", "left_semi")
    shared = seated.groupBy(*seat).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*seat)
    exported = orders.where(F.col("order_id").isNotNull()).select("order_id", F.col("source_file").alias("order_file"))
    return seated.join(shared, seat, "left_semi").join(exported, "order_id", "left").groupBy(*seat).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"),
        F.count_if(F.col("source_file") < F.col("order_file")).alias("dropped_tickets"))

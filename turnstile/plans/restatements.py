"""Which order export changed which match's ticket revenue, and by how much.

Every version of a ticket counts from the export that brings it until the next
export that holds the ticket again, as long as its product is live. So each
stretch in which a ticket counts has one export that adds its amount and perhaps
one that takes it away, and one pass over these changes gives the ledger. No
state is rebuilt export by export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def versions(rows: DataFrame, key: str, ties: list[str], columns: list[str]) -> DataFrame:
    """``key, columns, since, until``: the version each export holds of a record, and the exports between which it is valid.

    Within one export the first occurrence counts. ``until`` is null for the latest version.
    """
    per_export = rows.groupBy(key, F.col("source_file").alias("since")).agg(
        F.min_by(F.struct(*columns), F.struct(*ties)).alias("version"))
    return per_export.select(
        key, "version.*", "since", F.lead("since").over(Window.partitionBy(key).orderBy("since")).alias("until"))


def ticket_revenue_changes(tickets: DataFrame, products: DataFrame) -> DataFrame:
    """One row per export and match whose ticket revenue or number of tickets it changes, with the new state.

    ``tickets`` and ``products`` are the staged rows of all exports, in the order of
    their ``source_file`` names.
    """
    sold = versions(tickets, "ticket_id", ["position", "_item", "_sub"], ["order_product_id", "session_id", "amount"])
    live = versions(products, "order_product_id", ["position", "_item"], ["is_cancelled"]) \
        .where(~F.col("is_cancelled")).select("order_product_id", F.col("since").alias("live"), F.col("until").alias("dead"))
    begins, ends = F.greatest("since", "live"), F.least("until", "dead")
    counted = sold.where(F.col("session_id").isNotNull()).join(live, "order_product_id") \
        .where(ends.isNull() | (begins < ends)) \
        .select("session_id", F.coalesce("amount", F.lit(0).cast(MONEY)).alias("amount"),
                F.when(F.col("ticket_id").isNotNull(), 1).otherwise(0).alias("ticket"), begins.alias("begins"), ends.alias("ends"))
    change = F.explode(F.array(F.struct(F.col("begins").alias("source_file"), F.lit(1).alias("sign")),
                               F.struct(F.col("ends").alias("source_file"), F.lit(-1).alias("sign"))))
    changes = counted.select("session_id", "amount", "ticket", change.alias("change")) \
        .where(F.col("change.source_file").isNotNull()) \
        .groupBy("session_id", "change.source_file").agg(
            F.sum(F.col("amount") * F.col("change.sign")).cast(MONEY).alias("revenue_change"),
            F.sum(F.col("ticket") * F.col("change.sign")).alias("tickets_change")) \
        .where((F.col("revenue_change") != 0) | (F.col("tickets_change") != 0))
    so_far = Window.partitionBy("session_id").orderBy("source_file")
    return changes.select(
        "source_file", "session_id", F.sum("revenue_change").over(so_far).cast(MONEY).alias("ticket_revenue"),
        F.sum("tickets_change").over(so_far).alias("tickets_sold"), "revenue_change", "tickets_change")

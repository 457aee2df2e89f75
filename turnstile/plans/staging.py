"""Stage order exports: parse each document once, salvage cut ones, flatten to tables.

A document is ``ok`` when it is valid UTF-8 and one JSON object; its orders are
the ``orders`` array and its reference rows come from ``included``. A document
that is not, but whose text from the first ``[`` holds a complete JSON array, is
``salvaged``: those elements are its orders and it has no reference rows.
Anything else is ``rejected`` and reported, never fatal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile import schemas
from turnstile.functions import joined_ids
from turnstile.operators import keep_latest
from turnstile.sources.registry import winning_files

STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
EXPORT_NAME = r"^ORDERS_.*\.json$"


def order_documents(ingested: DataFrame, source: str = "orders",
                    name_regex: str = EXPORT_NAME) -> DataFrame:
    """The winning file of each export name of ``source``."""
    return winning_files(ingested).where(
        (F.col("source") == source) & F.col("file_name").rlike(name_regex))


def _element_wise(text: Column, kind: T.StructType) -> Column:
    """The JSON object ``text`` as ``kind``, each list element read on its own.

    Read in one go, a list loses all its elements if one of them is no object.
    Here only that element has no values.
    """
    def has_lists(field: T.DataType) -> bool:
        return isinstance(field, T.StructType) and any(isinstance(f.dataType, T.ArrayType) for f in field)

    def is_list(field: T.DataType) -> bool:
        return isinstance(field, T.ArrayType) and isinstance(field.elementType, T.StructType)

    def as_text(field: T.DataType) -> T.DataType:
        return T.ArrayType(T.StringType()) if is_list(field) else T.StringType() if has_lists(field) else field

    outer = F.from_json(text, T.StructType([T.StructField(f.name, as_text(f.dataType)) for f in kind]), STRICT_JSON)

    def value(name: str, field: T.DataType) -> Column:
        if is_list(field):
            return F.transform(outer[name], lambda e: _element_wise(e, field.elementType))
        return _element_wise(outer[name], field) if has_lists(field) else outer[name]

    return F.when(text.isNotNull(), F.struct(*[value(f.name, f.dataType).alias(f.name) for f in kind]))


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each export once.

    Returns ``source, archive, path, file_name, status, reason, orders, included``
    where ``orders`` is the array of order structs (empty when none) and
    ``included`` the side-loaded reference lists (null unless ``ok``).
    """
    text = F.col("_text")
    # A text is one JSON value if a seal put after it in an array is still the second and last element.
    seal = F.sha2(text, 256)
    sealed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')), "array<string>", STRICT_JSON)
    is_object = (F.size(sealed) == 2) & (F.get(sealed, F.lit(1)) == seal) & text.rlike(r"^[ \t\r\n]*\{")
    order, document = T.DataType.fromDDL(schemas.ORDER), T.DataType.fromDDL(schemas.DOCUMENT)
    whole = F.from_json(text, T.StructType([*document, T.StructField("_misread", T.StringType())]),
                        {**STRICT_JSON, "columnNameOfCorruptRecord": "_misread"})
    checked = documents.select(
        "source", "archive", "path", "file_name", F.col("content").cast("string").alias("_text"),
        F.expr("is_valid_utf8(cast(content as string))").alias("_utf8"),
    ).withColumn("_ok", F.coalesce(F.col("_utf8") & is_object, F.lit(False)))
    elements = F.from_json(F.expr("substring(_text, instr(_text, '['))"), "array<string>", STRICT_JSON)
    read = checked.select(
        "*", F.when(F.col("_ok"), whole).alias("_whole"),
        F.when(~F.col("_ok") & F.col("_utf8") & text.contains("["), F.transform(elements, lambda e: _element_wise(e, order)))
        .alias("_salvage"),
    )
    # A value of another type than expected was met: read again, element by element.
    again = _element_wise(F.when(F.col("_whole._misread").isNotNull(), text), document)
    parts = read.withColumn("_doc", F.when(F.col("_whole._misread").isNull(), F.struct("_whole.orders", "_whole.included"))
                            .otherwise(again))
    status = (F.when(F.col("_ok"), F.lit("ok"))
              .when(F.col("_salvage").isNotNull(), F.lit("salvaged"))
              .otherwise(F.lit("rejected")))
    empty = F.array().cast(schemas.ORDERS_ARRAY)
    return parts.select(
        "source", "archive", "path", "file_name",
        status.alias("status"),
        F.when(F.col("_ok") | F.col("_salvage").isNotNull(), F.lit(None).cast("string"))
        .when(~F.col("_utf8"), F.lit("invalid_utf8")).otherwise(F.lit("invalid_json")).alias("reason"),
        F.when(F.col("_ok"), F.coalesce(F.col("_doc.orders"), empty))
        .when(F.col("_salvage").isNotNull(), F.col("_salvage")).otherwise(empty).alias("orders"),
        F.when(F.col("_ok"), F.col("_doc.included")).alias("included"),
    )


def export_status(parsed: DataFrame) -> DataFrame:
    """One row per document: file name, status and the number of orders taken."""
    return parsed.select("file_name", "status", F.size("orders").cast("bigint").alias("orders"))


def order_rows(parsed: DataFrame) -> DataFrame:
    """One row per order element, with ``source_file`` and its 0-based ``position``."""
    return parsed.select(
        F.col("file_name").alias("source_file"),
        F.posexplode("orders").alias("position", "o"),
    ).withColumn("position", F.col("position").cast("bigint"))


ORDER_COLUMNS = [
    "order_id", "event_id", "order_status_id", "channel_id", "language", "creation_date",
    "validation_date", "amend_date", "validation_user", "revision_user", "is_secondary_market",
    "has_related_orders",
]
ADDRESS_FIELDS = ["last_name", "first_name", "street1", "street2", "street3", "city",
                  "postal_code", "country_name"]


def flatten_orders(orders: DataFrame) -> DataFrame:
    """35 columns per order: customer, both addresses and the external reference lifted out."""
    return orders.select(
        "source_file", "position",
        *[F.col(f"o.{c}").alias(c) for c in ORDER_COLUMNS],
        joined_ids(F.col("o.related_order_ids")).alias("related_order_ids"),
        F.col("o.customer.customer_id").alias("customer_id"),
        F.col("o.customer.external_id").alias("ext_id"),
        *[F.col(f"o.delivery_address.{c}").alias(f"delivery_{c}") for c in ADDRESS_FIELDS],
        *[F.col(f"o.invoice_address.{c}").alias(f"invoice_{c}") for c in ADDRESS_FIELDS],
        F.col("o.external_references.id").alias("external_reference_id"),
        F.col("o.external_references.source").alias("external_reference_source"),
    )


PRODUCT_COLUMNS = ["order_product_id", "amount_excl_tax", "amount_inc_tax", "fidelity_points",
                   "show_code", "product_price_id", "product_type_id", "is_cancelled"]


def flatten_products(orders: DataFrame, with_index: bool = False) -> DataFrame:
    """One row per product of each order, with the parent ``order_id``."""
    rows = orders.select("source_file", "position", F.col("o.order_id").alias("order_id"),
                         F.posexplode("o.products").alias("_item", "p"))
    extra = ["_item"] if with_index else []
    return rows.select("source_file", "position", "order_id",
                       *[F.col(f"p.{c}").alias(c) for c in PRODUCT_COLUMNS], *extra)


TICKET_HEAD = ["ticket_id", "bar_code", "category_id", "session_id", "amount", "ticket_status_id",
               "ticket_format_id"]
SEAT_FIELDS = ["seat_id", "gate", "stand", "level", "stairs", "row", "number"]


def flatten_tickets(orders: DataFrame, with_index: bool = False) -> DataFrame:
    """One row per ticket of each product: both parent keys and the seven seat fields."""
    products = orders.select("source_file", "position", F.col("o.order_id").alias("order_id"),
                             F.posexplode("o.products").alias("_item", "p"))
    tickets = products.select("source_file", "position", "order_id", "_item",
                              F.col("p.order_product_id").alias("order_product_id"),
                              F.posexplode("p.tickets").alias("_sub", "t"))
    extra = ["_item", "_sub"] if with_index else []
    return tickets.select(
        "source_file", "position", "order_id", "order_product_id",
        *[F.col(f"t.{c}").alias(c) for c in TICKET_HEAD],
        *[F.col(f"t.seats.{c}").alias(c) for c in SEAT_FIELDS],
        F.col("t.creation_date").alias("creation_date"), F.col("t.amend_date").alias("amend_date"),
        *extra,
    )


def flatten_charges(orders: DataFrame, with_index: bool = False) -> DataFrame:
    """One row per delivery charge of each order."""
    rows = orders.select("source_file", "position", F.col("o.order_id").alias("order_id"),
                         F.posexplode("o.charges").alias("_item", "c"))
    extra = ["_item"] if with_index else []
    return rows.select("source_file", "position", "order_id",
                       *[F.col(f"c.{c}").alias(c) for c in ["charge_id", "delivery_mode_id", "amount"]],
                       *extra)


def flatten_payments(orders: DataFrame, with_index: bool = False) -> DataFrame:
    """One row per payment attempt of each order; ``id`` becomes ``payment_id``."""
    rows = orders.select("source_file", "position", F.col("o.order_id").alias("order_id"),
                         F.posexplode("o.payments").alias("_item", "y"))
    extra = ["_item"] if with_index else []
    return rows.select("source_file", "position", "order_id",
                       F.col("y.id").alias("payment_id"),
                       *[F.col(f"y.{c}").alias(c) for c in ["payment_type_id", "date", "amount", "is_cancelled"]],
                       *extra)


# Per staged table: its key and the tie-breaks after the file name (position, then element indices).
LATEST_RULES = {
    "orders": ("order_id", ["position"]),
    "products": ("order_product_id", ["position", "_item"]),
    "tickets": ("ticket_id", ["position", "_item", "_sub"]),
    "charges": ("charge_id", ["position", "_item"]),
    "payments": ("payment_id", ["position", "_item"]),
}


def keep_latest_rows(flat: DataFrame, table: str) -> DataFrame:
    """One row per key of a staged table: greatest file name, then lowest position and index.

    Each child table is versioned on its own, so a row missing from a later
    export of its order survives.
    """
    key, ties = LATEST_RULES[table]
    return keep_latest(flat, key, earliest_first=ties)


def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per order id from the greatest file name, then the lowest position."""
    return keep_latest_rows(flatten_orders(orders), "orders")


def latest_products(orders: DataFrame) -> DataFrame:
    """One row per order product, latest export first."""
    return keep_latest_rows(flatten_products(orders, with_index=True), "products")


def latest_tickets(orders: DataFrame) -> DataFrame:
    """One row per ticket, latest export first."""
    return keep_latest_rows(flatten_tickets(orders, with_index=True), "tickets")


def latest_charges(orders: DataFrame) -> DataFrame:
    """One row per delivery charge, latest export first."""
    return keep_latest_rows(flatten_charges(orders, with_index=True), "charges")


def latest_payments(orders: DataFrame) -> DataFrame:
    """One row per payment attempt, latest export first."""
    return keep_latest_rows(flatten_payments(orders, with_index=True), "payments")


def reference_rows(parsed: DataFrame, name: str) -> DataFrame:
    """Every row of one side-loaded list (sessions, venues, ...) of the ``ok`` documents, with its place ``_idx``."""
    fields = parsed.schema["included"].dataType[name].dataType.elementType.fieldNames()
    return parsed.where(F.col("status") == "ok").select(
        F.col("file_name").alias("source_file"),
        F.posexplode(F.col(f"included.{name}")).alias("_idx", "r"),
    ).select("source_file", "_idx", *[F.col(f"r.{f}").alias(f) for f in fields])


def reference_table(parsed: DataFrame, name: str) -> DataFrame:
    """Latest version of each row of one side-loaded list.

    The greatest file name wins whole; within one file the first occurrence wins.
    """
    return keep_latest(reference_rows(parsed, name), "id", earliest_first=["_idx"])


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Export documents that could not be read, with the reason."""
    return parsed.where(F.col("status") == "rejected").select(
        F.lit("parse").alias("stage"), "source", "archive", "path", "file_name", "reason")

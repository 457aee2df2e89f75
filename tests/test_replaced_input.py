"""Order exports as delivered: strict reading of each document, and input that changes within one session."""

import datetime as dt
import json

import pytest

from turnstile import jobs
from turnstile.functions import iso_instant, signed_money_text

EXPORT = "source string, archive string, path string, modified_at timestamp, content binary"


def write_exports(spark, folder, texts):
    """One plain order export per text, named by its position."""
    rows = [("orders", None, f"/landing/drop/orders/ORDERS_20250101_00000{i}_1.json", dt.datetime(2025, 1, 1),
             bytearray(text.encode())) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, EXPORT).write.mode("overwrite").parquet(f"{folder}/export_files.parquet")


def statuses(spark, folder):
    return [(r["status"], r["orders"]) for r in jobs.stage_order_exports(spark, str(folder)).orderBy("file_name").collect()]


def test_replaced_input_is_read_again(spark, tmp_path):
    write_exports(spark, tmp_path, [json.dumps({"orders": [{"order_id": 1}]})])
    assert statuses(spark, tmp_path) == [("ok", 1)]
    write_exports(spark, tmp_path, [json.dumps({"orders": [{"order_id": i} for i in range(5)]})] * 2)
    assert statuses(spark, tmp_path) == [("ok", 5), ("ok", 5)]
    assert jobs.flatten_orders(spark, str(tmp_path)).count() == 10


@pytest.mark.parametrize("text, expected", [  # deliberately broken documents, made up for the test
    ('{"orders": [{"order_id": 1}]}', ("ok", 1)),
    ('{"orders": [{"order_id": "x"}], "included": {"venues": 3}}', ("ok", 1)),
    ('{"orders": [{"order_id": 1}]} and more', ("salvaged", 1)),
    ('{"orders": [{"order_id": 1}]}{"orders": []}', ("salvaged", 1)),
    ("{'orders': []}", ("salvaged", 0)),
    ("NaN", ("rejected", 0)),
    ('{"meta": [1, 2], "orders": [{"order', ("salvaged", 2)),
    ('{"orders": [{"order', ("rejected", 0)),
])
def test_status_of_a_document(spark, tmp_path, text, expected):
    write_exports(spark, tmp_path, [text])
    assert statuses(spark, tmp_path) == [expected]


def test_instant_needs_a_date_and_a_time(spark):
    rows = spark.createDataFrame([("20:30:00",), ("2025",), ("2025-01-02T03:04:05.000+01:00",)], "t string")
    assert [r[0] is None for r in rows.select(iso_instant("t")).collect()] == [True, True, False]


def test_signed_money(spark):
    rows = spark.createDataFrame([(1234.4,), (-5.0,), (0.0,), (None,)], "x double")
    assert [r[0] for r in rows.select(signed_money_text("x")).collect()] == ["+1 234 €", "-5 €", "0 €", None]

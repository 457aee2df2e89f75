"""Column helpers: null instead of failure on bad input, exact text rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from turnstile.functions import (
    date_prefix, decimal_comma, glob_regex, lenient_iso_date, multi_format_date, opponent_of, weekend_flag,
)
from turnstile.sources.api import extension


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_date_prefix_ignores_time_and_offset(spark):
    got = one_col(spark, ["2025-10-04T23:30:00-05:00", "2025-13-01", "04/10/2025", None, "2025-1-04"], date_prefix)
    assert got == [dt.date(2025, 10, 4), None, None, None, None]


def test_lenient_iso_date(spark):
    got = one_col(spark, [" 2025-10-4 ", "2025-10-04T21:15:00", "2025-10-04 12:00", "04/10/2025", "", None,
                          "2025-02-30", "2025-10-04x"], lenient_iso_date)
    assert got == [dt.date(2025, 10, 4), dt.date(2025, 10, 4), dt.date(2025, 10, 4), None, None, None, None, None]


def test_multi_format_date(spark):
    got = one_col(spark, ["05/10/2025", "06-10-2025", "2025-10-07", "9/1/2025", "7 oct", "05/10/2025 10:00", ""],
                  multi_format_date)
    assert got == [dt.date(2025, 10, 5), dt.date(2025, 10, 6), dt.date(2025, 10, 7), None, None, None, None]


def test_decimal_comma(spark):
    got = one_col(spark, ["45,00", "-19,90", "1.234,50", "1 234,50", "", "12.5", None, "abc"], decimal_comma)
    assert got == [Decimal("45.00"), Decimal("-19.90"), None, None, None, Decimal("12.50"), None, None]


def test_opponent_takes_text_after_last_separator(spark):
    got = one_col(spark, ["HOME - AWAY", "A - B - Saint-Jean", "Jean-Pierre", None, "X -  Y "], opponent_of)
    assert got == ["AWAY", "Saint-Jean", "Jean-Pierre", None, " Y "]


def test_weekend_flag(spark):
    got = one_col(spark, [dt.date(2026, 1, 10), dt.date(2026, 1, 11), dt.date(2026, 1, 12), None],
                  weekend_flag, "date")
    assert got == [1, 1, 0, None]


def test_glob_star_crosses_folders():
    import re
    rx = glob_regex("export/sftp/orders/*.json.gz")
    assert re.match(rx, "export/sftp/orders/resend/ORDERS_1.json.gz")
    assert not re.match(rx, "export/sftp/orders/ORDERS_1.JSON.GZ")
    assert not re.match(rx, "export/sftp/orders/ORDERS_1.json.gz.tmp")


def test_snapshot_extension(spark):
    df = spark.createDataFrame(
        [("Application/JSON; charset=utf-8", "https://a.invalid/x/y"),
         (None, "https://a.invalid/data/file.v2.csv?x=1"),
         ("application/octet-stream", "https://a.invalid/data/"),
         ("", "https://a.invalid/report.xml")],
        "content_type string, url string")
    assert [r[0] for r in df.select(extension()).collect()] == [".json", ".csv", ".bin", ".xml"]


def test_french_month_and_money_text(spark):
    from turnstile.functions import french_month, money_text, sentence_case
    assert one_col(spark, [1, 8, 12, 0, 13, None], french_month, "int") == \
        ["Janvier", "Août", "Décembre", None, None, None]
    assert one_col(spark, [1234567.6, 5.0, None], money_text, "double") == ["1 234 568 €", "5 €", None]
    assert one_col(spark, ["OCTOBRE 2025", "é", ""], sentence_case) == ["Octobre 2025", "é", ""]


def test_sorted_labels_by_code_point_and_french_order(spark):
    from turnstile.plans.revenue import sorted_labels
    # Made-up opponent names for the test.
    df = spark.createDataFrame([("Zèbre",), ("éclair",), ("Étoile",), ("ananas",), (None,), ("Eclat",), ("ananas",)],
                               "opponent string")
    plain = [r["label"] for r in sorted_labels(df, "opponent").orderBy("rank").collect()]
    assert plain == sorted({"Zèbre", "éclair", "Étoile", "ananas", "Eclat"})
    french = [r["label"] for r in sorted_labels(df, "opponent", "fr").orderBy("rank").collect()]
    assert french == ["ananas", "éclair", "Eclat", "Étoile", "Zèbre"]

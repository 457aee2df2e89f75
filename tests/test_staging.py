"""Order exports: status, salvage of cut documents, versioning and the facts built on them."""

import datetime as dt
import gzip
import json
from decimal import Decimal

from turnstile.plans import revenue, staging, warehouse
from turnstile.sources import lake, registry

T0 = dt.datetime(2025, 9, 1)


def _order(oid, cust, ext, products, charges=(), payments=(), related=()):
    return {"order_id": oid, "creation_date": "2025-09-01T10:00:00+02:00",
            "customer": None if cust is None else {"customer_id": cust, "external_id": ext},
            "related_order_ids": list(related), "products": products,
            "charges": list(charges), "payments": list(payments)}


def _product(pid, cancelled, tickets):
    return {"order_product_id": pid, "amount_inc_tax": sum(t["amount"] for t in tickets) or 0,
            "is_cancelled": cancelled, "tickets": tickets}


def _ticket(tid, session, amount):
    return {"ticket_id": tid, "session_id": session, "amount": amount, "bar_code": "0012",
            "creation_date": "2025-09-01T10:00:00+02:00", "seats": None}


INCLUDED = {
    "sessions": [
        {"id": 1, "name": "HOME - Lions", "start_at": "2025-10-04T20:00:00.000+02:00", "venue_id": 1,
         "competition_id": 1},
        {"id": 2, "name": "HOME - Bears", "start_at": "2025-10-08T20:00:00.000+02:00", "venue_id": 1,
         "competition_id": 1},
        {"id": 3, "name": "HOME - Lions", "start_at": "2025-11-02T20:00:00.000+02:00", "venue_id": 1,
         "competition_id": 1},
    ],
    "venues": [{"id": 1, "name": "Arena", "capacity": 10}],
    "competitions": [{"id": 1, "name": "Championnat"}],
}


def _documents():
    # Made-up exports for the test, including strings with brackets and quotes,
    # a document cut inside "included", one cut inside "orders" and one in Latin-1.
    d1 = {"orders": [
        _order(1, 11, "A", [_product(101, False, [_ticket(1001, 1, 30.0), _ticket(1002, 2, 50.0)])],
               charges=[{"charge_id": 1, "amount": 2.5}],
               payments=[{"id": 1, "amount": 82.5, "is_cancelled": True},
                         {"id": 2, "amount": 82.5, "is_cancelled": False}], related=[2]),
        _order(2, 12, 'B ]"[', [_product(102, False, [_ticket(1003, 1, 20.0)]),
                                _product(103, True, [_ticket(1004, 2, 99.0)])]),
    ], "included": INCLUDED}
    d2 = {"orders": [_order(2, 12, 'B ]"[', [_product(102, False, [_ticket(1003, 1, 25.0)]),
                                             _product(103, True, [_ticket(1004, 2, 99.0)])])],
          "included": {"venues": [{"id": 1, "name": "Arena", "capacity": 8}]}}
    d3 = json.dumps({"orders": [_order(3, None, None, [_product(104, False, [_ticket(1005, 2, 40.0)]),
                                                       _product(105, None, [_ticket(1006, 2, 70.0)])])],
                     "included": INCLUDED})
    d3 = d3[: d3.index('"included"') + 30]
    d4 = json.dumps({"orders": [_order(4, 14, "D", [])]})
    d4 = d4[: len(d4) // 2]
    d5 = '{"orders": [{"order_id": 5, "customer": {"external_id": "caf\xe9"}}]}'.encode("latin-1")
    return [
        ("export/sftp/orders/ORDERS_20250901.json.gz", gzip.compress(json.dumps(d1).encode())),
        ("export/sftp/orders/ORDERS_20250902.json.gz", gzip.compress(json.dumps(d2).encode())),
        ("export/sftp/orders/ORDERS_20250903.json.gz", gzip.compress(d3.encode())),
        ("export/sftp/orders/ORDERS_20250904.json.gz", gzip.compress(d4.encode())),
        ("export/sftp/orders/ORDERS_20250905.json.gz", gzip.compress(d5)),
        ("export/sftp/orders/ORDERS_20250906.json.gz", gzip.compress(b"{}")[:12]),
        ("export/sftp/orders/ORDERS_20250901.json.gz", gzip.compress(json.dumps(d1).encode())),
    ]


def _raw(spark):
    rows = [("orders", "/a/export.zip", path, T0, content) for path, content in _documents()]
    return spark.createDataFrame(
        rows, "source string, archive string, path string, modified_at timestamp, content binary")


def _setup(spark):
    ingested = registry.ingest_raw_files(_raw(spark))
    parsed = staging.parse_documents(staging.order_documents(ingested)).cache()
    return ingested, parsed, staging.order_rows(parsed)


def test_star_schema_and_mart(spark):
    _, parsed, orders = _setup(spark)
    lo, lp, lt = staging.latest_orders(orders), staging.latest_products(orders), staging.latest_tickets(orders)
    assert lo.count() == 3
    matches = warehouse.dim_match(*[staging.reference_table(parsed, n) for n in ("sessions", "venues", "competitions")])
    tickets = warehouse.fact_tickets(lt, lp, lo)
    got = {r["ticket_id"]: (r["amount"], r["ext_id"]) for r in tickets.collect()}
    assert got == {1001: (Decimal("30.00"), "A"), 1002: (Decimal("50.00"), "A"),
                   1003: (Decimal("25.00"), 'B ]"['), 1005: (Decimal("40.00"), None)}
    concessions = spark.createDataFrame(
        [("t1", "A", "2025-10-04", Decimal("6.00")), ("t2", "C", "2025-10-04", Decimal("4.50")),
         ("t3", None, "2025-10-08", Decimal("3.00")), ("t4", "A", "2025-10-09", Decimal("9.00"))],
        "transaction_id string, ext_id string, date_match string, montant decimal(18,2)") \
        .selectExpr("*", "'M' as match_id", "'Boissons' as famille", "1L as quantite",
                    "montant as prix_unitaire", "'CB' as moyen_paiement")
    stands = warehouse.fact_concessions(concessions, matches)
    assert {r["transaction_id"]: r["session_id"] for r in stands.collect()} == {"t1": 1, "t2": 1, "t3": 2, "t4": None}
    mart = {r["session_id"]: r for r in revenue.revenue_per_match(matches, tickets, stands).collect()}
    assert mart[1]["total_revenue"] == Decimal("65.50") and mart[1]["tickets_sold"] == 2
    assert mart[2]["total_revenue"] == Decimal("93.00") and mart[2]["fill_rate_pct"] == 25.0
    assert mart[3]["total_revenue"] == Decimal("0.00") and mart[3]["fill_rate_pct"] == 0.0
    kpi = revenue.revenue_kpis(revenue.revenue_per_match(matches, tickets, stands), ["Championnat"], None).first()
    assert kpi["matches"] == 3 and kpi["total_revenue"] == Decimal("158.50")
    assert kpi["best_session_id"] == 2 and kpi["worst_session_id"] == 3
    assert abs(kpi["mean_fill_rate_pct"] - 50.0 / 3) < 1e-9
    h2h = {r["opponent"]: (r["meetings"], r["last_session_id"])
           for r in revenue.head_to_head(revenue.match_history(revenue.revenue_per_match(matches, tickets, stands))).collect()}
    assert h2h == {"Lions": (2, 3), "Bears": (1, 2)}
    payments = warehouse.fact_payments(staging.latest_payments(orders), lo)
    assert [r["payment_id"] for r in payments.collect()] == [2]


def test_kpis_empty_selection_and_ties(spark):
    mart = spark.createDataFrame(
        [(1, "A - X", dt.date(2025, 10, 4), "Championnat", 100, 50.0),
         (2, "A - Y", dt.date(2025, 9, 4), "Championnat", 100, None),
         (3, "A - Z", dt.date(2025, 9, 4), "Championnat", 100, 10.0)],
        "session_id bigint, name string, match_date date, competition_name string, total_revenue int, "
        "fill_rate_pct double").selectExpr("*", "cast(total_revenue as decimal(18,2)) as t") \
        .drop("total_revenue").withColumnRenamed("t", "total_revenue")
    r = revenue.revenue_kpis(mart, ["Championnat"], None).first()
    assert r["best_session_id"] == 2 and r["worst_session_id"] == 2 and r["mean_fill_rate_pct"] == 30.0
    assert revenue.revenue_kpis(mart, [], None).count() == 0
    assert revenue.revenue_kpis(mart, ["Championnat"], (dt.date(2024, 1, 1), dt.date(2024, 2, 1))).count() == 0


def test_landing_twice_appends_nothing(spark, tmp_path):
    ingested, _, _ = _setup(spark)
    lake_dir = str(tmp_path / "lake")
    empty = lake.lake_manifest(spark, lake_dir)
    files = lake.files_to_land(ingested)
    first = lake.landing_plan(files, empty)
    assert {r["change"] for r in first.collect()} == {"new"}
    assert lake.append_versions(first, lake_dir, dt.datetime(2026, 1, 1)) == first.count()
    again = lake.landing_plan(files, lake.lake_manifest(spark, lake_dir))
    assert {r["change"] for r in again.collect()} == {"unchanged"}
    assert lake.append_versions(again, lake_dir, dt.datetime(2026, 1, 2)) == 0


def test_changed_and_resent_files_are_told_apart(spark):
    files = spark.createDataFrame(
        [("s", name, None, name, name.encode(), digest) for name, digest in
         [("new", "aa"), ("same", "bb"), ("changed", "cc"), ("back", "dd")]],
        "source string, file_name string, archive string, path string, content binary, sha256 string")
    day = [dt.datetime(2026, 1, d) for d in (1, 2)]
    manifest = spark.createDataFrame(
        [("s", "same", "BB", 1, day[0]), ("s", "changed", "c0", 1, day[0]), ("s", "back", "dd", 1, day[0]),
         ("s", "back", "d1", 1, day[1]), ("s", "gone", "ee", 1, day[0])],
        "source string, file_name string, sha256 string, size_bytes bigint, landed_at timestamp")
    found = {r["file_name"]: r["change"] for r in lake.landing_plan(files, manifest).collect()}
    assert found == {"new": "new", "same": "unchanged", "changed": "changed", "back": "changed"}


def test_returning_buyers(spark):
    day = [dt.date(2026, 1, d) for d in (1, 2)]
    matches = spark.createDataFrame([(1, day[0]), (2, day[1]), (3, day[1]), (4, None)],
                                    "session_id bigint, match_date date")
    tickets = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), ("b", 2), ("b", 3), ("c", 4), (None, 1), ("d", None), ("d", 1)],
        "ext_id string, session_id bigint")
    got = {tuple(r) for r in revenue.returning_buyers(tickets, matches).collect()}
    assert got == {(1, day[0], 2, 2, 0, 1), (2, day[1], 2, 1, 1, 0), (3, day[1], 1, 1, 0, 0)}


def test_revenue_export_csv_round_trip(spark, tmp_path):
    # Made-up mart rows for the test: a name with quotes and a comma, one with a newline.
    mart = spark.createDataFrame(
        [(2, 'HOME - "Les Lions", Villebois', dt.date(2025, 10, 8), "Coupe", " Arena ", Decimal("10.00"),
          Decimal("1.50"), Decimal("11.50"), 3, 81.25),
         (1, "HOME - Bears\nB", dt.date(2025, 10, 4), None, None, Decimal("0.00"), Decimal("0.00"),
          Decimal("0.00"), 0, None)],
        "session_id bigint, name string, match_date date, competition_name string, venue_name string, "
        "ticket_revenue decimal(18,2), concession_revenue decimal(18,2), total_revenue decimal(18,2), "
        "tickets_sold bigint, fill_rate_pct double")
    export = revenue.revenue_export(mart)
    out = str(tmp_path / "gold")
    revenue.write_revenue_export(export, out)
    import csv
    import glob
    files = glob.glob(f"{out}/*.csv")
    assert len(files) == 1
    raw = open(files[0], "rb").read()
    assert raw.startswith(b"\xef\xbb\xbfmatch_id,match,date,")
    rows = list(csv.reader(open(files[0], encoding="utf-8-sig", newline="")))
    assert rows[0] == revenue.EXPORT_COLUMNS
    assert rows[1][:2] == ["1", "HOME - Bears\nB"] and rows[1][9] == ""
    assert rows[2][1] == 'HOME - "Les Lions", Villebois' and rows[2][4] == " Arena " and rows[2][9] == "81.2"


def test_shuffled_lookup_spreads_null_keys_and_keeps_rows(spark):
    from turnstile.operators import lookup
    facts = spark.createDataFrame([(None, i) for i in range(50)] + [("k", 99), ("z", 7)], "key string, v int")
    dim = spark.createDataFrame([("k", "hit")], "key string, label string")
    joined = lookup.lookup_join(facts, dim.hint("merge"), "key", spread_by="v")
    rows = joined.collect()
    assert len(rows) == 52 and joined.columns == ["key", "v", "label"]
    assert {r["v"] for r in rows if r["label"] == "hit"} == {99}
    broadcast = lookup.lookup_join(facts, dim, "key")
    assert sorted(map(repr, broadcast.collect())) == sorted(map(repr, rows))


def test_wrong_typed_value_keeps_document_ok(spark):
    # Made-up export for the test: valid JSON whose order id is text, and a list of two orders.
    text = '{"orders": [{"order_id": "not-a-number", "products": []}, {"order_id": 7}], "included": {}}'
    raw = spark.createDataFrame([("orders", None, "/landing/drop/orders/ORDERS_20250101.json", T0, text.encode())],
                                "source string, archive string, path string, modified_at timestamp, content binary")
    parsed = staging.parse_documents(staging.order_documents(registry.ingest_raw_files(raw)))
    row = staging.export_status(parsed).first()
    assert (row["status"], row["orders"]) == ("ok", 2)
    ids = [r["order_id"] for r in staging.flatten_orders(staging.order_rows(parsed)).collect()]
    assert sorted(ids, key=lambda v: (v is not None, v)) == [None, 7]


def test_elements_of_other_types_and_trailing_text(spark):
    # Made-up exports: lists with an element that is no object, and texts that go on after their object.
    texts = {
        "a": '{"orders":[1,{"order_id":2,"products":["x",{"order_product_id":3,"amount_inc_tax":1.50,"tickets":[[],{"ticket_id":4}]}]}],'
             '"included":{"venues":[7,{"id":5,"name":"Hall"}]}}',
        "b": '{"orders":[]}] junk', "c": '{"orders":[]}][', "d": '{"orders":[{"order_id":6}]} \n', "e": '{"orders":{}}',
        "f": '{"orders":[2,{"order_id":8}],"inc',
    }
    parsed = staging.parse_documents(spark.createDataFrame(
        [("orders", None, "p", k, bytearray(v.encode())) for k, v in texts.items()],
        "source string, archive string, path string, file_name string, content binary"))
    assert {r["file_name"]: (r["status"], r["orders"]) for r in staging.export_status(parsed).collect()} == {
        "a": ("ok", 2), "b": ("salvaged", 0), "c": ("salvaged", 0), "d": ("ok", 1), "e": ("ok", 0), "f": ("salvaged", 2)}
    rows = staging.order_rows(parsed)
    assert {(r["source_file"], r["position"], r["order_id"]) for r in staging.flatten_orders(rows).collect()} == {
        ("a", 0, None), ("a", 1, 2), ("d", 0, 6), ("f", 0, None), ("f", 1, 8)}
    assert {(r["order_id"], r["order_product_id"], r["amount_inc_tax"]) for r in staging.flatten_products(rows).collect()} == {
        (2, None, None), (2, 3, Decimal("1.50"))}
    assert {r["ticket_id"] for r in staging.flatten_tickets(rows).collect()} == {None, 4}
    assert {(r["id"], r["name"]) for r in staging.reference_table(parsed, "venues").collect()} == {(None, None), (5, "Hall")}

"""The staged, warehouse and mart tables agree with a row-by-row restatement of the rules."""

from collections import Counter

import pytest

import brute_force as bf
from conftest import sample_dirs
from turnstile import jobs

import os
from pathlib import Path

FOLDERS = sample_dirs(Path(os.environ["TEST_DATA_DIR"]))


def rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_matches_brute_force(spark, folder):
    expected = Counter((r["source"], r["archive"], r["path"], r["file_name"], r["content"], r["status"])
                       for r in bf.ingest(folder))
    got = rows(jobs.ingest_raw_files(spark, folder),
               ["source", "archive", "path", "file_name", "content", "status"])
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_status_matches_brute_force(spark, folder):
    docs = bf.parse(bf.ingest(folder))
    expected = Counter((d["file_name"], d["status"], len(d["orders"])) for d in docs)
    got = rows(jobs.stage_order_exports(spark, folder), ["file_name", "status", "orders"])
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_tickets_match_brute_force(spark, folder):
    docs = bf.parse(bf.ingest(folder))
    cols = ["source_file", "position", "order_id", "order_product_id", "ticket_id", "session_id", "amount"]
    expected = Counter(tuple(r[c] for c in cols) for r in bf.latest(bf.flat_tickets(docs), "ticket_id"))
    assert rows(jobs.latest_tickets(spark, folder), cols) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_staged_venues_match_brute_force(spark, folder):
    docs = bf.parse(bf.ingest(folder))
    cols = ["source_file", "id", "name", "capacity"]
    expected = Counter(tuple(r.get(c) for c in cols) for r in bf.reference(docs, "venues"))
    assert rows(jobs.staged_venues(spark, folder), cols) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_tickets_match_brute_force(spark, folder):
    docs = bf.parse(bf.ingest(folder))
    cols = ["ticket_id", "order_id", "order_product_id", "session_id", "ext_id", "category_id", "amount",
            "ticket_date"]
    expected = Counter(tuple(r[c] for c in cols) for r in bf.fact_tickets(docs))
    assert rows(jobs.fact_tickets(spark, folder), cols) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_concessions_match_brute_force(spark, folder):
    docs = bf.parse(bf.ingest(folder))
    cols = ["transaction_id", "session_id", "amount", "match_date", "ext_id"]
    expected = Counter(tuple(r[c] for c in cols) for r in bf.fact_concessions(folder, bf.dim_match(docs)))
    assert rows(jobs.fact_concessions(spark, folder), cols) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_per_match_matches_brute_force(spark, folder):
    expected = bf.revenue_per_match(folder)
    got = {r["session_id"]: r for r in jobs.revenue_per_match(spark, folder).collect()}
    assert set(got) == set(expected)
    for sid, e in expected.items():
        g = got[sid]
        for c in ["name", "match_date", "competition_name", "venue_name", "ticket_revenue",
                  "concession_revenue", "total_revenue", "tickets_sold"]:
            assert g[c] == e[c], (sid, c)
        if e["fill_rate_pct"] is None:
            assert g["fill_rate_pct"] is None
        else:
            assert g["fill_rate_pct"] == pytest.approx(e["fill_rate_pct"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_law_total_equals_attributed_facts(spark, folder):
    """The mart's total equals the fact amounts attributed to known matches."""
    mart = jobs.revenue_per_match(spark, folder).collect()
    known = {r["session_id"] for r in mart}
    tickets = sum(r["amount"] for r in jobs.fact_tickets(spark, folder).collect()
                  if r["session_id"] in known and r["amount"] is not None)
    stands = sum(r["amount"] for r in jobs.fact_concessions(spark, folder).collect()
                 if r["session_id"] in known and r["amount"] is not None)
    assert sum(r["total_revenue"] for r in mart) == tickets + stands

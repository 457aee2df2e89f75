"""Drop folder, merged exports, revenue ledger and lake versions against a row-by-row restatement."""

import csv
import hashlib
import io
import os
import urllib.parse
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

import pytest

import brute_force as bf
from conftest import sample_dirs
from turnstile import jobs
from turnstile.plans import refresh, staging
from turnstile.session import fresh_dir
from turnstile.tables import Tables

FOLDERS = sample_dirs(Path(os.environ["TEST_DATA_DIR"]))


def encode(text):
    return urllib.parse.quote(text, safe="")


def ticket_state(docs):
    out = defaultdict(lambda: (Decimal("0.00"), 0))
    for t in bf.fact_tickets(docs):
        if t["session_id"] is not None:
            amount, n = out[t["session_id"]]
            out[t["session_id"]] = amount + (t["amount"] or 0), n + (t["ticket_id"] is not None)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_ledger_equals_a_replay_export_by_export(spark, folder):
    docs = sorted((d for d in bf.parse(bf.ingest(folder)) if d["status"] != "rejected"), key=lambda d: d["file_name"])
    want, before = set(), ticket_state([])
    for k, doc in enumerate(docs, 1):
        after = ticket_state(docs[:k])
        for session in {*before, *after}:
            (a, m), (b, n) = before[session], after[session]
            if (a, m) != (b, n):
                want.add((doc["file_name"], session, b, n, b - a, n - m))
        before = after
    rows = jobs.ticket_revenue_changes(spark, folder).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    total = Counter()
    for r in rows:
        total[r["session_id"]] += r["revenue_change"]
    for r in jobs.revenue_per_match(spark, folder).collect():
        assert total[r["session_id"]] == r["ticket_revenue"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_lake_versions(spark, folder):
    manifest = bf.load(folder, "lake_manifest")
    rows = defaultdict(lambda: [0, False, None])
    newest = {}
    for r in manifest:
        version = rows[r["source"], r["file_name"], r["sha256"].lower()]
        version[0] += 1
        version[2] = max(r["landed_at"], version[2] or r["landed_at"])
        newest[r["source"], r["file_name"]] = max(r["landed_at"], newest.get((r["source"], r["file_name"]), r["landed_at"]))
    landed = set()
    for name, r in bf.winners(bf.ingest(folder)).items():
        digest = hashlib.sha256(r["content"]).hexdigest()
        if not any((m["source"], m["file_name"], m["sha256"].lower(), m["landed_at"]) == (*name, digest, newest.get(name))
                   for m in manifest):
            rows[*name, digest][1] = True
            landed.add(name)
    want = {(*k, n, now, now if k[:2] in landed else at == newest[k[:2]]) for k, (n, now, at) in rows.items()}
    for _ in range(2):  # landing the same files again changes nothing
        got = [tuple(r) for r in jobs.lake_versions(spark, folder).collect()]
        assert len(got) == len(want) and set(got) == want
    assert sum(r[3] for r in got) == len(manifest)


def test_an_old_version_delivered_again_is_current(spark, tmp_path):
    from turnstile.sources import lake
    before = spark.createDataFrame([("s", "f", "AA", 1), ("s", "f", "bb", 2), ("s", "g", "cc", 1), ("s", "g", "dd", 3)],
                                   "source string, file_name string, sha256 string, landed_at int")
    landed = spark.createDataFrame([("s", "f", "aa", 3)], before.schema)
    assert {tuple(r)[1:] for r in lake.lake_versions(before, landed).collect()} == {
        ("f", "aa", 1, True, True), ("f", "bb", 1, False, False), ("g", "cc", 1, False, False), ("g", "dd", 1, False, True)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_exports_equal_a_full_rebuild(spark, folder):
    documents = staging.order_documents(Tables(spark, folder).ingested).cache()
    late = "crc32(file_name) % 3 = 0"
    out = fresh_dir(spark, "merge-test")
    refresh.merge_exports(documents.where(f"not {late}"), f"{out}/a")
    report = {r["table_name"]: r for r in refresh.merge_exports(documents.where(late), f"{out}/b", f"{out}/a").collect()}
    refresh.merge_exports(documents, f"{out}/whole")
    assert len(report) == 10
    for name, r in report.items():
        before, merged, whole = (spark.read.parquet(f"{out}/{part}/{name}").collect() for part in ("a", "b", "whole"))
        assert Counter(map(str, merged)) == Counter(map(str, whole))
        key = "id" if name.startswith("staged_") else {"latest_orders": "order_id", "latest_products": "order_product_id"}.get(
            name, f"{name[7:-1]}_id")
        old = {x[key]: x["source_file"] for x in before}
        assert (r["rows_before"], r["rows_after"], r["inserted"]) == (len(before), len(merged), len(merged) - len(before))
        assert r["replaced"] == sum(x[key] in old and old[x[key]] != x["source_file"] for x in merged)

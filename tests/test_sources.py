"""Sources and sinks: CSV round trip, table fallback, HTTP fetch with a fake server."""

import datetime as dt

from pyspark.sql import functions as F

from turnstile.sources import api
from turnstile.sources.parquet import read_first


def test_read_first_prefers_earlier_root(spark, tmp_path):
    live, snap = tmp_path / "live", tmp_path / "snap"
    spark.createDataFrame([(1,)], "x int").write.parquet(str(snap / "t.parquet"))
    assert read_first(spark, "t", str(live), str(snap)).first()["x"] == 1
    spark.createDataFrame([(2,)], "x int").write.parquet(str(live / "t"))
    assert read_first(spark, "t", str(live), str(snap)).first()["x"] == 2


def test_fetch_snapshots_with_fake_fetcher(spark):
    endpoints = spark.createDataFrame(
        [("billets", "https://api.invalid/v1/sales.json", None, None),
         ("meteo", "https://api.invalid/v1/weather", "city=x", "METEO_TOKEN"),
         ("prive", "https://api.invalid/v1/private", None, "MISSING_TOKEN"),
         ("panne", "https://api.invalid/v1/down", None, None)],
        "source string, url string, query string, auth_env_var string")

    def fake_fetch(url, query, token, timeout):
        # Made-up responses for the test; no network is used.
        if url.endswith("down"):
            raise TimeoutError("no answer")
        if url.endswith("weather"):
            assert token == "t0ken"
            return 200, "text/csv; charset=utf-8", b"a,b\n1,2\n"
        return 200, "application/json", b"{}"

    responses = api.fetch_snapshots(endpoints, fake_fetch, env={"METEO_TOKEN": "t0ken"})
    kept = {r["source"]: r for r in api.snapshot_files(responses).collect()}
    assert set(kept) == {"billets", "meteo"}
    assert kept["meteo"]["file_name"].endswith(".csv") and kept["billets"]["file_name"].endswith(".json")
    skipped = {r["source"]: r["reason"] for r in api.skipped_snapshots(responses).collect()}
    assert skipped == {"prive": "missing_token", "panne": "no_answer"}


def test_snapshot_name_uses_utc_time(spark):
    rows = spark.createDataFrame(
        [("src", "https://h.invalid/a/b.xml", None, None, True, 302, None,
          dt.datetime(2026, 1, 2, 3, 4, 5), b"<x/>")], api.RESPONSE_SCHEMA)
    got = api.snapshot_files(rows).select("file_name").first()[0]
    assert got == "src_20260102_030405.xml"
    assert api.snapshot_files(rows.withColumn("status_code", F.lit(404))).count() == 0


def test_snapshot_name_is_utc_in_any_session_zone(spark):
    rows = spark.createDataFrame(
        [("src", "https://h.invalid/a", None, None, True, 200, "text/plain",
          dt.datetime(2026, 1, 2, 23, 30, 0), b"x")], api.RESPONSE_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = api.snapshot_files(rows).select("file_name").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == api.snapshot_files(rows).select("file_name").first()[0]


def test_command_line_runs_a_job(spark, tmp_path):
    import os
    from pathlib import Path

    from turnstile.__main__ import available_jobs, main
    assert {"revenue_per_match", "daily_refresh", "stream_latest_tickets"} <= set(available_jobs())
    small = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    out = str(tmp_path / "mart")
    assert main(["revenue_per_match", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("session_id").distinct().count() > 0


def test_inflated_files_leave_a_task_in_bounded_pieces():
    import gzip

    import pyarrow as pa

    from turnstile.sources.registry import INFLATED_AT_ONCE, gunzip

    # Made-up contents: files of half a piece each, one without gzip content and one cut short.
    files = [bytes([i]) * (INFLATED_AT_ONCE // 2) for i in range(6)]
    packed = [gzip.compress(f) for f in files]
    pieces = list(gunzip.func(iter([pa.array([*packed, None, packed[0][:-9]], pa.binary())])))
    assert max(sum(len(r["data"] or b"") for r in p.to_pylist()) for p in pieces) <= INFLATED_AT_ONCE
    rows = [r for p in pieces for r in p.to_pylist()]
    assert [r["data"] for r in rows] == [*files, None, None] and [r["ok"] for r in rows] == [True] * 7 + [False]

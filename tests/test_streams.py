"""Streams give the batch result whatever the arrival order, batch split or restart."""

import os
from pathlib import Path

import pyarrow.parquet as pq

from turnstile import jobs
from turnstile.streaming import jobs as streams

SMALL = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def _split(table: str, target: Path, parts: int, reverse: bool = True) -> list[Path]:
    """Write the table as ``parts`` files, rows in reverse order so older files may come last."""
    t = pq.read_table(f"{SMALL}/{table}.parquet")
    idx = list(range(t.num_rows))[::-1] if reverse else list(range(t.num_rows))
    t = t.take(idx)
    step = max(1, -(-t.num_rows // parts))
    out = []
    for k in range(parts):
        piece = t.slice(k * step, step)
        if piece.num_rows:
            path = target / f"part-{k:03d}.parquet"
            out.append((path, piece))
    return out


def _drop(pieces, upto):
    for path, piece in pieces[:upto]:
        path.parent.mkdir(parents=True, exist_ok=True)
        if not path.exists():
            pq.write_table(piece, path)


def test_latest_tickets_stream_survives_restart(spark, tmp_path):
    folder = tmp_path / "in"
    pieces = _split("export_files", folder / "export_files", 4)
    work = tmp_path / "work"
    _drop(pieces, 2)
    streams.run_latest_tickets(spark, str(folder), str(work / "ck"), str(work / "t"), max_files=1)
    _drop(pieces, len(pieces))
    got = streams.run_latest_tickets(spark, str(folder), str(work / "ck"), str(work / "t"), max_files=1)
    cols = streams.TICKET_COLUMNS
    expected = {tuple(r[c] for c in cols) for r in jobs.latest_tickets(spark, SMALL).collect()}
    assert {tuple(r[c] for c in cols) for r in got.collect()} == expected
    again = streams.run_latest_tickets(spark, str(folder), str(work / "ck"), str(work / "t"), max_files=1)
    assert again.count() == len(expected)


def test_concession_stream_equals_mart(spark, tmp_path):
    folder = tmp_path / "in"
    pieces = _split("concession_rows", folder / "concession_rows", 3)
    _drop(pieces, 1)
    matches = jobs.dim_match(spark, SMALL)
    work = tmp_path / "work"
    streams.run_concession_revenue(spark, str(folder), matches, str(work / "ck"), str(work / "t"), max_files=1)
    _drop(pieces, len(pieces))
    got = streams.run_concession_revenue(spark, str(folder), matches, str(work / "ck"), str(work / "t"))
    mart = {r["session_id"]: r["concession_revenue"] for r in jobs.revenue_per_match(spark, SMALL).collect()}
    stands = jobs.fact_concessions(spark, SMALL).collect()
    counts = {}
    for r in stands:
        if r["session_id"] is not None:
            counts[r["session_id"]] = counts.get(r["session_id"], 0) + 1
    rows = {r["session_id"]: (r["transactions"], r["concession_revenue"]) for r in got.collect()}
    assert set(rows) == set(counts)
    for sid, (n, amount) in rows.items():
        assert n == counts[sid] and amount == mart[sid]


def test_landing_stream_equals_batch_landing(spark, tmp_path):
    folder = tmp_path / "in"
    pieces = _split("export_files", folder / "export_files", 3)
    _drop(pieces, 1)
    manifest = spark.read.parquet(f"{SMALL}/lake_manifest.parquet")
    work = str(tmp_path / "work")
    streams.run_land_exports(spark, str(folder), manifest, work, max_files=1)
    _drop(pieces, len(pieces))
    got = streams.run_land_exports(spark, str(folder), manifest, work, max_files=1)
    expected = {tuple(r) for r in jobs.land_raw_files(spark, SMALL).collect()}
    assert {tuple(r) for r in got.collect()} == expected
    landed = spark.read.parquet(f"{work}/lake").groupBy("source", "file_name", "sha256").count()
    assert landed.where("count > 1").count() == 0


def test_latest_tickets_stream_drops_ticket_missing_from_resend(spark, tmp_path):
    """A resent export with the same name and a greater path replaces the original whole."""
    import datetime as dt
    import gzip
    import json

    import pyarrow as pa

    def doc(tickets):
        # Made-up export for the test.
        return gzip.compress(json.dumps({"orders": [{"order_id": 1, "products": [
            {"order_product_id": 10, "is_cancelled": False,
             "tickets": [{"ticket_id": t, "amount": 5.0, "session_id": 7} for t in tickets]}]}]}).encode())

    schema = pa.schema([("source", pa.string()), ("archive", pa.string()), ("path", pa.string()),
                        ("modified_at", pa.timestamp("us", tz="UTC")), ("content", pa.binary())])
    folder = tmp_path / "in" / "export_files"
    folder.mkdir(parents=True)
    now = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    resend = pa.table({"source": ["orders"], "archive": ["/a.zip"],
                       "path": ["export/sftp/orders/resend/ORDERS_20260101_000000_1.json.gz"],
                       "modified_at": [now], "content": [doc([101])]}, schema=schema)
    original = pa.table({"source": ["orders"], "archive": ["/a.zip"],
                         "path": ["export/sftp/orders/ORDERS_20260101_000000_1.json.gz"],
                         "modified_at": [now], "content": [doc([101, 102])]}, schema=schema)
    pq.write_table(resend, folder / "part-000.parquet")
    work = tmp_path / "work"
    streams.run_latest_tickets(spark, str(tmp_path / "in"), str(work / "ck"), str(work / "t"))
    pq.write_table(original, folder / "part-001.parquet")
    got = streams.run_latest_tickets(spark, str(tmp_path / "in"), str(work / "ck"), str(work / "t"))
    assert [r["ticket_id"] for r in got.collect()] == [101]


def test_streams_read_tables_of_several_files(spark, tmp_path):
    """A table may be a folder named like the file: ``export_files.parquet/`` with its parts."""
    for table in ["export_files", "concession_rows", "lake_manifest"]:
        pieces = _split(table, tmp_path / f"{table}.parquet", 3)
        _drop(pieces, len(pieces))
    for stream, batch in [(jobs.stream_latest_tickets, jobs.latest_tickets), (jobs.stream_land_exports, jobs.land_raw_files)]:
        got = stream(spark, str(tmp_path))
        expected = batch(spark, SMALL).select(*got.columns)
        assert {tuple(r) for r in got.collect()} == {tuple(r) for r in expected.collect()}
    mart = {r["session_id"]: r["concession_revenue"] for r in jobs.revenue_per_match(spark, SMALL).collect()}
    running = jobs.stream_concession_revenue(spark, str(tmp_path)).collect()
    assert running and all(r["concession_revenue"] == mart[r["session_id"]] for r in running)


def test_landing_stream_repeats_a_batch_that_was_cut_short(spark, tmp_path):
    """A stop after a batch has written its winners, but before its commit, makes Spark run that batch again."""
    _drop(_split("export_files", tmp_path / "in" / "export_files", 2), 2)
    manifest = spark.read.parquet(f"{SMALL}/lake_manifest.parquet")
    work = tmp_path / "work"
    # What a first batch leaves if it is stopped while it writes.
    for table in ["winners", "lake"]:
        (work / table / "_temporary").mkdir(parents=True)
    streams.run_land_exports(spark, str(tmp_path / "in"), manifest, str(work), max_files=1)
    for commit in [work / "checkpoint/commits/1", work / "checkpoint/commits/.1.crc"]:
        commit.unlink(missing_ok=True)
    got = streams.run_land_exports(spark, str(tmp_path / "in"), manifest, str(work), max_files=1)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in jobs.land_raw_files(spark, SMALL).collect()}
    landed = spark.read.parquet(f"{work}/lake").groupBy("source", "file_name", "sha256").count()
    assert landed.where("count > 1").count() == 0


def test_ticket_stream_flattens_exports_that_are_parsed_already(spark, tmp_path):
    """Parsing has a query of its own, so the plan that takes the tickets stays small."""
    _drop(_split("export_files", tmp_path / "in" / "export_files", 1), 1)
    base = tmp_path / "work"
    streams.run_latest_tickets(spark, str(tmp_path / "in"), str(base / "ck"), str(base / "t"))
    documents = spark.read.parquet(str(base / "t-documents"))
    expected = jobs.stage_order_exports(spark, SMALL).select("file_name")
    assert {r[0] for r in documents.select("file_name").collect()} == {r[0] for r in expected.collect()}

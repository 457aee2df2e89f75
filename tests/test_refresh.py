"""The daily refresh: one run writes every layer; a second run lands nothing and gives the same tables."""

import os
from pathlib import Path

from turnstile import jobs
from turnstile.plans import refresh
from turnstile.tables import Tables

SMALL = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def test_refresh_twice_is_idempotent(spark, tmp_path):
    out = str(tmp_path / "daily")
    first = {tuple(r) for r in refresh.daily_refresh(spark, SMALL, out).collect()}
    lake_rows = spark.read.parquet(f"{out}/lake").count()
    second = {tuple(r) for r in refresh.daily_refresh(spark, SMALL, out).collect()}
    assert first == second
    assert spark.read.parquet(f"{out}/lake").count() == lake_rows
    assert first == {tuple(r) for r in jobs.revenue_per_match(spark, SMALL).collect()}
    runs = spark.read.parquet(f"{out}/runs").collect()
    assert len(runs) == 12 and {r["status"] for r in runs} == {"ok"}
    counts = {r["table_name"]: r["row_count"]
              for r in refresh.build_warehouse(Tables(spark, SMALL), str(tmp_path / "wh")).collect()}
    assert set(counts) == set(refresh.WAREHOUSE_TABLES)
    for name in refresh.WAREHOUSE_TABLES:
        assert spark.read.parquet(f"{out}/warehouse/{name}").count() == counts[name]


def test_refresh_stops_at_first_failure(spark, tmp_path):
    out = str(tmp_path / "broken")
    try:
        refresh.daily_refresh(spark, str(tmp_path / "no-such-folder"), out)
        raised = False
    except RuntimeError as exc:
        raised = "ingest" in str(exc)
    assert raised
    runs = spark.read.parquet(f"{out}/runs").collect()
    assert [(r["step"], r["status"]) for r in runs] == [("ingest", "failed")]

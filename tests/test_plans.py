"""Plan shape: Python runs only in the inflate step; scans read only the columns they need."""

import os
from pathlib import Path

from turnstile import jobs

SMALL = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_exports_are_inflated_once_and_the_mart_reads_the_written_parse(spark):
    ingest = jobs.ingest_raw_files(spark, SMALL)._jdf.queryExecution().optimizedPlan().toString()
    assert ingest.count("ArrowEvalPython") == 1
    mart = _optimized(jobs.revenue_per_match(spark, SMALL))
    assert "EvalPython" not in mart and "InMemoryRelation" not in mart


def test_concession_scan_prunes_columns(spark):
    df = jobs.concession_family_mix(spark, SMALL)
    df.collect()
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "concession_rows" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "moyen_paiement" not in schema and "match_id" not in schema


def test_shop_scan_reads_only_needed_columns(spark):
    df = jobs.shop_attribution_summary(spark, SMALL)
    df.collect()
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "shop_rows" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        assert "ligne_designation" not in line.split("ReadSchema:")[1]


def test_no_job_plans_a_cross_or_nested_loop_join(spark, monkeypatch):
    from turnstile.__main__ import available_jobs
    # Tables that a job would write first are planned in place, so their own plans are seen.
    monkeypatch.setattr(jobs, "_saved", lambda table, *_: table)
    monkeypatch.setattr(jobs.refresh, "stage_exports", lambda *_: None)
    shared = jobs.Tables(spark, SMALL)  # the exports are parsed once for all jobs
    monkeypatch.setattr(jobs, "Tables", lambda *_: shared)
    skip = {"daily_refresh", "build_warehouse", "train_revenue_model", "revenue_export", "dim_date"}
    bad = []
    for name, fn in sorted(available_jobs().items()):
        if name.startswith("stream_") or name in skip:
            continue
        plan = fn(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
        if "CartesianProduct" in plan or "BroadcastNestedLoopJoin" in plan:
            bad.append(name)
    assert bad == []

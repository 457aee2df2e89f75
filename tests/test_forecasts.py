"""Scenario scoring, forecasts against the last meeting and text briefs on the sample tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from turnstile import jobs
from turnstile.plans import model
from turnstile.tables import Tables

SMALL = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="module")
def trained(spark):
    rows = model.training_rows(Tables(spark, SMALL).match_history)
    return model.train(rows)


def _predict(coefs, comp, venue, month, weekend):
    if None in (comp, venue, month, weekend):
        return None
    return (coefs["intercept"] + coefs.get(f"competition_name={comp}", 0.0) + coefs.get(f"venue_name={venue}", 0.0)
            + month * coefs["month"] + weekend * coefs["is_weekend"])


def test_score_scenarios(spark, trained):
    scenarios = pq.read_table(f"{SMALL}/scenarios.parquet").to_pylist()
    got = {r["scenario_id"]: r["predicted_revenue"] for r in jobs.score_scenarios(spark, SMALL).collect()}
    assert set(got) == {s["scenario_id"] for s in scenarios}
    for s in scenarios:
        want = _predict(trained.coefficients, s["competition_name"], s["venue_name"], s["month"], s["is_weekend"])
        assert (got[s["scenario_id"]] is None) == (want is None)
        if want is not None:
            assert got[s["scenario_id"]] == pytest.approx(want, rel=1e-9, abs=1e-6)


def test_forecast_vs_last_meeting(spark, trained):
    scenarios = pq.read_table(f"{SMALL}/scenarios.parquet").to_pylist()
    last = {r["opponent"]: r for r in jobs.head_to_head(spark, SMALL).collect()}
    mae = jobs.validate_revenue_model(spark, SMALL).first()["mae"]
    got = {r["scenario_id"]: r for r in jobs.forecast_vs_last_meeting(spark, SMALL).collect()}
    assert set(got) == {s["scenario_id"] for s in scenarios}
    for s in scenarios:
        m = last.get(s["opponent"]) if s["opponent"] is not None else None
        pick = {c: s[c] if s[c] is not None else (m[f"last_{c}"] if m else None)
                for c in ("competition_name", "venue_name", "month", "is_weekend")}
        g = got[s["scenario_id"]]
        assert all(g[c] == v for c, v in pick.items())
        want = _predict(trained.coefficients, *pick.values())
        if want is None:
            assert g["predicted_revenue"] is None and g["low"] is None
            continue
        assert g["predicted_revenue"] == pytest.approx(want, rel=1e-9, abs=1e-6)
        assert g["high"] - g["predicted_revenue"] == pytest.approx(mae)
        if m is None:
            assert g["last_session_id"] is None and g["delta"] is None
        else:
            assert g["delta"] == pytest.approx(want - m["last_total_revenue"], rel=1e-9, abs=1e-6)


def test_briefs_one_text_per_kpi_row_and_scenario(spark):
    briefs = jobs.revenue_briefs(spark, SMALL).collect()
    kpis = jobs.revenue_kpis(spark, SMALL).count()
    scenarios = pq.read_table(f"{SMALL}/scenarios.parquet").num_rows
    assert sum(b["kind"] == "kpi" for b in briefs) == kpis
    assert sum(b["kind"] == "forecast" for b in briefs) == scenarios
    assert all(b["text"] and ("€" in b["text"] or "n.c." in b["text"]) for b in briefs)

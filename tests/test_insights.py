"""Revenue drivers, season forecast, report text, uptake at the stands and warehouse checks against plain Python."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import sample_dirs
from turnstile import jobs
from turnstile.plans import integrity, model, refresh, revenue

FOLDERS = sample_dirs(Path(os.environ["TEST_DATA_DIR"]))


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_drivers(spark, folder):
    history = jobs.match_history(spark, folder)
    got = {(r["factor"], r["level"]): r for r in rows(revenue.revenue_drivers(history))}
    history, seen = rows(history), set()
    for factor in ("competition_name", "venue_name", "day_name", "month"):
        known = [r for r in history if r[factor] is not None]
        mean = sum(r["total_revenue"] for r in known) / len(known)
        groups = defaultdict(list)
        for r in known:
            groups[str(r[factor])].append(r["total_revenue"])
        whole = sum((r["total_revenue"] - mean) ** 2 for r in known)
        share = sum(len(g) * (sum(g) / len(g) - mean) ** 2 for g in groups.values()) / whole if whole else None
        for level, g in groups.items():
            r = got[factor, level]
            assert r["matches"] == len(g) and r["mean_revenue"] == pytest.approx(sum(g) / len(g))
            assert r["explained_share"] == (pytest.approx(share) if whole else None)
            seen.add((factor, level))
    assert seen == set(got)


def test_equal_revenues_explain_nothing(spark):
    history = spark.createDataFrame([("a", "v", "Monday", 1, 0.1), ("b", None, "Monday", 2, 0.1), ("b", "w", None, 3, 0.1)],
                                    "competition_name string, venue_name string, day_name string, month int, total_revenue double")
    got = revenue.revenue_drivers(history).collect()
    assert len(got) == 8 and {r["explained_share"] for r in got} == {None}


def test_later_sales_change_no_forecast(spark):
    day = dt.date(2026, 1, 1)
    # Invented matches, some after the season's end.
    matches = [(i, "x", f"T{i % 5}", day + dt.timedelta(days=9 * i), ["Coupe", "Ligue", "New"][i % 2 + (i > 38)], f"V{i % 3}",
                i % 12 + 1, i % 2, 1000.0 + 37 * i % 211) for i in range(40)] + [(99, "x", "T", None, "Coupe", "V1", 1, 0, 5.0)]
    history = spark.createDataFrame(matches, "session_id bigint, name string, opponent string, match_date date, competition_name string, "
                                             "venue_name string, month int, is_weekend int, total_revenue double")
    end = day + dt.timedelta(days=200)
    later = F.col("match_date") > F.lit(end)
    forecasts = {r["session_id"]: r["predicted_revenue"] for r in model.forecast_season(history, end).collect()}
    assert set(forecasts) == {m[0] for m in matches if m[3] and m[3] > end}
    changed = history.withColumn("total_revenue", F.when(later, 1e9).otherwise(F.col("total_revenue")))
    assert {r["session_id"]: r["predicted_revenue"] for r in model.forecast_season(changed, end).collect()} == forecasts
    trained = model.train(model.training_rows(history.where(~later)))
    want = {r["session_id"]: r["predicted_revenue"] for r in model.score(history.where(later), trained.coefficients).collect()}
    assert forecasts == pytest.approx(want)


def test_report_text(spark):
    forecasts = spark.createDataFrame([(1, " Lions", 1234567.8, 2.5, 5.2), (2, None, -12.4, None, -12340.0), (3, "x", None, 3.5, None)],
                                      "scenario_id bigint, opponent string, predicted_revenue double, last_total_revenue double, delta double")
    assert [tuple(r) for r in model.forecast_report(forecasts, 109301.0).orderBy("scenario_id").collect()] == [
        (1, " Lions", "1 234 568 €", "2 €", "+5 €", "± 109 301 €"), (2, None, "-12 €", None, "-12 340 €", "± 109 301 €"),
        (3, "x", None, "4 €", None, "± 109 301 €")]
    assert {r["margin"] for r in model.forecast_report(forecasts, None).collect()} == {None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_uptake_at_the_stands(spark, folder):
    tickets, stands = rows(jobs.fact_tickets(spark, folder)), rows(jobs.fact_concessions(spark, folder))
    buyers, spent = defaultdict(set), defaultdict(lambda: defaultdict(list))
    for t in tickets:
        if t["ext_id"] is not None:
            buyers[t["session_id"]].add(t["ext_id"])
    for s in stands:
        spent[s["session_id"]][s["ext_id"]].append(s["amount"] or Decimal(0))
    got = rows(jobs.concession_uptake_per_match(spark, folder))
    assert len(got) == jobs.dim_match(spark, folder).count()
    for r in got:
        s = r["session_id"]
        mine, sales = (buyers[s], spent[s]) if s is not None else (set(), {})
        both = mine & set(sales)
        assert (r["ticket_buyers"], r["stand_buyers"]) == (len(mine), len(both))
        assert r["buyer_amount"] == sum(sum(sales[e]) for e in both)
        assert r["other_amount"] == sum(sum(v) for e, v in sales.items() if e is not None and e not in mine)
        assert r["anonymous_amount"] == sum(sales.get(None, []))


@pytest.mark.parametrize("folder", FOLDERS)
def test_seats_sold_twice(spark, folder):
    latest = {r["ticket_id"]: r for r in rows(jobs.latest_tickets(spark, folder))}
    orders = {r["order_id"]: r["source_file"] for r in rows(jobs.latest_orders(spark, folder)) if r["order_id"] is not None}
    known, seats = {r["session_id"] for r in rows(jobs.dim_match(spark, folder))} - {None}, defaultdict(list)
    for t in rows(jobs.fact_tickets(spark, folder)):
        if t["ticket_id"] is not None and t["session_id"] in known and latest[t["ticket_id"]]["seat_id"] is not None:
            seats[t["session_id"], latest[t["ticket_id"]]["seat_id"]].append(t)
    want = {(*k, len(ts), len({t["order_id"] for t in ts} - {None}), sum((t["amount"] or 0 for t in ts), Decimal(0)),
             sum(latest[t["ticket_id"]]["source_file"] < orders.get(t["order_id"], "") for t in ts))
            for k, ts in seats.items() if len(ts) > 1}
    assert {tuple(r) for r in jobs.double_sold_seats(spark, folder).collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_warehouse_integrity(spark, folder):
    tables = {name: rows(getattr(jobs, name)(spark, folder)) for name in refresh.WAREHOUSE_TABLES}
    want = set()
    for fact, (amount, keys) in integrity.LINKS.items():
        for key, (dim, column) in keys.items():
            known = {r[column] for r in tables[dim]} - {None}
            loose = [r for r in tables[fact] if r[key] not in known]
            empty = sum(r[key] is None for r in loose)
            want.add((fact, key, len(tables[fact]), empty, len(loose) - empty, sum((r[amount] or 0 for r in loose), Decimal(0))))
    assert {tuple(r) for r in jobs.warehouse_integrity(spark, folder).collect()} == want and len(want) == 13

"""Reports and audits agree with plain-Python computations over the verified staged and fact tables."""

import math
import os
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest

from conftest import sample_dirs
from turnstile import jobs

FOLDERS = sample_dirs(Path(os.environ["TEST_DATA_DIR"]))


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_match_counts(spark, folder):
    per = defaultdict(set)
    seen = set()
    for r in _rows(jobs.fact_tickets(spark, folder)):
        if r["ext_id"] is not None:
            seen.add(r["ext_id"])
            if r["session_id"] is not None:
                per[r["ext_id"]].add(r["session_id"])
    expected = {e: (len(per[e]), next(iter(per[e])) if len(per[e]) == 1 else None) for e in seen}
    got = {r["ext_id"]: (r["matches"], r["single_session_id"]) for r in _rows(jobs.customer_match_counts(spark, folder))}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_concession_date_mapping(spark, folder):
    per_day = defaultdict(list)
    for m in _rows(jobs.dim_match(spark, folder)):
        if m["match_date"] is not None:
            per_day[m["match_date"]].append(m["session_id"])
    tx, amount = defaultdict(int), defaultdict(list)
    for r in _rows(jobs.fact_concessions(spark, folder)):
        if r["match_date"] is not None:
            tx[r["match_date"]] += 1
            if r["amount"] is not None:
                amount[r["match_date"]].append(r["amount"])
    expected = {d: (tx[d], sum(amount[d]) if amount[d] else None, len(per_day[d]),
                    per_day[d][0] if len(per_day[d]) == 1 else None) for d in tx}
    got = {r["match_date"]: (r["transactions"], r["amount"], r["sessions"], r["session_id"])
           for r in _rows(jobs.concession_date_mapping(spark, folder))}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_shop_attribution_law(spark, folder):
    shop = _rows(jobs.fact_shop(spark, folder))
    summary = _rows(jobs.shop_attribution_summary(spark, folder))
    assert sum(r["total"] for r in summary) == sum((r["total"] for r in shop if r["total"] is not None), Decimal(0))
    assert sum(r["lines"] for r in summary) == len(shop)
    assert len({r["session_id"] for r in summary}) == len(summary)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ticket_sales_pace(spark, folder):
    dates = {m["session_id"]: m["match_date"] for m in _rows(jobs.dim_match(spark, folder))
             if m["match_date"] is not None and m["session_id"] is not None}
    per = defaultdict(int)
    present = set()
    for t in _rows(jobs.fact_tickets(spark, folder)):
        if t["session_id"] in dates and t["ticket_date"] is not None:
            k = (t["session_id"], (dates[t["session_id"]] - t["ticket_date"]).days)
            present.add(k)
            per[k] += t["ticket_id"] is not None
    got = {(r["session_id"], r["days_before"]): (r["tickets"], r["cumulative_tickets"])
           for r in _rows(jobs.ticket_sales_pace(spark, folder))}
    expected = {k: (per[k], sum(per[j] for j in present if j[0] == k[0] and j[1] >= k[1])) for k in present}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximations_stay_within_bounds(spark, folder):
    known = {m["session_id"] for m in _rows(jobs.dim_match(spark, folder))}
    buyers, amounts = defaultdict(set), defaultdict(list)
    for t in _rows(jobs.fact_tickets(spark, folder)):
        if t["session_id"] in known:
            if t["ext_id"] is not None:
                buyers[t["session_id"]].add(t["ext_id"])
            if t["amount"] is not None:
                amounts[t["session_id"]].append(float(t["amount"]))
    est = {r["session_id"]: r["buyers_estimate"] for r in _rows(jobs.approx_distinct_buyers_per_match(spark, folder))}
    assert set(est) == set(buyers)
    for s, b in buyers.items():
        assert abs(est[s] - len(b)) <= 0.05 * len(b)
    quant = {r["session_id"]: r for r in _rows(jobs.approx_ticket_amount_quantiles(spark, folder))}
    assert set(quant) == set(amounts)
    for s, values in amounts.items():
        values.sort()
        n = len(values)
        assert quant[s]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = quant[s][col]
            share = sum(1 for x in values if x <= v) / n
            exact = next(x for x in values if sum(1 for y in values if y <= x) / n >= q)
            assert v in values and (abs(share - q) <= 0.01 or v == exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_audits(spark, folder):
    flat = _rows(jobs.flatten_orders(spark, folder))
    files = defaultdict(set)
    versions = defaultdict(set)
    for r in flat:
        if r["order_id"] is not None:
            files[r["order_id"]].add(r["source_file"])
            versions[r["order_id"]].add(tuple(v for k, v in sorted(r.items()) if k not in ("source_file", "position")))
    expected = {o: (len(f), min(f), max(f), len(versions[o]) > 1) for o, f in files.items() if len(f) >= 2}
    got = {r["order_id"]: (r["files"], r["first_file"], r["last_file"], r["changed"])
           for r in _rows(jobs.reexported_orders(spark, folder))}
    assert got == expected

    payments = _rows(jobs.latest_payments(spark, folder))
    acc = defaultdict(lambda: [0, 0, 0, set(), set()])
    for p in payments:
        if p["order_id"] is None:
            continue
        a = acc[p["order_id"]]
        if p["is_cancelled"] is True:
            a[0] += 1
            a[3].add(p["amount"])
        elif p["is_cancelled"] is False:
            a[1] += 1
            a[4].add(p["amount"])
        else:
            a[2] += 1
    expected = {o: (a[0], a[1], a[2], bool((a[3] & a[4]) - {None})) for o, a in acc.items() if a[0] > 0}
    got = {r["order_id"]: (r["cancelled"], r["live"], r["unknown"], r["retried"])
           for r in _rows(jobs.cancelled_payment_audit(spark, folder))}
    assert got == expected

    orders = _rows(jobs.latest_orders(spark, folder))
    ids, count = defaultdict(set), defaultdict(int)
    for o in orders:
        if o["ext_id"] is not None:
            count[o["ext_id"]] += 1
            if o["customer_id"] is not None:
                ids[o["ext_id"]].add(o["customer_id"])
    expected = {e: (len(s), min(s), max(s), count[e]) for e, s in ids.items() if len(s) >= 2}
    got = {r["ext_id"]: (r["ids"], r["min_customer_id"], r["max_customer_id"], r["orders"])
           for r in _rows(jobs.customer_id_conflicts(spark, folder))}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_payment_balance(spark, folder):
    zero = Decimal("0.00")
    prod, chg, paid = defaultdict(lambda: zero), defaultdict(lambda: zero), defaultdict(lambda: zero)
    for p in _rows(jobs.latest_products(spark, folder)):
        if p["is_cancelled"] is False and p["amount_inc_tax"] is not None:
            prod[p["order_id"]] += p["amount_inc_tax"]
    for c in _rows(jobs.fact_charges(spark, folder)):
        if c["amount"] is not None:
            chg[c["order_id"]] += c["amount"]
    for y in _rows(jobs.fact_payments(spark, folder)):
        if y["amount"] is not None:
            paid[y["order_id"]] += y["amount"]
    got = {r["order_id"]: r for r in _rows(jobs.order_payment_balance(spark, folder))}
    orders = [o for o in _rows(jobs.latest_orders(spark, folder)) if o["order_id"] is not None]
    assert set(got) == {o["order_id"] for o in orders}
    for o in orders:
        g = got[o["order_id"]]
        k = o["order_id"]
        assert (g["products_amount"], g["charges_amount"], g["paid_amount"]) == (prod[k], chg[k], paid[k])
        assert g["balance"] == paid[k] - prod[k] - chg[k] and g["ext_id"] == o["ext_id"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_month_and_domain_reports(spark, folder):
    mart = _rows(jobs.revenue_per_match(spark, folder))
    per = defaultdict(lambda: [0, 0, Decimal(0), 0])
    import datetime as dt
    for m in mart:
        d = m["match_date"]
        if d is not None and dt.date(2025, 7, 1) <= d <= dt.date(2026, 12, 31):
            p = per[(d.year, d.month)]
            p[0] += 1
            p[1] += d.weekday() >= 5
            p[2] += m["total_revenue"]
            p[3] += m["tickets_sold"]
    got = {(r["year"], r["month"]): [r["matches"], r["weekend_matches"], r["total_revenue"], r["tickets_sold"]]
           for r in _rows(jobs.revenue_by_month(spark, folder))}
    assert got == {k: v for k, v in per.items()}
    dom = _rows(jobs.value_domains(spark, folder))[0]
    assert dom["competitions"] == sorted({m["competition_name"] for m in mart} - {None})
    assert dom["venues"] == sorted({m["venue_name"] for m in mart} - {None})
    assert dom["opponents"] == sorted({m["name"].split(" - ")[-1] for m in mart if m["name"] is not None})
    assert dom["max_total_revenue"] == max(m["total_revenue"] for m in mart)
    assert not math.isnan(float(dom["max_total_revenue"]))


def _shop_total(text):
    import re
    if text is None:
        return None
    t = text.replace(",", ".")
    if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", t):
        return None
    return Decimal(t.strip()).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")


def _shop_date(text):
    import datetime as dt
    import re
    if text is None:
        return None
    for rx, fmt in ((r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y"), (r"\d{2}-\d{2}-\d{4}", "%d-%m-%Y"),
                    (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")):
        if re.fullmatch(rx, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_shop_and_customers(spark, folder):
    import pyarrow.parquet as pq
    tickets = _rows(jobs.fact_tickets(spark, folder))
    sessions = defaultdict(set)
    for t in tickets:
        if t["ext_id"] is not None and t["session_id"] is not None:
            sessions[t["ext_id"]].add(t["session_id"])
    shop_raw = pq.read_table(f"{folder}/shop_rows.parquet").to_pylist()
    expected = []
    for r in shop_raw:
        ext = None if r["vente_client"] == "" else r["vente_client"]
        s = sessions.get(ext, set()) if ext is not None else set()
        expected.append((r["ligne_ligne"], ext, next(iter(s)) if len(s) == 1 else None,
                         _shop_total(r["ligne_total"]), _shop_date(r["vente_date"])))
    got = [(r["line_id"], r["ext_id"], r["session_id"], r["total"], r["sale_date"])
           for r in _rows(jobs.fact_shop(spark, folder))]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))

    orders = _rows(jobs.latest_orders(spark, folder))
    stands = pq.read_table(f"{folder}/concession_rows.parquet").to_pylist()
    keys = {}
    for o in orders:
        if o["ext_id"]:
            cur = keys.get(o["ext_id"])
            cid = o["customer_id"]
            keys[o["ext_id"]] = cid if cur is None else (cur if cid is None else min(cur, cid))
    for e in [r["ext_id"] for r in stands] + [r["vente_client"] for r in shop_raw]:
        if e:
            keys.setdefault(e, None)
    got = {r["ext_id"]: r["customer_id"] for r in _rows(jobs.dim_customer(spark, folder))}
    assert got == keys

    spend = {r["ext_id"]: r for r in _rows(jobs.customer_spend_across_sources(spark, folder))}
    assert set(spend) == set(keys)
    zero = Decimal("0.00")
    tick = defaultdict(lambda: zero)
    for t in tickets:
        if t["ext_id"] is not None and t["amount"] is not None:
            tick[t["ext_id"]] += t["amount"]
    shop_sum = defaultdict(lambda: zero)
    for line in _rows(jobs.fact_shop(spark, folder)):
        if line["ext_id"] is not None and line["total"] is not None:
            shop_sum[line["ext_id"]] += line["total"]
    for e, r in spend.items():
        assert r["ticket_amount"] == tick[e] and r["shop_total"] == shop_sum[e]
        assert r["total_spend"] == r["ticket_amount"] + r["concession_amount"] + r["shop_total"]

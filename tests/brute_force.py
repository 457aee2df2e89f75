"""A plain-Python restatement of the pipeline, row by row, used as the expected result.

It reads the raw Parquet tables with pyarrow and applies the documented rules
with dictionaries and loops; it shares no code with the library.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import re
import zlib
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


REGISTRY = [("orders", True, "export/sftp/orders/*.json.gz"),
            ("orders", False, "/landing/drop/orders/ORDERS_*.json"),
            ("fb_transactions", True, "export/sftp/fb_transactions.csv"),
            ("boutique_ventes_avoirs", True, "export/sftp/boutique_ventes_avoirs.csv")]


def _glob(path: str, pattern: str) -> bool:
    return re.fullmatch(".*".join(re.escape(p) for p in pattern.split("*")), path, re.S) is not None


def ingest(folder: str) -> list[dict]:
    seen, out = set(), []
    for r in load(folder, "export_files"):
        if not any(r["source"] == s and (r["archive"] is not None) == zipped and _glob(r["path"], p)
                   for s, zipped, p in REGISTRY):
            continue
        key = (r["source"], r["archive"], r["path"], r["modified_at"], r["content"])
        if key in seen:
            continue
        seen.add(key)
        name = r["path"].rsplit("/", 1)[-1]
        if name.lower().endswith(".gz"):
            name = name[:-3]
        content, status = r["content"], "ok"
        if r["path"].lower().endswith(".gz"):
            try:
                content = gzip.decompress(r["content"])
            except (OSError, EOFError, zlib.error):
                content, status = None, "rejected"
        out.append(dict(source=r["source"], archive=r["archive"], path=r["path"], file_name=name,
                        content=content, status=status))
    return out


def winners(ingested: list[dict]) -> dict:
    best = {}
    for r in ingested:
        if r["status"] != "ok":
            continue
        k = (r["source"], r["file_name"])
        rank = (r["path"], r["archive"] is not None, r["archive"] or "")
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def parse(ingested: list[dict]) -> list[dict]:
    docs = []
    for (source, name), r in sorted(winners(ingested).items()):
        if source != "orders" or not re.fullmatch(r"ORDERS_.*\.json", name, re.S):
            continue
        try:
            text = r["content"].decode("utf-8")
        except UnicodeDecodeError:
            docs.append(dict(r, status="rejected", reason="invalid_utf8", orders=[], included=None))
            continue
        doc = None
        try:
            doc = json.loads(text)
        except ValueError:
            pass
        if isinstance(doc, dict):
            docs.append(dict(r, status="ok", reason=None, orders=doc.get("orders") or [],
                             included=doc.get("included")))
            continue
        start = text.find("[")
        try:
            arr = json.JSONDecoder().raw_decode(text, start)[0] if start >= 0 else None
        except ValueError:
            arr = None
        if isinstance(arr, list):
            docs.append(dict(r, status="salvaged", reason=None, orders=arr, included=None))
        else:
            docs.append(dict(r, status="rejected", reason="invalid_json", orders=[], included=None))
    return docs


def money(v):
    if v is None:
        return None
    return Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _g(obj, *keys):
    for k in keys:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(k)
    return obj


def flat_tickets(docs):
    out = []
    for d in docs:
        for pos, o in enumerate(d["orders"]):
            for pi, p in enumerate(_g(o, "products") or []):
                for ti, t in enumerate(_g(p, "tickets") or []):
                    out.append(dict(source_file=d["file_name"], position=pos, _rank=(pi, ti),
                                    order_id=_g(o, "order_id"), order_product_id=_g(p, "order_product_id"),
                                    ticket_id=_g(t, "ticket_id"), session_id=_g(t, "session_id"),
                                    category_id=_g(t, "category_id"), amount=money(_g(t, "amount")),
                                    creation_date=_g(t, "creation_date")))
    return out


def flat_products(docs):
    out = []
    for d in docs:
        for pos, o in enumerate(d["orders"]):
            for pi, p in enumerate(_g(o, "products") or []):
                out.append(dict(source_file=d["file_name"], position=pos, _rank=(pi,),
                                order_id=_g(o, "order_id"), order_product_id=_g(p, "order_product_id"),
                                is_cancelled=_g(p, "is_cancelled")))
    return out


def flat_orders(docs):
    out = []
    for d in docs:
        for pos, o in enumerate(d["orders"]):
            out.append(dict(source_file=d["file_name"], position=pos, _rank=(),
                            order_id=_g(o, "order_id"), ext_id=_g(o, "customer", "external_id"),
                            customer_id=_g(o, "customer", "customer_id"),
                            creation_date=_g(o, "creation_date")))
    return out


def latest(rows, key):
    best = {}
    for r in rows:
        rank = (r["source_file"], tuple(-x for x in (r["position"], *r["_rank"])))
        k = r[key]
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return [v[1] for v in best.values()]


def reference(docs, name):
    best = {}
    for d in docs:
        if d["status"] != "ok":
            continue
        for idx, r in enumerate(_g(d["included"], name) or []):
            rank = (d["file_name"], -idx)
            k = _g(r, "id")
            if k not in best or rank > best[k][0]:
                best[k] = (rank, dict(r or {}, source_file=d["file_name"]))
    return [v[1] for v in best.values()]


def prefix_date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text[:10]):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def lenient_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?", text.strip(" "), re.S)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def dim_match(docs):
    venues = {v["id"]: v for v in reference(docs, "venues")}
    comps = {c["id"]: c for c in reference(docs, "competitions")}
    out = []
    for s in reference(docs, "sessions"):
        v = venues.get(s.get("venue_id")) if s.get("venue_id") is not None else None
        c = comps.get(s.get("competition_id")) if s.get("competition_id") is not None else None
        out.append(dict(session_id=s.get("id"), name=s.get("name"), match_date=prefix_date(s.get("start_at")),
                        venue_name=(v or {}).get("name"), venue_capacity=(v or {}).get("capacity"),
                        competition_name=(c or {}).get("name")))
    return out


def fact_tickets(docs):
    products = latest(flat_products(docs), "order_product_id")
    live = {p["order_product_id"] for p in products if p["is_cancelled"] is False and p["order_product_id"] is not None}
    orders = {o["order_id"]: o for o in latest(flat_orders(docs), "order_id") if o["order_id"] is not None}
    out = []
    for t in latest(flat_tickets(docs), "ticket_id"):
        if t["order_product_id"] in live:
            o = orders.get(t["order_id"]) if t["order_id"] is not None else None
            out.append(dict(ticket_id=t["ticket_id"], order_id=t["order_id"],
                            order_product_id=t["order_product_id"], session_id=t["session_id"],
                            ext_id=(o or {}).get("ext_id"), category_id=t["category_id"], amount=t["amount"],
                            ticket_date=prefix_date(t["creation_date"])))
    return out


def fact_concessions(folder, matches):
    per_day = {}
    for m in matches:
        if m["match_date"] is not None:
            per_day.setdefault(m["match_date"], []).append(m["session_id"])
    out = []
    for r in load(folder, "concession_rows"):
        d = lenient_date(r["date_match"])
        ids = per_day.get(d, []) if d else []
        out.append(dict(transaction_id=r["transaction_id"], session_id=ids[0] if len(ids) == 1 else None,
                        amount=r["montant"], match_date=d, ext_id=None if r["ext_id"] == "" else r["ext_id"]))
    return out


def revenue_per_match(folder):
    docs = parse(ingest(folder))
    matches = dim_match(docs)
    tickets = fact_tickets(docs)
    stands = fact_concessions(folder, matches)
    out = {}
    for m in matches:
        sid = m["session_id"]
        tr = sum((t["amount"] for t in tickets if sid is not None and t["session_id"] == sid
                  and t["amount"] is not None), Decimal("0.00"))
        sold = sum(1 for t in tickets if sid is not None and t["session_id"] == sid and t["ticket_id"] is not None)
        cr = sum((c["amount"] for c in stands if sid is not None and c["session_id"] == sid
                  and c["amount"] is not None), Decimal("0.00"))
        cap = m["venue_capacity"]
        out[sid] = dict(m, ticket_revenue=tr, concession_revenue=cr, total_revenue=tr + cr, tickets_sold=sold,
                        fill_rate_pct=None if not cap else sold / cap * 100.0)
    return out

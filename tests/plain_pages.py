"""Plain-Python versions of the page jobs, for tests.

Each function reads the landed table with pyarrow and computes the expected
rows with the standard library only, one page at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def pages(root: str) -> list[dict]:
    return pq.read_table(f"{root}/api_pages.parquet").to_pylist()


def _loads(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def _naive(t):
    if t is None:
        return None
    return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


def _iso(text):
    if not isinstance(text, str):
        return None
    t = text.strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        return dt.datetime.fromisoformat(t)
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?", t):
        return None
    m = re.match(r"(.*?\d{2}:\d{2}(?::\d{2})?)(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$", t)
    base, frac, zone = m.group(1), m.group(2) or "", m.group(3) or ""
    frac = frac[:7] if frac else ""
    value = dt.datetime.fromisoformat(base.replace(" ", "T") + (frac[:7] if frac else "") + ("+00:00" if zone in ("", "Z") else zone))
    return _naive(value)


def ok(rows, source=None):
    return [r for r in rows if r["status_code"] == 200 and r["body"] is not None and (source is None or r["source"] == source)]


def page_drain(root):
    by_key = {}
    for r in ok(pages(root)):
        by_key.setdefault((r["source"], r["work_key"]), []).append(r)
    out = []
    for (source, key), rs in by_key.items():
        rs.sort(key=lambda r: (r["page_no"], r["page_id"]))
        prev = None
        for r in rs:
            if prev is not None and r["body"] == prev:
                break
            out.append((r["page_id"], source, key, r["page_no"]))
            prev = r["body"]
    return out


def _records(body):
    if isinstance(body, list):
        return body
    if not isinstance(body, dict):
        return None
    for path in (("results",), ("value",), ("d", "results"), ("items",), ("result", "responses")):
        node = body
        for p in path:
            node = node.get(p) if isinstance(node, dict) else None
        if isinstance(node, list):
            return node
    return None


def unwrap_pages(root):
    out = []
    for r in ok(pages(root)):
        recs = _records(_loads(r["body"]))
        for i, rec in enumerate(recs or []):
            out.append((r["page_id"], r["source"], i, json.dumps(rec, sort_keys=True)))
    return out


def _dec(v):
    if isinstance(v, bool) or v is None:
        return None
    s = str(v).strip() if isinstance(v, str) else repr(v)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    try:
        return float(Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    except InvalidOperation:
        return None


def crm_objects(root):
    best = {}
    for r in ok(pages(root), "crm"):
        body = _loads(r["body"])
        if not isinstance(body, dict) or not isinstance(body.get("results"), list):
            continue
        for pos, rec in enumerate(body["results"]):
            if not isinstance(rec, dict) or rec.get("id") is None:
                continue
            rid = rec["id"] if isinstance(rec["id"], str) else json.dumps(rec["id"])
            upd = _iso(rec.get("updatedAt"))
            order = (upd is not None, upd or dt.datetime.min, _naive(r["fetched_at"]), r["page_id"], -pos)
            key = (r["endpoint"], rid)
            if key not in best or order > best[key][0]:
                best[key] = (order, rec)
    out = {}
    for (endpoint, rid), (order, rec) in best.items():
        props = rec.get("properties") or {}

        def blank(v):
            return None if v in ("", None) else v

        def ids(kind):
            node = ((rec.get("associations") or {}).get(kind) or {}).get("results")
            return tuple(a.get("id") for a in node) if isinstance(node, list) else ()

        out[(endpoint, rid)] = (
            endpoint,
            rid,
            order[1] if order[0] else None,
            rec.get("archived") if isinstance(rec.get("archived"), bool) else None,
            blank(props.get("email")),
            blank(props.get("firstname")),
            blank(props.get("lastname")),
            _dec(props.get("amount")),
            ids("companies"),
            ids("deals"),
        )
    return out


def crm_deletes(root):
    out = {}
    for r in ok(pages(root), "crm"):
        body = _loads(r["body"])
        if not isinstance(body, dict) or not isinstance(body.get("results"), list):
            continue
        for rec in body["results"]:
            if not isinstance(rec, dict) or rec.get("archived") is not True or rec.get("id") is None:
                continue
            cursor = _iso(rec.get("archivedAt")) or _iso(rec.get("updatedAt"))
            if cursor is None:
                continue
            key = (r["endpoint"], rec["id"])
            out[key] = min(out.get(key, cursor), cursor)
    return out


def crm_contacts_current(root):
    objects = crm_objects(root)
    deletes = crm_deletes(root)
    out = []
    for (endpoint, rid), row in objects.items():
        if endpoint != "contacts":
            continue
        updated = row[2]
        if row[3] is True:
            continue
        d = deletes.get((endpoint, rid))
        if d is not None and (updated is None or d > updated):
            continue
        out.append((rid, updated, row[4], row[5], row[6], len(row[8])))
    return out


def odata_parents(root):
    best = {}
    for r in ok(pages(root), "odata"):
        body = _loads(r["body"])
        if not isinstance(body, dict) or not isinstance(body.get("value"), list):
            continue
        for pos, p in enumerate(body["value"]):
            if not isinstance(p, dict) or not isinstance(p.get("Id"), int):
                continue
            order = (_naive(r["fetched_at"]), r["page_id"], -pos)
            if p["Id"] not in best or order > best[p["Id"]][0]:
                best[p["Id"]] = (order, p)
    return {k: v[1] for k, v in best.items()}


def contained_entities(root):
    out = []
    for pid, p in odata_parents(root).items():
        for c in p.get("Children") or []:
            for n in c.get("Notes") or []:
                out.append((pid, c.get("Id"), n.get("Id"), n.get("Text")))
    return out


def _clean(h, i):
    t = re.sub(r"[^A-Za-z0-9_]+", "_", (h or "").strip())
    t = re.sub(r"_+", "_", t).strip("_")
    return t or f"_col{i}"


def sheet_values(root):
    out = []
    for r in ok(pages(root), "sheets"):
        body = _loads(r["body"])
        values = body.get("values") if isinstance(body, dict) else None
        if not isinstance(values, list) or not values:
            continue
        header = [_clean(h, i) for i, h in enumerate(values[0])]
        for n, row in enumerate(values[1:]):
            for i, name in enumerate(header):
                out.append((r["page_id"], r["work_key"], n + 2, name, row[i] if i < len(row) and row[i] is not None else ""))
    return out


def search_results(root):
    kept = {p[0] for p in page_drain(root)}
    by_query = {}
    for r in pages(root):
        if r["page_id"] in kept and r["source"] == "search":
            body = _loads(r["body"])
            if isinstance(body, dict) and isinstance(body.get("items"), list):
                by_query.setdefault(r["work_key"], []).append((r["page_no"], r["page_id"], body["items"]))
    out = []
    for q, ps in by_query.items():
        n = 0
        for _, _, items in sorted(ps, key=lambda t: (t[0], t[1])):
            for it in items:
                sn = it.get("snippet") or {}
                out.append(
                    (q, n, (it.get("id") or {}).get("videoId"), sn.get("title"), _iso(sn.get("publishedAt")), sn.get("channelId"), sn.get("description"))
                )
                n += 1
    return out


def _epoch_text(v):
    if not isinstance(v, str):
        return None
    m = re.fullmatch(r"/Date\((-?\d+)(?:[+-]\d{4})?\)/", v)
    if not m:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(m.group(1)))


def hr_users(root):
    best = {}
    for r in ok(pages(root), "hr"):
        body = _loads(r["body"])
        recs = ((body or {}).get("d") or {}).get("results") if isinstance(body, dict) else None
        for pos, rec in enumerate(recs or []):
            uid = rec.get("userId")
            if uid is None:
                continue
            mod = _epoch_text(rec.get("lastModifiedDateTime"))
            order = (mod is not None, mod or dt.datetime.min, _naive(r["fetched_at"]), r["page_id"], -pos)
            if uid not in best or order > best[uid][0]:
                best[uid] = (order, rec)
    return [
        (uid, rec.get("firstName"), rec.get("lastName"), _epoch_text(rec.get("hireDate")), o[1] if o[0] else None, rec.get("custom01"))
        for uid, (o, rec) in best.items()
    ]


SURVEY_METADATA = {
    "startDate", "endDate", "status", "progress", "duration", "finished",
    "recordedDate", "locationLatitude", "distributionChannel", "userLanguage",
}


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def survey_answers(root):
    best = {}
    for r in ok(pages(root), "surveys"):
        body = _loads(r["body"])
        resps = ((body or {}).get("result") or {}).get("responses") if isinstance(body, dict) else None
        for pos, resp in enumerate(resps or []):
            rid = resp.get("responseId")
            if rid is None:
                continue
            order = (r["page_id"], -pos)
            if rid not in best or order > best[rid][0]:
                best[rid] = (order, r["work_key"], resp)
    out = []
    for rid, (_, survey, resp) in best.items():
        labels = resp.get("labels") or {}
        for k, v in (resp.get("values") or {}).items():
            if k in SURVEY_METADATA:
                continue
            if k.endswith("_TEXT"):
                out.append((survey, rid, k[: -len("_TEXT")], None, _text(labels.get(k)), _text(v)))
            elif isinstance(v, list):
                lab = labels.get(k) if isinstance(labels.get(k), list) else []
                for i, c in enumerate(v):
                    if c is None:
                        continue
                    out.append((survey, rid, k, _text(c), _text(lab[i]) if i < len(lab) else None, None))
            elif v is not None:
                out.append((survey, rid, k, _text(v), _text(labels.get(k)), None))
    return out


def explode_children(root):
    out = []

    def approved(v):
        t = _text(v)
        t = t.strip().lower() if t is not None else None
        return True if t in ("true", "yes", "1") else False if t in ("false", "no", "0") else None

    for r in ok(pages(root), "timesheets"):
        body = _loads(r["body"])
        if not isinstance(body, list):
            continue
        for i, item in enumerate(body):
            for j, rec in enumerate(item.get("records") or []):
                mod = rec.get("modified")
                out.append(
                    (
                        r["page_id"], i, j, item.get("userId"),
                        dt.date.fromisoformat(item["date"]) if item.get("date") else None,
                        rec.get("taskId"), rec.get("time"), rec.get("comment"),
                        dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=mod) if isinstance(mod, int) else None,
                        approved(item.get("approved")),
                    )
                )
    return out

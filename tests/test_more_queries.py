"""More jobs checked against plain-Python versions, at a small scale and on odd rows."""

import base64
import binascii
import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from riverbed.plans import hl7 as HL
from riverbed.plans import pages as P
from riverbed.plans import quality as Q
from tests import plain_hl7 as RH
from tests import plain_pages as R
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def _num(v):
    try:
        return float(v) if isinstance(v, str) and v.strip() else None
    except ValueError:
        return None


def test_report_rows(spark, root):
    want = []
    for r in R.ok(R.pages(root), "analytics"):
        body = R._loads(r["body"])
        if not isinstance(body, dict) or not isinstance(body.get("rows"), list):
            continue
        dims = [h.get("name") for h in body.get("dimensionHeaders") or []]
        mets = [h.get("name") for h in body.get("metricHeaders") or []]
        for i, row in enumerate(body["rows"]):
            dv = [d.get("value") for d in row.get("dimensionValues") or []]
            mv = [m.get("value") for m in row.get("metricValues") or []]

            def dim(name):
                return dv[dims.index(name)] if name in dims and dims.index(name) < len(dv) else None

            def met(name):
                return mv[mets.index(name)] if name in mets and mets.index(name) < len(mv) else None

            def integer(v):
                return int(v.strip()) if isinstance(v, str) and re.fullmatch(r"[+-]?\d+", v.strip()) else None

            d = dim("date")
            try:
                date = dt.datetime.strptime(d, "%Y%m%d").date() if d and re.fullmatch(r"\d{8}", d) else None
            except ValueError:
                date = None
            want.append((r["page_id"], r["work_key"], i, date, dim("country"), dim("deviceCategory"),
                         integer(met("activeUsers")), integer(met("sessions")), _num(met("bounceRate"))))
    assert_same_rows(P.report_rows(spark, root).collect(), want)


def test_series_to_rows(spark, root):
    want = []
    for r in R.ok(R.pages(root), "usage"):
        body = R._loads(r["body"])
        data = body.get("data") if isinstance(body, dict) else None
        if not isinstance(data, dict) or not isinstance(data.get("series"), list) or not isinstance(data.get("xValues"), list):
            continue
        labels = data.get("seriesLabels") or []
        for s, series in enumerate(data["series"]):
            seg = labels[s][1] if s < len(labels) and isinstance(labels[s], list) and len(labels[s]) > 1 else None
            for j in range(min(len(series), len(data["xValues"]))):
                want.append((r["page_id"], r["work_key"], s, dt.date.fromisoformat(data["xValues"][j]), seg or "Totals", series[j]))
    assert_same_rows(P.series_to_rows(spark, root).collect(), want)


def test_add_lineage(spark, root):
    want = []
    for r in R.ok(R.pages(root)):
        for i, rec in enumerate(R._records(R._loads(r["body"])) or []):
            own = rec.get("id") if isinstance(rec, dict) else None
            rid = own if isinstance(own, str) and own else f"{r['source']}/{r['endpoint']}/{r['work_key']}/{r['page_no']}#{i}"
            want.append((r["page_id"], i, r["source"], dt.datetime(2024, 4, 1), rid))
    assert_same_rows(P.add_lineage(spark, root).collect(), want)


def test_junction_table(spark, root):
    want = set()
    for (endpoint, rid), row in R.crm_objects(root).items():
        if endpoint == "contacts":
            for c in row[8]:
                if c is not None:
                    want.add((rid, c, f"{rid}_{c}"))
    assert_same_rows(P.junction_table(spark, root).collect(), list(want))


def _children(root):
    for pid, p in R.odata_parents(root).items():
        for c in p.get("Children") or []:
            yield pid, p, c


def test_parent_child_stamp(spark, root):
    want = [(pid, c.get("Id"), p.get("Name"), c.get("Label"), R._iso(c.get("ModifiedAt"))) for pid, p, c in _children(root)]
    assert_same_rows(P.parent_child_stamp(spark, root).collect(), want)


def test_children_of_changed(spark, root):
    since = dt.datetime(2024, 3, 1)
    want = [
        (pid, c.get("Id"), c.get("Label"), R._iso(p.get("ModifiedAt")))
        for pid, p, c in _children(root)
        if R._iso(p.get("ModifiedAt")) is not None and R._iso(p.get("ModifiedAt")) > since
    ]
    assert_same_rows(P.children_of_changed(spark, root).collect(), want)


def test_select_where_nested(spark, root):
    since = dt.datetime(2024, 2, 1)
    want = [
        (pid, p.get("Name"), c.get("Id"), c.get("Label"))
        for pid, p, c in _children(root)
        if R._iso(p.get("ModifiedAt")) is not None and R._iso(p.get("ModifiedAt")) >= since
        and isinstance(c.get("Label"), str) and "review" in c["Label"]
    ]
    assert_same_rows(P.select_where_nested(spark, root).collect(), want)


def test_stringify_complex(spark, root):
    best = {}
    for r in R.ok(R.pages(root), "surveys"):
        body = R._loads(r["body"])
        resps = ((body or {}).get("result") or {}).get("responses") if isinstance(body, dict) else None
        for pos, resp in enumerate(resps or []):
            if resp.get("responseId") is not None:
                key = (r["page_id"], -pos)
                if resp["responseId"] not in best or key > best[resp["responseId"]][0]:
                    best[resp["responseId"]] = (key, resp)
    want = [
        (rid, k, R._text(v)) for rid, (_, resp) in best.items() for k, v in (resp.get("values") or {}).items()
    ]
    assert_same_rows(P.stringify_complex(spark, root).collect(), want)


def test_note_text(spark, root):
    want = []
    for path, mi, si, kind, f, _, d in RH.segment_rows(root):
        if kind == "NTE":
            sid = RH._field(f, 1).strip()
            want.append((path, mi, si, int(sid) if sid.isdigit() else None, RH.decode(RH._pick(RH._field(f, 3), d[2], 1), *d)))
    assert_same_rows(HL.hl7_note_text(spark, root).collect(), want)


def test_custom_segments_and_coverage(spark, root):
    want = []
    for path, mi, si, kind, f, mid, _ in RH.segment_rows(root):
        if kind.startswith("Z"):
            want.append((path, mi, si, kind, mid, *[RH._field(f, i) or None for i in range(1, 26)]))
    assert_same_rows(HL.hl7_custom_segments(spark, root).collect(), want)
    cov = {r[0]: (r[1], r[2]) for r in HL.column_coverage(spark, root).collect()}
    for i in range(1, 26):
        n = sum(1 for w in want if w[4 + i] is not None)
        assert cov[f"field_{i}"] == (n, n > 0)


def test_file_window_scan(spark, root):
    lo, hi = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)
    want = [
        (f["path"], f["modification_time"], f["length"], f["content"].decode("utf-8", "replace"))
        for f in pq.read_table(f"{root}/hl7_files.parquet").to_pylist()
        if lo < f["modification_time"] <= hi and f["path"].rsplit("/", 1)[-1].endswith(".hl7") and f["length"] > 0
    ]
    assert_same_rows(HL.file_window_scan(spark, root).collect(), want)


def test_lenient_binary(spark, root):
    want = []
    for f in pq.read_table(f"{root}/hl7_files.parquet").to_pylist():
        if f["length"] <= 0:
            continue
        t = f["content"].decode("utf-8", "replace").strip()
        if t and (re.fullmatch(r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", t)
                  or (re.fullmatch(r"[A-Za-z0-9_-]*", t) and len(t) % 4 != 1)):
            padded = t.replace("-", "+").replace("_", "/")
            padded += "=" * (-len(padded) % 4)
            want.append((f["path"], "base64", len(base64.b64decode(padded))))
        elif t and re.fullmatch(r"([0-9A-Fa-f]{2})*", t):
            want.append((f["path"], "hex", len(binascii.unhexlify(t))))
        else:
            want.append((f["path"], "utf8", len(t.encode("utf-8"))))
    assert_same_rows(HL.lenient_binary(spark, root).collect(), want)


def _scalar_text(v):
    if isinstance(v, (dict, list)):
        return None
    return R._text(v)


def _bool(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return True if v == 1 else False if v == 0 else None
    if isinstance(v, str):
        t = v.strip().lower()
        return True if t in ("t", "true", "y", "yes", "1") else False if t in ("f", "false", "n", "no", "0") else None
    return None


def _instant(v):
    t = _scalar_text(v)
    if t is None:
        return None
    t = t.strip()
    if re.fullmatch(r"\d{1,12}", t):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(t))
    if re.fullmatch(r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}", t):
        return dt.datetime.strptime(t, "%Y/%m/%d %H:%M:%S")
    return R._iso(t) if "T" in t or " " in t else None


def test_conform_payload(spark, root):
    want = []
    seen = set()
    for row in pq.read_table(f"{root}/change_feed.parquet").to_pylist():
        if row["source_table"] != "users" or row["change_id"] in seen:
            continue
        seen.add(row["change_id"])
        v = R._loads(row["payload"])
        v = v if isinstance(v, dict) else {}
        addr = v.get("address")
        ok = isinstance(addr, dict) and ("city" in addr or "postalCode" in addr) and (addr.get("city") is not None or addr.get("postalCode") is not None)
        tags = v.get("tags")
        tag_out = [_scalar_text(t) for t in tags] if isinstance(tags, list) else [tags] if isinstance(tags, str) else None
        score = v.get("score")
        score = None if isinstance(score, bool) else _num(score) if isinstance(score, str) else float(score) if isinstance(score, (int, float)) else None
        want.append((row["change_id"], _scalar_text(v.get("id")), _scalar_text(v.get("email")), _scalar_text(v.get("displayName")),
                     _scalar_text(v.get("status")), _instant(v.get("updatedAt")), score, _bool(v.get("isVerified")),
                     _scalar_text(addr.get("city")) if ok else None, _scalar_text(addr.get("postalCode")) if ok else None, tag_out))
    assert_same_rows(Q.conform_payload(spark, root).collect(), want)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_hl7_capped_file_batch(spark, data_dir, scale):
    root = str(data_dir / scale)
    lo = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    hi = lo + dt.timedelta(days=1)
    cands = sorted(
        ((ct, path, mi) for path, ct, mi, _ in RH.messages(root) if lo < ct <= hi), key=lambda t: (t[0], t[1])
    )
    want = []
    if cands:
        b = cands[min(500, len(cands)) - 1][0]
        want = [(p, mi, ct) for ct, p, mi in cands if ct <= b]
    assert_same_rows(HL.hl7_capped_file_batch(spark, root).collect(), want)


def _snake(key: str) -> str:
    return re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", key).replace(" ", "_").lower()


def _rename(node):
    if isinstance(node, dict):
        return {_snake(k): _rename(v) for k, v in node.items()}
    if isinstance(node, list):
        return [_rename(x) for x in node]
    return node


def test_snake_case_keys(spark, root):
    best = {}
    for r in R.ok(R.pages(root), "surveys"):
        body = R._loads(r["body"])
        resps = ((body or {}).get("result") or {}).get("responses") if isinstance(body, dict) else None
        for pos, resp in enumerate(resps or []):
            if isinstance(resp, dict) and resp.get("responseId") is not None:
                key = (r["page_id"], -pos)
                if resp["responseId"] not in best or key > best[resp["responseId"]][0]:
                    best[resp["responseId"]] = (key, resp)
    want = {(k[0], -k[1]): _rename(resp) for (k, resp) in best.values()}
    got = {(r["page_id"], r["response_index"]): json.loads(r["renamed_json"]) for r in P.snake_case_keys(spark, root).collect()}
    assert got == want

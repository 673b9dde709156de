"""Plain-Python FHIR and DICOM readers that the Spark jobs are compared with in tests."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def _loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _naive(t):
    return t.astimezone(UTC).replace(tzinfo=None) if t is not None and t.tzinfo else t


def fhir_instant(v):
    if not isinstance(v, str):
        return None
    v = v.strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        try:
            return dt.datetime.fromisoformat(v)
        except ValueError:
            return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2})?)(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})", v)
    if not m:
        return None
    frac = (m.group(2) or "")[:7]
    try:
        t = dt.datetime.fromisoformat(m.group(1) + frac + ("+00:00" if m.group(3) == "Z" else m.group(3)))
    except ValueError:
        return None
    return _naive(t)


def resources(root):
    out = []
    for b in pq.read_table(f"{root}/fhir_bundles.parquet").to_pylist():
        body = _loads(b["body"])
        if not isinstance(body, dict) or body.get("resourceType") != "Bundle":
            continue
        entries = body.get("entry")
        if not isinstance(entries, list):
            continue
        for i, e in enumerate(entries):
            r = e.get("resource") if isinstance(e, dict) else None
            if not isinstance(r, dict) or r.get("resourceType") is None:
                continue
            meta = r.get("meta") if isinstance(r.get("meta"), dict) else {}
            exts = r.get("extension") if isinstance(r.get("extension"), list) else []
            out.append(
                dict(
                    bundle_id=b["bundle_id"], received_at=b["received_at"], entry_index=i,
                    resource_type=r["resourceType"], resource_id=r.get("id"),
                    last_updated=fhir_instant(meta.get("lastUpdated")), r=r,
                    extension_urls=[x.get("url") for x in exts],
                )
            )
    return out


def latest(root, kind):
    best = {}
    for x in resources(root):
        if x["resource_type"] != kind or x["resource_id"] is None:
            continue
        lu = x["last_updated"]
        key = (lu is not None, lu or dt.datetime.min, x["received_at"], x["bundle_id"], x["entry_index"])
        if x["resource_id"] not in best or key > best[x["resource_id"]][0]:
            best[x["resource_id"]] = (key, x)
    return [v[1] for v in best.values()]


def _get(d, *path):
    for p in path:
        if isinstance(p, int):
            d = d[p] if isinstance(d, list) and len(d) > p else None
        else:
            d = d.get(p) if isinstance(d, dict) else None
    return d


def patients(root):
    out = []
    for x in latest(root, "Patient"):
        r = x["r"]
        bd = r.get("birthDate")
        try:
            birth = dt.date.fromisoformat(bd) if isinstance(bd, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", bd) else None
        except ValueError:
            birth = None
        ids = [i.get("value") for i in (r.get("identifier") or []) if i.get("value") is not None]
        out.append(
            (
                x["resource_id"], x["last_updated"], r.get("active"), r.get("gender"), birth,
                _get(r, "name", 0, "family"), list(_get(r, "name", 0, "given") or []), ids,
                _get(r, "maritalStatus", "text") or _get(r, "maritalStatus", "coding", 0, "code"),
            )
        )
    return out


def observations(root):
    out = []
    for x in latest(root, "Observation"):
        r = x["r"]
        val = _get(r, "valueQuantity", "value")
        out.append(
            (
                x["resource_id"], r.get("status"), _get(r, "code", "coding", 0, "code"),
                _get(r, "code", "coding", 0, "system"),
                _get(r, "code", "text") or _get(r, "code", "coding", 0, "display"),
                _get(r, "subject", "reference"), _get(r, "encounter", "reference"),
                fhir_instant(r.get("effectiveDateTime")), float(val) if val is not None else None,
                _get(r, "valueQuantity", "unit"), r.get("valueString"),
                [_get(i, "coding", 0, "code") for i in (r.get("interpretation") or [])], x["last_updated"],
            )
        )
    return out


def dicom_latest(root):
    best = {}
    for row in pq.read_table(f"{root}/dicom_instances.parquet").to_pylist():
        m = _loads(row["metadata"])
        if not isinstance(m, dict):
            continue
        uid = row["sop_instance_uid"]
        if uid not in best or row["retrieved_at"] > best[uid][0]["retrieved_at"]:
            best[uid] = (row, m)
    return best


def _first(m, tag):
    return _get(m, tag, "Value", 0)


def _int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v)
    return None


def _str(v):
    return None if v is None else v if isinstance(v, str) else json.dumps(v)


def dicom_instances(root):
    return [
        (
            uid, row["series_instance_uid"], row["study_instance_uid"], _str(_first(m, "00080016")),
            _str(_first(m, "00080060")), _int(_first(m, "00200013")), _int(_first(m, "00280010")),
            _int(_first(m, "00280011")), _int(_first(m, "00280008")), row["retrieved_at"],
        )
        for uid, (row, m) in dicom_latest(root).items()
    ]


def _rep(items):
    return min(items, key=lambda rm: (-rm[0]["retrieved_at"].timestamp(), rm[0]["sop_instance_uid"]))


def dicom_series(root):
    groups = {}
    for row, m in dicom_latest(root).values():
        groups.setdefault(row["series_instance_uid"], []).append((row, m))
    out = []
    for sid, items in groups.items():
        row, m = _rep(items)
        out.append(
            (sid, row["study_instance_uid"], _str(_first(m, "00080060")), _int(_first(m, "00200011")),
             _str(_first(m, "0008103E")), len({r["sop_instance_uid"] for r, _ in items}))
        )
    return out


def dicom_studies(root):
    groups = {}
    for row, m in dicom_latest(root).values():
        groups.setdefault(row["study_instance_uid"], []).append((row, m))
    out = []
    for sid, items in groups.items():
        row, m = _rep(items)
        d = _str(_first(m, "00080020"))
        try:
            date = dt.datetime.strptime(d, "%Y%m%d").date() if d and re.fullmatch(r"\d{8}", d) else None
        except ValueError:
            date = None
        pn = _first(m, "00100010")
        name = None
        if isinstance(pn, dict):
            name = pn.get("Alphabetic") or pn.get("Ideographic") or pn.get("Phonetic")
        mods = sorted({_str(v) for v in (_get(m, "00080061", "Value") or []) if v is not None})
        valid = bool(re.fullmatch(r"(0|[1-9]\d*)(\.(0|[1-9]\d*))*", sid)) and len(sid) <= 64
        out.append(
            (sid, date, _str(_first(m, "00080050")), _str(_first(m, "00100020")), name, _str(_first(m, "00100040")),
             _str(_first(m, "00081030")), mods, len({r["series_instance_uid"] for r, _ in items}),
             len({r["sop_instance_uid"] for r, _ in items}), valid)
        )
    return out

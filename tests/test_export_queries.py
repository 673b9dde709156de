"""Export-file jobs checked against plain-Python readers (zipfile, gzip, csv, json)."""

import csv
import datetime as dt
import gzip
import io
import json
import zipfile

import pyarrow.parquet as pq
import pytest

from riverbed.plans import exports as X
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def _files(root, suffix):
    return [f for f in pq.read_table(f"{root}/export_files.parquet").to_pylist() if f["path"].endswith(suffix)]


def _members(root):
    for f in _files(root, ".zip"):
        try:
            z = zipfile.ZipFile(io.BytesIO(f["content"]))
        except zipfile.BadZipFile:
            continue
        for info in z.infolist():
            data = z.read(info)
            if info.filename.endswith(".gz"):
                data = gzip.decompress(data)
            yield f, info.filename, data


def _obj(line):
    try:
        v = json.loads(line)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _ts(text, fmt):
    try:
        return dt.datetime.strptime(text, fmt) if isinstance(text, str) else None
    except ValueError:
        return None


def test_event_exports(spark, root):
    want = []
    for f, name, data in _members(root):
        if not name.endswith(".json.gz"):
            continue
        for i, line in enumerate(data.decode("utf-8", "replace").split("\n"), 1):
            v = _obj(line.rstrip("\r"))
            if v is None:
                continue
            fmt = "%Y-%m-%d %H:%M:%S.%f"
            props = v.get("event_properties") if isinstance(v.get("event_properties"), dict) else {}
            want.append(
                (f["path"], name, i, v.get("uuid"), v.get("user_id"), v.get("device_id"), v.get("event_type"),
                 _ts(v.get("event_time"), fmt), _ts(v.get("server_upload_time"), fmt), v.get("session_id"), props.get("path"))
            )
    assert_same_rows(X.event_export_ingest(spark, root).collect(), want)


def test_survey_exports(spark, root):
    want = []
    for f, name, data in _members(root):
        if not name.endswith(".json"):
            continue
        doc = _obj(data.decode("utf-8", "replace")) or {}
        for r in doc.get("responses") or []:
            vals = r.get("values") or {}
            rec = vals.get("recordedDate")
            want.append(
                (f["path"], name, r.get("responseId"), vals.get("QID1"), None if vals.get("finished") is None else vals.get("finished") == 1,
                 dt.datetime.fromisoformat(rec.replace("Z", "+00:00")).replace(tzinfo=None) if rec else None)
            )
    assert_same_rows(X.survey_export_ingest(spark, root).collect(), want)


def test_ndjson_exports(spark, root):
    best = {}
    for f in _files(root, ".ndjson"):
        for i, line in enumerate(f["content"].decode("utf-8", "replace").split("\n"), 1):
            v = _obj(line.rstrip("\r"))
            props = v.get("properties") if v else None
            if not isinstance(props, dict) or props.get("$insert_id") is None:
                continue
            t = props.get("time")
            key = (t is not None, float(t) if t is not None else 0.0, f["modification_time"], f["path"], i)
            if props["$insert_id"] not in best or key > best[props["$insert_id"]][0]:
                best[props["$insert_id"]] = (key, v)
    want = []
    std = set(X.NDJSON_STANDARD_PROPERTIES)
    for iid, (key, v) in best.items():
        p = v["properties"]
        custom = {k: x if isinstance(x, str) else None if x is None else json.dumps(x) for k, x in p.items() if k not in std}
        t = p.get("time")
        want.append(
            (iid, v.get("event"), dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t) if t is not None else None,
             p.get("distinct_id"), p.get("$browser"), p.get("mp_country_code"), custom)
        )
    assert_same_rows(X.ndjson_export_ingest(spark, root).collect(), want)


def test_csv_reports(spark, root):
    want = []
    for f in _files(root, ".csv"):
        text = f["content"].decode("utf-8", "replace")
        text = text[1:] if text.startswith("﻿") else text
        rows = list(csv.reader(io.StringIO(text, newline="")))
        if not rows:
            continue
        header = [h.strip().lower().replace(" ", "_") for h in rows[0]]

        def get(r, name):
            v = r[header.index(name)] if name in header and header.index(name) < len(r) else None
            return v or None

        for n, r in enumerate(rows[1:], 1):
            fmt = "%Y-%m-%d %H:%M:%S"
            rev = get(r, "event_revenue")
            try:
                revenue = float(rev) if rev is not None else None
            except ValueError:
                revenue = None
            want.append(
                (f["path"], n, get(r, "attributed_touch_type"), _ts(get(r, "attributed_touch_time"), fmt),
                 _ts(get(r, "install_time"), fmt), _ts(get(r, "event_time"), fmt), get(r, "event_name"),
                 get(r, "media_source"), get(r, "campaign"), get(r, "tracker_id"), get(r, "country_code"), revenue)
            )
    assert_same_rows(X.csv_report_ingest(spark, root).collect(), want)

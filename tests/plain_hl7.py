"""A plain-Python HL7 v2 reader that the Spark jobs are compared with in tests."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import re

import pyarrow.parquet as pq

WRAPPERS = {"FHS", "BHS", "BTS", "FTS"}


def _text(content: bytes) -> str:
    raw = content.decode("utf-8", errors="replace")
    compact = re.sub(r"\s", "", raw)
    if compact and re.fullmatch(r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", compact):
        try:
            dec = base64.b64decode(compact, validate=True).decode("utf-8", errors="replace")
            if dec[:3] in ("MSH", "FHS"):
                raw = dec
        except (binascii.Error, ValueError):
            pass
    return raw.replace("\r\n", "\r").replace("\n", "\r")


def messages(root: str):
    """Yield (path, create_time, message_index, [segments])."""
    for f in pq.read_table(f"{root}/hl7_files.parquet").to_pylist():
        segs = [s for s in _text(f["content"]).split("\r") if s and s[:3] not in WRAPPERS]
        msgs, cur = [], None
        for s in segs:
            if s.startswith("MSH"):
                cur = [s]
                msgs.append(cur)
            elif cur is not None:
                cur.append(s)
        for i, m in enumerate(msgs):
            yield f["path"], f["modification_time"], i, m


def delimiters(msh: str):
    fs = msh[3:4]
    parts = msh.split(fs) if fs else [msh]
    enc = parts[1] if len(parts) > 1 else ""
    pad = (enc + "    ")[:4]
    return fs, pad[0], pad[1], pad[2], pad[3], parts


def msh_field(parts, n):
    v = parts[n - 1] if n - 1 < len(parts) else ""
    return v or None


def decode(v: str, fs, cs, rs, es, ss):
    if not es:
        return v or None
    for letter, rep in (("F", fs), ("S", cs), ("T", ss), ("R", rs), ("H", ""), ("N", "")):
        v = v.replace(f"{es}{letter}{es}", rep)
    v = v.replace(f"{es}E{es}", es)
    return v or None


def segment_rows(root: str):
    """Yield (path, message_index, segment_index, type, fields, message_id, delims)."""
    for path, _, mi, segs in messages(root):
        fs, cs, rs, es, ss, parts = delimiters(segs[0])
        mid = msh_field(parts, 10)
        for si, s in enumerate(segs):
            p = s.split(fs) if fs else [s]
            fields = ["MSH", fs] + p[1:] if s.startswith("MSH") else p
            yield path, mi, si, p[0], fields, mid, (fs, cs, rs, es, ss)


def hl7_time(text):
    if text is None:
        return None
    m = re.fullmatch(
        r"(\d{4})(?:(\d{2})(?:(\d{2})(?:(\d{2})(?:(\d{2})(?:(\d{2})(?:\.\d+)?)?)?)?)?)?([+-]\d{4})?", text.strip()
    )
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) if g else dflt for g, dflt in zip(m.groups()[:6], (0, 1, 1, 0, 0, 0)))
    try:
        t = dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    if m.group(7):
        sign = 1 if m.group(7)[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(m.group(7)[1:3]), minutes=int(m.group(7)[3:5]))
    return t


def _field(fields, n):
    return fields[n] if n < len(fields) else ""


def _pick(v, sep, k):
    parts = v.split(sep) if sep else [v]
    return parts[k - 1] if k - 1 < len(parts) else ""


def message_rows(root):
    for path, ct, mi, segs in messages(root):
        fs, cs, rs, es, ss, parts = delimiters(segs[0])
        yield (path, mi, msh_field(parts, 10), msh_field(parts, 9), msh_field(parts, 12), len(segs), ct)


def observation_rows(root):
    for path, mi, si, kind, f, mid, d in segment_rows(root):
        if kind != "OBX":
            continue
        fs, cs, rs, es, ss = d

        def val(n, comp=None):
            v = _pick(_field(f, n), rs, 1)
            if comp is not None:
                v = _pick(v, cs, comp)
            return decode(v, fs, cs, rs, es, ss)

        sid = _field(f, 1).strip()
        yield (
            path, mi, si, mid, int(sid) if sid.isdigit() else None, val(2), val(3, 1), val(3, 2), val(3, 3),
            val(5), val(6, 1), val(7), val(8), val(11), hl7_time(_field(f, 14)),
        )


def patient_rows(root):
    for path, mi, si, kind, f, mid, d in segment_rows(root):
        if kind != "PID":
            continue
        fs, cs, rs, es, ss = d

        def val(n, comp):
            return decode(_pick(_pick(_field(f, n), rs, 1), cs, comp), fs, cs, rs, es, ss)

        raw_ids = _field(f, 3)
        ids = [decode(_pick(r, cs, 1), fs, cs, rs, es, ss) for r in (raw_ids.split(rs) if rs else [raw_ids])] if raw_ids else []
        bd = _field(f, 7).strip()[:8]
        try:
            birth = dt.datetime.strptime(bd, "%Y%m%d").date() if re.fullmatch(r"\d{8}", bd) else None
        except ValueError:
            birth = None
        yield (
            path, mi, mid, val(3, 1), ids, val(5, 1), val(5, 2), val(5, 3), birth,
            decode(_pick(_field(f, 8), rs, 1), fs, cs, rs, es, ss), val(11, 3), val(11, 5),
        )

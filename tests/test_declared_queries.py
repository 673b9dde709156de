"""Values typed by declared schemas and paths, compared with plain Python versions."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions import json as J
from riverbed.plans import historian, hl7, pages, quality, record_catalog
from tests import plain_hl7
from tests.oracle import assert_same_rows


class Number(str):
    """A JSON number in its own spelling."""


def loads(text):
    try:
        return json.loads(text or "", parse_int=Number, parse_float=Number)
    except ValueError:
        return None


class Misfit(Exception):
    pass


def plain_instant(text):
    if re.fullmatch(r"\d{1,12}", text):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(text))
    try:
        found = dt.datetime.fromisoformat(re.sub(r"(\.\d{6})\d+", r"\1", text.replace("/", "-")))
    except ValueError:
        raise Misfit from None
    return found.astimezone(dt.timezone.utc).replace(tzinfo=None) if found.tzinfo else found


def plain_scalar(v, kind):
    if isinstance(v, (dict, list)):
        raise Misfit
    text = str(v) if isinstance(v, str) else json.dumps(v)
    if kind == "string":
        return text
    if kind == "time":
        return plain_instant(text)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip()):
        raise Misfit
    return int(Decimal(text)) if kind == "int" else Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def plain_order(payload):
    order = loads(payload)
    if not isinstance(order, dict):
        return (None,) * 7 + ("payload",)
    fields = {"id": "string", "userId": "string", "amount": "decimal", "currency": "string", "status": "string", "updatedAt": "time"}
    out = []
    for name, kind in fields.items():
        try:
            out.append(None if order.get(name) is None else plain_scalar(order[name], kind))
        except Misfit:
            return (None,) * 7 + (name,)
    lines = order.get("lines")
    lines = [lines] if isinstance(lines, dict) else lines
    try:
        if lines is not None:
            if not isinstance(lines, list) or any(e is not None and (not isinstance(e, dict) or not e) for e in lines):
                raise Misfit
            kinds = {"sku": "string", "qty": "int", "unitPrice": "decimal"}
            read = lambda e: tuple(None if e.get(n) is None else plain_scalar(e[n], k) for n, k in kinds.items())
            lines = [e and read(e) for e in lines]
    except Misfit:
        return (None,) * 7 + ("lines",)
    return (*out, lines, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_orders(spark, data_dir, scale):
    root = str(data_dir / scale)
    feed = spark.read.parquet(f"{root}/change_feed.parquet").filter("source_table = 'orders' AND op = 'upsert'")
    want = {r.change_id: (r.change_id, *plain_order(r.payload)) for r in feed.select("change_id", "payload").collect()}
    found = quality.typed_orders_quarantine(spark, root)
    assert_same_rows(found.withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz")).collect(), want.values())


def test_numbers_keep_their_spelling(spark):
    texts = ['[2.50, {"a":1e3,"b":"1.0 , 2.0"}, -0.10]', "01", '{"a": 1.}', "7.0", '"x"', "[" + ",".join(['"y"'] * 50_000) + ",1.10]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(J.exact_text(J.parse_exact("t")))
    assert [r[0] for r in df.collect()] == ['[2.50,{"a":1e3,"b":"1.0 , 2.0"},-0.10]', None, None, "7.0", "x", texts[-1]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_value_of_every_field(spark, data_dir, scale):
    root = str(data_dir / scale)
    want = []
    for path, message, segment, kind, fields, _, (fs, cs, rs, es, ss) in plain_hl7.segment_rows(root):
        split = lambda text, by: text.split(by) if by else [text]
        for f, field in enumerate(fields):
            if f == 0 or (kind == "MSH" and f < 3):
                continue
            for r, repetition in enumerate(split(field, rs), 1):
                for c, part in enumerate(split(repetition, cs), 1):
                    for s, leaf in enumerate(split(part, ss), 1):
                        value = plain_hl7.decode(leaf, fs, cs, rs, es, ss)
                        if value:
                            want.append((path, message, segment, kind, f, r, c, s, value))
    assert_same_rows(hl7.hl7_field_values(spark, root).collect(), want)


def test_record_catalog(spark, sf):
    paths = {"crm": ["results"], "odata": ["value"], "search": ["items"], "hr": ["d", "results"], "surveys": ["result", "responses"]}

    def at(v, path):
        for key in path.split("."):
            v = v.get(key) if isinstance(v, dict) else None
        return v if v is None or isinstance(v, str) else json.dumps(v)

    def instant(text):
        if text and (ms := re.fullmatch(r"/Date\((-?\d+)([+-]\d{4})?\)/", text)):
            return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ms[1]))
        return plain_instant(text) if text and re.match(r"\d{4}-\d\d-\d\dT", text) else None

    want = set()
    for page in spark.read.parquet(f"{sf}/api_pages.parquet").filter("status_code = 200").collect():
        records = loads(page.body)
        for key in paths.get(page.source, []) if isinstance(records, dict) else []:
            records = records.get(key) if isinstance(records, dict) else None
        columns = record_catalog.RECORD_PATHS.get(page.source)
        for record in records if columns and isinstance(records, list) else []:
            first = lambda name, read: next((x for p in columns[name] if (x := read(at(record, p)))), None)
            row = (page.source, page.endpoint, first("record_id", str), first("label", lambda x: x), first("modified_at", instant))
            if at(record, columns["record_id"][0]):
                want.add(row)
    found = record_catalog.record_catalog(spark, sf)
    assert len({r[0] for r in want}) == 5
    assert_same_rows(found.withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz")).collect(), want)


def test_trees_of_any_depth(spark):
    rows = [("n0", None, "0")] + [(f"n{i}", f"n{i - 1}", str(i)) for i in range(1, 700)]
    rows += [("a", "b", "a"), ("b", "a", "b"), ("c", "a", "c"), ("lost", "nowhere", "x"), ("below", "lost", "y")]
    tree = {r.element_id: r for r in historian.asset_tree(spark.createDataFrame(rows, "element_id string, parent_id string, name string")).collect()}
    assert set(tree) == {f"n{i}" for i in range(700)}
    assert all(tree[f"n{i}"].depth == i for i in range(700))
    assert tree["n699"].path == "".join(f"\\{i}" for i in range(700))

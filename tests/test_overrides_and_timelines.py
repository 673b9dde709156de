"""Destinations built from a spec, lookback sizes, patients in full and laboratory timelines."""

import datetime as dt

import pytest

from riverbed.plans import  ingest
from tests import plain_clinical


def test_each_destination_has_its_own_settings(spark, tmp_path):
    at = lambda d: dt.datetime(2024, 1, d)
    rows = [("a", "x", 1, at(1), "new"), ("a", "y", 2, at(2), "gone"), ("b", "x", 3, at(3), "new"), ("b", "x", 3, at(3), "new"), (None, "z", 4, at(4), "new"), ("b", "x", 5, at(3), "gone")]
    spark.createDataFrame(rows, "k string, other string, id long, t timestamp, op string").write.parquet(str(tmp_path / "landed.parquet"))
    sources = {"landed": ingest.Source("landed", "id", ("k",), "t", "op = 'gone'")}
    spec = [
        ingest.Destination("current", "landed"),
        ingest.Destination("history", "landed", "SCD_TYPE_2"),
        ingest.Destination("by_other", "landed", keys=("other",), cluster_by=("row_key",)),
        ingest.Destination("by_both", "landed", keys=("k", "other"), sequence="timestamp_seconds(-id)"),
        ingest.Destination("log", "landed", "APPEND_ONLY"),
    ]
    found = ingest.ingest_with_overrides(spark, str(tmp_path), spec, sources, str(tmp_path / "out")).collect()
    got = {d.name: sorted((r.row_key, r.source_id) for r in found if r.destination == d.name and r.row_key) for d in spec}
    assert got == {
        "current": [],
        "history": [("a", "1"), ("b", "3")],
        "by_other": [("z", "4")],
        "by_both": [("a_x", "1"), ("b_x", "3")],
        "log": [("a", "1"), ("a", "2"), ("b", "3"), ("b", "3"), ("b", "5")],
    }
    assert spark.read.parquet(str(tmp_path / "out" / "by_other")).select("record.op").first()[0] == "new"
    with pytest.raises(ValueError, match="unknown history type"):
        ingest.Destination("x", "landed", "SCD_TYPE_3")


def test_orders_history_in_a_spec_is_a_history(spark, sf):
    entry = ingest.IngestEntry("orders_history", "change_feed.orders", "cdc_with_deletes", ("record_key",), ("seq_ts", "batch_id"), 2)
    summary = ingest.ingest(spark, sf, [entry]).first()
    table = spark.read.parquet(summary.path)
    assert {"valid_from", "valid_to"} <= set(table.columns) or {"seq_ts", "valid_to"} <= set(table.columns)
    assert table.count() > table.select("record_key").distinct().count()


def plain_directory(root):
    members = {"system": None, "value": None, "use": None}
    pick = lambda v, names: tuple(v.get(n) if n not in ("given", "line") else tuple(v.get(n) or ()) for n in names)
    concept = lambda v: (tuple(pick(c, ("system", "code", "display")) for c in v.get("coding") or ()), v.get("text")) if v else None
    reference = lambda v: pick(v, ("reference", "display")) if v else None
    for r in plain_clinical.latest(root, "Patient"):
        p = r["r"]
        entries = lambda name, names: tuple(pick(v, names) for v in p.get(name) or ())
        yield (
            p["id"], entries("identifier", members), p.get("active"), entries("name", ("family", "given", "text", "use")), entries("telecom", members),
            p.get("gender"), p.get("birthDate"), p.get("deceasedBoolean"), entries("address", ("use", "line", "city", "district", "postalCode", "country")),
            concept(p.get("maritalStatus")), entries("generalPractitioner", ("reference", "display")), reference(p.get("managingOrganization")),
        )

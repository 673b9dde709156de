"""Spec-driven ingestion and fetch fan-out."""

import pytest
from riverbed.plans import ingest as G


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def test_balanced_fanout_law(spark, root):
    rows = G.balanced_fanout(spark, root, tasks=8).collect()
    keys = [r["study_instance_uid"] for r in rows]
    assert len(keys) == len(set(keys))
    total = sum(r["weight"] for r in rows)
    biggest = max(r["weight"] for r in rows)
    per_task = {}
    for r in rows:
        assert 0 <= r["task"] < 8
        per_task[r["task"]] = per_task.get(r["task"], 0) + r["weight"]
    assert all(v <= total / 8 + biggest for v in per_task.values())


def test_duplicate_destinations_refused(spark, root):
    entry = G.DEFAULT_SPEC[0]
    with pytest.raises(ValueError):
        G.ingest(spark, root, [entry, entry])

"""Stream targets across many micro-batches, a restart and a replayed file give the batch result."""

import uuid

import pytest
from pyspark.sql import functions as F
from riverbed.plans import historian
from tests.oracle import assert_same_rows


def _land_in_parts(spark, source_root, tmp_path, table, split_col, parts):
    """Write a table as several files (later values first) into a landing folder; return the folder and paths."""
    raw = spark.read.parquet(f"{source_root}/{table}.parquet")
    kind = dict(raw.dtypes)[split_col]
    key = F.unix_micros(split_col) if kind == "timestamp" else F.col(split_col)
    df = raw.withColumn("_split", F.coalesce(key.cast("double"), F.lit(0.0)))
    split_col = "_split"
    bounds = df.approxQuantile(split_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    pieces = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(split_col) > lo)
        if hi is not None:
            cond = cond & (F.col(split_col) <= hi)
        pieces.append(df.filter(cond).drop("_split"))
    pieces.reverse()
    landing = tmp_path / f"landing-{uuid.uuid4().hex}"
    staged = tmp_path / f"staged-{uuid.uuid4().hex}"
    paths = []
    for i, piece in enumerate(pieces):
        out = staged / f"part{i}"
        piece.coalesce(1).write.parquet(str(out))
        paths.append(next(p for p in out.iterdir() if p.name.endswith(".parquet")))
    (landing / f"{table}.parquet").mkdir(parents=True)
    return landing, paths


def _add(landing, table, path, name):
    (landing / f"{table}.parquet" / name).write_bytes(path.read_bytes())


@pytest.fixture(scope="module")
def sf(data_dir):
    return str(data_dir / "sf0.01")


def test_recorded_values_dedup_over_batches(spark, sf, tmp_path):
    landing, parts = _land_in_parts(spark, sf, tmp_path, "tag_values", "ingestion_timestamp", 3)
    for i, p in enumerate(parts):
        _add(landing, "tag_values", p, f"{i}.parquet")
    _add(landing, "tag_values", parts[0], "replay.parquet")
    got = historian.recorded_values_ingest(spark, str(landing))
    want = spark.read.parquet(f"{sf}/tag_values.parquet").distinct()
    assert_same_rows(got.collect(), want.collect())

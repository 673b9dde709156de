"""Summaries by interval, event frame and asset branch against plain SQL and brute-force versions."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from riverbed.operators.range_summary import summarize_ranges
from riverbed.plans import asset_summaries as S
from tests.oracle import assert_matches_sql, assert_same_rows, duckdb_rows

UTC = dt.timezone.utc
VALUES = "tag_webid string, timestamp timestamp, value double, good boolean, ingestion_timestamp timestamp"

STEPS = """
WITH r AS (
  SELECT tag_webid, timestamp AS t, arg_max(value, struct_pack(ingestion_timestamp, value)) AS v
  FROM tag_values WHERE value IS NOT NULL GROUP BY tag_webid, timestamp
), s AS (
  SELECT tag_webid, t, v, lead(t) OVER (PARTITION BY tag_webid ORDER BY t) AS until FROM r
)"""

CALCULATED_SQL = STEPS + """, d AS (
  SELECT TIMESTAMPTZ '2024-03-01 00:00:00+00' + INTERVAL 1 DAY * i AS day, TIMESTAMPTZ '2024-03-02 00:00:00+00' + INTERVAL 1 DAY * i AS next
  FROM range(7) t(i)
), w AS (
  SELECT tag_webid, day, 'EventWeighted' AS basis, v, 1.0::DOUBLE AS w FROM d JOIN s ON t >= day AND t < next
  UNION ALL
  SELECT tag_webid, day, 'TimeWeighted', v, (epoch_us(least(coalesce(until, next), next)) - epoch_us(greatest(t, day))) / 1e6
  FROM d JOIN s ON t < next AND (until IS NULL OR until > day)
), a AS (
  SELECT tag_webid, day, basis, sum(v * w) AS "Total", sum(v * w) / sum(w) AS "Average", min(v) AS "Minimum", max(v) AS "Maximum", sum(w) AS "Count"
  FROM w GROUP BY ALL
)
SELECT tag_webid, day AS day_start, basis, summary_type, value
FROM a UNPIVOT (value FOR summary_type IN ("Total", "Average", "Minimum", "Maximum", "Count"))
"""

FRAMES_SQL = STEPS + """, f AS (
  SELECT DISTINCT frame_id, start_time, end_time, p.tag_webid
  FROM (SELECT frame_id, start_time, end_time, unnest(element_ids) AS element_id FROM event_frames) e JOIN pi_points p USING (element_id)
), x AS (
  SELECT f.*, s.t, s.v,
    s.t >= start_time AND (end_time IS NULL OR s.t < end_time) AS inside,
    s.t <= start_time AND (s.until IS NULL OR s.until > start_time) AS at_start,
    greatest(0, epoch_us(least(coalesce(s.until, end_time), end_time)) - epoch_us(greatest(s.t, start_time))) / 1e6 AS w
  FROM f LEFT JOIN s ON s.tag_webid = f.tag_webid
)
SELECT frame_id, tag_webid, count(*) FILTER (inside) AS value_count, min(v) FILTER (inside) AS min_value, max(v) FILTER (inside) AS max_value,
       avg(v) FILTER (inside) AS mean_value, max(v) FILTER (at_start) AS start_value,
       CASE WHEN end_time IS NOT NULL AND sum(w) > 0 THEN sum(v * w) / sum(w) END AS time_weighted_avg
FROM x GROUP BY frame_id, tag_webid, end_time
"""

QUALITY_SQL = """
WITH RECURSIVE tree(element_id, depth, line) AS (
  SELECT element_id, 0, [element_id] FROM asset_elements WHERE parent_id IS NULL
  UNION ALL
  SELECT e.element_id, depth + 1, list_append(line, e.element_id) FROM asset_elements e JOIN tree t ON e.parent_id = t.element_id
), b AS (SELECT unnest(line) AS element_id, element_id AS member FROM tree),
g AS (SELECT DISTINCT b.element_id, p.tag_webid FROM b JOIN pi_points p ON p.element_id = b.member),
v AS (SELECT tag_webid, count(*) AS n, count(*) FILTER (good = false OR value IS NULL) AS bad, max(timestamp) AS last
      FROM (SELECT DISTINCT * FROM tag_values) GROUP BY tag_webid),
q AS (SELECT element_id, count(*) AS tags, count(*) FILTER (n IS NULL) AS silent, coalesce(sum(n), 0) AS n, coalesce(sum(bad), 0) AS bad, max(last) AS last
      FROM g LEFT JOIN v USING (tag_webid) GROUP BY element_id)
SELECT t.element_id, CAST(depth AS INTEGER) AS depth, (SELECT count(*) FROM b WHERE b.element_id = t.element_id) AS elements,
       coalesce(tags, 0) AS tags, coalesce(silent, 0) AS silent_tags, CAST(coalesce(n, 0) AS BIGINT) AS value_count,
       CAST(coalesce(bad, 0) AS BIGINT) AS bad_count, bad / nullif(n, 0) AS bad_share, last AS last_value_at
FROM tree t LEFT JOIN q USING (element_id)
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def test_daily_summaries(spark, root):
    assert_matches_sql(S.calculated_summaries(spark, root), root, CALCULATED_SQL)


def test_frame_summaries(spark, root):
    got = S.frame_value_summary(spark, root)
    columns, want = duckdb_rows(root, FRAMES_SQL)
    assert got.columns == columns
    assert_same_rows(got.collect(), want, rel=1e-6)


def test_branch_quality(spark, root):
    assert_matches_sql(S.asset_quality_rollup(spark, root), root, QUALITY_SQL)


def test_ranges_of_any_length_equal_brute_force(spark):
    draw = random.Random(5)
    begin = dt.datetime(2024, 1, 1, tzinfo=UTC)

    def at(seconds):
        return begin + dt.timedelta(seconds=seconds)

    points = {tag: {draw.randrange(0, 4000): float(draw.randrange(100)) for _ in range(n)} for tag, n in (("a", 400), ("b", 3), ("c", 0))}
    values = [(tag, at(s), v, True, at(s)) for tag, series in points.items() for s, v in series.items()]
    values += [("a", at(10), None, False, at(10))]
    ranges = []
    for i in range(300):
        start = draw.choice([draw.randrange(-50, 4100), 60 * draw.randrange(60), 600 * draw.randrange(6)])
        length = draw.choice([None, 0, 1, 60, 600, 1200, draw.randrange(1, 4000)])
        ranges.append((f"r{i}", draw.choice("abc"), start, None if length is None else start + length))
    table = spark.createDataFrame(
        [(r, tag, at(s), None if e is None else at(e)) for r, tag, s, e in ranges], "range_id string, tag_webid string, s timestamp, e timestamp"
    )
    got = summarize_ranges(spark.createDataFrame(values, VALUES), table, "range_id", "s", "e", bucket_seconds=(20, 60, 600))

    want = []
    for name, tag, s, e in ranges:
        series = sorted(points[tag].items())
        inside = [v for t, v in series if t >= s and (e is None or t < e)]
        before = [v for t, v in series if t <= s]
        average = None
        if e is not None:
            steps = [(v, min(n, e) - max(t, s)) for (t, v), n in zip(series, [t for t, _ in series[1:]] + [math.inf])]
            steps = [(v, w) for v, w in steps if w > 0]
            average = sum(v * w for v, w in steps) / sum(w for _, w in steps) if steps else None
        stats = (min(inside), max(inside), sum(inside) / len(inside)) if inside else (None, None, None)
        want.append((name, tag, len(inside), *stats, before[-1] if before else None, average))
    assert_same_rows(got.collect(), want, rel=1e-6)


def test_quality_of_a_deep_tree_with_shared_tags(spark):
    """A line of 150 elements with a fork; one tag hangs at three of them, one at an element that is missing."""
    parents = {f"e{i}": f"e{i - 1}" if i else None for i in range(150)} | {"fork": "e70", "orphan": "gone"}
    places = [("e149", "deep"), ("e149", "shared"), ("fork", "shared"), ("e3", "shared"), ("fork", "silent"), ("gone", "lost"), (None, "lost")]
    day = dt.datetime(2024, 1, 1, tzinfo=UTC)
    values = [("deep", day, 1.0, True, day)] * 2 + [("deep", day, 2.0, False, day), ("shared", day, None, True, day), ("lost", day, 1.0, True, day)]
    got = S.branch_quality(
        spark.createDataFrame([(e, p, e) for e, p in parents.items()], "element_id string, parent_id string, name string"),
        spark.createDataFrame(places, "element_id string, tag_webid string"),
        spark.createDataFrame(values, VALUES),
    )
    branch = defaultdict(set)
    for element in parents:
        above = element
        while above in parents:
            branch[above].add(element)
            above = parents[above]
    counts = {"deep": (0, 2, 1), "shared": (0, 1, 1), "silent": (1, 0, 0)}
    want = {}
    for element in parents:
        tags = {t for e, t in places if e in branch[element]}
        want[element] = (len(branch[element]), len(tags), *[sum(counts[t][i] for t in tags) for i in range(3)])
    del want["orphan"]
    rows = {r["element_id"]: (r["elements"], r["tags"], r["silent_tags"], r["value_count"], r["bad_count"]) for r in got.collect()}
    assert rows == want

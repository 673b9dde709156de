"""Product-analytics and historian jobs checked against independent SQL and brute-force versions."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from riverbed.plans import analytics as A
from riverbed.plans import historian as H
from tests.oracle import assert_matches_sql, duckdb_rows

CASES = [
    (A.dimension_report, A.DIMENSION_REPORT_SQL),
    (A.active_users, A.ACTIVE_USERS_SQL),
    (A.new_users, A.NEW_USERS_SQL),
    (A.session_metrics, A.SESSION_METRICS_SQL),
    (A.session_length_histogram, A.SESSION_HISTOGRAM_SQL),
    (A.append_only_ingest, A.APPEND_ONLY_SQL),
    (A.deduplicated_events, A.DEDUPLICATED_EVENTS_SQL),
    (A.clustered_events, A.CLUSTERED_WRITE_SQL),
    (H.latest_values, H.LATEST_VALUES_SQL),
    (H.value_as_of, H.VALUE_AS_OF_SQL),
    (H.interpolate_series, H.INTERPOLATE_SQL),
    (H.plot_downsample, H.PLOT_DOWNSAMPLE_SQL),
    (H.relative_window_counts, H.RELATIVE_WINDOW_SQL),
    (H.recorded_values_ingest, H.RECORDED_VALUES_SQL),
    (H.asset_hierarchy, H.ASSET_HIERARCHY_SQL),
    (H.overlapping_frames, H.OVERLAPPING_FRAMES_SQL),
    (H.point_type_catalog, H.POINT_TYPE_CATALOG_SQL),
    (H.recent_parents, H.RECENT_PARENTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), root, sql)


def test_active_users_approx_within_error(spark, root):
    _, exact = duckdb_rows(root, A.ACTIVE_USERS_SQL)
    exact = {(r[0], r[1]): r[2] for r in exact}
    approx = {(r[0], r[1]): r[2] for r in A.active_users_approx(spark, root).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        err = abs(approx[key] - n)
        assert err <= 2 if n < 40 else err <= 0.05 * n


def _brute_series_summary(root):
    rows = pq.read_table(f"{root}/tag_values.parquet").to_pylist()
    best = {}
    for r in rows:
        if r["value"] is None:
            continue
        key = (r["tag_webid"], r["timestamp"])
        cand = (r["ingestion_timestamp"], r["value"])
        if key not in best or cand > best[key]:
            best[key] = cand
    per_tag = defaultdict(list)
    for (tag, t), (_, v) in best.items():
        per_tag[tag].append((t, v))
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    out = {}
    for tag, pts in per_tag.items():
        pts.sort()
        for h in range(7 * 24):
            h0, h1 = start + dt.timedelta(hours=h), start + dt.timedelta(hours=h + 1)
            inside = [v for t, v in pts if h0 <= t < h1]
            area = dur = 0.0
            for i, (t, v) in enumerate(pts):
                t_next = pts[i + 1][0] if i + 1 < len(pts) else dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)
                lo, hi = max(t, h0), min(t_next, h1)
                if hi > lo:
                    d = (hi - lo).total_seconds()
                    area += v * d
                    dur += d
            if dur > 0:
                out[(tag, h0.replace(tzinfo=None))] = (
                    len(inside),
                    min(inside) if inside else None,
                    max(inside) if inside else None,
                    sum(inside) / len(inside) if inside else None,
                    area / dur,
                )
    return out


def test_series_summary_matches_brute_force(spark, root):
    want = _brute_series_summary(root)
    got = {(r[0], r[1]): tuple(r[2:]) for r in H.series_summary(spark, root).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        for a, b in zip(got[key], row):
            assert (a is None and b is None) or abs(a - b) < 1e-6 * max(1.0, abs(b)), (key, got[key], row)


ROLLING_ACTIVE_USERS_SQL = """
WITH e AS (SELECT DISTINCT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d, platform
           FROM product_events WHERE user_id IS NOT NULL),
s AS (SELECT user_id, d, platform AS segment FROM e UNION SELECT user_id, d, 'Totals' FROM e),
x AS (SELECT user_id, segment, CAST(d + CAST(i AS INTEGER) AS DATE) AS date FROM s, range(7) t(i))
SELECT date, segment, count(DISTINCT user_id) AS active_users FROM x GROUP BY date, segment
"""


def test_seven_day_active_users(spark, root):
    from tests.oracle import assert_matches_sql

    assert_matches_sql(A.active_users(spark, root, days=7), root, ROLLING_ACTIVE_USERS_SQL)

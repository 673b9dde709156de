"""Properties of change application and incremental selection on random small feeds.

Feeds are made up for the test: a few keys (one of them hot), sequences with
ties and nulls, deletes, and exact replays of earlier rows.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from riverbed.operators import increments as I

ROW = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=6)),
    st.integers(min_value=0, max_value=3),
    st.booleans(),
)
SCHEMA = "k string, s int, pos int, d boolean, v string, u long"


def _feed(rows):
    out = []
    for i, (k, s, pos, d) in enumerate(rows):
        out.append((k, s, pos, d, f"v{i}", i))
    return out


def _expected_current(feed):
    best = {}
    for k, s, pos, d, v, u in feed:
        if k is None or s is None:
            continue
        order = (s, pos, d, u)
        if k not in best or order > best[k][0]:
            best[k] = (order, d, v)
    return {k: v for k, (o, d, v) in best.items() if not d}


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


TIMES = st.one_of(st.none(), st.integers(min_value=0, max_value=40))


@SETTINGS
@given(st.lists(TIMES, min_size=1, max_size=40), st.integers(min_value=0, max_value=20), st.integers(min_value=20, max_value=40))
def test_successive_increments_lose_no_row(spark, hours, since_h, ceiling_h):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, None if h is None else base + dt.timedelta(hours=h)) for i, h in enumerate(hours)]
    df = spark.createDataFrame(rows, "id long, c timestamp")
    since, ceiling = base + dt.timedelta(hours=since_h), base + dt.timedelta(hours=ceiling_h)
    mid = since + (ceiling - since) / 2
    first = I.cursor_increment(df, "c", since, mid, keep_null=False)
    cursor = I.next_cursor(first, "c", since)
    assert cursor >= since
    second = I.cursor_increment(df, "c", cursor, ceiling, keep_null=False)
    got = sorted(r["id"] for r in first.unionByName(second).collect())
    want = sorted(i for i, c in rows if c is not None and since < c <= ceiling)
    assert got == want

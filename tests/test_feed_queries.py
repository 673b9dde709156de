"""Message feeds read along their links, compared with a plain walk over the same pages."""

import datetime as dt
import json
import re

import pytest

from riverbed.plans import feeds

SINCE = dt.datetime(2024, 3, 1)


def plain_messages(pages):
    """Follow each feed's links one page at a time."""
    out = []
    for feed in {p["feed_id"] for p in pages}:
        own = sorted((p for p in pages if p["feed_id"] == feed), key=lambda p: p["page_id"])
        answers = []
        for p in own:
            try:
                body = json.loads(p["body"]) if p["status_code"] == 200 and p["body"] else None
            except ValueError:
                body = None
            if isinstance(body, dict) and isinstance(body.get("value"), list):
                answers.append((p, body["value"], p["next_link"] or p["delta_link"]))
        gone = {p["request_link"] for p in own if p["status_code"] == 410}
        link = ([leads for p, _, leads in answers if p["fetched_at"] < SINCE] or [None])[-1]
        new = {p["request_link"]: (p, value, leads) for p, value, leads in answers if p["fetched_at"] >= SINCE}
        seen = []
        while True:
            if link not in new and link in gone:
                link = None
            if link not in new or link in seen:
                break
            page, value, leads = new[link]
            for position, entry in enumerate(value):
                found = re.search(r"messages\('([^']*)'\)", entry.get("@odata.id", ""))
                key = entry.get("id") or (found[1] if found else None)
                if key:
                    out.append((feed, len(seen), page["page_id"], position, key, "@removed" in entry, (entry.get("body") or {}).get("content")))
            seen.append(link)
            link = leads
            if link is None:
                break
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resumed_feeds_equal_a_plain_walk(spark, data_dir, scale):
    root = str(data_dir / scale)
    rows = [r.asDict() for r in spark.read.parquet(f"{root}/delta_pages.parquet").collect()]
    found = feeds.token_stream_resume(spark, root)
    assert dict(found.dtypes)["position"] == "int"
    want = plain_messages(rows)
    assert want and sorted((tuple(r) for r in found.collect()), key=repr) == want


PAGE = "page_id long, feed_id string, fetched_at timestamp, status_code int, request_link string, next_link string, delta_link string, body string"


def page(number, feed, link, to, day, status=200, ids=None):
    body = json.dumps({"value": [{"id": i} for i in (ids or [f"m{number}"])]})
    return (number, feed, dt.datetime(2024, 3, day), status, link, None, to if status == 200 else None, body if status == 200 else None)


def test_stored_expired_and_looping_links(spark, tmp_path):
    rows = [
        page(1, "a", None, "a1", 1), page(2, "a", "a1", "a2", 2), page(3, "a", "a2", "a3", 3),
        page(4, "gone", None, "g1", 1), page(5, "gone", "g1", None, 2, 410), page(6, "gone", None, "g2", 3), page(7, "gone", "g2", "g3", 3),
        page(8, "loop", None, "l1", 1), page(9, "loop", "l1", "l2", 2), page(10, "loop", "l2", "l1", 3),
        page(11, "idle", None, "i1", 1),
    ]
    pages = spark.createDataFrame(rows, PAGE)
    day = lambda n: dt.datetime(2024, 3, n, tzinfo=dt.timezone.utc)
    folder = str(tmp_path)
    feeds.store_links(feeds.last_links(feeds.answered(pages).filter("day(fetched_at) = 1")), folder, "first")
    read = lambda df: sorted((r.feed_id, r.read_order, r.message_id) for r in df.collect())
    want = [("a", 0, "m2"), ("a", 1, "m3"), ("gone", 0, "m6"), ("gone", 1, "m7"), ("loop", 0, "m9"), ("loop", 1, "m10")]
    assert read(feeds.run_feeds(pages, folder, "first", "second", day(2))) == want
    assert read(feeds.run_feeds(pages, folder, "first", "second", day(2))) == want  # a repeated run
    assert feeds.run_feeds(pages, folder, "second", "third", day(4)).count() == 0
    links = {r.feed_id: r.link for r in spark.read.parquet(f"{folder}/links/third").collect()}
    assert links == {"a": "a3", "gone": "g3", "loop": "l1", "idle": "i1"}

"""Feeds that are read along a chain of opaque links.

A change-tracked feed answers each request with a page that names the next link to
ask for: more of the same read, or, at its end, the token for later changes. A run
starts at the link that the last one stored and follows the chain through the pages
that landed since. An expired token starts the feed over with a full read.

Chains are followed for all feeds at once by pointer jumping: with every round each page
knows the page twice as many steps ahead, so the longest chain of n pages takes about
log2(n) joins over (page, page) pairs, and a chain that loops ends by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.functions import json as J
from riverbed.operators.changes import entity_key_from_id
from riverbed.operators.ordered import latest_per_key
from riverbed.session import ensure_checkpoint_dir


def answered(pages: DataFrame) -> DataFrame:
    """Pages that answer their request: (feed_id, link, page_id, leads_to, fetched_at).

    A page answers if it was fetched with status 200 and its body is an object with a
    list of entries. It leads to its next page's link, else to the token for changes.
    """
    body = J.parse("body")
    whole = pages.filter("status_code = 200").filter(J.is_object(body) & J.is_array(J.sub(body, "value")))
    leads = F.coalesce("next_link", "delta_link").alias("leads_to")
    return whole.select("feed_id", F.col("request_link").alias("link"), "page_id", leads, "fetched_at")


def last_links(answers: DataFrame) -> DataFrame:
    """Where each feed's last answer leads: the link to store for the next run."""
    return latest_per_key(answers, ["feed_id"], ["page_id"], ["leads_to"]).select("feed_id", F.col("leads_to").alias("link"))


def expired_links(pages: DataFrame) -> DataFrame:
    """Links that a source once refused as too old: (feed_id, link)."""
    gone = pages.filter("status_code = 410 AND request_link IS NOT NULL")
    return gone.select("feed_id", F.col("request_link").alias("link")).distinct()


def _page_behind(links: DataFrame, answers: DataFrame, expired: DataFrame) -> DataFrame:
    """Add ``to``, the page that answers (feed_id, link), if any; an expired link without answer is replaced by a full read."""
    by_link = answers.select(F.col("feed_id").alias("_feed"), F.col("link").alias("_link"), F.col("page_id").alias("_page"))
    direct = links.join(by_link, (F.col("feed_id") == F.col("_feed")) & F.col("link").eqNullSafe(F.col("_link")), "left").drop("_feed", "_link")
    gone = expired.select(F.col("feed_id").alias("_feed"), F.col("link").alias("_link"), F.lit(True).alias("_gone"))
    direct = direct.join(gone, (F.col("feed_id") == F.col("_feed")) & (F.col("link") == F.col("_link")), "left").drop("_feed", "_link")
    full = by_link.filter("_link IS NULL").select("_feed", F.col("_page").alias("_full"))
    found = direct.join(full, F.col("feed_id") == F.col("_feed"), "left")
    return found.select(*links.columns, F.coalesce("_page", F.when(F.col("_gone"), F.col("_full"))).alias("to"))


def follow_links(answers: DataFrame, stored: DataFrame, expired: DataFrame) -> DataFrame:
    """The pages that a run reads: (page_id, read_order), numbered from 0 per feed.

    ``answers`` are those that this run may see; of several answers to one link the
    latest counts. ``stored`` holds each feed's link (feed_id, link); a feed without one
    starts with a full read. Reading ends where no answer is found or at a page that was
    read before.
    """
    ensure_checkpoint_dir(answers.sparkSession)
    newest = latest_per_key(answers, ["feed_id", "link"], ["page_id"], ["leads_to"]).checkpoint()
    begin = newest.select("feed_id").distinct().join(stored, "feed_id", "left")
    reached = _page_behind(begin, newest, expired).filter("to IS NOT NULL").select(F.col("to").alias("page_id"), F.lit(0).alias("read_order")).checkpoint()
    onward = newest.filter("leads_to IS NOT NULL").select("feed_id", F.col("leads_to").alias("link"), "page_id")
    jumps = _page_behind(onward, newest, expired).filter("to IS NOT NULL").select("page_id", "to").checkpoint()
    count, steps = reached.count(), 1
    while True:
        ahead = reached.join(jumps, "page_id").select(F.col("to").alias("page_id"), (F.col("read_order") + steps).alias("read_order"))
        reached = reached.unionByName(ahead).groupBy("page_id").agg(F.min("read_order").alias("read_order")).checkpoint()
        before, count = count, reached.count()
        if count == before:
            return reached
        further = jumps.select(F.col("page_id").alias("to"), F.col("to").alias("_end"))
        jumps = jumps.join(further, "to").select("page_id", F.col("_end").alias("to")).checkpoint()
        steps *= 2


def message_entries(pages: DataFrame, read: DataFrame) -> DataFrame:
    """One row per entry of the pages that were read, with its message id, text and whether it was removed."""
    entries = pages.join(read, "page_id").select(
        "feed_id", "read_order", "page_id", F.posexplode(J.array(J.parse("body"), "value")).alias("position", "_entry")
    )
    key = F.coalesce(J.text("_entry", "id"), entity_key_from_id(J.text("_entry", "@odata.id"), "messages"))
    return entries.select(
        "feed_id",
        "read_order",
        "page_id",
        "position",
        key.alias("message_id"),
        J.sub("_entry", "@removed").isNotNull().alias("is_deleted"),
        J.text("_entry", "body", "content").alias("content"),
    )

"""Product-analytics building blocks: sessions and distinct-user counts.

Sessionization is the usual gap rule (a gap of ``gap_seconds`` or more starts
a new session), expressed with the skew-safe neighbour and running-count
primitives so that a heavy user or bot does not land in one task. Session
totals are then partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.operators.ordered import with_neighbours, with_running_count


def session_events(
    events: DataFrame, user: str, ts: str, tiebreak: str, gap_seconds: int = 1800, carry: Sequence[str] = ()
) -> DataFrame:
    """Events with the number of their user's session, ``session_no``, and the columns in ``carry``.

    A user's events in time order form sessions; a gap of ``gap_seconds`` or
    more between consecutive events starts a new one. ``tiebreak`` makes the
    order total among equal times.
    """
    rows = events.select(user, ts, tiebreak, *carry)
    linked = with_neighbours(rows, [user], [ts, tiebreak], [ts], prev=True, next=False)
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"prev_{ts}"))
    starts = linked.withColumn(
        "_start", (~F.col("has_prev")) | (gap >= F.lit(gap_seconds * 1_000_000))
    ).select(user, ts, tiebreak, *carry, "_start")
    return with_running_count(starts, [user], [ts, tiebreak], "_start", "session_no").drop("_start")


def sessions(events: DataFrame, user: str, ts: str, tiebreak: str, gap_seconds: int = 1800) -> DataFrame:
    """One row per session: user, ``session_no``, ``first_ts``, ``last_ts``, ``length_seconds``, ``events``."""
    numbered = session_events(events, user, ts, tiebreak, gap_seconds)
    per = numbered.groupBy(user, "session_no").agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count("*").alias("events")
    )
    length = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)
    return per.withColumn("length_seconds", length)


def bucket_label(lo: int, hi: int | None) -> str:
    """The label of a length bucket: '<lo>s-<hi>s', or '<lo>s+' for the open last bucket."""
    return f"{lo}s-{hi}s" if hi is not None else f"{lo}s+"


def length_buckets(length: Column, edges: Sequence[int]) -> Column:
    """The '<lo>s-<hi>s' bucket of a length in seconds, '<last>s+' past the last edge."""
    expr = F.lit(None).cast("string")
    bounds = list(edges)
    for lo, hi in reversed(list(zip(bounds, bounds[1:] + [None]))):
        cond = length >= lo if hi is None else (length >= lo) & (length < hi)
        expr = F.when(cond, F.lit(bucket_label(lo, hi))).otherwise(expr)
    return expr


def with_totals(df: DataFrame, dims: Sequence[str], segment: str, total_label: str = "Totals") -> DataFrame:
    """Rows for each segment value plus a ``total_label`` segment, by duplicating rows per grouping.

    Feeding both groupings from one scan lets a following distinct count run
    once over (group, value) pairs.
    """
    both = F.array(F.col(segment).cast("string"), F.lit(total_label))
    return df.select(*dims, F.explode(both).alias(segment), *[c for c in df.columns if c not in list(dims) + [segment]])

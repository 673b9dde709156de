"""Report operators: dimension-by-metric reports and active users over rolling windows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dimension_report(
    rows: DataFrame,
    dimensions: Mapping[str, Column],
    metrics: Mapping[str, Column],
    where: Column | None = None,
    having: Column | None = None,
) -> DataFrame:
    """Rows grouped by named dimension expressions with named aggregate metrics.

    ``where`` filters input rows (a dimension filter) and ``having`` filters
    report rows (a metric filter). Aggregates run partially before the
    shuffle; distinct counts reduce (group, value) pairs first.
    """
    src = rows.filter(where) if where is not None else rows
    grouped = src.groupBy(*[c.alias(n) for n, c in dimensions.items()])
    out = grouped.agg(*[c.alias(n) for n, c in metrics.items()])
    return out.filter(having) if having is not None else out


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def active_users(
    events: DataFrame, user: str, ts: str, segment: str | None = None, days: int = 1, totals: str = "Totals"
) -> DataFrame:
    """Distinct users active in the ``days`` days ending on each date, per segment and in total.

    Events are first reduced to distinct (user, date, segment) at daily grain;
    each of those then counts toward the ``days`` dates whose window holds it,
    so the rolling distinct count needs no pairing of users across dates.
    """
    daily = events.filter(F.col(user).isNotNull()).select(
        F.col(user).alias("_u"),
        utc_date(F.col(ts)).alias("_d"),
        (F.col(segment).cast("string") if segment else F.lit(totals)).alias("segment"),
    )
    if segment:
        daily = daily.select("_u", "_d", F.explode(F.array("segment", F.lit(totals))).alias("segment"))
    daily = daily.distinct()
    spread = daily.select("_u", "segment", F.explode(F.sequence("_d", F.date_add("_d", days - 1))).alias("date"))
    return spread.groupBy("date", "segment").agg(F.countDistinct("_u").alias("active_users"))


def new_users(events: DataFrame, user: str, ts: str, days: int = 1) -> DataFrame:
    """Users whose first event falls in the ``days`` days ending on each date."""
    first = events.filter(F.col(user).isNotNull()).groupBy(user).agg(F.min(ts).alias("_first"))
    d = utc_date(F.col("_first"))
    spread = first.select(F.explode(F.sequence(d, F.date_add(d, days - 1))).alias("date"))
    return spread.groupBy("date").agg(F.count("*").alias("new_users"))

"""Interval joins: pairs of rows from two tables whose time ranges overlap.

A plain non-equi join of two large tables becomes a nested-loop join. Here
both sides are exploded onto the fixed-width time buckets their ranges
touch, joined on the bucket (an equi-join Spark can shuffle or broadcast),
filtered by the exact overlap test, and de-duplicated per pair, since two
long ranges can meet in more than one bucket. Open-ended ranges (null end)
are clipped at ``horizon`` for bucketing only; the overlap test treats a
null end as open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.increments import instant_from_micros, parse_instant

MICROS = 1_000_000


def _buckets(start, end, bucket_micros: int, horizon_micros: int):
    lo = F.floor(F.unix_micros(start) / F.lit(bucket_micros)).cast("long")
    hi_t = F.coalesce(F.unix_micros(end), F.lit(horizon_micros))
    hi = F.floor(F.greatest(hi_t - F.lit(1), F.unix_micros(start)) / F.lit(bucket_micros)).cast("long")
    return F.sequence(lo, F.greatest(lo, hi))


def overlapping(
    left: DataFrame,
    right: DataFrame,
    left_range: tuple[str, str],
    right_range: tuple[str, str],
    bucket_seconds: int,
    left_id: list[str],
    right_id: list[str],
    horizon=None,
) -> DataFrame:
    """Rows of ``left`` and ``right`` whose half-open ranges [start, end) overlap (null end = open).

    ``bucket_seconds`` trades rows exploded per long range against rows per
    bucket. Open ranges are bucketed up to ``horizon``, by default the latest
    time on either side (one small aggregate each), so they meet every later
    row. ``left_id`` and ``right_id`` identify a row so pairs found in several
    buckets are kept once.
    """
    b = bucket_seconds * MICROS
    ls, le = left_range
    rs, re = right_range
    if horizon is None:
        tops = [
            left.agg(F.unix_micros(F.max(F.greatest(F.col(ls), F.coalesce(F.col(le), F.col(ls)))))).first()[0],
            right.agg(F.unix_micros(F.max(F.greatest(F.col(rs), F.coalesce(F.col(re), F.col(rs)))))).first()[0],
        ]
        tops = [instant_from_micros(t) for t in tops if t is not None]
        horizon = max(tops) if tops else "1970-01-01T00:00:00Z"
    h = int(parse_instant(horizon).timestamp() * MICROS) + b
    lx = left.withColumn("_b", F.explode(_buckets(F.col(ls), F.col(le), b, h)))
    rx = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns]).withColumn(
        "_b", F.explode(_buckets(F.col(f"_r_{rs}"), F.col(f"_r_{re}"), b, h))
    )
    joined = lx.join(rx, on="_b", how="inner")
    overlap = (F.col(f"_r_{re}").isNull() | (F.col(ls) < F.col(f"_r_{re}"))) & (
        F.col(le).isNull() | (F.col(f"_r_{rs}") < F.col(le))
    )
    pairs = joined.filter(overlap).drop("_b")
    return pairs.dropDuplicates(left_id + [f"_r_{c}" for c in right_id])

"""Summaries of a series over many time ranges, each of any length.

Joining every range with every value it covers grows with ranges x values.
Here the values are first summed up in buckets of a few widths, each width a
multiple of the one before. A range then takes whole buckets, the widest that
fit, and single values only at its two ends, so what it reads stays small
however long it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.operators.ordered import latest_per_key, with_neighbours
from riverbed.operators.series import MICROS, asof_join, one_per_instant

BUCKET_SECONDS = (3600, 86_400, 16 * 86_400)
_SINGLE = -1


def _floor(value: Column, width: int) -> Column:
    return (value - F.pmod(value, F.lit(width))) / F.lit(width)


def _bucket_runs(start: Column, end: Column, widths: Sequence[int]) -> Column:
    """The buckets that make up [start, end), as (level, bucket); level -1 stands for single values of a bucket."""

    def run(level: int, first: Column, stop: Column) -> Column:
        numbers = F.when(first < stop, F.sequence(first, stop - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(numbers, lambda b: F.struct(F.lit(level).alias("_level"), b.alias("_bucket")))

    def up(value: Column, width: int) -> Column:
        return _floor(value + F.lit(width - 1), width).cast("long")

    def down(value: Column, width: int) -> Column:
        return _floor(value, width).cast("long")

    runs = []
    first, stop = start, end
    for level, width in enumerate([widths[0], *[b // a for a, b in zip(widths, widths[1:])]]):
        inner_first = up(first, width)
        inner_stop = F.greatest(down(stop, width), inner_first)
        if level == 0:
            # Values at the ends are found by the narrowest bucket they lie in.
            ends = F.array_distinct(F.array(down(first, width), down(stop - 1, width)))
            partial = F.filter(ends, lambda b: (b < inner_first) | (b >= inner_stop))
            runs.append(F.transform(partial, lambda b: F.struct(F.lit(_SINGLE).alias("_level"), b.alias("_bucket"))))
        else:
            runs.append(run(level - 1, first, F.least(inner_first * width, stop)))
            runs.append(run(level - 1, inner_stop * width, stop))
        first, stop = inner_first, inner_stop
    runs.append(run(len(widths) - 1, first, stop))
    return F.concat(*runs)


def summarize_ranges(
    values: DataFrame,
    ranges: DataFrame,
    range_id: str,
    start: str,
    end: str,
    tag: str = "tag_webid",
    bucket_seconds: Sequence[int] = BUCKET_SECONDS,
) -> DataFrame:
    """What a tag did in each range [start, end); ``ranges`` has one row per range and tag.

    A null ``end`` is open: the range takes every later value. Returned per
    range and tag: ``value_count``, ``min_value``, ``max_value`` and
    ``mean_value`` of the values inside; ``start_value``, in effect at the
    start; and ``time_weighted_avg`` over the part of a closed range where a
    value is in effect. A range without a start or with its end not after its start covers nothing.
    Each of ``bucket_seconds`` must be a multiple of the one before.
    """
    if any(b % a for a, b in zip(bucket_seconds, bucket_seconds[1:])):
        raise ValueError("each bucket width must be a multiple of the one before")
    widths = [w * MICROS for w in bucket_seconds]
    rows = one_per_instant(values, tag).select(tag, "timestamp", "value")
    linked = with_neighbours(rows, [tag], ["timestamp"], ["timestamp"], prev=False, next=True)
    t, until = F.unix_micros("timestamp"), F.unix_micros("next_timestamp")
    # A value's area is that of its whole step; the last step of a range is cut to size afterwards.
    point = linked.select(
        tag,
        F.col("value"),
        t.alias("_t"),
        F.coalesce(F.col("value") * ((until - t) / F.lit(float(MICROS))), F.lit(0.0)).alias("_area"),
        F.struct(t.alias("t"), F.col("value").alias("v"), until.alias("until")).alias("_at"),
    )
    stats = [
        F.count("*").alias("_n"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.sum("value").alias("_sum"),
        F.sum("_area").alias("_area"),
        F.min("_t").alias("_first"),
        F.max("_at").alias("_last"),
    ]
    summed = point.withColumn("_bucket", _floor(F.col("_t"), widths[0]).cast("long")).groupBy(tag, "_bucket").agg(*stats)
    levels = point.select(
        tag, F.lit(_SINGLE).alias("_level"), _floor(F.col("_t"), widths[0]).cast("long").alias("_bucket"),
        F.lit(1).cast("long").alias("_n"), F.col("value").alias("_min"), F.col("value").alias("_max"),
        F.col("value").alias("_sum"), "_area", F.col("_t").alias("_first"), F.col("_at").alias("_last"),
    )
    merged = [
        F.sum("_n").alias("_n"), F.min("_min").alias("_min"), F.max("_max").alias("_max"), F.sum("_sum").alias("_sum"),
        F.sum("_area").alias("_area"), F.min("_first").alias("_first"), F.max("_last").alias("_last"),
    ]
    for level in range(len(widths)):
        if level:
            wider = _floor(F.col("_bucket"), widths[level] // widths[level - 1]).cast("long")
            summed = summed.withColumn("_bucket", wider).groupBy(tag, "_bucket").agg(*merged)
        levels = levels.unionByName(summed.withColumn("_level", F.lit(level)))

    latest = rows.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    # Of repeated ranges the one that starts last counts, so that every later step sees the same one.
    wanted = latest_per_key(ranges.select(range_id, tag, start, end), [range_id, tag], [start, end], []).select(
        F.col(range_id).alias("_id"), tag, F.col(start).alias("_start"), F.unix_micros(start).alias("_s"), F.unix_micros(end).alias("_e")
    )
    stop = F.coalesce(F.col("_e"), F.lit((latest or 0) + 1))
    covered = wanted.filter(F.col("_s") < stop).select("_id", tag, "_s", stop.alias("_stop"))
    covered = covered.withColumn("_b", F.explode(_bucket_runs(F.col("_s"), F.col("_stop"), widths)))
    hits = covered.select("_id", tag, "_s", "_stop", "_b.*").join(levels, [tag, "_level", "_bucket"])
    hits = hits.filter((F.col("_level") != _SINGLE) | ((F.col("_first") >= F.col("_s")) & (F.col("_first") < F.col("_stop"))))
    inside = hits.groupBy("_id", tag).agg(*merged)

    before = asof_join(rows, wanted.filter("_start IS NOT NULL").select("_id", tag, "_start"), tag, "timestamp", "_start", ["value"])
    before = before.select("_id", tag, F.col("value").alias("start_value"))
    out = wanted.join(inside, ["_id", tag], "left").join(before, ["_id", tag], "left")

    def seconds(a: Column, b: Column) -> Column:
        return (b - a) / F.lit(float(MICROS))

    last = F.col("_last")
    lead_in = F.coalesce(F.col("start_value") * seconds(F.col("_s"), F.coalesce("_first", "_e")), F.lit(0.0))
    whole_last = F.coalesce(last["v"] * seconds(last["t"], last["until"]), F.lit(0.0))
    cut_last = last["v"] * seconds(last["t"], F.col("_e"))
    area = lead_in + F.coalesce(F.col("_area") - whole_last + cut_last, F.lit(0.0))
    since = F.when(F.col("start_value").isNotNull(), F.col("_s")).otherwise(F.col("_first"))
    length = seconds(since, F.col("_e"))
    return out.select(
        F.col("_id").alias(range_id),
        tag,
        F.coalesce("_n", F.lit(0)).cast("long").alias("value_count"),
        F.col("_min").alias("min_value"),
        F.col("_max").alias("max_value"),
        (F.col("_sum") / F.col("_n")).alias("mean_value"),
        "start_value",
        F.when(length > 0, area / length).alias("time_weighted_avg"),
    )

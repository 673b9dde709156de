"""Incremental selection: which rows a run reads, and where the next run starts.

Every selector is a filter that Catalyst pushes into the Parquet scan (the
bounds are literals), plus a small aggregate that yields the next cursor.
Scalars that define a run (the smallest cursor, the cap boundary) are
computed with one aggregate and passed on as literals, so the selection
itself stays a pushed-down predicate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from riverbed.operators.ordered import with_neighbours

MICROS_PER_SECOND = 1_000_000


def ts(value: str | dt.datetime) -> Column:
    """A timestamp literal from ISO text (with 'Z' or an offset) or a datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value)
    return F.lit(value).try_cast("timestamp")


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """ISO text to an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(value.replace("Z", "+00:00")).astimezone(dt.timezone.utc)


def instant_from_micros(micros: int | None) -> dt.datetime | None:
    """Microseconds since 1970 as an aware UTC datetime.

    Timestamps are fetched this way because a fetched timestamp arrives in the
    time zone of the Python process, without saying so.
    """
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def cursor_increment(df: DataFrame, cursor: str, since, ceiling, keep_null: bool = True) -> DataFrame:
    """Rows with ``since < cursor <= ceiling``; null cursors pass through when ``keep_null``.

    The ceiling is fixed once at run start so rows landing during the run are
    left for the next one.
    """
    c = F.col(cursor)
    window = (c > ts(since)) & (c <= ts(ceiling))
    return df.filter(window | c.isNull()) if keep_null else df.filter(window)


def lookback_increment(df: DataFrame, cursor: str, since, lookback_seconds: int, ceiling) -> DataFrame:
    """Rows with ``since - lookback < cursor <= ceiling``; a keyed merge absorbs the re-read overlap."""
    start = parse_instant(since) - dt.timedelta(seconds=lookback_seconds)
    c = F.col(cursor)
    return df.filter((c > ts(start)) & (c <= ts(ceiling)))


def next_cursor(selected: DataFrame, cursor: str, since) -> dt.datetime | None:
    """The greater of ``since`` and the largest selected cursor; never moves back."""
    top = instant_from_micros(selected.agg(F.unix_micros(F.max(cursor))).first()[0])
    floor = parse_instant(since)
    return floor if top is None else max(floor, top)


def window_starts(cursor: Column, origin_micros: int, width_seconds: int) -> Column:
    """Start of the fixed-width window (aligned at ``origin``) holding each cursor."""
    width = width_seconds * MICROS_PER_SECOND
    offset = F.unix_micros(cursor) - F.lit(origin_micros)
    return F.timestamp_micros(F.lit(origin_micros) + F.floor(offset / F.lit(width)).cast("long") * F.lit(width))


def windowed_increment(
    df: DataFrame, cursor: str, width_seconds: int, lag_seconds: int, run_start
) -> tuple[DataFrame, dt.datetime | None]:
    """Rows in whole fixed-width windows from the oldest row up to ``run_start - lag``.

    The first window starts at the UTC midnight at or before the smallest
    cursor; empty windows are skipped without stopping the read. Returns the
    rows with their ``window_start`` and the end of the last read window
    (the next cursor).
    """
    low = instant_from_micros(df.agg(F.unix_micros(F.min(cursor))).first()[0])
    if low is None:
        return df.filter(F.lit(False)).withColumn("window_start", F.col(cursor)), None
    origin = low.replace(hour=0, minute=0, second=0, microsecond=0)
    limit = parse_instant(run_start) - dt.timedelta(seconds=lag_seconds)
    whole = int((limit - origin).total_seconds() // width_seconds)
    end = origin + dt.timedelta(seconds=whole * width_seconds)
    origin_micros = int(origin.timestamp()) * MICROS_PER_SECOND
    c = F.col(cursor)
    rows = df.filter((c >= ts(origin)) & (c < ts(end))).withColumn(
        "window_start", window_starts(c, origin_micros, width_seconds)
    )
    return rows, end


def keyset_increment(df: DataFrame, cursor: str, key: str, after_cursor, after_key) -> DataFrame:
    """Rows after the composite position ``(after_cursor, after_key)``.

    Written as ``c > c0 OR (c = c0 AND k > k0)`` so both arms push down and no
    row sharing the cursor is lost or repeated.
    """
    c, k = F.col(cursor), F.col(key)
    c0 = ts(after_cursor)
    return df.filter((c > c0) | ((c == c0) & (k > F.lit(after_key))))


def capped_batch(
    df: DataFrame, cursor: str, since, n: int, ties: str = "extend"
) -> tuple[DataFrame, dt.datetime | None]:
    """The first ``n`` rows after ``since`` by cursor, never splitting a group of equal cursors.

    ``B`` is the cursor of the n-th candidate (all candidates if fewer). In
    ``extend`` mode every candidate with cursor <= B is taken; in ``trim`` mode
    those equal to B are left for the next run, which fails if nothing is
    left (a full batch that is one group). Returns the rows and B, the next
    cursor. The boundary comes from a top-n, so only ``n`` cursors travel.
    """
    if ties not in ("extend", "trim"):
        raise ValueError("ties must be 'extend' or 'trim'")
    c = F.col(cursor)
    candidates = df.filter(c.isNotNull() & (c > ts(since)))
    top = candidates.select(cursor).orderBy(c.asc()).limit(n).agg(F.unix_micros(F.max(cursor)).alias("b"), F.count("*").alias("k")).first()
    boundary = instant_from_micros(top["b"])
    if boundary is None:
        return candidates.filter(F.lit(False)), None
    if ties == "extend":
        return candidates.filter(c <= ts(boundary)), boundary
    rows = candidates.filter(c < ts(boundary))
    if top["k"] >= n and rows.isEmpty():
        raise RuntimeError(f"a full batch of {n} rows shares one cursor value {boundary}; use ties='extend'")
    if top["k"] < n:
        return candidates.filter(c <= ts(boundary)), boundary
    return rows, boundary


def per_key_increment(
    df: DataFrame, key: str, cursor: str, marks: Mapping[str, object]
) -> tuple[DataFrame, DataFrame]:
    """Rows past each key's own high-water mark, and the updated marks.

    A key without a stored mark reads every non-null cursor; a key with a
    mark and no new rows keeps its mark.
    """
    spark = df.sparkSession
    schema = StructType([StructField(key, StringType()), StructField("mark", TimestampType())])
    mark_rows = [(k, parse_instant(v) if v is not None else None) for k, v in marks.items()]
    marks_df = spark.createDataFrame(mark_rows, schema)
    c = F.col(cursor)
    joined = df.filter(c.isNotNull()).join(marks_df, on=key, how="left")
    read = joined.filter(F.col("mark").isNull() | (c > F.col("mark")))
    stats = read.groupBy(key).agg(F.count("*").alias("rows_read"), F.max(cursor).alias("_top"))
    present = df.select(key).filter(F.col(key).isNotNull()).distinct()
    keys = present.unionByName(marks_df.select(key)).distinct()
    new_marks = (
        keys.join(marks_df, on=key, how="left")
        .join(stats, on=key, how="left")
        .select(
            key,
            F.coalesce(F.col("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
            F.greatest(F.col("mark"), F.col("_top")).alias("new_mark"),
        )
    )
    return read.drop("mark"), new_marks


def suppress_unchanged(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], content: str, identity: str
) -> DataFrame:
    """Rows whose content differs from the key's last delivered row (first rows always pass).

    The last delivered content of a key always equals the content of the
    key's previous row in delivery order (a row is skipped only when it
    repeats it), so the test is a comparison with the previous row. Content
    is compared through a SHA-256 digest to keep the shuffle narrow. Exact
    repeats (same ``identity``) are dropped first, so they are never
    delivered twice. No memory limit: every earlier delivery counts.
    """
    distinct = df.dropDuplicates([identity]).withColumn("_digest", F.sha2(F.col(content), 256)).drop(content)
    linked = with_neighbours(distinct, keys, list(order) + [identity], ["_digest"], prev=True, next=False)
    delivered = (~F.col("has_prev")) | (~F.col("prev__digest").eqNullSafe(F.col("_digest")))
    return linked.filter(delivered).drop("_digest", "has_prev", "prev__digest")


NULL_CURSOR_FLOOR = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def null_cursor_policy(df: DataFrame, cursor: str, mode: str = "coalesce", out: str = "order_ts") -> DataFrame:
    """Handle null cursors: ``coalesce`` to a floor for ordering only, ``ignore`` them, or ``error``."""
    c = F.col(cursor)
    if mode == "coalesce":
        return df.withColumn(out, F.coalesce(c, ts(NULL_CURSOR_FLOOR)))
    if mode == "ignore":
        return df.filter(c.isNotNull()).withColumn(out, c)
    if mode == "error":
        nulls = df.filter(c.isNull()).count()
        if nulls:
            raise ValueError(f"{nulls} rows have a null cursor {cursor}")
        return df.withColumn(out, c)
    raise ValueError("mode must be 'coalesce', 'ignore' or 'error'")


def time_slices(spark, start, end, slice_seconds: int) -> DataFrame:
    """One row per slice of ``[start, end)``: ``slice_index``, ``slice_start``, ``slice_end``."""
    s, e = parse_instant(start), parse_instant(end)
    count = int((e - s).total_seconds() // slice_seconds) + (1 if (e - s).total_seconds() % slice_seconds else 0)
    base = spark.range(count).withColumnRenamed("id", "slice_index")
    start_micros = int(s.timestamp()) * MICROS_PER_SECOND
    width = slice_seconds * MICROS_PER_SECOND
    first = F.lit(start_micros) + F.col("slice_index") * F.lit(width)
    return base.select(
        F.col("slice_index"),
        F.timestamp_micros(first).alias("slice_start"),
        F.timestamp_micros(F.least(first + F.lit(width), F.lit(int(e.timestamp()) * MICROS_PER_SECOND))).alias("slice_end"),
    )


def time_sliced_counts(df: DataFrame, cursor: str, start, end, slice_seconds: int, lookback_seconds: int) -> DataFrame:
    """Rows per slice, where slice k reads ``(start_k - lookback, end_k]``.

    Each row is assigned to the (at most two, given lookback < slice) slices
    whose interval holds it, then counted with a partial aggregate; empty
    slices appear with 0.
    """
    if lookback_seconds >= slice_seconds:
        raise ValueError("lookback must be shorter than a slice")
    s = parse_instant(start)
    start_micros = int(s.timestamp()) * MICROS_PER_SECOND
    width = slice_seconds * MICROS_PER_SECOND
    back = lookback_seconds * MICROS_PER_SECOND
    slices = time_slices(df.sparkSession, start, end, slice_seconds)
    span = (parse_instant(end) - s).total_seconds()
    n = int(span // slice_seconds) + (1 if span % slice_seconds else 0)
    t = F.unix_micros(F.col(cursor)) - F.lit(start_micros)
    own = F.floor((t - F.lit(1)) / F.lit(width)).cast("long")
    nxt_start = (own + 1) * F.lit(width)
    in_next = t > nxt_start - F.lit(back)
    ids = F.when(in_next, F.array(own, own + 1)).otherwise(F.array(own))
    # The whole range as a plain comparison, so it reaches the scan; the last slice may end after ``end``.
    first, last = s - dt.timedelta(seconds=lookback_seconds), s + dt.timedelta(seconds=n * slice_seconds)
    read = df.filter((F.col(cursor) > ts(first)) & (F.col(cursor) <= ts(last)))
    assigned = read.select(F.explode(ids).alias("slice_index"))
    counts = assigned.filter((F.col("slice_index") >= 0) & (F.col("slice_index") < n)).groupBy("slice_index").count()
    return (
        slices.join(counts, on="slice_index", how="left")
        .select("slice_start", "slice_end", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows_read"))
    )


def auto_lookback_seconds(recent_read_seconds: Sequence[float], factor: float = 1.5, keep: int = 5, cap: int | None = None) -> int:
    """A lookback sized from how long recent reads took: ``factor`` times the longest of the last
    ``keep`` reads, at most ``cap`` seconds if given (rows that landed while a read ran are re-read next time)."""
    recent = list(recent_read_seconds)[-keep:]
    if not recent:
        return 0
    lookback = factor * max(recent)
    return int(lookback if cap is None else min(cap, lookback))

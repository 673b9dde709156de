"""Ordering primitives that stay balanced when one key holds a large share of rows.

Two shapes of per-key ordering recur throughout change application and time
series work:

* **Latest row per key.** Expressed as ``max(struct(order..., values...))`` in
  a ``groupBy``. The aggregate runs partially on the map side, so a hot key is
  reduced to one row per input partition before the shuffle.

* **Neighbours in order** (the previous and next row of the same key, or a
  running count). A plain ``Window.partitionBy(key)`` sends every row of a key
  to one task. Instead the rows are range-partitioned on ``(key, order)``,
  which splits a hot key over many tasks; the window runs per (task, key)
  segment, and a small per-segment summary supplies the values across segment
  edges. The summary holds at most one row per (segment, key), and a key spans
  at most as many segments as there are partitions.

The segment a row falls in is read from its partition id, so the ranged
rows are materialized once with a reliable ``checkpoint()`` (in the shared
checkpoint folder): every later branch sees the same segments, and a lost
executor does not re-plan the range bounds under a running job.

Callers must pass an order that is total within a key (add a unique
tie-breaker column), otherwise neighbours are not well defined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SEG = "_seg"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    earliest: bool = False,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (smallest if ``earliest``).

    ``order`` is compared left to right with nulls lowest; the winning row's
    ``order`` and ``values`` columns are returned next to the keys.
    """
    carried = [c for c in list(order) + list(values) if c not in keys]
    seen = []
    for c in carried:
        if c not in seen:
            seen.append(c)
    packed = F.struct(*[F.col(c) for c in seen])
    agg = F.min(packed) if earliest else F.max(packed)
    return df.groupBy(*keys).agg(agg.alias("_w")).select(*keys, *[F.col("_w")[c].alias(c) for c in seen])


def ranged_segments(df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on (keys, order), tagged with their segment, materialized once."""
    from riverbed.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in list(keys) + list(order)])
    return ranged.withColumn(_SEG, F.spark_partition_id()).checkpoint(eager=True)


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prev: bool = True,
    next: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each ``c`` in ``carry``.

    The values come from the previous and next row of the same key in
    ``order``; they are null at the ends of a key. Also adds ``has_prev`` and
    ``has_next`` so that a null value can be told apart from a missing row.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    ranged = ranged_segments(df, keys, order, partitions)
    w = Window.partitionBy(_SEG, *keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    row = F.struct(*[F.col(c) for c in carry])
    local = ranged.select(
        "*",
        F.lag(row).over(w).alias("_lp"),
        F.lead(row).over(w).alias("_ln"),
    )
    edge_fields = list(dict.fromkeys(order + carry))
    edge_row = F.struct(*[F.col(c) for c in edge_fields])
    edges = ranged.groupBy(_SEG, *keys).agg(F.min(edge_row).alias("_first"), F.max(edge_row).alias("_last"))
    ew = (Window.partitionBy(*keys) if keys else Window).orderBy(_SEG)
    edges = edges.select(
        _SEG,
        *keys,
        F.lag("_last").over(ew).alias("_pl"),
        F.lead("_first").over(ew).alias("_nf"),
    )
    joined = local.join(edges, on=[_SEG] + keys, how="left")
    out = [F.col(c) for c in df.columns]
    if prev:
        out.append((F.col("_lp").isNotNull() | F.col("_pl").isNotNull()).alias("has_prev"))
        for c in carry:
            out.append(F.when(F.col("_lp").isNotNull(), F.col("_lp")[c]).otherwise(F.col("_pl")[c]).alias(f"prev_{c}"))
    if next:
        out.append((F.col("_ln").isNotNull() | F.col("_nf").isNotNull()).alias("has_next"))
        for c in carry:
            out.append(F.when(F.col("_ln").isNotNull(), F.col("_ln")[c]).otherwise(F.col("_nf")[c]).alias(f"next_{c}"))
    return joined.select(*out)


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    flag: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = number of rows of the same key up to and including this one where ``flag`` is true."""
    return with_running_sum(df, keys, order, F.when(F.col(flag), 1).otherwise(0), out, partitions)


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same key up to and including this one."""
    keys, order = list(keys), list(order)
    df = df.withColumn("_val", value if not isinstance(value, str) else F.col(value))
    ranged = ranged_segments(df, keys, order, partitions)
    w = (
        Window.partitionBy(_SEG, *keys)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select("*", F.sum("_val").over(w).alias("_local"))
    totals = ranged.groupBy(_SEG, *keys).agg(F.sum("_val").alias("_seg_total"))
    # One row per (segment, key): bounded by the partition count for each key.
    tw = (Window.partitionBy(*keys) if keys else Window).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(_SEG, *keys, F.coalesce(F.sum("_seg_total").over(tw), F.lit(0)).alias("_carry"))
    joined = local.join(totals, on=[_SEG] + keys, how="left")
    kept = [F.col(c) for c in df.columns if c != "_val"]
    return joined.select(*kept, (F.col("_local") + F.col("_carry")).cast("long").alias(out))


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = the greatest non-null ``value`` over the rows of the same key up to and including this one.

    ``value`` may be a struct, so the greatest carries whole rows (for
    example the latest reading by time). Rows equal in ``order`` may be
    taken in any order.
    """
    keys, order = list(keys), list(order)
    staged = df.withColumn("_val", value if not isinstance(value, str) else F.col(value))
    ranged = ranged_segments(staged, keys, order, partitions)
    w = (
        Window.partitionBy(_SEG, *keys)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select("*", F.max("_val").over(w).alias("_local"))
    tops = ranged.groupBy(_SEG, *keys).agg(F.max("_val").alias("_seg_max"))
    # One row per (segment, key): bounded by the partition count for each key.
    tw = (Window.partitionBy(*keys) if keys else Window).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select(_SEG, *keys, F.max("_seg_max").over(tw).alias("_carry"))
    joined = local.join(tops, on=[_SEG] + keys, how="left")
    kept = [F.col(c) for c in df.columns]
    return joined.select(*kept, F.greatest(F.col("_local"), F.col("_carry")).alias(out))

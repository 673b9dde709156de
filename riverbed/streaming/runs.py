"""Tables that scheduled batch runs keep up to date, each run starting from saved state alone.

A table lives in one folder. Every run adds a folder with the rows that it changed, named
by the run's time, and the table is the latest version of each row over all finished runs.
A run reads only what earlier runs saved and replaces only its own folder, so a run that
stopped midway can simply be repeated, and repeating a finished run changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.increments import MICROS_PER_SECOND, parse_instant, ts
from riverbed.operators.ordered import latest_per_key, with_neighbours
from riverbed.streaming.merge import path_exists

_LOG = ["run_at", "cursor_before", "rows_read", "inserted", "updated", "missed", "cursor_after", "table_rows"]
_TIMES = ["run_at", "cursor_before", "cursor_after"]


def _micros(time: dt.datetime) -> int:
    return (time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _saved_before(spark: SparkSession, folder: str, run: int) -> DataFrame | None:
    """Rows that runs before ``run`` saved below ``folder``, with the run in the column ``run``; None without any."""
    if not path_exists(spark, folder):
        return None
    return spark.read.parquet(folder).filter(F.col("run") < run)


class CursorSync:
    """A keyed table that continues from a stored cursor, with a log row per run.

    ``order`` is a sequence of columns that is total within a key and begins with the
    cursor; ``landed`` says since when a row can be seen, and ``change_id`` tells copies
    of a row. A run reads the visible rows above the stored cursor less ``lookback``
    seconds, up to its own start, and merges them: a key holds its last row by ``order``.
    """

    def __init__(self, folder: str, keys: Sequence[str], order: Sequence[str], landed: str, change_id: str, values: Sequence[str] = (), lookback: int = 3600):
        self.folder = folder.rstrip("/")
        self.keys, self.order, self.values = list(keys), list(order), list(values)
        self.landed, self.change_id, self.lookback = landed, change_id, lookback

    def table(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The table after the last finished run, or as the run ``before`` (in microseconds) found it."""
        finished = _saved_before(spark, f"{self.folder}/log", before if before is not None else 1 << 62)
        last = finished.agg(F.max("run")).first()[0] if finished is not None else None
        if last is None:
            return None
        rows = _saved_before(spark, f"{self.folder}/changes", last + 1)
        return latest_per_key(rows, self.keys, self.order, self.values)

    def run(self, rows: DataFrame, run_at: dt.datetime | str) -> None:
        """Read what is new in ``rows`` at ``run_at``, save it, and finish with the run's log row."""
        spark, run_at = rows.sparkSession, parse_instant(run_at)
        run, cursor = _micros(run_at), F.unix_micros(self.order[0])
        log = _saved_before(spark, f"{self.folder}/log", run)
        last = log.orderBy(F.desc("run")).first() if log is not None else None
        columns = list(dict.fromkeys([*self.keys, *self.order, *self.values, self.change_id]))

        visible = rows.filter((F.col(self.landed) < ts(run_at)) & (F.col(self.order[0]) <= ts(run_at)))
        if last is None:
            read = F.lit(True)
        else:
            # Older rows can only be new to this run if they landed since the last one; they are counted as missed.
            read = cursor > last["cursor_after"] - self.lookback * MICROS_PER_SECOND
            visible = visible.filter(read | (F.unix_micros(self.landed) >= last["run"]))
        seen = Observation()
        batch = visible.select(*columns, read.alias("_read")).dropDuplicates([self.change_id])
        batch = batch.observe(seen, F.count_if("_read").alias("read"), F.count_if(~F.col("_read")).alias("missed"), F.max(F.when(F.col("_read"), cursor)).alias("top"))

        new = latest_per_key(batch.filter("_read"), self.keys, self.order, self.values).withColumn("is_new", F.lit(True))
        table = self.table(spark, run)
        if table is not None:
            held = table.select(*self.keys, F.struct(*self.order).alias("_held"))
            new = new.join(held, self.keys, "left").filter(F.col("_held").isNull() | (F.struct(*self.order) > F.col("_held")))
            new = new.withColumn("is_new", F.col("_held").isNull()).drop("_held")
        path = f"{self.folder}/changes/run={run}"
        new.write.mode("overwrite").parquet(path)

        counts = spark.read.schema("is_new boolean").parquet(path).agg(F.count_if("is_new"), F.count_if(~F.col("is_new"))).first()
        before = last.asDict() if last is not None else {"cursor_after": None, "missed": 0, "table_rows": 0}
        tops = [c for c in (before["cursor_after"], seen.get["top"]) if c is not None]
        row = (run, before["cursor_after"], seen.get["read"], *counts, before["missed"] + seen.get["missed"], max(tops, default=None), before["table_rows"] + counts[0])
        schema = ", ".join(f"{c} bigint" for c in _LOG)
        spark.createDataFrame([row], schema).drop("run_at").coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/log/run={run}")

    def log(self, spark: SparkSession) -> DataFrame:
        """One row per finished run; ``missed`` counts the visible rows below the lookback that no run has read."""
        rows = spark.read.parquet(f"{self.folder}/log").withColumnRenamed("run", "run_at")
        return rows.select(*[F.timestamp_micros(c).alias(c) if c in _TIMES else F.col(c) for c in _LOG])


class HistoryTable:
    """A full history of keyed changes, kept over runs that may bring changes late.

    ``order`` is total within a key and begins with the time from which a change holds.
    Each change holds until the next one of its key. A run saves its own changes and those
    whose end they move; so a late change splits the version that it falls in. Deletes stay
    in the history as rows of their own, which keeps them in force against older changes.
    """

    def __init__(self, folder: str, keys: Sequence[str], order: Sequence[str], change_id: str, values: Sequence[str] = ()):
        self.folder = folder.rstrip("/")
        self.keys, self.order, self.change_id = list(keys), list(order), change_id
        self.values = [v for v in values if v not in self.order]

    def rows(self, spark: SparkSession, before: int = 1 << 62) -> DataFrame | None:
        """All changes with ``valid_to``, ``first_valid_to`` and ``is_late`` as runs before ``before`` left them."""
        saved = _saved_before(spark, self.folder, before)
        if saved is None:
            return None
        rest = [*self.keys, *self.order, *self.values, "valid_to", "first_valid_to", "is_late"]
        return latest_per_key(saved, [self.change_id], ["run"], [c for c in rest if c != self.change_id]).drop("run")

    def run(self, changes: DataFrame, run: int) -> None:
        """Add the changes that one run brought; ``run`` numbers the runs in ascending order."""
        spark, start = changes.sparkSession, self.order[0]
        columns = list(dict.fromkeys([*self.keys, *self.order, *self.values]))
        new = changes.select(*columns).dropDuplicates([self.change_id]).withColumn("is_new", F.lit(True))
        old = self.rows(spark, run)
        if old is None:
            merged = new.withColumns({"_valid_to": F.lit(None).cast("timestamp"), "first_valid_to": F.lit(None).cast("timestamp"), "is_late": F.lit(False)})
        else:
            old = old.join(new.select(*self.keys).distinct(), self.keys, "left_semi").withColumnRenamed("valid_to", "_valid_to").withColumn("is_new", F.lit(False))
            merged = old.unionByName(new, allowMissingColumns=True)
        linked = with_neighbours(merged, self.keys, self.order, [start], prev=False, next=True).withColumnRenamed(f"next_{start}", "valid_to")
        if old is None:
            late = F.lit(False)
        else:
            # The last change of each key that an earlier run brought; new ones before it are late.
            tops = linked.filter("NOT is_new").groupBy(*self.keys).agg(F.max(F.struct(*self.order)).alias("_top"))
            linked = linked.join(tops, self.keys, "left")
            late = F.coalesce(F.struct(*self.order) < F.col("_top"), F.lit(False))
        changed = linked.filter(F.col("is_new") | ~F.col("valid_to").eqNullSafe(F.col("_valid_to")))
        first = F.when(F.col("is_new"), F.col("valid_to")).otherwise(F.col("first_valid_to")).alias("first_valid_to")
        kept = changed.select(*columns, "valid_to", first, F.when(F.col("is_new"), late).otherwise(F.col("is_late")).alias("is_late"))
        kept.write.mode("overwrite").parquet(f"{self.folder}/run={run}")

"""Jobs that run on a schedule and continue from what the run before saved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.functions import json as J
from riverbed.operators.changes import split_rejects
from riverbed.session import in_utc, run_folder
from riverbed.sources.change_feed import FEED_ORDER
from riverbed.streaming.runs import CursorSync, HistoryTable


def weekly(first: str, last: str) -> list[dt.datetime]:
    """Midnights, a week apart, from ``first`` to ``last`` (ISO dates, UTC)."""
    at, end = (dt.datetime.fromisoformat(d).replace(tzinfo=dt.timezone.utc) for d in (first, last))
    return [at + dt.timedelta(weeks=i) for i in range((end - at).days // 7 + 1)]


@in_utc
def scheduled_sync_log(
    spark: SparkSession, root: str, runs: list[dt.datetime] | None = None, lookback: int = 3600, folder: str | None = None
) -> DataFrame:
    """Scheduled syncs of users into one table, with what each run read, added and missed.

    Runs default to every Monday from 8 January to 8 April 2024. With the ``folder`` of
    earlier runs, these continue from the cursor and the table stored there.
    """
    users = read_table(spark, root, "change_feed").filter("source_table = 'users' AND record_key IS NOT NULL AND seq_ts IS NOT NULL")
    sync = CursorSync(folder or run_folder(spark, "users_sync"), ["record_key"], FEED_ORDER, "ingested_at", "change_id", ["payload"], lookback)
    for run_at in runs or weekly("2024-01-08", "2024-04-08"):
        sync.run(users, run_at)
    return sync.log(spark)


HISTORY_ORDER = ["seq_ts", "batch_id", "page_no", "position", "is_delete", "change_id"]


@in_utc
def cdc_late_history_repair(spark: SparkSession, root: str, weeks_per_run: int = 1, folder: str | None = None) -> DataFrame:
    """Full history of users and orders over weekly runs; a late change splits the version that it falls in.

    A run takes the changes that landed in its week (or several weeks) and starts from the
    saved history alone. Rows without key or cursor, and upserts whose payload is not a
    JSON object, are set aside with a reason. One row per accepted upsert is returned.
    """
    folder = folder or run_folder(spark, "late_history")
    week = F.unix_date(F.to_date(F.date_trunc("week", "ingested_at")))
    feed = read_table(spark, root, "change_feed").filter(F.col("source_table").isin("users", "orders"))
    feed = feed.withColumns({"is_delete": F.col("op") == "delete", "_v": J.parse("payload"), "brought": F.floor((week + 3) / (7 * weeks_per_run)).cast("long")})
    rules = [
        (F.col("record_key").isNull(), "null record_key"),
        (F.col("seq_ts").isNull(), "null seq_ts"),
        (~F.col("is_delete") & ~J.is_object("_v"), "upsert payload is not a JSON object"),
    ]
    accepted, rejected = split_rejects(feed, rules)
    rejected.drop("_v", "is_delete").dropDuplicates(["change_id"]).write.mode("overwrite").parquet(f"{folder}/quarantine")
    # Each run then reads only its own changes, without payloads.
    landed = accepted.select("source_table", "record_key", *HISTORY_ORDER, J.text("_v", "status").alias("status"), "brought")
    landed.write.mode("overwrite").partitionBy("brought").parquet(f"{folder}/landed")
    landed = spark.read.parquet(f"{folder}/landed")

    history = HistoryTable(f"{folder}/history", ["source_table", "record_key"], HISTORY_ORDER, "change_id", ["status"])
    for row in landed.select("brought").distinct().orderBy("brought").collect():
        history.run(landed.filter(F.col("brought") == row["brought"]), row["brought"])
    return history.rows(spark).filter("NOT is_delete").select(
        "source_table", "record_key", "change_id", "status", F.col("seq_ts").alias("valid_from"), "valid_to", "first_valid_to", "is_late"
    )


#: The history in one pass over all changes, used by the tests.
LATE_HISTORY_SQL = """
WITH c AS (
  SELECT DISTINCT source_table, record_key, change_id, op, seq_ts, batch_id, page_no, position, payload,
    date_trunc('week', ingested_at) AS week
  FROM change_feed
  WHERE source_table IN ('users', 'orders') AND record_key IS NOT NULL AND seq_ts IS NOT NULL
    AND (op = 'delete' OR (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source_table, record_key
      ORDER BY seq_ts, batch_id, page_no, position, op = 'delete', change_id) AS n
  FROM c
), later AS (
  SELECT a.change_id, min(b.n) FILTER (b.week <= a.week) AS shown, count(*) FILTER (b.week < a.week) > 0 AS is_late
  FROM r a JOIN r b ON a.source_table = b.source_table AND a.record_key = b.record_key AND b.n > a.n GROUP BY a.change_id
)
SELECT r.source_table, r.record_key, r.change_id, r.payload->>'$.status' AS status, r.seq_ts AS valid_from,
  (SELECT b.seq_ts FROM r b WHERE b.source_table = r.source_table AND b.record_key = r.record_key AND b.n = r.n + 1) AS valid_to,
  (SELECT b.seq_ts FROM r b WHERE b.source_table = r.source_table AND b.record_key = r.record_key AND b.n = later.shown) AS first_valid_to,
  coalesce(later.is_late, false) AS is_late
FROM r LEFT JOIN later USING (change_id) WHERE r.op <> 'delete'
"""

"""Product-analytics reports and event ingestion over the landed event export.

``product_events`` rows equal in ``uuid`` are copies of one event, so reports
drop exact repeats first; the ingestion jobs show the append-only and
deduplicating stream targets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from riverbed.catalog import read_table, stream_table
from riverbed.operators import reports
from riverbed.operators.increments import instant_from_micros, parse_instant, ts
from riverbed.operators.sessions import bucket_label, length_buckets, sessions, with_totals
from riverbed.session import in_utc, run_folder
from riverbed.streaming.merge import start_with_rocksdb_state

PRODUCT_EVENTS_SCHEMA = StructType(
    [
        StructField("uuid", StringType()),
        StructField("user_id", StringType()),
        StructField("device_id", StringType()),
        StructField("event_type", StringType()),
        StructField("event_time", TimestampType()),
        StructField("server_upload_time", TimestampType()),
        StructField("session_id", LongType()),
        StructField("platform", StringType()),
        StructField("country", StringType()),
        StructField("event_properties", StringType()),
        StructField("user_properties", StringType()),
        StructField("revenue", DoubleType()),
    ]
)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_events")


def _distinct_events(spark: SparkSession, root: str) -> DataFrame:
    # Copies share their time too; with it among the keys, Spark moves time filters below this step and into the scan.
    return _events(spark, root).dropDuplicates(["uuid", "event_time"])


def event_report(events: DataFrame) -> DataFrame:
    """Events by UTC date, country and platform: events, distinct users, purchases, revenue (decimal)."""
    return reports.dimension_report(
        events,
        dimensions={"date": reports.utc_date(F.col("event_time")), "country": F.col("country"), "platform": F.col("platform")},
        metrics={
            "event_count": F.count("*"),
            "users": F.countDistinct("user_id"),
            "purchases": F.count(F.when(F.col("event_type") == "purchase", 1)),
            "revenue": F.coalesce(F.sum(F.col("revenue").cast("decimal(18,2)")), F.lit(0)).cast("decimal(18,2)"),
        },
        where=F.col("event_type") != "error",
    )


@in_utc
def dimension_report(spark: SparkSession, root: str, restate_days: int = 3) -> DataFrame:
    """Event report by date, country and platform with event, user and revenue metrics.

    The report table is kept upserted by key: a run recomputes only the last
    ``restate_days`` dates present and replaces those rows, older rows stay.
    The first run (as here) has no earlier rows, so it writes every date.
    """
    events = _distinct_events(spark, root)
    report = event_report(events)
    target = run_folder(spark, "dimension_report")
    report.write.mode("overwrite").partitionBy("date").parquet(target)
    restated = restate_report(spark, target, events, restate_days, _latest_time(_events(spark, root)))
    return restated.select("date", "country", "platform", "event_count", "users", "purchases", "revenue")


def _latest_time(events: DataFrame) -> dt.datetime | None:
    return instant_from_micros(events.agg(F.unix_micros(F.max("event_time"))).first()[0])


def restate_report(
    spark: SparkSession, target: str, events: DataFrame, days: int, latest: dt.datetime | None = None
) -> DataFrame:
    """Recompute the last ``days`` dates of a date-partitioned report and replace just those partitions.

    The last date is that of ``latest``, by default the time of the latest event.
    """
    latest = latest or _latest_time(events)
    if latest is None:
        return spark.read.parquet(target)
    first = latest.replace(hour=0, minute=0, second=0, microsecond=0) - dt.timedelta(days=days - 1)
    fresh = event_report(events.filter(F.col("event_time") >= ts(first)))
    (
        fresh.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(target)
    )
    return spark.read.parquet(target)


@in_utc
def active_users(spark: SparkSession, root: str, days: int = 1) -> DataFrame:
    """Active users per platform segment, plus a 'Totals' segment, over 1-, 7- or 30-day windows ending each date."""
    events = _events(spark, root)
    return reports.active_users(events, "user_id", "event_time", segment="platform", days=days).select(
        "date", "segment", "active_users"
    )


@in_utc
def active_users_approx(spark: SparkSession, root: str, relative_error: float = 0.01) -> DataFrame:
    """Approximate daily active users per platform (and 'Totals') with HyperLogLog++ sketches.

    Sketches merge across partitions, so the count needs no exact distinct
    shuffle of (group, user) pairs; the relative standard error is
    ``relative_error`` (small groups are counted almost exactly).
    """
    rows = _events(spark, root).filter(F.col("user_id").isNotNull())
    rows = rows.select(F.to_date("event_time").alias("date"), F.col("platform").alias("segment"), "user_id")
    doubled = with_totals(rows, ["date"], "segment")
    return doubled.groupBy("date", "segment").agg(
        F.approx_count_distinct("user_id", rsd=relative_error).cast("double").alias("approx_users")
    )


@in_utc
def new_users(spark: SparkSession, root: str, days: int = 1) -> DataFrame:
    """New users per day (or per trailing window of days): users whose first event ever falls in it."""
    return reports.new_users(_events(spark, root), "user_id", "event_time", days=days)


def _user_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800, since: str | None = None) -> DataFrame:
    """Sessions of known users; with ``since`` only those that start then or later."""
    events = _distinct_events(spark, root).filter(F.col("user_id").isNotNull())
    if since is None:
        return sessions(events, "user_id", "event_time", "uuid", gap_seconds)
    # Whether an event starts a session depends only on the gap before it, so older events are not read.
    first = parse_instant(since)
    events = events.filter(F.col("event_time") >= ts(first - dt.timedelta(seconds=gap_seconds)))
    found = sessions(events, "user_id", "event_time", "uuid", gap_seconds)
    return found.filter(F.col("first_ts") >= ts(first))


@in_utc
def session_metrics(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Average session length and sessions per user by day; a 30-minute gap ends a session."""
    sess = _user_sessions(spark, root, gap_seconds).withColumn("date", F.to_date("first_ts"))
    per_day = sess.groupBy("date").agg(
        F.count("*").alias("sessions"),
        F.countDistinct("user_id").alias("users"),
        F.avg("length_seconds").alias("avg_session_seconds"),
    )
    return per_day.withColumn("sessions_per_user", F.col("sessions") / F.col("users"))


SESSION_EDGES = [0, 60, 300, 600, 1800, 3600, 86400]


@in_utc
def session_length_histogram(
    spark: SparkSession,
    root: str,
    start: str = "2024-03-01T00:00:00Z",
    end: str = "2024-03-31T00:00:00Z",
    edges: list[int] | None = None,
) -> DataFrame:
    """Session counts per length bucket for sessions starting in ``[start, end)``; empty buckets give 0."""
    edges = edges or SESSION_EDGES
    sess = _user_sessions(spark, root, since=start).filter(F.col("first_ts") < ts(end))
    counts = sess.groupBy(length_buckets(F.col("length_seconds"), edges).alias("bucket")).agg(F.count("*").alias("count"))
    labels = [bucket_label(lo, hi) for lo, hi in zip(edges, edges[1:] + [None])]
    all_buckets = spark.createDataFrame([(b, i) for i, b in enumerate(labels)], "bucket string, _i int")
    return (
        all_buckets.join(counts, on="bucket", how="left")
        .select("bucket", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "_i")
        .orderBy("_i")
        .drop("_i")
    )


@in_utc
def append_only_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Landed events appended to a target folder exactly once across micro-batches and restarts.

    The stream reads with a declared schema; the file sink's commit log and
    the checkpoint make a retried batch replace only itself, and a restart
    resumes after the last committed batch. Nothing is merged or deduplicated.
    """
    folder = folder or run_folder(spark, "events_append")
    stream = stream_table(spark, root, "product_events", PRODUCT_EVENTS_SCHEMA)
    cols = ["uuid", "user_id", "device_id", "event_type", "event_time", "server_upload_time", "session_id", "event_properties"]
    query = (
        stream.select(*cols)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{folder}/table")
    )
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/table").select(*cols)


@in_utc
def deduplicated_events(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Streaming removal of exact event repeats by uuid; delivered uuids are remembered across restarts.

    The uuids seen so far live in the stream's state store (kept in the
    checkpoint), so a repeat is dropped however late it arrives.
    """
    folder = folder or run_folder(spark, "events_dedup")
    stream = stream_table(spark, root, "product_events", PRODUCT_EVENTS_SCHEMA)
    cols = ["uuid", "user_id", "event_type", "event_time", "server_upload_time", "session_id", "revenue"]
    writer = (
        stream.select(*cols)
        .dropDuplicates(["uuid"])
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
    )
    query = start_with_rocksdb_state(writer, spark, f"{folder}/table")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/table").select(*cols)


def clustered_write(df: DataFrame, path: str, cluster_by: list[str], partitions: int | None = None) -> None:
    """Write ``df`` laid out by ``cluster_by``: range-partitioned and sorted, so Parquet
    row-group min/max statistics let readers skip files and row groups."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartitionByRange(n, *cluster_by).sortWithinPartitions(*cluster_by)
    laid.write.mode("overwrite").parquet(path)


@in_utc
def clustered_events(spark: SparkSession, root: str, cluster_by: list[str] | None = None) -> DataFrame:
    """Events written clustered by event type and time, read back unchanged."""
    cluster_by = cluster_by or ["event_type", "event_time"]
    path = run_folder(spark, "events_clustered")
    clustered_write(_events(spark, root), path, cluster_by)
    return spark.read.parquet(path).select("uuid", "user_id", "event_type", "event_time", "session_id")


DIMENSION_REPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM product_events WHERE event_type <> 'error')
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS date, country, platform,
       count(*) AS event_count, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue
FROM e GROUP BY ALL
"""

ACTIVE_USERS_SQL = """
WITH e AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS date, platform, user_id
           FROM product_events WHERE user_id IS NOT NULL)
SELECT date, platform AS segment, count(DISTINCT user_id) AS active_users FROM e GROUP BY date, platform
UNION ALL
SELECT date, 'Totals' AS segment, count(DISTINCT user_id) AS active_users FROM e GROUP BY date
"""

NEW_USERS_SQL = """
WITH f AS (SELECT user_id, min(event_time) AS t FROM product_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(t AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS new_users FROM f GROUP BY 1
"""

_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT uuid, user_id, event_time FROM product_events WHERE user_id IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) >= 1800000000 THEN 1 ELSE 0 END AS s
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time, uuid)
),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_time, uuid) AS sno FROM g),
sess AS (
  SELECT user_id, sno, min(event_time) AS first_ts,
         (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000.0 AS len
  FROM n GROUP BY user_id, sno
)
"""

SESSION_METRICS_SQL = _SESSIONS_SQL + """
SELECT CAST(first_ts AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS sessions, count(DISTINCT user_id) AS users,
       avg(len) AS avg_session_seconds, count(*) / count(DISTINCT user_id) AS sessions_per_user
FROM sess GROUP BY 1
"""

SESSION_HISTOGRAM_SQL = _SESSIONS_SQL + """
, b(bucket, lo, hi) AS (VALUES ('0s-60s', 0, 60), ('60s-300s', 60, 300), ('300s-600s', 300, 600),
    ('600s-1800s', 600, 1800), ('1800s-3600s', 1800, 3600), ('3600s-86400s', 3600, 86400),
    ('86400s+', 86400, NULL))
SELECT b.bucket, count(s.len) AS count
FROM b LEFT JOIN (SELECT * FROM sess WHERE first_ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
                                      AND first_ts < TIMESTAMPTZ '2024-03-31 00:00:00+00') s
  ON s.len >= b.lo AND (b.hi IS NULL OR s.len < b.hi)
GROUP BY b.bucket
"""

APPEND_ONLY_SQL = """
SELECT uuid, user_id, device_id, event_type, event_time, server_upload_time, session_id, event_properties
FROM product_events
"""

DEDUPLICATED_EVENTS_SQL = """
SELECT DISTINCT uuid, user_id, event_type, event_time, server_upload_time, session_id, revenue FROM product_events
"""

CLUSTERED_WRITE_SQL = """
SELECT uuid, user_id, event_type, event_time, session_id FROM product_events
"""

"""Plant-historian jobs: tag values, points, the asset tree and event frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType, TimestampType

from riverbed.catalog import read_table, stream_table
from riverbed.functions.lenient import relative_time
from riverbed.operators import series
from riverbed.operators.increments import ts
from riverbed.session import ensure_checkpoint_dir, in_utc, run_folder
from riverbed.streaming.merge import start_with_rocksdb_state

TAG_VALUES_SCHEMA = StructType(
    [
        StructField("tag_webid", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("value", DoubleType()),
        StructField("good", BooleanType()),
        StructField("questionable", BooleanType()),
        StructField("substituted", BooleanType()),
        StructField("annotated", BooleanType()),
        StructField("units", StringType()),
        StructField("ingestion_timestamp", TimestampType()),
    ]
)


def _values(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tag_values")


@in_utc
def latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Current value of each tag with its quality flags."""
    out = series.latest_value(_values(spark, root))
    return out.select("tag_webid", "timestamp", "value", "good", "questionable", "substituted", "annotated", "units")


PROBE_TIMES = ["2024-02-01T00:00:00Z", "2024-03-01T00:00:00Z", "2024-03-15T12:00:00Z"]


@in_utc
def value_as_of(spark: SparkSession, root: str, times: list[str] | None = None) -> DataFrame:
    """Recorded value of every point's tag at given times: the latest value at or before each time."""
    points = read_table(spark, root, "pi_points")
    return series.value_as_of(_values(spark, root), points, times or PROBE_TIMES)


@in_utc
def interpolate_series(
    spark: SparkSession,
    root: str,
    start: str = "2024-03-01T00:00:00Z",
    end: str = "2024-03-01T06:00:00Z",
    step_seconds: int = 60,
) -> DataFrame:
    """Values of every tag on a regular one-minute grid by linear interpolation, without extrapolation."""
    values = _values(spark, root)
    return series.interpolate(values, values, start, end, step_seconds)


@in_utc
def plot_downsample(
    spark: SparkSession,
    root: str,
    start: str = "2024-01-01T00:00:00Z",
    end: str = "2024-04-01T00:00:00Z",
    intervals: int = 300,
) -> DataFrame:
    """Each tag's series reduced to 300 intervals keeping first, last, minimum and maximum values."""
    return series.downsample(_values(spark, root), start, end, intervals)


@in_utc
def series_summary(
    spark: SparkSession,
    root: str,
    start: str = "2024-03-01T00:00:00Z",
    end: str = "2024-03-08T00:00:00Z",
) -> DataFrame:
    """Hourly summaries per tag, with step time-weighted averages clipped at the hour edges."""
    return series.hourly_summary(_values(spark, root), start, end, 3600)


@in_utc
def relative_window_counts(
    spark: SparkSession,
    root: str,
    now: str = "2024-03-31T00:00:00Z",
    start: str = "*-7d",
    end: str = "*-10m",
) -> DataFrame:
    """Tag values counted in a window given by relative time expressions such as '*-7d'."""
    now_ts = ts(now)
    return series.count_in_window(_values(spark, root), relative_time(start, now_ts), relative_time(end, now_ts))


@in_utc
def recorded_values_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Recorded tag values appended from a stream, exact re-reads dropped, late rows kept.

    Rows already delivered are remembered in the stream's state store (in the
    checkpoint), with no watermark, so a re-read is dropped however late it
    lands and a restart neither loses nor repeats rows.
    """
    folder = folder or run_folder(spark, "recorded_values")
    stream = stream_table(spark, root, "tag_values", TAG_VALUES_SCHEMA)
    cols = [f.name for f in TAG_VALUES_SCHEMA.fields]
    writer = (
        stream.dropDuplicates(cols)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
    )
    query = start_with_rocksdb_state(writer, spark, f"{folder}/table")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/table").select(*cols)


def asset_tree(elements: DataFrame) -> DataFrame:
    """Elements reachable from a root (null parent) with depth and path, in trees of any depth.

    Every element first knows its parent. In each round it takes over what that ancestor
    knows of its own, so the distance doubles and a tree of depth n takes about log2(n)
    joins. Orphans and their descendants fall out where an ancestor is missing; when a
    round brings no more elements to their root, the rest hang on cycles.
    """
    ensure_checkpoint_dir(elements.sparkSession)
    names = elements.select("element_id", "parent_id", "name")
    path = F.concat(F.lit("\\"), F.col("name")).alias("path")
    known = names.select("element_id", F.col("parent_id").alias("above"), F.lit(0).alias("depth"), path)
    known = known.withColumn("depth", F.when(F.col("above").isNull(), 0).otherwise(1)).checkpoint()
    waiting = known.filter("above IS NOT NULL").count()
    while waiting:
        ancestors = known.select(F.col("element_id").alias("above"), F.col("above").alias("_above"), F.col("depth").alias("_depth"), F.col("path").alias("_path"))
        climbed = known.filter("above IS NOT NULL").join(ancestors, "above").select(
            "element_id", F.col("_above").alias("above"), (F.col("depth") + F.col("_depth")).alias("depth"), F.concat("_path", "path").alias("path")
        )
        known = known.filter("above IS NULL").unionByName(climbed).checkpoint()
        before, waiting = waiting, known.filter("above IS NOT NULL").count()
        if waiting == before:
            break
    reached = known.filter("above IS NULL").select("element_id", "depth", "path")
    return names.join(reached, "element_id").select("element_id", "parent_id", "name", F.col("depth").cast("int").alias("depth"), "path")


def unreachable_elements(elements: DataFrame, tree: DataFrame) -> DataFrame:
    """Elements not reachable from a root: orphans, their descendants and cycles."""
    return elements.join(tree.select("element_id"), on="element_id", how="left_anti")


@in_utc
def asset_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """The asset element tree flattened to rows with parent, depth and computed path.

    Unreachable elements are reported to a table next to the run.
    """
    elements = read_table(spark, root, "asset_elements")
    path = run_folder(spark, "asset_hierarchy")
    asset_tree(elements).write.parquet(path)
    tree = spark.read.parquet(path)
    unreachable_elements(elements, tree).select("element_id", "parent_id", "name").write.mode("overwrite").parquet(
        run_folder(spark, "unreachable_elements")
    )
    return tree


@in_utc
def overlapping_frames(
    spark: SparkSession,
    root: str,
    start: str = "2024-02-01T00:00:00Z",
    end: str = "2024-02-08T00:00:00Z",
) -> DataFrame:
    """Event frames overlapping a time range (open frames included) with their referenced elements."""
    frames = read_table(spark, root, "event_frames")
    hit = frames.filter((F.col("start_time") < ts(end)) & (F.col("end_time").isNull() | (F.col("end_time") > ts(start))))
    refs = hit.select(
        "frame_id", "start_time", "end_time", F.explode_outer(F.array_distinct("element_ids")).alias("element_id")
    )
    names = read_table(spark, root, "asset_elements").select("element_id", F.col("name").alias("element_name"))
    joined = refs.join(names, on="element_id", how="left")
    return joined.select("frame_id", "element_id", "element_name", "start_time", "end_time")


def _trim_space(c):
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"^\s+|\s+$", "")


@in_utc
def point_type_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Points counted by the first word of their descriptor (else 'Unknown') and by unit, largest first."""
    points = read_table(spark, root, "pi_points")
    d = _trim_space(F.col("descriptor"))
    first_word = F.when(d == "", F.lit("Unknown")).otherwise(F.split(d, " ", 2)[0])
    staged = points.select(first_word.alias("point_type"), _trim_space(F.col("engineering_units")).alias("engineering_units"))
    counts = staged.groupBy("point_type", "engineering_units").agg(F.count("*").alias("count_points"))
    return counts.orderBy(F.col("count_points").desc(), "point_type", "engineering_units")


@in_utc
def recent_parents(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k most recently modified elements, to bound a fan-out; ties by element id."""
    elements = read_table(spark, root, "asset_elements")
    top = elements.select("element_id", "modified_at").orderBy(F.col("modified_at").desc(), "element_id").limit(k)
    from pyspark.sql import Window

    # At most k rows reach this window.
    w = Window.orderBy(F.col("modified_at").desc(), "element_id")
    return top.select("element_id", "modified_at", F.row_number().over(w).cast("int").alias("rank"))


LATEST_VALUES_SQL = """
SELECT tag_webid, timestamp, value, good, questionable, substituted, annotated, units FROM (
  SELECT *, row_number() OVER (PARTITION BY tag_webid
      ORDER BY timestamp DESC, ingestion_timestamp DESC, value IS NOT NULL DESC, value DESC) AS rn
  FROM tag_values) WHERE rn = 1
"""

VALUE_AS_OF_SQL = """
WITH p AS (
  SELECT tag_webid, probe_time FROM (SELECT DISTINCT tag_webid FROM pi_points),
    (VALUES (TIMESTAMPTZ '2024-02-01 00:00:00+00'), (TIMESTAMPTZ '2024-03-01 00:00:00+00'),
            (TIMESTAMPTZ '2024-03-15 12:00:00+00')) t(probe_time)
), c AS (
  SELECT p.tag_webid, p.probe_time, v.value, v.timestamp,
         row_number() OVER (PARTITION BY p.tag_webid, p.probe_time
                            ORDER BY v.timestamp DESC, v.ingestion_timestamp DESC, v.value DESC) AS rn
  FROM p LEFT JOIN tag_values v
    ON v.tag_webid = p.tag_webid AND v.value IS NOT NULL AND v.timestamp <= p.probe_time
)
SELECT tag_webid, probe_time, value, timestamp AS value_time FROM c WHERE rn = 1
"""

INTERPOLATE_SQL = """
WITH r AS (
  SELECT tag_webid, timestamp AS t, arg_max(value, struct_pack(ingestion_timestamp, value)) AS v
  FROM tag_values WHERE value IS NOT NULL GROUP BY tag_webid, timestamp
), g AS (
  SELECT tag_webid, TIMESTAMPTZ '2024-03-01 00:00:00+00' + INTERVAL 1 MINUTE * i AS ts
  FROM (SELECT DISTINCT tag_webid FROM tag_values), range(361) t(i)
), x AS (
  SELECT g.tag_webid, g.ts,
    (SELECT v FROM r WHERE r.tag_webid = g.tag_webid AND r.t = g.ts) AS at_v,
    (SELECT arg_max(struct_pack(t, v), t) FROM r WHERE r.tag_webid = g.tag_webid AND r.t < g.ts) AS b,
    (SELECT arg_min(struct_pack(t, v), t) FROM r WHERE r.tag_webid = g.tag_webid AND r.t > g.ts) AS a
  FROM g
)
SELECT tag_webid, ts, coalesce(at_v,
  b.v + (a.v - b.v) * (epoch_us(ts) - epoch_us(b.t)) / (epoch_us(a.t) - epoch_us(b.t))) AS value
FROM x
"""

PLOT_DOWNSAMPLE_SQL = """
WITH r AS (SELECT DISTINCT * FROM tag_values WHERE value IS NOT NULL
           AND timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
i AS (SELECT *, CAST(least(floor((epoch_us(timestamp) - epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00')) / 26208000000.0), 299) AS INTEGER) AS ix FROM r)
SELECT tag_webid, ix AS interval_index,
       make_timestamp(epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00') + CAST(ix AS BIGINT) * 26208000000) AS interval_start,
       arg_min(value, struct_pack(timestamp, value)) AS first_value,
       arg_max(value, struct_pack(timestamp, value)) AS last_value,
       min(value) AS min_value, max(value) AS max_value, count(*) AS value_count
FROM i GROUP BY tag_webid, ix
"""

RELATIVE_WINDOW_SQL = """
SELECT tag_webid, count(*) AS value_rows FROM tag_values
WHERE timestamp >= TIMESTAMPTZ '2024-03-24 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2024-03-30 23:50:00+00'
GROUP BY tag_webid
"""

RECORDED_VALUES_SQL = """
SELECT DISTINCT tag_webid, timestamp, value, good, questionable, substituted, annotated, units, ingestion_timestamp
FROM tag_values
"""

ASSET_HIERARCHY_SQL = """
WITH RECURSIVE tree(element_id, parent_id, name, depth, path) AS (
  SELECT element_id, parent_id, name, 0, '\\' || name FROM asset_elements WHERE parent_id IS NULL
  UNION ALL
  SELECT e.element_id, e.parent_id, e.name, t.depth + 1, t.path || '\\' || e.name
  FROM asset_elements e JOIN tree t ON e.parent_id = t.element_id
)
SELECT element_id, parent_id, name, CAST(depth AS INTEGER) AS depth, path FROM tree
"""

OVERLAPPING_FRAMES_SQL = """
WITH f AS (
  SELECT * FROM event_frames
  WHERE start_time < TIMESTAMPTZ '2024-02-08 00:00:00+00'
    AND (end_time IS NULL OR end_time > TIMESTAMPTZ '2024-02-01 00:00:00+00')
), x AS (
  SELECT frame_id, start_time, end_time, unnest(CASE WHEN len(list_distinct(element_ids)) = 0 THEN [NULL]
         ELSE list_distinct(element_ids) END) AS element_id FROM f
)
SELECT x.frame_id, x.element_id, a.name AS element_name, x.start_time, x.end_time
FROM x LEFT JOIN asset_elements a ON a.element_id = x.element_id
"""

POINT_TYPE_CATALOG_SQL = """
WITH p AS (
  SELECT regexp_replace(coalesce(descriptor, ''), '^\\s+|\\s+$', '', 'g') AS d,
         regexp_replace(coalesce(engineering_units, ''), '^\\s+|\\s+$', '', 'g') AS u
  FROM pi_points
)
SELECT CASE WHEN d = '' THEN 'Unknown' ELSE split_part(d, ' ', 1) END AS point_type,
       u AS engineering_units, count(*) AS count_points
FROM p GROUP BY ALL
"""

RECENT_PARENTS_SQL = """
SELECT element_id, modified_at, CAST(row_number() OVER (ORDER BY modified_at DESC, element_id) AS INTEGER) AS rank
FROM asset_elements ORDER BY modified_at DESC, element_id LIMIT 50
"""

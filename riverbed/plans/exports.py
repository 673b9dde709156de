"""Jobs over landed export files: event archives, survey archives, NDJSON exports and CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.functions import json as J
from riverbed.operators.ordered import latest_per_key
from riverbed.session import in_utc, run_folder
from riverbed.sources.archives import archive_members, cell, csv_records, text_lines


def _files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    return read_table(spark, root, "export_files").filter(F.col("path").endswith(suffix))


def _utc(text, fmt: str):
    return F.try_to_timestamp(text, F.lit(fmt))


@in_utc
def event_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Event archives (ZIP of gzip NDJSON) read into typed event rows, skipping bad lines.

    Skipped lines are counted per file into a table next to the run; events
    are appended to the events table partitioned by upload date.
    """
    members = archive_members(_files(spark, root, ".zip")).filter(
        F.col("member").endswith(".json.gz") & F.col("data").isNotNull()
    )
    lines = text_lines(members.drop("error"), "data").withColumn("_v", J.parse("line"))
    good = J.is_object("_v")
    folder = run_folder(spark, "event_exports")
    skipped = lines.filter((F.trim("line") != "") & ~good).groupBy("path").agg(F.count("*").alias("skipped_lines"))
    skipped.write.mode("overwrite").parquet(f"{folder}/skipped")
    fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    events = lines.filter(good).select(
        "path",
        "member",
        "line_no",
        J.text("_v", "uuid").alias("uuid"),
        J.text("_v", "user_id").alias("user_id"),
        J.text("_v", "device_id").alias("device_id"),
        J.text("_v", "event_type").alias("event_type"),
        _utc(J.text("_v", "event_time"), fmt).alias("event_time"),
        _utc(J.text("_v", "server_upload_time"), fmt).alias("server_upload_time"),
        F.try_variant_get("_v", "$.session_id", "bigint").alias("session_id"),
        J.text("_v", "event_properties", "path").alias("event_path"),
    )
    events.withColumn("upload_date", F.to_date("server_upload_time")).write.mode("append").partitionBy(
        "upload_date"
    ).parquet(f"{folder}/events")
    return events


@in_utc
def survey_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Survey archives (ZIP holding one JSON document) read into one row per response."""
    members = archive_members(_files(spark, root, ".zip")).filter(
        F.col("member").endswith(".json") & F.col("data").isNotNull()
    )
    docs = members.select("path", "member", J.parse(F.make_valid_utf8(F.col("data").cast("string"))).alias("_d"))
    rows = docs.select("path", "member", F.explode(J.array("_d", "responses")).alias("_r"))
    return rows.select(
        "path",
        "member",
        J.text("_r", "responseId").alias("response_id"),
        F.try_variant_get("_r", "$.values.QID1", "int").alias("qid1"),
        (F.try_variant_get("_r", "$.values.finished", "double") == 1).alias("finished"),
        F.trim(J.text("_r", "values", "recordedDate")).try_cast("timestamp").alias("recorded_at"),
    )


# Event properties lifted into their own columns; every other key goes to custom_properties.
NDJSON_STANDARD_PROPERTIES = ["time", "distinct_id", "$insert_id", "$browser", "mp_country_code"]


@in_utc
def ndjson_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """NDJSON event exports: latest event per insert id, known properties split from custom ones.

    The latest event has the greatest ``properties.time``, then the later
    file, then the greater path, then the later line.
    """
    files = _files(spark, root, ".ndjson").select("path", "modification_time", F.col("content").alias("data"))
    lines = text_lines(files, "data").withColumn("_v", J.parse("line"))
    events = lines.filter(J.is_object("_v")).withColumn("insert_id", J.text("_v", "properties", "$insert_id"))
    events = events.filter(F.col("insert_id").isNotNull()).select(
        "insert_id",
        F.try_variant_get("_v", "$.properties.time", "double").alias("_time"),
        "modification_time",
        "path",
        "line_no",
        "line",
    )
    latest = latest_per_key(events, ["insert_id"], ["_time", "modification_time", "path", "line_no"], ["line"])
    v = J.parse("line")
    props = J.object_entries(v, "properties")
    custom = F.transform_values(
        F.map_filter(props, lambda k, _: ~k.isin(NDJSON_STANDARD_PROPERTIES)), lambda _, x: J.variant_text(x)
    )
    return latest.select(
        "insert_id",
        J.text(v, "event").alias("event"),
        F.timestamp_micros((F.col("_time") * 1_000_000).cast("long")).alias("event_time"),
        J.text(v, "properties", "distinct_id").alias("distinct_id"),
        J.text(v, "properties", "$browser").alias("browser"),
        J.text(v, "properties", "mp_country_code").alias("country_code"),
        custom.alias("custom_properties"),
    )


@in_utc
def csv_report_ingest(spark: SparkSession, root: str) -> DataFrame:
    """CSV install reports: BOM removed, headers normalized, quoted multi-line cells, blank cells null."""
    recs = csv_records(_files(spark, root, ".csv"))
    fmt = "yyyy-MM-dd HH:mm:ss"
    return recs.select(
        "path",
        F.col("record_index").alias("row_number"),
        cell("attributed_touch_type").alias("attributed_touch_type"),
        _utc(cell("attributed_touch_time"), fmt).alias("attributed_touch_time"),
        _utc(cell("install_time"), fmt).alias("install_time"),
        _utc(cell("event_time"), fmt).alias("event_time"),
        cell("event_name").alias("event_name"),
        cell("media_source").alias("media_source"),
        cell("campaign").alias("campaign"),
        cell("tracker_id").alias("tracker_id"),
        cell("country_code").alias("country_code"),
        F.trim(cell("event_revenue")).try_cast("double").alias("event_revenue"),
    )

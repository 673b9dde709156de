"""Laboratory reports put together from the segments of HL7 messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.session import in_utc
from riverbed.sources import hl7 as H


def lab_reports(segments: DataFrame) -> DataFrame:
    """Observations with the order before them, the order's first specimen, and the notes right below them.

    The windows hold one message each, which was read from a single file's row.
    """
    kind = F.col("segment_type")
    order = F.struct(
        H.value(2, comp=1).alias("placer_order"),
        H.value(3, comp=1).alias("filler_order"),
        H.value(4, comp=1).alias("panel_code"),
        H.value(4, comp=2).alias("panel_text"),
    )
    observation = F.struct(H.value(3, comp=1).alias("code"), H.value(5, rep=1).alias("value"), H.value(6, comp=1).alias("units"))
    read = segments.select(
        "path",
        "message_index",
        "segment_index",
        "segment_type",
        F.when(kind == "OBR", order).alias("_order"),
        F.when(kind == "SPM", F.struct(H.value(4, comp=1).alias("type"))).alias("_specimen"),
        F.when(kind == "OBX", observation).alias("_observation"),
        F.when(kind == "NTE", H.value(3, rep=1)).alias("_note"),
    )
    message = Window.partitionBy("path", "message_index").orderBy("segment_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = read.select(
        "*",
        F.count("_order").over(message).alias("_order_no"),
        F.count(F.when(kind != "NTE", 1)).over(message).alias("_owner_no"),
    )
    by_order = Window.partitionBy("path", "message_index", "_order_no").orderBy("segment_index").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_owner = Window.partitionBy("path", "message_index", "_owner_no").orderBy("segment_index").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    joined = placed.select(
        "path",
        "message_index",
        "segment_index",
        "_observation",
        F.first("_order", ignorenulls=True).over(by_order).alias("_order"),
        F.when(F.col("_order_no") > 0, F.first("_specimen", ignorenulls=True).over(by_order)).alias("_specimen"),
        F.collect_list("_note").over(by_owner).alias("notes"),
    )
    return joined.filter("_observation IS NOT NULL").select(
        "path", "message_index", "segment_index", "_order.*", F.col("_specimen.type").alias("specimen_type"), "_observation.*", "notes"
    )


@in_utc
def hl7_lab_reports(spark: SparkSession, root: str) -> DataFrame:
    """Laboratory results as reported: each observation with its order, specimen and notes."""
    return lab_reports(H.segments(H.messages(read_table(spark, root, "hl7_files"))))

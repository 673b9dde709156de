"""Summaries of tag values by day, by event frame and by branch of the asset tree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.operators import series
from riverbed.operators.branches import branch_members, branch_totals
from riverbed.operators.range_summary import summarize_ranges
from riverbed.plans.historian import asset_tree
from riverbed.session import ensure_checkpoint_dir, in_utc


@in_utc
def calculated_summaries(
    spark: SparkSession,
    root: str,
    start: str = "2024-03-01T00:00:00Z",
    end: str = "2024-03-08T00:00:00Z",
    every_seconds: int = 86_400,
    types: Sequence[str] = series.SUMMARY_TYPES,
    bases: Sequence[str] = series.SUMMARY_BASES,
) -> DataFrame:
    """Daily total, average, minimum, maximum and count of each tag, weighted by event and by time."""
    rows = series.calculated_summaries(read_table(spark, root, "tag_values"), start, end, every_seconds, types, bases)
    return rows.withColumnRenamed("interval_start", "day_start")


@in_utc
def frame_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """What each tag of an event frame's elements did while the frame lasted.

    Open frames take every later value. Tags without values have a row too.
    """
    frames = read_table(spark, root, "event_frames").select(
        "frame_id", "start_time", "end_time", F.explode(F.array_distinct("element_ids")).alias("element_id")
    )
    points = read_table(spark, root, "pi_points").filter("tag_webid IS NOT NULL").select("element_id", "tag_webid").distinct()
    tags = frames.join(points, "element_id").drop("element_id").distinct()
    return summarize_ranges(read_table(spark, root, "tag_values"), tags, "frame_id", "start_time", "end_time")


def branch_quality(elements: DataFrame, points: DataFrame, values: DataFrame) -> DataFrame:
    """Tags, silent tags, values and bad values of every element with all that lies below it.

    A tag counts once in a branch, also if several of its elements carry it.
    Repeated rows of ``values`` count once; points without an element of the tree count nowhere.
    """
    ensure_checkpoint_dir(elements.sparkSession)
    tree = asset_tree(elements).select("element_id", "parent_id", "depth").checkpoint()
    bad = F.coalesce(~F.col("good"), F.lit(False)) | F.col("value").isNull()
    per_tag = values.distinct().groupBy("tag_webid").agg(
        F.count("*").alias("value_count"), F.count(F.when(bad, 1)).alias("bad_count"), F.max("timestamp").alias("last_value_at")
    )
    placed = points.filter("tag_webid IS NOT NULL").select("element_id", "tag_webid").distinct()
    placed = placed.join(tree.select("element_id"), "element_id", "left_semi")
    places = placed.groupBy("tag_webid").agg(F.count("*").alias("_places"), F.min("element_id").alias("element_id"))
    counted = ["tags", "silent_tags", "value_count", "bad_count"]
    tags = places.join(per_tag, "tag_webid", "left").select(
        "tag_webid",
        "element_id",
        "_places",
        F.lit(1).cast("long").alias("tags"),
        F.col("value_count").isNull().cast("long").alias("silent_tags"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
        F.coalesce("bad_count", F.lit(0)).alias("bad_count"),
        "last_value_at",
    ).checkpoint()
    gathered = [*[F.sum(c).alias(c) for c in counted], F.max("last_value_at").alias("last_value_at")]

    own = tags.filter("_places = 1").groupBy("element_id").agg(*gathered)
    nodes = tree.join(own, "element_id", "left").na.fill(0, counted).withColumn("elements", F.lit(1).cast("long"))
    totals = branch_totals(nodes, "element_id", "parent_id", ["elements", *counted], ["last_value_at"])

    # Tags at several elements would be summed once for each of them, so their branches are listed instead.
    spread = tags.filter("_places > 1").drop("element_id")
    listed = branch_members(tree, "element_id", "parent_id", placed.join(spread, "tag_webid", "left_semi"), "tag_webid")
    further = listed.join(spread, "tag_webid").groupBy("element_id").agg(*[g.alias(f"_{c}") for g, c in zip(gathered, [*counted, "last_value_at"])])
    joined = totals.join(further, "element_id", "left")
    whole = joined.select(
        "element_id",
        "elements",
        *[(F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0))).alias(c) for c in counted],
        F.greatest("last_value_at", "_last_value_at").alias("last_value_at"),
    )
    return tree.join(whole, "element_id").select(
        "element_id",
        "depth",
        "elements",
        *counted,
        F.when(F.col("value_count") > 0, F.col("bad_count") / F.col("value_count")).alias("bad_share"),
        "last_value_at",
    )


@in_utc
def asset_quality_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Data quality of the tags at every level of the asset tree, each element covering all below it."""
    elements, points, values = (read_table(spark, root, name) for name in ("asset_elements", "pi_points", "tag_values"))
    return branch_quality(elements, points, values)

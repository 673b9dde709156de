"""Runs over message feeds that continue from the links that the run before stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.operators.increments import ts
from riverbed.session import in_utc, run_folder
from riverbed.sources.token_stream import answered, expired_links, follow_links, last_links, message_entries


def store_links(links: DataFrame, folder: str, run: str) -> None:
    """Save each feed's link as the state after a run; a repeated run replaces its own links."""
    links.select("feed_id", "link").write.mode("overwrite").parquet(f"{folder}/links/{run}")


def run_feeds(pages: DataFrame, folder: str, after: str, run: str, since) -> DataFrame:
    """One run over all feeds: read from the links stored by the run ``after``, through pages fetched from ``since`` on.

    Returns the messages read. Below ``folder`` it writes them to ``entries/<run>``, with
    those without a message id set aside under ``rejected=true``, and the links for the
    next run to ``links/<run>``. A feed without new pages delivers nothing and keeps its link.
    """
    spark = pages.sparkSession
    stored = spark.read.parquet(f"{folder}/links/{after}")
    answers = answered(pages).filter(F.col("fetched_at") >= ts(since))
    read = follow_links(answers, stored, expired_links(pages))

    # Entries are written once, with those to set aside in a folder of their own.
    entries = message_entries(pages, read).withColumn("rejected", F.col("message_id").isNull())
    entries.write.mode("overwrite").partitionBy("rejected").parquet(f"{folder}/entries/{run}")
    last = answers.join(read, "page_id").groupBy("feed_id").agg(F.max_by("leads_to", "read_order").alias("_leads"), F.lit(True).alias("_read"))
    links = stored.join(last, "feed_id", "full_outer").select("feed_id", F.when(F.col("_read"), F.col("_leads")).otherwise(F.col("link")).alias("link"))
    store_links(links, folder, run)
    return spark.read.schema(entries.schema).parquet(f"{folder}/entries/{run}").filter("NOT rejected").drop("rejected")


@in_utc
def token_stream_resume(spark: SparkSession, root: str, since: str = "2024-03-01T00:00:00Z", folder: str | None = None) -> DataFrame:
    """Messages of all feeds since the last run, read from the link that it stored.

    The state of the last run is where each feed's last page before ``since`` led.
    Where that link has expired, the feed is read anew from its start.
    """
    pages = read_table(spark, root, "delta_pages")
    folder = folder or run_folder(spark, "message_feeds")
    store_links(last_links(answered(pages).filter(F.col("fetched_at") < ts(since))), folder, "before")
    return run_feeds(pages, folder, "before", "resumed", since)

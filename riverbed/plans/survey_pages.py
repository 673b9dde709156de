"""How far respondents get through the pages of a survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.functions import json as J
from riverbed.operators.ordered import latest_per_key
from riverbed.plans.pages import survey_answers
from riverbed.session import in_utc


def numbered_pages(definitions: DataFrame) -> DataFrame:
    """Pages of each survey's latest readable definition, numbered from 1 by position.

    Pages without a position come last; equal positions keep their place in the list.
    """
    readable = definitions.filter(J.is_array(J.sub(J.parse("body"), "pages")))
    latest = latest_per_key(readable, ["survey_id"], ["fetched_at", "definition_id"], ["body"])
    listed = latest.select("survey_id", J.array(J.parse("body"), "pages").alias("_pages"))
    places = F.transform(
        "_pages",
        lambda page, i: F.struct(
            J.get(page, "position", "double").isNull().alias("unplaced"), J.get(page, "position", "double").alias("position"), i.alias("place")
        ),
    )
    ordered = listed.select("survey_id", "_pages", F.posexplode(F.array_sort(places)).alias("_n", "_at"))
    page = F.get("_pages", F.col("_at.place"))
    return ordered.select("survey_id", (F.col("_n") + 1).alias("page_number"), page.alias("_page")).select(
        "survey_id",
        "page_number",
        J.text("_page", "id").alias("page_id"),
        J.text("_page", "title").alias("title"),
        F.coalesce(J.array("_page", "questions"), F.array().cast("array<variant>")).alias("_questions"),
    )


def page_progress(pages: DataFrame, answers: DataFrame) -> DataFrame:
    """Answers and respondents per page, and how many respondents answered nothing after it.

    An answer belongs to the first page that lists its question; parts of a
    question (``QID4_1``) belong to the question. Answers to unlisted questions are left out.
    """
    listed = pages.select("survey_id", "page_number", F.explode("_questions").alias("_q"))
    first_page = listed.groupBy("survey_id", J.text("_q", "id").alias("_question")).agg(F.min("page_number").alias("page_number"))
    asked = answers.withColumn("_question", F.substring_index("question_id", "_", 1)).join(first_page, ["survey_id", "_question"])
    visits = asked.groupBy("survey_id", "response_id", "page_number").agg(F.count("*").alias("answers"))
    per_page = visits.groupBy("survey_id", "page_number").agg(F.sum("answers").alias("answers"), F.count("*").alias("responses"))
    last = visits.groupBy("survey_id", "response_id").agg(F.max("page_number").alias("page_number"))
    stops = last.groupBy("survey_id", "page_number").agg(F.count("*").alias("stopped_here"))
    everyone = stops.groupBy("survey_id").agg(F.sum("stopped_here").alias("_everyone"))
    keys = ["survey_id", "page_number"]
    joined = pages.join(per_page, keys, "left").join(stops, keys, "left").join(everyone, "survey_id", "left")
    responses = F.coalesce("responses", F.lit(0))
    return joined.select(
        *keys,
        "page_id",
        "title",
        F.size("_questions").alias("question_count"),
        F.coalesce("answers", F.lit(0)).alias("answers"),
        responses.alias("responses"),
        (responses / F.col("_everyone")).alias("share"),
        F.coalesce("stopped_here", F.lit(0)).alias("stopped_here"),
    )


@in_utc
def survey_rollup_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Answer summary per survey page in page order, showing where respondents stop."""
    return page_progress(numbered_pages(read_table(spark, root, "survey_definitions")), survey_answers(spark, root))

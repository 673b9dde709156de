"""How users come back over the weeks, and how far their sessions get towards a purchase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.operators.sessions import session_events
from riverbed.session import ensure_checkpoint_dir, in_utc


def weekly_retention(events: DataFrame, user: str, time: str) -> DataFrame:
    """Users by the week they first appeared in, and how many of them were active in each week since.

    Weeks start on Monday. Events are reduced to one row per user and week
    first; everything after the count is as small as the number of weeks squared.
    """
    week = F.to_date(F.date_trunc("week", time)).alias("week")
    active = events.filter(F.col(user).isNotNull() & F.col(time).isNotNull()).select(user, week).distinct()
    dated = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy(user)))
    counts = dated.groupBy("cohort_week", "week").agg(F.count("*").alias("active_users")).withColumn("_last", F.max("week").over(Window.partitionBy()))
    # In its first week a cohort is active as a whole.
    cohorts = counts.filter("week = cohort_week").select("cohort_week", F.col("active_users").alias("cohort_users"), "_last")
    weeks = F.sequence(F.lit(0), (F.datediff("_last", "cohort_week") / 7).cast("int"))
    grid = cohorts.select("cohort_week", F.explode(weeks).alias("week_no"), "cohort_users")
    found = counts.select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"), "active_users")
    users = F.coalesce("active_users", F.lit(0))
    return grid.join(found, ["cohort_week", "week_no"], "left").select(
        "cohort_week", "week_no", "cohort_users", users.alias("active_users"), (users / F.col("cohort_users")).alias("retention")
    )


@in_utc
def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention: how many users of each first week come back in every later week."""
    return weekly_retention(read_table(spark, root, "product_events"), "user_id", "event_time")


def session_funnel(events: DataFrame, stages: Sequence[str], gap_seconds: int = 1800) -> DataFrame:
    """Sessions and users per date that reach each stage, in order, and the share that goes on from the stage before.

    A session reaches a stage with an event of that type at or after its
    earliest way through the stages before; other events in between don't
    matter. A session belongs to the UTC date of its first event.
    """
    ensure_checkpoint_dir(events.sparkSession)
    session = ["user_id", "session_no"]
    numbered = session_events(events, "user_id", "event_time", "uuid", gap_seconds, ["event_type"])
    # Only the sessions' starts and the distinct times of stage events are needed from here on.
    stage = F.when(F.col("event_type").isin(*stages), F.col("event_type"))
    at = F.when(stage.isNotNull(), F.col("event_time"))
    reduced = numbered.groupBy(*session, stage.alias("stage"), at.alias("at")).agg(F.min("event_time").alias("_first")).checkpoint()

    reached = reduced.groupBy(*session).agg(
        F.to_date(F.min("_first")).alias("date"), F.lit(None).cast("timestamp").alias("_since"), F.lit(0).alias("reached")
    )
    for number, name in enumerate(stages, 1):
        step = reduced.filter(F.col("stage") == name).select(*session, "at")
        in_order = (F.col("reached") == number - 1) & (F.col("_since").isNull() | (F.col("at") >= F.col("_since")))
        onward = reached.join(step, session, "left").groupBy(*session, "date", "_since", "reached").agg(F.min(F.when(in_order, F.col("at"))).alias("_at"))
        reached = onward.select(
            *session,
            "date",
            F.coalesce("_at", "_since").alias("_since"),
            F.when(F.col("_at").isNotNull(), number).otherwise(F.col("reached")).alias("reached"),
        )
    passed = reached.select("date", "user_id", F.explode(F.sequence(F.lit(0), "reached")).alias("stage_no"))
    counts = passed.groupBy("date", "stage_no").agg(F.count("*").alias("sessions"), F.countDistinct("user_id").alias("users"))
    names = F.array(*[F.lit(s) for s in stages])
    grid = counts.filter("stage_no = 0").select("date", F.posexplode(F.concat(F.array(F.lit("")), names)).alias("stage_no", "stage"))
    full = grid.join(counts, ["date", "stage_no"], "left").na.fill(0, ["sessions", "users"])
    previous = F.lag("sessions").over(Window.partitionBy("date").orderBy("stage_no"))
    return full.withColumn("share", F.when(previous > 0, F.col("sessions") / previous)).filter("stage_no > 0").select(
        "date", "stage_no", "stage", "sessions", "users", "share"
    )


@in_utc
def purchase_journey(spark: SparkSession, root: str, stages: Sequence[str] = ("page_view", "add_to_cart", "purchase")) -> DataFrame:
    """How far sessions get from viewing to buying, by day."""
    events = read_table(spark, root, "product_events").dropDuplicates(["uuid"]).filter("user_id IS NOT NULL")
    return session_funnel(events, stages)

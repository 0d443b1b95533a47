"""Stored tables about members' words and sessions: testimonials, reminders and feedback delays."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formdigest.functions.consent import consent_flag
from formdigest.functions.periods import monday_of, relative_week, week_range
from formdigest.operators.pivot import pivot_answers
from formdigest.operators.sessions import session_delays
from formdigest.sources import store

BLANKS = " \t\r\n"


def _columns(**types: str) -> T.StructType:
    return reduce(lambda schema, column: schema.add(*column), types.items(), T.StructType())


TESTIMONIALS_SCHEMA = _columns(
    submission_id="string", created_at="timestamp_ntz", form_id="string", customer_name="string", coach_name="string", rating="long", quote="string"
)
REMINDERS_SCHEMA = _columns(
    week_start="timestamp_ntz", session_id="long", member_id="long", session_at="timestamp_ntz", coach_name="string", to_email="string", status="string"
)
DELAYS_SCHEMA = _columns(team="string", week_start="timestamp_ntz", answered="long", delays="binary")
# Quantiles of a sketch of this size are off by less than half a percent of the rows.
SKETCH_SIZE = 800


def testimonials(submissions: DataFrame) -> DataFrame:
    """Comments whose member agreed both to share feedback and to be quoted."""
    agreed = consent_flag(F.col("consent_raw")) & consent_flag(F.col("testimonial_consent_raw"))
    has_text = F.trim(F.col("comments"), F.lit(BLANKS)) != ""
    quoted = pivot_answers(submissions).where(agreed & has_text).withColumn("quote", F.col("comments"))
    return quoted.select(*TESTIMONIALS_SCHEMA.names)


def refresh_testimonials(spark: SparkSession, submissions: DataFrame, path: str) -> DataFrame:
    """Replaces the stored testimonials as a whole: one commit shows all new rows and hides all old ones."""
    run_id = store.write_run(testimonials(submissions).withColumn("edition", F.lit("all")), path, "edition")
    store.commit(spark, path, "all", run_id)
    return store.read_committed(spark, path, "edition", TESTIMONIALS_SCHEMA)


def reminders(sessions: DataFrame, coaches: DataFrame, as_of: dt.date) -> DataFrame:
    """One message per session of the week before ``as_of`` without a feedback form, sendable or not."""
    due = sessions.where(week_range(F.col("session_at"), as_of, -1) & F.col("feedback_id").isNull())
    bad = F.col("member_email").isNull() | ~F.col("member_email").contains("@") | F.col("member_email").rlike(r"[\r\n]")
    return due.join(coaches.select("coach_id", "coach_name"), "coach_id", "left").select(
        relative_week(F.lit(as_of), -1).alias("week_start"),
        "session_id",
        "member_id",
        "session_at",
        "coach_name",
        F.col("member_email").alias("to_email"),
        F.when(bad, "error").otherwise("ready").alias("status"),
    )


def read_reminders(spark: SparkSession, path: str, weeks: list[dt.date] | None = None) -> DataFrame:
    keys = None if weeks is None else {week.isoformat() for week in weeks}
    return store.read_committed(spark, path, "week", REMINDERS_SCHEMA, keys)


def feedback_reminder_run(spark: SparkSession, sessions: DataFrame, coaches: DataFrame, path: str, as_of: dt.date) -> DataFrame:
    """Stores the reminders of the week before ``as_of`` in place of that week's earlier ones, even if there are none."""
    week = monday_of(as_of, -1)
    run_id = store.write_run(reminders(sessions, coaches, as_of).withColumn("week", F.lit(week.isoformat())), path, "week")
    store.commit(spark, path, week.isoformat(), run_id)
    return read_reminders(spark, path, [week])


def store_weekly_delays(spark: SparkSession, submissions: DataFrame, sessions: DataFrame, coaches: DataFrame, path: str) -> None:
    """Stores one row per team and week: how many sessions were answered, and a quantile sketch of their delays.

    Sketches of any weeks can be combined later without the sessions.
    """
    weekly = session_delays(submissions, sessions, coaches).groupBy("team", "week_start").agg(
        F.count(F.lit(1)).alias("answered"), F.kll_sketch_agg_double("hours", F.lit(SKETCH_SIZE)).alias("delays")
    )
    run_id = store.write_run(weekly.withColumn("edition", F.lit("all")), path, "edition")
    store.commit(spark, path, "all", run_id)


def feedback_delays(spark: SparkSession, path: str, weeks: int = 4) -> DataFrame:
    """Per team and week with answered sessions: count, median and 90th percentile over that and the weeks before it."""
    stored = store.read_committed(spark, path, "edition", DELAYS_SCHEMA)
    later = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("later")
    reached = stored.select("team", "week_start", "answered", "delays", later)
    covered = reached.groupBy("team", F.timestamp_add("DAY", F.col("later") * 7, F.col("week_start")).alias("week_start")).agg(
        F.sum("answered").alias("answered"), F.kll_merge_agg_double("delays").alias("delays"), F.min("later").alias("latest")
    )
    quantile = [F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(name) for q, name in ((0.5, "median_hours"), (0.9, "p90_hours"))]
    return covered.where("latest = 0").select("team", "week_start", "answered", *quantile)

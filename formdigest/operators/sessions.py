"""Feedback set against the coaching sessions that it is about."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formdigest.functions.consent import anonymity_flag, consent_flag
from formdigest.functions.labels import rating_band
from formdigest.functions.periods import ntz_literal, week_start
from formdigest.functions.text import normalize_key
from formdigest.operators.feedback import coach_keys
from formdigest.operators.pivot import KEYS


def with_coach_key(sessions: DataFrame, coaches: DataFrame) -> DataFrame:
    """Sessions of a directory record, with the key that all records of one coach share."""
    records = coaches.select("coach_id", normalize_key(F.col("coach_name")).alias("coach_key")).where("coach_key IS NOT NULL")
    return sessions.join(records, "coach_id")


def _first_day(time: Column) -> Column:
    return F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date"))


def anonymity_exposure(responses: DataFrame, sessions: DataFrame, coaches: DataFrame, days: int = 10) -> DataFrame:
    """Per anonymous response: how many members had a session with the coach in the ``days`` before it.

    A session makes its member a candidate for ``days``; a member's overlapping
    times are joined first, so that nobody counts twice. The candidates at any
    moment are then a running sum of times that begin and end, and no session is
    paired with a response. Sums run within one coach and stretch of ``days``,
    which also spreads a busy coach over many tasks.
    """
    known = coach_keys(coaches).select(F.col("_coach_key").alias("coach_key")).distinct()
    anonymous = responses.where(anonymity_flag(F.col("consent_raw"))).select(*KEYS, normalize_key(F.col("coach_name")).alias("coach_key"))
    lasts = F.expr(f"INTERVAL '{days}' DAY")
    own = Window.partitionBy("coach_key", "member_id").orderBy("session_at")
    held = with_coach_key(sessions, coaches).select(
        "coach_key", "member_id", "session_at", F.lag("session_at").over(own).alias("earlier"), F.lead("session_at").over(own).alias("later")
    )
    begins = F.col("earlier").isNull() | (F.col("earlier") + lasts < F.col("session_at"))
    ends = F.col("later").isNull() | (F.col("session_at") + lasts < F.col("later"))

    def stretch(time: Column) -> Column:
        return F.floor(_first_day(time) / days).cast("int")

    # A time reaches from its first session to ``days`` after its last. Each
    # session covers its own part: a stretch that begins inside a time must
    # find it counted, so the part is carried into the stretch it ends in.
    part_end = F.least(F.col("session_at") + lasts, F.col("later"))
    carried = F.filter(F.sequence(stretch(F.col("session_at")), stretch(part_end)), lambda s: begins | (s > stretch(F.col("session_at"))))
    starts = F.transform(carried, lambda s: F.struct(s.alias("stretch"), F.col("session_at").alias("at"), F.lit(0).alias("turn"), F.lit(1).alias("change")))
    finish = F.struct(stretch(part_end).alias("stretch"), part_end.alias("at"), F.lit(2).alias("turn"), F.lit(-1).alias("change"))
    changes = held.select("coach_key", F.inline(F.concat(starts, F.when(ends, F.array(finish)).otherwise(F.array()))))
    asked = anonymous.join(known, "coach_key", "left_semi").select(
        "coach_key", stretch(F.col("created_at")).alias("stretch"), F.col("created_at").alias("at"), F.lit(1).alias("turn"), F.lit(0).alias("change"), *KEYS
    )
    so_far = Window.partitionBy("coach_key", "stretch").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = asked.unionByName(changes, allowMissingColumns=True).withColumn("candidate_members", F.sum("change").over(so_far))
    return counted.where("turn = 1").select(*KEYS, "coach_key", "candidate_members")


def coach_response_rates(responses: DataFrame, sessions: DataFrame, coaches: DataFrame) -> DataFrame:
    """Per coach and week of the session: how many sessions led to consented feedback.

    Sessions without a feedback form are counted apart: they are many, and as
    NULL keys of a join they would all go to one task.
    """
    consented = responses.where(consent_flag(F.col("consent_raw"))).select(F.col("submission_id").alias("feedback_id")).distinct()
    held = with_coach_key(sessions, coaches).select("coach_key", week_start(F.col("session_at")).alias("week_start"), "feedback_id")
    sent = held.where("feedback_id IS NOT NULL").join(consented.withColumn("consented", F.lit(1)), "feedback_id", "left")
    silent = held.where("feedback_id IS NULL").withColumn("consented", F.lit(None).cast("int"))
    counts = sent.unionByName(silent).groupBy("coach_key", "week_start").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("consented").alias("consented_sessions")
    )
    return counts.withColumn("response_rate", F.col("consented_sessions") / F.col("sessions"))


def session_delays(submissions: DataFrame, sessions: DataFrame, coaches: DataFrame) -> DataFrame:
    """(team, week_start, hours) of every session whose own form came back, from its start to the form's first creation."""
    sent = submissions.groupBy(F.col("id").alias("feedback_id")).agg(F.min("created_at").alias("created_at"))
    answered = sessions.where("feedback_id IS NOT NULL").join(sent, "feedback_id")
    hours = F.timestamp_diff("MICROSECOND", F.col("session_at"), F.col("created_at")) / 3_600_000_000
    timed = answered.select("coach_id", week_start(F.col("session_at")).alias("week_start"), hours.alias("hours"))
    return timed.join(coaches.select("coach_id", "team"), "coach_id", "left").select("team", "week_start", "hours")


def return_after_feedback(responses: DataFrame, sessions: DataFrame, days: int = 28) -> DataFrame:
    """Per week and rating band of a session's feedback: how many members came back within ``days``.

    Sessions of the last ``days`` are left out, because their members may still
    return. Sessions without a form stay out of the join, where their NULL ids
    would all meet in one task.
    """
    latest = sessions.agg(F.max("session_at")).first()[0]
    if latest is None:
        latest = dt.datetime(1970, 1, 1)
    length = days * 24 * 3_600_000_000
    moment = F.timestamp_diff("MICROSECOND", ntz_literal(dt.date(1970, 1, 1)), F.col("session_at"))
    soon = Window.partitionBy("member_id").orderBy("moment").rangeBetween(1, length)
    known = sessions.select("member_id", "session_at", "feedback_id", moment.alias("moment")).withColumn("returned", F.count(F.lit(1)).over(soon) > 0)
    known = known.where(F.col("session_at") <= ntz_literal(latest - dt.timedelta(days=days)))
    rated = responses.where(consent_flag(F.col("consent_raw"))).groupBy(F.col("submission_id").alias("feedback_id")).agg(F.max("rating").alias("rating"))
    rated = rated.select("feedback_id", rating_band(F.col("rating")).alias("band"))
    banded = known.where("feedback_id IS NOT NULL").join(rated, "feedback_id", "left").unionByName(
        known.where("feedback_id IS NULL").withColumn("band", F.lit(None).cast("string"))
    )
    counts = banded.groupBy(week_start(F.col("session_at")).alias("week_start"), F.coalesce("band", F.lit("none")).alias("band")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("returned").alias("returned")
    )
    return counts.withColumn("return_rate", F.col("returned") / F.col("sessions"))

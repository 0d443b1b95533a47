"""From merged responses to the consented, coach-matched feedback relation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formdigest.functions.consent import anonymity_flag, consent_flag, mask_member_name
from formdigest.functions.periods import ntz_literal, week_range, week_start
from formdigest.functions.text import normalize_key
from formdigest.operators.pivot import DEFAULT_RULES, pivot_answers

FEEDBACK_COLUMNS = [
    "submission_id",
    "created_at",
    "week_start",
    "customer_name",
    "coach_name",
    "consent_to_share",
    "share_anonymized",
    "member_name",
    "rating",
    "comments",
    "consent_raw",
    "testimonial_consent_raw",
]


def project_feedback(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add week, consent flags and the masked member name; drop the form id and all other columns but ``keep``."""
    consent = consent_flag(F.col("consent_raw"))
    anonymous = anonymity_flag(F.col("consent_raw"))
    return responses.select(
        "submission_id",
        "created_at",
        week_start(F.col("created_at")).alias("week_start"),
        "customer_name",
        "coach_name",
        consent.alias("consent_to_share"),
        anonymous.alias("share_anonymized"),
        mask_member_name(F.col("member_name"), anonymous).alias("member_name"),
        "rating",
        "comments",
        "consent_raw",
        "testimonial_consent_raw",
        *keep,
    )


def filter_relative_week(df: DataFrame, as_of: dt.date, week_offset: int = -1, column: str = "created_at") -> DataFrame:
    """Rows of the calendar week ``week_offset`` weeks from ``as_of`` (half-open)."""
    return df.where(week_range(F.col(column), as_of, week_offset))


def filter_consented(df: DataFrame) -> DataFrame:
    """Responses whose member agreed to share; NULL consent drops."""
    return df.where(F.col("consent_to_share") == F.lit(True))


def filter_has_coach(df: DataFrame) -> DataFrame:
    """Responses naming a coach; empty or blank names are kept."""
    return df.where(F.col("coach_name").isNotNull())


def filter_coach(df: DataFrame, coach_filter: str | None = None) -> DataFrame:
    """Optionally keep one coach: lower-cased equality, no trimming."""
    if coach_filter is None:
        return df
    return df.where(F.lower(F.col("coach_name")) == F.lower(F.lit(coach_filter)))


def coach_keys(coaches: DataFrame) -> DataFrame:
    """Directory as (coach_key, coach_email), one row per record, NULL names dropped."""
    return coaches.select(normalize_key(F.col("coach_name")).alias("_coach_key"), "coach_email").where(
        F.col("_coach_key").isNotNull()
    )


def join_coaches(feedback: DataFrame, coaches: DataFrame) -> DataFrame:
    """Attach the directory address by normalized coach name (inner join).

    One output row per matching directory record, so a name listed twice
    doubles its rows. The directory is the small side: Catalyst broadcasts it
    when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
    and otherwise plans a shuffle join; adaptive execution re-checks the real
    size at run time and splits a hot coach's partition (skew join).
    """
    left = feedback.withColumn("_coach_key", normalize_key(F.col("coach_name")))
    joined = left.join(coach_keys(coaches), on="_coach_key", how="inner")
    return joined.select(*FEEDBACK_COLUMNS, "coach_email")


def responses(submissions: DataFrame, as_of: dt.date | None = None, week_offset: int | None = None, rules=DEFAULT_RULES) -> DataFrame:
    """Merged responses, optionally restricted to one week before merging.

    The week test is applied to the raw scan so Parquet skips row groups and
    only that week's documents are parsed.
    """
    if week_offset is not None:
        submissions = filter_relative_week(submissions, as_of, week_offset)
    merged = pivot_answers(submissions, rules)
    left_out = {r.field: F.lit(None).cast("long" if r.numeric else "string") for r in DEFAULT_RULES if r not in rules}
    return merged.withColumns(left_out) if left_out else merged


def weekly_feedback(
    submissions: DataFrame,
    coaches: DataFrame,
    as_of: dt.date | None = None,
    week_offset: int | None = -1,
    coach_filter: str | None = None,
    rules=DEFAULT_RULES,
) -> DataFrame:
    """The consented feedback rows of one calendar week (all weeks with ``week_offset=None``).

    Fields whose rule is left out of ``rules`` are NULL and cost nothing.
    """
    if week_offset is not None and as_of is None:
        raise ValueError("as_of is required when week_offset is set")
    fb = project_feedback(responses(submissions, as_of, week_offset, rules))
    fb = filter_coach(filter_has_coach(filter_consented(fb)), coach_filter)
    return join_coaches(fb, coaches)


def feedback_for_weeks(submissions: DataFrame, coaches: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """Consented, coach-matched feedback of every week from ``first_week`` to ``last_week`` (Mondays, inclusive)."""
    start, end = ntz_literal(first_week), ntz_literal(last_week + dt.timedelta(days=7))
    in_range = submissions.where((F.col("created_at") >= start) & (F.col("created_at") < end))
    return weekly_feedback(in_range, coaches, week_offset=None)

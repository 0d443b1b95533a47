"""Per coach spelling and week: header, counts, mean rating and nested rows.

Counts and means are ordinary partial aggregates (combined map-side before
the shuffle), so they never need a group's rows in one place. Only the nested
``feedback_rows`` list, which is the report itself, is built per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formdigest.functions.numbers import mean_rating, round_one_decimal
from formdigest.functions.periods import generated_label, long_date_label
from formdigest.functions.text import normalize_key
from formdigest.operators.ordering import newest_first_position

GROUP = ["coach_name", "week_start"]
MAX_RATING = 5

CARD_FIELDS = ["submission_id", "created_at", "customer_name", "member_name", "share_anonymized", "rating", "comments"]


def header_email() -> Column:
    """Aggregate: the address of the newest row (created_at, then submission_id).

    Among rows tied on both, the greatest non-NULL address wins (struct
    ordering puts NULL first), so the result is NULL only if all are NULL.
    """
    return F.max(F.struct("created_at", "submission_id", "coach_email"))["coach_email"]


def coach_header(feedback: DataFrame) -> DataFrame:
    return feedback.groupBy(*GROUP).agg(header_email().alias("coach_email"))


def total_responses(feedback: DataFrame) -> DataFrame:
    return feedback.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("total_responses"))


def avg_rating(feedback: DataFrame) -> DataFrame:
    return feedback.groupBy(*GROUP).agg(mean_rating(F.col("rating")).alias("avg_rating"))


def ordered_rows() -> Column:
    """Aggregate: the group's rows as structs, newest first (created_at, then id, descending).

    Each row is collected behind its sort key, sorted once, and unwrapped, so
    the order does not depend on the field order of the row struct.
    """
    keyed = F.struct(F.col("created_at").alias("k1"), F.col("submission_id").alias("k2"), F.struct(*CARD_FIELDS).alias("row"))
    return F.transform(F.sort_array(F.collect_list(keyed), asc=False), lambda x: x["row"])


def nest_by_coach(feedback: DataFrame) -> DataFrame:
    """One ordered list of feedback rows per (coach spelling, week)."""
    return feedback.groupBy(*GROUP).agg(ordered_rows().alias("feedback_rows"))


def summarise(feedback: DataFrame, generated_at: dt.datetime, rows: Column, rows_name: str) -> DataFrame:
    """Report variables per (coach spelling, week) with ``rows`` as the nested rows aggregate."""
    grouped = feedback.groupBy(*GROUP).agg(
        header_email().alias("coach_email"),
        F.count(F.lit(1)).alias("total_responses"),
        mean_rating(F.col("rating")).alias("avg_rating"),
        rows.alias(rows_name),
    )
    return grouped.select(
        "coach_name",
        "coach_email",
        "week_start",
        long_date_label(F.col("week_start")).alias("week_label"),
        "total_responses",
        "avg_rating",
        F.lit(MAX_RATING).alias("max_rating"),
        rows_name,
        F.lit(generated_label(generated_at)).alias("generated_label"),
    )


def report_context(feedback: DataFrame, generated_at: dt.datetime) -> DataFrame:
    """The variables one report shows, one row per (coach spelling, week)."""
    return summarise(feedback, generated_at, ordered_rows(), "feedback_rows")


def all_weeks_summaries(feedback: DataFrame) -> DataFrame:
    """Weekly count and mean rating per coach spelling over the whole history."""
    return feedback.groupBy(*GROUP).agg(
        header_email().alias("coach_email"),
        F.count(F.lit(1)).alias("total_responses"),
        F.count("rating").alias("rated_responses"),
        mean_rating(F.col("rating")).alias("avg_rating"),
    )


def summaries_by_normalized_coach(feedback: DataFrame) -> DataFrame:
    """Per coach identity (normalized name) and week, so spelling variants share one summary."""
    keyed = feedback.withColumn("coach_key", normalize_key(F.col("coach_name")))
    return keyed.groupBy("coach_key", "week_start").agg(
        F.count_distinct("coach_name").alias("spellings"),
        header_email().alias("coach_email"),
        F.count(F.lit(1)).alias("total_responses"),
        mean_rating(F.col("rating")).alias("avg_rating"),
    )


def team_week_summaries(responses: DataFrame, coaches: DataFrame) -> DataFrame:
    """Per directory team and week: consented responses, coaches reached and mean rating.

    ``responses`` are consented and name a coach, each once. A response counts
    once for every team that lists its coach's name, however many records or
    addresses the coach has there; a NULL team is a group of its own.
    """
    teams = coaches.select(normalize_key(F.col("coach_name")).alias("coach_key"), "team").where("coach_key IS NOT NULL").distinct()
    credited = responses.withColumn("coach_key", normalize_key(F.col("coach_name"))).join(teams, "coach_key")
    return credited.groupBy("team", "week_start").agg(
        F.count(F.lit(1)).alias("total_responses"),
        F.count_distinct("coach_key").alias("coaches"),
        mean_rating(F.col("rating")).alias("avg_rating"),
    )


def coach_rating_trend(feedback: DataFrame) -> DataFrame:
    """Per coach identity and week with feedback: mean rating and its change since the coach's previous such week.

    The weekly summary is a partial aggregate; the window then runs over one
    row per (coach, week), so a coach's partition holds as many rows as it has
    weeks, however many responses they carry.
    """
    keyed = feedback.withColumn("coach_key", normalize_key(F.col("coach_name")))
    weekly = keyed.groupBy("coach_key", "week_start").agg(
        F.count(F.lit(1)).alias("total_responses"),
        mean_rating(F.col("rating")).alias("avg_rating"),
    )
    earlier = Window.partitionBy("coach_key").orderBy("week_start")
    trend = weekly.select(
        "*",
        F.lag("week_start").over(earlier).alias("previous_week_start"),
        F.lag("avg_rating").over(earlier).alias("previous_avg_rating"),
    )
    return trend.withColumn("rating_change", round_one_decimal(F.col("avg_rating") - F.col("previous_avg_rating")))


def rating_rounding_pairs(feedback: DataFrame) -> DataFrame:
    """Distinct (sum, count) of each group's non-NULL ratings with the printed mean."""
    sums = feedback.groupBy(*GROUP).agg(
        F.try_sum("rating").alias("rating_sum"), F.count("rating").alias("rating_count"), mean_rating(F.col("rating")).alias("rounded")
    )
    return sums.where(F.col("rating_count") >= 1).select("rating_sum", "rating_count", "rounded").distinct()


def sort_newest_first(feedback: DataFrame) -> DataFrame:
    """Every row with its position newest first (created_at, then submission_id, descending)."""
    return newest_first_position(feedback, "created_at", [F.col("submission_id").desc()], out="position")


def order_within_coach(feedback: DataFrame) -> DataFrame:
    """Each row's card position inside its (coach spelling, week) report."""
    slim = feedback.select(*GROUP, "submission_id", "created_at")
    return newest_first_position(slim, "created_at", [F.col("submission_id").desc()], group=GROUP, out="card_position")


def order_coaches(feedback: DataFrame) -> DataFrame:
    """Reports ordered by each group's newest submission, then coach name ascending."""
    groups = feedback.groupBy(*GROUP).agg(F.max("created_at").alias("newest_created_at"))
    return newest_first_position(groups, "newest_created_at", [F.col("coach_name").asc()], out="report_position")

"""One-to-one links between named feedback and the sessions it came without a link for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formdigest.functions.consent import anonymity_flag
from formdigest.functions.text import normalize_key
from formdigest.operators.pivot import KEYS, FieldRule, pivot_answers, rules_for
from formdigest.operators.sessions import with_coach_key
from formdigest.session import work_dir

ADDRESS = FieldRule("address", names=("email",))


def _unanswered(sessions: DataFrame, submissions: DataFrame) -> DataFrame:
    """Sessions without a form of their own. NULL ids stay out of the join, where they would all meet in one task."""
    named = sessions.where("feedback_id IS NOT NULL")
    dangling = named.join(submissions.select(F.col("id").alias("feedback_id")).distinct(), "feedback_id", "left_anti")
    return sessions.where("feedback_id IS NULL").unionByName(dangling)


def candidate_pairs(submissions: DataFrame, sessions: DataFrame, coaches: DataFrame, days: int = 10) -> DataFrame:
    """Open named responses and open sessions of the same member and coach, up to ``days`` apart."""
    merged = pivot_answers(submissions, (*rules_for("coach_name", "consent_raw"), ADDRESS))
    named = merged.where(~anonymity_flag(F.col("consent_raw"))).select(
        *KEYS, normalize_key(F.col("address")).alias("address"), normalize_key(F.col("coach_name")).alias("coach_key")
    )
    linked = sessions.where("feedback_id IS NOT NULL").select(F.col("feedback_id").alias("submission_id")).distinct()
    open_responses = named.where(F.col("address").contains("@")).join(linked, "submission_id", "left_anti")
    open_sessions = with_coach_key(_unanswered(sessions, submissions), coaches).select(
        "session_id", "member_id", "session_at", "coach_key", normalize_key(F.col("member_email")).alias("address")
    )
    pairs = open_responses.join(open_sessions.where(F.col("address").contains("@")), ["address", "coach_key"])
    in_time = (F.col("session_at") <= F.col("created_at")) & (F.col("created_at") <= F.col("session_at") + F.expr(f"INTERVAL '{days}' DAY"))
    apart = F.timestamp_diff("MICROSECOND", F.col("session_at"), F.col("created_at"))
    return pairs.where(in_time).select("session_id", "member_id", *KEYS, apart.alias("apart"))


def closest_links(pairs: DataFrame) -> DataFrame:
    """The links that taking the closest pair first, again and again, would give.

    A pair that is the closest of both its session and its response can never
    lose either to another pair, so each pass takes all such pairs at once and
    drops what they leave impossible. A pass always links at least one pair.
    """
    work_dir(pairs.sparkSession)
    order = ["apart", "session_id", "submission_id", "form_id"]
    of_session, of_response = (Window.partitionBy(*keys).orderBy(*order) for keys in (["session_id"], KEYS))
    left, links = pairs.checkpoint(), None
    while links is None or not left.isEmpty():
        first = (F.row_number().over(of_session) == 1).alias("a"), (F.row_number().over(of_response) == 1).alias("b")
        taken = left.select("*", *first).where("a AND b").drop("a", "b").checkpoint()
        links = taken if links is None else links.unionByName(taken)
        left = left.join(taken.select("session_id"), "session_id", "left_anti").join(taken.select(*KEYS), KEYS, "left_anti").checkpoint()
    return links


def link_feedback_to_sessions(submissions: DataFrame, sessions: DataFrame, coaches: DataFrame, days: int = 10) -> DataFrame:
    """One row per session that a named response without a feedback link belongs to.

    Anonymous and unconsented responses are never linked.
    """
    return closest_links(candidate_pairs(submissions, sessions, coaches, days)).select("session_id", "member_id", *KEYS)

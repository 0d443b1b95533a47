"""Named jobs over a folder of tables, each a function of (spark, tables_dir).

The folder holds ``form_submissions``, ``coach_directory``,
``form_questions`` and ``sessions`` as Parquet. Jobs that report one week use
:data:`REPORT_AS_OF` (the Monday after the last full week of the sample
history) and its defaults; every job reads the whole tables it names, and
the weekly ones narrow to their week inside the plan. Jobs that store output
write under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formdigest.functions import labels as L
from formdigest.functions.conditionals import case, first_non_null, iff
from formdigest.functions.consent import anonymity_flag, consent_flag, mask_member_name
from formdigest.functions.periods import long_date_label, monday_of, relative_week, short_date_label, week_start
from formdigest.functions.text import abbreviate_name, escape_html, greeting_name, leading_integer, like_pattern, normalize_key
from formdigest.operators import answers as A
from formdigest.operators import corrections
from formdigest.operators import diagnostics as DG
from formdigest.operators import feedback as FB
from formdigest.operators import links
from formdigest.operators import outbox as OB
from formdigest.operators import ratings
from formdigest.operators import render as R
from formdigest.operators import sessions as SE
from formdigest.operators import suggestions
from formdigest.operators import summaries as S
from formdigest.operators import wording
from formdigest.operators.pivot import DEFAULT_RULES, pivot_answers, pivot_rating, rules_for
from formdigest.plans import members, runs
from formdigest.session import fresh_location
from formdigest.sources import loading
from formdigest.sources import tables as T
from formdigest.streaming import alerts, feedback_stream

REPORT_AS_OF = dt.date(2024, 12, 30)
GENERATED_AT = dt.datetime(2024, 12, 30, 7, 0, tzinfo=dt.timezone.utc)
SENDER = runs.Sender(address="reports@example.com", account_address="reports@example.com", name=None)
PREVIEW_TO = "preview@example.com"
BACKFILL_WEEKS = (dt.date(2024, 11, 4), dt.date(2024, 12, 23))
TEXT_PATTERN = "%my coach cares%"


def _subs(spark, d):
    return T.read_submissions(spark, d)


def _coaches(spark, d):
    return T.read_coaches(spark, d)


def _sessions(spark, d):
    return T.read_sessions(spark, d)


def _weekly(spark, d, week_offset=-1, coach_filter=None) -> DataFrame:
    return FB.weekly_feedback(_subs(spark, d), _coaches(spark, d), as_of=REPORT_AS_OF, week_offset=week_offset, coach_filter=coach_filter)


def _weekly_once(spark, d) -> DataFrame:
    """The week's feedback, built once for jobs that read it several times."""
    return runs.stable(spark, _weekly(spark, d))


def _all_weeks(spark, d, *fields: str) -> DataFrame:
    """All feedback with only the named fields, besides those that decide whether a row is feedback."""
    rules = rules_for("coach_name", "consent_raw", *fields)
    return FB.weekly_feedback(_subs(spark, d), _coaches(spark, d), week_offset=None, rules=rules)


def _project(spark, d) -> DataFrame:
    return FB.project_feedback(pivot_answers(_subs(spark, d)))


def sample_coach(coaches: DataFrame) -> str | None:
    """The directory name with the smallest record id: a stable coach for previews and filters."""
    row = coaches.where(F.col("coach_name").isNotNull()).orderBy("coach_id").select("coach_name").first()
    return row[0] if row else None


# Sources and typing -------------------------------------------------------


def scan_submissions(spark: SparkSession, d: str) -> DataFrame:
    return T.scan_submissions(_subs(spark, d))


def scan_coaches(spark: SparkSession, d: str) -> DataFrame:
    return T.scan_coaches(_coaches(spark, d))


def typed_submissions(spark: SparkSession, d: str) -> DataFrame:
    return T.typed_submissions(_subs(spark, d))


def load_submissions(spark: SparkSession, d: str) -> DataFrame:
    table, quarantine = fresh_location(spark, "clean"), fresh_location(spark, "quarantine")
    loading.load_submissions(spark, _subs(spark, d), table, quarantine)
    return loading.read_clean(spark, table)


def incremental_load_submissions(spark: SparkSession, d: str) -> DataFrame:
    table, quarantine = fresh_location(spark, "clean"), fresh_location(spark, "quarantine")
    raw = _subs(spark, d)
    h1, h2 = dt.datetime(2024, 6, 30), dt.datetime(2026, 1, 1)
    loading.load_increment(spark, raw, table, quarantine, None, h1)
    loading.load_increment(spark, raw, table, quarantine, h1, h2)
    # A rerun with the same marks leaves the table as it is.
    loading.load_increment(spark, raw, table, quarantine, h1, h2)
    return loading.read_clean(spark, table)


def unreadable_answer_documents(spark: SparkSession, d: str) -> DataFrame:
    return loading.unreadable_answer_documents(_subs(spark, d))


# Answers ------------------------------------------------------------------


def flatten_answers(spark: SparkSession, d: str) -> DataFrame:
    return A.flatten_answers(_subs(spark, d))


def question_fields(spark: SparkSession, d: str) -> DataFrame:
    return A.question_fields(_subs(spark, d))


def resolve_answer(spark: SparkSession, d: str) -> DataFrame:
    return A.resolve_answers(_subs(spark, d))


def object_to_json(spark: SparkSession, d: str) -> DataFrame:
    return A.object_answers(_subs(spark, d))


def match_question_name(spark: SparkSession, d: str) -> DataFrame:
    names = A.flatten_answers(_subs(spark, d)).select("question_name").distinct()
    field = F.lit(None).cast("string")
    for rule in reversed(DEFAULT_RULES):
        if rule.names:
            field = F.when(F.col("question_name").isin(*rule.names), F.lit(rule.field)).otherwise(field)
    return names.select("question_name", field.alias("matched_field"))


def match_question_text(spark: SparkSession, d: str) -> DataFrame:
    texts = A.flatten_answers(_subs(spark, d)).select("question_text").distinct()
    by_field = {r.field: r for r in DEFAULT_RULES}
    no_name = F.lit(None).cast("string")
    return texts.select(
        "question_text",
        by_field["testimonial_consent_raw"].matches(no_name, F.col("question_text")).alias("testimonial"),
        F.coalesce(F.lower(F.col("question_text")).contains(F.lit("my coach cares")), F.lit(False)).alias("rating"),
    )


def pattern_match(spark: SparkSession, d: str) -> DataFrame:
    q = T.read_questions(spark, d)
    return q.select("form_id", "qid", like_pattern(F.col("question_text"), TEXT_PATTERN, ignore_case=True).alias("matches"))


def conditionals(spark: SparkSession, d: str) -> DataFrame:
    s = _subs(spark, d)
    return s.select(
        "id",
        "form_id",
        "created_at",
        first_non_null(F.col("updated_at"), F.col("created_at")).alias("last_change"),
        iff(F.col("updated_at") > F.col("created_at"), True, False).alias("edited"),
        iff(F.col("ip").isNull(), "unknown", F.col("ip")).alias("ip_or_unknown"),
        case((F.col("status") == "ACTIVE", "live"), (F.col("status") == "DELETED", "removed"), default="other").alias("status_kind"),
    )


def pivot_answers_job(spark: SparkSession, d: str) -> DataFrame:
    return pivot_answers(_subs(spark, d))


def pivot_rating_job(spark: SparkSession, d: str) -> DataFrame:
    return pivot_rating(_subs(spark, d))


def leading_integer_job(spark: SparkSession, d: str) -> DataFrame:
    rating_rule = next(r for r in DEFAULT_RULES if r.field == "rating")
    flat = A.flatten_answers(_subs(spark, d))
    values = flat.where(rating_rule.matches(F.col("question_name"), F.col("question_text"))).select("answer_value").distinct()
    return values.select("answer_value", leading_integer(F.col("answer_value")).alias("rating"))


# Consent and masking ------------------------------------------------------


def consent_flag_job(spark: SparkSession, d: str) -> DataFrame:
    raw = pivot_answers(_subs(spark, d), rules_for("consent_raw")).select("consent_raw").distinct()
    return raw.select("consent_raw", consent_flag(F.col("consent_raw")).alias("consent_to_share"))


def anonymity_flag_job(spark: SparkSession, d: str) -> DataFrame:
    raw = pivot_answers(_subs(spark, d), rules_for("consent_raw")).select("consent_raw").distinct()
    return raw.select("consent_raw", anonymity_flag(F.col("consent_raw")).alias("share_anonymized"))


def mask_member_name_job(spark: SparkSession, d: str) -> DataFrame:
    p = pivot_answers(_subs(spark, d), rules_for("member_name", "consent_raw"))
    masked = mask_member_name(F.col("member_name"), anonymity_flag(F.col("consent_raw")))
    return p.select("submission_id", "created_at", "form_id", masked.alias("member_name"))


def abbreviate_name_job(spark: SparkSession, d: str) -> DataFrame:
    names = pivot_answers(_subs(spark, d), rules_for("member_name")).select("member_name").where(F.col("member_name").isNotNull()).distinct()
    return names.select("member_name", abbreviate_name(F.col("member_name")).alias("masked"))


def project_feedback(spark: SparkSession, d: str) -> DataFrame:
    return _project(spark, d)


# Weeks --------------------------------------------------------------------


def week_start_job(spark: SparkSession, d: str) -> DataFrame:
    ts = _subs(spark, d).select("created_at").distinct()
    return ts.select("created_at", week_start(F.col("created_at")).alias("week_start"))


def relative_week_job(spark: SparkSession, d: str) -> DataFrame:
    days = _subs(spark, d).select(F.to_date("created_at").alias("as_of")).distinct()
    offsets = days.select("as_of", F.explode(F.array(F.lit(-2), F.lit(-1), F.lit(0))).alias("week_offset"))
    return offsets.select("as_of", "week_offset", relative_week(F.col("as_of"), F.col("week_offset")).alias("week_start"))


def filter_relative_week(spark: SparkSession, d: str) -> DataFrame:
    return FB.filter_relative_week(pivot_answers(_subs(spark, d)), REPORT_AS_OF, -1)


def date_labels(spark: SparkSession, d: str) -> DataFrame:
    days = _subs(spark, d).select(F.to_date("created_at").alias("day")).distinct()
    return days.select("day", long_date_label(F.col("day")).alias("long_label"), short_date_label(F.col("day")).alias("short_label"))


# Feedback -----------------------------------------------------------------


def filter_consented(spark: SparkSession, d: str) -> DataFrame:
    return FB.filter_consented(_project(spark, d))


def filter_has_coach(spark: SparkSession, d: str) -> DataFrame:
    return FB.filter_has_coach(_project(spark, d))


def filter_coach(spark: SparkSession, d: str) -> DataFrame:
    return FB.filter_coach(_project(spark, d), sample_coach(_coaches(spark, d)))


def normalize_key_job(spark: SparkSession, d: str) -> DataFrame:
    submitted = pivot_answers(_subs(spark, d), rules_for("coach_name")).select("coach_name")
    listed = _coaches(spark, d).select("coach_name")
    names = submitted.union(listed).where(F.col("coach_name").isNotNull()).distinct()
    return names.select("coach_name", normalize_key(F.col("coach_name")).alias("coach_key"))


def join_coaches(spark: SparkSession, d: str) -> DataFrame:
    return FB.join_coaches(_project(spark, d), _coaches(spark, d))


def weekly_feedback(spark: SparkSession, d: str) -> DataFrame:
    return _weekly(spark, d)


def sort_newest_first(spark: SparkSession, d: str) -> DataFrame:
    return S.sort_newest_first(_weekly_once(spark, d))


def unmatched_coach_names(spark: SparkSession, d: str) -> DataFrame:
    return DG.unmatched_coach_names(_subs(spark, d), _coaches(spark, d))


def duplicate_directory_names(spark: SparkSession, d: str) -> DataFrame:
    return DG.duplicate_directory_names(_coaches(spark, d))


def missed_by_weekly_run(spark: SparkSession, d: str) -> DataFrame:
    return DG.missed_by_weekly_run(_subs(spark, d), _coaches(spark, d))


def form_field_coverage(spark: SparkSession, d: str) -> DataFrame:
    return DG.form_field_coverage(T.read_questions(spark, d))


# Summaries ----------------------------------------------------------------


def report_context(spark: SparkSession, d: str) -> DataFrame:
    return S.report_context(_weekly(spark, d), GENERATED_AT)


def nest_by_coach(spark: SparkSession, d: str) -> DataFrame:
    return S.nest_by_coach(_weekly(spark, d))


def coach_header(spark: SparkSession, d: str) -> DataFrame:
    return S.coach_header(_weekly(spark, d))


def total_responses(spark: SparkSession, d: str) -> DataFrame:
    return S.total_responses(_weekly(spark, d))


def avg_rating(spark: SparkSession, d: str) -> DataFrame:
    return S.avg_rating(_weekly(spark, d))


def round_one_decimal(spark: SparkSession, d: str) -> DataFrame:
    return S.rating_rounding_pairs(_all_weeks(spark, d, "rating"))


def order_within_coach(spark: SparkSession, d: str) -> DataFrame:
    return S.order_within_coach(_weekly_once(spark, d))


def order_coaches(spark: SparkSession, d: str) -> DataFrame:
    return S.order_coaches(_weekly_once(spark, d))


def all_weeks_summaries(spark: SparkSession, d: str) -> DataFrame:
    return S.all_weeks_summaries(_all_weeks(spark, d, "rating"))


def summaries_by_normalized_coach(spark: SparkSession, d: str) -> DataFrame:
    return S.summaries_by_normalized_coach(_weekly(spark, d))


def coach_rating_trend(spark: SparkSession, d: str) -> DataFrame:
    return S.coach_rating_trend(_all_weeks(spark, d, "rating"))


def team_week_summaries(spark: SparkSession, d: str) -> DataFrame:
    merged = FB.responses(_subs(spark, d), rules=rules_for("coach_name", "consent_raw", "rating"))
    reported = FB.filter_has_coach(FB.filter_consented(FB.project_feedback(merged)))
    return S.team_week_summaries(reported, _coaches(spark, d))


def consent_outcomes(spark: SparkSession, d: str) -> DataFrame:
    return DG.consent_outcomes(_project(spark, d))


# Labels -------------------------------------------------------------------


def greeting_name_job(spark: SparkSession, d: str) -> DataFrame:
    names = _all_weeks(spark, d).select("coach_name").distinct()
    return names.select("coach_name", greeting_name(F.col("coach_name")).alias("greeting"))


def rating_band_job(spark: SparkSession, d: str) -> DataFrame:
    ratings = _all_weeks(spark, d, "rating").select("rating").distinct()
    return ratings.select("rating", L.rating_band(F.col("rating")).alias("band"))


def member_label_job(spark: SparkSession, d: str) -> DataFrame:
    pairs = _all_weeks(spark, d, "member_name").select("share_anonymized", "member_name").distinct()
    return pairs.select("share_anonymized", "member_name", L.member_label(F.col("share_anonymized"), F.col("member_name")).alias("label"))


def agency_suffix_job(spark: SparkSession, d: str) -> DataFrame:
    names = _all_weeks(spark, d, "customer_name").select("customer_name").distinct()
    return names.select("customer_name", L.agency_suffix(F.col("customer_name")).alias("suffix"))


def comment_label_job(spark: SparkSession, d: str) -> DataFrame:
    comments = _all_weeks(spark, d, "comments").select("comments").distinct()
    return comments.select("comments", L.comment_label(F.col("comments")).alias("label"))


def rating_labels(spark: SparkSession, d: str) -> DataFrame:
    feedback = runs.stable(spark, _all_weeks(spark, d, "rating"))
    badges = feedback.select("rating").distinct().select(
        F.lit("badge").alias("kind"), F.col("rating").cast("double").alias("value"), L.badge_label(F.col("rating")).alias("label")
    )
    averages = S.all_weeks_summaries(feedback).select("avg_rating").distinct().select(
        F.lit("average").alias("kind"), F.col("avg_rating").alias("value"), L.average_label(F.col("avg_rating")).alias("label")
    )
    return badges.unionByName(averages)


def escape_html_job(spark: SparkSession, d: str) -> DataFrame:
    comments = pivot_answers(_subs(spark, d), rules_for("comments")).select("comments").where(F.col("comments").isNotNull()).distinct()
    return comments.select("comments", escape_html(F.col("comments")).alias("escaped"))


def subject_line_job(spark: SparkSession, d: str) -> DataFrame:
    weeks = _all_weeks(spark, d).select("week_start").distinct()
    return weeks.select("week_start", L.subject_line(F.col("week_start")).alias("subject"))


def address_headers(spark: SparkSession, d: str) -> DataFrame:
    ctx = S.report_context(_weekly(spark, d), GENERATED_AT)
    sender = L.sender_header(SENDER.address, SENDER.account_address, SENDER.name)
    return ctx.select(
        "coach_name", "week_start", L.to_header(F.col("coach_name"), F.col("coach_email")).alias("to_header"), F.lit(sender).alias("from_header")
    )


# Rendering and the outbox -------------------------------------------------


def feedback_cards(spark: SparkSession, d: str) -> DataFrame:
    return R.feedback_cards(_weekly(spark, d))


def render_reports(spark: SparkSession, d: str) -> DataFrame:
    return R.render_reports(_weekly(spark, d), GENERATED_AT)


def _outbox(spark, d) -> DataFrame:
    return OB.build_outbox(_weekly(spark, d), GENERATED_AT, SENDER.address, SENDER.account_address, SENDER.name)


def build_outbox(spark: SparkSession, d: str) -> DataFrame:
    return _outbox(spark, d)


def isolate_failures(spark: SparkSession, d: str) -> DataFrame:
    return _outbox(spark, d).select("coach_name", "week_start", "status", "error")


def run_totals(spark: SparkSession, d: str) -> DataFrame:
    return OB.run_totals(_weekly(spark, d))


def failed_coaches(spark: SparkSession, d: str) -> DataFrame:
    return OB.failed_coaches(_outbox(spark, d))


def weekly_report_run(spark: SparkSession, d: str) -> DataFrame:
    path = fresh_location(spark, "outbox")
    return runs.weekly_report_run(spark, _subs(spark, d), _coaches(spark, d), path, REPORT_AS_OF, GENERATED_AT, SENDER).outbox


def preview_report_run(spark: SparkSession, d: str) -> DataFrame:
    coaches = _coaches(spark, d)
    path, production = fresh_location(spark, "preview"), fresh_location(spark, "outbox")
    result = runs.preview_report_run(
        spark, _subs(spark, d), coaches, path, production, REPORT_AS_OF, sample_coach(coaches), PREVIEW_TO, GENERATED_AT, SENDER, weeks_back=1
    )
    return result.outbox


def backfill_report_weeks(spark: SparkSession, d: str) -> DataFrame:
    path = fresh_location(spark, "outbox")
    first, last = BACKFILL_WEEKS
    return runs.backfill_report_weeks(spark, _subs(spark, d), _coaches(spark, d), path, first, last, GENERATED_AT, SENDER).outbox


def report_corrections(spark: SparkSession, d: str) -> DataFrame:
    return corrections.report_corrections(_subs(spark, d), _coaches(spark, d))


def withdrawn_consent(spark: SparkSession, d: str) -> DataFrame:
    return DG.withdrawn_consent(_subs(spark, d), _coaches(spark, d))


def low_rating_words(spark: SparkSession, d: str) -> DataFrame:
    return wording.low_rating_words(pivot_answers(_subs(spark, d), rules_for("consent_raw", "rating", "comments")))


def adjusted_coach_ratings(spark: SparkSession, d: str) -> DataFrame:
    responses = pivot_answers(_subs(spark, d), rules_for("coach_name", "consent_raw", "rating", "customer_name"))
    return ratings.adjusted_coach_ratings(responses, _coaches(spark, d))


# Sessions -----------------------------------------------------------------


def _consent_answers(spark, d) -> DataFrame:
    return pivot_answers(_subs(spark, d), rules_for("coach_name", "consent_raw"))


def anonymity_exposure(spark: SparkSession, d: str) -> DataFrame:
    return SE.anonymity_exposure(_consent_answers(spark, d), _sessions(spark, d), _coaches(spark, d))


def coach_response_rates(spark: SparkSession, d: str) -> DataFrame:
    return SE.coach_response_rates(_consent_answers(spark, d), _sessions(spark, d), _coaches(spark, d))


def return_after_feedback(spark: SparkSession, d: str) -> DataFrame:
    return SE.return_after_feedback(pivot_answers(_subs(spark, d), rules_for("consent_raw", "rating")), _sessions(spark, d))


def link_feedback_to_sessions(spark: SparkSession, d: str) -> DataFrame:
    return links.link_feedback_to_sessions(_subs(spark, d), _sessions(spark, d), _coaches(spark, d))


def feedback_reminder_run(spark: SparkSession, d: str) -> DataFrame:
    path = fresh_location(spark, "reminders")
    return members.feedback_reminder_run(spark, _sessions(spark, d), _coaches(spark, d), path, REPORT_AS_OF)


def feedback_delays(spark: SparkSession, d: str) -> DataFrame:
    path = fresh_location(spark, "delays")
    members.store_weekly_delays(spark, _subs(spark, d), _sessions(spark, d), _coaches(spark, d), path)
    return members.feedback_delays(spark, path)


def testimonial_library(spark: SparkSession, d: str) -> DataFrame:
    return members.refresh_testimonials(spark, _subs(spark, d), fresh_location(spark, "testimonials"))


def suggest_coach_names(spark: SparkSession, d: str) -> DataFrame:
    """Suggestions for the spellings of :func:`unmatched_coach_names`, which are stored first as they are read twice."""
    coaches = _coaches(spark, d)
    unmatched = runs.stable(spark, DG.unmatched_coach_names(_subs(spark, d), coaches))
    return suggestions.suggest_coach_names(unmatched, coaches)


# Streams ------------------------------------------------------------------


def stream_feedback(spark: SparkSession, d: str) -> DataFrame:
    state = fresh_location(spark, "feedback-stream")
    return feedback_stream.stream_feedback(spark, T.table_path(d, T.SUBMISSIONS), _coaches(spark, d), state)


def stream_coach_week_summaries(spark: SparkSession, d: str) -> DataFrame:
    state = fresh_location(spark, "summary-stream")
    return feedback_stream.stream_coach_week_summaries(spark, T.table_path(d, T.SUBMISSIONS), _coaches(spark, d), state)


def stream_low_rating_alerts(spark: SparkSession, d: str) -> DataFrame:
    return alerts.stream_low_rating_alerts(spark, T.table_path(d, T.SUBMISSIONS), fresh_location(spark, "alert-stream"))

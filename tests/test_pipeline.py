"""Whole-pipeline scenarios on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from formdigest.operators.feedback import weekly_feedback
from formdigest.operators.outbox import build_outbox, failed_coaches, run_totals
from formdigest.operators.pivot import DEFAULT_RULES, pivot_answers, rules_for
from formdigest.operators.render import feedback_cards, render_reports
from formdigest.operators.summaries import order_coaches, order_within_coach, report_context, sort_newest_first
from formdigest.sources.loading import unreadable_answer_documents

from .helpers import AS_OF, ROBIN, T0, coaches_df, document, entry, feedback_doc, submission, submissions_df

GEN = dt.datetime(2024, 1, 22, 7, 0, tzinfo=dt.timezone.utc)


def test_quarantine_reasons(spark):
    rows = [
        submission("1", None),
        submission("2", '{"1": {"name": "agency"'),
        submission("3", '{"1": {"name": "a", "name": "b"}}'),
        submission("4", '"text"'),
        submission("5", "{}"),
        submission("6", " [ ] "),
        submission("7", '{"1": {"name": "a"}} trailing'),
        submission("8", '[{"name": "a"}]'),
        submission("9", "{'1': 1}"),
    ]
    got = dict(unreadable_answer_documents(submissions_df(spark, rows)).select("id", "reason").collect())
    assert got == {
        "1": "null",
        "2": "invalid_json",
        "3": "duplicate_key",
        "4": "not_container",
        "5": "empty",
        "6": "empty",
        "7": "invalid_json",
        "9": "invalid_json",
    }


def test_no_matching_entries_gives_null_response(spark):
    df = submissions_df(spark, [submission("1", document([entry("header"), entry("email", "x@example.com")]))])
    rows = pivot_answers(df).collect()
    assert len(rows) == 1 and all(rows[0][c] is None for c in ("coach_name", "consent_raw", "rating"))


def test_questions_of_one_name_give_their_greatest_answer(spark):
    unnamed = [{"text": "Welcome", "type": "head"}, {"text": "Thanks", "type": "head"}]
    repeated = document([*unnamed, entry("name", "Ada King"), entry("name", "Bo Reed"), entry("name"), entry("agency", "North")])
    single = document([entry("name", 7, pretty="Seven"), entry("agency", {"b": 1, "a": "x"})])
    rows = submissions_df(spark, [submission("1", repeated), submission("2", single)])
    for rules in (rules_for("member_name", "customer_name"), DEFAULT_RULES):
        got = {r.submission_id: (r.member_name, r.customer_name) for r in pivot_answers(rows, rules).collect()}
        assert got == {"1": ("Bo Reed", "North"), "2": ("Seven", '{"a":"x","b":1}')}


def test_repeats_and_edits_merge_by_string_max(spark):
    rows = [
        submission("1", feedback_doc(consent="No", rating="9")),
        submission("1", feedback_doc(consent="Yes, with my name", rating="10/10"), updated_at=T0 + dt.timedelta(days=1)),
        submission("1", feedback_doc(consent="No", rating="9")),
    ]
    p = pivot_answers(submissions_df(spark, rows)).collect()
    assert len(p) == 1
    assert p[0]["consent_raw"] == "Yes, with my name" and p[0]["rating"] == 10


def test_weekly_feedback_rules(spark):
    rows = [
        submission("1", feedback_doc(coach="Robin Example")),
        submission("2", feedback_doc(coach="ROBIN EXAMPLE", consent="yes, anonymously")),
        submission("3", feedback_doc(coach=" Robin Example ")),
        submission("4", feedback_doc(coach="Unknown Coach")),
        submission("5", feedback_doc(consent=" Yes")),
        submission("6", feedback_doc(coach="Robin\tExample")),
        submission("7", feedback_doc(), created_at=dt.datetime(2024, 1, 22)),
        submission("8", feedback_doc(), created_at=dt.datetime(2024, 1, 14, 23, 59, 59, 999999)),
        submission("9", feedback_doc(), created_at=dt.datetime(2024, 1, 15)),
    ]
    subs = submissions_df(spark, rows)
    fb = weekly_feedback(subs, coaches_df(spark, ROBIN), as_of=AS_OF, week_offset=-1)
    got = {r["submission_id"]: r for r in fb.collect()}
    assert sorted(got) == ["1", "2", "3", "9"]
    assert got["2"]["share_anonymized"] is True and got["2"]["member_name"] is None
    assert got["1"]["member_name"] == "Ada K." and got["1"]["coach_email"] == "robin@example.com"
    assert got["3"]["coach_name"] == " Robin Example "
    only = weekly_feedback(subs, coaches_df(spark, ROBIN), as_of=AS_OF, week_offset=-1, coach_filter="robin example")
    assert sorted(r[0] for r in only.select("submission_id").collect()) == ["1", "2", "9"]


def test_duplicate_directory_name_doubles_cards(spark):
    subs = submissions_df(spark, [submission("1", feedback_doc())])
    coaches = coaches_df(spark, [("Robin Example", "a@example.com"), ("robin example ", "b@example.com")])
    ctx = report_context(weekly_feedback(subs, coaches, as_of=AS_OF), GEN).collect()
    assert len(ctx) == 1
    assert ctx[0]["total_responses"] == 2 and len(ctx[0]["feedback_rows"]) == 2
    assert ctx[0]["coach_email"] == "b@example.com"


def test_report_summary_and_order(spark):
    ratings = ["4", "4", "4", "5", "N/A"]
    rows = [submission(str(10 + i), feedback_doc(rating=r), created_at=T0 + dt.timedelta(hours=i)) for i, r in enumerate(ratings)]
    rows.append(submission("99", feedback_doc(rating="3"), created_at=T0 + dt.timedelta(hours=4)))
    fb = weekly_feedback(submissions_df(spark, rows), coaches_df(spark, ROBIN), as_of=AS_OF)
    ctx = report_context(fb, GEN).first()
    assert ctx["total_responses"] == 6 and ctx["avg_rating"] == 4.0
    assert ctx["week_label"] == "January 15, 2024" and ctx["generated_label"] == "2024-01-22 07:00 UTC"
    assert [r["submission_id"] for r in ctx["feedback_rows"]] == ["99", "14", "13", "12", "11", "10"]
    cards = {r["submission_id"]: r["card_position"] for r in order_within_coach(fb).collect()}
    assert cards == {"99": 1, "14": 2, "13": 3, "12": 4, "11": 5, "10": 6}
    pos = {r["submission_id"]: r["position"] for r in sort_newest_first(fb).collect()}
    assert pos == cards
    ratings4 = [submission(str(i), feedback_doc(rating=r)) for i, r in enumerate(["4", "4", "4", "5", "x"])]
    fb4 = weekly_feedback(submissions_df(spark, ratings4), coaches_df(spark, ROBIN), as_of=AS_OF)
    assert report_context(fb4, GEN).first()["avg_rating"] == 4.2


def test_positions_share_ties_and_cross_minutes(spark):
    base = dt.datetime(2024, 1, 16, 10, 0, 59)
    rows = [
        submission("a", feedback_doc(), created_at=base),
        submission("b", feedback_doc(), created_at=base),
        submission("c", feedback_doc(), created_at=base + dt.timedelta(seconds=1)),
        submission("d", feedback_doc(coach="Robin Example "), created_at=base - dt.timedelta(hours=30)),
    ]
    coaches = coaches_df(spark, [("Robin Example", "a@example.com"), ("Robin Example", "b@example.com")])
    fb = weekly_feedback(submissions_df(spark, rows), coaches, as_of=AS_OF)
    pos = sorted((r["submission_id"], r["position"]) for r in sort_newest_first(fb).collect())
    assert pos == [("a", 5), ("a", 5), ("b", 3), ("b", 3), ("c", 1), ("c", 1), ("d", 7), ("d", 7)]
    order = {r["coach_name"]: r["report_position"] for r in order_coaches(fb).collect()}
    assert order == {"Robin Example": 1, "Robin Example ": 2}


def test_rendering_escapes_user_text_once(spark):
    rows = [submission("1", feedback_doc(comment="<b>&</b>", agency="A & B", coach="Pat O'Example"))]
    coaches = coaches_df(spark, [("Pat O'Example", "pat@example.com")])
    fb = weekly_feedback(submissions_df(spark, rows), coaches, as_of=AS_OF)
    card = feedback_cards(fb).first()
    assert card["comment_label"] == "“<b>&</b>”" and "&lt;b&gt;&amp;&lt;/b&gt;" in card["card_html"]
    assert "A &amp; B" in card["card_html"] and "<b>&" not in card["card_html"]
    html = render_reports(fb, GEN).first()["html_body"]
    assert html.startswith("<!DOCTYPE html>") and "Hi, Pat!" in html and "Week of January 15, 2024" in html
    assert "Generated automatically on 2024-01-22 07:00 UTC" in html
    assert "Only feedback where members consented to share with their coach is included." in html


def test_anonymous_card_keeps_agency(spark):
    rows = [submission("1", feedback_doc(consent="Yes, anonymously", comment=""))]
    fb = weekly_feedback(submissions_df(spark, rows), coaches_df(spark, ROBIN), as_of=AS_OF)
    card = feedback_cards(fb).first()
    assert card["member_label"] == "Anonymous Member" and card["agency_suffix"] == " — North Station"
    assert card["comment_label"] == "No written comment provided."


def test_outbox_status_and_empty_week(spark):
    rows = [submission("1", feedback_doc(coach="Robin Example")), submission("2", feedback_doc(coach="Sam Example"))]
    coaches = coaches_df(spark, ROBIN + [("Sam Example", None)])
    fb = weekly_feedback(submissions_df(spark, rows), coaches, as_of=AS_OF)
    out = {r["coach_name"]: r for r in build_outbox(fb, GEN, "reports@example.com").collect()}
    assert out["Robin Example"]["status"] == "ready" and out["Robin Example"]["error"] is None
    assert out["Sam Example"]["status"] == "error" and out["Sam Example"]["to_header"] == "Sam Example <None>"
    assert out["Robin Example"]["from_header"] == "Coaching Team <reports@example.com>"
    assert [r["coach_name"] for r in failed_coaches(build_outbox(fb, GEN, "reports@example.com")).collect()] == ["Sam Example"]
    empty = weekly_feedback(submissions_df(spark, rows), coaches, as_of=dt.date(2020, 1, 6))
    assert build_outbox(empty, GEN, "reports@example.com").count() == 0
    assert tuple(run_totals(empty).first()) == (0, 0)
    assert tuple(run_totals(fb).first()) == (2, 2)


def test_header_with_line_break_is_an_error(spark):
    rows = [submission("1", feedback_doc(coach="Robin\nExample"))]
    coaches = coaches_df(spark, [("Robin\nExample", "robin@example.com")])
    fb = weekly_feedback(submissions_df(spark, rows), coaches, as_of=AS_OF)
    assert build_outbox(fb, GEN, "reports@example.com").first()["status"] == "error"


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from formdigest.sources.tables import read_coaches, read_submissions

    subs = read_submissions(spark, sf001)
    coaches = read_coaches(spark, sf001)
    a = weekly_feedback(subs, coaches, as_of=dt.date(2024, 12, 30)).collect()
    b = weekly_feedback(subs.repartition(13), coaches, as_of=dt.date(2024, 12, 30)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(r["consent_to_share"] for r in a)
    assert all(r["member_name"] is None for r in a if r["share_anonymized"])
    assert F is not None

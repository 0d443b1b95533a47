"""Outbox storage: replace a week, clear an empty week, keep other weeks, previews apart, restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formdigest.operators.feedback import weekly_feedback
from formdigest.operators.outbox import build_outbox, read_outbox, store_outbox
from formdigest.plans import runs

from .helpers import AS_OF, ROBIN, T0, coaches_df, feedback_doc, submission, submissions_df

GEN = dt.datetime(2024, 1, 22, 7, 0, tzinfo=dt.timezone.utc)
WEEK = dt.date(2024, 1, 15)
SENDER = runs.Sender("reports@example.com")


def _outbox(spark, rows, coaches=ROBIN, as_of=AS_OF, generated_at=GEN):
    fb = weekly_feedback(submissions_df(spark, rows), coaches_df(spark, coaches), as_of=as_of)
    return build_outbox(fb, generated_at, "reports@example.com")


def test_week_is_replaced_and_other_weeks_kept(spark, scratch_dir):
    week1 = [submission("1", feedback_doc(), created_at=T0)]
    week2 = [submission("2", feedback_doc(), created_at=T0 + dt.timedelta(days=7))]
    store_outbox(spark, _outbox(spark, week1), scratch_dir, [WEEK])
    store_outbox(spark, _outbox(spark, week2, as_of=AS_OF + dt.timedelta(days=7)), scratch_dir, [WEEK + dt.timedelta(days=7)])
    before = {r["week_start"]: r for r in read_outbox(spark, scratch_dir).collect()}
    assert len(before) == 2

    newer = _outbox(spark, week1, generated_at=GEN + dt.timedelta(hours=1))
    store_outbox(spark, newer, scratch_dir, [WEEK])
    store_outbox(spark, newer, scratch_dir, [WEEK])
    after = {r["week_start"]: r for r in read_outbox(spark, scratch_dir).collect()}
    assert len(after) == 2
    assert after[dt.datetime(2024, 1, 15)]["html_body"] != before[dt.datetime(2024, 1, 15)]["html_body"]
    assert after[dt.datetime(2024, 1, 22)] == before[dt.datetime(2024, 1, 22)]


def test_empty_week_clears_its_rows(spark, scratch_dir):
    rows = [submission("1", feedback_doc())]
    store_outbox(spark, _outbox(spark, rows), scratch_dir, [WEEK])
    assert read_outbox(spark, scratch_dir).count() == 1
    withdrawn = [submission("1", feedback_doc(consent="No"))]
    store_outbox(spark, _outbox(spark, withdrawn), scratch_dir, [WEEK])
    assert read_outbox(spark, scratch_dir).count() == 0


def test_preview_is_stored_apart_and_needs_arguments(spark, scratch_dir):
    rows = [submission("1", feedback_doc(coach="Robin Example")), submission("2", feedback_doc(coach="ROBIN EXAMPLE"))]
    subs, coaches = submissions_df(spark, rows), coaches_df(spark, ROBIN)
    prod, preview = scratch_dir + "/outbox", scratch_dir + "/preview"
    runs.weekly_report_run(spark, subs, coaches, prod, AS_OF, GEN, SENDER)
    res = runs.preview_report_run(spark, subs, coaches, preview, preview + "-production", AS_OF, "robin example", "me@example.com", GEN, SENDER, weeks_back=1)
    got = {r["coach_name"]: r for r in res.outbox.collect()}
    assert sorted(got) == ["ROBIN EXAMPLE", "Robin Example"]
    assert all(r["to_email"] == "me@example.com" and r["subject"].startswith("[TEST] Your Weekly") for r in got.values())
    assert got["Robin Example"]["to_header"] == "Robin Example <me@example.com>"
    assert read_outbox(spark, prod).where(F.col("to_email") == "me@example.com").count() == 0
    with pytest.raises(ValueError):
        runs.preview_report_run(spark, subs, coaches, preview, preview + "-production", AS_OF, None, "me@example.com", GEN, SENDER)
    with pytest.raises(ValueError):
        runs.preview_report_run(spark, subs, coaches, preview, preview + "-production", AS_OF, "robin", "", GEN, SENDER)


def test_backfill_replaces_range_only(spark, scratch_dir):
    rows = [submission(str(i), feedback_doc(), created_at=T0 + dt.timedelta(days=7 * i)) for i in range(4)]
    subs, coaches = submissions_df(spark, rows), coaches_df(spark, ROBIN)
    runs.backfill_report_weeks(spark, subs, coaches, scratch_dir, WEEK, WEEK + dt.timedelta(days=21), GEN, SENDER)
    assert read_outbox(spark, scratch_dir).count() == 4
    late = rows[:1] + [submission("9", feedback_doc(consent="No"), created_at=T0 + dt.timedelta(days=7))]
    runs.backfill_report_weeks(spark, submissions_df(spark, late), coaches, scratch_dir, WEEK + dt.timedelta(days=7), WEEK + dt.timedelta(days=7), GEN, SENDER)
    weeks = sorted(r[0].date() for r in read_outbox(spark, scratch_dir).select("week_start").collect())
    assert weeks == [WEEK, WEEK + dt.timedelta(days=14), WEEK + dt.timedelta(days=21)]

"""Plan shape: the week filter reaches the scan, no Python in the report path, few shuffles."""

import contextlib
import datetime as dt
import io
import re

from formdigest.operators.feedback import weekly_feedback
from formdigest.operators.outbox import build_outbox
from formdigest.sources.tables import read_coaches, read_submissions


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_week_range_is_pushed_to_parquet(spark, sf001):
    fb = weekly_feedback(read_submissions(spark, sf001), read_coaches(spark, sf001), as_of=dt.date(2024, 12, 30))
    plan = _plan(fb)
    assert "GreaterThanOrEqual(created_at,2024-12-23T00:00)" in plan
    assert "LessThan(created_at,2024-12-30T00:00)" in plan


def test_report_path_has_no_python_and_reads_four_columns(spark, sf001):
    fb = weekly_feedback(read_submissions(spark, sf001), read_coaches(spark, sf001), as_of=dt.date(2024, 12, 30))
    out = build_outbox(fb, dt.datetime(2024, 12, 30, 7), "reports@example.com")
    plan = _plan(out)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<id:string,form_id:bigint,created_at:timestamp_ntz,answers:string>" in plan


def test_documents_are_parsed_once_per_row(spark, sf001):
    fb = weekly_feedback(read_submissions(spark, sf001), read_coaches(spark, sf001), as_of=dt.date(2024, 12, 30))
    plan = fb._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_clean_load_parses_each_document_once(spark, sf001):
    from formdigest.sources.loading import clean_submissions

    plan = clean_submissions(read_submissions(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_clean_load_sorts_the_documents_once(spark, sf001):
    from formdigest.sources import loading

    rows = loading._time_ordered(loading.clean_submissions(read_submissions(spark, sf001)), "mark")
    plan = _plan(rows)
    assert len(re.findall(r"\(\d+\) Sort\b", plan)) == 1 and len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "Aggregate" not in plan


def test_questions_read_by_name_are_looked_up(spark, sf001):
    from formdigest.operators.pivot import pivot_answers, rules_for

    by_name = pivot_answers(read_submissions(spark, sf001), rules_for("coach_name", "comments", "consent_raw"))
    plan = by_name._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_position(") >= 3 and "StructField(text," not in plan


def test_full_history_pivot_stays_in_the_jvm(spark, sf001):
    from formdigest.operators.pivot import pivot_answers

    plan = _plan(pivot_answers(read_submissions(spark, sf001)))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Generate" not in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_report_aggregates_combine_before_the_shuffle(spark, sf001):
    fb = weekly_feedback(read_submissions(spark, sf001), read_coaches(spark, sf001), as_of=dt.date(2024, 12, 30))
    plan = _plan(build_outbox(fb, dt.datetime(2024, 12, 30, 7), "reports@example.com"))
    assert "partial_count" in plan and "partial_avg" in plan and "partial_collect_list" in plan
    assert "Window" not in plan

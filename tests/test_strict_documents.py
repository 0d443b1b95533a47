"""Only whole JSON documents are read, however deep, and all others are named."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formdigest.functions.text import like_pattern
from formdigest.operators.summaries import team_week_summaries
from formdigest.sources import loading

from .helpers import coaches_df, submission, submissions_df

# Deliberately damaged documents, made up for the test.
CASES = {
    '{"a":1}{"b":2}': "invalid_json", '{"a":1}}': "invalid_json", '{"a":1}]': "invalid_json", '{"a":1} x}': "invalid_json",
    "5 stars ok": "invalid_json", "true story": "invalid_json", '"abc" x': "invalid_json", "[]]": "invalid_json", "{}{}": "invalid_json",
    "[1],[1": "invalid_json", "NaN": "invalid_json", "": "invalid_json", '{"a":1,"a":2}': "duplicate_key", '"x"': "not_container", " {} ": "empty",
    ' [{"name":"x"}] \n': None, '{"a":' + "[" * 1200 + "]" * 1200 + "}": None, '[{"n":' + "9" * 1200 + "}]": None,
}


def test_reasons(spark):
    raw = submissions_df(spark, [submission(str(i), text) for i, text in enumerate(CASES)])
    got = {int(r["id"]): r["reason"] for r in loading.unreadable_answer_documents(raw).collect()}
    assert [got.get(i) for i in range(len(CASES))] == list(CASES.values())
    clean = {r["answers"] for r in loading.clean_submissions(raw).collect()}
    assert clean == {text for text, reason in CASES.items() if reason is None}


@pytest.mark.parametrize(("text", "pattern", "match"), [("a\\b", "a\\b", True), ("a\\b", "a%", True), ("ab", "a\\b", False), ("a%", "a\\%", False)])
def test_backslash_stands_for_itself(spark, text, pattern, match):
    assert spark.range(1).select(like_pattern(F.lit(text), pattern)).first()[0] is match


def test_teams_count_each_response_once(spark):
    coaches = coaches_df(spark, [("Robin", None), ("robin ", "r@example.com"), ("Robin", "r2@example.com"), ("Sam", "s@example.com")])
    coaches = coaches.withColumn("team", F.when(F.col("coach_id") == 3, "south").when(F.col("coach_id") < 3, "north"))
    week = dt.datetime(2024, 1, 15)
    rows = [("Robin", week, 4), ("ROBIN", week, 5), ("Sam", week, None), ("Nobody", week, 1)]
    responses = spark.createDataFrame(rows, "coach_name string, week_start timestamp_ntz, rating long")
    got = {r["team"]: (r["total_responses"], r["coaches"], r["avg_rating"]) for r in team_week_summaries(responses, coaches).collect()}
    assert got == {"north": (2, 1, 4.5), "south": (2, 1, 4.5), None: (1, 1, None)}

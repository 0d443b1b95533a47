"""Jobs against the plain-Python model of the report rules, on whole tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from formdigest.plans import catalog as C

from . import model as M


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_responses(spark, folder):
    want = Counter((*k, *r.values()) for k, r in M.responses(folder).items())
    assert _rows(C.pivot_answers_job(spark, folder), "submission_id", "created_at", "form_id", *M.FIELDS) == want


def test_weekly_feedback(spark, folder):
    want = Counter(row for row in M.feedback(folder) if M.week_of(row[1]) == M.MONDAY)
    assert want
    assert _rows(C.weekly_feedback(spark, folder), "submission_id", "created_at", "coach_name", "rating", "coach_email") == want


def test_summaries_of_all_weeks(spark, folder):
    ratings = defaultdict(list)
    for _, created, coach, rating, _ in M.feedback(folder):
        ratings[coach, M.week_of(created)].append(rating)
    got = {(r.coach_name, r.week_start.date()): (r.total_responses, r.avg_rating) for r in C.all_weeks_summaries(spark, folder).collect()}
    means = {k: [x for x in v if x is not None] for k, v in ratings.items()}
    assert got == {k: (len(v), round(sum(means[k]) / len(means[k]), 1) if means[k] else None) for k, v in ratings.items()}


def test_unmatched_coach_names(spark, folder):
    known = {M.key(c["coach_name"]) for c in M.table(folder, "coach_directory") if c["coach_name"] is not None}
    want = Counter(r["coach_name"] for _, r in M.reported(folder) if M.key(r["coach_name"]) not in known)
    assert {r.coach_name: r.responses for r in C.unmatched_coach_names(spark, folder).collect()} == want


def test_nested_rows_are_the_feedback_of_each_coach(spark, folder):
    want = Counter(coach for _, created, coach, _, _ in M.feedback(folder) if M.week_of(created) == M.MONDAY)
    got = C.nest_by_coach(spark, folder).collect()
    assert {r.coach_name: len(r.feedback_rows) for r in got} == want


def test_conditionals(spark, folder):
    kinds = {"ACTIVE": "live", "DELETED": "removed"}
    want = Counter(
        (
            r["id"], r["updated_at"] or r["created_at"], bool(r["updated_at"] and r["updated_at"] > r["created_at"]),
            r["ip"] or "unknown", kinds.get(r["status"], "other"),
        )
        for r in M.table(folder, "form_submissions")
    )
    assert _rows(C.conditionals(spark, folder), "id", "last_change", "edited", "ip_or_unknown", "status_kind") == want


def _at_midnight(day):
    return dt.datetime.combine(day, dt.time())


def test_missed_by_weekly_run(spark, folder):
    first_load, known = {}, {M.key(c["coach_name"]) for c in M.table(folder, "coach_directory") if c["coach_name"] is not None}
    for row in M.table(folder, "form_submissions"):
        for key in M.responses(folder, [row]):
            first_load[key] = min(row["loaded_at"], first_load.get(key, row["loaded_at"]))
    want = Counter()
    for key, r in M.reported(folder):
        week = _at_midnight(M.week_of(key[1]))
        run = week + dt.timedelta(days=7, hours=7)
        if M.key(r["coach_name"]) in known and first_load[key] >= run:
            want[(*key, week, r["coach_name"], first_load[key], run)] += 1
    columns = ("submission_id", "created_at", "form_id", "week_start", "coach_name", "first_loaded_at", "run_started_at")
    assert want and _rows(C.missed_by_weekly_run(spark, folder), *columns) == want


def test_duplicate_directory_names(spark, folder):
    listed = defaultdict(list)
    for coach in M.table(folder, "coach_directory"):
        if coach["coach_name"] is not None:
            listed[M.key(coach["coach_name"])].append(coach["coach_email"])
    want = Counter()
    for name, emails in listed.items():
        given = {e for e in emails if e is not None}
        if len(emails) > 1:
            want[name, len(emails), len(given), max(given, default=None)] += 1
    assert _rows(C.duplicate_directory_names(spark, folder), "coach_key", "records", "addresses", "greatest_email") == want


def test_form_field_coverage(spark, folder):
    questions = {(q["form_id"], q["qid"]): q for q in M.table(folder, "form_questions")}
    want = Counter({(form, field): 0 for form, _ in questions for field in M.FIELDS})
    for (form, _), q in questions.items():
        want.update((form, field) for field in M.fed_fields({"name": q["question_name"], "text": q["question_text"]}))
    assert {(r.form_id, r.field): r.matching_questions for r in C.form_field_coverage(spark, folder).collect()} == dict(want)


def _by_coach_and_week(folder):
    """Ratings and spellings of each coach identity's weekly feedback."""
    ratings, spellings = defaultdict(list), defaultdict(set)
    for _, created, coach, rating, _ in M.feedback(folder):
        key = M.key(coach), _at_midnight(M.week_of(created))
        ratings[key].append(rating)
        spellings[key].add(coach)
    return ratings, spellings


def _mean(ratings):
    given = [x for x in ratings if x is not None]
    return round(sum(given) / len(given), 1) if given else None


def test_summaries_by_normalized_coach(spark, folder):
    ratings, spellings = _by_coach_and_week(folder)
    week = _at_midnight(M.MONDAY)
    want = Counter((*k, len(spellings[k]), len(v), _mean(v)) for k, v in ratings.items() if k[1] == week)
    assert want and _rows(C.summaries_by_normalized_coach(spark, folder), "coach_key", "week_start", "spellings", "total_responses", "avg_rating") == want


def test_coach_rating_trend(spark, folder):
    ratings, _ = _by_coach_and_week(folder)
    got = {(r.coach_key, r.week_start): r for r in C.coach_rating_trend(spark, folder).collect()}
    assert set(got) == set(ratings)
    for (coach, week), row in got.items():
        before = max((w for c, w in ratings if c == coach and w < week), default=None)
        mean, earlier = _mean(ratings[coach, week]), _mean(ratings[coach, before]) if before else None
        assert (row.total_responses, row.avg_rating, row.previous_week_start, row.previous_avg_rating) == (len(ratings[coach, week]), mean, before, earlier)
        assert row.rating_change == (None if mean is None or earlier is None else pytest.approx(mean - earlier))


def test_consent_outcomes(spark, folder):
    want = Counter()
    for key, r in M.responses(folder).items():
        raw = (r["consent_raw"] or "").lower()
        outcome = "unanswered" if not raw.strip(" ") else "declined" if not raw.startswith("yes") else "anonymous" if "anonym" in raw else "named"
        want[_at_midnight(M.week_of(key[1])), outcome] += 1
    assert {(r.week_start, r.outcome): r.responses for r in C.consent_outcomes(spark, folder).collect()} == want


def test_questions_and_the_fields_they_feed(spark, folder):
    entries = [e if isinstance(e, dict) else {} for row in M.table(folder, "form_submissions") for e in M.entries(row["answers"])]
    names = {r.question_name: r.matched_field for r in C.match_question_name(spark, folder).collect()}
    assert names == {name: M.NAMED.get(name, "rating" if name in ("myCoach", "typeA7") else None) for name in {e.get("name") for e in entries}}
    texts = {r.question_text: (r.testimonial, r.rating) for r in C.match_question_text(spark, folder).collect()}
    fed = {text: M.fed_fields({"text": text}) for text in {e.get("text") for e in entries}}
    assert texts == {text: ("testimonial_consent_raw" in fields, "rating" in fields) for text, fields in fed.items()}

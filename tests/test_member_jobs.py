"""Corrections, sessions, testimonials, reminders and suggestions against plain-Python models of their rules."""

import datetime as dt
import math
import unicodedata
from collections import Counter, defaultdict

import pytest

from formdigest.operators import suggestions
from formdigest.plans import catalog as C
from formdigest.plans import members
from formdigest.sources.tables import COACHES_SCHEMA, SESSIONS_SCHEMA

from . import model as M
from .helpers import T0, coaches_df, feedback_doc, submission, submissions_df

DAY = dt.timedelta(days=1)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _midnight(day):
    return dt.datetime.combine(day, dt.time())


def _consents(response, field="consent_raw"):
    return (response[field] or "").lower().startswith("yes")


def _anonymous(response):
    return _consents(response) and "anonym" in response["consent_raw"].lower()


def _coach_of(folder):
    return {c["coach_id"]: M.key(c["coach_name"]) for c in M.table(folder, "coach_directory") if c["coach_name"] is not None}


def _reports(folder, rows):
    """Each report's rows as a multiset, by coach spelling and week."""
    records = Counter(_coach_of(folder).values())
    reports = defaultdict(Counter)
    for (_, created, _), r in M.responses(folder, rows).items():
        if _consents(r) and r["coach_name"] is not None and records[M.key(r["coach_name"])]:
            words = (r["member_name"] or "").split(" ")
            name = None if _anonymous(r) or r["member_name"] is None else f"{words[0]} {words[-1][:1]}."
            shown = (name, _anonymous(r), r["customer_name"], r["rating"], r["comments"], created)
            reports[r["coach_name"], _midnight(M.week_of(created))][shown] += records[M.key(r["coach_name"])]
    return reports


def _mean(rows):
    ratings = [row[3] for row in rows.elements() if row[3] is not None]
    return round(sum(ratings) / len(ratings), 1) if ratings else None


def test_report_corrections(spark, folder):
    rows = M.table(folder, "form_submissions")
    in_time = [r for r in rows if r["loaded_at"] < _midnight(M.week_of(r["created_at"])) + 7 * DAY + dt.timedelta(hours=7)]
    then, now = _reports(folder, in_time), _reports(folder, rows)
    want = {}
    for report in {*then, *now}:
        old, new = then[report], now[report]
        if old != new:
            change = "new" if not old else "gone" if not new else "changed"
            want[report] = (change, old.total(), new.total(), _mean(old), _mean(new))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in C.report_corrections(spark, folder).collect()} == want
    assert {w[0] for w in want.values()} >= {"new", "changed"}


def test_anonymity_exposure(spark, folder):
    coach_of, held = _coach_of(folder), defaultdict(list)
    for s in M.table(folder, "sessions"):
        held[coach_of.get(s["coach_id"])].append((s["session_at"], s["member_id"]))
    known, want = set(coach_of.values()), {}
    for key, r in M.responses(folder).items():
        if _anonymous(r) and r["coach_name"] is not None and M.key(r["coach_name"]) in known:
            coach = M.key(r["coach_name"])
            want[key] = (coach, len({m for at, m in held[coach] if key[1] - 10 * DAY <= at <= key[1]}))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in C.anonymity_exposure(spark, folder).collect()} == want
    assert 0 in {n for _, n in want.values()}


def test_exposure_counts_both_ends_and_each_member_once(spark):
    coaches = spark.createDataFrame([(1, "Robin", None, None, True, T0), (2, " robin", None, None, False, T0)], COACHES_SCHEMA)
    step = dt.timedelta(microseconds=1)
    times = [(1, T0 - 10 * DAY), (2, T0 - 10 * DAY - step), (3, T0), (4, T0 + step), (5, T0 - 25 * DAY), (5, T0 - 15 * DAY), (5, T0 - 5 * DAY), (5, T0 - DAY)]
    sessions = spark.createDataFrame([(i, 1 + i % 2, m, None, at, None) for i, (m, at) in enumerate(times)], SESSIONS_SCHEMA)
    given = submissions_df(spark, [submission("1", feedback_doc(coach="ROBIN ", consent="Yes, anonymously"))])
    responses = C.pivot_answers(given)
    for days, members_seen in ((10, 3), (1, 2), (365, 4)):
        row = C.SE.anonymity_exposure(responses, sessions, coaches, days).first()
        assert (row.coach_key, row.candidate_members) == ("robin", members_seen)


def test_coach_response_rates(spark, folder):
    consented = {k[0] for k, r in M.responses(folder).items() if _consents(r)}
    coach_of, counts = _coach_of(folder), defaultdict(lambda: [0, 0])
    for s in M.table(folder, "sessions"):
        if s["coach_id"] in coach_of:
            count = counts[coach_of[s["coach_id"]], _midnight(M.week_of(s["session_at"]))]
            count[0] += 1
            count[1] += s["feedback_id"] in consented
    got = {tuple(r)[:2]: tuple(r)[2:] for r in C.coach_response_rates(spark, folder).collect()}
    assert got == {k: (n, c, c / n) for k, (n, c) in counts.items()}


def test_feedback_delays(spark, folder):
    sent = {}
    for s in M.table(folder, "form_submissions"):
        sent[s["id"]] = min(s["created_at"], sent.get(s["id"], s["created_at"]))
    teams = {c["coach_id"]: c["team"] for c in M.table(folder, "coach_directory")}
    delays = defaultdict(list)
    for s in M.table(folder, "sessions"):
        if s["feedback_id"] in sent:
            hours = (sent[s["feedback_id"]] - s["session_at"]) / dt.timedelta(hours=1)
            delays[teams.get(s["coach_id"]), _midnight(M.week_of(s["session_at"]))].append(hours)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in C.feedback_delays(spark, folder).collect()}
    assert set(got) == set(delays)
    for (team, week), (answered, median, p90) in got.items():
        covered = [h for back in range(4) for h in delays.get((team, week - 7 * back * DAY), [])]
        assert answered == len(covered)
        for share, value in ((0.5, median), (0.9, p90)):
            assert sum(h < value - 1e-6 for h in covered) <= (share + 0.01) * answered
            assert sum(h <= value + 1e-6 for h in covered) >= (share - 0.01) * answered


def test_testimonials(spark, folder):
    want = {
        (*k, r["customer_name"], r["coach_name"], r["rating"], r["comments"])
        for k, r in M.responses(folder).items()
        if _consents(r) and _consents(r, "testimonial_consent_raw") and (r["comments"] or "").strip(" \t\r\n")
    }
    assert want and {tuple(r) for r in C.testimonial_library(spark, folder).collect()} == want


def test_withdrawn_testimonials_go(spark, scratch_dir):
    agreed = feedback_doc().replace('"No"', '"yes"')
    rows = [submission("1", agreed), submission("2", agreed)]
    assert members.refresh_testimonials(spark, submissions_df(spark, rows), scratch_dir).count() == 2
    left = members.refresh_testimonials(spark, submissions_df(spark, [rows[0], submission("2", feedback_doc())]), scratch_dir)
    assert [r.submission_id for r in left.collect()] == ["1"]
    assert members.refresh_testimonials(spark, submissions_df(spark, []), scratch_dir).count() == 0


def test_reminders(spark, folder):
    names = {c["coach_id"]: c["coach_name"] for c in M.table(folder, "coach_directory")}
    want = set()
    for s in M.table(folder, "sessions"):
        if M.week_of(s["session_at"]) == M.MONDAY and s["feedback_id"] is None:
            to = s["member_email"]
            status = "error" if to is None or "@" not in to or "\r" in to or "\n" in to else "ready"
            want.add((_midnight(M.MONDAY), s["session_id"], s["member_id"], s["session_at"], names.get(s["coach_id"]), to, status))
    assert {tuple(r) for r in C.feedback_reminder_run(spark, folder).collect()} == want
    assert want


def test_an_answered_week_clears_its_reminders_only(spark, scratch_dir):
    coaches = coaches_df(spark, [("Robin", None)])
    weeks = [T0, T0 + 7 * DAY]

    def run(as_of, answered):
        rows = [(i, 1, i, "a@b", at, "x" if answered else None) for i, at in enumerate(weeks)]
        return members.feedback_reminder_run(spark, spark.createDataFrame(rows, SESSIONS_SCHEMA), coaches, scratch_dir, as_of)

    for at in weeks:
        assert run((at + 7 * DAY).date(), answered=False).count() == 1
    assert run((T0 + 7 * DAY).date(), answered=True).count() == 0
    assert [r.session_at for r in members.read_reminders(spark, scratch_dir).collect()] == [weeks[1]]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _suggested(unmatched, names):
    keys = {M.key(name) for name in names if name is not None}
    return {(w, k, _distance(M.key(w), k), n) for w, n in unmatched.items() for k in keys if _distance(M.key(w), k) <= 2}


def test_suggested_names(spark, folder):
    unmatched = {r.coach_name: r.responses for r in C.unmatched_coach_names(spark, folder).collect()}
    want = _suggested(unmatched, [c["coach_name"] for c in M.table(folder, "coach_directory")])
    assert want and {tuple(r) for r in C.suggest_coach_names(spark, folder).collect()} == want


def test_suggestions_for_short_and_repetitive_names(spark):
    names = ["", "a", "ab", "ba", "aaa", "aaaaaa", "ababab", "bababa", "Éva 😀", "eva 😀", "\ta b", "abcdefghij", "bcdefghijk", None]
    written = {name: i for i, name in enumerate(["", " B ", "aab", "aaaaaaaa", "abababab", "éva", "😀", "acdefghi", "bcdefghij"])}
    unmatched = spark.createDataFrame(list(written.items()), "coach_name string, responses long")
    got = suggestions.suggest_coach_names(unmatched, coaches_df(spark, [(name, None) for name in names]))
    assert sorted(tuple(r) for r in got.collect()) == sorted(_suggested(written, names))


def _links(folder):
    """Closest pairs first, one at a time."""
    sessions, coach_of = M.table(folder, "sessions"), _coach_of(folder)
    rows = M.table(folder, "form_submissions")
    sent, linked = {r["id"] for r in rows}, {s["feedback_id"] for s in sessions}
    addresses = defaultdict(list)
    for row in rows:
        for entry in M.entries(row["answers"]):
            if isinstance(entry, dict) and entry.get("name") == "email" and M.shown(entry) is not None:
                addresses[row["id"], row["created_at"], str(row["form_id"])].append(M.shown(entry))
    free = defaultdict(list)
    for s in sessions:
        if s["feedback_id"] not in sent and "@" in (s["member_email"] or "") and s["coach_id"] in coach_of:
            free[M.key(s["member_email"]), coach_of[s["coach_id"]]].append(s)
    pairs = []
    for key, r in M.responses(folder).items():
        if _consents(r) and not _anonymous(r) and key[0] not in linked and addresses[key] and r["coach_name"] is not None:
            for s in free[M.key(max(addresses[key])), M.key(r["coach_name"])]:
                if dt.timedelta() <= key[1] - s["session_at"] <= 10 * DAY:
                    pairs.append((key[1] - s["session_at"], s["session_id"], key[0], key[2], key[1], s["member_id"]))
    used, found = set(), set()
    for _, session, submitted, form, created, member in sorted(pairs):
        if session not in used and (submitted, created, form) not in used:
            used |= {session, (submitted, created, form)}
            found.add((session, member, submitted, created, form))
    return found


def test_links(spark, folder):
    want = _links(folder)
    assert want and {tuple(r) for r in C.link_feedback_to_sessions(spark, folder).collect()} == want


def test_links_take_the_closest_pair_first(spark):
    columns = "session_id long, member_id long, submission_id string, created_at timestamp_ntz, form_id string, apart long"
    # A chain in which every link depends on the one before, and ties.
    chain = [(i, 1, str(i + step), T0, "1", 2 * i + step) for i in range(8) for step in (0, 1)] + [(20, 1, "x", T0, "1", 5), (19, 1, "x", T0, "1", 5)]
    links = C.links.closest_links(spark.createDataFrame(chain, columns)).collect()
    assert {(r.session_id, r.submission_id) for r in links} == {*((i, str(i)) for i in range(8)), (19, "x")}
    assert C.links.closest_links(spark.createDataFrame([], columns)).count() == 0


def _band(rating):
    return "unrated" if rating is None else "positive" if rating >= 4 else "neutral" if rating == 3 else "negative"


def test_withdrawn_consent(spark, folder):
    latest = {}
    for row in M.table(folder, "form_submissions"):
        for key, r in M.responses(folder, [row]).items():
            strictness = 2 if not _consents(r) else int(_anonymous(r))
            latest[key] = max(latest.get(key, (dt.datetime.min, 0)), (row["updated_at"] or row["created_at"], strictness))
    known, want = set(_coach_of(folder).values()), {}
    for key, r in M.responses(folder).items():
        if _consents(r) and r["coach_name"] is not None and M.key(r["coach_name"]) in known:
            change = "refused" if latest[key][1] == 2 else "anonymous" if latest[key][1] > _anonymous(r) else None
            if change:
                want[key] = (_midnight(M.week_of(key[1])), r["coach_name"], change)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in C.withdrawn_consent(spark, folder).collect()} == want


def test_return_after_feedback(spark, folder):
    ratings = defaultdict(list)
    for (submitted, _, _), r in M.responses(folder).items():
        if _consents(r):
            ratings[submitted].append(r["rating"])
    sessions, visits, counts = M.table(folder, "sessions"), defaultdict(list), defaultdict(lambda: [0, 0])
    for s in sessions:
        visits[s["member_id"]].append(s["session_at"])
    last = max(s["session_at"] for s in sessions)
    for s in sessions:
        at = s["session_at"]
        if at <= last - 28 * DAY:
            given = ratings.get(s["feedback_id"])
            band = _band(max((r for r in given if r is not None), default=None)) if given else "none"
            count = counts[_midnight(M.week_of(at)), band]
            count[0] += 1
            count[1] += any(at < other <= at + 28 * DAY for other in visits[s["member_id"]])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in C.return_after_feedback(spark, folder).collect()}
    assert got == {k: (n, back, back / n) for k, (n, back) in counts.items()}


def test_low_rating_words(spark, folder):
    counts, totals = defaultdict(Counter), Counter()
    for r in M.responses(folder).values():
        comment, band = (r["comments"] or "").lower(), _band(r["rating"])
        found = set("".join(c if unicodedata.category(c)[0] in "LM" else " " for c in comment).split())
        if _consents(r) and found and band in ("negative", "positive"):
            totals[band] += 1
            for word in found:
                counts[word][band] += 1
    got = {r.word: (r.negative, r.positive, r.log_odds) for r in C.low_rating_words(spark, folder).collect()}
    assert set(got) == set(counts)
    for word, (negative, positive, odds) in got.items():
        assert (negative, positive) == (counts[word]["negative"], counts[word]["positive"])
        low, high = ((n + 0.5) / (totals[b] - n + 0.5) for b, n in (("negative", negative), ("positive", positive)))
        assert odds == pytest.approx(math.log(low) - math.log(high))

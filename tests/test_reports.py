"""Report jobs against a plain-Python computation over the same feedback rows.

The feedback relation is collected (it is small in the fixtures) and grouped,
counted, averaged and ordered in Python; the Spark jobs must agree exactly.
"""

import html
from collections import defaultdict

import pytest

from formdigest.plans import catalog as C


def _groups(spark, d):
    groups = defaultdict(list)
    for r in C.weekly_feedback(spark, d).collect():
        groups[(r["coach_name"], r["week_start"])].append(r)
    return groups


def _newest_first(rows):
    return sorted(rows, key=lambda r: (r["created_at"], r["submission_id"]), reverse=True)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_report_context_matches_python(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    groups = _groups(spark, d)
    ctx = {(r["coach_name"], r["week_start"]): r for r in C.report_context(spark, d).collect()}
    assert set(ctx) == set(groups)
    for key, rows in groups.items():
        got = ctx[key]
        assert got["total_responses"] == len(rows)
        ratings = [r["rating"] for r in rows if r["rating"] is not None]
        assert got["avg_rating"] == (round(sum(ratings) / len(ratings), 1) if ratings else None)
        newest = max(rows, key=lambda r: (r["created_at"], r["submission_id"], r["coach_email"] or ""))
        assert got["coach_email"] == newest["coach_email"]
        want = [(r["submission_id"], r["created_at"], r["member_name"], r["rating"]) for r in _newest_first(rows)]
        have = [(f["submission_id"], f["created_at"], f["member_name"], f["rating"]) for f in got["feedback_rows"]]
        assert sorted(have) == sorted(want)
        assert [h[:2] for h in have] == [w[:2] for w in want]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rendered_report_holds_every_card_in_order(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    cards = defaultdict(list)
    for r in C.feedback_cards(spark, d).collect():
        cards[(r["coach_name"], r["week_start"])].append(r)
    positions = {
        (r["coach_name"], r["week_start"], r["submission_id"]): r["card_position"] for r in C.order_within_coach(spark, d).collect()
    }
    reports = C.render_reports(spark, d).collect()
    assert len(reports) == len(cards)
    for rep in reports:
        key = (rep["coach_name"], rep["week_start"])
        body = rep["html_body"]
        ordered = sorted(cards[key], key=lambda c: positions[key + (c["submission_id"],)])
        at = 0
        for card in ordered:
            found = body.find(card["card_html"], at)
            assert found >= 0, card["submission_id"]
            at = found + len(card["card_html"])
        greeting = (rep["coach_name"] or "").split()
        assert "Hi, " + html.escape(greeting[0] if greeting else "", quote=True).replace("&quot;", "&#34;").replace("&#x27;", "&#39;") + "!" in body
        assert "Only feedback where members consented to share with their coach is included." in body


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_outbox_has_one_message_per_report(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    reports = {(r["coach_name"], r["week_start"]): r["html_body"] for r in C.render_reports(spark, d).collect()}
    ctx = {(r["coach_name"], r["week_start"]): r for r in C.report_context(spark, d).collect()}
    messages = C.build_outbox(spark, d).collect()
    assert len(messages) == len(reports)
    for m in messages:
        key = (m["coach_name"], m["week_start"])
        assert m["html_body"] == reports[key]
        assert m["to_email"] == ctx[key]["coach_email"]
        assert (m["status"] == "ready") == (m["error"] is None)

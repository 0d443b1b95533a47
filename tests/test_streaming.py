"""The streamed feedback relation equals the batch one, whatever the arrival order."""

import shutil
from pathlib import Path

from formdigest.operators.feedback import weekly_feedback
from formdigest.operators.pivot import pivot_answers
from formdigest.sources.tables import read_coaches, read_submissions
from formdigest.streaming import alerts

from . import model as M
from .helpers import feedback_doc, submission, submissions_df


def test_each_alert_is_written_once_across_restarts(spark, odd, scratch_dir):
    want = {}
    for row in M.table(odd, "form_submissions"):
        for key, r in M.responses(odd, [row]).items():
            if (r["consent_raw"] or "").lower().startswith("yes") and r["rating"] is not None and r["rating"] < 3:
                want.setdefault(key, set()).add((r["coach_name"], r["rating"]))
    subs = read_submissions(spark, odd)
    subs.repartition(4, "loaded_at").write.parquet(scratch_dir + "/all")
    files = sorted(Path(scratch_dir, "all").glob("part-*.parquet"))
    incoming, state = Path(scratch_dir, "incoming"), scratch_dir + "/state"
    incoming.mkdir()
    for arrived in (files[:2], files[2:], []):
        for file in arrived:
            shutil.copy(file, incoming)
        found = alerts.stream_low_rating_alerts(spark, str(incoming), state, files_per_trigger=1).collect()
    assert want and len(found) == len(want)
    assert all((r.coach_name, r.rating) in want[r.submission_id, r.created_at, r.form_id] for r in found)
    assert {r.week_start.date() for r in found} == {M.week_of(created) for _, created, _ in want}


def test_alerts_parse_each_document_once(spark, scratch_dir):
    # Made-up feedback: one alert from two loads of id 1; the others are unreadable, refused, better rated or without a rating.
    low = feedback_doc(rating="1 - Disagree")
    rows = [
        submission("1", low), submission("1", low), submission(None, low), submission("2", None), submission("3", "{broken"), submission("4", "{}"),
        submission("5", feedback_doc(rating="1", consent="No")), submission("6", feedback_doc(rating="5")), submission("7", feedback_doc(rating="none")),
    ]
    submissions_df(spark, rows).write.parquet(scratch_dir)
    found = alerts.low_rating_alerts(spark.read.parquet(scratch_dir))
    assert found.columns == alerts.ALERTS_SCHEMA.names
    assert sorted(((r.submission_id, r.coach_name, r.rating) for r in found.collect()), key=str) == [("1", "Robin Example", 1), (None, "Robin Example", 1)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1

"""Builders for small made-up submission tables used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from formdigest.sources.tables import COACHES_SCHEMA, SUBMISSIONS_SCHEMA

T0 = dt.datetime(2024, 1, 16, 10, 0)
AS_OF = dt.date(2024, 1, 22)


def entry(name, answer=None, text=None, pretty=None, qtype="text"):
    e = {"name": name, "text": text if text is not None else name, "type": qtype}
    if answer is not None:
        e["answer"] = answer
    if pretty is not None:
        e["prettyFormat"] = pretty
    return e


def document(entries, as_array=False) -> str:
    if as_array:
        return json.dumps(entries)
    return json.dumps({str(i + 1): e for i, e in enumerate(entries)})


def feedback_doc(coach="Robin Example", member="Ada King", consent="Yes, with my name", rating="5 - Agree",
                 comment="Helpful session", agency="North Station", as_array=False) -> str:
    # Made-up member feedback for the tests.
    entries = [
        entry("agency", agency),
        entry("selectCoach", coach),
        entry("name", member),
        entry("commentsquestions", comment),
        entry("yourFeedback", consent),
        entry("q6", "No", text="I consent to use my testimonial"),
        entry("myCoach", rating, text="My coach cares"),
    ]
    return document(entries, as_array)


def submission(id_, answers, created_at=T0, form_id=1, loaded_at=None, updated_at=None, status="ACTIVE"):
    return (id_, form_id, created_at, updated_at, status, None, answers, loaded_at or created_at + dt.timedelta(minutes=5))


def submissions_df(spark, rows):
    return spark.createDataFrame(rows, SUBMISSIONS_SCHEMA)


def coaches_df(spark, rows):
    """rows: (coach_name, coach_email) pairs, ids assigned in order."""
    full = [(i + 1, n, e, None, True, T0) for i, (n, e) in enumerate(rows)]
    return spark.createDataFrame(full, COACHES_SCHEMA)


ROBIN = [("Robin Example", "robin@example.com")]

"""The report rules in plain Python over the raw tables, as an independent check of the jobs.

Documents are read with Python's JSON parser and merged, filtered and joined
with dictionaries and loops, one submission at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

NAMED = {"agency": "customer_name", "selectCoach": "coach_name", "name": "member_name", "commentsquestions": "comments", "yourFeedback": "consent_raw"}
FIELDS = [*NAMED.values(), "testimonial_consent_raw", "rating"]
MONDAY = dt.date(2024, 12, 23)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def entries(text: str | None) -> list:
    """The entries of a readable document; none for any other text."""
    repeated = []

    def members(pairs):
        repeated.extend([True] * (len(dict(pairs)) != len(pairs)))
        return dict(pairs)

    try:
        document = json.loads(text or "", object_pairs_hook=members)
    except ValueError:
        return []
    if repeated or not isinstance(document, (dict, list)):
        return []
    return list(document.values()) if isinstance(document, dict) else document


def shown(entry: dict) -> str | None:
    value = entry.get("prettyFormat")
    value = entry.get("answer") if value is None else value
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def fed_fields(entry: dict) -> set[str]:
    name, wording = entry.get("name"), (entry.get("text") or "").lower()
    fields = {NAMED[name]} if name in NAMED else set()
    if "consent to use my testimonial" in wording:
        fields.add("testimonial_consent_raw")
    if name in ("myCoach", "typeA7") or "my coach cares" in wording:
        fields.add("rating")
    return fields


def responses(folder: str, rows: list[dict] | None = None) -> dict[tuple, dict]:
    """Each merged response by (id, created_at, form_id), with its greatest answer per field.

    ``rows`` can stand for the folder's submissions.
    """
    merged: dict[tuple, dict] = {}
    for row in table(folder, "form_submissions") if rows is None else rows:
        found = entries(row["answers"])
        if not found:
            continue
        response = merged.setdefault((row["id"], row["created_at"], str(row["form_id"])), dict.fromkeys(FIELDS))
        for entry in (e for e in found if isinstance(e, dict)):
            answer = shown(entry)
            for field in fed_fields(entry) if answer is not None else ():
                value = answer
                if field == "rating":
                    digits = re.match("[0-9]+", answer)
                    value = int(digits[0]) if digits and int(digits[0]) < 2**63 else None
                if value is not None and (response[field] is None or value > response[field]):
                    response[field] = value
    return merged


def key(name: str) -> str:
    return name.strip(" ").lower()


def week_of(time: dt.datetime) -> dt.date:
    return time.date() - dt.timedelta(days=time.weekday())


def reported(folder: str) -> list[tuple[tuple, dict]]:
    """Responses that consent to sharing and name a coach."""
    return [(k, r) for k, r in responses(folder).items() if (r["consent_raw"] or "").lower().startswith("yes") and r["coach_name"] is not None]


def feedback(folder: str) -> list[tuple]:
    """(submission, created_at, coach as submitted, rating, address): one per matching directory record."""
    addresses = defaultdict(list)
    for coach in table(folder, "coach_directory"):
        if coach["coach_name"] is not None:
            addresses[key(coach["coach_name"])].append(coach["coach_email"])
    return [(k[0], k[1], r["coach_name"], r["rating"], email) for k, r in reported(folder) for email in addresses[key(r["coach_name"])]]

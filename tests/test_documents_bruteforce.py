"""Document jobs against Python's strict JSON parser over the raw table."""

import json

import pyarrow.parquet as pq
import pytest

from formdigest.plans import catalog as C


class _Repeated(Exception):
    pass


def _no_repeats(pairs):
    names = [k for k, _ in pairs]
    if len(set(names)) != len(names):
        raise _Repeated()
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def _reason(text):
    if text is None:
        return "null"
    try:
        doc = json.loads(text, object_pairs_hook=_no_repeats, parse_constant=_no_constants)
    except _Repeated:
        return "duplicate_key"
    except ValueError:
        return "invalid_json"
    if not isinstance(doc, (dict, list)):
        return "not_container"
    if len(doc) == 0:
        return "empty"
    return None


def _raw(data_root, dataset):
    return pq.read_table(f"{data_root}/{dataset}/form_submissions.parquet", columns=["id", "answers"]).to_pylist()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quarantine_reasons_match_python(spark, data_root, dataset):
    want = sorted((r["id"], _reason(r["answers"])) for r in _raw(data_root, dataset) if _reason(r["answers"]))
    got = sorted((r["id"], r["reason"]) for r in C.unreadable_answer_documents(spark, f"{data_root}/{dataset}").collect())
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_object_answers_are_compact_sorted_json(spark, data_root, dataset):
    want = []
    for r in _raw(data_root, dataset):
        if _reason(r["answers"]) is not None:
            continue
        doc = json.loads(r["answers"])
        entries = doc.items() if isinstance(doc, dict) else ((str(i), e) for i, e in enumerate(doc))
        for key, e in entries:
            answer = e.get("answer") if isinstance(e, dict) else None
            if isinstance(answer, (dict, list)):
                want.append((r["id"], key, json.dumps(answer, separators=(",", ":"), sort_keys=True, ensure_ascii=False)))
    got = [(r["submission_id"], r["entry_key"], r["answer_json"]) for r in C.object_to_json(spark, f"{data_root}/{dataset}").collect()]
    assert sorted(got) == sorted(want)

"""Adjusted coach ratings against a dense least-squares solution."""

import numpy as np
import pytest

from formdigest.operators.ratings import adjusted_coach_ratings
from formdigest.plans import catalog as C

from . import model as M
from .helpers import coaches_df

RESPONSES = "coach_name string, customer_name string, consent_raw string, rating long"


def _solved(rated, penalty=1.0):
    """{coach: (ratings, mean, adjusted)} of (coach, agency, rating) rows, from the normal equations."""
    coaches, agencies = (sorted({r[i] for r in rated}) for i in (0, 1))
    design = np.zeros((len(rated), 1 + len(coaches) + len(agencies)))
    for row, (coach, agency, _) in zip(design, rated):
        row[[0, 1 + coaches.index(coach), 1 + len(coaches) + agencies.index(agency)]] = 1
    held = np.diag([0.0] + [penalty] * (design.shape[1] - 1))
    fit = np.linalg.solve(design.T @ design + held, design.T @ np.array([r[2] for r in rated], float))
    given = {c: [r[2] for r in rated if r[0] == c] for c in coaches}
    return {c: (len(given[c]), np.mean(given[c]), fit[0] + fit[1 + i]) for i, c in enumerate(coaches)}


def _assert_fits(rows, want):
    assert {r.coach_key: r.ratings for r in rows} == {c: w[0] for c, w in want.items()} and len(rows) == len(want)
    for r in rows:
        assert (r.mean_rating, r.adjusted_rating) == pytest.approx(want[r.coach_key][1:], abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratings_equal_the_dense_solution(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    known = {M.key(c["coach_name"]) for c in M.table(folder, "coach_directory") if c["coach_name"] is not None}
    rated = [(M.key(r["coach_name"]), M.key(r["customer_name"] or ""), r["rating"]) for _, r in M.reported(folder)]
    rated = [r for r in rated if r[0] in known and r[2] is not None and 1 <= r[2] <= 5]
    _assert_fits(C.adjusted_coach_ratings(spark, folder).collect(), _solved(rated))


def test_separate_and_single_agencies(spark):
    coaches = coaches_df(spark, [(name, None) for name in ("Ann", "ann ", "Bo", "Cy", "Di")])
    rows = [("ANN", "x", 5), (" ann", "X ", 4), ("Bo", "x", 2), ("Bo", None, 3), ("Cy", "", 1), ("Di", "alone", 5), ("Di", "alone", 5)]
    ignored = [("Eve", "x", "Yes", 1), ("Ann", "x", "No", 1), ("Ann", "x", "Yes", 6), ("Ann", "x", "Yes", None), (None, "x", "Yes", 3)]
    responses = spark.createDataFrame([(c, a, "Yes", r) for c, a, r in rows] + ignored, RESPONSES)
    rated = [(M.key(c), M.key(a or ""), r) for c, a, r in rows]
    for penalty in (1.0, 0.01, 50.0):
        _assert_fits(adjusted_coach_ratings(responses, coaches, penalty).collect(), _solved(rated, penalty))
    _assert_fits(adjusted_coach_ratings(responses.where("rating = 2"), coaches).collect(), {"bo": (1, 2, 2)})
    assert adjusted_coach_ratings(responses.limit(0), coaches).collect() == []
    with pytest.raises(ValueError):
        adjusted_coach_ratings(responses, coaches, 0)

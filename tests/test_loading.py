"""Clean loads and incremental loads by loaded_at marks."""

import datetime as dt

from formdigest.sources import loading

from .helpers import T0, feedback_doc, submission, submissions_df


def _rows():
    later = T0 + dt.timedelta(days=20)
    return [
        submission("1", feedback_doc(), loaded_at=T0 + dt.timedelta(hours=1)),
        submission("1", feedback_doc(), loaded_at=T0 + dt.timedelta(days=3)),
        submission("1", feedback_doc(consent="No"), loaded_at=later, updated_at=later),
        submission("2", "{}", loaded_at=T0 + dt.timedelta(hours=2)),
        submission("3", feedback_doc(coach="Sam"), loaded_at=later),
    ]


def test_full_load_collapses_reloads_and_quarantines(spark, scratch_dir):
    raw = submissions_df(spark, _rows())
    loading.load_submissions(spark, raw, scratch_dir + "/t", scratch_dir + "/q")
    clean = loading.read_clean(spark, scratch_dir + "/t").collect()
    assert sorted(r["id"] for r in clean) == ["1", "1", "3"]
    assert [r["reason"] for r in loading.read_quarantine(spark, scratch_dir + "/q").collect()] == ["empty"]


def test_full_load_takes_rows_without_a_load_time(spark, scratch_dir):
    raw = submissions_df(spark, _rows()).selectExpr("* EXCEPT (loaded_at)", "IF(id = '1', loaded_at, NULL) AS loaded_at")
    loading.load_submissions(spark, raw, scratch_dir + "/t", scratch_dir + "/q")
    assert sorted(r["id"] for r in loading.read_clean(spark, scratch_dir + "/t").collect()) == ["1", "1", "3"]
    assert loading.read_quarantine(spark, scratch_dir + "/q").count() == 1


def test_incremental_load_is_idempotent(spark, scratch_dir):
    raw = submissions_df(spark, _rows())
    t, q = scratch_dir + "/t", scratch_dir + "/q"
    h1, h2 = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=30)
    loading.load_increment(spark, raw, t, q, None, h1)
    assert loading.read_clean(spark, t).count() == 1
    loading.load_increment(spark, raw, t, q, h1, h2)
    loading.load_increment(spark, raw, t, q, h1, h2)
    inc = sorted(map(tuple, loading.read_clean(spark, t).collect()))
    full = sorted(map(tuple, loading.clean_submissions(raw).collect()))
    assert inc == full
    assert loading.read_quarantine(spark, q).count() == 1
    assert loading.high_water_mark(spark, t) == h2.strftime("%Y%m%dT%H%M%S%f")


def test_increment_after_a_full_load_stores_nothing_twice(spark, scratch_dir):
    t, q = scratch_dir + "/t", scratch_dir + "/q"
    day = dt.timedelta(days=1)
    first = [submission("1", feedback_doc(), loaded_at=T0)]
    later = [
        submission("1", feedback_doc(), loaded_at=T0 + day),
        submission("1", feedback_doc(rating="2"), loaded_at=T0 + day, updated_at=T0 + day),
        submission("2", feedback_doc(), loaded_at=T0 + day),
    ]
    loading.load_submissions(spark, submissions_df(spark, first), t, q)
    everything = submissions_df(spark, first + later)
    for _ in range(2):
        loading.load_increment(spark, everything, t, q, T0, T0 + 2 * day)
    want = sorted(map(tuple, loading.clean_submissions(everything).collect()))
    assert sorted(map(tuple, loading.read_clean(spark, t).collect())) == want
    assert loading.high_water_mark(spark, t) == (T0 + 2 * day).strftime("%Y%m%dT%H%M%S%f")

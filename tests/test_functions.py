"""Hand-written cases for the column rules (consent, masking, ratings, weeks, labels)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from formdigest.functions import labels as L
from formdigest.functions.consent import anonymity_flag, consent_flag, mask_member_name
from formdigest.functions.numbers import round_one_decimal
from formdigest.functions.periods import relative_week, week_range, week_start
from formdigest.functions.text import abbreviate_name, escape_html, greeting_name, leading_integer, like_pattern, normalize_key


def apply(spark, fn, values, ddl="x string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_consent_flag(spark):
    values = ["Yes", "YES", "Yesterday", "yes, ANONYMOUSLY", "No", "No, stay anonymous", " Yes", "", None]
    assert apply(spark, consent_flag, values) == [True, True, True, True, False, False, False, False, False]


def test_anonymity_flag(spark):
    values = ["Yes, with my name", "yes, ANONYMOUSLY", "Yes, not anonymously", "No, stay anonymous", None]
    assert apply(spark, anonymity_flag, values) == [False, True, True, None, None]


@pytest.mark.parametrize(
    "name, masked",
    [
        ("Ada Byron King", "Ada K."),
        ("Ada", "Ada A."),
        ("Ada King Jr.", "Ada J."),
        (" Ada King", " K."),
        ("Ada King ", "Ada ."),
        ("", " ."),
        ('{"first":"Ada","last":"King"}', '{"first":"Ada","last":"King"} {.'),
        ("Åsa Øster", "Åsa Ø."),
        (None, None),
    ],
)
def test_abbreviate_name(spark, name, masked):
    assert apply(spark, abbreviate_name, [name]) == [masked]


def test_mask_hides_anonymous_members(spark):
    df = spark.createDataFrame([("Ada King", True), ("Ada King", False), ("Ada King", None), (None, False)], "n string, a boolean")
    out = [r[0] for r in df.select(mask_member_name(F.col("n"), F.col("a"))).collect()]
    assert out == [None, "Ada K.", "Ada K.", None]


def test_leading_integer(spark):
    values = ["5 - Agree", "4.9", "10/10", "007", "3", "0", " 5", "-1", "N/A", "", None, "12345678901234567890123", "٣"]
    assert apply(spark, leading_integer, values) == [5, 4, 10, 7, 3, 0, None, None, None, None, None, None, None]


def test_normalize_key_trims_only_spaces(spark):
    values = [" Robin Example ", "ROBIN EXAMPLE", "\tRobin", "Robin "]
    assert apply(spark, normalize_key, values) == ["robin example", "robin example", "\trobin", "robin "]


def test_greeting_name_skips_unicode_blanks(spark):
    values = ["Robin Example", "  Robin", " \tRobin Example", "", "   "]
    assert apply(spark, greeting_name, values) == ["Robin", "Robin", "Robin", "", ""]


def test_escape_html_once(spark):
    values = ["<b>&</b>", "&amp;", "\"A\" & 'B'", "plain\nline"]
    assert apply(spark, escape_html, values) == [
        "&lt;b&gt;&amp;&lt;/b&gt;",
        "&amp;amp;",
        "&#34;A&#34; &amp; &#39;B&#39;",
        "plain\nline",
    ]


def test_like_pattern(spark):
    df = spark.createDataFrame([("My coach cares about me",), ("my coach",), (None,)], "x string")
    out = df.select(
        like_pattern(F.col("x"), "%%my coach cares%%", ignore_case=True),
        like_pattern(F.col("x"), "%my coach cares%"),
        like_pattern(F.col("x"), "my _oach"),
    ).collect()
    assert [tuple(r) for r in out] == [(True, False, False), (False, False, True), (None, None, None)]


def test_week_start_ignores_session_zone(spark):
    ts = [dt.datetime(2025, 1, 1, 12), dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 21, 23, 59, 59, 999999)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = apply(spark, week_start, ts, "x timestamp_ntz")
            assert got == [dt.datetime(2024, 12, 30), dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 15)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_week_range_is_half_open(spark):
    ts = [
        dt.datetime(2024, 1, 14, 23, 59, 59, 999999),
        dt.datetime(2024, 1, 15),
        dt.datetime(2024, 1, 21, 23, 59, 59, 999999),
        dt.datetime(2024, 1, 22),
    ]
    got = apply(spark, lambda c: week_range(c, dt.date(2024, 1, 22), -1), ts, "x timestamp_ntz")
    assert got == [False, True, True, False]


def test_relative_week(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 22), -1), (dt.date(2024, 1, 28), 0), (dt.date(2024, 1, 24), -2)], "d date, o int")
    got = [r[0] for r in df.select(relative_week(F.col("d"), F.col("o"))).collect()]
    assert got == [dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 22), dt.datetime(2024, 1, 8)]


def test_round_one_decimal_matches_python(spark):
    rng = random.Random(7)
    pairs = {(s, c) for c in range(1, 60) for s in range(0, 5 * c + 1, max(1, c // 7))}
    pairs |= {(rng.randrange(0, 10**6), rng.randrange(1, 10**4)) for _ in range(3000)}
    pairs |= {(17, 4), (87, 20), (89, 20)}
    pairs = sorted(pairs)
    df = spark.createDataFrame(pairs, "s long, c long")
    got = df.select(round_one_decimal(F.col("s") / F.col("c"))).collect()
    want = [round(s / c, 1) for s, c in pairs]
    mismatches = [(p, g[0], w) for p, g, w in zip(pairs, got, want) if g[0] != w]
    assert not mismatches, mismatches[:5]
    assert dict(zip(pairs, [g[0] for g in got]))[(17, 4)] == 4.2


def test_labels(spark):
    df = spark.createDataFrame(
        [(5, True, "Ada K.", "North", "Nice", 4.2), (3, False, "", "", "", None), (0, False, None, None, None, 10.0), (None, None, " ", " ", " ", 4.0)],
        "r long, a boolean, m string, c string, k string, avg double",
    )
    out = df.select(
        L.rating_band(F.col("r")),
        L.member_label(F.col("a"), F.col("m")),
        L.agency_suffix(F.col("c")),
        L.comment_label(F.col("k")),
        L.badge_label(F.col("r")),
        L.average_label(F.col("avg")),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("positive", "Anonymous Member", " — North", "“Nice”", "★ 5 / 5", "4.2 / 5"),
        ("neutral", "Member", "", "No written comment provided.", "★ 3 / 5", "—"),
        ("negative", "Member", "", "No written comment provided.", "★ 0 / 5", "10.0 / 5"),
        ("unrated", " ", " —  ", "“ ”", None, "4.0 / 5"),
    ]


def test_subject_and_headers(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15), "Pat O'Example", None)], "w timestamp_ntz, n string, e string")
    row = df.select(L.subject_line(F.col("w")), L.to_header(F.col("n"), F.col("e"))).first()
    assert row[0] == "Your Weekly Member Feedback Summary — Week of Jan 15, 2024"
    assert row[1] == "Pat O'Example <None>"
    assert L.sender_header("", "acct@example.com", "  ") == "Coaching Team <acct@example.com>"
    assert L.sender_header("reports@example.com", "acct@example.com", "Team") == "Team <reports@example.com>"

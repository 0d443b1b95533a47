"""HTML rendering of cards and reports with built-in string expressions.

Every value that comes from users or the directory is escaped exactly once,
here. The layout functions are plain ``Column`` builders, so a team can swap
the markup without touching the data path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formdigest.functions import labels as L
from formdigest.functions.periods import short_date_label
from formdigest.functions.text import escape_html, greeting_name
from formdigest.operators.summaries import CARD_FIELDS, GROUP, summarise

BAND_COLOURS = {"positive": "#2e7d32", "neutral": "#b58900", "negative": "#c62828", "unrated": "#b58900"}
CONSENT_NOTICE = "Only feedback where members consented to share with their coach is included."


def _band_colour(band: Column) -> Column:
    expr = F.lit(BAND_COLOURS["unrated"])
    for name, colour in BAND_COLOURS.items():
        expr = F.when(band == name, F.lit(colour)).otherwise(expr)
    return expr


def card_columns(df: DataFrame) -> DataFrame:
    """Add the unescaped card labels for each feedback row."""
    return df.select(
        "*",
        L.rating_band(F.col("rating")).alias("band"),
        L.member_label(F.col("share_anonymized"), F.col("member_name")).alias("member_label"),
        L.agency_suffix(F.col("customer_name")).alias("agency_suffix"),
        L.badge_label(F.col("rating")).alias("badge"),
        L.comment_label(F.col("comments")).alias("comment_label"),
        short_date_label(F.col("created_at")).alias("date_label"),
    )


def card_html(band: Column, member: Column, agency: Column, badge: Column, comment: Column, date_label: Column) -> Column:
    """One card: member line with agency, optional badge, comment and date."""
    badge_html = F.when(
        badge.isNotNull(), F.concat(F.lit('<span class="badge">'), escape_html(badge), F.lit("</span>"))
    ).otherwise(F.lit(""))
    return F.concat(
        F.lit('<div class="card card-'),
        band,
        F.lit('" style="border-left:3px solid '),
        _band_colour(band),
        F.lit(';"><p class="member">'),
        escape_html(member),
        F.lit('<span class="agency">'),
        escape_html(agency),
        F.lit("</span></p>"),
        badge_html,
        F.lit('<p class="comment">'),
        escape_html(comment),
        F.lit('</p><p class="date">Submitted '),
        escape_html(date_label),
        F.lit("</p></div>"),
    )


def feedback_cards(feedback: DataFrame) -> DataFrame:
    """One rendered card per feedback row."""
    labelled = card_columns(feedback)
    return labelled.select(
        *GROUP,
        "submission_id",
        "band",
        "member_label",
        "agency_suffix",
        "badge",
        "comment_label",
        "date_label",
        card_html(
            F.col("band"), F.col("member_label"), F.col("agency_suffix"), F.col("badge"), F.col("comment_label"), F.col("date_label")
        ).alias("card_html"),
    )


def _card_from_struct(row: Column) -> Column:
    band = L.rating_band(row["rating"])
    return card_html(
        band,
        L.member_label(row["share_anonymized"], row["member_name"]),
        L.agency_suffix(row["customer_name"]),
        L.badge_label(row["rating"]),
        L.comment_label(row["comments"]),
        short_date_label(row["created_at"]),
    )


def row_card_html(row: Column) -> Column:
    """The card of one feedback row, given as a struct of its fields."""
    return _card_from_struct(row)


def rendered_context(feedback: DataFrame, generated_at: dt.datetime) -> DataFrame:
    """Report variables per (coach spelling, week) with the cards already joined as ``cards_html``.

    Each card is rendered on its own row before the shuffle, in parallel and
    inside generated code, so a coach with many rows does not render them all
    in one task; the group only orders and joins the finished fragments.
    """
    carded = feedback.select(
        *GROUP,
        "coach_email",
        "rating",
        "created_at",
        "submission_id",
        row_card_html(F.struct(*[F.col(c) for c in CARD_FIELDS])).alias("card_html"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("created_at", "submission_id", "card_html")), asc=False)
    ctx = summarise(carded, generated_at, ordered, "_cards")
    joined = F.array_join(F.transform(F.col("_cards"), lambda c: c["card_html"]), "")
    return ctx.withColumn("cards_html", joined).drop("_cards")


def report_html(ctx: DataFrame) -> Column:
    """A complete HTML document from one ``rendered_context`` row."""
    cards = F.col("cards_html")
    return F.concat(
        F.lit('<!DOCTYPE html><html><head><meta charset="utf-8"><title>Weekly Member Feedback</title></head>'),
        F.lit('<body><div class="report"><h1>Hi, '),
        escape_html(greeting_name(F.col("coach_name"))),
        F.lit('!</h1><p class="week">Week of '),
        escape_html(F.col("week_label")),
        F.lit('</p><table class="stats"><tr><td><p class="value">'),
        F.col("total_responses").cast("string"),
        F.lit('</p><p class="name">Responses</p></td><td><p class="value">'),
        escape_html(L.average_label(F.col("avg_rating"), 5)),
        F.lit('</p><p class="name">Avg Rating</p></td></tr></table><div class="cards">'),
        cards,
        F.lit('</div><p class="footer">Generated automatically on '),
        escape_html(F.col("generated_label")),
        F.lit(". " + CONSENT_NOTICE + "</p></div></body></html>"),
    )


def render_reports(feedback: DataFrame, generated_at: dt.datetime) -> DataFrame:
    """One HTML report per (coach spelling, week)."""
    ctx = rendered_context(feedback, generated_at)
    return ctx.select(*GROUP, report_html(ctx).alias("html_body"))

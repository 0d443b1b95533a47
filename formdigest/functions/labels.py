"""Plain-text labels of the report (escaped later, once, at render time)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formdigest.functions.periods import short_date_label

EM_DASH = "—"
STAR = "★"
NO_COMMENT = "No written comment provided."
SUBJECT_PREFIX = f"Your Weekly Member Feedback Summary {EM_DASH} Week of "
TEXT_BODY = "Please view this email in an HTML-capable client to see your feedback report."
DEFAULT_SENDER_NAME = "Coaching Team"


def rating_band(rating: Column) -> Column:
    """'positive' for 4 or more, 'neutral' for 3, 'negative' below, 'unrated' for NULL."""
    return (
        F.when(rating.isNull(), F.lit("unrated"))
        .when(rating >= 4, F.lit("positive"))
        .when(rating == 3, F.lit("neutral"))
        .otherwise(F.lit("negative"))
    )


def member_label(share_anonymized: Column, member_name: Column) -> Column:
    """'Anonymous Member', else the masked name if non-empty, else 'Member'."""
    return (
        F.when(F.coalesce(share_anonymized, F.lit(False)), F.lit("Anonymous Member"))
        .when(F.length(member_name) > 0, member_name)
        .otherwise(F.lit("Member"))
    )


def agency_suffix(customer_name: Column) -> Column:
    """' — <agency>' when the agency is non-empty, else ''."""
    return F.when(F.length(customer_name) > 0, F.concat(F.lit(f" {EM_DASH} "), customer_name)).otherwise(F.lit(""))


def comment_label(comments: Column) -> Column:
    """The comment in curly quotes, or the no-comment placeholder."""
    return F.when(F.length(comments) > 0, F.concat(F.lit("“"), comments, F.lit("”"))).otherwise(
        F.lit(NO_COMMENT)
    )


def badge_label(rating: Column, max_rating: int = 5) -> Column:
    """'★ 4 / 5', NULL for an unrated row (0 is shown)."""
    return F.when(
        rating.isNotNull(), F.concat(F.lit(f"{STAR} "), rating.cast("string"), F.lit(f" / {max_rating}"))
    )


def average_label(avg: Column, max_rating: int = 5) -> Column:
    """'4.2 / 5' (one fractional digit at least), or '—' without ratings."""
    return F.when(avg.isNotNull(), F.concat(F.format_string("%.1f", avg), F.lit(f" / {max_rating}"))).otherwise(
        F.lit(EM_DASH)
    )


def subject_line(week_start: Column) -> Column:
    """'Your Weekly Member Feedback Summary — Week of Jan 15, 2024'."""
    return F.concat(F.lit(SUBJECT_PREFIX), short_date_label(week_start))


def to_header(coach_name: Column, address: Column) -> Column:
    """'Name <address>', a NULL address printed as 'None'."""
    return F.concat(coach_name, F.lit(" <"), F.coalesce(address, F.lit("None")), F.lit(">"))


def sender_header(sender_address: str | None, account_address: str | None, sender_name: str | None = None) -> str:
    """The From header: default name and account address stand in for blank values."""
    name = sender_name if sender_name and sender_name.strip() else DEFAULT_SENDER_NAME
    address = sender_address if sender_address and sender_address.strip() else (account_address or "")
    return f"{name} <{address}>"

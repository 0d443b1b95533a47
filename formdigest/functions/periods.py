"""Calendar weeks: Monday-to-Sunday buckets on zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(ts: Column) -> Column:
    """00:00 of the Monday on or before the date of ``ts`` (timestamp_ntz).

    Works on the calendar date, so the session time zone never shifts it.
    """
    return F.trunc(F.to_date(ts), "week").cast("timestamp_ntz")


def relative_week(as_of: Column, week_offset: Column | int) -> Column:
    """Monday 00:00 of the week ``week_offset`` weeks from the date ``as_of``."""
    off = F.lit(week_offset) if isinstance(week_offset, int) else week_offset
    return F.date_add(F.trunc(as_of, "week"), off * 7).cast("timestamp_ntz")


def monday_of(as_of: dt.date, week_offset: int = 0) -> dt.date:
    """Python twin of :func:`relative_week` for a single parameter value."""
    return as_of - dt.timedelta(days=as_of.weekday()) + dt.timedelta(days=7 * week_offset)


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal that no session or host zone can shift."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp_ntz")


def week_range(ts: Column, as_of: dt.date, week_offset: int) -> Column:
    """Half-open range test ``start <= ts < start + 7 days``.

    Written as a plain range on the raw column so that Parquet row groups and
    partitions can be skipped; microsecond precision at both ends.
    """
    start = monday_of(as_of, week_offset)
    end = start + dt.timedelta(days=7)
    return (ts >= ntz_literal(start)) & (ts < ntz_literal(end))


def long_date_label(ts: Column) -> Column:
    """'January 08, 2024' (English month names, two-digit day)."""
    return F.date_format(ts, "MMMM dd, yyyy")


def short_date_label(ts: Column) -> Column:
    """'Jan 08, 2024'."""
    return F.date_format(ts, "MMM dd, yyyy")


def generated_label(generated_at: dt.datetime) -> str:
    """'2024-01-22 07:00 UTC' for the run's generation instant."""
    if generated_at.tzinfo is not None:
        generated_at = generated_at.astimezone(dt.timezone.utc)
    return generated_at.strftime("%Y-%m-%d %H:%M UTC")

"""Numeric presentation rules for ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_one_decimal(x: Column) -> Column:
    """Round a double to one decimal the way the reports print it.

    The nearest one-decimal number to the exact binary value, exact ties to the
    even digit (17/4 -> 4.2, 87/20 -> 4.3, 89/20 -> 4.5). ``round`` and
    ``bround`` work on a decimal view of the value and differ on near-ties.
    """
    return F.call_function("format_number", x, F.lit("0.0")).cast("double")


def mean_rating(ratings: Column) -> Column:
    """Aggregate: mean of non-NULL ratings rounded to one decimal, NULL if none."""
    return round_one_decimal(F.avg(ratings.cast("double")))

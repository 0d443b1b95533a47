"""Words and word hashes shared by the corpus operators.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK_RUN = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; NULL and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def count_words(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def squeezed(text: Column) -> Column:
    """The text without its blanks; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANK_RUN, "")


def settled(condition: Column) -> Column:
    """A costly condition to filter on as a column.

    Spark moves filters below the projections that compute their columns and
    then computes those again. It leaves conditions that depend on a row's
    place where they are.
    """
    return condition & (F.monotonically_increasing_id() >= 0)


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Only the named columns, plus every column of ``df`` in the struct ``doc``.

    Operators add working columns this way, so a caller's own columns can
    never clash with them.
    """
    return df.select(F.struct("*").alias("doc"), *[c.alias(name) for name, c in columns.items()])

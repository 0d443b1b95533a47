"""Text helpers: name keys, masking, rating numbers, LIKE tests and HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_key(name: Column) -> Column:
    """Key that matches a submitted coach name to the directory.

    Leading and trailing U+0020 spaces are removed (tabs and no-break spaces
    stay), then the text is lower-cased with Unicode rules.
    """
    return F.lower(F.trim(name))


def abbreviate_name(name: Column) -> Column:
    """First word, a space, the first letter of the last word and a dot.

    The name is split on single U+0020 spaces *before* trimming, so a trailing
    blank yields an empty last word (``'Ada King '`` -> ``'Ada .'``) and a name
    without a space repeats itself (``'Ada'`` -> ``'Ada A.'``).
    """
    first = F.trim(F.split_part(name, F.lit(" "), F.lit(1)))
    last = F.trim(F.split_part(name, F.lit(" "), F.lit(-1)))
    return F.concat(first, F.lit(" "), F.substring(last, 1, 1), F.lit("."))


def leading_integer(text: Column) -> Column:
    """The run of ASCII digits that starts ``text`` as a long.

    NULL when the text does not start with a digit or the number does not fit
    a long: ``'5 - Agree'`` -> 5, ``'10/10'`` -> 10, ``' 5'`` -> NULL.
    """
    return F.regexp_substr(text, F.lit("^[0-9]+")).try_cast("long")


def like_pattern(text: Column, pattern: str | Column, ignore_case: bool = False) -> Column:
    """SQL LIKE (``%`` any run, ``_`` one character) over the whole text.

    A doubled ``%%`` (written to escape parameter binding) means one ``%``.
    A backslash stands for itself. With ``ignore_case`` both sides are lower-cased first.
    """
    pat = F.lit(pattern) if isinstance(pattern, str) else pattern
    pat = F.regexp_replace(pat, F.lit("%%"), F.lit("%"))
    pat = F.replace(pat, F.lit("\\"), F.lit("\\\\"))
    if ignore_case:
        return F.like(F.lower(text), F.lower(pat))
    return F.like(text, pat)


def escape_html(text: Column) -> Column:
    """Escape ``& < > " '`` exactly once each, ampersand first."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&#34;"))
    return F.replace(out, F.lit("'"), F.lit("&#39;"))


def greeting_name(name: Column) -> Column:
    """First run of non-whitespace characters (Unicode white space), or ''."""
    return F.coalesce(F.regexp_extract(name, r"(?U)\S+", 0), F.lit(""))

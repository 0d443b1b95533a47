"""Consent, anonymity and member-name masking rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formdigest.functions.text import abbreviate_name


def consent_flag(consent_raw: Column) -> Column:
    """True when the answer starts with 'yes' in any case, untrimmed; never NULL.

    'Yesterday' consents and ' Yes' does not, as the form service's answers
    have always been read.
    """
    return F.coalesce(F.lower(consent_raw).startswith(F.lit("yes")), F.lit(False))


def anonymity_flag(consent_raw: Column) -> Column:
    """With consent: whether the answer mentions 'anonym' in any case; else NULL."""
    return F.when(consent_flag(consent_raw), F.lower(consent_raw).contains(F.lit("anonym")))


def mask_member_name(member_name: Column, share_anonymized: Column) -> Column:
    """NULL for anonymous members, else first name and last initial."""
    return F.when(F.coalesce(share_anonymized, F.lit(False)), F.lit(None).cast("string")).otherwise(
        abbreviate_name(member_name)
    )

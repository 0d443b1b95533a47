"""Parsing of the JSON answer documents.

A document is readable when it is strict JSON whose top level is a non-empty
object or array and no object in it repeats a member name. Readable documents
become an ``array<struct<key: string, value: variant>>`` of entries: the member
name for an object, the 0-based position as text for an array. Everything is
done with Spark's variant expressions, so parsing stays in the JVM.

Only rows that Spark itself rejects are handed to Python, and only to name
the reason (invalid text versus a repeated key) for the quarantine table.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four JSON blank characters that may follow the top-level value.
_JSON_BLANKS = " \t\n\r"

# The entry members the field rules read. Casting a variant object to this
# struct reads them in one pass: name and text as text, the two answer members
# left as variants so that only answers a rule picks are rendered as text.
ENTRY_TYPE = "struct<name:string,text:string,prettyFormat:variant,answer:variant>"


# Spark's parser stops after the first complete value. The document is
# therefore parsed as the first of two array elements: only if nothing else
# stood in the text is the second one this marker.
_END = "\u0001end of document"
# Limits high enough for any document that fits a column.
_PARSER = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": "1000000",
    "maxNumLen": "100000000",
    "maxStringLen": "2147483647",
}


def parse_document(answers: Column) -> Column:
    """A variant array of the document and an end marker; NULL for invalid JSON or repeated keys."""
    return F.from_json(F.concat(F.lit("["), answers, F.lit(',"' + _END.replace("\u0001", "\\u0001") + '"]')), "variant", _PARSER)


def is_whole(parsed: Column) -> Column:
    """Whether the parsed text was one JSON value and nothing else."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == _END, F.lit(False))


def with_entries(df: DataFrame, answers: str = "answers", out: str = "_entries") -> DataFrame:
    """Add the entries of each readable document as ``out`` (NULL when unreadable).

    The document is parsed once into its own column; the later steps read that
    column, so Catalyst keeps them as separate projections instead of inlining
    the parse into every use.
    """
    staged = df.withColumn("_doc", parse_document(F.col(answers))).withColumn("_closed", is_whole(F.col("_doc")))
    as_object = F.map_entries(F.try_variant_get(F.col("_doc"), "$[0]", "map<string,variant>"))
    as_array = F.transform(
        F.try_variant_get(F.col("_doc"), "$[0]", "array<variant>"),
        lambda value, pos: F.struct(pos.cast("string").alias("key"), value.alias("value")),
    )
    staged = staged.withColumn("_raw_entries", F.coalesce(as_object, as_array))
    readable = F.col("_closed") & (F.size(F.col("_raw_entries")) > 0)
    staged = staged.withColumn(out, F.when(readable, F.col("_raw_entries")))
    return staged.drop("_doc", "_closed", "_raw_entries")


def with_entry_values(df: DataFrame, answers: str = "answers", out: str = "_values", wording: bool = True) -> DataFrame:
    """Add each readable document's entries as ``array<ENTRY_TYPE>`` (NULL when unreadable).

    Without ``wording`` the entries have no ``text``, for jobs that read questions by name only.

    The whole document is cast to typed entries at once. Only when that cast
    fails (an entry that is not an object) are the entries converted one by
    one, which gives the same values with NULL members for such entries.
    """
    staged = df.withColumn("_doc", parse_document(F.col(answers))).withColumn("_closed", is_whole(F.col("_doc")))
    entry_type = ENTRY_TYPE if wording else ENTRY_TYPE.replace("text:string,", "")
    typed = F.coalesce(
        F.map_values(F.try_variant_get(F.col("_doc"), "$[0]", f"map<string,{entry_type}>")),
        F.try_variant_get(F.col("_doc"), "$[0]", f"array<{entry_type}>"),
    )
    raw = F.coalesce(
        F.map_values(F.try_variant_get(F.col("_doc"), "$[0]", "map<string,variant>")),
        F.try_variant_get(F.col("_doc"), "$[0]", "array<variant>"),
    )
    one_by_one = F.transform(
        raw,
        lambda v: F.struct(
            entry_name(v).alias("name"),
            *([entry_text(v).alias("text")] if wording else []),
            F.try_variant_get(v, "$.prettyFormat", "variant").alias("prettyFormat"),
            entry_answer(v).alias("answer"),
        ),
    )
    staged = staged.withColumn("_raw_values", F.coalesce(typed, one_by_one))
    readable = F.col("_closed") & (F.size(F.col("_raw_values")) > 0)
    staged = staged.withColumn(out, F.when(readable, F.col("_raw_values")))
    return staged.drop("_doc", "_closed", "_raw_values")


def entry_name(value: Column) -> Column:
    return F.try_variant_get(value, "$.name", "string")


def entry_text(value: Column) -> Column:
    return F.try_variant_get(value, "$.text", "string")


def entry_type(value: Column) -> Column:
    return F.try_variant_get(value, "$.type", "string")


def entry_answer(value: Column) -> Column:
    """The raw ``answer`` member as a variant (NULL when absent)."""
    return F.try_variant_get(value, "$.answer", "variant")


def resolve_answer(value: Column) -> Column:
    """``prettyFormat`` when present and not JSON null, even if empty; else ``answer``.

    Strings give themselves, booleans 'true'/'false', integers their digits and
    objects or arrays compact JSON with members sorted by name.
    """
    return F.coalesce(
        F.try_variant_get(value, "$.prettyFormat", "string"),
        F.try_variant_get(value, "$.answer", "string"),
    )


def resolve_typed_answer(entry: Column) -> Column:
    """:func:`resolve_answer` for an entry of type :data:`ENTRY_TYPE`."""
    return F.coalesce(
        F.try_variant_get(entry["prettyFormat"], "$", "string"),
        F.try_variant_get(entry["answer"], "$", "string"),
    )


def answer_json(value: Column) -> Column:
    """Compact JSON of an object or array answer; NULL for other answers."""
    text = F.to_json(entry_answer(value))
    return F.when(F.substring(text, 1, 1).isin("{", "["), text)


def starts_container(answers: Column) -> Column:
    """Whether the first non-blank character is '{' or '['.

    For text Spark parses, this is exactly whether the top level is an object
    or an array, read from the start of the text instead of the parsed value.
    """
    head = F.ltrim(answers, F.lit(_JSON_BLANKS))
    return head.startswith("{") | head.startswith("[")


def empty_container(answers: Column) -> Column:
    """For a parsed object or array: whether it has no members (``{}``, ``[ ]``)."""
    return answers.rlike(r"^[ \t\n\r]*[\[{][ \t\n\r]*[\]}]")


def unreadable_reason(answers: Column) -> Column:
    """Why a document cannot be read, decided in Spark where it can be.

    Returns 'null', 'invalid_json', 'not_container', 'empty', the marker
    'unparsed' for text Spark's parser refused (named later by
    :func:`classify_unparsed`), or NULL for a readable document. The parse
    appears once in the chain; the other tests read only the start of the text.
    """
    return (
        F.when(answers.isNull(), F.lit("null"))
        .when(~is_whole(parse_document(answers)), F.lit("unparsed"))
        .when(~starts_container(answers), F.lit("not_container"))
        .when(empty_container(answers), F.lit("empty"))
    )


def readable_document(answers: Column) -> Column:
    """Whether :func:`unreadable_reason` would be NULL, with one parse and no branches."""
    return (
        answers.isNotNull()
        & starts_container(answers)
        & ~empty_container(answers)
        & is_whole(parse_document(answers))
    )


class _RepeatedKey(Exception):
    pass


def _reason_for_unparsed(text: str | None) -> str | None:
    if text is None:
        return None
    seen_repeat = False

    def pairs(items):
        nonlocal seen_repeat
        names = [k for k, _ in items]
        if len(set(names)) != len(names):
            seen_repeat = True
        return dict(items)

    def no_constants(name):
        raise ValueError(name)

    try:
        json.loads(text, object_pairs_hook=pairs, parse_constant=no_constants, parse_int=str)
    except (ValueError, RecursionError):
        return "invalid_json"
    return "duplicate_key" if seen_repeat else "invalid_json"


@F.pandas_udf(T.StringType())
def classify_unparsed(texts: pd.Series) -> pd.Series:
    """Name the reason for documents Spark's strict parser refused.

    Runs only on the quarantined minority: strict JSON with a repeated member
    name anywhere is 'duplicate_key', anything else 'invalid_json'.
    """
    return texts.map(_reason_for_unparsed)

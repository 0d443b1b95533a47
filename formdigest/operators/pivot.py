"""Merging flattened answers into one response per submission.

Each response field is fed by a rule on the entry's question name (exact,
case-sensitive) or wording (lower-cased substring). A field takes the greatest
matching answer in code-point order; the rating takes the greatest leading
integer. Source rows with the same (id, created_at, form_id) merge into one.

The merge is done in two steps so that the shuffle carries one narrow row
per source row instead of one row per entry: every document is first reduced
to its field values with higher-order functions over its entries (no
explode), then rows are grouped by the submission key and the per-row values
are combined with ``max``, which equals the maximum over all entries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formdigest.functions.text import leading_integer
from formdigest.sources import documents as D

KEYS = ["submission_id", "created_at", "form_id"]


@dataclass(frozen=True)
class FieldRule:
    """Which entries feed a response field.

    An entry matches when its name is one of ``names`` or its lower-cased text
    contains ``text_contains``. ``numeric`` fields take the leading integer of
    the answer instead of the text.
    """

    field: str
    names: tuple[str, ...] = ()
    text_contains: str | None = None
    numeric: bool = False

    def matches(self, name: Column, text: Column) -> Column:
        cond = F.lit(False)
        if self.names:
            cond = F.coalesce(name.isin(*self.names), F.lit(False))
        if self.text_contains is not None:
            cond = cond | F.coalesce(F.lower(text).contains(F.lit(self.text_contains)), F.lit(False))
        return cond


# The report fields and the question rules that feed them.
DEFAULT_RULES: tuple[FieldRule, ...] = (
    FieldRule("customer_name", names=("agency",)),
    FieldRule("coach_name", names=("selectCoach",)),
    FieldRule("member_name", names=("name",)),
    FieldRule("comments", names=("commentsquestions",)),
    FieldRule("consent_raw", names=("yourFeedback",)),
    FieldRule("testimonial_consent_raw", text_contains="consent to use my testimonial"),
    FieldRule("rating", names=("myCoach", "typeA7"), text_contains="my coach cares", numeric=True),
)


def rules_for(*fields: str) -> tuple[FieldRule, ...]:
    """The default rules of some fields, for jobs that read no others."""
    return tuple(r for r in DEFAULT_RULES if r.field in fields)


def best_values(values: Column, rules=DEFAULT_RULES) -> Column:
    """Per document: a struct with each rule's greatest matching value.

    One ``aggregate`` pass over the typed entries evaluates every rule, so the
    cost does not grow with a pass per field. ``greatest`` skips NULLs, so a
    field stays NULL until an entry with a non-NULL value matches it.
    """
    init = F.struct(*[F.lit(None).cast("long" if r.numeric else "string").alias(r.field) for r in rules])

    def step(acc: Column, entry: Column) -> Column:
        answer = D.resolve_typed_answer(entry)
        picked = []
        for r in rules:
            value = leading_integer(answer) if r.numeric else answer
            picked.append(F.greatest(acc[r.field], F.when(r.matches(entry["name"], entry["text"]), value)).alias(r.field))
        return F.struct(*picked)

    return F.aggregate(values, init, step)


def named_values(values: Column, rules) -> Column:
    """:func:`best_values` for rules that each read one question by its name.

    A document rarely has two questions of one name, so each value is looked up
    by its position, which compiles to plain loops. Only documents that repeat a
    name need the pass over all entries.
    """
    names = values["name"]

    def answer_to(name: str) -> Column:
        return D.resolve_typed_answer(F.get(values, (F.array_position(names, name) - 1).cast("int")))

    repeated = F.size(F.array_distinct(names)) < F.size(names)
    return F.when(repeated, best_values(values, rules)).otherwise(F.struct(*[answer_to(r.names[0]).alias(r.field) for r in rules]))


def reduce_documents(submissions: DataFrame, rules=DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per source row: the submission key and each field's best value in its document.

    ``_readable`` tells whether the document could be read; an unreadable one
    yields NULL fields and must not create a response on its own. ``keep``
    names extra source columns to carry along (for example ``loaded_at``).
    """
    named = tuple(r for r in rules if len(r.names) == 1 and r.text_contains is None and not r.numeric)
    others = tuple(r for r in rules if r not in named)
    wording = any(r.text_contains is not None for r in others)
    staged = D.with_entry_values(submissions.select("id", "created_at", "form_id", "answers", *keep), wording=wording)
    values = F.col("_values")
    best = [pick(values, part).alias(name) for pick, part, name in ((named_values, named, "_named"), (best_values, others, "_best")) if part]
    staged = staged.select(
        F.col("id").alias("submission_id"),
        "created_at",
        F.col("form_id").cast("string").alias("form_id"),
        *keep,
        values.isNotNull().alias("_readable"),
        *best,
    )
    fields = [F.col("_named" if r in named else "_best")[r.field].alias(r.field) for r in rules]
    return staged.select(*KEYS, *keep, "_readable", *fields)


def pivot_answers(submissions: DataFrame, rules=DEFAULT_RULES, extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """One response per distinct (submission_id, created_at, form_id) with a readable document.

    A group whose entries match no rule still gives a row of NULL fields; a
    group whose every document is unreadable gives none. ``extra_aggs`` adds
    aggregate columns over the group's readable source rows.
    """
    extra_aggs = extra_aggs or {}
    keep = ("loaded_at",) if extra_aggs else ()
    reduced = reduce_documents(submissions, rules, keep=keep)
    readable = F.col("_readable")
    aggs = [F.max(r.field).alias(r.field) for r in rules]
    aggs += [F.min(F.when(readable, expr_col)).alias(name) for name, expr_col in extra_aggs.items()]
    # Unreadable rows carry NULL fields and only vote on whether the group
    # exists. Testing this after the merge keeps the parse out of the scan
    # filter, where Catalyst would otherwise evaluate it a second time.
    merged = reduced.groupBy(*KEYS).agg(*aggs, F.max(readable).alias("_readable"))
    return merged.where(F.col("_readable")).drop("_readable")


def pivot_rating(submissions: DataFrame) -> DataFrame:
    """Each merged submission's rating: the largest leading integer of its rating entries."""
    rating_rules = tuple(r for r in DEFAULT_RULES if r.field == "rating")
    return pivot_answers(submissions, rating_rules)

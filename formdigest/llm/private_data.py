"""Personal data in texts: patterns propose, checksums confirm, context decides.

Per kind, a regular expression proposes spans, leftmost first and without
overlap. A validator (part range, digit count, Luhn, mod-97) drops proposals
that cannot be real, and words close to a span raise its score. Kinds whose
shape is proof enough need no context; the others are reported only when their
words say so, before or after the span or the list that it stands in. Everything
is a built-in Spark expression.

Defined results: NULL and empty texts have no spans; repeated rows are scanned
alike; caller columns come back unchanged in the struct ``doc``. Spans are
counted in code points, the end is exclusive, and spans of different kinds may
overlap.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formdigest.llm.words import packed

CONTEXT_CHARS = 40
REPORT_FROM = 0.5
# What stands between the items of a list: no words but "and" and "or".
LISTED = rf"(?i)^(?=.{{0,{CONTEXT_CHARS}}}$)(?:[^\p{{L}}\p{{N}}]|\b(?:and|or|und|oder|et|ou|y|o)\b)*+$"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """From the right, every second digit is doubled and its digits summed."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(i % 2 == 0, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def is_card(hit: Column) -> Column:
    digits = _digits(hit)
    return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)


def is_phone(hit: Column) -> Column:
    return F.length(_digits(hit)).between(10, 15)


def is_ip(hit: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")


def is_iban(hit: Column) -> Column:
    """Mod-97 of the rearranged code is 1; letters count as 10 to 35."""
    code = F.regexp_replace(hit, " ", "")
    moved = F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        value = F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.length(code).between(15, 34) & (F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), step) == 1)


def is_random(hit: Column) -> Column:
    """At least four digits among letters, as in generated keys but hardly in names or addresses."""
    digits = F.length(_digits(hit))
    return (digits >= 4) & (digits < F.length(hit)) & hit.rlike("[A-Za-z]")


@dataclass(frozen=True)
class Kind:
    """``score`` is what a valid span has by itself; a context word adds half a point."""

    name: str
    pattern: str
    valid: Callable[[Column], Column] = lambda hit: F.lit(True)
    score: float = 0.5
    context: str | None = None


# Possessive quantifiers and look-behinds keep long runs of one character
# class linear. \G lets a match begin right where the last one ended.
BASE_KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_ip),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", is_phone),
)
MORE_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", is_iban),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.25,
        context=r"(?i)\b(?:ssn|social security|tax id|national id|steuer-?id|dni|nif)\b",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+(.-])\(?[0-9]{3,5}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,4}(?![0-9])",
        score=0.25,
        context=r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|telefon|tél|teléfono|móvil)\b",
    ),
    Kind(
        "private_key",
        r"-----BEGIN (?:[A-Z0-9]{1,20} ){0,3}PRIVATE KEY-----(?:(?:[^-]*+-(?!----)){0,20}+[^-]*+-----END (?:[A-Z0-9]{1,20} ){0,3}PRIVATE KEY-----)?",
    ),
    # Keys that carry the public prefix of the service that issues them.
    Kind(
        "access_key",
        r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{10,}+|AIza[A-Za-z0-9_-]{35})(?![A-Za-z0-9])",
    ),
    Kind(
        "secret",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
        is_random,
        score=0.25,
        context=r"(?i)(?<!\p{L})(?:token|secret|password|passwd|passwort|contraseña|mot de passe|api[_ -]?key|access[_ -]?key|credentials?)(?!\p{L})",
    ),
)


def find(text: Column, kind: Kind, order: int) -> Column:
    """Confirmed spans of one kind as (start, order, end, kind, score).

    The text between matches gives both the positions, as running lengths,
    and the words before each match. In a list, the words that confirm one
    match hold for the next one too. The walk collects its finds in one string,
    because appending to an array would copy it element by element each time.
    """
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    columns = [F.split(text, kind.pattern, -1).alias("gap"), hits.alias("hit")]
    if kind.context:
        after = F.regexp_extract_all(text, F.lit(rf"(?:{kind.pattern})(?=((?s:.{{0,{CONTEXT_CHARS}}})))"), F.lit(1))
        columns.append(after.alias("after"))
    parts = F.arrays_zip(*columns)

    def add(state: Column, part: Column) -> Column:
        start = state["end"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        score, told = F.lit(kind.score), F.lit(False)
        if kind.context:
            told = F.right(part["gap"], F.lit(CONTEXT_CHARS)).rlike(kind.context) | (state["told"] & part["gap"].rlike(LISTED))
            told = F.coalesce(told | part["after"].rlike(kind.context), F.lit(False))
            score = score + F.when(told, 0.5).otherwise(0.0)
        sure = part["hit"].isNotNull() & kind.valid(part["hit"]) & (score >= REPORT_FROM)
        found = F.when(sure, F.concat(F.concat_ws(" ", start, end, score), F.lit(","))).otherwise("")
        return F.struct(end.alias("end"), F.concat(state["found"], found).alias("found"), told.alias("told"))

    def span(found: Column) -> Column:
        part = F.split(found, " ")
        return F.struct(
            part[0].cast("int").alias("start"), F.lit(order).alias("order"), part[1].cast("int").alias("end"),
            F.lit(kind.name).alias("kind"), part[2].cast("double").alias("score"),
        )

    found = F.aggregate(parts, F.struct(F.lit(0).alias("end"), F.lit("").alias("found"), F.lit(False).alias("told")), add, lambda s: s["found"])
    found = F.when(text.rlike(kind.pattern), found).otherwise("")
    return F.transform(F.array_remove(F.split(found, ","), ""), span)


def scan(documents: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS) -> DataFrame:
    """Each document as ``doc`` with ``spans``, ordered by start and then by kind as listed."""
    df = packed(documents, body=F.coalesce(F.col(text), F.lit("")))
    found = [find(F.col("body"), kind, i) for i, kind in enumerate(kinds)]
    return df.select("doc", F.sort_array(F.concat(*found)).alias("spans"))


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind in square brackets.

    Of overlapping spans the first decides the label and the text up to its end.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    body = F.col("doc")[text]

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(body, state["at"] + 1, span["start"] - state["at"])
        out = F.concat(state["out"], gap, F.lit("["), span["kind"], F.lit("]"))
        return F.when(span["start"] < state["at"], state).otherwise(F.struct(span["end"].alias("at"), out.alias("out")))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(body, state["at"] + 1, F.length(body)))

    clean = F.when(F.size("spans") == 0, body).otherwise(F.aggregate("spans", start, add, finish))
    return scan(documents, text).select(F.col("doc").withField(text, clean).alias("doc")).select("doc.*")

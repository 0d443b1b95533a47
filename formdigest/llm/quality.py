"""Rule-based document quality: a threshold table compiled into one projection.

Every measure is a built-in Spark expression, so a corpus is rated in the
scan's own stage, without a shuffle and without user functions.

Defined results: a NULL, empty or blank text has no words, fails the length
rule and is rejected. Repeated rows are rated alike and independently. Caller
columns, whatever their names, come back unchanged in the struct ``doc``.
Repeated eight-word windows are matched by a 64-bit hash of their words
within one text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formdigest.llm.words import packed, settled, words_of

WINDOW = 8
NOT_BLANK = r"[^\x20\x09-\x0D]"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
NOT_CAPITALS = r"[^\p{Lu}]+"
LETTERLESS_WORD = r"(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that for it with as was on be by this are or from at "
    "der die das und in den von zu mit sich auf für ist im dem nicht ein eine als auch "
    "le la les de des et en un une du que qui dans pour par sur est pas au plus "
    "el los las y se del con una su al lo como más pero sus"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a document while ``low <= measure <= high``; an open end is None."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None

    def broken(self) -> Column:
        value = F.expr(self.measure)
        checks = [value < self.low] if self.low is not None else []
        checks += [value > self.high] if self.high is not None else []
        return F.coalesce(checks[0] if len(checks) == 1 else checks[0] | checks[1], F.lit(False))


# Shares are per word, per word character or per line with a word. Running
# text has well over a tenth of stop words in each of the four languages.
RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("repeated_passages", "100 * n_repeat_words - 30 * n_words", high=0),
    Rule("word_length", "word_chars / nullif(n_words, 0)", low=2.5, high=12),
    Rule("symbols", "n_symbols / nullif(n_words, 0)", high=0.1),
    Rule("letterless_words", "n_letterless_words / nullif(n_words, 0)", high=0.3),
    Rule("few_stop_words", "n_stop_words / nullif(n_words, 0)", low=0.05),
    Rule("capitals", "n_capitals / nullif(word_chars, 0)", high=0.4),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", high=0.4),
)
BASE_RULES = ("too_short", "repeated_passages")


def _repeat_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice.

    Sorting (hash, position) puts equal windows side by side; each repeated
    window then covers the words up to the next repeated one, eight at most.
    """
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(s: Column) -> Column:
        def repeated(x: Column, k: Column) -> Column:
            beside = [F.coalesce(x["h"] == F.get(s, k + d)["h"], F.lit(False)) for d in (-1, 1)]
            return F.when(beside[0] | beside[1], x["i"])

        return F.sort_array(F.array_compact(F.transform(s, repeated)))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    # A one-element transform evaluates its argument once and names it.
    found = F.transform(F.array(ranked), positions)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(F.transform(found, covered)[0])


def _paired(hashes: str, step: int) -> Column:
    """Every hash combined with the one ``step`` places on; the last ``step`` results have no partner."""
    rest = F.slice(hashes, step + 1, F.greatest(F.size(hashes) - step, F.lit(0)))
    return F.zip_with(hashes, rest, lambda a, b: F.xxhash64(a, b))


def rate(documents: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each document as ``doc`` with its measures, broken rules and verdict.

    Three doubling steps turn word hashes into hashes of eight-word windows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    df = packed(documents, body=body, words=words_of(body), lines=F.filter(F.split(body, "\n"), lambda x: x.rlike(NOT_BLANK)))
    df = df.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("body", NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.regexp_count("body", F.lit(LETTERLESS_WORD)).cast("long").alias("n_letterless_words"),
        F.length(F.regexp_replace("body", NOT_CAPITALS, "")).cast("long").alias("n_capitals"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    for step in (1, 2, 4):
        df = df.withColumn("hashes", _paired("hashes", step))
    df = df.withColumn("hashes", F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))))
    df = df.withColumn("n_repeat_words", _repeat_words(F.col("hashes")).cast("long")).drop("hashes")
    broken = F.array_compact(F.array(*[F.when(r.broken(), r.name) for r in rules]))
    return df.withColumn("broken_rules", broken).withColumn("kept", F.size("broken_rules") == 0)


def keep_good(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that break no rule, with their own columns only."""
    rated = rate(documents, text).select("doc", settled(F.col("kept")).alias("stays"))
    return rated.where("stays").select("doc.*")

"""Cheapest repairs of conversations whose turns do not alternate.

A well-formed conversation is an optional system turn followed by user and
assistant in turn, ending with the assistant; an empty one is well-formed too.
Blank and repeated turns must go. Every turn is kept, given the other role or
deleted, and empty turns may be inserted anywhere.

The edits are a path through a small acyclic graph: one layer per turn, one
node per place in the pattern. Every path has one integer as its weight. Its
high digits are the cost; below them stand the edits' letters, one digit each,
with zeros after the last. The least integer is then the cheapest repair, and
among equally cheap ones the one whose letters come first in the alphabet, so
plain integer minima decide everything.

Defined results: turns are taken by ``turn``, NULL first, then by role and
text. A NULL role or text is one space. Repeated conversation ids are one
conversation. An empty table gives no rows. A conversation is repaired in one
task, because its repaired turns are one row; its cost grows with the square
of its turns, by one digit per turn and step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
# Edits in alphabetical order; an edit's digit is its place, counted from 1.
DELETE, INSERT, KEEP, REROLE = range(1, 5)
LETTERS = {"1": "D", "2": "I", "3": "K", "4": "R"}
DIGIT_BITS = 3
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
# Places in the pattern: nothing yet, after system, after user, after assistant.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT_ROLE = {START: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
AFTER_ROLE = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
# What the search needs to know of a turn is one letter: its role's initial
# (any other role is "o"), in upper case if truncated, or "x" if it must go.
MUST_GO = "x"
SHORT = 64

OUTPUT = (
    "id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "turns array<struct<role:string,text:string>>"
)


def search(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of turns given as letters (see above)."""
    bits = DIGIT_BITS * (2 * len(turns) + 1)  # a second insertion in one gap never pays
    letters = (1 << bits) - 1

    def then(edit: int, cost: int, rest: int) -> int:
        return ((rest >> bits) + cost << bits) + (edit << bits - DIGIT_BITS) + ((rest & letters) >> DIGIT_BITS)

    def inserted(rest: list[int]) -> list[int]:
        """The same places, each also reached through one inserted turn."""
        return [min(rest[place], then(INSERT, INSERT_COST, rest[AFTER_ROLE[NEXT_ROLE[place]]])) for place in range(4)]

    never = DELETE_COST * (len(turns) + 2) << bits
    best = inserted([0, never, never, 0])
    for turn in reversed(turns):
        extra = TRUNCATED_COST if turn.isupper() else 0
        step = []
        for place in range(4):
            ways = [then(DELETE, DELETE_COST, best[place])]
            if turn != MUST_GO:
                role, wanted = turn.lower(), NEXT_ROLE[place]
                ways.append(then(REROLE, REROLE_COST + extra, best[AFTER_ROLE[wanted]]))
                if role == wanted or (role == "s" and place == START):
                    ways.append(then(KEEP, extra, best[AFTER_ROLE[role]]))
            step.append(min(ways))
        best = inserted(step)
    digits = format(best[START] & letters, "o").zfill(bits // DIGIT_BITS).rstrip("0")
    return best[START] >> bits, "".join(map(LETTERS.__getitem__, digits))


@lru_cache(maxsize=100_000)
def _search_short(turns: str) -> tuple[int, str]:
    return search(turns)


def apply_edits(audit: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The repaired turns; the pattern gives the role of every changed or new one."""
    out, place, rest = [], START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[NEXT_ROLE[place]]
        place = AFTER_ROLE[role[0]]
        out.append((role, text))
    return out


def repaired(turns: list[tuple]) -> tuple:
    """One conversation's output after its id. ``turns`` holds (turn, role, text, last character)."""
    seen, kinds = set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text, last in turns:
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in SENTENCE_ENDS else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in AFTER_ROLE else "o"
        kinds.append(MUST_GO if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    numbers = {turn[0] for turn in turns if turn[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [turn[1][:1] for turn in turns]
    illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
    cost, audit = (_search_short if len(kinds) <= SHORT else search)("".join(kinds))
    left = apply_edits(audit, [(role, text) for _, role, text, _ in turns])
    return gaps, *faults.values(), illegal, cost, audit, [{"role": role, "text": text} for role, text in left]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(id, turns) of every run of equal ids, which may reach over several batches."""
    current, turns = None, []
    for batch in batches:
        for key, *turn in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if turns and key != current:
                yield current, turns
                turns = []
            current = key
            turns.append(turn)
    if turns:
        yield current, turns


def repair(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: what was wrong, the repair's cost and edits, and its repaired ``turns``.

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` neighbours in a
    wrong order. ``audit`` has one letter per edit: K keeps a turn, R changes
    its role, D deletes it and I inserts an empty one.
    """
    role_text, body = (F.coalesce(F.col(name), F.lit(" ")) for name in (role, text))
    last = F.substring(F.rtrim(body, F.lit(BLANKS)), -1, 1)
    rows = conversations.select(
        F.col(conv_id).alias("id"), F.col(turn).cast("long").alias("turn"), role_text.alias("role"), body.alias("text"), last.alias("last")
    )
    ordered = rows.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text")
    kind = dict(rows.dtypes)["id"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, rows, size = None, [], 0

        def watched() -> Iterator[pa.RecordBatch]:
            nonlocal schema
            for batch in batches:
                schema = schema or pa.schema([
                    ("id", batch.schema.field("id").type),
                    *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                    ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                ])
                yield batch

        for key, turns in _conversations(watched()):
            rows.append((key, *repaired(turns)))
            size += len(turns)
            if size > 5_000:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return ordered.mapInArrow(each, OUTPUT.format(kind=kind)).withColumnRenamed("id", conv_id)

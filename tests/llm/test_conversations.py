"""Conversation repairs against all edit strings of short conversations."""

import itertools
import re

import pytest

from formdigest.llm import conversations as C


def _cheapest(turns):
    """(cost, letters) by trying every edit string, with up to two insertions in a gap."""
    best = (3 * len(turns), "D" * len(turns))

    def extend(place, roles, letters, cost, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, letters))
        if inserted < 2:
            for role in "ua":
                extend(place, roles + role, letters + "I", cost + 2, inserted + 1)
        if place < len(turns):
            turn = turns[place]
            extend(place + 1, roles, letters + "D", cost + 3, 0)
            if turn != "x":
                extend(place + 1, roles + turn.lower(), letters + "K", cost + turn.isupper(), 0)
                for role in "ua":
                    extend(place + 1, roles + role, letters + "R", cost + 2 + turn.isupper(), 0)

    extend(0, "", "", 0, 0)
    return best


@pytest.mark.parametrize("length", range(4))
def test_search_finds_the_cheapest_then_least_repair(length):
    for turns in itertools.islice(itertools.product("suaoSUAOx", repeat=length), 0, None, 2 if length == 3 else 1):
        assert C.search("".join(turns)) == _cheapest(turns)


def test_repaired_turns_alternate(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "assistant", "Hello.", "x"), (1, 1, "assistant", "Hello.", "x"), (1, 4, "user", "And then", "x"),
        (2, None, None, None, "x"), (3, 1, "user", " \n", "x"), (None, 1, "user", "Hi!", "x"), (None, 2, "tool", "Ho? \t", "x"),
        *[(4, turn, "ua"[turn % 2] + "x", f"{turn}.", "x") for turn in range(2001)],
    ]
    given = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string")
    got = {r.conv_id: r for r in C.repair(given).collect()}
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 0, 1, 1, 2)
    assert (first.cost, first.audit) == (8, "KIKDD")
    assert [tuple(t) for t in first.turns] == [("system", "Be brief."), ("user", ""), ("assistant", "Hello.")]
    assert (got[2].audit, got[2].blank, got[2].gaps, got[2].turns) == ("D", 1, 0, [])
    assert (got[3].audit, got[3].cost) == ("D", 3)
    assert [tuple(t) for t in got[None].turns] == [("user", "Hi!"), ("assistant", "Ho? \t")]
    assert got[4].audit == "K" * 2001 + "I" and len(got[4].turns) == 2002
    assert C.repair(given.limit(0)).count() == 0

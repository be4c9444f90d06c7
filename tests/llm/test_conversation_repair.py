"""Conversation repair against a search of all edits. All turns are made up."""

import random
from functools import cache

from infra_analytics.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string, cost string"


def plain(symbols):
    """The cheapest edits by trying all of them, up to three inserted turns in a row."""
    @cache
    def rest(i, state, inserted):
        options = [(0, "")] if i == len(symbols) and state in (repair.START, repair.ASSISTANT) else []
        if inserted < 3:
            cost, letters = rest(i, repair.AFTER[repair.NEXT[state]][state], inserted + 1)
            options.append((cost + repair.INSERT, "I" + letters))
        if i < len(symbols):
            for letter, cost, to in repair.edits(state, symbols[i]):
                more, letters = rest(i + 1, to, 0)
                options.append((cost + more, letter + letters))
        return min(options, default=(10**6, ""))
    return rest(0, repair.START, 0)


def test_edits_are_cheapest_and_sort_first():
    numbers = random.Random(1)
    for length in range(15):
        for _ in range(60):
            symbols = [numbers.randrange(9) for _ in range(length)]
            assert repair.cheapest_edits(symbols) == plain(tuple(symbols))


def test_a_long_conversation():
    symbols = [repair.SYMBOLS["u", False], repair.SYMBOLS["a", True]] * 50_000
    assert repair.cheapest_edits(symbols) == (50_000, "K" * 100_000)


def test_repaired_turns(spark):
    rows = [(1, 3, "assistant", "Yes."), (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 2, "user", "and"),
            (2, None, None, None), (2, None, "tool", "Done!"), (None, 5, "user", "Alone.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    known = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id long")
    got = {r.conv_id: (*tuple(r)[1:8], [tuple(t) for t in r.repaired]) for r in repair.repair_conversations(turns, known).collect()}
    assert got == {
        1: (0, 0, 1, 1, 2, 6, "KKDDK", [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Yes.")]),
        2: (0, 1, 0, 0, 1, 6, "DD", []),
        3: (0, 0, 0, 0, 0, 0, "", []),
        None: (0, 0, 0, 0, 0, 2, "KI", [("user", "Alone."), ("assistant", "")])}
    assert repair.repair_conversations(turns.filter("false")).collect() == []

"""Repair of damaged chat conversations with the fewest and cheapest edits.

A repaired conversation has an optional system turn and then pairs of user and assistant turns. The
cost of reaching that from each state of the order is a vector of four numbers, and each turn turns the
vector behind it into the one before it. These steps are tabulated for all blocks of BLOCK turns, for
every vector that can occur less its least number (the method of Four Russians): a conversation is
costed from its end by one lookup a block. The edits are then read off forwards, and only there are the
blocks expanded again, from behind, into the vectors between their turns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: The order so far ends in nothing, a system, a user or an assistant turn. It may stop at the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The only turn that may be inserted, or given another role, in each state.
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
#: A turn as the edits see it: one that must go, or its role's initial and whether it is truncated.
GONE = 0
SYMBOLS = {(initial, cut): 1 + 2 * i + cut for i, initial in enumerate("sua-") for cut in (False, True)}
RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string,text:string>>")
BLANKS = " \t\n\v\f\r"


def edits(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) of what can be done with a turn, in order of the letters."""
    yield "D", DELETE, state
    if symbol != GONE:
        initial, cut = "sua-"[(symbol - 1) // 2], (symbol - 1) % 2 * TRUNCATED
        if state in AFTER.get(initial, {}):
            yield "K", KEEP + cut, AFTER[initial][state]
        yield "R", REROLE + cut, AFTER[NEXT[state]][state]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in costs:
        costs = [min(c, INSERT + costs[AFTER[NEXT[q]][q]]) for q, c in enumerate(costs)]
    return tuple(costs)


class BlockTables:
    """Cost vectors less their least number, and what one turn or a block of turns makes of each.

    ``one[v, symbol]`` and ``block[v, symbols as a number]`` give the vector before, ``*_cost`` what its
    least number has grown by.
    """

    def __init__(self) -> None:
        self.vectors = [_with_inserts([0, 99, 99, 0])]
        symbols = 1 + len(SYMBOLS)
        steps = []
        for vector in self.vectors:  # grows while new vectors turn up
            for symbol in range(symbols):
                before = _with_inserts([min(cost + vector[to] for _, cost, to in edits(q, symbol)) for q in range(4)])
                low = min(before)
                before = tuple(c - low for c in before)
                if before not in self.vectors:
                    self.vectors.append(before)
                steps.append((self.vectors.index(before), low))
        self.one, self.one_cost = (np.array([s[k] for s in steps]).reshape(-1, symbols) for k in (0, 1))
        self.block, self.block_cost = self.one, self.one_cost
        for _ in range(BLOCK - 1):
            # A block is a first turn and the block behind it.
            cost = self.block_cost[:, None, :] + self.one_cost[self.block].transpose(0, 2, 1)
            self.block = self.one[self.block].transpose(0, 2, 1).reshape(len(self.vectors), -1)
            self.block_cost = cost.reshape(len(self.vectors), -1)


@cache
def tables() -> BlockTables:
    return BlockTables()


def cheapest_edits(symbols: list[int]) -> tuple[int, str]:
    """The least cost of a repair and its letters; of several such repairs the one that sorts first."""
    t, width, head = tables(), 1 + len(SYMBOLS), len(symbols) % BLOCK
    vector, total, blocks = 0, 0, []
    for i in range(len(symbols) - BLOCK, -1, -BLOCK):
        blocks.append((vector, symbols[i:i + BLOCK]))
        code = 0
        for symbol in symbols[i:i + BLOCK]:
            code = code * width + symbol
        vector, total = int(t.block[vector, code]), total + int(t.block_cost[vector, code])
    blocks.append((vector, symbols[:head]))
    for symbol in reversed(symbols[:head]):
        vector, total = int(t.one[vector, symbol]), total + int(t.one_cost[vector, symbol])
    total += t.vectors[vector][START]

    letters, state = [], START
    for vector, block in reversed(blocks):
        inside = [(vector, 0)]
        for symbol in reversed(block):
            inside.append((int(t.one[inside[-1][0], symbol]), int(t.one_cost[inside[-1][0], symbol])))
        for symbol in block:
            now, grown = inside.pop()
            state = _edit(t.vectors[now], t.vectors[inside[-1][0]], grown, state, symbol, letters)
    while t.vectors[0][state]:
        letters.append("I")
        state = AFTER[NEXT[state]][state]
    return total, "".join(letters)


def _edit(now: tuple[int, ...], then: tuple[int, ...], grown: int, state: int, symbol: int, letters: list[str]) -> int:
    """Add the letters of one turn, and of turns inserted before it, and return the state behind it."""
    while True:
        options = [(letter, to) for letter, cost, to in edits(state, symbol) if now[state] + grown == cost + then[to]]
        inserted = AFTER[NEXT[state]][state]
        if now[state] == INSERT + now[inserted] and (not options or options[0][0] > "I"):
            letters.append("I")
            state = inserted
        else:
            letters.append(options[0][0])
            return options[0][1]


def _apply(audit: str, turns: list[tuple[str, str]]) -> list[dict[str, str]]:
    out, state, rest = [], START, iter(turns)
    for letter in audit:
        role, text = (ROLES[NEXT[state]], "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        out.append({"role": ROLES[NEXT[state]] if letter == "R" else role, "text": text})
        state = AFTER[out[-1]["role"][:1]][state]
    return out


def _repair(conv_id: int, rows: list[tuple[int, int | None, str, str]]) -> tuple:
    seen, symbols, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        last = text.rstrip(BLANKS)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in AFTER else "-"
        symbols.append(GONE if fault in ("blank", "duplicate") else SYMBOLS[initial, fault == "truncated"])
    numbers = {turn for _, turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role[:1] for _, _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(symbols)
    return conv_id, gaps, *faults.values(), illegal, cost, audit, _apply(audit, [r[2:] for r in rows])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, the edits and the repaired turns.

    A turn is blank, or repeats an earlier one's role and text, or is truncated (its last sign ends no
    sentence); the first that fits counts. Blank and repeated turns are deleted (D). Others are kept (K),
    given the role that fits (R) or deleted, and turns without text inserted (I), whatever costs least.

    Turns are taken by number, nulls first, and those of one number by role and text. A null role or text
    is empty, a null conv_id is a conversation of its own, and roles other than system, user and assistant
    fit nowhere. ``conversations`` (conv_id) adds those of which no turn is left, with zeros and no edits.
    A conversation's rows stream through one task, which holds one conversation at a time, as its result is one row.
    """
    wanted = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                          F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        done = []
        for conv_id, own in groupby(rows, key=itemgetter(0)):
            done.append(_repair(conv_id, list(own)))
            if len(done) == 1000:
                yield _batch(done)
                done = []
        yield _batch(done)

    repaired = wanted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(repair, RESULT)
    if conversations is None:
        return repaired
    ids = conversations.select(F.col("conv_id").cast("long").alias("known_id")).distinct()
    joined = ids.join(repaired, F.col("known_id").eqNullSafe(F.col("conv_id")), "left").withColumn("conv_id", F.col("known_id"))
    empty = {"audit": F.lit(""), "repaired": F.array()}
    return joined.select("conv_id", *(F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in repaired.columns[1:]))


def _batch(done: list[tuple]) -> pa.RecordBatch:
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    columns = list(zip(*done, strict=True)) or [()] * len(names)
    return pa.record_batch([pa.array(c, pa.int64() if i < 7 else pa.string() if i == 7 else turn) for i, c in enumerate(columns)], names=names)

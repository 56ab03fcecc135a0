"""The cheapest edits that make a conversation alternate between user and assistant.

A repaired conversation is empty, or holds turns of user and assistant in pairs,
after one system turn at most.  Keeping a turn costs nothing, giving it the other
role 1, deleting it 2, inserting an empty turn 5.  Blank and repeated turns must go;
a truncated turn that stays costs 5.

A conversation stands in one of four states: nothing yet, after a system turn, after
the user, after the assistant.  Costs from its start and from its end meet at the
middle turn; the state in which they add up to least splits the conversation in two,
which are solved alike (Hirschberg's divide and conquer).  So only two vectors of four
costs are held at a time, beside a byte for each turn.  Each state also carries the
rank of its edits among the four, so that of equally cheap ways the one whose letters
(D, I, K, R) come first is taken.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
FAULTS = ("fine", "blank", "duplicate", "truncated")
INITIALS = "sua?"
START, SYSTEM, USER, ASSISTANT = range(4)
#: Who speaks next, by state.
NEXT = (USER, USER, ASSISTANT, USER)
#: Stands behind the last turn: there, a conversation must be empty or end with the assistant.
END = len(FAULTS) * len(INITIALS)


def _arcs(code: int) -> dict[tuple[int, int], tuple[int, str]]:
    """From state to state over one turn: the least cost and, of equally cheap edits, the first letters."""
    fault, initial = divmod(code, len(INITIALS))
    late = 5 * (fault == FAULTS.index("truncated"))
    arcs = []
    for state in range(4):
        at = state
        for inserted in range(3):
            before, cost = "I" * inserted, 5 * inserted
            if code == END:
                if at in (START, ASSISTANT):
                    arcs.append((state, at, cost, before))
            else:
                arcs.append((state, at, cost + 2, before + "D"))
                if FAULTS[fault] in ("fine", "truncated"):
                    arcs.append((state, NEXT[at], cost + 1 + late, before + "R"))
                    if at == START and INITIALS[initial] == "s":
                        arcs.append((state, SYSTEM, cost + late, before + "K"))
                    elif INITIALS[initial] == {USER: "u", ASSISTANT: "a"}[NEXT[at]]:
                        arcs.append((state, NEXT[at], cost + late, before + "K"))
            at = NEXT[at]
    best = {}
    for state, to, *edit in arcs:
        best[state, to] = min(best.get((state, to), (edit[0], edit[1])), tuple(edit))
    return best


ARCS = [_arcs(code) for code in range(END + 1)]


@lru_cache(None)
def _forward(vector: tuple, code: int) -> tuple[int, tuple]:
    """Cost and rank of each state after a turn, from those before it; the least cost is taken out."""
    reached = {}
    for (state, to), (cost, letters) in ARCS[code].items():
        if vector[state]:
            way = vector[state][0] + cost, vector[state][1], letters
            reached[to] = min(reached.get(to, way), way)
    least = min(cost for cost, *_ in reached.values())
    ranks = {way: i for i, way in enumerate(sorted({way[1:] for way in reached.values()}))}
    return least, tuple((reached[s][0] - least, ranks[reached[s][1:]]) if s in reached else None for s in range(4))


@lru_cache(None)
def _backward(vector: tuple, code: int) -> tuple:
    """Cost from each state before a turn to the end, from those after it, less a common amount."""
    costs = [min((cost + vector[to] for (start, to), (cost, _) in ARCS[code].items() if start == state and vector[to] is not None),
                 default=None) for state in range(4)]
    least = min(cost for cost in costs if cost is not None)
    return tuple(None if cost is None else cost - least for cost in costs)


def _sweep(codes: bytes, low: int, high: int, state: int) -> tuple[int, tuple]:
    total, vector = 0, tuple((0, 0) if s == state else None for s in range(4))
    for code in codes[low:high]:
        cost, vector = _forward(vector, code)
        total += cost
    return total, vector


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the repair of ``turns``, a code for each."""
    codes = turns + bytes([END])
    total, vector = _sweep(codes, 0, len(codes), START)
    cost, _, last = min((*vector[s], s) for s in range(4) if vector[s])
    letters = []
    parts = [(0, len(codes), START, last)]
    while parts:
        low, high, first, last = parts.pop()
        if high - low == 1:
            letters.append(ARCS[codes[low]][first, last][1])
            continue
        middle = (low + high) // 2
        _, left = _sweep(codes, low, middle, first)
        right = tuple(0 if s == last else None for s in range(4))
        for code in reversed(codes[middle:high]):
            right = _backward(right, code)
        *_, crossing = min((left[s][0] + right[s], left[s][1], s) for s in range(4) if left[s] and right[s] is not None)
        parts += [(middle, high, crossing, last), (low, middle, first, crossing)]
    return total + cost, "".join(letters)


def _prepared(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """conv, turn, role, text without nulls, and a checksum of the text."""
    text = F.coalesce(F.col(text_col), F.lit(" "))
    return turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), text.alias("text"), F.md5(text).alias("checksum"))


ORDER = ("turn", "role", "checksum")


def _fault(text: Column, times_seen: Column) -> Column:
    ended = F.rtrim(text, F.lit(BLANKS))
    return (F.when(ended == "", 1).when(times_seen > 1, 2).when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0))


def plan_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it and the cheapest edits that mend it.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated``
    each turn's first fault, ``illegal`` neighbours whose roles do not follow each
    other.  ``cost`` and ``audit`` tell the edits, a letter each: K keeps a turn, R
    gives it the role that is due, D deletes it, I inserts one.

    Turns go by number, null first; those of one number by role, then by a checksum
    of the text.  A null role or text counts as a space, a null conversation id as
    an id.  An empty table gives no rows.  Turns are read one after another, so a
    very long conversation takes the memory of its edits only.
    """
    rows = _prepared(turns, conv_col, turn_col, role_col, text_col)
    seen = F.row_number().over(Window.partitionBy("conv", "role", "checksum").orderBy("turn"))
    initial = F.coalesce(*[F.when(F.col("role").startswith(c), i) for i, c in enumerate(INITIALS[:3])], F.lit(3))
    code = len(INITIALS) * _fault(F.col("text"), seen) + initial
    coded = rows.select("conv", *ORDER, code.alias("code")).repartition("conv").sortWithinPartitions("conv", *ORDER)
    kind = turns.schema[conv_col].dataType.simpleString()
    fields = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    planned = coded.select("conv", "turn", "code").mapInArrow(_plan, f"conv {kind}, {fields}")
    return planned.withColumnRenamed("conv", conv_col)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))


def _batches(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 1000:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return

    def plans() -> Iterator[tuple]:
        for conv, turns in groupby((row for part in ([first], batches) for row in _rows(iter(part))), itemgetter(0)):
            codes, numbers, least, last = bytearray(), 0, None, None
            for _, turn, code in turns:
                codes.append(code)
                if turn is not None and turn != last:
                    numbers, last, least = numbers + 1, turn, turn if least is None else least
            codes = bytes(codes)
            counts = [sum(codes.count(fault * len(INITIALS) + i) for i in range(len(INITIALS))) for fault in (1, 2, 3)]
            roles = codes.translate(bytes(ord(INITIALS[c % len(INITIALS)]) for c in range(256)))
            legal = sum(roles.count(pair) for pair in (b"su", b"ua", b"au"))
            yield (conv, last - least + 1 - numbers if numbers else 0, *counts, max(len(codes) - 1, 0) - legal, *cheapest_edits(codes))

    names = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    yield from _batches(plans(), names, [first.schema.field("conv").type, *[pa.int64()] * 6, pa.string()])


def apply_repairs(turns: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """The repaired turns (conversation id, place from 0, edit, role, text) by the ``plans`` of ``plan_repairs``.

    The turns of a conversation stay together and in order within a partition.
    """
    rows = _prepared(turns, conv_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select(F.col(conv_col).alias("conv"), "audit")
    both = (rows.unionByName(heads, allowMissingColumns=True).repartition("conv")
            .sortWithinPartitions("conv", F.col("audit").isNull(), *ORDER))
    kind = turns.schema[conv_col].dataType.simpleString()
    mended = both.select("conv", "audit", "role", "text").mapInArrow(_apply, f"conv {kind}, place long, edit string, role string, text string")
    return mended.withColumnRenamed("conv", conv_col)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return

    def mended() -> Iterator[tuple]:
        for conv, turns in groupby((row for part in ([first], batches) for row in _rows(iter(part))), itemgetter(0)):
            state, place = START, 0
            for edit in next(turns)[1]:
                _, _, role, text = (None, None, "", "") if edit == "I" else next(turns)
                if edit == "D":
                    continue
                state = SYSTEM if edit == "K" and role[0] == "s" else NEXT[state]
                if edit != "K":
                    role = "user" if state == USER else "assistant"
                yield conv, place, edit, role, text
                place += 1

    names = ["conv", "place", "edit", "role", "text"]
    yield from _batches(mended(), names, [first.schema.field("conv").type, pa.int64(), *[pa.string()] * 3])

"""Repairs of conversations against a search through all edits.  All turns are made up for the tests."""

import heapq
import random
import re

from riskloom.llm.turn_repair import apply_repairs, cheapest_edits, plan_repairs


def all_edits(codes):
    """The cheapest edits, first by letters, from a search that tries every one."""
    heap, found = [(0, "", 0, "")], None
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if found and cost > found[0]:
            return found
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            found = min(found or (cost, edits), (cost, edits))
        if not re.fullmatch("(s?(ua)*u?)?", roles) or len(roles) > len(codes) + 4:
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 5, edits + "I", at, roles + role))
        if at < len(codes):
            fault, initial = divmod(codes[at], 4)
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles))
            if fault in (0, 3):
                late = 5 * (fault == 3)
                for role in "ua":
                    heapq.heappush(heap, (cost + 1 + late, edits + "R", at + 1, roles + role))
                if initial < 3:
                    heapq.heappush(heap, (cost + late, edits + "K", at + 1, roles + "sua"[initial]))


def test_edits_equal_a_search_through_all():
    choose = random.Random(1)
    for _ in range(400):
        codes = bytes(choose.choices(range(16), weights=[3, 9, 9, 1] + [1] * 12, k=choose.randint(0, 6)))
        assert cheapest_edits(codes) == all_edits(codes)


SCHEMA = "conv_id long, turn long, role string, text string, place string"


def test_what_is_wrong_and_what_is_left(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
             (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "user", "So."),
             (3, 5, "user", "Cut of"), (4, None, None, None), (None, 2, "assistant", "Yes. \n"), (None, 1, "tool", "No.")]
    df = spark.createDataFrame([(*t, "x") for t in turns], SCHEMA)
    plans = plan_repairs(df)
    assert {r["conv_id"]: tuple(r)[1:] for r in plans.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 0, 2, 3, "KDR"), 3: (0, 0, 0, 1, 0, 2, "D"), 4: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "RK")}
    left = {}
    for r in apply_repairs(df, plans).collect():
        left.setdefault(r["conv_id"], []).append((r["place"], r["edit"], r["role"], r["text"]))
    assert left == {1: [(0, "K", "system", "Be kind."), (1, "K", "user", "Hi."), (2, "K", "assistant", "Hello!")],
                    2: [(0, "K", "user", "Why?"), (1, "R", "assistant", "So.")],
                    None: [(0, "R", "user", "No."), (1, "K", "assistant", "Yes. \n")]}
    none = df.where("conv_id < 0")
    assert plan_repairs(none).collect() == apply_repairs(none, plan_repairs(none)).collect() == []


def test_a_conversation_over_many_batches(spark):
    turns = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "x") for i in range(25_000)]
    df = spark.createDataFrame(turns, SCHEMA).repartition(5)
    plans = plan_repairs(df)
    assert [r["audit"] for r in plans.collect()] == ["K" * 25_000]
    assert [r["text"] for r in apply_repairs(df, plans).collect()] == [t[3] for t in turns]

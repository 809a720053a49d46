"""Repairs against a search over all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random

from jobstream.llm.conversation_repair import repair_conversations

TURNS = "conv_id long, turn long, role string, text string, block string, place int"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns: list[tuple[str, str, bool, bool]]) -> tuple[int, str, tuple[str, ...]]:
    """(cost, edits, lines) of the best repair of (role, text, must go, truncated), by trying every edit."""
    def better(found, state, option):
        if state not in found or option < found[state]:
            found[state] = option

    later = None
    for i in range(len(turns), -1, -1):
        found: dict = {}
        for state in ("", "s", "u", "a"):
            if later is None:
                if state in ("", "a"):
                    found[state] = (0, "", ())
                continue
            role, text, gone, cut = turns[i]
            if state in later:
                cost, edits, lines = later[state]
                better(found, state, (cost + 4, "D" + edits, lines))
            for new, price, edit in ((role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")):
                to = NEXT.get((state, new[0]))
                if not gone and to in later:
                    cost, edits, lines = later[to]
                    better(found, state, (cost + price + 3 * cut, edit + edits, (f"{new}:{text}",) + lines))
        for _ in range(4):
            for state in ("", "s", "u", "a"):
                for new in ("user", "assistant"):
                    if (to := NEXT.get((state, new[0]))) in found:
                        cost, edits, lines = found[to]
                        better(found, state, (cost + 3, "I" + edits, (new + ":",) + lines))
        later = found
    return later[""]


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns, faults = set(), [], [0, 0, 0]
    for _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
        if fault is not None:
            faults[fault] += 1
        seen.add((role, text))
        turns.append((role, text, fault in (0, 1), fault == 2))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, lines = cheapest(turns)
    return gaps, *faults, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def check(spark, conversations: dict[int, list[tuple]], **options) -> None:
    rows = [(c, *turn, "x", 0) for c, turns in conversations.items() for turn in turns]
    random.Random(3).shuffle(rows)
    found = repair_conversations(spark.createDataFrame(rows, TURNS), **options)
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    got = {r["conv_id"]: tuple(r[n] for n in names) for r in found.collect()}
    assert got == {c: expected(turns) for c, turns in conversations.items()}


def test_repairs_are_the_cheapest(spark):
    pick = random.Random(7)
    texts = ["Yes.", "No!", "cut off", "", " \t", None, "Why?", "Well . ", "é"] + [f"Made up {i}." for i in range(20)]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None]
    conversations = {c: [(pick.choice([None, *range(12)]), pick.choice(roles), pick.choice(texts))
                         for _ in range(pick.randint(1, 9))] for c in range(300)}
    check(spark, conversations)


def test_long_conversations_are_repaired_across_blocks(spark):
    pick = random.Random(8)
    conversations = {c: [(i, pick.choice(["system", "user", "assistant"]), pick.choice(["cut", f"Line {i}.", "Again."]))
                         for i in range(n)] for c, n in enumerate((1, 4, 5, 63, 200))}
    check(spark, conversations, least_block=4)


def test_no_turns_and_no_conversation(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
    lost = spark.createDataFrame([(None, 1, "user", "Hello.", "x", 0)], TURNS)
    assert repair_conversations(lost).count() == 0

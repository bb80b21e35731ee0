"""Conversation repair against all possible edits of short conversations."""

import hashlib
import random
import re
from itertools import product

import pytest

from terrastat.llm import conversations
from terrastat.llm.conversations import repair_reports, repaired_turns

TURNS = "conv_id long, turn int, role string, text string, lang string"


def cheapest(rows):
    """The least (cost, audit) of all edits, with what each leaves, by trying them."""
    best = None
    seen = set()
    facts = []
    for role, text in rows:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        facts.append((not said or (role, text) in seen, said[-1:] not in (".", "!", "?")))
        seen.add((role, text))
    for actions in product("KRD", repeat=len(rows)):
        if any(must_go and action != "D" for (must_go, _), action in zip(facts, actions)):
            continue
        for inserts in product(range(3), repeat=len(rows) + 1):
            audit = "".join("I" * n + a for n, a in zip(inserts, [*actions, ""]))
            cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[a] for a in audit)
            cost += sum(cut for (_, cut), action in zip(facts, actions) if action != "D")
            if best and (cost, audit) >= best[:2]:
                continue
            for roles in product("ua", repeat=audit.count("R") + audit.count("I")):
                given, turns, made = iter(roles), iter(rows), []
                for action in audit:
                    role, text = ("", "") if action == "I" else next(turns)
                    if action in "RI":
                        role = {"u": "user", "a": "assistant"}[next(given)]
                    if action != "D":
                        made.append((role, text))
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in made)):
                    best = (cost, audit, made)
                    break
    return best


@pytest.mark.parametrize("waiting", [1, 1000])
def test_repairs_are_the_cheapest(spark, waiting, monkeypatch):
    monkeypatch.setattr(conversations, "WAITING", waiting)
    draw = random.Random(2)
    # Turns are made up for the test.
    texts = ["Yes.", "No?", "cut off", " \n", "", "Fine! \t", "é."]
    rows = {}
    for conv in range(70):
        rows[conv] = [
            (draw.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]), draw.choice(texts)) for _ in range(draw.randrange(1, 5))
        ]
    table = [(conv, place, role, text, "en") for conv, turns in rows.items() for place, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(draw.sample(table, len(table)), TURNS).repartition(4)
    reports = {r.conv_id: r for r in repair_reports(turns).collect()}
    repaired = {}
    for r in repaired_turns(turns).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(reports) == set(rows)
    for conv, given in rows.items():
        cost, audit, made = cheapest(given)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in made).encode()).hexdigest()
        assert (reports[conv].cost, reports[conv].audit, reports[conv].repaired_sha256) == (cost, audit, digest), given
        assert repaired.get(conv, []) == made


def test_faults_of_odd_turns(spark):
    # Turns are made up for the test.
    rows = [(1, 7, "user", "a.", None), (1, 3, "system", "Be good.", None), (1, None, "user", None, None), (1, 7, "user", "a.", None),
            (1, 9, None, "cut", None), (2, None, "user", "Hi.", None), (2, None, "assistant", "Ho.", None)]
    reports = {r.conv_id: r.asDict() for r in repair_reports(spark.createDataFrame(rows, TURNS)).collect()}
    first = {k: reports[1][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")}
    assert first == {"gaps": 4, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 3, "cost": 9, "audit": "DKKDR"}
    assert (reports[2]["gaps"], reports[2]["illegal"], reports[2]["audit"]) == (0, 0, "IKKI")
    assert repair_reports(spark.createDataFrame([], TURNS)).count() == 0


def test_a_long_conversation_is_settled_on_the_way():
    kept, most = [], 0
    repair = conversations.Repair(lambda *edit: kept.append(edit))
    for place in range(50_000):
        repair.add(("user", "assistant")[place % 2], "x", False, place % 7 == 0)
        most = max(most, len(repair.waiting))
    assert repair.finish() == -(-50_000 // 7) and len(kept) == 50_000
    assert most <= 2 * conversations.WAITING

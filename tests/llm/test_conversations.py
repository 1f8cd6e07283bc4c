"""Conversation repair against every possible edit, and on odd rows; all turns are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import product

from wagewise.llm import conversations as c

PRICES = {"D": 4, "I": 3, "J": 3, "K": 0, "R": 3, "S": 3}


def cheapest(letters: str) -> tuple[int, str]:
    """The least (cost, edits) over all edits with up to two insertions before each row and at the end."""
    found = []
    for rows in product("DKRS", repeat=len(letters)):
        price, kept = 0, []
        for edit, letter in zip(rows, letters, strict=True):
            fault, role = divmod(c.LETTERS.index(letter), 4)
            if edit != "D" and fault > 1:
                break
            price += PRICES[edit] + 3 * (edit != "D" and fault == 1)
            kept.append({"D": "", "K": c.ROLES[role], "R": "u", "S": "a"}[edit])
        else:
            for gaps in product(["", "I", "J", "IJ", "JI"], repeat=len(letters) + 1):
                roles = "".join(g.translate(str.maketrans("IJ", "ua")) + k for g, k in zip(gaps, [*kept, ""], strict=True))
                if re.fullmatch("(s?(ua)+)?", roles):
                    edits = "".join(g + e for g, e in zip(gaps, [*rows, ""], strict=True))
                    found.append((price + 3 * sum(map(len, gaps)), edits.translate(c._NAMES)))
    return min(found)


def test_cells_hold_the_cheapest_edits():
    chance = random.Random(1)
    for _ in range(60):
        letters = "".join(chance.choices(c.LETTERS, k=chance.randint(1, 4)))
        cell = c.span_cell(letters)
        cost, edits = min(cell[0, q] for q in c.COMPLETE)
        assert (cost, edits.translate(c._NAMES)) == cheapest(letters)


def test_long_conversations_and_odd_rows(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "x") for i in range(20_000) if i != 777]
    rows += [(2, None, None, None, "x"), (2, None, None, None, "x"), (None, 5, "user", "Hello?", "x"), (None, 4, "system", "Be kind.", "x"),
             (3, 2, "assistant", "Yes" + "." * 100_000, "x"), (3, 1, "tool", "no end", "x"), (3, 9, "user", "ok?", "x")]
    plans, repaired = c.plan_repairs(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, edits string"))
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (1, 0, 0, 0, 1, 3, "K" * 777 + "I" + "K" * 19_222),
        2: (0, 2, 0, 0, 1, 8, "DD"),
        3: (6, 0, 0, 1, 1, 9, "RKKI"),
        None: (0, 0, 0, 0, 0, 3, "KKI"),
    }
    turns = repaired.orderBy("position", "nth").collect()
    assert [r["role"] for r in turns if r["conv_id"] == 1] == ["user", "assistant"] * 10_000
    assert [(r["role"], r["text"]) for r in turns if r["conv_id"] is None] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "")]
    assert sum(r["text"] == "" for r in turns) == 3


def test_no_conversations(spark):
    assert c.repair_report(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0

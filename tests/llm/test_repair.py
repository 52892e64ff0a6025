"""Dialogue repair against aligning with every possible role string."""

from __future__ import annotations

import random

from cadence.llm.repair import cheapest_edits, faults, repaired_dialogues


def by_brute_force(initials: tuple, marks: tuple) -> tuple[int, str]:
    """The cheapest edits over all role strings, ties by letters; every cell keeps cost and letters."""
    n, found = len(marks), []
    for target in ["", *(s + "ua" * m for m in range(1, n + 3) for s in ("", "s"))]:
        cells = {(n, len(target)): (0, "")}
        for i in range(n, -1, -1):
            for j in range(len(target), -1, -1):
                ways = [cells[i, j]] if (i, j) in cells else []
                turn, role = i < n, target[j:j + 1]
                if turn:
                    ways.append((cells[i + 1, j][0] + 4, "D" + cells[i + 1, j][1]))
                if role in ("u", "a"):
                    ways.append((cells[i, j + 1][0] + 3, "I" + cells[i, j + 1][1]))
                if turn and role and marks[i] not in ("blank", "duplicate"):
                    cost, letters = cells[i + 1, j + 1]
                    cost += 3 * (marks[i] == "truncated")
                    ways += [(cost, "K" + letters)] * (initials[i] == role) + [(cost + 3, "R" + letters)] * (role != "s")
                cells[i, j] = min(ways, default=(10**9, ""))
        found.append(cells[0, 0])
    return min(found)


def test_cheapest_edits():
    rng = random.Random(5)
    for _ in range(600):
        n = rng.randint(0, 8)
        initials = tuple(rng.choices(["u", "a", "s", " ", ""], [5, 5, 2, 1, 1], k=n))
        marks = tuple(rng.choices(["", "blank", "duplicate", "truncated"], [6, 2, 1, 2], k=n))
        want = by_brute_force(initials, marks)
        for block in (1, 2, 3, 256):
            assert cheapest_edits(initials, marks, block) == want, (initials, marks, block)


def test_a_very_long_dialogue():
    initials, marks = ("u", "a") * 5000, ("", "", "truncated", "") * 2500
    assert cheapest_edits(initials, marks) == (7500, "K" * 10000)
    assert cheapest_edits(("u",) * 3000, ("",) * 3000)[0] == 3 * 1500


def test_faults():
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", "Hi."), ("user", " \n"), ("user", "so"), ("user", "so"), ("user", "Yes! \t")]
    assert faults(*map(list, zip(*turns))) == ["", "duplicate", "", "blank", "truncated", "duplicate", ""]


def test_repaired_dialogues(spark):
    """Dialogues made up here: one sound, one with faults, one without any turn left, one of odd rows."""
    rows = [(1, 0, "system", "Be kind.", True, 1), (1, 1, "user", "Hello.", True, 1), (1, 2, "assistant", "Hello!", True, 1),
            (2, 5, "assistant", "Yes.", True, 1), (2, 1, "user", "Well?", True, 1), (2, 1, "user", "Well?", True, 1),
            (2, 7, "user", "And", True, 1), (3, 0, "user", "Gone.", False, 1),
            (None, None, None, None, True, 1), (None, None, "user", "Is it?", True, 1)]
    turns = spark.createDataFrame(rows, "talk long, turn long, role string, text string, here boolean, cost long")
    found = {r.talk: r for r in repaired_dialogues(turns, "talk", "turn", "role", "text", turns.here).collect()}
    assert set(found) == {1, 2, 3, None}

    def told(talk):
        return [tuple(x) for x in found[talk].repaired]

    assert found[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert told(1) == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Hello!")]
    assert found[2][1:8] == (4, 0, 1, 1, 1, 8, "KDKD")
    assert told(2) == [("user", "Well?"), ("assistant", "Yes.")]
    assert found[3][1:8] == (0, 0, 0, 0, 0, 0, "") and told(3) == []
    assert found[None].blank == 1 and found[None].audit == "DKI"
    assert told(None) == [("user", "Is it?"), ("assistant", "")]
    assert repaired_dialogues(turns.limit(0), "talk", "turn", "role", "text").count() == 0

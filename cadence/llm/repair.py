"""Repair the structure of dialogues: align their turns with the alternating roles of a sound dialogue.

A sound dialogue has no turns, or user and assistant in turn, with one system turn before them at most.
Its role string thus is known for every length.  The turns are aligned with the strings of all
feasible lengths by edit distance (Wagner and Fischer).  As all these strings end alike, counted from
their ends they share one table with a column for each length.  Only cells in a band are filled
(Ukkonen): what lies further off the diagonal needs more edits than a repair found before.  The
cheapest lengths are traced back, and the edits that come first in order of letters win.

Long dialogues are aligned in blocks from the last to the first.  What follows a block matters to it only
by its cost and by whether it is empty, odd or even in length, so blocks change no result and keep the
table small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Costs: a new role or an inserted turn, a deleted turn, a truncated turn that stays.
CHANGE, DELETE, TRUNCATED = 3, 4, 3
NEVER = 1 << 28
#: Turns of a block.
BLOCK = 256
BLANKS = " \t\n\v\f\r"
LEGAL = {"su", "ua", "au"}
#: What may follow a place in a dialogue: nothing, or an odd or even number of turns.
EMPTY, ODD, EVEN = 0, 1, 2


def faults(roles: list[str], texts: list[str]) -> list[str]:
    """The first fault of each turn: blank, duplicate, truncated or none."""
    seen, out = set(), []
    for turn in zip(roles, texts, strict=True):
        told = turn[1].rstrip(BLANKS)
        out.append("blank" if not told else "duplicate" if turn in seen else "" if told[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


class Block:
    """Costs of aligning some turns, given cost and edits of what follows them for each of its kinds."""

    def __init__(self, initials: list[str], marks: list[str], costs: list[int], audits: list[str]):
        self.initials, self.costs, self.after, n = initials, costs, audits, len(marks)
        self.stay = [NEVER if m in ("blank", "duplicate") else TRUNCATED if m else 0 for m in marks]
        quick, awaited = 0, "u"     # a repair without looking ahead
        for initial, stay in zip(initials, self.stay, strict=True):
            quick += DELETE if stay == NEVER else stay + CHANGE * (initial != awaited)
            awaited = awaited if stay == NEVER else "a" if awaited == "u" else "u"
        most = min(quick, DELETE * n) + 4 * CHANGE      # roles of both neighbours may have to change sides
        self.low, self.high = most // DELETE + 1, most // CHANGE + 3
        off = np.arange(-self.low, self.high + 1)       # turns of the string beyond those of the dialogue
        last = np.full(len(off), NEVER)
        last[self.low:self.low + 3] = costs
        self.rows = [np.minimum.accumulate(last - CHANGE * off) + CHANGE * off]
        for i in reversed(range(n)):
            left = off + n - i
            role = np.where(left % 2 == 0, CHANGE * (initials[i] != "u"), CHANGE * (initials[i] != "a"))
            below = self.rows[-1]
            best = np.minimum(np.r_[below[1:], NEVER] + DELETE, np.where(left > 0, below + role + self.stay[i], NEVER))
            best[left < 0] = NEVER
            self.rows.append(np.minimum(np.minimum.accumulate(best - CHANGE * off) + CHANGE * off, NEVER))
        self.rows.reverse()

    def cost(self, i: int, left: int) -> int:
        at = left - (len(self.stay) - i) + self.low
        return int(self.rows[i][at]) if 0 <= at < len(self.rows[i]) else NEVER

    def trace(self, i: int, left: int) -> str:
        """The first in order of letters among the cheapest edits from turn i on, with so many turns of the string left."""
        out, n = [], len(self.stay)
        while i < n or left > EVEN or self.cost(n, left) < self.costs[left]:
            now, step = self.cost(i, left), (0, 1)
            if i < n and self.cost(i + 1, left) + DELETE == now:
                letter, step = "D", (1, 0)
            elif left and self.cost(i, left - 1) + CHANGE == now:
                letter = "I"
            else:
                kept = self.initials[i] == ("a" if left % 2 else "u") and self.cost(i + 1, left - 1) + self.stay[i] == now
                letter, step = "K" if kept else "R", (1, 1)
            out.append(letter)
            i, left = i + step[0], left - step[1]
        return "".join(out) + self.after[left]

    def best(self, i: int, kind: int) -> tuple[int, str]:
        """Cost and edits from turn i on, over all lengths of one kind."""
        first = len(self.stay) - i - self.low
        lengths = [0] if kind == EMPTY else range(max(kind, first + (first + kind) % 2), first + len(self.rows[i]), 2)
        found = [(self.cost(i, x), x) for x in lengths]
        least = min(found, default=(NEVER, 0))[0]
        return (least, min(self.trace(i, x) for c, x in found if c == least)) if least < NEVER else (NEVER, "")


@lru_cache(maxsize=4096)
def cheapest_edits(initials: tuple[str, ...], marks: tuple[str, ...], block: int = BLOCK) -> tuple[int, str]:
    """The least cost of a repair and its edits: D(elete), I(nsert), K(eep) and R(ole changed).

    Dialogues are alike in the initials of their roles and their faults, so the last results are remembered.
    """
    found = [(0, ""), (NEVER, ""), (NEVER, "")]
    opened = (NEVER, "")        # a system turn comes first, at this turn or later
    for first in reversed(range(0, len(marks), block)):
        part = Block(initials[first:first + block], marks[first:first + block], *map(list, zip(*found, strict=True)))
        for i in reversed(range(len(part.stay))):
            options = [(opened[0] + DELETE, "D" + opened[1])]
            if part.initials[i] == "s" and part.stay[i] < NEVER:
                cost, audit = part.best(i + 1, EVEN)
                options.append((cost + part.stay[i], "K" + audit))
            opened = min(options) if min(options)[0] < NEVER else (NEVER, "")
        found = [part.best(0, kind) for kind in (EMPTY, ODD, EVEN)]
    return min(found[EMPTY], found[EVEN], opened)


def edited(roles: list[str], texts: list[str], audit: str) -> tuple[list[str], list[str]]:
    """Roles and texts after these edits."""
    length = len(audit) - audit.count("D")
    new, i = ([], []), 0
    for letter in audit:
        if letter != "D":
            awaited = "assistant" if (length - len(new[0])) % 2 else "user"
            new[0].append(roles[i] if letter == "K" else awaited)
            new[1].append("" if letter == "I" else texts[i])
        i += letter != "I"
    return new


REPAIRED = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "roles array<string>, texts array<string>")


def repaired_dialogues(turns: DataFrame, dialogue: str, turn: str, role: str, text: str, present: Column | None = None) -> DataFrame:
    """One row for each dialogue: its faults, the cheapest repair and the ``repaired`` turns (role, text).

    Turns come in order of their number, those without one first; ties follow role and text.  A null role or
    text is one space.  ``gaps`` counts numbers missing between the first and last turn.  Each turn counts
    for its first fault: ``blank``, ``duplicate`` (role and text came before) or ``truncated`` (the end is
    not one of ``.!?``).  ``illegal`` counts neighbours whose roles may not follow each other.  ``audit``
    has a letter for each edit of the repair: K(eep), D(elete), R(ole changed) or I(nserted, without text).
    Blank and duplicate turns are always deleted.  Rows where ``present`` is false are no turns, but their
    dialogue has a result.  Rows without a dialogue form one together.
    """
    one = F.struct(F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
                   F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text"))
    rows = turns.select(F.col(dialogue).alias("dialogue"), (one if present is None else F.when(present, one)).alias("one"))
    whole = rows.groupBy("dialogue").agg(F.sort_array(F.collect_list("one")).alias("turns"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("turns")
            ends = lists.offsets.to_pylist()
            numbers, roles, texts = (x.to_pylist() for x in lists.values.flatten())
            out = []
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                own, words = roles[a:b], texts[a:b]
                marks = faults(own, words)
                cost, audit = cheapest_edits(tuple(r[:1] for r in own), tuple(marks))
                known = {x for x in numbers[a:b] if x is not None}
                out.append((max(known) - min(known) + 1 - len(known) if known else 0,
                            marks.count("blank"), marks.count("duplicate"), marks.count("truncated"),
                            sum(x[:1] + y[:1] not in LEGAL for x, y in zip(own, own[1:])), cost, audit, *edited(own, words, audit)))
            names = [f.split()[0] for f in REPAIRED.split(", ")]
            types = [pa.int64()] * 6 + [pa.string()] + [pa.list_(pa.string())] * 2
            columns = zip(*out, strict=True) if out else [()] * len(names)
            yield pa.record_batch({"dialogue": batch.column("dialogue")} | {
                n: pa.array(c, t) for n, c, t in zip(names, columns, types, strict=True)})

    found = whole.mapInArrow(repair, f"dialogue {turns.schema[dialogue].dataType.simpleString()}, {REPAIRED}")
    return found.select(F.col("dialogue").alias(dialogue), *(F.col(c) for c in found.columns[1:-2]),
                        F.arrays_zip(F.col("roles").alias("role"), F.col("texts").alias("text")).alias("repaired"))

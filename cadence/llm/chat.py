"""Training dialogues from every participant's point of view.

A dialogue with several speakers becomes one example for each of them: that speaker's
turns are the assistant's, all others are users with their names, and system turns stay.
The mask lists the stretches of the text that the model learns to write: the assistant's
turns with their end marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|turn|>", "<|end|>"
#: Longer dialogues become several examples, each of so many turns.
TURNS = 1000
#: Turns are gathered by ranges of their numbers.
RANGE = 1000
#: The range of turns without a number, and more turns than an array can hold.
LAST, ALL = 2**62, 2**31 - 1


def in_parts(rows: DataFrame, turns_each: int) -> DataFrame:
    """Sorted turns of each dialogue and ``part``, cut by position; rows hold a dialogue, a range and an entry.

    Counts of the ranges tell where each one begins, so that no task sorts a whole long dialogue.
    """
    ranges = rows.groupBy("dialogue", "range").agg(F.array_sort(F.collect_set("entry")).alias("turns"))
    earlier = Window.partitionBy("dialogue").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = ranges.select("dialogue", "range", F.size("turns").alias("n")).select(
        F.col("dialogue").alias("of"), F.col("range").alias("at"), F.sum("n").over(earlier).alias("begin")).where("begin > 0")
    placed = ranges.join(begins, F.col("dialogue").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")), "left")
    pieces = placed.withColumn("begin", F.coalesce("begin", F.lit(0))).withColumn("part", F.explode(F.expr(
        f"sequence(begin div {turns_each}, (begin + size(turns) - 1) div {turns_each})")))
    piece = F.expr(f"""slice(turns, cast(greatest(part * {turns_each} - begin, 0) + 1 as int),
        cast((part + 1) * {turns_each} - greatest(part * {turns_each}, begin) as int))""")
    return pieces.groupBy("dialogue", "part").agg(F.array_sort(F.flatten(F.collect_list(piece))).alias("turns"))


def perspectives(turns: DataFrame, dialogue: str, turn: str, speaker: str, text: str, system: str = "system",
                 turns_each: int | None = TURNS) -> DataFrame:
    """One row for each dialogue, ``part`` of up to ``turns_each`` turns (None: the whole dialogue), and ``participant``.

    ``text`` is the rendered dialogue and ``mask`` an array of (first, last) with character positions
    from 0, the last one excluded.  Turns without a number come last, equal numbers in the order
    of speaker and text; repeated turns count once.  Null speakers are unnamed users and get no
    example of their own; null texts are empty.  Marks inside a text lose their first character.
    """
    said = F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\|(?:turn|end)\|>)", "$1")
    rows = turns.select(
        F.col(dialogue).alias("dialogue"), F.coalesce(F.floor(F.col(turn) / RANGE), F.lit(LAST)).alias("range"),
        F.struct(F.col(turn).isNull().alias("late"), F.col(turn).alias("turn"), F.col(speaker).alias("speaker"),
                 said.alias("said")).alias("entry"))
    whole = in_parts(rows, turns_each or ALL)
    each = whole.withColumn("participant", F.explode(F.expr(
        f"array_distinct(filter(turns.speaker, s -> s is not null and s <> '{system}'))")))
    lines = each.withColumn("lines", F.expr(f"""transform(turns, t -> named_struct(
        'head', concat('{START}', case when t.speaker = participant then 'assistant' when t.speaker = '{system}' then 'system'
                 else concat('user', coalesce(concat(' ', t.speaker), '')) end, '\\n'),
        'body', concat(t.said, '{END}'), 'own', t.speaker <=> participant))"""))
    mask = F.expr("""aggregate(lines, named_struct('at', 0, 'mask', cast(array() as array<struct<first: int, last: int>>)),
        (s, l) -> named_struct('at', s.at + length(l.head) + length(l.body) + 1,
            'mask', if(l.own, array_append(s.mask, named_struct('first', s.at + length(l.head),
                'last', s.at + length(l.head) + length(l.body))), s.mask)), s -> s.mask)""")
    return lines.select(F.col("dialogue").alias(dialogue), "part", "participant", F.expr(
        "concat(array_join(transform(lines, l -> concat(l.head, l.body)), '\\n'), '\\n')").alias("text"), mask.alias("mask"))

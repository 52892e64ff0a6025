"""Phrase mining: word sequences that occur together far more often than their parts suggest.

The texts form a weighted graph.  Every position of a text adds the longest run of up to five words
that begins there; equal runs are summed up.  Such a run is an edge between the two shorter runs that
it covers without its last and without its first word.  A shorter run's count is the flow through
its node: the edges that begin with it, and the places where a piece of text ends before the
longest run is full.  So one shuffle of the longest runs gives the counts of all lengths.

A phrase that every time goes on with the same word, or follows the same word, lies on a path
without branches.  Such paths are compacted: only the longer phrase is kept.

Most pairs of words are too rare to lie in any phrase.  Pairs are counted first, and the frequent
ones are marked in a bitmap of fixed size.  A run ends early before a pair without a mark, which
changes no count of a frequent phrase.  A pair that shares its mark with a frequent one costs
time, never exactness.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.stretches import LOWER, mixed, running_sums, slices, stretch_keys, word_keys, words
from cadence.plans.store import new_run_dir, write_table

#: Words of the longest phrase.
LONGEST = 5
#: Marks for frequent pairs: 2**27 bits, 16 MB.
MARKS = 1 << 27
#: Bytes of text looked at together.
SLICE = 4 << 20
LINE = 10
#: Lower-cased bytes, where what ends a piece of text (.,;:!? and line breaks) is a line feed.
PIECES = LOWER.copy()
PIECES[list(b".,;:!?\n\x0b\x0c\r")] = LINE


class Pieces:
    """The words of a slice of texts, with keys, and whether the next word follows in the same piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, groups: np.ndarray):
        self.data = PIECES[data]
        self.starts, self.ends, firsts = words(self.data, offsets)
        self.group = np.repeat(groups, np.diff(firsts))
        piece = np.cumsum(self.data == LINE)[self.starts] if len(data) else self.starts
        self.joined = np.zeros(len(self.starts), bool)
        self.joined[:-1] = piece[1:] == piece[:-1]
        last = firsts[1:] - 1
        self.joined[last[last >= 0]] = False
        self.sums = running_sums(word_keys(self.data, self.starts, self.ends))

    def keys(self, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Keys, within this slice, of the runs of so many words that begin at these words."""
        own = stretch_keys(self.sums, at, at + lengths)
        return mixed(own + mixed(self.group[at].astype(np.uint64) * np.uint64(8) + lengths.astype(np.uint64)))

    def texts(self, at: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The words of these runs, joined by one space."""
        of = spread(at, lengths)
        sizes = self.ends[of] - self.starts[of] + 1
        places = spread(self.starts[of], sizes)
        closing = np.cumsum(sizes) - 1
        out = self.data[np.minimum(places, len(self.data) - 1)]
        out[closing] = 32
        ends = np.cumsum(lengths) - 1       # the last word of each run loses its space
        keep = np.ones(len(out), bool)
        keep[closing[ends]] = False
        offsets = np.r_[0, closing[ends] - np.arange(len(ends))].astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(out[keep]))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every start, so many numbers as its size says."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def pieces_of(batch: pa.RecordBatch) -> Iterator[tuple[Pieces, pa.Array, np.ndarray]]:
    """The pieces of a batch (group, text), slice by slice, with the names of its groups and a number for each name."""
    coded = batch.column("group").dictionary_encode()
    numbers = np.array([crc32(name.encode()) for name in coded.dictionary.to_pylist()], np.uint64)
    for first, last, data, offsets in slices(batch.column("text"), SLICE):
        groups = coded.indices.to_numpy()[first:last]
        if len(data) <= SLICE:
            yield Pieces(data, offsets, groups), coded.dictionary, numbers
            continue
        breaks = np.flatnonzero(PIECES[data] == LINE) + 1       # one long text, cut between its pieces
        cuts = np.unique(np.r_[0, breaks[np.searchsorted(breaks[:-1], np.arange(SLICE, len(data), SLICE))], len(data)] if len(breaks)
                         else [0, len(data)])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield Pieces(data[a:b], np.array([0, b - a]), groups), coded.dictionary, numbers


def pair_places(found: Pieces, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs of neighbours begin, and the key of each pair, which is the same in all batches."""
    at = np.flatnonzero(found.joined)
    return at, mixed(stretch_keys(found.sums, at, at + 2) + numbers[found.group[at]])


def pair_marks(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap of fixed size that has a mark for each pair of neighbours with ``least`` occurrences."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, _, numbers in pieces_of(batch):
                keys, n = np.unique(pair_places(found, numbers)[1], return_counts=True)
                yield pa.record_batch({"pair": keys.view(np.int64), "n": n})

    often = texts.mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.pmod("pair", F.lit(MARKS)) + 1    # Spark's bitmaps count from 1
    parts = often.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    marks = np.zeros((MARKS // 32768, 4096), np.uint8)
    for part, bits in parts:
        marks[part - 1] = np.frombuffer(bits, np.uint8)
    return marks.reshape(-1)


def longest_runs(texts: DataFrame, least: int) -> DataFrame:
    """(group, run, n): for every position the longest run of words that begins there and may be frequent."""
    shared = texts.sparkSession.sparkContext.broadcast(pair_marks(texts, least))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in batches:
            for found, names, numbers in pieces_of(batch):
                on = np.zeros(len(found.starts) + LONGEST, bool)
                at, place = pair_places(found, numbers)
                place %= np.uint64(MARKS)
                on[at] = (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
                lengths, going = np.ones(len(found.starts), np.int64), np.ones(len(found.starts), bool)
                for step in range(LONGEST - 1):
                    going &= on[step:step + len(going)]
                    lengths += going
                every = np.arange(len(lengths))
                _, one, n = np.unique(found.keys(every, lengths), return_index=True, return_counts=True)
                if len(one):
                    group = names.take(pa.array(found.group[one]))
                    yield pa.record_batch({"group": group, "run": found.texts(one, lengths[one]), "n": n})

    return texts.mapInArrow(runs, "group string, run string, n long").groupBy("group", "run").agg(F.sum("n").alias("n"))


def phrase_counts(runs: DataFrame, least: int) -> DataFrame:
    """(group, phrase, words, a): occurrences of all words and phrases that have ``least`` of them.

    A run passes its count on to every shorter run that it begins with.
    """
    heads = F.expr("transform(sequence(1, size(split(run, ' '))), k -> struct(k AS words, substring_index(run, ' ', k) AS phrase))")
    return (runs.select("group", "n", F.explode(heads).alias("head"))
            .groupBy("group", F.col("head.phrase").alias("phrase"), F.col("head.words").alias("words"))
            .agg(F.sum("n").alias("a")).where(F.col("a") >= least))


def compacted(phrases: DataFrame) -> DataFrame:
    """Phrases without those that always are part of one and the same longer phrase.

    Counts never grow with a phrase's length, so a longer phrase with the same count makes a path
    of equal counts between the two, and looking one word ahead and one word back is enough.
    """
    longer = phrases.where("words > 2")
    inner = longer.select("group", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    return phrases.join(inner, ["group", "phrase", "a"], "left_anti")


def collocations(documents: DataFrame, text: str, group: str, least: int = 100, most: int = 2000) -> DataFrame:
    """The first ``most`` phrases of two to five words of each group, those that stick together most first.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line breaks into pieces, and these at blanks
    and tabs into words; phrases lie within a piece.  ``a`` counts a phrase, overlaps included, and ``n``
    all words of its group.  A phrase with ``least`` occurrences is cut in two where the score
    floor(1000 * a * n / (l * r)) is lowest, ``l`` and ``r`` being the counts of both parts (ties: the
    first such place).  ``rank`` follows score, ``a`` (both falling) and the phrase in byte order.  Null
    texts have no words; rows without a group form the group ``und``.
    """
    home = new_run_dir(documents.sparkSession, "phrases")
    texts = documents.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col(text).alias("text"))
    runs = write_table(longest_runs(texts, least), f"{home}/runs")
    totals = runs.groupBy("group").agg(F.sum("n").alias("n"))
    counts = write_table(phrase_counts(runs, least), f"{home}/counts")
    phrases = counts.where("words > 1")

    part = counts.select("group", F.col("phrase").alias("part"), F.col("a").alias("count"))
    cuts = compacted(phrases).select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("head"), F.expr("substring_index(phrase, ' ', k - words)").alias("tail"))
    cuts = (cuts.join(part.withColumnsRenamed({"part": "head", "count": "l"}), ["group", "head"])
            .join(part.withColumnsRenamed({"part": "tail", "count": "r"}), ["group", "tail"]).join(F.broadcast(totals), "group"))
    big = {c: f"cast({c} AS decimal(19,0))" for c in "alrn"}
    score = F.expr(f"(1000 * {big['a']} * {big['n']}) div ({big['l']} * {big['r']})")
    lowest = cuts.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("group", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select(
        F.col("group").alias(group), "rank", "phrase", "a", "l", "r", "n", "score")

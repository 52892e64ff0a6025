"""Language identification by prediction by partial matching.

For each language a variable-order byte context tree counts which bytes follow the
last 0, 1, 2 and 3 bytes.  A byte's probability blends the orders: each context that
was seen keeps part of its probability back for the next shorter one, as much as it
had different successors (its escape probability).  The counts stay frozen while
texts are scored, so the length of the code for a text is a sum over its four-byte
windows, and the language with the shortest code wins.

The trees are learned from at most ``SAMPLE_DOCS`` whole texts of each language,
chosen by a hash of the key.  A null text or one without a letter is ``und``, score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.stretches import LOWER, slices

#: Texts of each language that the trees are learned from, about.
SAMPLE_DOCS = 2000
#: A text counts for its score as if it had at most so many bytes; else all long texts score 1.
SCORED_BYTES = 64
NO_LANGUAGE = "und"
MARGIN = b"   "


def windows(text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, last row, the four bytes that end at each byte (as one number) and each row's first byte."""
    led = pc.binary_join_element_wise(pa.scalar(MARGIN.decode(), text.type), text.fill_null(""), "")
    for first, last, data, offsets in slices(led):
        data = LOWER[data].astype(np.uint32)
        grams = data.copy()
        for k in (1, 2, 3):
            grams[k:] |= data[:-k] << np.uint32(8 * k)
        yield first, last, grams, offsets


class ContextTrees:
    """Code lengths of four-byte windows, in bits, for every language."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """``grams``: different windows in ascending order; ``counts``: how often each language has them."""
        self.orders = []
        for order in range(4):
            keys, at = np.unique(grams & np.uint32(2 ** (8 * order + 8) - 1), return_inverse=True)
            seen = np.zeros((len(keys) + 1, counts.shape[1]))       # the last row: never seen
            np.add.at(seen, at, counts)
            contexts, at = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, kinds = (np.zeros((len(contexts) + 1, counts.shape[1])) for _ in range(2))
            np.add.at(total, at, seen[:-1])
            np.add.at(kinds, at, seen[:-1] > 0)
            self.orders.append((keys, seen, contexts, total, kinds))
        self.keys, self.bits = grams, self.code_lengths(grams)
        self.shift = np.uint32(max(0, 32 - (4 * len(grams)).bit_length()))
        self.slots = np.zeros(1 << (32 - int(self.shift)), np.int32)
        self.slots[self.slot(grams)] = np.arange(len(grams))

    def slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint32(2654435761)) >> self.shift

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        p = np.full((len(grams), self.orders[0][1].shape[1]), 1 / 256)
        for order, (keys, seen, contexts, total, kinds) in enumerate(self.orders):
            gram = grams & np.uint32(2 ** (8 * order + 8) - 1)
            k, c = find(keys, gram), find(contexts, gram >> np.uint32(8))
            p = np.where(total[c] > 0, (seen[k] + kinds[c] * p) / np.maximum(total[c] + kinds[c], 1), p)
        return -np.log2(p)

    def lengths(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Code length of each stretch of windows; stretches follow each other and none is empty."""
        rows = self.slots[self.slot(grams)]
        other = np.flatnonzero(self.keys[rows] != grams)
        bits = self.bits[rows]
        if len(other):
            keys, at = np.unique(grams[other], return_inverse=True)
            bits[other] = self.code_lengths(keys)[at]
        return np.add.reduceat(bits, starts, axis=0)


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key lies in the sorted keys; len(keys) if it does not."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, len(keys))


def learn_languages(known: DataFrame, key: str, text: str, lang: str,
                    sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], ContextTrees | None]:
    """Languages in order, and their trees, from the rows of ``known`` whose language is not null."""
    known = known.where(F.col(lang).isNotNull()).select(key, text, lang)
    sizes = known.groupBy(lang).count().orderBy(lang).collect()
    langs = [r[0] for r in sizes]
    if not langs:
        return [], None
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    rates = F.create_map(*[F.lit(x) for r in sizes for x in (r[0], sample_docs / r[1])])
    ordinals = F.create_map(*[F.lit(x) for i, r in enumerate(langs) for x in (r, i)])
    sample = known.where(place < rates[F.col(lang)]).select(F.col(text).alias("text"), ordinals[F.col(lang)].alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs_of = batch.column("lang").to_numpy(zero_copy_only=False).astype(np.uint64)
            for first, last, grams, offsets in windows(batch.column("text")):
                own = np.repeat(langs_of[first:last] << np.uint64(32), np.diff(offsets)) | grams
                real = np.ones(len(own), bool)
                for k in range(len(MARGIN)):
                    real[offsets[:-1] + k] = False
                keys, n = np.unique(own[real], return_counts=True)
                yield pa.record_batch({"lang": (keys >> np.uint64(32)).astype(np.int32), "n": n.astype(np.int64),
                                       "gram": (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)})

    counted = (sample.mapInArrow(count, "lang int, n long, gram long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
               .toPandas())
    if not len(counted):
        return langs, None
    grams, at = np.unique(counted["gram"].to_numpy(np.uint32), return_inverse=True)
    counts = np.zeros((len(grams), len(langs)))
    counts[at, counted["lang"].to_numpy()] = counted["n"]
    return langs, ContextTrees(grams, counts)


def identify(docs: DataFrame, text: str, langs: list[str], trees: ContextTrees | None) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for a text column of ``docs``."""
    nothing = F.struct(F.lit(NO_LANGUAGE).alias("lang"), F.lit(0.0).alias("score"))
    if trees is None:
        return nothing
    shared = docs.sparkSession.sparkContext.broadcast((langs, vars(trees)))     # grows with the sample only

    @F.arrow_udf("struct<lang string, score double>")
    def best(texts: pa.Array) -> pa.Array:
        langs, tables = shared.value        # plain arrays, so that workers need no copy of this package
        trees = ContextTrees.__new__(ContextTrees)
        vars(trees).update(tables)
        names, scores = [], []
        for _, _, grams, offsets in windows(texts):
            bits = trees.lengths(grams, offsets[:-1])
            order = bits.argmin(axis=1)
            excess = (bits - bits.min(axis=1, keepdims=True)) * np.minimum(1, SCORED_BYTES / np.diff(offsets))[:, None]
            names += [langs[i] for i in order]
            scores.append(1 / np.exp2(-excess).sum(axis=1))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([*scores, []]))],
                                          ["lang", "score"])

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, best(text)).otherwise(nothing)

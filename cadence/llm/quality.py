"""A linear text-quality classifier: naive Bayes features in a support vector machine.

A text is the set of its n-grams: every four bytes in a row, and runs of two to eight
equal words as signs of repetition, hashed to ``FEATURES`` indicators.  Each
indicator is scaled by the log ratio of how often good and bad texts have it, counted
over all labelled texts.  A linear model with hinge loss is then fitted by dual
coordinate descent on at most ``SAMPLE_DOCS`` texts of each class, chosen by a hash.

Texts are compared whole and case counts.  A null or empty text has no indicator but the
constant one and gets the score of the model's offset.  Without labels of both classes
every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.stretches import slices, word_keys, words

FEATURES = 1 << 17
#: The constant indicator, and how many are kept for runs of equal words.
ALWAYS, RUNS = 0, 7
#: Texts of each class that the linear model is fitted on, about.
SAMPLE_DOCS = 3000
#: Labels of each class whose texts are read, about, where labels lie in a table of their own.
LABELLED_DOCS = 20_000
ROUNDS, LOSS_WEIGHT = 30, 1.0


def indicators(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, last row, then the different features of every row and where each row's begin."""
    for first, last, data, offsets in slices(texts):
        grams = data[3:].astype(np.uint32)
        for k in (1, 2, 3):
            grams |= data[3 - k:len(data) - k].astype(np.uint32) << np.uint32(8 * k)
        grams = ((grams * np.uint32(2654435761)) >> np.uint32(15)) % np.uint32(FEATURES - RUNS - 1) + np.uint32(RUNS + 1)
        row = np.repeat(np.arange(last - first), np.diff(offsets))
        own = row[3:] == row[:-3] if len(row) > 3 else np.zeros(0, bool)
        starts, ends, firsts = words(data, offsets)
        keys = word_keys(data, starts, ends)
        again = np.zeros(len(keys), bool)
        again[1:] = keys[1:] == keys[:-1]
        again[firsts[firsts < len(keys)]] = False
        runs, run = [np.zeros(0, np.int64)], again
        for n in range(1, RUNS + 1):
            runs.append(row[starts[run]] * FEATURES + n)
            run = run & np.r_[False, run[:-1]] if n > 1 else again & np.r_[False, again[:-1]]
        marks = np.zeros((last - first) * FEATURES if last - first < 32 else 0, bool)
        pairs = np.concatenate([np.arange(last - first) * FEATURES + ALWAYS, *runs,
                                row[3:][own] * FEATURES + grams[own]])
        if len(marks):      # few texts: marking is cheaper than sorting
            marks[pairs] = True
            pairs = np.flatnonzero(marks)
        else:
            pairs = np.unique(pairs)
        yield first, last, pairs % FEATURES, np.searchsorted(pairs, np.arange(last - first) * FEATURES)


def class_counts(labelled: DataFrame) -> np.ndarray:
    """How many bad (row 0) and good (row 1) texts have each feature, over all rows of (text, label)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for first, last, features, starts in indicators(batch.column("text")):
                good = np.repeat(labels[first:last], np.diff(np.r_[starts, len(features)])) == 1
                counts[0] += np.bincount(features[~good], minlength=FEATURES)
                counts[1] += np.bincount(features[good], minlength=FEATURES)
        some = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch({"feature": some, "bad": counts[0, some], "good": counts[1, some]})

    found = (labelled.mapInArrow(count, "feature long, bad long, good long")
             .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas())
    counts = np.zeros((2, FEATURES))
    counts[:, found["feature"]] = found[["bad", "good"]].to_numpy().T
    return counts


def descend(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, seed: int = 3) -> np.ndarray:
    """Dual coordinate descent for the hinge loss; both classes weigh the same in total."""
    weights, alpha = np.zeros(FEATURES), np.zeros(len(rows))
    values = [scaled(ratios[x]) for x in rows]
    signs = np.where(labels == 1, 1.0, -1.0)
    most = LOSS_WEIGHT * len(rows) / 2 / np.where(labels == 1, (labels == 1).sum(), (labels != 1).sum())
    rng = np.random.default_rng(seed)
    for _ in range(ROUNDS):
        for i in rng.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slope, 0.0), most[i])      # every row has length 1
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * signs[i] * values[i]
                alpha[i] = new
    return weights


def scaled(values: np.ndarray) -> np.ndarray:
    return values / np.sqrt((values * values).sum())


def labelled_sample(labels: DataFrame, key: str, label: str, most: int = LABELLED_DOCS) -> DataFrame:
    """(key, label) of about ``most`` rows of each class, 0 and 1, chosen by a hash of the key."""
    labels = labels.where(F.col(label).isin(0, 1)).select(key, label)
    rate = F.lit(0.0)
    for r in labels.groupBy(label).count().collect():
        rate = F.when(F.col(label) == r[0], most / r[1]).otherwise(rate)
    return labels.where(F.pmod(F.xxhash64(F.lit(7), key), F.lit(1 << 30)) / float(1 << 30) < rate)


def learn_quality(labelled: DataFrame, key: str, text: str, label: str,
                  sample_docs: int = SAMPLE_DOCS) -> tuple[np.ndarray, np.ndarray] | None:
    """Log-count ratios and weights of all features, from rows labelled 0 or 1."""
    labelled = labelled.where(F.col(label).isin(0, 1)).select(
        F.xxhash64(key).alias("place"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    sizes = {r[0]: r[1] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    counts = class_counts(labelled.select("text", "label")) + 1.0
    ratios = np.log(counts[1] / (sizes[1] + 2)) - np.log(counts[0] / (sizes[0] + 2))
    ratios[ALWAYS] = 1.0
    rate = F.when(F.col("label") == 1, sample_docs / sizes[1]).otherwise(sample_docs / sizes[0])
    sample = labelled.where(F.pmod("place", F.lit(1 << 30)) / float(1 << 30) < rate)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, features, starts in indicators(batch.column("text")):
                yield pa.record_batch({
                    "place": batch.column("place")[first:last], "label": batch.column("label")[first:last],
                    "features": pa.array([x.astype("<i4").tobytes() for x in np.split(features, starts[1:])], pa.binary())})

    rows = sample.mapInArrow(sets, "place long, label int, features binary").toPandas()
    rows = rows.sort_values(["place", "label", "features"])
    features = [np.frombuffer(x, "<i4") for x in rows["features"]]
    return ratios, descend(features, rows["label"].to_numpy(), ratios)


def quality(docs: DataFrame, text: str, model: tuple[np.ndarray, np.ndarray] | None) -> Column:
    """Score of a text column of ``docs``: 0 to 1, higher for texts more like the good ones."""
    if model is None:
        return F.lit(0.5)
    ratios, weights = model
    shared = docs.sparkSession.sparkContext.broadcast((ratios * weights, ratios * ratios))  # FEATURES numbers each

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        pull, squares = shared.value
        out = [np.zeros(0)]
        for _, _, features, starts in indicators(texts):
            margin = np.add.reduceat(pull[features], starts) / np.sqrt(np.add.reduceat(squares[features], starts))
            out.append(1 / (1 + np.exp(-3 * np.clip(margin, -20, 20))))
        return pa.array(np.concatenate(out))

    return score(text)

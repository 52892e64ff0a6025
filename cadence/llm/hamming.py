"""Approximate nearest neighbours by multi-index hashing of binary codes.

A rotation learned on a bounded sample turns vectors into binary codes whose bits lose little.
Codes are split into substrings, and each substring is indexed.  If two codes differ in at most
r bits, one of their m substrings differs in at most r / m bits; so looking up every substring
within that small distance finds all codes within r.  Finds are ranked by their true distance.

A query whose k-th find is so near that closer vectors have codes within r is done.  The others
live where neighbours are hardly nearer than anything else; any substring probes wide enough for
them would meet most of the index.  They compare their codes with whole blocks of codes instead,
within the radius that holds ``HELD`` of the neighbours in the sample, and rank those by distance.

Equal vectors are indexed once, with the k + 1 smallest ids, which is all that an answer can use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.vectors import BLOCK, best, blocks, first_k, matrix, rows_of, sampled, search_blocks
from cadence.plans.store import new_run_dir, write_table

#: Vectors that the rotation and the radius are learned on.
SAMPLE = 4000
#: Bits of a substring, and how many of them a probe may change.
PIECE, FLIPS = 16, 1
HELD = 0.97


class Codes:
    """Rotated sign codes of up to 64 bits."""

    def __init__(self, sample: np.ndarray, k: int, turns: int = 30):
        self.centre = sample.mean(axis=0)
        x = self.unit(sample)
        bits = min(64, x.shape[1])
        _, axes = np.linalg.eigh(x.T @ x)
        axes = axes[:, ::-1][:, :bits]
        turn = np.linalg.qr(np.random.default_rng(5).normal(size=(bits, bits)))[0]
        for _ in range(turns):      # turn the axes so that signs lie close to the values
            u, _, v = np.linalg.svd(np.where(x @ axes @ turn >= 0, 1.0, -1.0).T @ (x @ axes))
            turn = (u @ v).T
        self.axes, self.bits, self.pieces = axes @ turn, bits, -(-bits // PIECE)
        codes, some = self.encode(sample), np.arange(0, len(sample), max(1, len(sample) // 500))
        apart, near = [], []
        for i in some:
            away = ((sample - sample[i]) ** 2).sum(axis=1)
            away[i] = np.inf
            nearest = np.argsort(away)[:k]
            apart.append(np.bitwise_count(codes[nearest] ^ codes[i]))
            near.append(np.sqrt(away[nearest]))
        apart, near = np.concatenate(apart), np.concatenate(near)
        self.radius = int(np.quantile(apart, HELD)) + 1 if len(apart) else bits
        # The distance below which practically all codes are within reach of the substring probes.
        reach = self.pieces * (FLIPS + 1) - 1
        beyond = near[apart > reach]
        self.sure = float(beyond.min()) if len(beyond) else float(near.max(initial=0))

    def unit(self, x: np.ndarray) -> np.ndarray:
        x = x - self.centre
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)

    def encode(self, x: np.ndarray) -> np.ndarray:
        signs = (x - self.centre) @ self.axes >= 0
        return (signs.astype(np.uint64) << np.arange(self.bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def distances(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.sqrt(((x - q) ** 2).sum(axis=1))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each query about its k nearest other rows by Euclidean distance, equal ones by smaller id.

    ``vectors`` has ``id`` and ``vector`` (float, equally many numbers in every row).  Returns query_id,
    rank (from 1), vec_id and score, the distance; fewer rows only where there are fewer candidates.
    """
    spark = vectors.sparkSession
    home = new_run_dir(spark, "hamming")
    _, sample = sampled(vectors, SAMPLE)
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = spark.sparkContext.broadcast(Codes(sample, k))      # made from the sample alone

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = codes.value.encode(matrix(batch.column("vector"))) if batch.num_rows else np.zeros(0, np.uint64)
            yield batch.append_column("code", pa.array(made.view(np.int64)))

    queries = vectors.where(is_query).select("id", "vector")
    # The least k + 1 ids of each vector: a partial limit goes before the shuffle.
    ranked = vectors.select("id", "vector", F.xxhash64("vector").alias("same"))
    ranked = best(ranked.select(F.col("same").alias("query_id"), F.col("id").alias("vec_id"), F.col("vector").alias("score")),
                  k + 1, F.col("vec_id"))
    ranked = ranked.select(F.col("vec_id").alias("id"), F.col("score").alias("vector"))
    coded = write_table(ranked.mapInArrow(encode, "id long, vector array<float>, code long"), f"{home}/data")
    asked = write_table(queries.mapInArrow(encode, "id long, vector array<float>, code long"), f"{home}/queries")

    flips = [0, *(1 << i for i in range(PIECE))]
    pieces = codes.value.pieces

    value = F.expr(f"cast(shiftrightunsigned(code, piece * {PIECE}) & {(1 << PIECE) - 1} as int)")
    index = coded.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))).withColumn("value", value)
    probes = (asked.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
              .withColumn("value", value)
              .withColumn("flip", F.explode(F.array(*map(F.lit, flips)))).withColumn("value", F.expr("value ^ flip")))
    away = F.expr("sqrt(aggregate(zip_with(vector, other, (a, b) -> pow(double(a) - double(b), 2)), 0D, (s, x) -> s + x))")
    met = (index.join(probes.select("piece", "value", F.col("id").alias("query_id"), F.col("vector").alias("other")),
                      ["piece", "value"]).where("id <> query_id")
           .select("query_id", F.col("id").alias("vec_id"), away.alias("score")).distinct())
    close = write_table(best(met, k, F.col("score")), f"{home}/close")
    done = close.groupBy("query_id").agg(F.count("*").alias("n"), F.max("score").alias("last")).where(
        (F.col("n") == k) & (F.col("last") < codes.value.sure))
    open_ = asked.join(done, asked["id"] == done["query_id"], "left_anti")

    n, n_open = coded.count(), open_.count()
    one = F.lit(0).alias("all")

    def spread(rows: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(rows // BLOCK + 1))

    data = blocks(coded.select("id", "vector", "code", one), "all", spread(n), "code")
    wide = blocks(open_.select("id", "vector", "code", one), "all", spread(n_open), "code").toDF(
        "all", "query_ids", "queries", "query_codes")

    def solve(row: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        query_ids, queries = rows_of(row["query_ids"], row["queries"])
        ids, x = rows_of(row["ids"], row["vectors"])
        own = np.frombuffer(row["extra"], "<u8")
        for q, vector, code in zip(query_ids.tolist(), queries, np.frombuffer(row["query_codes"], "<u8"), strict=True):
            apart = np.bitwise_count(own ^ code).astype(np.int64)
            apart[ids == q] = 99
            enough = np.partition(apart, min(k, len(apart)) - 1)[min(k, len(apart)) - 1]
            at = np.flatnonzero((apart <= max(codes.value.radius, enough)) & (apart < 99))
            scores = distances(x[at], vector)
            near = first_k(scores, ids[at], k)
            yield q, ids[at][near], scores[near]

    far = search_blocks(data.join(wide, "all"), solve, "float64")
    return best(close.join(done, "query_id", "left_semi").select("query_id", "vec_id", "score").union(far), k, F.col("score"))

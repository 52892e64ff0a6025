"""Exact search for the largest inner products: a Voronoi join.

Queries and data belong to the cell of their nearest pivot.  For each cell a summary holds
the number of vectors and the largest distance from the pivot.  From two summaries follow
bounds on every inner product between a group of queries and a cell of data.  The cells with
the best lower bounds that hold k vectors set a bar; a cell whose upper bound is below the bar
cannot hold an answer and is not sent to the group.  Groups are solved locally, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.vectors import BLOCK, best, blocks, first_k, matrix, rows_of, sampled, search_blocks
from cadence.plans.store import new_run_dir, write_table

#: Pivots: each cell of data is sent to so many groups of queries at most.
PIVOTS = 16


def largest_products(vectors: DataFrame, is_query: Column, k: int, pivots: int = PIVOTS) -> DataFrame:
    """For each query the k largest inner products with other rows, equal ones by smaller id.

    ``vectors`` has ``id`` and ``vector`` (whole numbers, equally many in every row, small enough for
    float32).  Returns query_id, rank (from 1), vec_id and score; fewer rows where there are fewer candidates.
    """
    spark = vectors.sparkSession
    home = new_run_dir(spark, "voronoi")
    _, points = sampled(vectors, pivots)
    if not len(points):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"))
            far = (x * x).sum(axis=1)[:, None] - 2 * x @ points.T + (points * points).sum(axis=1)
            cell = far.argmin(axis=1) if len(x) else np.zeros(0, np.int64)
            away = np.sqrt(((x - points[cell]) ** 2).sum(axis=1)) if len(x) else np.zeros(0)
            yield pa.record_batch({"id": batch.column("id"), "vector": batch.column("vector"), "is_query": batch.column("is_query"),
                                   "cell": cell.astype(np.int32), "away": away})

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = write_table(vectors.select("id", "vector", is_query.alias("is_query")).mapInArrow(
        place, f"id long, vector {kind}, is_query boolean, cell int, away double"), f"{home}/cells")
    # One row for each pivot.
    summary = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("r"), F.count_if("is_query").alias("queries"),
                                         F.max(F.when(F.col("is_query"), F.col("away"))).alias("rho")).collect()
    sent = []
    for g in (s for s in summary if s.queries):
        centre = points[g.cell]
        bounds = []
        for c in summary:
            middle = centre @ points[c.cell]
            spread = g.rho * np.linalg.norm(points[c.cell]) + c.r * np.linalg.norm(centre) + g.rho * c.r
            bounds.append((middle - spread - 1, middle + spread + 1, c.n, c.cell))
        bar, held = -np.inf, 0
        for low, _, n, _ in sorted(bounds, reverse=True):
            held += n
            if held > k:        # one may be the query itself
                bar = low
                break
        sent += [(g.cell, cell) for _, high, _, cell in bounds if high >= bar]
    plan = spark.createDataFrame(sent, "group int, cell int")
    sizes = spark.createDataFrame([(s.cell, s.n // BLOCK + 1, s.queries // BLOCK + 1) for s in summary],
                                  "cell int, parts long, query_parts long")
    cut = placed.join(sizes, "cell")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    data = blocks(cut.select("id", "vector", "cell", "parts"), "cell", part)
    asked = blocks(cut.where("is_query").select("id", "vector", F.col("cell").alias("group"), F.col("query_parts").alias("parts")),
                   "group", part).toDF("group", "query_ids", "queries")

    def solve(row: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        query_ids, queries = rows_of(row["query_ids"], row["queries"])
        ids, x = rows_of(row["ids"], row["vectors"])
        for q, scores in zip(query_ids.tolist(), queries @ x.T, strict=True):   # whole numbers: exact below 2**53
            other = ids != q
            near = first_k(-scores[other], ids[other], k)
            yield q, ids[other][near], scores[other][near]

    return best(search_blocks(data.join(plan, "cell").join(asked, "group"), solve, "int64"), k, F.desc("score"))

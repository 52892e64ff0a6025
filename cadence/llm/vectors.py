"""Blocks of vectors: the unit in which vector searches ship and compare data."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, about.
BLOCK = 4096


def usable(vector: str) -> Column:
    """True for a vector that has components, all of them finite numbers."""
    return F.coalesce(F.expr(f"size({vector}) > 0 and forall({vector}, x -> x is not null and abs(x) < double('infinity'))"),
                      F.lit(False))


def matrix(column: pa.Array, kind: str = "<f8") -> np.ndarray:
    """The vectors of an Arrow list column as rows; all have the same length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def blocks(vectors: DataFrame, group: str, part: Column, extra: str = "") -> DataFrame:
    """Pack rows (id, vector, group and maybe a column ``extra``) into one row for each group and part."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        packed = {group: table.column(group)[:1], "ids": [table.column("id").to_numpy().astype("<i8").tobytes()],
                  "vectors": [matrix(table.column("vector"), "<f4").tobytes()]}
        if extra:
            packed["extra"] = [table.column(extra).to_numpy().astype("<i8").tobytes()]
        return pa.table(packed)

    return vectors.withColumn("_part", part).groupBy(group, "_part").applyInArrow(
        pack, f"{group} int, ids binary, vectors binary" + (", extra binary" if extra else ""))


def rows_of(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    return ids, np.frombuffer(vectors, "<f4").reshape(len(ids), -1).astype(np.float64)


def first_k(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k least scores in order, equal ones by id."""
    if len(scores) > k:
        near = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], scores[near]))][:k]


def search_blocks(pairs: DataFrame, solve: Callable[[dict], Iterator[tuple[int, np.ndarray, np.ndarray]]],
                  score: str) -> DataFrame:
    """Apply ``solve`` to each pair of a query block and a data block; it gives (query, ids, scores)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = list(solve({c: batch.column(c)[row].as_py() for c in batch.schema.names}))
                yield pa.record_batch({
                    "query_id": np.repeat([q for q, _, _ in found], [len(x) for _, x, _ in found]).astype(np.int64),
                    "vec_id": np.concatenate([np.zeros(0, np.int64), *[x for _, x, _ in found]]),
                    "score": np.concatenate([np.zeros(0), *[x for _, _, x in found]]).astype(score)})

    return pairs.mapInArrow(run, f"query_id long, vec_id long, score {'long' if score == 'int64' else 'double'}")


def best(found: DataFrame, k: int, order: Column) -> DataFrame:
    """The k first of each query's finds, numbered from 1."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def sampled(vectors: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """n vectors chosen by a hash of their ids, and the ids."""
    rows: pd.DataFrame = vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(n).toPandas()
    if rows.empty:
        return np.zeros(0, np.int64), np.zeros((0, 0))
    return rows["id"].to_numpy(np.int64), np.array(rows["vector"].tolist(), np.float64).reshape(len(rows), -1)

"""Mix sources to target weights over output shards.

Every source is cut into blocks by a hash of its rows' keys.  A source's target, in
size units, becomes a quota of blocks: whole passes over all its blocks, then part of
one more pass in a random order of the blocks.  Large rows are chosen for that pass one by
one, so that the small ones can still fill the rest; then blocks of small rows follow, the last
one only in part.  So the source ends within one small row of its target, unless a single row
is larger than both what is to be taken and what is to be left.

A splitting tree deals the quotas out: the blocks of all sources are divided between
the left and the right half of the shards by a multivariate hypergeometric draw, each
half is divided again, and so on down to single shards.  So every shard gets a random
mix with exact totals.  Each source then deals its permuted blocks to the shards in turn.

The plan holds a few numbers for each source and shard on the driver; rows never go there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.plans.store import new_run_dir, write_table

#: A source has at most so many blocks, and about so many rows in each at least.
BLOCKS, BLOCK_ROWS = 4096, 64
#: Rows over this part of a mean block are large; a source has fewer than BLOCKS / LARGE of them.
LARGE = 1 / 16


def level_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> np.ndarray:
    """Share ``total`` by weight; no source gets over ``most`` times its size, the excess is shared again."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    full = np.zeros(len(sizes), bool)
    while True:
        rest = weights[~full].sum()
        targets = np.where(full, most * sizes, weights * ((total - most * sizes[full].sum()) / rest if rest else 0))
        over = ~full & (targets > most * sizes)
        if not over.any():
            return targets
        full |= over


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (rows) for each shard (columns); shards get equal numbers, give or take one."""
    if shards == 1:
        return quotas[:, None]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.hstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def last_pass(units: pd.DataFrame) -> pd.DataFrame:
    """What one source's last pass takes: large rows (``row`` is their size), and blocks (``row`` is -1).

    Adds ``last``, whether the pass takes the unit, and for blocks ``rank``, their place in the random
    order, and ``room``, what the block's small rows may fill; ``partial`` blocks have more than that.
    """
    units = units.sort_values(["_order", "block"], ignore_index=True)
    blocks = units[units["row"] < 0].reset_index(drop=True)
    large = units[units["row"] >= 0].sort_values("size", ascending=False, kind="stable", ignore_index=True)
    room = units["rest"].iloc[0]
    spare = blocks["size"].sum() - room
    early = dict(zip(blocks["block"], blocks["size"].cumsum() - blocks["size"] / 2 < room, strict=True))
    last = []
    for block, n in zip(large["block"], large["size"], strict=True):
        last.append(bool(n <= room and (early[block] or n > spare)))
        room, spare = (room - n, spare) if last[-1] else (room, spare - n)
    small = blocks["size"] - blocks["block"].map(large.groupby("block")["size"].sum()).fillna(0).astype(np.int64)
    left = room - (small.cumsum() - small)
    taken = pd.concat([
        large.assign(last=np.array(last, bool), rank=-1, room=0.0, partial=False),
        blocks.assign(last=left > 0, rank=np.arange(len(blocks)), room=left, partial=(left > 0) & (small > left))])
    return taken.drop(columns=["rest", "size"])


def mix_sources(rows: DataFrame, key: str, source: str, size: str, weigh: Callable[[int], float],
                share: float = 1.5, most: float = 2.0, shards: int = 16, seed: int = 7) -> DataFrame:
    """Which shards get each row, and how often.

    ``rows`` needs the columns ``key`` (decides the draw; reruns agree), ``source`` and
    ``size`` (whole, 0 or more).  ``weigh`` gives the weight of the i-th source, sources in
    code-point order, a null source last.  All targets add up to ``share`` times all sizes,
    none exceeds ``most`` times its source.  Returns the given rows with ``source_size``,
    ``target`` and ``shards`` (array of int: one entry for each time the mix takes the row).
    """
    spark = rows.sparkSession
    home = new_run_dir(spark, "mix")
    fine = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BLOCKS)).cast("int")
    placed = write_table(rows.withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), source), F.lit("")), "_fine": fine,
        "_order": F.xxhash64(F.lit(seed), key)}), f"{home}/rows")
    parts = write_table(placed.groupBy("_source", "_fine").agg(F.sum(size).alias("size"), F.count("*").alias("n")),
                        f"{home}/parts")
    sources = sorted(parts.groupBy("_source").agg(F.sum("size"), F.sum("n")).collect(), key=lambda r: (r[0] == "", r[0]))
    sizes = np.array([r[1] for r in sources], np.int64)
    targets = level_targets(sizes, [weigh(i) for i in range(len(sources))], share * sizes.sum(), most)
    passes = np.minimum(np.floor(targets / np.maximum(sizes, 1) + 1e-9), most).astype(int)
    plan = spark.createDataFrame(
        [(r[0], int(r[1]), float(t), int(p), max(0.0, float(t - p * r[1])), n, LARGE * r[1] / n)
         for r, t, p in zip(sources, targets, passes, strict=True) for n in [max(1, min(BLOCKS, r[2] // BLOCK_ROWS))]],
        "_source string, source_size long, target double, passes int, rest double, blocks int, large double")

    # What the last pass takes of each source's blocks and large rows.
    block = F.expr(f"cast(_fine * blocks div {BLOCKS} as int)").alias("block")
    whole = parts.join(plan, "_source").groupBy("_source", block, "passes", "rest").agg(F.sum("size").alias("size"))
    whole = whole.withColumns({"_order": F.xxhash64(F.lit(seed), "_source", "block"), "row": F.lit(-1).cast("long")})
    large = placed.select("_source", "_fine", "_order", F.col(size).alias("row")).join(F.broadcast(plan), "_source").where(
        "row > large").groupBy("_source", block, "passes", "rest", "_order", "row").agg(F.sum("row").alias("size"))
    units = write_table(whole.unionByName(large).groupBy("_source").applyInPandas(
        last_pass, "_source string, block int, _order long, row long, passes int, last boolean, rank int, room double, "
        "partial boolean"), f"{home}/units")
    blocks = units.where("row < 0").withColumn("draws", F.expr("passes + cast(last as int)"))
    quotas = {r[0]: (r[1], r[2]) for r in
              blocks.groupBy("_source").agg(F.sum("draws"), F.count("*")).collect()}
    drawn = np.array([quotas[r[0]][0] for r in sources], np.int64)
    dealt = split_quotas(drawn, shards, np.random.default_rng(seed)).cumsum(axis=1) if len(sources) else []
    edges = spark.createDataFrame([(r[0], quotas[r[0]][1], e.tolist()) for r, e in zip(sources, dealt, strict=True)],
                                  "_source string, own long, edges array<long>")
    deal = F.expr("""if(draws = 0, cast(array() as array<int>), transform(sequence(0, draws - 1),
        pass -> size(filter(edges, e -> e <= pass * own + rank))))""")
    blocks = blocks.join(edges, "_source").withColumn("shards", deal)
    dealt_parts = (parts.select("_source", "_fine").join(plan.drop("passes"), "_source").withColumn("block", block)
                   .select("_source", "_fine", "source_size", "target", "large", "block")
                   .join(blocks.select("_source", "block", "partial", "passes", "room", "shards"), ["_source", "block"]))
    met = placed.join(dealt_parts, ["_source", "_fine"])

    # Of the block in which a source's last pass ends, small rows are taken while they fit.
    fitting = met.where(F.col("partial") & (F.col(size) <= F.col("large"))).select("_source", "_order", size, "room")

    def fit(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["_order", size], ignore_index=True)
        room, left = block["room"].iloc[0], []
        for n in block[size]:
            left.append(n > room)
            room -= 0 if left[-1] else n
        return block.loc[left, ["_source", "_order", size]].drop_duplicates()

    singly = (fitting.groupBy("_source").applyInPandas(fit, f"_source string, _order long, `{size}` long")
              .withColumn("_last", F.lit(False))
              .union(units.where("row >= 0").select("_source", "_order", "row", "last")))
    met = met.join(singly, ["_source", "_order", size], "left")
    # A large row may be taken without its block; then its key decides the shard.
    shards_of = (F.when(F.col("_last") & (F.size("shards") == F.col("passes")),
                        F.array_append("shards", F.pmod("_order", F.lit(shards)).cast("int")))
                 .when(~F.col("_last"), F.slice("shards", F.lit(1), F.col("passes"))).otherwise(F.col("shards")))
    return met.select(*rows.columns, "source_size", "target", shards_of.alias("shards"))


def mixture(rows: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: one row for each time a row is taken, by shard, in random order within it."""
    taken = rows.withColumn("shard", F.explode("shards")).drop("shards")
    return taken.repartition("shard").sortWithinPartitions("shard", F.rand(seed))

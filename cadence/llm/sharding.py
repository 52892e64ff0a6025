"""Cut a table into contiguous shards of nearly equal size.

Rows are put into one global order by ranges, each range adds up its sizes, and
running totals over the ranges (one number each) give every row its place on a
single line from 0 to the total size.  The line is cut at equal distances.

Rows of one group lie side by side in that order.  A cut that falls into a small
group moves to the group's nearer end.  Large groups are taken off the line first:
the largest goes to the emptiest shard, and the line fills what room is left.  Only
a group that no shard has room for stays on the line and may be cut, row by row.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.plans.store import new_run_dir, write_table

#: A group above this part of a shard is placed by itself, so there are at most shards / LARGE_GROUP of them.
LARGE_GROUP = 0.02


def place_large(groups: list[tuple[int, int]], rooms: list[int]) -> dict[int, int]:
    """A shard for each (group, size) that fits into one, largest first; takes its size from ``rooms``."""
    placed = {}
    for group, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        shard = max(range(len(rooms)), key=lambda s: (rooms[s], -s))
        if size <= rooms[shard]:
            placed[group] = shard
            rooms[shard] -= size
    return placed


def shard_by_size(rows: DataFrame, size: str, group: Column, order: Column, shards: int,
                  large_group: float = LARGE_GROUP) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, 2, ... within the shard), in place of columns so named.

    ``size`` names a column of positive whole numbers.  ``group`` (a long, never null) and ``order``
    must be computed from the row alone; rows equal in both are interchangeable.  Pass narrow
    rows: they are written once to the shared folder.  An empty table stays empty; with
    fewer rows than shards some shards have no rows.
    """
    spark = rows.sparkSession
    placed = rows.drop("shard", "slot").withColumns({"_group": group, "_order": order})
    placed = placed.repartitionByRange("_group", "_order", size).withColumn("_range", F.spark_partition_id())
    placed = write_table(placed, f"{new_run_dir(spark, 'shards')}/ranges")
    total = placed.agg(F.sum(size)).first()[0]
    if total is None:
        return placed.drop("_group", "_order", "_range").withColumns(
            {"shard": F.lit(0), "slot": F.lit(0).cast("long")})

    large = placed.groupBy("_group").agg(F.sum(size).alias("n")).where(F.col("n") > large_group * total / shards).collect()
    rooms = [total * (k + 1) // shards - total * k // shards for k in range(shards)]
    whole = spark.createDataFrame(list(place_large([tuple(g) for g in large], rooms).items()), "_group long, _whole int")
    placed = placed.join(F.broadcast(whole), "_group", "left").withColumns({
        "_part": F.when(F.col("_whole").isNull(), F.col(size)).otherwise(0),
        "_one": F.col("_whole").isNull().cast("long")})

    # One row for each range, that is for each task of the sort.
    ranges = placed.groupBy("_range").agg(F.sum("_part"), F.sum("_one"), F.count("*")).orderBy("_range").collect()
    ids = [r[0] for r in ranges]
    before = [[0, *accumulate(r[k] for r in ranges)] for k in (1, 2, 3)]
    bases = spark.createDataFrame(list(zip(ids, *before, strict=False)), "_range int, _size_base long, _line_base long, _row_base long")
    upto = Window.partitionBy("_range").orderBy("_group", "_order", size).rowsBetween(Window.unboundedPreceding, 0)
    line = placed.join(F.broadcast(bases), "_range").withColumns({
        "_end": F.col("_size_base") + F.sum("_part").over(upto),
        "_row": F.when(F.col("_whole").isNull(), F.col("_line_base") + F.sum("_one").over(upto))
                 .otherwise(F.col("_row_base") + F.count("*").over(upto))})

    # The group that each cut of the line falls into: at most one for each cut.
    targets = list(accumulate(rooms))[:-1]
    inside = {ids[min(bisect_right(before[0], t) - 1, len(ids) - 1)] for t in targets}
    begins = F.col("_end") - F.col("_part")
    hit = F.lit(False)
    for t in targets:
        hit = hit | ((begins <= t) & (F.col("_end") > t))
    met = [r[0] for r in line.where(F.col("_range").isin(inside)).where(hit).select("_group").distinct().collect()]
    extents = line.where(F.col("_group").isin(met)).groupBy("_group").agg(F.min(begins), F.max("_end")).collect()
    cuts = []
    for t in targets:
        a, b = next(((a, b) for _, a, b in extents if a <= t < b), (t, t))      # none at the line's end
        cuts.append(t if b - a > large_group * total / shards else a if t - a <= b - t else b)

    # A row on the line belongs to the shard that holds its middle.  In each shard the slots count
    # the rows from the line first, then those of each large group.
    shard = sum(((begins + F.col("_end") >= 2 * c).cast("int") for c in cuts), F.lit(0))
    line = line.withColumns({"shard": F.coalesce("_whole", shard), "_block": F.when(F.col("_whole").isNotNull(), F.col("_group"))})
    earlier = Window.partitionBy("shard").orderBy(F.col("_block").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = line.groupBy("shard", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).select(
        F.col("shard").alias("_shard"), F.col("_block").alias("_of"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    slots = line.join(F.broadcast(blocks), (F.col("shard") == F.col("_shard")) & F.col("_block").eqNullSafe(F.col("_of")))
    return slots.select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", (F.col("_row") + F.col("_shift")).alias("slot"))

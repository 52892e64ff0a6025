"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.plans.store import new_run_dir, write_table


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of the links (a, b).

    Each round ties larger neighbours to the smallest one seen, first from every node to its
    larger neighbours, then to its smaller ones, until every link is a node and its root.
    Rounds are written to the shared folder, so none is computed twice.  Both sides of a join hold as many
    nodes as the links do and are shuffled; none is gathered on the driver.
    """
    home = new_run_dir(links.sparkSession, "components")

    def up(pairs: DataFrame) -> DataFrame:     # each link once, from the larger node to the smaller
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    links, state, turn = write_table(up(links), f"{home}/links"), None, 0
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        stars = up(both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        links = up(stars.join(least.hint("merge"), "a").select("b", "least").toDF("a", "b").union(least.toDF("a", "b")))
        turn += 1
        links = write_table(links, f"{home}/turn-{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        state = now

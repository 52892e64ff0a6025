"""Which tracks listeners like most, in windows that start at every full hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of a window in hours.
HOURS = 24
#: Likes whose windows one task lays out, on average.
LIKES_EACH = 100_000


def hour_number(moment: Column) -> Column:
    """Full hours since 1970-01-01."""
    return F.datediff(moment, F.lit("1970-01-01")) * 24 + F.hour(moment)


def hour_start(hour: Column) -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=hour.cast("int"))


def trending(likes: DataFrame, listeners: DataFrame, tracks: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` liked tracks for each window and country, ties by track id.

    ``likes`` holds user_id, track_id and event_time.  A listener counts once for each window and track,
    however many likes fall into it; repeated rows change nothing.  Likes of unknown listeners or tracks don't count.

    A like is not copied into each of its 24 windows.  It adds one at the first window that no earlier like of
    the same listener and track covers and takes it back after the last one, and a running sum over these steps, added
    up for each country and track, gives the counts.  The number of likes decides how many tasks share the tracks, since
    each lays out a row for every hour in which a track has likes.
    """
    home = listeners.select("user_id", F.coalesce("country", F.lit("")).alias("country"))
    of_pair = Window.partitionBy("user_id", "track_id").orderBy("hour")
    covered = (likes.select("user_id", "track_id", hour_number(F.col("event_time")).alias("hour"))
               .withColumn("opens", F.greatest(F.col("hour") - (HOURS - 1), F.lag("hour").over(of_pair) + 1)))
    known = covered.join(home, "user_id").join(tracks.select("track_id"), "track_id", "left_semi")
    parts = likes.count() // LIKES_EACH + 1
    steps = (known.select("country", "track_id", F.inline(F.array(
                F.struct(F.col("opens").alias("at"), F.lit(1).alias("change")),
                F.struct((F.col("hour") + 1).alias("at"), F.lit(-1).alias("change")))))
             .repartition(parts, "country", "track_id").groupBy("country", "track_id", "at").agg(F.sum("change").alias("change")).where("change <> 0"))
    line = Window.partitionBy("country", "track_id").orderBy("at")
    counts = (steps.withColumn("likes", F.sum("change").over(line)).withColumn("until", F.lead("at").over(line))
              .where("likes > 0"))
    each = counts.select("country", "track_id", "likes", F.explode(F.expr("sequence(at, until - 1)")).alias("hour"))
    place = F.row_number().over(Window.partitionBy("hour", "country").orderBy(F.desc("likes"), "track_id"))
    return each.withColumn("pos", place).where(F.col("pos") <= most).select(
        hour_start(F.col("hour")).alias("window_start"), "country", "pos", "track_id", "likes")

"""How likely a listener is to like a track, learned from past feedback and audio features."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.feedback import each_event

AUDIO = ["danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo"]
#: Weight of the average listener or track against a listener's or track's own feedback, in events.
PRIOR = 10.0
INPUTS = ["user_rate", "track_rate", "taste", "stored", *AUDIO]


def sound(tracks: DataFrame) -> DataFrame:
    """Audio features of each track, scaled to mean 0 and deviation 1; 0 where unknown."""
    known = tracks.select("track_id", *[F.when(~F.isnan(f"audio_features.{c}"), F.col(f"audio_features.{c}")).alias(c) for c in AUDIO])
    scale = known.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in AUDIO for f in (F.avg, F.stddev)]).first()
    return known.select("track_id", *[
        F.coalesce((F.col(c) - F.lit(scale[f"{c}_avg"])) / F.lit(scale[f"{c}_stddev"] or None), F.lit(0.0)).alias(c) for c in AUDIO])


def votes(counted: DataFrame) -> DataFrame:
    """Likes and all votes (likes and dislikes) for each listener and track."""
    return counted.where("code <> 0").groupBy("user_id", "track_id").agg(
        F.count_if(F.col("code") == 1).cast("double").alias("likes"), F.count(F.lit(1)).cast("double").alias("votes"))


def told(events: DataFrame, listeners: DataFrame, tracks: DataFrame, moment: Column) -> DataFrame:
    """Likes and all votes received before ``moment`` for each listener and track, and whether any vote came ``later``.

    One pass over the events serves learning and judging; only one row for each pair meets the listeners and tracks.
    """
    past = F.col("received_at") < moment
    pairs = each_event(events).where("code <> 0").groupBy("user_id", "track_id").agg(
        F.count_if(past & (F.col("code") == 1)).cast("double").alias("likes"), F.count_if(past).cast("double").alias("votes"),
        F.bool_or(~past).alias("later"))
    return pairs.join(listeners.select("user_id"), "user_id", "left_semi").join(tracks.select("track_id"), "track_id", "left_semi")


def profiles(past: DataFrame, sounds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What past votes say of each listener, with the sound of what they liked less that of the rest, and of each track."""
    leaning = 2 * F.col("likes") - F.col("votes")
    listeners = past.join(sounds, "track_id").groupBy("user_id").agg(
        F.sum("likes").alias("user_likes"), F.sum("votes").alias("user_votes"), *[F.sum(leaning * F.col(c)).alias(f"liked_{c}") for c in AUDIO])
    tracks = past.groupBy("track_id").agg(F.sum("likes").alias("track_likes"), F.sum("votes").alias("track_votes"))
    return listeners, tracks


def inputs(pairs: DataFrame, about: tuple[DataFrame, DataFrame], sounds: DataFrame, stored: DataFrame, share: float) -> DataFrame:
    """The model's inputs for pairs of listener and track.

    ``own_likes`` and ``own_votes`` of a pair are taken out of what is known of its listener and track, so that the model never
    learns from the answer itself.  Pairs to be judged have 0 there.
    """
    def known(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    def rate(who: str) -> Column:
        return (known(f"{who}_likes") - F.col("own_likes") + share * PRIOR) / (known(f"{who}_votes") - F.col("own_votes") + PRIOR)

    own = 2 * F.col("own_likes") - F.col("own_votes")
    alike = reduce(Column.__add__, [(known(f"liked_{c}") - own * known(c)) * known(c) for c in AUDIO])
    listeners, tracks = about
    # Rows grow with each join: the join on the pair comes first, and what is known of a track is put together before it is joined.
    rows = (pairs.join(stored.select("user_id", "track_id", F.col("feedback").alias("score")), ["user_id", "track_id"], "left")
            .join(listeners, "user_id", "left").join(sounds.join(tracks, "track_id", "left"), "track_id", "left"))
    return rows.select(*pairs.columns, rate("user").alias("user_rate"), rate("track").alias("track_rate"),
                       (alike / (known("user_votes") - F.col("own_votes") + PRIOR)).alias("taste"),
                       F.greatest(F.lit(-3.0), F.least(F.lit(3.0), known("score"))).alias("stored"), *[known(c).alias(c) for c in AUDIO])


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=INPUTS, outputCol="features").transform(rows)


def learn(past: DataFrame, about: tuple[DataFrame, DataFrame], sounds: DataFrame, stored: DataFrame, share: float):
    """A logistic regression on all past votes; a pair's likes and dislikes weigh as often as they were given."""
    own = past.select("user_id", "track_id", F.col("likes").alias("own_likes"), F.col("votes").alias("own_votes"))
    # Training passes over the rows several times; kept on disk, they are joined only once.
    known = inputs(own, about, sounds, stored, share).select("own_likes", "own_votes", *INPUTS).persist(StorageLevel.DISK_ONLY)
    try:
        labelled = known.select("*", F.inline(F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("own_likes").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("own_votes") - F.col("own_likes")).alias("weight"))))).where("weight > 0")
        return LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50).fit(_assembled(labelled))
    finally:
        known.unpersist()


def judge(model, pairs: DataFrame, about: tuple[DataFrame, DataFrame], sounds: DataFrame, stored: DataFrame, share: float) -> DataFrame:
    """(user_id, track_id, p_like) for pairs of listener and track."""
    asked = pairs.select("user_id", "track_id", F.lit(0.0).alias("own_likes"), F.lit(0.0).alias("own_votes"))
    found = model.transform(_assembled(inputs(asked, about, sounds, stored, share)))
    return found.select("user_id", "track_id", vector_to_array("probability")[1].alias("p_like"))

"""Learning listeners' taste and judging tracks by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import taste
from cadence.plans.store import new_run_dir, write_table
from cadence.session import configure
from cadence.sources.tables import Library


def predicted_likes(spark: SparkSession, data_dir: str, cutoff: str = "2026-06-24", out_dir: str | None = None) -> DataFrame:
    """The chance of a like for every listener and track with feedback from ``cutoff`` on, learned from feedback before it.

    Writes the model and what it knows of listeners and tracks, so that other pairs can be judged later.
    """
    configure(spark)
    lib, out = Library(spark, data_dir), out_dir or new_run_dir(spark, "predicted_likes")
    told = write_table(taste.told(lib.feedback_events, lib.listeners, lib.tracks, F.lit(cutoff).cast("timestamp_ntz")), f"{out}/votes")
    past, later = told.where("votes > 0").drop("later"), told.where("later").select("user_id", "track_id")
    likes, votes = past.agg(F.sum("likes"), F.sum("votes")).first()
    share = likes / votes if votes else 0.5
    if share in (0.0, 1.0) or not votes:        # nothing to tell apart yet
        return later.withColumn("p_like", F.lit(float(share)))
    sounds = write_table(taste.sound(lib.tracks), f"{out}/sounds")
    listeners, tracks = taste.profiles(past, sounds)
    about = write_table(listeners, f"{out}/listeners"), write_table(tracks, f"{out}/tracks")
    model = taste.learn(past, about, sounds, lib.interactions, share)
    model.write().save(f"{out}/model")
    return taste.judge(model, later, about, sounds, lib.interactions, share)

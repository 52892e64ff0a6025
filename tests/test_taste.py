"""Predicted likes: held-out error, no look into the future, and listeners with a plain taste (made up for the test)."""

from __future__ import annotations

import pytest
from conftest import spark_rows
from pyspark.sql import functions as F

from cadence.operators import taste
from cadence.plans.taste import predicted_likes
from cadence.sources.tables import LIBRARY_TABLES, Library, table_path

CUTOFF = "2026-06-24"


def test_later_feedback_teaches_nothing(spark, sf001, tmp_path):
    """Turning all later likes into dislikes and back changes no prediction."""
    for name in LIBRARY_TABLES:
        (tmp_path / f"{name}.parquet").symlink_to(table_path(sf001, name))
    turned = F.when(F.col("received_at") < CUTOFF, F.col("feedback")).when(F.col("feedback") == "LIKE", "DISLIKE").when(
        F.col("feedback") == "DISLIKE", "LIKE").otherwise(F.col("feedback"))
    Library(spark, sf001).feedback_events.withColumn("feedback", turned).write.parquet(f"{tmp_path}/feedback_events.parquet")
    rounded = F.round("p_like", 6).alias("p_like")
    assert spark_rows(predicted_likes(spark, str(tmp_path)).select("user_id", "track_id", rounded)) == spark_rows(
        predicted_likes(spark, sf001).select("user_id", "track_id", rounded))


def test_learns_a_plain_taste(spark):
    """Half of the listeners like only lively tracks, the others only calm ones."""
    zeros = ", ".join(f"0D AS {c}" for c in taste.AUDIO if c != "energy")
    tracks = spark.range(60).selectExpr("concat('t', id) AS track_id", f"struct({zeros}, if(id % 2 = 0, 0.9D, 0.1D) AS energy) AS audio_features")
    pairs = spark.range(40 * 60).selectExpr("concat('u', id % 40) AS user_id", "concat('t', id div 40) AS track_id",
                                            "if(id % 2 = (id div 40) % 2, 1, -1) AS code", "id % 7 = 0 AS later")
    past, sounds = taste.votes(pairs.where("not later")), taste.sound(tracks)
    nothing = spark.createDataFrame([], "user_id string, track_id string, feedback long")
    about = taste.profiles(past, sounds)
    model = taste.learn(past, about, sounds, nothing, 0.5)
    found = taste.judge(model, pairs.where("later"), about, sounds, nothing, 0.5).join(pairs, ["user_id", "track_id"])
    assert found.where("(p_like > 0.5) = (code = 1)").count() == found.count() > 300


def test_reads_feedback_once(spark, sf001, tmp_path):
    """The pass over the events that gives the past votes also gives the pairs to judge."""
    found = predicted_likes(spark, sf001, out_dir=str(tmp_path / "out"))
    assert found.count() > 0 and not [file for file in found.inputFiles() if "feedback_events" in file]

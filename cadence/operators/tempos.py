"""The usual tempo range of artists and listeners, from sketches that add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ["kind", "owner_id", "track_id"]
#: Size of a sketch.  An estimate's rank is off by about 0.4 % of the values; up to this many values are kept exactly.
SKETCH_SIZE = 800
PARTS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def usable(bpm: Column) -> Column:
    return (bpm > 0) & ~F.isnan(bpm)


def tempo_pairs(tracks: DataFrame, heard: DataFrame) -> DataFrame:
    """(kind, owner_id, track_id, bpm): each artist with their tracks, each listener with those they play or saved.

    ``tracks`` holds track_id, artist_ids and bpm, ``heard`` user_id and track_id.  Other columns the two share, such as
    the load they come from, must agree and are kept.  Pairs without a usable tempo are left out.
    """
    shared = [c for c in tracks.columns if c in heard.columns and c != "track_id"]
    with_tempo = tracks.where(usable(F.col("bpm")))
    artists = with_tempo.select(*shared, F.lit("artist").alias("kind"), F.explode("artist_ids").alias("owner_id"), "track_id", "bpm")
    listeners = heard.join(with_tempo.select(*shared, "track_id", "bpm"), [*shared, "track_id"]).select(
        *shared, F.lit("listener").alias("kind"), F.col("user_id").alias("owner_id"), "track_id", "bpm")
    return artists.where("owner_id <> ''").unionByName(listeners)


def sketches(pairs: DataFrame) -> DataFrame:
    """One sketch of the tempos for each owner, with the exact number of pairs."""
    return pairs.groupBy("kind", "owner_id").agg(
        F.count(F.lit(1)).alias("tracks"), F.kll_sketch_agg_double("bpm", SKETCH_SIZE).alias("sketch"))


def tempo_ranges(parts: DataFrame) -> DataFrame:
    """Percentiles for each owner from all sketches stored for them."""
    whole = parts.groupBy("kind", "owner_id").agg(
        F.sum("tracks").alias("tracks"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return whole.select("kind", "owner_id", "tracks", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(p).cast("double")).alias(name) for name, p in PARTS.items()])

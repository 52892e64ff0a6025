"""Tempo ranges that grow load by load.

The first run takes in the library as given.  Every run takes in the loads that no earlier run had, all together, and adds
a step: the pairs it counted, so that none counts twice, and one sketch for each owner they touch.  Ranges are read from the
sketches alone.  A step counts once its record is written, after everything else, so a stopped run leaves no trace.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.merge import load_times
from cadence.operators.tempos import PAIR, sketches, tempo_pairs, tempo_ranges
from cadence.plans.library import LoadChanges
from cadence.plans.store import new_run_dir, write_table
from cadence.session import configure
from cadence.sources import pages as pg
from cadence.sources.tables import Library

STORED = {"taken": "load_id string, step string", "pairs": "kind string, owner_id string, track_id string, step string",
          "sketches": "kind string, owner_id string, tracks long, sketch binary, step string"}


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One of the stored tables, finished steps only."""
    finished = _read(spark, f"{out_dir}/finished/*", "step string").distinct()
    return _read(spark, f"{out_dir}/{table}", STORED[table]).join(F.broadcast(finished), "step", "left_semi").drop("step")


def _add_step(spark: SparkSession, out_dir: str, pairs: DataFrame, loads: DataFrame) -> None:
    """Count pairs that no earlier step has and record the loads they come from."""
    step = f"step-{uuid.uuid4().hex}"
    new = write_table(pairs.join(stored(spark, out_dir, "pairs"), PAIR, "left_anti"), f"{out_dir}/tempos/{step}")
    write_table(new.select(*PAIR), f"{out_dir}/pairs/step={step}")
    write_table(sketches(new), f"{out_dir}/sketches/step={step}")
    write_table(loads.select("load_id"), f"{out_dir}/taken/step={step}")
    write_table(spark.range(1).select(F.lit(step).alias("step")), f"{out_dir}/finished/{step}")


def take_in_library(lib: Library, out_dir: str) -> None:
    heard = lib.user_links.where(F.col("relation").isin("top_track", "saved_track"))
    pairs = tempo_pairs(lib.tracks.select("track_id", "artist_ids", "bpm"),
                        heard.select("user_id", F.col("target_id").alias("track_id")))
    _add_step(lib.spark, out_dir, pairs.groupBy(*PAIR).agg(F.first("bpm").alias("bpm")), lib.spark.createDataFrame([], "load_id string"))


def take_in_loads(pages: DataFrame, out_dir: str) -> None:
    """Add the loads that no earlier step has.  A pair has the tempo of the first load that gives it one."""
    spark = pages.sparkSession
    times = write_table(load_times(pages).join(stored(spark, out_dir, "taken"), "load_id", "left_anti"),
                        f"{out_dir}/arrived/{uuid.uuid4().hex}")
    since = times.agg(F.min("load_time")).first()[0]
    if since is None:
        return
    # Pages from before the first new load are skipped in the files; new pages are copied once, by endpoint.
    fresh = pages.where(F.col("landed_at") >= F.lit(since)).join(times.select("load_id"), "load_id", "left_semi")
    landed = pg.keep_decoded(write_table(fresh, f"{out_dir}/pages/{uuid.uuid4().hex}", ["endpoint"]))
    try:
        changes = LoadChanges(landed, times)
        heard = changes.top_tracks.select("load_id", "user_id", "track_id").unionByName(
            changes.saved_tracks.select("load_id", "user_id", "track_id"))
        tracks = changes.tracks().select("load_id", "load_time", "track_id", "artist_ids", "bpm")
        pairs = tempo_pairs(tracks, heard.join(times, "load_id"))
        first = F.min_by("bpm", F.struct("load_time", "load_id"))
        _add_step(spark, out_dir, pairs.groupBy(*PAIR).agg(first.alias("bpm")), times)
    finally:
        pg.release_decoded(landed)


def usual_tempos(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of tracks and the 10th, 50th and 90th percentile of their tempo for each artist and listener.

    Pass the same ``out_dir`` again to take in only the loads that landed since.
    """
    configure(spark)
    out, lib = out_dir or new_run_dir(spark, "usual_tempos"), Library(spark, data_dir)
    if _read(spark, f"{out}/finished/*", "step string").isEmpty():
        take_in_library(lib, out)
    take_in_loads(lib.api_pages, out)
    return tempo_ranges(stored(spark, out, "sketches"))

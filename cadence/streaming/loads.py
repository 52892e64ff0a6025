"""Publishing whole loads while pages arrive.

Arriving pages are logged batch by batch.  As soon as a load is complete, its pages are decoded, once,
and what they change is stored as a change set: typed rows for each library table.  The library is then
published anew from the table snapshots and the change sets of all complete loads.  Loads apply in the
order of their load times, whatever the order in which they were completed, so tables published early
and late agree.  Unfinished loads leave no trace in them.

A change set counts once it is recorded, after all its tables are written.  A load that is decoded
again, because a stopped run is repeated or because more of its pages landed, counts with the record of
the most pages, so nothing is lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadence.operators.loads import load_progress
from cadence.plans.library import LoadChanges, merged_tables
from cadence.plans.store import write_table
from cadence.sources import pages as pg
from cadence.sources.tables import SCHEMAS, Library, read_stream
from cadence.streaming.sinks import read_batches, write_batch

LOGGED = T.StructType([*SCHEMAS["api_pages"].fields, T.StructField("body_hash", T.LongType())])
RECORD = "load_id string, change_set string, copies long, tracks long"
#: How a load's changes to each table are called.
CHANGES = {"listeners": "listener_rows", "tracks": "tracks", "albums": "albums", "artists": "artists",
           "playlists": "playlist_rows", "user_links": "user_link_pairs", "catalog_links": "catalog_link_pairs"}


def recorded(spark: SparkSession, out_dir: str) -> DataFrame:
    """The change set that counts for each load."""
    try:
        records = spark.read.schema(RECORD).parquet(f"{out_dir}/recorded/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORD)
    best = F.max_by(F.struct("change_set", "copies", "tracks"), F.struct("copies", "change_set"))
    return records.groupBy("load_id").agg(best.alias("best")).select("load_id", "best.*")


class StoredChanges:
    """The recorded change sets, in the form that the merge of the library tables takes."""

    def __init__(self, spark: SparkSession, out_dir: str):
        chosen = recorded(spark, out_dir).select("load_id", "change_set")
        for table, name in CHANGES.items():
            rows = spark.read.parquet(f"{out_dir}/changes/{table}").join(chosen, ["load_id", "change_set"]).drop("change_set")
            setattr(self, name, lambda rows=rows: rows)


def store_changes(pages: DataFrame, copies: DataFrame, out_dir: str, change_set: str) -> None:
    """Decode the pages of whole loads, store what they change, and record it."""
    pg.keep_decoded(pages)
    try:
        write_table(pg.rejected_pages(pages), f"{out_dir}/quarantine/change_set={change_set}")
        changes = LoadChanges(pages)
        for table, name in CHANGES.items():
            written = write_table(getattr(changes, name)(), f"{out_dir}/changes/{table}/change_set={change_set}")
            if table == "tracks":
                tracks = written.groupBy("load_id").agg(F.count(F.lit(1)).alias("tracks"))
    finally:
        pg.release_decoded(pages)
    record = copies.join(tracks, "load_id", "left").select(
        "load_id", F.lit(change_set).alias("change_set"), "copies", F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"))
    write_table(record, f"{out_dir}/recorded/{change_set}")


def publish_complete_loads(lib: Library, out_dir: str) -> str | None:
    """Take in loads that have become complete and publish the library; its folder, or None without such loads."""
    log = read_batches(lib.spark, f"{out_dir}/landed", LOGGED)
    complete = load_progress(log, lib.load_ends).where("complete AND landed > 0").select("load_id")
    copies = (log.select("load_id", "endpoint", "owner_id", "page_no", "landed_at", "body_hash").distinct()
              .groupBy("load_id").agg(F.count(F.lit(1)).alias("copies")))
    change_set = f"set-{uuid.uuid4().hex}"
    new = write_table(copies.join(complete, "load_id").join(recorded(lib.spark, out_dir), ["load_id", "copies"], "left_anti"),
                      f"{out_dir}/ready/{change_set}")
    if new.isEmpty():
        return None
    # Each endpoint's pages lie in a folder of their own, so every body is read and decoded once.
    pages = write_table(log.join(new, "load_id", "left_semi").drop("body_hash"), f"{out_dir}/pages/{change_set}", ["endpoint"])
    store_changes(pages, new, out_dir, change_set)
    published = f"{out_dir}/published/{change_set}"
    for name, table in merged_tables(lib, StoredChanges(lib.spark, out_dir)).items():
        write_table(table, f"{published}/{name}")
    write_table(lib.spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(published).alias("folder")),
                f"{out_dir}/versions/{change_set}")
    return published


def start_load_publishing(lib: Library, pages: DataFrame, out_dir: str) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Sorted files let later reads of single loads skip most of the log.
        logged = batch.withColumn("body_hash", F.xxhash64("body")).sortWithinPartitions("load_id")
        write_batch(logged, f"{out_dir}/landed", batch_id)
        publish_complete_loads(lib, out_dir)

    return (pages.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True).start())


def published_library(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the newest published version, one Parquet table for each library table."""
    try:
        versions = spark.read.schema("published_at timestamp, folder string").parquet(f"{out_dir}/versions/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return versions.agg(F.max_by("folder", "published_at")).first()[0]


def run_load_publishing(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
                        source_dir: str | None = None) -> DataFrame:
    """Take in every page file that has arrived and publish complete loads; the state of each load.

    ``source_dir`` holds the arriving tables, api_pages and load_ends, if they lie apart from the library.
    """
    arriving = source_dir or data_dir
    lib = Library(spark, data_dir, paths={"load_ends": f"{arriving}/load_ends.parquet"})
    stream = read_stream(spark, arriving, "api_pages", max_files_per_trigger)
    start_load_publishing(lib, stream, out_dir).awaitTermination()
    publish_complete_loads(lib, out_dir)        # ends may be announced after the last page
    log = read_batches(spark, f"{out_dir}/landed", LOGGED)
    return (load_progress(log, lib.load_ends).join(recorded(spark, out_dir).select("load_id", "tracks"), "load_id", "left")
            .withColumn("tracks", F.coalesce("tracks", F.lit(0)).cast("bigint")))

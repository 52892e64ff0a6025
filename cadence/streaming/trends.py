"""Trending tracks, kept current while feedback arrives.

Likes are logged by day.  A batch computes anew only the windows that its likes fall into, from the two or three
days of the log that those windows span.  Windows that no arriving like falls into are neither read nor held in
memory, however long the stream runs, and a like that arrives very late still counts.  A listener counts once for each
window, so deliveries and batches that are repeated change nothing, and no list of seen events is needed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cadence.operators.feedback import LATE_AFTER, encode_columns
from cadence.operators.trends import trending
from cadence.sources.tables import Library, read_stream
from cadence.streaming.sinks import read_batches, write_batch

LIKES = "user_id string, track_id string, event_time timestamp_ntz, day date"
LATE = "event_id long, user_id string, track_id string, feedback string, event_time timestamp_ntz, received_at timestamp_ntz"
PLACES = "window_start timestamp_ntz, country string, pos int, track_id string, likes long"


def logged_likes(spark: SparkSession, out_dir: str, days: list) -> DataFrame:
    return spark.read.schema(LIKES).parquet(f"{out_dir}/likes").where(F.col("day").isin(days))


def start_trends(lib: Library, events: DataFrame, out_dir: str) -> StreamingQuery:
    """Keep the most liked tracks current; accepted events over a day late go to ``late`` and count nowhere."""
    code, status, _ = encode_columns(F.col("track_id"), F.col("feedback"))
    late = F.expr(f"received_at > event_time + {LATE_AFTER}")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        accepted = batch.where(status == "ok")
        write_batch(accepted.where(late), f"{out_dir}/late", batch_id)
        likes = accepted.where(~late & (code == 1)).select("user_id", "track_id", "event_time", F.to_date("event_time").alias("day"))
        likes.write.mode("append").partitionBy("day").parquet(f"{out_dir}/likes")
        # One value for each calendar day in the batch.  A like lies in windows that start on its day or the day before.
        days = {row.day for row in likes.select(F.explode(F.array("day", F.date_sub("day", 1))).alias("day")).distinct().collect()}
        if not days:
            return
        span = sorted(days | {day + timedelta(days=1) for day in days})
        places = trending(logged_likes(lib.spark, out_dir, span), lib.listeners, lib.tracks)
        current = places.where(F.to_date("window_start").isin(sorted(days))).withColumn("version", F.lit(batch_id).cast("long"))
        write_batch(current, f"{out_dir}/places", batch_id)

    return (events.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True).start())


def late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events that came too late to count, one row each."""
    return read_batches(spark, f"{out_dir}/late", StructType.fromDDL(LATE)).dropDuplicates(["event_id"])


def current_trends(spark: SparkSession, out_dir: str) -> DataFrame:
    """For each day of window starts, the places from the last batch that touched it."""
    rows = read_batches(spark, f"{out_dir}/places", StructType.fromDDL(f"{PLACES}, version long")).withColumn("day", F.to_date("window_start"))
    newest = rows.groupBy("day").agg(F.max("version").alias("version"))
    return rows.join(newest, ["day", "version"]).drop("day", "version")


def run_trends(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
               source_dir: str | None = None) -> DataFrame:
    """Take in every event file that has arrived; the most liked tracks of all windows so far."""
    stream = read_stream(spark, source_dir or data_dir, "feedback_events", max_files_per_trigger)
    start_trends(Library(spark, data_dir), stream, out_dir).awaitTermination()
    return current_trends(spark, out_dir)

"""Streaming fold of feedback events into net scores.

The event stream is de-duplicated on event_id (exact; the state lives in
RocksDB and is checkpointed), then every micro-batch writes two idempotent
outputs: refused events with their reason, and the batch's summed scores
and arrival times per (user_id, track_id).  Scores are additive, so the current table is the
stored interactions plus the sum over all batch outputs -- independent of
event time, lateness, arrival order and batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadence.operators import feedback
from cadence.sources.tables import Library, read_stream
from cadence.streaming.sinks import read_batches, read_once, use_rocksdb_state, write_batch

SCORE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("track_id", T.StringType()),
    T.StructField("feedback", T.LongType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType())])


def start_feedback_fold(lib: Library, events: DataFrame, out_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the fold of a feedback event stream into ``out_dir``."""
    spark = lib.spark
    use_rocksdb_state(spark)
    listeners, tracks = lib.listeners, lib.tracks

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        with read_once(batch):
            write_batch(feedback.refused_events(batch, listeners, tracks, distinct=True), f"{out_dir}/refused", batch_id)
            write_batch(feedback.accepted_scores(batch, listeners, tracks), f"{out_dir}/scores", batch_id)

    writer = (events.dropDuplicates(["event_id"]).writeStream
              .foreachBatch(per_batch)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_scores(lib: Library, out_dir: str) -> DataFrame:
    """Stored interactions folded with every batch's scores so far."""
    return feedback.fold_scores(lib.interactions, read_batches(lib.spark, f"{out_dir}/scores", SCORE_SCHEMA))


def run_feedback_fold(spark: SparkSession, data_dir: str, out_dir: str,
                      max_files_per_trigger: int | None = None,
                      source_dir: str | None = None) -> DataFrame:
    """Fold every feedback event file that has arrived, then return the
    current net scores."""
    lib = Library(spark, data_dir)
    events = read_stream(spark, source_dir or data_dir, "feedback_events", max_files_per_trigger)
    start_feedback_fold(lib, events, out_dir).awaitTermination()
    return current_scores(lib, out_dir)

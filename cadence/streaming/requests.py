"""Streaming answers to tempo requests against the stored library.

Each micro-batch of requests is matched with the same plan as the batch
job (the library tables are static sides), and its answers and rejects
are written idempotently per batch.  Requests carry unique ids, so the
union of all batch outputs answers each request exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadence.operators import retrieval
from cadence.operators.requests import rejected_requests
from cadence.sources.tables import Library, read_stream
from cadence.streaming.sinks import read_batches, write_batch

ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("track_id", T.StringType()), T.StructField("bpm", T.DoubleType())])


def start_request_answers(lib: Library, requests: DataFrame, out_dir: str,
                          n: int = retrieval.DEFAULT_CAP) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(rejected_requests(batch), f"{out_dir}/rejected", batch_id)
        answers = retrieval.capped_matches(lib, batch, n).select("request_id", "user_id", "track_id", "bpm")
        write_batch(answers, f"{out_dir}/answers", batch_id)

    return (requests.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True).start())


def answers_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/answers", ANSWER_SCHEMA)


def run_request_answers(spark: SparkSession, data_dir: str, out_dir: str,
                        max_files_per_trigger: int | None = None,
                        source_dir: str | None = None) -> DataFrame:
    """Answer every request file that has arrived; return all answers."""
    lib = Library(spark, data_dir)
    stream = read_stream(spark, source_dir or data_dir, "bpm_requests", max_files_per_trigger)
    start_request_answers(lib, stream, out_dir).awaitTermination()
    return answers_so_far(spark, out_dir)

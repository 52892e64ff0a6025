"""Streaming ingestion of landed API pages.

Arriving pages are appended, batch by batch and idempotently, to a landed
page log.  The library is published from the table snapshots as given plus
every logged page, with the same merge as the batch load: loads apply in
load-time order whatever the arrival order, and identical repeated pages
count once, so the published tables equal a batch load over all pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cadence.plans.library import write_library
from cadence.sources.tables import SCHEMAS, Library, read_stream
from cadence.streaming.sinks import read_batches, write_batch


def start_page_landing(pages: DataFrame, out_dir: str) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/landed", batch_id)

    return (pages.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True).start())


def landed_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/landed", SCHEMAS["api_pages"])


def publish(lib: Library, out_dir: str, version: str) -> DataFrame:
    """Merge all landed pages into every table (entities first) and return
    the per-load, per-endpoint report."""
    pages = landed_pages(lib.spark, out_dir)
    return write_library(lib, pages, f"{out_dir}/published/{version}")["report"]


def run_page_ingest(spark: SparkSession, data_dir: str, out_dir: str,
                    max_files_per_trigger: int | None = None, version: str = "v1",
                    source_dir: str | None = None) -> DataFrame:
    """Land every page file that has arrived, then publish the library."""
    lib = Library(spark, data_dir)
    stream = read_stream(spark, source_dir or data_dir, "api_pages", max_files_per_trigger)
    start_page_landing(stream, out_dir).awaitTermination()
    return publish(lib, out_dir, version)

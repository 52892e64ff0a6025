"""Streaming jobs equal their batch forms, across batch splits and a restart."""

from __future__ import annotations

import shutil
import tempfile

from conftest import assert_same, spark_rows
from cadence.plans import accounts, library, matching
from cadence.plans import matching_sql as msql
from cadence.sources.tables import read_table
from cadence.streaming.feedback import run_feedback_fold
from cadence.streaming.pages import run_page_ingest
from cadence.streaming.requests import run_request_answers


def split_files(spark, data_dir, name, parts, dest):
    """Write a table as `parts` files, in an order unrelated to its rows."""
    df = read_table(spark, data_dir, name).repartition(parts)
    df.write.parquet(f"{dest}/all/{name}.parquet")
    return sorted(f for f in __import__("os").listdir(f"{dest}/all/{name}.parquet") if f.endswith(".parquet"))


def stage(dest, name, files):
    import os
    os.makedirs(f"{dest}/src/{name}.parquet", exist_ok=True)
    for f in files:
        shutil.copy(f"{dest}/all/{name}.parquet/{f}", f"{dest}/src/{name}.parquet/{f}")


def test_feedback_stream_restart_equals_batch(spark, sf001):
    tmp = tempfile.mkdtemp(prefix="cadence-test-")
    files = split_files(spark, sf001, "feedback_events", 4, tmp)
    stage(tmp, "feedback_events", files[:2])
    out = f"{tmp}/out"
    run_feedback_fold(spark, sf001, out, max_files_per_trigger=1, source_dir=f"{tmp}/src")
    stage(tmp, "feedback_events", files[2:])
    streamed = run_feedback_fold(spark, sf001, out, max_files_per_trigger=1, source_dir=f"{tmp}/src")
    batch = accounts.merged_interactions(spark, sf001)
    assert spark_rows(streamed) == spark_rows(batch)


def test_request_stream_equals_batch(spark, sf001, duck001):
    tmp = tempfile.mkdtemp(prefix="cadence-test-")
    files = split_files(spark, sf001, "bpm_requests", 3, tmp)
    stage(tmp, "bpm_requests", files[:1])
    out = f"{tmp}/out"
    run_request_answers(spark, sf001, out, max_files_per_trigger=1, source_dir=f"{tmp}/src")
    stage(tmp, "bpm_requests", files[1:])
    streamed = run_request_answers(spark, sf001, out, max_files_per_trigger=1, source_dir=f"{tmp}/src")
    assert_same(streamed, duck001, msql.REQUEST_ANSWERS_ROWS)


def test_page_stream_equals_batch(spark, sf001):
    tmp = tempfile.mkdtemp(prefix="cadence-test-")
    files = split_files(spark, sf001, "api_pages", 3, tmp)
    stage(tmp, "api_pages", files[:1])
    out = f"{tmp}/out"
    run_page_ingest(spark, sf001, out, max_files_per_trigger=1, source_dir=f"{tmp}/src", version="v1")
    stage(tmp, "api_pages", files[1:])
    report = run_page_ingest(spark, sf001, out, max_files_per_trigger=1, source_dir=f"{tmp}/src", version="v2")
    assert spark_rows(report) == spark_rows(library.load_library(spark, sf001))
    published = spark.read.parquet(f"{out}/published/v2/tables/tracks")
    batch_tracks = library.merged_tracks(spark, sf001)
    assert spark_rows(published, batch_tracks.columns) == spark_rows(batch_tracks)


def test_live_feedback_answers(spark, sf001, duck001):
    assert_same(matching.answer_requests_live_feedback(spark, sf001), duck001, msql.LIVE_FEEDBACK_ANSWERS)

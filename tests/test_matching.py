"""Matching jobs against reference SQL at sf0.01."""

from __future__ import annotations

import pytest
from conftest import assert_same, spark_rows

from cadence.operators.requests import SOURCE_NAMES
from cadence.plans import matching
from cadence.plans import matching_sql as sql


@pytest.mark.parametrize("source", SOURCE_NAMES)
def test_source_in_window(spark, sf001, duck001, source):
    df = matching.source_in_window(spark, sf001, source)
    assert df.columns == ["user_id", "track_id", "bpm"]
    assert_same(df, duck001, sql.SOURCE_IN_WINDOW[source])


def test_one_playlist(spark, sf001, duck001):
    assert_same(matching.one_playlist_in_window(spark, sf001), duck001, sql.ONE_PLAYLIST_IN_WINDOW)


def test_request_validation(spark, sf001, duck001):
    assert_same(matching.request_validation(spark, sf001), duck001, sql.PARSED_REQUESTS)


def test_request_matches(spark, sf001, duck001):
    assert_same(matching.request_matches(spark, sf001), duck001, sql.REQUEST_MATCHES)


def test_request_match_sources(spark, sf001, duck001):
    assert_same(matching.request_match_sources(spark, sf001), duck001, sql.REQUEST_MATCH_SOURCES)


def test_nearest_matches(spark, sf001, duck001):
    assert_same(matching.nearest_matches(spark, sf001), duck001, sql.NEAREST_MATCHES)


def test_nearest_matches_small_cap(spark, sf001, duck001):
    df = matching.nearest_matches(spark, sf001, n=3)
    assert_same(df, duck001, sql.NEAREST_MATCHES.replace("pos <= 1000", "pos <= 3"))


def test_answer_requests(spark, sf001, duck001):
    assert_same(matching.answer_requests(spark, sf001), duck001, sql.REQUEST_ANSWERS_ROWS)


def test_time_signature(spark, sf001, duck001):
    assert_same(matching.time_signature_matches(spark, sf001, 3), duck001, sql.TIME_SIGNATURE_MATCHES)


def test_presets(spark, sf001, duck001):
    assert_same(matching.preset_playlists(spark, sf001), duck001, sql.PRESET_PLAYLISTS)


def test_seeds(spark, sf001, duck001):
    assert_same(matching.recommendation_seeds(spark, sf001), duck001, sql.RECOMMENDATION_SEEDS)


def test_preset_counts(spark, sf001, duck001):
    assert_same(matching.preset_track_counts(spark, sf001), duck001, sql.PRESET_TRACK_COUNTS)


def test_source_shares(spark, sf001, duck001):
    assert_same(matching.source_shares(spark, sf001), duck001, sql.SOURCE_SHARES)


def test_preset_estimates_within_bound(spark, sf001):
    exact = {(r.user_id, r.preset_bpm): r.tracks for r in matching.preset_track_counts(spark, sf001).collect()}
    est = {(r.user_id, r.preset_bpm): r.tracks_est for r in matching.preset_track_estimates(spark, sf001).collect()}
    assert exact.keys() == est.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n + 1
        if n == 0:
            assert est[k] == 0


def test_playlist_chunks(spark, sf001, duck001):
    assert_same(matching.playlist_chunk_rows(spark, sf001), duck001, sql.PLAYLIST_CHUNK_ROWS)


def test_listener_coverage(spark, sf001, duck001):
    assert_same(matching.listener_coverage(spark, sf001), duck001, sql.LISTENER_COVERAGE)


def test_source_order_and_repeats_do_not_matter(spark, sf001):
    """Reversing and repeating each request's source list changes nothing."""
    import tempfile

    from pyspark.sql import functions as F

    from cadence.operators import retrieval
    from cadence.sources.tables import Library

    lib = Library(spark, sf001)
    tokens = F.split(F.coalesce("sources", F.lit("")), ",", -1)
    shuffled = lib.bpm_requests.withColumn(
        "sources", F.when(F.col("sources").isNull(), F.lit(None)).otherwise(
            F.array_join(F.concat(F.reverse(tokens), tokens), ",")))
    path = tempfile.mkdtemp(prefix="cadence-test-") + "/bpm_requests"
    shuffled.write.parquet(path)
    other = Library(spark, sf001, paths={"bpm_requests": path})
    a = spark_rows(retrieval.match_tracks(lib, lib.bpm_requests))
    b = spark_rows(retrieval.match_tracks(other, other.bpm_requests))
    assert a == b and sum(a.values()) > 0


def test_request_answers(spark, sf001, duck001):
    assert_same(matching.request_answers(spark, sf001), duck001, sql.REQUEST_ANSWERS)


def test_playlists_to_create(spark, sf001, duck001):
    assert_same(matching.playlists_to_create(spark, sf001), duck001, sql.PLAYLISTS_TO_CREATE)


def test_candidates_are_not_shuffled_one_by_one(spark, sf001):
    plan = matching.recommended_tracks(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scoring = plan[plan.index("Window ["):plan.index("Generate inline(arrays_zip")]
    assert "HashAggregate" in scoring and "Exchange" not in scoring


def test_request_files_are_written_by_many_tasks(spark, sf001, tmp_path):
    spark.conf.set("cadence.output.dir", str(tmp_path))
    try:
        requests = matching.playlists_to_create(spark, sf001).count()
    finally:
        spark.conf.unset("cadence.output.dir")
    files = [f for folder in tmp_path.glob("*/*/chunks_by_request/request_id=*") for f in [*folder.glob("part-*")]]
    assert len(files) == len({f.parent for f in files}) == requests
    assert len({f.name.split("-")[1] for f in files}) > 8


@pytest.mark.parametrize("job", [matching.listener_coverage, matching.time_signature_matches])
def test_joined_rows_are_passed_on_before_they_are_grouped(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    passed = plan[plan.index("REPARTITION_BY_NUM"):].splitlines()
    assert "Project" in passed[1] and "Join" in passed[2]

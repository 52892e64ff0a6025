"""Physical plans: dislikes are an anti-join, no query needs a cartesian or
nested-loop join, no Python runs in the plans, and track filters reach the
Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from cadence.plans import accounts, library, matching

JOBS = [
    matching.saved_tracks_in_window, matching.top_artist_album_tracks_in_window,
    matching.request_matches, matching.request_match_sources, matching.nearest_matches,
    matching.time_signature_matches, matching.preset_track_counts, matching.listener_coverage,
    matching.playlist_chunk_rows, accounts.disliked_pairs, accounts.broken_references,
    library.chosen_tracks, library.missing_child_pages,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_product_joins_or_python(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_dislikes_are_an_anti_join_and_filters_are_pushed(spark, sf001):
    plan = plan_text(matching.top_artist_album_tracks_in_window(spark, sf001))
    assert "LeftAnti" in plan
    assert "EqualTo(time_signature,4)" in plan
    assert "GreaterThanOrEqual(bpm,118.5)" in plan and "LessThanOrEqual(bpm,121.5)" in plan
    assert "EqualTo(album_type,album)" in plan


def test_landed_pages_are_read_once(spark, sf001):
    assert plan_text(library.quarantined_pages(spark, sf001)).count("Scan parquet") == 2      # in the tree and in its details


def test_references_meet_ids_without_aggregates_before(spark, sf001):
    plan = accounts.broken_references(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftAnti") == 3 and plan.count("Aggregate") == 1      # a join for each table of relations


@pytest.mark.parametrize("job", [library.chosen_tracks, library.enriched_tracks, library.missing_child_pages], ids=lambda j: j.__name__)
def test_jobs_over_several_endpoints_read_a_folder_for_each(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "api_pages.parquet" not in plan and "PartitionFilters: [isnotnull(endpoint" in plan

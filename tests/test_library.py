"""Library load: every table written, and a rerun over the same pages on
top of the loaded tables changes nothing."""

from __future__ import annotations

import os
import tempfile

from conftest import spark_rows

from cadence.plans import library
from cadence.plans.library import write_library
from cadence.plans.matching import answer_requests
from cadence.operators.requests import parse_requests
from cadence.sources.tables import LIBRARY_TABLES, Library

WRITTEN = ("listeners", "tracks", "albums", "artists", "playlists", "user_links", "catalog_links")


def test_rerun_changes_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="cadence-test-")
    lib = Library(spark, sf001)
    first = write_library(lib, lib.api_pages, f"{out}/first")
    for name in WRITTEN:
        assert os.path.exists(f"{out}/first/tables/{name}/_SUCCESS")
    # Loads of one part return the same links as the whole load.
    for job, table, relation in ((library.load_saved_tracks, "user_links", "saved_track"),
                                 (library.load_top_artists, "user_links", "top_artist"),
                                 (library.load_playlists, "catalog_links", "playlist_track")):
        links = first[table].where(f"relation = '{relation}'").drop("relation")
        assert spark_rows(job(spark, sf001)) == spark_rows(links), relation
    new_features = first["tracks"].join(lib.tracks.select("track_id", "updated_at"), ["track_id", "updated_at"], "left_anti")
    assert new_features.where("bpm <=> audio_features.tempo").count() == new_features.count() > 0
    again_lib = Library(spark, sf001, paths={n: f"{out}/first/tables/{n}" for n in WRITTEN})
    second = write_library(again_lib, again_lib.api_pages, f"{out}/second")
    for name in WRITTEN:
        assert spark_rows(second[name]) == spark_rows(first[name]), name
    assert set(WRITTEN) <= set(LIBRARY_TABLES)


def test_answer_requests_side_tables(spark, sf001):
    answers = answer_requests(spark, sf001)
    run_dir = os.path.dirname(answers.inputFiles()[0].replace("file://", "").rsplit("/matches/", 1)[0] + "/x")
    rejected = spark.read.parquet(f"{run_dir}/rejected_requests")
    unknown = spark.read.parquet(f"{run_dir}/unknown_sources")
    parsed = parse_requests(Library(spark, sf001).bpm_requests)
    assert rejected.count() == parsed.where("NOT valid").count()
    assert set(rejected.columns) == {"request_id", "user_id", "bpm", "reason"}
    assert unknown.count() == parsed.where("size(unknown) > 0").count()


def test_command_line_lists_and_runs(spark, sf0001, capsys, tmp_path):
    from cadence.__main__ import jobs, main

    assert "answer_requests" in jobs() and "load_library" in jobs()
    assert main(["--list"]) == 0
    assert "recommendation_seeds" in capsys.readouterr().out
    out = tmp_path / "seeds"
    assert main(["recommendation_seeds", sf0001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).columns == ["user_id", "artist_id", "seed_no"]

"""Page decoding and normalisation on small pages built here.

All page bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadence.operators import ingest
from cadence.operators.merge import merge_entities, merge_links
from cadence.sources import pages as pg
from cadence.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 6, 2, 10, 0, 0)


def track(tid, name="n", pop=10, album="al1", **extra):
    t = {"id": tid, "name": name, "artists": [{"id": "ar1", "name": "A"}],
         "album": None if album is None else {"id": album, "name": "Al"},
         "popularity": pop, "duration_ms": 1000}
    t.update(extra)
    return t


def page(load, endpoint, owner, page_no, body, landed=T0):
    text = body if isinstance(body, str) else json.dumps(body)
    return (load, endpoint, owner, page_no, text, landed)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        page("L1", "user_top_tracks", "u1", 1,
             {"items": [track("t1"), None, track(""), {"ID": "t2", "Name": "Two", "popularity": 5},
                        track("t3", album=None)]}),
        page("L1", "user_top_tracks", "u1", 2, {"items": [track("t1", name="again"), track("t4")]}),
        # the same page landed twice
        page("L1", "user_top_tracks", "u1", 2, {"items": [track("t1", name="again"), track("t4")]}),
        page("L1", "user_saved_tracks", "u1", 1, '{"items": [{"track": {"id": "t5"'),
        page("L1", "playlist_tracks", "p1", 1, {"items": [{"track": track("t6", pop=1.5)}]}),
        page("L1", "artist_top_tracks", "a1", 1, {"tracks": [track(7)]}),
        page("L1", "audio_features", "u1", 1,
             {"audio_features": [None, {"id": "", "tempo": 1}, {"id": "t1", "tempo": 120, "time_signature": 4,
                                                                 "instrumentallness": 0.5},
                                 {"id": "t1", "tempo": 121.5, "time_signature": 4, "instrumentallness": 0.25}]}),
        page("L1", "user_profile", "u1", 1, {"id": "u1", "EMAIL": "x@example.org", "followers": {"total": 3}}),
        page("L1", "user_top_artists", "u1", 1, '{"items": []} trailing'),
    ]
    return spark.createDataFrame(rows, SCHEMAS["api_pages"])


def test_lower_json_keys(spark):
    df = spark.createDataFrame([('{"ID": "AbC", "Name": "X\\"Y:", "a": {"B": [1, {"C": "D"}]}}',)], "b string")
    got = df.select(pg.lower_json_keys(df.b).alias("x")).first().x
    assert got == '{"id": "AbC", "name": "X\\"Y:", "a": {"b": [1, {"c": "D"}]}}'


def test_rejected_pages(pages):
    got = {(r.endpoint, r.reason) for r in pg.rejected_pages(pages).collect()}
    assert got == {("user_saved_tracks", "invalid_json"), ("playlist_tracks", "type_mismatch"),
                   ("artist_top_tracks", "type_mismatch"), ("user_top_artists", "invalid_json")}


def test_top_tracks_ranks_and_first_fields(pages):
    rows = {r.track_id: r for r in ingest.parse_top_tracks(pages).collect()}
    assert set(rows) == {"t1", "t2", "t3", "t4"}
    # valid items numbered 1.. in page then position order; a repeat keeps the larger rank
    assert rows["t1"].rank == 4 and rows["t2"].rank == 2 and rows["t3"].rank == 3 and rows["t4"].rank == 5
    assert rows["t1"].name == "n"
    assert rows["t2"].name == "Two" and rows["t2"].album_id == "" and rows["t2"].duration_ms == 0
    assert rows["t3"].album_id == ""


def test_audio_features_last_wins_and_misspelling(pages):
    rows = ingest.parse_audio_features(pages).collect()
    assert len(rows) == 1
    assert rows[0].tempo == 121.5 and rows[0].instrumentalness == 0.25


def test_profile_case_insensitive(pages):
    r = ingest.parse_user_profile(pages).first()
    assert (r.user_id, r.email, r.followers, r.country, r.image_urls) == ("u1", "x@example.org", 3, "", [])


def test_enrich_and_first_seen(pages):
    copies = ingest.track_copies(pages)
    enriched = {r.track_id: r for r in ingest.enrich_tracks(copies, ingest.parse_audio_features(pages)).collect()}
    assert enriched["t1"].bpm == 121.5 and enriched["t1"].has_features
    assert enriched["t4"].bpm == 0.0 and enriched["t4"].time_signature == 0 and not enriched["t4"].has_features
    chosen = {r.track_id: r for r in ingest.first_seen_tracks(
        copies, ingest.parse_audio_features(pages)).collect()}
    assert chosen["t1"].source_endpoint == "user_top_tracks" and chosen["t1"].bpm == 121.5


def test_merge_entities_policy_and_rerun(spark):
    base = spark.createDataFrame(
        [("a", "old", 1, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)),
         ("b", "keep", 2, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2))],
        "k string, name string, n int, created_at timestamp_ntz, updated_at timestamp_ntz")
    t1, t2 = dt.datetime(2026, 6, 2), dt.datetime(2026, 6, 3)
    changes = spark.createDataFrame(
        [("L1", "a", "first", None, t1), ("L2", "a", "second", 0, t2), ("L1", "c", "new", 5, t1)],
        "load_id string, k string, name string, n int, load_time timestamp_ntz")
    merged = merge_entities(base, changes, "k", ["name", "n"])
    rows = {r.k: r for r in merged.collect()}
    assert rows["a"].name == "second" and rows["a"].n == 0
    assert rows["a"].created_at == dt.datetime(2025, 1, 1) and rows["a"].updated_at == t2
    assert rows["b"].name == "keep" and rows["b"].updated_at == dt.datetime(2025, 1, 2)
    assert rows["c"].created_at == t1 and rows["c"].updated_at == t1
    again = {r.k: r for r in merge_entities(merged, changes, "k", ["name", "n"]).collect()}
    assert again == rows


def test_merge_links_ranked_and_insert_only(spark):
    base = spark.createDataFrame(
        [("u", "top_track", "t", 3, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1)),
         ("u", "saved_track", "t", None, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1))],
        SCHEMAS["user_links"])
    t1 = dt.datetime(2026, 6, 2)
    pairs = spark.createDataFrame(
        [("L1", "u", "top_track", "t", 1, t1), ("L1", "u", "saved_track", "t", None, t1),
         ("L1", "u", "saved_track", "t9", None, t1)],
        "load_id string, user_id string, relation string, target_id string, rank int, load_time timestamp_ntz")
    rows = {(r.relation, r.target_id): r for r in merge_links(
        base, pairs, ["user_id", "relation", "target_id"], "relation", ("top_track",)).collect()}
    assert rows[("top_track", "t")].rank == 1 and rows[("top_track", "t")].updated_at == t1
    assert rows[("saved_track", "t")].updated_at == dt.datetime(2025, 1, 1)
    assert rows[("saved_track", "t9")].created_at == t1 and rows[("saved_track", "t9")].rank is None


item_strategy = st.one_of(st.none(), st.tuples(st.sampled_from(["", "t1", "t2", "t3", "t4"]),
                                               st.sampled_from(["x", "y", "z"])))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.lists(item_strategy, max_size=5), min_size=1, max_size=3))
def test_top_track_ranks_equal_brute_force(spark, page_items_list):
    """Made-up ranked pages: valid items are numbered 1.. in page then
    position order; a repeated track keeps its largest rank and the name
    of its first occurrence."""
    rows = []
    for page_no, items in enumerate(page_items_list, start=1):
        body = {"items": [None if it is None else {"id": it[0], "name": it[1]} for it in items]}
        rows.append(page("L1", "user_top_tracks", "u1", page_no, body))
    df = spark.createDataFrame(rows, SCHEMAS["api_pages"])
    expected, rank = {}, 0
    for items in page_items_list:
        for it in items:
            if it is None or it[0] == "":
                continue
            rank += 1
            name = expected.get(it[0], (None, it[1]))[1]
            expected[it[0]] = (rank, name)
    got = {r.track_id: (r.rank, r.name) for r in ingest.parse_top_tracks(df).collect()}
    assert got == expected


def test_only_one_complete_value_is_json(spark):
    bodies = {'{"items": []}': True, '{"items": []}]': False, '{"items": [': False, '{} {}': False, '[1, 2]': True, None: False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = {r[0]: r[1] for r in rows.select("body", pg._one_json_value(rows["body"])).collect()}
    assert found == bodies


def test_only_declared_fields_are_checked(spark):
    """Made-up pages: a number in an undeclared id is fine, one in a declared text field or list is not."""
    pages = spark.createDataFrame([
        page("L1", "user_top_tracks", "good", 1, {"items": [{"id": "t", "name": "x", "linked_from": {"id": 5}}]}),
        page("L1", "user_top_tracks", "id", 1, {"items": [{"id": 5, "name": "x"}]}),
        page("L1", "user_top_tracks", "artist", 1, {"items": [None, {"id": "t", "artists": [{"id": "a", "name": 7}]}]}),
        page("L1", "user_top_artists", "genres", 1, {"items": [{"id": "a", "genres": ["x\"y", 2]}]}),
        page("L1", "user_top_artists", "null", 1, {"items": [{"id": "a", "name": None, "genres": None}]}),
    ], SCHEMAS["api_pages"])
    assert {(r.owner_id, r.reason) for r in pg.rejected_pages(pages).collect()} == {
        (owner, "type_mismatch") for owner in ("id", "artist", "genres")}


def test_chosen_copy_carries_markets_and_features(spark):
    """Made-up pages: markets come from the copy with an album, features from the load, zeros without."""
    pages = spark.createDataFrame([
        page("L1", "user_top_tracks", "u", 1, {"items": [{"id": "t", "available_markets": ["DE"]}, {"id": "s"}]}),
        page("L1", "user_saved_tracks", "u", 1, {"items": [{"track": {
            "id": "t", "album": {"id": "a"}, "available_markets": ["FR"]}}]}),
        page("L1", "audio_features", "u", 1, {"audio_features": [{
            "id": "t", "tempo": 120.5, "key": 3, "instrumentallness": 0.25, "time_signature": 4}]}),
    ], SCHEMAS["api_pages"])
    rows = {r.track_id: r for r in ingest.first_seen_tracks(
        ingest.track_copies(pages), ingest.parse_audio_features(pages)).collect()}
    found = rows["t"].audio_features
    assert rows["t"].available_markets == ["FR"] and rows["t"].bpm == found.tempo == 120.5
    assert (found.key, found.instrumentalness, found.energy, found.time_signature) == (3, 0.25, 0.0, 4)
    assert rows["s"].available_markets is None and set(rows["s"].audio_features) == {0}

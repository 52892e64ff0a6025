"""The rows that ingestion jobs return, against a replay of the landed pages in plain Python."""

from __future__ import annotations

import pytest
from replay import CATALOG_PARTS, USER_PARTS, Replay

from cadence.plans import library
from cadence.sources.tables import Library


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, sf001):
    folder = sf001.replace("sf0.01", request.param)
    lib = Library(spark, folder)
    return folder, lib, Replay(lib.api_pages.collect())


def ids(objects) -> list:
    return [x.get("id") for x in objects or []]


def urls(objects) -> list:
    return [x.get("url") for x in objects or []]


def total(item) -> int:
    return (item.get("followers") or {}).get("total") or 0


def track_fields(x):
    return (x.get("name") or "", ids(x.get("artists")), (x.get("album") or {}).get("id") or "", x.get("popularity") or 0, x.get("duration_ms") or 0)


def album_track_fields(x):
    return (x.get("name") or "", ids(x.get("artists")), "", 0, x.get("duration_ms") or 0)


def artist_fields(x):
    return (x.get("name") or "", x.get("genres"), x.get("popularity") or 0, total(x), urls(x.get("images")))


def album_fields(x):
    return (x.get("name") or "", x.get("album_type") or "", x.get("release_date") or "", ids(x.get("artists")), x.get("genres"),
            x.get("available_markets"), x.get("popularity") or 0, x.get("total_tracks") or 0, urls(x.get("images")))


def playlist_fields(x):
    return (x.get("name") or "", x.get("description") or "", (x.get("owner") or {}).get("id") or "", bool(x.get("public")), total(x),
            urls(x.get("images")))


PARSED = {
    "user_top_tracks": (library.landed_top_tracks, track_fields), "user_saved_tracks": (library.landed_saved_tracks, track_fields),
    "playlist_tracks": (library.landed_playlist_tracks, track_fields), "artist_top_tracks": (library.landed_artist_top_tracks, track_fields),
    "album_tracks": (library.landed_album_tracks, album_track_fields), "user_top_artists": (library.landed_top_artists, artist_fields),
    "user_followed_artists": (library.landed_followed_artists, artist_fields), "artist_albums": (library.landed_artist_albums, album_fields),
    "user_saved_albums": (library.landed_saved_albums, album_fields), "user_playlists": (library.landed_user_playlists, playlist_fields)}


@pytest.mark.parametrize("endpoint", PARSED)
def test_parsed_rows(spark, case, endpoint):
    folder, _, replay = case
    job, fields = PARSED[endpoint]
    ranked = (USER_PARTS | CATALOG_PARTS)[endpoint][1]
    want = {key: ((rank,) if ranked else ()) + fields(item) for key, (rank, item) in replay.rows(endpoint).items()
            if endpoint != "artist_albums" or item.get("album_type") in ("album", "single")}
    rows = job(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want
    assert len(rows) == len(want) > 0


def test_chosen_and_merged_tracks(spark, case):
    folder, lib, replay = case
    want = {(load, track): fields for load in replay.order for track, fields in replay.tracks(load).items()}
    rows = library.chosen_tracks(spark, folder).collect()
    assert {(r.load_id, r.track_id): (r.name, tuple(r.artist_ids), *r[4:]) for r in rows} == want
    stored = {r.track_id: (r.name, tuple(r.artist_ids or []), r.album_id, r.popularity, r.duration_ms, r.bpm, r.time_signature,
                           r.created_at, r.updated_at) for r in lib.tracks.collect()}
    for load in replay.order:
        for track, fields in replay.tracks(load).items():
            created = stored[track][-2] if track in stored else replay.time[load]
            stored[track] = (*fields[:-1], created, replay.time[load])
    merged = library.merged_tracks(spark, folder).collect()
    assert {r.track_id: (r.name, tuple(r.artist_ids or []), *r[3:]) for r in merged} == stored


def test_merged_links(spark, case):
    folder, lib, replay = case
    albums = {(load, owner, album) for (load, owner, album), (_, item) in replay.rows("artist_albums").items()
              if item.get("album_type") not in ("album", "single")}
    assert {r[:3]: r[3:] for r in map(tuple, library.merged_user_links(spark, folder).collect())} == replay.merged_links(
        lib.user_links.collect(), USER_PARTS)
    links, kept = replay.links, [x for x in replay.links(CATALOG_PARTS) if x[2] != "artist_album" or (x[0], x[1], x[3]) not in albums]
    replay.links = lambda parts: kept
    want = replay.merged_links(lib.catalog_links.collect(), CATALOG_PARTS)
    replay.links = links
    assert {r[:3]: r[3:] for r in map(tuple, library.merged_catalog_links(spark, folder).collect())} == want


def newest_entities(replay: Replay, endpoints: list[str], fields) -> dict:
    """Per id: created_at if new, updated_at and the fields of the last load's preferred copy."""
    out = {}
    for load in replay.order:
        copies = {}
        for place, endpoint in enumerate(endpoints):
            for (at, owner, key), (_, item) in replay.rows(endpoint).items():
                if at == load and (endpoint != "artist_albums" or item.get("album_type") in ("album", "single")):
                    copies.setdefault(key, []).append((place, owner, fields(item)))
        for key, found in copies.items():
            out[key] = (out.get(key, (replay.time[load],))[0], replay.time[load], min(found, key=lambda c: c[:2])[2])
    return out


@pytest.mark.parametrize(("table", "job", "endpoints", "fields"), [
    ("artists", library.merged_artists, ["user_top_artists", "user_followed_artists"], artist_fields),
    ("playlists", library.merged_playlists, ["user_playlists"], playlist_fields),
    ("albums", library.merged_albums, ["user_saved_albums", "artist_albums"], album_fields)])
def test_merged_entities(spark, case, table, job, endpoints, fields):
    folder, lib, replay = case
    rows = job(spark, folder).collect()
    key, stored = rows[0].__fields__[0], {r[0]: r for r in lib.table(table).collect()}
    names = {"albums": ["name", "album_type", "release_date", "artist_ids", "genres", "available_markets", "popularity", "total_tracks", "image_urls"],
             "artists": ["name", "genres", "popularity", "followers", "image_urls"],
             "playlists": ["name", "description", "owner_id", "public", "followers", "image_urls"]}[table]
    want = {k: (*(r[n] for n in names), r.created_at, r.updated_at) for k, r in stored.items()}
    for k, (created, updated, found) in newest_entities(replay, endpoints, fields).items():
        want[k] = (*found, stored[k].created_at if k in stored else created, updated)
    assert {r[key]: (*(r[n] for n in names), r.created_at, r.updated_at) for r in rows} == want


def test_frontier_and_report(spark, case):
    folder, _, replay = case
    landed = {key for key in replay.pages}
    wanted = {(load, page, item) for endpoint, pages in {
        "user_top_artists": ["artist_top_tracks", "artist_albums"], "user_followed_artists": ["artist_top_tracks", "artist_albums"],
        "artist_albums": ["album_tracks"], "user_saved_albums": ["album_tracks"], "user_playlists": ["playlist_tracks"]}.items()
        for (load, _, item), (_, x) in replay.rows(endpoint).items() for page in pages
        if endpoint != "artist_albums" or x.get("album_type") in ("album", "single")} - landed
    assert {tuple(r) for r in library.missing_child_pages(spark, folder).collect()} == wanted
    report = {r.load_id: r for r in library.load_summary(spark, folder).collect()}
    assert set(report) == set(replay.order)
    for load, r in report.items():
        tracks, features = replay.tracks(load), replay.features(load)
        assert r.pages == sum(len(v) for k, v in replay.pages.items() if k[0] == load)
        assert r.rejected == sum(k[0] == load for k in replay.rejected)
        assert (r.tracks, r.no_features) == (len(tracks), sum(t not in features for t in tracks))
        assert r.frontier == sum(k[0] == load for k in wanted)


def test_saved_albums_bring_only_their_own_tracks(spark, case):
    """The written tables hold no track link of an album that nobody saved in these loads."""
    folder, lib, replay = case
    links = library.load_saved_albums(spark, folder)
    written = links.inputFiles()[0].split("/tables/")[0] + "/tables/catalog_links"
    saved = {album for _, _, album in replay.rows("user_saved_albums")}
    stored = {tuple(r)[:3] for r in lib.catalog_links.collect()}
    new = {tuple(r)[:3] for r in spark.read.parquet(written).collect()} - stored
    assert new == {(album, "album_track", track) for _, album, track in replay.rows("album_tracks") if album in saved} - stored

"""Whole loads: publishing them from a stream, and the links that they show to be gone."""

from __future__ import annotations

import datetime
import json
import os

from conftest import assert_same, duck_views, spark_rows
from replay import CATALOG_PARTS, USER_PARTS, Replay

from cadence.operators.loads import LISTINGS
from cadence.plans import library, matching
from cadence.plans import matching_sql as msql
from cadence.sources.tables import SCHEMAS, Library
from cadence.streaming.loads import published_library, run_load_publishing

DAY = datetime.datetime(2026, 6, 3)


def page(load: str, endpoint: str, owner: str, number: int, ids: list | None, hour: int) -> tuple:
    """A made-up page of ids; without ids its body is cut off."""
    wrapper = {"user_saved_tracks": "track", "playlist_tracks": "track", "user_saved_albums": "album"}.get(endpoint)
    items = [{wrapper: {"id": i}} if wrapper else {"id": i} for i in ids or []]
    body = json.dumps({"items": items}) if ids is not None else '{"items": ['
    return (load, endpoint, owner, number, body, DAY + datetime.timedelta(hours=hour))


def test_recommended_tracks(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(matching.recommended_tracks(spark, folder), duck_views(folder), msql.RECOMMENDED_TRACKS)


def dropped(replay: Replay, ends: list, user_links: list, catalog_links: list) -> dict[tuple, str]:
    """Owner, relation and target of each lost link, with the load that shows it, listing by listing."""
    complete, newest = replay.complete(ends), {}
    for load in replay.order:
        for at, endpoint, owner in replay.pages:
            clean = not any(r[:3] == (at, endpoint, owner) for r in replay.rejected)
            if at == load and endpoint in LISTINGS and load in complete and clean:
                newest[owner, LISTINGS[endpoint]] = load
    merged = {*replay.merged_links(user_links, USER_PARTS),
              *(k for k in replay.merged_links(catalog_links, CATALOG_PARTS) if k[1] == "playlist_track")}
    listed = replay.links(USER_PARTS) + [x for x in replay.links(CATALOG_PARTS) if x[2] == "playlist_track"]
    held = {(owner, relation, target) for load, owner, relation, target, _ in listed if (owner, relation) in newest
            and replay.order.index(load) >= replay.order.index(newest[owner, relation])}
    return {k: newest[k[:2]] for k in merged if k[:2] in newest and k not in held}


def test_dropped_links(spark, sf001, odd):
    for folder in (sf001, odd, sf001.replace("0.01", "0.1")):
        lib = Library(spark, folder)
        found = library.dropped_links(spark, folder)
        want = dropped(Replay(lib.api_pages.collect()), lib.load_ends.collect(), lib.user_links.collect(), lib.catalog_links.collect())
        assert {tuple(r)[:3]: r.load_id for r in found.collect()} == want
        kept = spark.read.parquet(found.inputFiles()[0].split("/dropped/")[0] + "/tables/user_links")
        assert not {tuple(r)[:3] for r in kept.collect()} & set(want)


def test_partial_and_later_listings(spark, tmp_path):
    """Made-up loads: an empty full listing, a rejected page, an unfinished load after the deciding one."""
    folder = str(tmp_path)
    stored = [("ann", "saved_track", t, None, DAY, DAY) for t in ("t1", "t2", "t3", "t4")]
    stored += [("bob", "saved_track", "t1", None, DAY, DAY), ("bob", "followed_artist", "x", None, DAY, DAY), ("cat", "saved_track", "t9", None, DAY, DAY)]
    pages = [page("one", "user_saved_tracks", "ann", 1, ["t1"], 1), page("one", "user_saved_tracks", "ann", 2, ["t2", "t5"], 1),
             page("two", "user_saved_tracks", "ann", 1, ["t3"], 2),                                   # unfinished, after the first
             page("six", "user_saved_tracks", "bob", 1, [], 3), page("six", "user_saved_tracks", "cat", 1, None, 3)]
    ends = [("one", 2, DAY), ("two", 2, DAY), ("six", 2, DAY), ("none", 0, DAY)]
    for name, rows in (("user_links", stored), ("catalog_links", []), ("api_pages", pages), ("load_ends", ends)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    found = {tuple(r) for r in library.dropped_links(spark, folder).collect()}
    assert found == {("ann", "saved_track", "t4", "one"), ("bob", "saved_track", "t1", "six")}


def test_loads_are_published_once_complete(spark, sf001, tmp_path):
    """Pages in any order, a stop between, ends announced late: the tables equal a load of the complete loads alone."""
    lib, arriving, out = Library(spark, sf001), str(tmp_path / "arriving"), str(tmp_path / "out")
    pages, ends = lib.api_pages.collect(), lib.load_ends.collect()
    last = max(pages, key=lambda p: (p.load_id, p.landed_at))        # one load lacks a page at first
    ends_of = {e.load_id: e for e in ends}
    first = sorted((p for p in pages if p.load_id != last.load_id or p.page_no == 1 and p.endpoint != last.endpoint), key=lambda p: p.body)
    rest = [p for p in pages if p not in first]
    os.makedirs(arriving)

    def arrive(name: str, rows: list, mode: str = "append") -> None:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode(mode).parquet(f"{arriving}/{name}.parquet")

    def check(landed: list, ended: list) -> None:
        state = run_load_publishing(spark, sf001, out, source_dir=arriving, max_files_per_trigger=1)
        replay = Replay(landed)
        complete = replay.complete(ended) & set(replay.order)
        rows = {r.load_id: r for r in state.collect()}
        assert set(rows) == {*replay.order, *(e.load_id for e in ended)}
        for load, r in rows.items():
            firsts = {}
            for p in landed:
                if p.load_id == load:
                    key = (p.endpoint, p.owner_id, p.page_no)
                    firsts[key] = min(firsts.get(key, p.landed_at), p.landed_at)
            done = load in complete
            assert (r.landed, r.complete, r.expected) == (len(firsts), done, ends_of[load].pages if load in {e.load_id for e in ended} else None)
            assert r.complete_at == (max(ends_of[load].ended_at, *firsts.values()) if done else None)
            assert r.tracks == (len(replay.tracks(load)) if done else 0)
        folder = published_library(spark, out)
        whole = lib.api_pages.join(spark.createDataFrame([(x,) for x in complete], "load_id string"), "load_id", "left_semi")
        for name, table in library.merged_tables(lib, library.LoadChanges(whole.select(lib.api_pages.columns))).items():
            assert spark_rows(spark.read.parquet(f"{folder}/{name}")) == spark_rows(table), name

    arrive("api_pages", first[::2])
    arrive("api_pages", first[1::2])
    arrive("load_ends", ends[:-1])
    check(first, ends[:-1])
    arrive("api_pages", rest)
    arrive("load_ends", ends[-1:])
    check(pages, ends)

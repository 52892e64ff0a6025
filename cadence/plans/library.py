"""Library ingestion jobs: landed pages -> typed rows -> merged tables.

A job reads every landed page once and writes it, ready for parsing, to a
folder for each endpoint.  The batch load keeps the decoded pages in
memory/disk for the job's several consumers, merges all
changes into the keyed tables and writes them entities first, then
relations, each to a fresh directory that is complete when its
``_SUCCESS`` marker exists.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import ingest, loads
from cadence.operators.changes import table_changes
from cadence.operators.merge import (
    load_times,
    merge_entities,
    merge_links,
    one_copy_per_load,
    with_load_time,
)
from cadence.plans.store import new_run_dir, write_table
from cadence.session import configure
from cadence.sources import pages as pg
from cadence.sources.tables import KEYS, SCHEMAS, Library


def _lib(spark: SparkSession, data_dir: str) -> Library:
    configure(spark)
    return Library(spark, data_dir)


# ------------------------------------------------------------- parsing

def _read_once(pages: DataFrame, home: str) -> DataFrame:
    """The pages from a new table with a folder for each endpoint, so that parsing an endpoint reads only its pages."""
    return write_table(pg.ready_pages(pages), f"{home}/pages", ["endpoint"])


def _ready(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return _read_once(_lib(spark, data_dir).api_pages, new_run_dir(spark, job))


def quarantined_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages that cannot be decoded, with the reason."""
    return pg.rejected_pages(_lib(spark, data_dir).api_pages)


def _parse_job(fn, endpoint: str, hidden: list[str] = (), shown: list[str] = ("*",)):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        pages = _lib(spark, data_dir).api_pages
        out = new_run_dir(spark, f"parse_{endpoint}")
        rejected = pg.rejected_pages(pages, [endpoint])
        write_table(rejected, f"{out}/quarantine")
        return fn(pages).drop(*hidden).select(*shown)
    job.__name__ = fn.__name__.replace("parse_", "landed_")
    job.__doc__ = (f"Typed rows from landed {endpoint} pages; rejected pages are written "
                   "to a quarantine table first.")
    return job


landed_user_profile = _parse_job(ingest.parse_user_profile, "user_profile")
landed_top_tracks = _parse_job(ingest.parse_top_tracks, "user_top_tracks", hidden=["available_markets"])
landed_saved_tracks = _parse_job(ingest.parse_saved_tracks, "user_saved_tracks", hidden=["available_markets"])
landed_user_playlists = _parse_job(ingest.parse_user_playlists, "user_playlists")
landed_playlist_tracks = _parse_job(ingest.parse_playlist_tracks, "playlist_tracks", hidden=["available_markets"])
landed_top_artists = _parse_job(ingest.parse_top_artists, "user_top_artists")
landed_followed_artists = _parse_job(ingest.parse_followed_artists, "user_followed_artists")
landed_artist_top_tracks = _parse_job(ingest.parse_artist_top_tracks, "artist_top_tracks", hidden=["available_markets"])
landed_artist_albums = _parse_job(ingest.parse_artist_albums, "artist_albums")
landed_album_tracks = _parse_job(ingest.parse_album_tracks, "album_tracks", hidden=["available_markets"])
landed_saved_albums = _parse_job(ingest.parse_saved_albums, "user_saved_albums")
landed_audio_features = _parse_job(
    ingest.parse_audio_features, "audio_features",
    shown=["load_id", "track_id", "tempo", "time_signature", "danceability", "energy", "instrumentalness", "valence"])


def enriched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track copy of a load with tempo from that load's features."""
    pages = _ready(spark, data_dir, "enriched_tracks")
    return ingest.enrich_tracks(ingest.track_copies(pages), ingest.parse_audio_features(pages))


def chosen_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one copy per load and track that is written, complete copies first."""
    pages = _ready(spark, data_dir, "chosen_tracks")
    chosen = ingest.first_seen_tracks(ingest.track_copies(pages), ingest.parse_audio_features(pages))
    return chosen.drop("available_markets", "audio_features")


def _frontier(pages: DataFrame) -> DataFrame:
    return ingest.fetch_frontier(pages, ingest.parse_top_artists(pages), ingest.parse_followed_artists(pages),
                                 ingest.parse_artist_albums(pages), ingest.parse_saved_albums(pages),
                                 ingest.parse_user_playlists(pages))


def missing_child_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child pages each load still needs to land."""
    return _frontier(_ready(spark, data_dir, "missing_pages"))


# ------------------------------------------------------------- changes

class LoadChanges:
    """All library changes carried by a set of landed pages.  Each parsed
    endpoint is built on first use, so a job only plans what it needs."""

    def __init__(self, pages: DataFrame, times: DataFrame | None = None):
        self.pages = pages
        self.times = load_times(pages) if times is None else times

    @cached_property
    def top_tracks(self) -> DataFrame:
        return ingest.parse_top_tracks(self.pages)

    @cached_property
    def saved_tracks(self) -> DataFrame:
        return ingest.parse_saved_tracks(self.pages)

    @cached_property
    def playlists(self) -> DataFrame:
        return ingest.parse_user_playlists(self.pages)

    @cached_property
    def playlist_tracks(self) -> DataFrame:
        return ingest.parse_playlist_tracks(self.pages)

    @cached_property
    def top_artists(self) -> DataFrame:
        return ingest.parse_top_artists(self.pages)

    @cached_property
    def followed(self) -> DataFrame:
        return ingest.parse_followed_artists(self.pages)

    @cached_property
    def artist_top_tracks(self) -> DataFrame:
        return ingest.parse_artist_top_tracks(self.pages)

    @cached_property
    def artist_albums(self) -> DataFrame:
        return ingest.parse_artist_albums(self.pages)

    @cached_property
    def album_tracks(self) -> DataFrame:
        return ingest.parse_album_tracks(self.pages)

    @cached_property
    def saved_albums(self) -> DataFrame:
        return ingest.parse_saved_albums(self.pages)

    @cached_property
    def profiles(self) -> DataFrame:
        return ingest.parse_user_profile(self.pages)

    @cached_property
    def features(self) -> DataFrame:
        return ingest.parse_audio_features(self.pages)

    def track_copies(self) -> DataFrame:
        return ingest.track_copies_of(self.top_tracks, self.saved_tracks, self.playlist_tracks,
                                      self.artist_top_tracks, self.album_tracks)

    # entity copies, one per (load, key), with load_time
    def tracks(self) -> DataFrame:
        chosen = ingest.first_seen_tracks(self.track_copies(), self.features)
        return with_load_time(chosen, self.times)

    def artists(self) -> DataFrame:
        rows = (self.top_artists.select("load_id", "artist_id", "user_id", *ingest.ARTIST_FIELDS,
                                        F.lit(0).alias("_kind"))
                .unionByName(self.followed.select("load_id", "artist_id", "user_id", *ingest.ARTIST_FIELDS,
                                                  F.lit(1).alias("_kind"))))
        one = one_copy_per_load(rows, "artist_id", F.struct("_kind", "user_id"), ingest.ARTIST_FIELDS)
        return with_load_time(one, self.times)

    def albums(self) -> DataFrame:
        rows = (self.saved_albums.select("load_id", "album_id", F.col("user_id").alias("_owner"),
                                         *ingest.ALBUM_FIELDS, F.lit(0).alias("_kind"))
                .unionByName(self.artist_albums.select("load_id", "album_id", F.col("artist_id").alias("_owner"),
                                                       *ingest.ALBUM_FIELDS, F.lit(1).alias("_kind"))))
        one = one_copy_per_load(rows, "album_id", F.struct("_kind", "_owner"), ingest.ALBUM_FIELDS)
        return with_load_time(one, self.times)

    def playlist_rows(self) -> DataFrame:
        one = one_copy_per_load(self.playlists, "playlist_id", F.col("user_id"), ingest.PLAYLIST_FIELDS)
        return with_load_time(one, self.times)

    def listener_rows(self) -> DataFrame:
        # Of several profiles of one user in a load, the latest landed wins.
        one = (self.profiles.groupBy("load_id", "user_id")
               .agg(F.max_by(F.struct(*LISTENER_FIELDS), F.col("landed_at")).alias("_c"))
               .select("load_id", "user_id", "_c.*"))
        return with_load_time(one, self.times)

    # relation pairs, one per (load, key), with load_time
    def user_link_pairs(self) -> DataFrame:
        def pairs(df, relation, target, ranked):
            return df.select("load_id", "user_id", F.lit(relation).alias("relation"),
                             F.col(target).alias("target_id"),
                             (F.col("rank") if ranked else F.lit(None)).cast("int").alias("rank"))
        rows = (pairs(self.top_tracks, "top_track", "track_id", True)
                .unionByName(pairs(self.saved_tracks, "saved_track", "track_id", False))
                .unionByName(pairs(self.playlists, "playlist", "playlist_id", False))
                .unionByName(pairs(self.top_artists, "top_artist", "artist_id", True))
                .unionByName(pairs(self.followed, "followed_artist", "artist_id", False))
                .unionByName(pairs(self.saved_albums, "saved_album", "album_id", False)))
        return with_load_time(rows, self.times)

    def playlist_link_pairs(self) -> DataFrame:
        rows = _catalog_pairs(self.playlist_tracks, "playlist_track", "playlist_id", "track_id")
        return with_load_time(rows, self.times)

    def catalog_link_pairs(self) -> DataFrame:
        rows = (_catalog_pairs(self.artist_top_tracks, "artist_top_track", "artist_id", "track_id", ranked=True)
                .unionByName(_catalog_pairs(self.artist_albums, "artist_album", "artist_id", "album_id"))
                .unionByName(_catalog_pairs(self.album_tracks, "album_track", "album_id", "track_id")))
        return self.playlist_link_pairs().unionByName(with_load_time(rows, self.times))


def _catalog_pairs(df: DataFrame, relation: str, parent: str, child: str, ranked: bool = False) -> DataFrame:
    return df.select("load_id", F.col(parent).alias("parent_id"), F.lit(relation).alias("relation"),
                     F.col(child).alias("child_id"), (F.col("rank") if ranked else F.lit(None)).cast("int").alias("rank"))


TRACK_MERGE_FIELDS = ["name", "artist_ids", "album_id", "popularity", "duration_ms", "bpm", "time_signature",
                      "available_markets", "audio_features"]
LISTENER_FIELDS = ["email", "display_name", "country", "followers", "product", "image_urls"]
ARTIST_MERGE_FIELDS = ingest.ARTIST_FIELDS
ALBUM_MERGE_FIELDS = ["name", "artist_ids", "genres", "popularity", "album_type", "total_tracks",
                      "release_date", "available_markets", "image_urls"]
PLAYLIST_MERGE_FIELDS = ingest.PLAYLIST_FIELDS

USER_LINK_KEYS = ["user_id", "relation", "target_id"]
CATALOG_LINK_KEYS = ["parent_id", "relation", "child_id"]


def merged_tables(lib: Library, changes: LoadChanges, tables: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The library tables, or some of them, after applying the loads, in write order."""
    merges = {
        "listeners": lambda: merge_entities(lib.listeners, changes.listener_rows(), "user_id", LISTENER_FIELDS),
        "tracks": lambda: merge_entities(lib.tracks, changes.tracks(), "track_id", TRACK_MERGE_FIELDS),
        "albums": lambda: merge_entities(lib.albums, changes.albums(), "album_id", ALBUM_MERGE_FIELDS),
        "artists": lambda: merge_entities(lib.artists, changes.artists(), "artist_id", ARTIST_MERGE_FIELDS),
        "playlists": lambda: merge_entities(lib.playlists, changes.playlist_rows(), "playlist_id",
                                            PLAYLIST_MERGE_FIELDS),
        "user_links": lambda: merge_links(lib.user_links, changes.user_link_pairs(), USER_LINK_KEYS, "relation",
                                          ("top_track", "top_artist")),
        "catalog_links": lambda: merge_links(lib.catalog_links, changes.catalog_link_pairs(), CATALOG_LINK_KEYS,
                                             "relation", ("artist_top_track",)),
    }
    return {name: merge() for name, merge in merges.items() if tables is None or name in tables}


def _project(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


def _write_merged(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write one merged table to a new run folder and read it back."""
    return write_table(df, f"{new_run_dir(spark, 'merge_' + name)}/{name}")


def _merged_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    lib, pages = _lib(spark, data_dir), _ready(spark, data_dir, "merge_tracks")
    return _write_merged(spark, "tracks", merge_entities(
        lib.tracks, LoadChanges(pages).tracks(), "track_id", TRACK_MERGE_FIELDS))


def merged_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track table after every load's chosen copies are merged (written)."""
    return _project(_merged_tracks(spark, data_dir),
                    ["track_id", *ingest.TRACK_FIELDS, "bpm", "time_signature", "created_at", "updated_at"])


def merged_track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets and audio features of the track table after that merge (written)."""
    return _merged_tracks(spark, data_dir).select("track_id", "available_markets", "audio_features.*")


def merged_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listener table after landed profiles are merged (written)."""
    lib = _lib(spark, data_dir)
    return _write_merged(spark, "listeners", merge_entities(
        lib.listeners, LoadChanges(lib.api_pages).listener_rows(), "user_id", LISTENER_FIELDS))


def merged_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist table after top and followed artists are merged (written)."""
    lib = _lib(spark, data_dir)
    return _write_merged(spark, "artists", merge_entities(
        lib.artists, LoadChanges(lib.api_pages).artists(), "artist_id", ARTIST_MERGE_FIELDS))


def merged_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """The album table after saved and artist albums are merged (written)."""
    lib = _lib(spark, data_dir)
    a = merge_entities(lib.albums, LoadChanges(lib.api_pages).albums(), "album_id", ALBUM_MERGE_FIELDS)
    return _project(_write_merged(spark, "albums", a),
                    ["album_id", *ALBUM_MERGE_FIELDS, "created_at", "updated_at"])


def merged_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The playlist table after user playlists are merged (written)."""
    lib = _lib(spark, data_dir)
    return _write_merged(spark, "playlists", merge_entities(
        lib.playlists, LoadChanges(lib.api_pages).playlist_rows(), "playlist_id", PLAYLIST_MERGE_FIELDS))


def merged_user_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_links after the six user relations of every load are merged;
    the entity tables are written first, then the relations."""
    lib = _lib(spark, data_dir)
    return write_library(lib, lib.api_pages, new_run_dir(spark, "merge_user_links"))["user_links"]


def merged_catalog_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """catalog_links after playlist, artist and album relations are merged;
    the entity tables are written first, then the relations."""
    lib = _lib(spark, data_dir)
    return write_library(lib, lib.api_pages, new_run_dir(spark, "merge_catalog_links"))["catalog_links"]


# ------------------------------------------------------------- full load

def load_stats(pages: DataFrame) -> DataFrame:
    """Per (load_id, endpoint): distinct pages, rejected pages, items of
    accepted pages and valid items among them."""
    parts = []
    for ep in pg.ENDPOINTS:
        dec = pg.decode(pages, ep).select(*pg.PAGE_COLUMNS, "reason").distinct()
        page_counts = dec.groupBy("load_id", "endpoint").agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected_pages"))
        items = pg.page_items(pages, ep)
        valid = F.col("item").isNotNull() & (F.coalesce(F.col("item.id"), F.lit("")) != "")
        item_counts = items.groupBy("load_id", "endpoint").agg(
            F.count(F.lit(1)).alias("items"), F.count_if(valid).alias("valid_items"))
        parts.append(page_counts.join(item_counts, ["load_id", "endpoint"], "left"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("load_id", "endpoint", F.col("pages").cast("bigint"),
                      F.col("rejected_pages").cast("bigint"),
                      F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                      F.coalesce("valid_items", F.lit(0)).cast("bigint").alias("valid_items"))


def write_library(lib: Library, pages: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Merge the pages into every table and write them, entities first.

    Each endpoint's pages are decoded once for the job's many consumers.
    Returns the written tables and the per-load, per-endpoint report.
    """
    pages = pg.keep_decoded(_read_once(pages, out_dir))
    try:
        write_table(pg.rejected_pages(pages), f"{out_dir}/quarantine")
        written = {}
        for name, df in merged_tables(lib, LoadChanges(pages)).items():
            written[name] = write_table(df, f"{out_dir}/tables/{name}")
        written["report"] = write_table(load_stats(pages), f"{out_dir}/report")
        return written
    finally:
        pg.release_decoded(pages)


def load_library(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full library load: quarantine, merge and write all tables, and
    report per load and endpoint what was read and rejected.  ``out_dir``
    (new, not existing) chooses where; by default a new run folder."""
    lib = _lib(spark, data_dir)
    out = out_dir or new_run_dir(spark, "load_library")
    return write_library(lib, lib.api_pages, out)["report"]


def _relation_rows(links: DataFrame, relation: str, a: str, b: str) -> DataFrame:
    return links.where(F.col("relation") == relation).select(a, b, "rank", "created_at", "updated_at")


def _part_job(name: str, relation: str, endpoints: tuple[str, ...], tables: tuple[str, ...], doc: str):
    """A load of one part of the library: it reads the pages of some endpoints and writes some tables."""
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        lib = _lib(spark, data_dir)
        out = new_run_dir(spark, name)
        pages = _read_once(lib.api_pages.where(F.col("endpoint").isin(*endpoints)), out)
        write_table(pg.rejected_pages(pages, endpoints), f"{out}/quarantine")
        if relation == "saved_album":       # other albums' tracks belong to other parts
            saved = ingest.parse_saved_albums(pages).select(F.col("album_id").alias("owner_id"))
            other = pages.where("endpoint <> 'album_tracks'")
            pages = other.union(pages.where("endpoint = 'album_tracks'").join(saved, "owner_id", "left_semi").select(other.columns))
        merged = merged_tables(lib, LoadChanges(pages, load_times(lib.api_pages)), tables)
        written = {table: write_table(df, f"{out}/tables/{table}") for table, df in merged.items()}
        if relation == "playlist_track":
            return _relation_rows(written["catalog_links"], relation, "parent_id", "child_id")
        return _relation_rows(written["user_links"], relation, "user_id", "target_id")
    job.__name__ = name
    job.__doc__ = doc
    return job


_ARTIST_PAGES = ("artist_top_tracks", "artist_albums", "album_tracks", "audio_features")
_ARTIST_TABLES = ("tracks", "albums", "artists", "user_links", "catalog_links")

load_top_tracks = _part_job(
    "load_top_tracks", "top_track", ("user_top_tracks", "audio_features"), ("tracks", "user_links"),
    "Merged top-track links after loading landed top tracks.")
load_saved_tracks = _part_job(
    "load_saved_tracks", "saved_track", ("user_saved_tracks", "audio_features"), ("tracks", "user_links"),
    "Merged saved-track links after loading landed saved tracks.")
load_playlists = _part_job(
    "load_playlists", "playlist_track", ("user_playlists", "playlist_tracks", "audio_features"),
    ("tracks", "playlists", "user_links", "catalog_links"),
    "Merged playlist-track links after loading landed playlists and their tracks.")
load_top_artists = _part_job(
    "load_top_artists", "top_artist", ("user_top_artists", *_ARTIST_PAGES), _ARTIST_TABLES,
    "Merged top-artist links after loading landed top artists, their albums and tracks.")
load_followed_artists = _part_job(
    "load_followed_artists", "followed_artist", ("user_followed_artists", *_ARTIST_PAGES), _ARTIST_TABLES,
    "Merged followed-artist links after loading landed followed artists, their albums and tracks.")
load_saved_albums = _part_job(
    "load_saved_albums", "saved_album", ("user_saved_albums", "album_tracks", "audio_features"),
    ("tracks", "albums", "user_links", "catalog_links"),
    "Merged saved-album links after loading landed saved albums and their tracks.")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: pages, rejected pages, tracks met, tracks without
    features, missing child pages and the loaded listener (written).

    The pages are copied once into a folder for each endpoint, so that every body is read and decoded once."""
    lib, out = _lib(spark, data_dir), new_run_dir(spark, "load_summary")
    pages = pg.keep_decoded(_read_once(lib.api_pages, out))
    distinct_pages = pages.select(*pg.PAGE_COLUMNS).distinct().groupBy("load_id").agg(F.count(F.lit(1)).alias("pages"))
    try:
        rejected = pg.rejected_pages(pages).groupBy("load_id").agg(F.count(F.lit(1)).alias("rejected"))
        enriched = ingest.enrich_tracks(ingest.track_copies(pages), ingest.parse_audio_features(pages))
        tracks = enriched.groupBy("load_id").agg(F.count(F.lit(1)).alias("tracks"),
                                                 F.count_if(~F.col("has_features")).alias("no_features"))
        frontier = _frontier(pages).groupBy("load_id").agg(F.count(F.lit(1)).alias("frontier"))
        profile = (ingest.parse_user_profile(pages).groupBy("load_id")
                   .agg(F.min_by("user_id", "landed_at").alias("user_id")))
        joined = (distinct_pages.join(rejected, "load_id", "left").join(tracks, "load_id", "left")
                  .join(frontier, "load_id", "left").join(profile, "load_id", "left"))
        counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                  for c in ("pages", "rejected", "tracks", "no_features", "frontier")]
        return write_table(joined.select("load_id", F.when(F.col("user_id") != "", F.col("user_id")).alias("user_id"), *counts),
                           f"{out}/loads")
    finally:
        pg.release_decoded(pages)


def _write_without_dropped(lib: Library, out: str, tables: tuple[str, ...]) -> DataFrame:
    """Write merged tables, the links without those that their owners have lost; the lost links."""
    pages = pg.keep_decoded(_read_once(lib.api_pages, out))
    try:
        changes = LoadChanges(pages)
        merged = {}
        for name, df in merged_tables(lib, changes, tables).items():
            merged[name] = write_table(df, f"{out}/{'merged' if name.endswith('_links') else 'tables'}/{name}")
        listed = changes.user_link_pairs().withColumnRenamed("user_id", "owner_id").unionByName(
            changes.playlist_link_pairs().withColumnsRenamed({"parent_id": "owner_id", "child_id": "target_id"}))
        links = merged["user_links"].select("user_id", "relation", "target_id").toDF("owner_id", "relation", "target_id").union(
            merged["catalog_links"].where("relation = 'playlist_track'").select("parent_id", "relation", "child_id"))
        gone = write_table(loads.dropped_links(links, listed, loads.deciding_listings(pages, lib.load_ends)), f"{out}/dropped")
    finally:
        pg.release_decoded(pages)
    for name, keys in (("user_links", USER_LINK_KEYS), ("catalog_links", CATALOG_LINK_KEYS)):
        lost = gone.select("owner_id", "relation", "target_id").toDF(*keys)
        write_table(merged[name].join(lost, keys, "left_anti").select(merged[name].columns), f"{out}/tables/{name}")
    return gone


def dropped_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that listeners and playlists have lost since the last load, by their newest full listings.

    Writes user_links and catalog_links as merged from all loads, without the lost rows.
    """
    return _write_without_dropped(_lib(spark, data_dir), new_run_dir(spark, "dropped_links"), ("user_links", "catalog_links"))


def library_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row by row what all loads change in the library, lost links included, so that copies can follow.

    Writes the new values of added and changed rows, one table for each library table.
    """
    lib, out = _lib(spark, data_dir), new_run_dir(spark, "library_changes")
    keys = {name: list(key) for name, key in KEYS.items() if name != "interactions"}
    _write_without_dropped(lib, out, tuple(keys))
    found = []
    for name, key in keys.items():
        after = spark.read.schema(SCHEMAS[name]).parquet(f"{out}/tables/{name}")
        differing = write_table(table_changes(lib.table(name), after, key), f"{out}/changes/{name}")
        new = differing.where("change <> 'removed'").select(*key)
        write_table(after.join(new, key, "left_semi").select(after.columns), f"{out}/values/{name}")
        found.append(differing.select(F.lit(name).alias("table_name"), F.array(*key).alias("row_key"), "change", "changed_columns"))
    return reduce(DataFrame.union, found)

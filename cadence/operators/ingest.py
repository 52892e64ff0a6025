"""Normalisers: typed, ranked, de-duplicated rows from landed pages.

Each ``parse_*`` function reads the pages of one endpoint and returns one
row per (load, owner, item id): fields of the item's first occurrence in
page then position order, missing scalars as zero values ('' / 0 / false),
arrays of objects flattened to arrays of ids or urls.  Ranked lists number
their valid items from 1 within (load, owner); a repeated item keeps its
largest rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.pages import page_items, valid_items
from cadence.sources.tables import AUDIO_FEATURES


# Field expressions are written as SQL text: one expression per column
# keeps plan building cheap however many columns a page object has.

def _ids(arr: str) -> str:
    return f"transform(coalesce({arr}, array()), x -> x.id)"


def _urls(arr: str) -> str:
    return f"transform(coalesce({arr}, array()), x -> x.url)"


def _text(c: str) -> str:
    return f"coalesce({c}, '')"


def _int(c: str) -> str:
    return f"cast(coalesce({c}, 0) as int)"


def _double(c: str) -> str:
    return f"cast(coalesce({c}, 0D) as double)"


ORDER = "struct(page_no, landed_at, body_hash, pos) AS _order"


def _first_per_key(rows: DataFrame, keys: list[str], fields: list[str],
                   ranked: bool = False) -> DataFrame:
    """One row per key: fields of the first occurrence, and the largest rank."""
    aggs = [F.expr(f"min_by(struct({', '.join(fields)}), _order) AS _first")]
    if ranked:
        aggs.append(F.expr("max(rank) AS rank"))
    out = rows.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *(["rank"] if ranked else []), "_first.*")


def _ranked(items: DataFrame) -> DataFrame:
    """Number valid items from 1 within (load, owner) in page order."""
    return items.selectExpr(
        "*", "row_number() OVER (PARTITION BY load_id, owner_id "
             "ORDER BY page_no, landed_at, body_hash, pos) AS rank")


TRACK_FIELDS = ["name", "artist_ids", "album_id", "popularity", "duration_ms"]
COPY_FIELDS = [*TRACK_FIELDS, "available_markets"]

_TRACK_EXPRS = [
    f"{_text('item.name')} AS name",
    f"{_ids('item.artists')} AS artist_ids",
    f"{_text('item.album.id')} AS album_id",
    f"{_int('item.popularity')} AS popularity",
    f"{_int('item.duration_ms')} AS duration_ms",
    "item.available_markets AS available_markets",
]


def _tracks(pages: DataFrame, endpoint: str, owner: str, ranked: bool) -> DataFrame:
    items = valid_items(pages, endpoint)
    if ranked:
        items = _ranked(items)
    rows = items.selectExpr(
        "load_id", f"owner_id AS {owner}", "item.id AS track_id",
        *(["rank"] if ranked else []), *_TRACK_EXPRS, ORDER)
    keys = ["load_id", owner, "track_id"]
    out = _first_per_key(rows, keys, COPY_FIELDS, ranked)
    return out.select(*keys, *(["rank"] if ranked else []), *COPY_FIELDS)


def parse_top_tracks(pages: DataFrame) -> DataFrame:
    return _tracks(pages, "user_top_tracks", "user_id", ranked=True)


def parse_saved_tracks(pages: DataFrame) -> DataFrame:
    return _tracks(pages, "user_saved_tracks", "user_id", ranked=False)


def parse_playlist_tracks(pages: DataFrame) -> DataFrame:
    return _tracks(pages, "playlist_tracks", "playlist_id", ranked=False)


def parse_artist_top_tracks(pages: DataFrame) -> DataFrame:
    return _tracks(pages, "artist_top_tracks", "artist_id", ranked=True)


def parse_album_tracks(pages: DataFrame) -> DataFrame:
    items = valid_items(pages, "album_tracks")
    rows = items.selectExpr(
        "load_id", "owner_id AS album_id", "item.id AS track_id",
        f"{_text('item.name')} AS name", f"{_ids('item.artists')} AS artist_ids",
        "'' AS track_album_id", "0 AS popularity", f"{_int('item.duration_ms')} AS duration_ms",
        "item.available_markets AS available_markets", ORDER)
    fields = ["name", "artist_ids", "track_album_id", "popularity", "duration_ms", "available_markets"]
    return _first_per_key(rows, ["load_id", "album_id", "track_id"], fields)


ARTIST_FIELDS = ["name", "genres", "popularity", "followers", "image_urls"]

_ARTIST_EXPRS = [
    f"{_text('item.name')} AS name",
    "item.genres AS genres",
    f"{_int('item.popularity')} AS popularity",
    f"{_int('item.followers.total')} AS followers",
    f"{_urls('item.images')} AS image_urls",
]


def _artists(pages: DataFrame, endpoint: str, ranked: bool) -> DataFrame:
    items = valid_items(pages, endpoint)
    if ranked:
        items = _ranked(items)
    rows = items.selectExpr(
        "load_id", "owner_id AS user_id", "item.id AS artist_id",
        *(["rank"] if ranked else []), *_ARTIST_EXPRS, ORDER)
    keys = ["load_id", "user_id", "artist_id"]
    out = _first_per_key(rows, keys, ARTIST_FIELDS, ranked)
    return out.select(*keys, *(["rank"] if ranked else []), *ARTIST_FIELDS)


def parse_top_artists(pages: DataFrame) -> DataFrame:
    return _artists(pages, "user_top_artists", ranked=True)


def parse_followed_artists(pages: DataFrame) -> DataFrame:
    return _artists(pages, "user_followed_artists", ranked=False)


ALBUM_FIELDS = ["name", "album_type", "release_date", "artist_ids", "genres",
                "available_markets", "popularity", "total_tracks", "image_urls"]

_ALBUM_EXPRS = [
    f"{_text('item.name')} AS name",
    f"{_text('item.album_type')} AS album_type",
    f"{_text('item.release_date')} AS release_date",
    f"{_ids('item.artists')} AS artist_ids",
    "item.genres AS genres",
    "item.available_markets AS available_markets",
    f"{_int('item.popularity')} AS popularity",
    f"{_int('item.total_tracks')} AS total_tracks",
    f"{_urls('item.images')} AS image_urls",
]


def _albums(pages: DataFrame, endpoint: str, owner: str, types: tuple[str, ...] | None) -> DataFrame:
    items = valid_items(pages, endpoint)
    if types:
        items = items.where(F.col("item.album_type").isin(*types))
    rows = items.selectExpr("load_id", f"owner_id AS {owner}", "item.id AS album_id", *_ALBUM_EXPRS, ORDER)
    return _first_per_key(rows, ["load_id", owner, "album_id"], ALBUM_FIELDS)


def parse_artist_albums(pages: DataFrame) -> DataFrame:
    """Albums and singles only: the groups the artist-album request asks for."""
    return _albums(pages, "artist_albums", "artist_id", ("album", "single"))


def parse_saved_albums(pages: DataFrame) -> DataFrame:
    return _albums(pages, "user_saved_albums", "user_id", None)


PLAYLIST_FIELDS = ["name", "description", "owner_id", "public", "followers", "image_urls"]


def parse_user_playlists(pages: DataFrame) -> DataFrame:
    items = valid_items(pages, "user_playlists")
    rows = items.selectExpr(
        "load_id", "owner_id AS user_id", "item.id AS playlist_id",
        f"{_text('item.name')} AS name", f"{_text('item.description')} AS description",
        f"{_text('item.owner.id')} AS owner_id", "coalesce(item.public, false) AS public",
        f"{_int('item.followers.total')} AS followers", f"{_urls('item.images')} AS image_urls",
        ORDER)
    return _first_per_key(rows, ["load_id", "user_id", "playlist_id"], PLAYLIST_FIELDS)


def parse_user_profile(pages: DataFrame) -> DataFrame:
    """One typed listener row per accepted profile page (empty id kept)."""
    items = page_items(pages, "user_profile")
    return items.selectExpr(
        "load_id", f"{_text('item.id')} AS user_id", f"{_text('item.email')} AS email",
        f"{_text('item.display_name')} AS display_name", f"{_text('item.country')} AS country",
        f"{_int('item.followers.total')} AS followers", f"{_text('item.product')} AS product",
        f"{_urls('item.images')} AS image_urls", "landed_at").distinct()


FEATURE_FIELDS = AUDIO_FEATURES.names
_FEATURE_SPELLINGS = {"instrumentalness": "item.instrumentalness, item.instrumentallness"}


def parse_audio_features(pages: DataFrame) -> DataFrame:
    """One feature row per (load, track); the last entry in page order wins."""
    items = valid_items(pages, "audio_features")
    rows = items.selectExpr(
        "load_id", "item.id AS track_id",
        *[f"cast(coalesce({_FEATURE_SPELLINGS.get(f.name, 'item.' + f.name)}, 0) as {f.dataType.simpleString()}) AS {f.name}"
          for f in AUDIO_FEATURES.fields], ORDER)
    out = rows.groupBy("load_id", "track_id").agg(
        F.expr(f"max_by(struct({', '.join(FEATURE_FIELDS)}), _order) AS _last"))
    return out.select("load_id", "track_id", "_last.*")


# Endpoints whose items are track copies, in first-seen preference order.
TRACK_ENDPOINTS = ("user_top_tracks", "user_saved_tracks", "playlist_tracks",
                   "artist_top_tracks", "album_tracks")


def track_copies(pages: DataFrame) -> DataFrame:
    """Every track copy met in a load: (load_id, track_id, endpoint, owner_id,
    name, artist_ids, album_id, popularity, duration_ms, available_markets)."""
    return track_copies_of(parse_top_tracks(pages), parse_saved_tracks(pages),
                           parse_playlist_tracks(pages), parse_artist_top_tracks(pages),
                           parse_album_tracks(pages))


def track_copies_of(top: DataFrame, saved: DataFrame, playlist: DataFrame,
                    artist_top: DataFrame, album: DataFrame) -> DataFrame:
    parts = [
        top.select("load_id", "track_id", F.lit("user_top_tracks").alias("endpoint"),
                   F.col("user_id").alias("owner_id"), *COPY_FIELDS),
        saved.select("load_id", "track_id", F.lit("user_saved_tracks").alias("endpoint"),
                     F.col("user_id").alias("owner_id"), *COPY_FIELDS),
        playlist.select("load_id", "track_id", F.lit("playlist_tracks").alias("endpoint"),
                        F.col("playlist_id").alias("owner_id"), *COPY_FIELDS),
        artist_top.select("load_id", "track_id", F.lit("artist_top_tracks").alias("endpoint"),
                          F.col("artist_id").alias("owner_id"), *COPY_FIELDS),
        album.select("load_id", "track_id", F.lit("album_tracks").alias("endpoint"),
                     F.col("album_id").alias("owner_id"), "name", "artist_ids",
                     F.col("track_album_id").alias("album_id"), "popularity", "duration_ms", "available_markets"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enrich_tracks(copies: DataFrame, features: DataFrame) -> DataFrame:
    """Tempo and time signature from the same load's features; zeros and
    has_features false when the load has none for the track."""
    tracks = copies.select("load_id", "track_id").distinct()
    feats = features.select("load_id", "track_id", "tempo", "time_signature")
    return tracks.join(feats, ["load_id", "track_id"], "left").select(
        "load_id", "track_id",
        F.coalesce("tempo", F.lit(0.0)).alias("bpm"),
        F.coalesce("time_signature", F.lit(0)).alias("time_signature"),
        F.col("tempo").isNotNull().alias("has_features"))


def first_seen_tracks(copies: DataFrame, features: DataFrame) -> DataFrame:
    """The copy of each track a load writes: complete album first, then
    endpoint order, then owner id; audio features, tempo and time signature
    from the same load's features (zeros without), as enrich_tracks gives them.

    The chosen copy is already one row per (load, track), so it meets the
    features directly instead of going through the enriched copy list.
    """
    endpoint_rank = F.create_map(*[x for i, e in enumerate(TRACK_ENDPOINTS)
                                   for x in (F.lit(e), F.lit(i))])
    pref = F.struct((F.col("album_id") == "").alias("no_album"),
                    endpoint_rank[F.col("endpoint")].alias("endpoint_rank"),
                    F.col("owner_id"))
    chosen = (copies.groupBy("load_id", "track_id")
              .agg(F.min_by(F.struct(*COPY_FIELDS, F.col("endpoint").alias("source_endpoint")),
                            pref).alias("_c"))
              .select("load_id", "track_id", "_c.*"))
    feats = features.select("load_id", "track_id", F.struct(*FEATURE_FIELDS).alias("_found"))
    with_features = F.struct(*[F.coalesce(F.col("_found")[f.name], F.lit(0).cast(f.dataType)).alias(f.name)
                               for f in AUDIO_FEATURES.fields])
    return (chosen.join(feats, ["load_id", "track_id"], "left")
            .withColumn("audio_features", with_features).select(
                "load_id", "track_id", *TRACK_FIELDS, F.col("audio_features.tempo").alias("bpm"),
                F.col("audio_features.time_signature").alias("time_signature"),
                "source_endpoint", "available_markets", "audio_features"))


# Child pages a load should hold for the items it met.
def fetch_frontier(pages: DataFrame, top_artists: DataFrame, followed: DataFrame,
                   artist_albums: DataFrame, saved_albums: DataFrame,
                   playlists: DataFrame) -> DataFrame:
    artists = (top_artists.select("load_id", "artist_id")
               .unionByName(followed.select("load_id", "artist_id")))
    wanted = (artists.select("load_id", F.explode(F.array(F.lit("artist_top_tracks"),
                                                          F.lit("artist_albums"))).alias("endpoint"),
                             F.col("artist_id").alias("owner_id"))
              .unionByName(artist_albums.select("load_id", F.lit("album_tracks").alias("endpoint"),
                                                F.col("album_id").alias("owner_id")))
              .unionByName(saved_albums.select("load_id", F.lit("album_tracks").alias("endpoint"),
                                               F.col("album_id").alias("owner_id")))
              .unionByName(playlists.select("load_id", F.lit("playlist_tracks").alias("endpoint"),
                                            F.col("playlist_id").alias("owner_id"))))
    landed = pages.select("load_id", "endpoint", "owner_id")
    return wanted.distinct().join(landed, ["load_id", "endpoint", "owner_id"], "left_anti")

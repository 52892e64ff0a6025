"""Candidate retrieval: tracks reachable from a listener's library.

Each of the ten sources starts at one user relation (``user_links``) and
follows a fixed route through the catalogue to a track.  All routes are
expressed as one edge table ``(parent_id, route, track_id, bpm, ...)``:

  route                 parent      path to the track
  track                 track       the track itself
  playlist_track        playlist    catalog_links 'playlist_track'
  artist_top_track      artist      catalog_links 'artist_top_track'
  album_track           album       catalog_links 'album_track'
  artist_album_track    artist      'artist_album' -> albums(type 'album') -> 'album_track'
  artist_single_track   artist      'artist_album' -> albums(type 'single') -> 'album_track'

Anchors (a relation row, optionally tied to a request and its window) join
the edge table on ``(parent_id, route)`` -- and, when windows differ per
anchor, also on a tempo bucket, so that the tempo range becomes an
equi-join plus a residual BETWEEN and never a nested-loop join.  Anchors
are many and lie in the bucket of their target only; the few edges lie in
every bucket that a target near their tempo can have.  The track
filter (4/4, tempo) is applied to ``tracks`` before any catalogue join, so
the fan-out through artists and albums only carries qualifying tracks.

Bag semantics: one output row per combination of joined rows; the set
forms de-duplicate on (request, track) after the union of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import explode_bins, tempo_bin
from cadence.operators.feedback import accepted_events, scores_as_of
from cadence.operators.requests import SOURCE_NAMES, TEMPO_TOLERANCE, parse_requests
from cadence.sources.tables import Library

# Source name -> (user relation it starts from, catalogue route to a track).
SOURCE_ROUTES: dict[str, tuple[str, str]] = {
    "top_tracks": ("top_track", "track"),
    "saved_tracks": ("saved_track", "track"),
    "playlists": ("playlist", "playlist_track"),
    "top_artists_top_tracks": ("top_artist", "artist_top_track"),
    "top_artists_albums": ("top_artist", "artist_album_track"),
    "top_artists_singles": ("top_artist", "artist_single_track"),
    "followed_artists_top_tracks": ("followed_artist", "artist_top_track"),
    "followed_artists_albums": ("followed_artist", "artist_album_track"),
    "followed_artists_singles": ("followed_artist", "artist_single_track"),
    "saved_albums": ("saved_album", "album_track"),
}
assert tuple(SOURCE_ROUTES) == SOURCE_NAMES

# Tempo window of the fixed-window source reports.
DEFAULT_LO = 118.5
DEFAULT_HI = 121.5

# Only 4/4 tracks are candidates for tempo matching.
MATCH_TIME_SIGNATURE = 4

# Default number of tracks kept per request.
DEFAULT_CAP = 1000

# User links whose joined rows one task groups, on average.
LINKS_EACH = 20_000

# Parts that a listener's new releases are compared in.
RELEASE_PARTS = 4

# Width of the buckets in which targets meet tempos, in BPM.
BUCKET = 4.0

# Tracks are looked for this far from their tempo: beyond the tolerance, so that no rounding loses a match.
NEAR = TEMPO_TOLERANCE + 0.5

_ALBUM_ROUTES = {"artist_album_track": "album", "artist_single_track": "single"}


def _literal_map(pairs: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


def source_relation(source: Column) -> Column:
    return _literal_map({s: r for s, (r, _) in SOURCE_ROUTES.items()})[source]


def source_route(source: Column) -> Column:
    return _literal_map({s: r for s, (_, r) in SOURCE_ROUTES.items()})[source]


# ---------------------------------------------------------------- edges ---

def route_edges(lib: Library, tracks: DataFrame, routes: set[str]) -> DataFrame:
    """Edge table ``(parent_id, route, track_id, <track columns>)``.

    ``tracks`` is the already-filtered track table (track_id plus the
    columns to carry, e.g. bpm, bin or time_signature).  All one-hop
    catalogue links meet the track filter in a single join; the artist ->
    album -> track routes reuse its album_track part.
    """
    cols = [c for c in tracks.columns if c != "track_id"]
    album_routes = {r: t for r, t in _ALBUM_ROUTES.items() if r in routes}
    child_relations = [r for r in ("playlist_track", "artist_top_track", "album_track")
                       if r in routes or (r == "album_track" and album_routes)]
    parts: list[DataFrame] = []

    if "track" in routes:
        parts.append(tracks.select(F.col("track_id").alias("parent_id"),
                                   F.lit("track").alias("route"), "track_id", *cols))

    if child_relations:
        child = (lib.catalog_links.where(F.col("relation").isin(*child_relations))
                 .select("parent_id", F.col("relation").alias("route"), F.col("child_id").alias("track_id"))
                 .join(tracks, "track_id"))
        direct = [r for r in child_relations if r in routes]
        if direct:
            parts.append(child.where(F.col("route").isin(*direct))
                         .select("parent_id", "route", "track_id", *cols))
        if album_routes:
            types = _literal_map({t: r for r, t in album_routes.items()})
            albums = (lib.albums.where(F.col("album_type").isin(*album_routes.values()))
                      .select("album_id", types[F.col("album_type")].alias("route")))
            artist_albums = (lib.catalog_links.where(F.col("relation") == "artist_album")
                             .select("parent_id", F.col("child_id").alias("album_id"))
                             .join(albums, "album_id"))
            album_tracks = (child.where(F.col("route") == "album_track")
                            .select(F.col("parent_id").alias("album_id"), "track_id", *cols))
            parts.append(artist_albums.join(album_tracks, "album_id")
                         .select("parent_id", "route", "track_id", *cols))

    edges = parts[0]
    for part in parts[1:]:
        edges = edges.unionByName(part)
    return edges


def tempo_tracks(lib: Library, lo: float, hi: float) -> DataFrame:
    """4/4 tracks with bpm in [lo, hi]; the filter reaches the Parquet scan."""
    return (lib.tracks
            .where((F.col("time_signature") == MATCH_TIME_SIGNATURE)
                   & F.col("bpm").between(lo, hi))
            .select("track_id", "bpm"))


def binned_tracks(lib: Library, bins: DataFrame) -> DataFrame:
    """4/4 tracks whose whole-BPM bucket is one of ``bins`` (column ``bin``)."""
    return (lib.tracks
            .where((F.col("time_signature") == MATCH_TIME_SIGNATURE) & F.col("bpm").isNotNull())
            .select("track_id", "bpm", tempo_bin(F.col("bpm")).alias("bin"))
            .join(bins, "bin", "left_semi"))


def gathered(lib: Library, rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys in one partition, before they are grouped.

    A join with the catalogue makes many times the rows it reads, and few of them repeat within a task.
    Grouping them there first would hold most of them in memory; this way tasks pass them on at once, to
    as many partitions as the number of user links asks for.
    """
    return rows.repartition(lib.user_links.count() // LINKS_EACH + 1, *keys)


# ------------------------------------------------------------- dislikes ---

def stored_dislikes(lib: Library) -> DataFrame:
    """(user_id, track_id) with any stored interaction below zero."""
    return lib.interactions.where(F.col("feedback") < 0).select("user_id", "track_id")


def drop_disliked(rows: DataFrame, disliked: DataFrame) -> DataFrame:
    return rows.join(disliked.select("user_id", "track_id"), ["user_id", "track_id"], "left_anti")


# --------------------------------------------------------- fixed window ---

def source_tracks(lib: Library, source: str, lo: float = DEFAULT_LO, hi: float = DEFAULT_HI,
                  disliked: DataFrame | None = None, parent: Column | None = None) -> DataFrame:
    """Bag of (user_id, track_id, bpm) a source yields for every listener
    at one fixed window; ``parent`` restricts the linked item (e.g. one
    playlist id)."""
    relation, route = SOURCE_ROUTES[source]
    edges = route_edges(lib, tempo_tracks(lib, lo, hi), {route})
    anchors = (lib.user_links.where(F.col("relation") == relation)
               .select("user_id", F.col("target_id").alias("parent_id"), F.lit(route).alias("route")))
    if parent is not None:
        anchors = anchors.where(F.col("parent_id") == parent)
        edges = edges.where(F.col("parent_id") == parent)
    rows = anchors.join(edges, ["parent_id", "route"]).select("user_id", "track_id", "bpm")
    return drop_disliked(rows, stored_dislikes(lib) if disliked is None else disliked)


def most_held_playlist(lib: Library) -> Column:
    """Scalar: the playlist held by most listeners, ties by smallest id."""
    held = (lib.user_links.where(F.col("relation") == "playlist")
            .groupBy("target_id").agg(F.count(F.lit(1)).alias("holders")))
    return held.select(F.min_by("target_id", F.struct(-F.col("holders"), F.col("target_id")))).scalar()


# ------------------------------------------------------------ requests ---

def target_bucket(bpm: Column) -> Column:
    """Number of the bucket a tempo lies in; those beyond any real tempo share the outermost."""
    return F.floor(F.greatest(F.lit(-1e15), F.least(F.lit(1e15), bpm)) / F.lit(BUCKET))

def request_anchors(lib: Library, parsed: DataFrame, windowed: bool = True,
                    binned: bool = False, routes: set[str] | None = None) -> DataFrame:
    """Relation rows reached by each request's known sources.

    Columns: request_id, user_id, source, route, parent_id, and when
    windowed also target, lo, hi (and bucket when binned: that of the target).
    ``routes`` keeps only sources following those routes.
    """
    reqs = parsed.where(F.col("valid")) if windowed else parsed
    extra = ["target", "lo", "hi"] if windowed else []
    per_source = reqs.select("request_id", "user_id", *extra,
                             F.explode("known").alias("source"))
    per_source = per_source.select(
        "*",
        source_relation(F.col("source")).alias("relation"),
        source_route(F.col("source")).alias("route"))
    links = lib.user_links
    if routes is not None:
        per_source = per_source.where(F.col("route").isin(*routes))
        relations = sorted({rel for rel, route in SOURCE_ROUTES.values() if route in routes})
        links = links.where(F.col("relation").isin(*relations))
    if binned:
        per_source = per_source.withColumn("bucket", target_bucket(F.col("target")))
    links = links.select("user_id", "relation", F.col("target_id").alias("parent_id"))
    return per_source.join(links, ["user_id", "relation"]).drop("relation")


def joint_requests(valid: DataFrame) -> DataFrame:
    """Requests of one listener with targets in one bucket as one: all their sources, and the window around all their targets.

    However many requests a listener makes, their links are then sent only once for each bucket.
    """
    return valid.groupBy("user_id", target_bucket(F.col("target")).alias("bucket")).agg(
        F.min("request_id").alias("request_id"), F.bool_and("valid").alias("valid"), F.min("target").alias("target"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.array_distinct(F.flatten(F.collect_set("known"))).alias("known"))


def request_bag(lib: Library, parsed: DataFrame, *carried: str) -> DataFrame:
    """Bag of (request_id, user_id, source, track_id, bpm, target) over all
    valid requests' known sources, before dislikes are removed.  ``carried``
    names more columns of the requests to keep.

    Sources linking tracks directly meet the track table one to one; the
    others meet the catalogue edges on (parent, route, tempo bucket).  Only
    what they find near a listener's targets meets the single requests.
    """
    valid = parsed.where(F.col("valid"))
    bins = explode_bins(valid.select("lo", "hi")).select("bin").distinct()
    tracks = binned_tracks(lib, bins).drop("bin")
    asked = valid.select("request_id", "user_id", "target", "lo", "hi", *carried, F.explode("known").alias("source"))
    out_cols = ["request_id", "user_id", "source", "track_id", "bpm", "target", *carried]
    in_window = F.col("bpm").between(F.col("target") - F.lit(TEMPO_TOLERANCE), F.col("target") + F.lit(TEMPO_TOLERANCE))
    at = ["user_id", "source", "bucket"]

    sources = {relation: source for source, (relation, route) in SOURCE_ROUTES.items() if route == "track"}
    kept = lib.user_links.where(F.col("relation").isin(*sources)).select(
        "user_id", _literal_map(sources)[F.col("relation")].alias("source"), F.col("target_id").alias("track_id"))
    direct = kept.join(tracks, "track_id").withColumn("bucket", target_bucket(F.col("bpm")))
    covering = F.sequence(target_bucket(F.col("lo")), target_bucket(F.col("hi")))
    direct_rows = direct.join(asked.withColumn("bucket", F.explode(covering)), at).where(in_window).select(*out_cols)

    hop_routes = set(r for _, r in SOURCE_ROUTES.values()) - {"track"}
    anchors = request_anchors(lib, joint_requests(valid), binned=True, routes=hop_routes)
    near = F.sequence(target_bucket(F.col("bpm") - F.lit(NEAR)), target_bucket(F.col("bpm") + F.lit(NEAR)))
    edges = route_edges(lib, tracks, hop_routes).withColumn("bucket", F.explode(near))
    found = (anchors.join(edges, ["parent_id", "route", "bucket"])
             .where(F.col("bpm").between(F.col("lo"), F.col("hi"))).select(*at, "track_id", "bpm"))
    hop_rows = found.join(asked.withColumn("bucket", target_bucket(F.col("target"))), at).where(in_window).select(*out_cols)
    return direct_rows.unionByName(hop_rows)


def match_tracks(lib: Library, requests: DataFrame, disliked: DataFrame | None = None,
                 with_target: bool = False) -> DataFrame:
    """Distinct (request_id, track_id) reachable inside each request's window."""
    parsed = parse_requests(requests)
    bag = request_bag(lib, parsed)
    # user_id and target follow from request_id, bpm from track_id, so a
    # key-only distinct is the set of (request, track) pairs.  Rows go to
    # where they meet the dislikes, so they are sent once for both.
    cols = ["request_id", "user_id", "track_id", "bpm", *(["target"] if with_target else [])]
    rows = bag.select(*cols).repartition("user_id", "track_id").distinct()
    return drop_disliked(rows, stored_dislikes(lib) if disliked is None else disliked).select(*cols)


def match_provenance(lib: Library, requests: DataFrame) -> DataFrame:
    """Matched tracks with the sources that yielded them and the path count."""
    bag = request_bag(lib, parse_requests(requests))
    rows = (bag.groupBy("request_id", "user_id", "track_id", "bpm")
            .agg(F.array_sort(F.collect_set("source")).alias("sources"),
                 F.count(F.lit(1)).alias("paths")))
    return drop_disliked(rows, stored_dislikes(lib)).select(
        "request_id", "user_id", "track_id", "bpm", "sources", "paths")


def cap_matches(matches: DataFrame, n: int = DEFAULT_CAP) -> DataFrame:
    """Keep the n tracks nearest each request's target, ties by track_id.

    ``matches`` needs request_id, track_id, bpm and target.  The rank filter
    is planned as a partial per-request limit before the shuffle, so a
    request with a huge candidate list sends at most n rows per map task.
    """
    order = Window.partitionBy("request_id").orderBy(
        F.abs(F.col("bpm") - F.col("target")), F.col("track_id"))
    return (matches.withColumn("pos", F.row_number().over(order))
            .where(F.col("pos") <= n))


def capped_matches(lib: Library, requests: DataFrame, n: int = DEFAULT_CAP,
                   disliked: DataFrame | None = None) -> DataFrame:
    rows = cap_matches(match_tracks(lib, requests, disliked, with_target=True), n)
    return rows.select("request_id", "user_id", "track_id", "bpm", F.col("pos").cast("int"))


def match_summary(lib: Library, requests: DataFrame, n: int = DEFAULT_CAP) -> DataFrame:
    """One answer per valid request: count, user, window and track->bpm map."""
    kept = capped_matches(lib, requests, n)
    maps = kept.groupBy("request_id").agg(
        F.map_from_entries(F.collect_list(F.struct("track_id", "bpm"))).alias("tracks"))
    valid = parse_requests(requests).where(F.col("valid"))
    empty = F.create_map().cast("map<string,double>")
    return (valid.join(maps, "request_id", "left")
            .select("request_id", F.col("user_id").alias("user"),
                    F.size(F.coalesce("tracks", empty)).cast("int").alias("count"),
                    F.col("lo").alias("min"), F.col("hi").alias("max"),
                    F.coalesce("tracks", empty).alias("tracks")))


def match_time_signature(lib: Library, requests: DataFrame, time_signature: int) -> DataFrame:
    """Distinct tracks per request, through its known sources, with the
    given time signature; no tempo condition."""
    parsed = parse_requests(requests)
    tracks = (lib.tracks.where(F.col("time_signature") == time_signature)
              .select("track_id", "time_signature"))
    edges = route_edges(lib, tracks, set(r for _, r in SOURCE_ROUTES.values()))
    anchors = request_anchors(lib, parsed, windowed=False)
    rows = gathered(lib, anchors.join(edges, ["parent_id", "route"]).select("request_id", "user_id", "track_id", "time_signature"),
                    "request_id", "track_id").distinct()
    return drop_disliked(rows, stored_dislikes(lib)).select(
        "request_id", "user_id", "track_id", "time_signature")


# --------------------------------------------------------------- presets ---

# Listeners meet the presets in so many parts.
PRESET_PARTS = 8


def preset_cells(lib: Library) -> DataFrame:
    """Every (user_id, preset_bpm, playlist_id) for listeners in user_links.

    Each preset lies in one part, by a hash, and each listener visits all
    parts, so this is an equi-join for a preset table of any size.
    """
    presets = lib.tempo_presets.select(
        "preset_bpm", "playlist_id",
        F.pmod(F.xxhash64("preset_bpm", "playlist_id"), F.lit(PRESET_PARTS)).cast("int").alias("part"))
    users = lib.user_links.select("user_id").distinct().select(
        "user_id", F.explode(F.sequence(F.lit(0), F.lit(PRESET_PARTS - 1))).alias("part"))
    return users.join(presets, "part").select("user_id", "preset_bpm", "playlist_id")


def preset_edges(lib: Library) -> DataFrame:
    """Catalogue edges to the 4/4 tracks near each preset tempo."""
    preset_bins = lib.tempo_presets.select(
        "preset_bpm",
        (F.col("preset_bpm") - F.lit(TEMPO_TOLERANCE)).alias("lo"),
        (F.col("preset_bpm") + F.lit(TEMPO_TOLERANCE)).alias("hi"))
    preset_bins = explode_bins(preset_bins)
    tracks = (binned_tracks(lib, preset_bins.select("bin"))
              .join(preset_bins, "bin")
              .where(F.col("bpm").between(F.col("lo"), F.col("hi")))
              .select("track_id", "preset_bpm"))
    return route_edges(lib, tracks, set(r for _, r in SOURCE_ROUTES.values()))


def source_anchors(lib: Library) -> DataFrame:
    """(user_id, parent_id, route, source): where each source starts for every listener."""
    starts: dict[str, list[Column]] = {}
    for source, (relation, route) in SOURCE_ROUTES.items():
        starts.setdefault(relation, []).append(F.struct(F.lit(route).alias("route"), F.lit(source).alias("source")))
    of_relation = F.create_map(*[x for rel, s in starts.items() for x in (F.lit(rel), F.array(*s))])
    return (lib.user_links.where(F.col("relation").isin(*starts))
            .select("user_id", F.col("target_id").alias("parent_id"), F.inline(of_relation[F.col("relation")])))


def preset_reach(lib: Library) -> DataFrame:
    """(user_id, preset_bpm, track_id, source) bag over all ten sources."""
    rows = source_anchors(lib).join(preset_edges(lib), ["parent_id", "route"])
    return drop_disliked(rows.select("user_id", "preset_bpm", "track_id", "source"), stored_dislikes(lib))


def source_shares(lib: Library) -> DataFrame:
    """Per listener and source: its distinct matches at the preset tempos, those
    of all sources together, and their ratio (null without any match)."""
    yields = [F.bool_or(F.col("source") == s).alias(s) for s in SOURCE_ROUTES]
    matches = preset_reach(lib).groupBy("user_id", "preset_bpm", "track_id").agg(*yields)
    counts = matches.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(s).alias(s) for s in SOURCE_ROUTES])
    none = F.lit(0).cast("bigint")
    per_source = F.inline(F.array(*[
        F.struct(F.lit(s).alias("source"), F.coalesce(s, none).alias("tracks")) for s in SOURCE_ROUTES]))
    rows = (lib.user_links.select("user_id").distinct().join(counts, "user_id", "left")
            .select("user_id", F.coalesce("total", none).alias("total"), per_source))
    return rows.select("user_id", "source", "tracks", "total",
                       F.when(F.col("total") > 0, F.col("tracks") / F.col("total")).alias("share"))


def preset_matches(lib: Library, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct reachable tracks per listener and preset tempo (0 included)."""
    reach = preset_reach(lib)
    if approximate:
        # A sketch takes 16 KB however few tracks it holds, so each is made in one task and no task makes many.
        counts = gathered(lib, reach.select("user_id", "preset_bpm", "track_id"), "user_id", "preset_bpm").groupBy("user_id", "preset_bpm").agg(
            F.approx_count_distinct("track_id", rsd).alias("n"))
    else:
        counts = reach.groupBy("user_id", "preset_bpm").agg(
            F.count_distinct("track_id").alias("n"))
    name = "tracks_est" if approximate else "tracks"
    return (preset_cells(lib).join(counts, ["user_id", "preset_bpm"], "left")
            .select("user_id", "preset_bpm", "playlist_id",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias(name)))


# ------------------------------------------------------------- coverage

def library_coverage(lib: Library) -> DataFrame:
    """Per listener: distinct tracks reachable through all ten sources, how
    many carry a usable tempo (bpm > 0, time signature > 0) and how many are
    4/4.  Listeners whose library is mostly without tempo need a reload
    before tempo matching can serve them."""
    tracks = lib.tracks.select(
        "track_id",
        ((F.coalesce(F.col("bpm"), F.lit(0.0)) > 0)
         & (F.coalesce(F.col("time_signature"), F.lit(0)) > 0)).alias("has_tempo"),
        (F.coalesce(F.col("time_signature"), F.lit(0)) == MATCH_TIME_SIGNATURE).alias("four_four"))
    edges = route_edges(lib, tracks, set(r for _, r in SOURCE_ROUTES.values()))
    relation_routes: dict[str, list[str]] = {}
    for relation, route in SOURCE_ROUTES.values():
        relation_routes.setdefault(relation, [])
        if route not in relation_routes[relation]:
            relation_routes[relation].append(route)
    route_lists = F.create_map(*[x for rel, rs in relation_routes.items()
                                 for x in (F.lit(rel), F.array(*[F.lit(r) for r in rs]))])
    anchors = (lib.user_links.where(F.col("relation").isin(*relation_routes))
               .select("user_id", F.col("target_id").alias("parent_id"),
                       F.explode(route_lists[F.col("relation")]).alias("route")))
    reach = gathered(lib, anchors.join(edges, ["parent_id", "route"]).select("user_id", "track_id", "has_tempo", "four_four"),
                     "user_id", "track_id").distinct()
    return reach.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count_if("has_tempo").alias("with_tempo"),
        F.count_if("four_four").alias("four_four"),
        F.round(F.count_if("has_tempo") / F.count(F.lit(1)), 6).alias("tempo_share"))


ALL_ROUTES = {route for _, route in SOURCE_ROUTES.values()}


def has_tempo(bpm: Column) -> Column:
    """True for a tempo that can match: above zero and a number."""
    return F.coalesce((bpm > 0) & ~F.isnan(bpm), F.lit(False))


def tempo_coverage(lib: Library) -> DataFrame:
    """Listeners, tracks, tracks with a tempo and matchable tracks by country, source and album type, with all subtotals.

    Null stands for all.  Listeners and tracks are counted apart: listeners of one country share most of their
    links, and albums of one type most of their tracks, so neither count ever needs a listener's single tracks.
    """
    albums = lib.albums.select("album_id", F.coalesce("album_type", F.lit("")).alias("album_type"))
    tempo = has_tempo(F.col("bpm"))
    tracks = lib.tracks.join(albums, "album_id", "left").select(
        "track_id", F.coalesce("album_type", F.lit("")).alias("album_type"), tempo.alias("with_tempo"),
        (tempo & F.coalesce(F.col("time_signature") == MATCH_TIME_SIGNATURE, F.lit(False))).alias("matchable"))
    edges = route_edges(lib, tracks, ALL_ROUTES)
    countries = lib.listeners.select("user_id", "country")
    anchors = source_anchors(lib).join(countries, "user_id", "left").withColumn("country", F.coalesce("country", F.lit("")))
    at, parts = ["parent_id", "route"], ["country", "source", "album_type"]
    found = (anchors.select("country", "source", *at).distinct().join(edges, at)
             .select(*parts, F.col("track_id").alias("id"), F.lit(True).alias("track"), "with_tempo", "matchable"))
    reached = (anchors.join(edges.select(*at, "album_type").distinct(), at)
               .select(*parts, F.col("user_id").alias("id"), F.lit(False).alias("track"), F.lit(False).alias("with_tempo"),
                       F.lit(False).alias("matchable")))
    levels = F.array(*[F.struct(*[(F.col(c) if k >> i & 1 else F.lit(None).cast("string")).alias(c) for i, c in enumerate(parts)])
                       for k in range(8)])
    # With all rows of a listener or track in one task, their subtotals are made and told apart there and only counts are sent on.
    each = gathered(lib, found.union(reached), "id", "track").distinct().select(F.explode(levels).alias("level"), "id", "track", "with_tempo", "matchable").distinct()
    return each.groupBy("level").agg(
        F.count_if(~F.col("track")).alias("listeners"), F.count_if("track").alias("tracks"),
        F.count_if("with_tempo").alias("with_tempo"), F.count_if("matchable").alias("matchable")).select("level.*", "*").drop("level")


def missing_tempos(lib: Library, batch: int = 100) -> DataFrame:
    """Tracks stored without a tempo in batches for a new fetch, those that most listeners reach first.

    Places are counted within (listeners, first letters of the id), after the sizes of all groups before, so no
    task sorts all tracks.
    """
    lacking = lib.tracks.where(~has_tempo(F.col("bpm"))).select("track_id")
    reach = source_anchors(lib).join(route_edges(lib, lacking, ALL_ROUTES), ["parent_id", "route"]).select("user_id", "track_id").distinct()
    wanted = drop_disliked(reach, stored_dislikes(lib)).groupBy("track_id").agg(F.count(F.lit(1)).alias("listeners"))
    counted = lacking.join(wanted, "track_id", "left").select(
        "track_id", F.coalesce("listeners", F.lit(0)).cast("bigint").alias("listeners"), F.substring("track_id", 1, 2).alias("letters"))
    group, order = ["listeners", "letters"], [F.desc("listeners"), F.asc("letters")]
    before = counted.groupBy(*group).agg(F.count(F.lit(1)).alias("size")).select(
        *group, (F.sum("size").over(Window.orderBy(*order)) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("track_id")) - 1
    return counted.withColumn("place", place).join(before, group).select(
        "track_id", "listeners", (F.floor((F.col("before") + F.col("place")) / batch) + 1).cast("int").alias("batch_no"))


def new_releases(lib: Library, day: str, most: int = 30) -> DataFrame:
    """Per listener, the newest tracks by artists they follow or play most, without those they have or dislike.

    A track on several releases counts with the earliest one.
    """
    artists = (lib.user_links.where(F.col("relation").isin("followed_artist", "top_artist"))
               .select("user_id", F.col("target_id").alias("artist_id")).distinct())
    text = F.col("release_date")
    whole = F.when(text.rlike(r"^\d{4}$"), F.concat(text, F.lit("-01-01"))).when(text.rlike(r"^\d{4}-\d{2}$"), F.concat(text, F.lit("-01"))).when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text)
    released = F.when(~whole.startswith("0000"), F.try_to_date(whole, "yyyy-MM-dd"))
    albums = (lib.albums.where(F.col("album_type").isin("album", "single")).select("album_id", released.alias("released"))
              .where(F.col("released") <= F.lit(day).cast("date")))
    links = lib.catalog_links.select("relation", "parent_id", "child_id")
    by_artist = links.where("relation = 'artist_album'").select(F.col("parent_id").alias("artist_id"), F.col("child_id").alias("album_id"))
    on_album = links.where("relation = 'album_track'").select(F.col("parent_id").alias("album_id"), F.col("child_id").alias("track_id"))
    tracks = on_album.join(lib.tracks.select("track_id"), "track_id", "left_semi")
    # The earliest release of each artist and track first: few rows then meet the artist's many listeners.
    first = by_artist.join(albums, "album_id").join(tracks, "album_id").groupBy("artist_id", "track_id").agg(
        F.min(F.struct("released", "album_id")).alias("release"))
    offered = artists.join(first, "artist_id").select("user_id", "track_id", "release")
    kept = lib.user_links.where(F.col("relation").isin("top_track", "saved_track")).select("user_id", F.col("target_id").alias("track_id"))
    # Offers go along with what rules them out, so they are sent once.  Each listener's tracks are dealt over a few parts, which keeps
    # tasks small also for a listener with very many artists, and leaves at most ``most`` rows of each part for the final order.
    ruled_out = kept.unionByName(stored_dislikes(lib)).withColumn("ruled_out", F.lit(True))
    rows = offered.unionByName(ruled_out, allowMissingColumns=True).withColumn("part", F.pmod(F.xxhash64("track_id"), F.lit(RELEASE_PARTS)))
    new = gathered(lib, rows, "user_id", "part").groupBy("user_id", "part", "track_id").agg(
        F.min("release").alias("release"), F.bool_or("ruled_out").alias("ruled_out")).where("ruled_out IS NULL")
    order = Window.partitionBy("user_id").orderBy(F.desc("release.released"), "track_id")
    return new.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= most).select(
        "user_id", "pos", "track_id", "release.album_id", "release.released")


def past_answers(lib: Library, requests: DataFrame, events: DataFrame, n: int = DEFAULT_CAP) -> DataFrame:
    """Answers to requests with the dislikes known at each request's own time, and each track's score then.

    ``events`` is the accepted feedback with the time it arrived.  That of unknown listeners does not count, which is looked
    up for the few requests instead of the many events; matched tracks are all known.
    """
    known = lib.listeners.select("user_id").distinct().withColumn("counts", F.lit(True))
    timed = requests.select("request_id", "requested_at")
    parsed = parse_requests(requests).join(timed, "request_id").join(known, "user_id", "left")
    bag = request_bag(lib, parsed, "requested_at", "counts").drop("source")
    scored = scores_as_of(bag, "requested_at", "request_id", lib.interactions, events).where("score >= 0")
    return cap_matches(scored, n).select("request_id", "requested_at", "user_id", "track_id", "bpm", "score")


def replayed_answers(lib: Library, n: int = DEFAULT_CAP) -> DataFrame:
    """Past answers to all requests."""
    return past_answers(lib, lib.bpm_requests, accepted_events(lib.feedback_events), n).drop("requested_at")

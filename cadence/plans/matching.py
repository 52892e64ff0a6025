"""Tempo-matching jobs over a data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; jobs whose
answer comes with side outputs (rejected requests, unknown source names,
playlist files) write those under the shared output folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import export, feedback, retrieval
from cadence.operators.recommend import recommend_tracks
from cadence.operators.requests import parse_requests, rejected_requests, unknown_sources
from cadence.plans.store import new_run_dir, write_table
from cadence.session import configure
from cadence.sources.tables import Library


def _lib(spark: SparkSession, data_dir: str) -> Library:
    configure(spark)
    return Library(spark, data_dir)


# ----------------------------------------------- sources at a fixed window

def source_in_window(spark: SparkSession, data_dir: str, source: str,
                     lo: float = retrieval.DEFAULT_LO, hi: float = retrieval.DEFAULT_HI) -> DataFrame:
    """Bag of (user_id, track_id, bpm) one source yields for all listeners."""
    return retrieval.source_tracks(_lib(spark, data_dir), source, lo, hi)


def top_tracks_in_window(spark, data_dir):
    """Listeners' top tracks at 118.5-121.5 BPM, 4/4, not disliked."""
    return source_in_window(spark, data_dir, "top_tracks")


def saved_tracks_in_window(spark, data_dir):
    """Listeners' saved tracks at 118.5-121.5 BPM, 4/4, not disliked."""
    return source_in_window(spark, data_dir, "saved_tracks")


def playlist_tracks_in_window(spark, data_dir):
    """Tracks on listeners' playlists at 118.5-121.5 BPM, 4/4, not disliked."""
    return source_in_window(spark, data_dir, "playlists")


def top_artist_top_tracks_in_window(spark, data_dir):
    """Top tracks of listeners' top artists in the window."""
    return source_in_window(spark, data_dir, "top_artists_top_tracks")


def top_artist_album_tracks_in_window(spark, data_dir):
    """Album tracks of listeners' top artists in the window."""
    return source_in_window(spark, data_dir, "top_artists_albums")


def top_artist_single_tracks_in_window(spark, data_dir):
    """Single tracks of listeners' top artists in the window."""
    return source_in_window(spark, data_dir, "top_artists_singles")


def followed_artist_top_tracks_in_window(spark, data_dir):
    """Top tracks of followed artists in the window."""
    return source_in_window(spark, data_dir, "followed_artists_top_tracks")


def followed_artist_album_tracks_in_window(spark, data_dir):
    """Album tracks of followed artists in the window."""
    return source_in_window(spark, data_dir, "followed_artists_albums")


def followed_artist_single_tracks_in_window(spark, data_dir):
    """Single tracks of followed artists in the window."""
    return source_in_window(spark, data_dir, "followed_artists_singles")


def saved_album_tracks_in_window(spark, data_dir):
    """Tracks on listeners' saved albums (any type) in the window."""
    return source_in_window(spark, data_dir, "saved_albums")


def one_playlist_in_window(spark: SparkSession, data_dir: str, playlist_id: str | None = None) -> DataFrame:
    """Tracks of one playlist for each listener holding it, in the window.

    Without an id, the playlist held by the most listeners is used.
    """
    lib = _lib(spark, data_dir)
    parent = F.lit(playlist_id) if playlist_id is not None else retrieval.most_held_playlist(lib)
    return retrieval.source_tracks(lib, "playlists", parent=parent)


# ------------------------------------------------------------- requests

def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with validity, window, known and unknown sources."""
    return parse_requests(_lib(spark, data_dir).bpm_requests)


def request_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tracks matching each valid request, without a cap."""
    lib = _lib(spark, data_dir)
    return retrieval.match_tracks(lib, lib.bpm_requests)


def request_match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched tracks with the sources that yielded them."""
    lib = _lib(spark, data_dir)
    return retrieval.match_provenance(lib, lib.bpm_requests)


def nearest_matches(spark: SparkSession, data_dir: str, n: int = retrieval.DEFAULT_CAP) -> DataFrame:
    """At most n matches per request, nearest the target tempo first."""
    lib = _lib(spark, data_dir)
    return retrieval.capped_matches(lib, lib.bpm_requests, n)


def request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One answer per valid request: count, bounds and track->bpm map."""
    lib = _lib(spark, data_dir)
    return retrieval.match_summary(lib, lib.bpm_requests)


def write_request_side_tables(lib: Library, out_dir: str) -> None:
    """Rejected requests with reason, and unknown source names per request."""
    requests = lib.bpm_requests
    write_table(rejected_requests(requests), f"{out_dir}/rejected_requests")
    write_table(unknown_sources(parse_requests(requests)), f"{out_dir}/unknown_sources")


def answer_requests(spark: SparkSession, data_dir: str, n: int = retrieval.DEFAULT_CAP,
                    out_dir: str | None = None) -> DataFrame:
    """The tempo-request job: up to n nearest matching tracks per request.

    Writes rejected requests and unknown source names beside the answer,
    under ``out_dir`` (new) or a new run folder.
    """
    lib = _lib(spark, data_dir)
    out = out_dir or new_run_dir(spark, "answer_requests")
    write_request_side_tables(lib, out)
    rows = retrieval.capped_matches(lib, lib.bpm_requests, n)
    return write_table(rows.select("request_id", "user_id", "track_id", "bpm"), f"{out}/matches")


def answer_requests_live_feedback(spark: SparkSession, data_dir: str,
                                  n: int = retrieval.DEFAULT_CAP) -> DataFrame:
    """As answer_requests, but dislikes come from stored scores plus every
    feedback event, so fresh dislikes apply at once."""
    lib = _lib(spark, data_dir)
    net = feedback.net_feedback(lib.feedback_events, lib.interactions, lib.listeners, lib.tracks, below=0)
    rows = retrieval.capped_matches(lib, lib.bpm_requests, n, disliked=feedback.disliked(net))
    return rows.select("request_id", "user_id", "track_id", "bpm")


def time_signature_matches(spark: SparkSession, data_dir: str, time_signature: int = 3) -> DataFrame:
    """Tracks reachable per request with one time signature, no tempo filter."""
    lib = _lib(spark, data_dir)
    return retrieval.match_time_signature(lib, lib.bpm_requests, time_signature)


def preset_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reachable tracks per listener and preset tempo."""
    return retrieval.preset_matches(_lib(spark, data_dir))


def source_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each listener's matches at the preset tempos that every source yields."""
    return retrieval.source_shares(_lib(spark, data_dir))


def preset_track_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reachable tracks per listener and preset tempo."""
    return retrieval.preset_matches(_lib(spark, data_dir), approximate=True)


def listener_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: reachable tracks and how many have a usable tempo."""
    return retrieval.library_coverage(_lib(spark, data_dir))


# ---------------------------------------------------------------- export

BRAND = "Cadence"
TRACK_URI_PREFIX = "spotify:track:"


def playlist_chunk_rows(spark: SparkSession, data_dir: str, prefix: str = TRACK_URI_PREFIX) -> DataFrame:
    """Each request's full candidate list in groups of at most 100 URIs."""
    lib = _lib(spark, data_dir)
    return export.playlist_chunks(retrieval.match_tracks(lib, lib.bpm_requests), prefix)


def playlists_to_create(spark: SparkSession, data_dir: str, brand: str = BRAND,
                        prefix: str = TRACK_URI_PREFIX) -> DataFrame:
    """The playlist each valid request would create, with all its URIs.

    Writes one folder of chunk files per request under the output folder.
    """
    lib = _lib(spark, data_dir)
    matches = retrieval.match_tracks(lib, lib.bpm_requests)
    out = new_run_dir(spark, "playlists_to_create")
    chunks = write_table(export.playlist_chunks(matches, prefix), f"{out}/chunks")
    export.write_request_files(chunks, f"{out}/chunks_by_request")
    return export.playlist_rows(parse_requests(lib.bpm_requests), chunks, brand)


def preset_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest preset tempo (steps of five) and its playlist per request."""
    lib = _lib(spark, data_dir)
    return export.preset_lookup(parse_requests(lib.bpm_requests), lib.tempo_presets)


def recommendation_seeds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """First k top artists per listener."""
    return export.seed_artists(_lib(spark, data_dir).user_links, k)


def recommended_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, tracks new to the listener that other fans of their top artists keep; writes rejected requests."""
    lib = _lib(spark, data_dir)
    out = new_run_dir(spark, "recommended_tracks")
    write_table(rejected_requests(lib.bpm_requests), f"{out}/rejected_requests")
    return recommend_tracks(lib, out)


def replayed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request answered as it stood at its own time, to explain past answers."""
    return retrieval.replayed_answers(_lib(spark, data_dir))


def coverage_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reachable tracks have a tempo, by country, source and album type, with all subtotals."""
    return retrieval.tempo_coverage(_lib(spark, data_dir))


def tracks_without_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks to fetch audio features for again, most wanted first; writes one list of ids per batch."""
    batches = write_table(retrieval.missing_tempos(_lib(spark, data_dir)), f"{new_run_dir(spark, 'tracks_without_tempo')}/tracks")
    ids = batches.groupBy("batch_no").agg(F.sort_array(F.collect_list("track_id")).alias("track_ids"))
    write_table(ids, f"{new_run_dir(spark, 'tracks_without_tempo')}/batches")
    return batches


def release_playlists(spark: SparkSession, data_dir: str, day: str = "2026-06-01") -> DataFrame:
    """Per listener, up to thirty of the newest tracks by their artists as of a day."""
    return retrieval.new_releases(_lib(spark, data_dir), day)

"""Validation of tempo requests: target tempo, window and source lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import decimal_text_value

# The ten retrieval sources a request may name, in catalogue order.
SOURCE_NAMES = (
    "top_tracks",
    "saved_tracks",
    "playlists",
    "top_artists_top_tracks",
    "top_artists_albums",
    "top_artists_singles",
    "followed_artists_top_tracks",
    "followed_artists_albums",
    "followed_artists_singles",
    "saved_albums",
)

# Half-width of the tempo window around a requested target, in BPM.
TEMPO_TOLERANCE = 1.5


def _source_tokens(sources: Column) -> Column:
    # Exact case, no trimming; a missing list is the empty string.
    return F.split(F.coalesce(sources, F.lit("")), ",", -1)


def _is_known(token: Column) -> Column:
    return token.isin(*SOURCE_NAMES)


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per request: validity, target, window, known and unknown sources.

    Columns: request_id, user_id, valid, target, lo, hi, known, unknown.
    """
    tokens = _source_tokens(F.col("sources"))
    first = requests.select(
        "request_id",
        "user_id",
        decimal_text_value(F.col("bpm")).alias("target"),
        F.array_sort(F.array_distinct(F.filter(tokens, _is_known))).alias("known"),
        F.array_sort(F.array_distinct(F.filter(tokens, lambda t: ~_is_known(t)))).alias("unknown"),
    )
    return first.select(
        "request_id",
        "user_id",
        F.col("target").isNotNull().alias("valid"),
        "target",
        (F.col("target") - F.lit(TEMPO_TOLERANCE)).alias("lo"),
        (F.col("target") + F.lit(TEMPO_TOLERANCE)).alias("hi"),
        "known",
        "unknown",
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests whose tempo text is not a finite decimal, with the reason."""
    parsed = parse_requests(requests).where(~F.col("valid"))
    raw = requests.select("request_id", "bpm")
    return parsed.join(raw, "request_id").select(
        "request_id",
        "user_id",
        "bpm",
        F.when(F.col("bpm").isNull(), F.lit("missing_bpm"))
        .otherwise(F.lit("invalid_bpm"))
        .alias("reason"),
    )


def unknown_sources(parsed: DataFrame) -> DataFrame:
    """Per request, the source names that were skipped because unknown."""
    return parsed.where(F.size("unknown") > 0).select("request_id", "user_id", "unknown")

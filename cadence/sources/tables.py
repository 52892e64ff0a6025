"""Declared schemas of the library tables and raw inputs, and their readers.

Every table is read with an explicit schema; nothing is inferred.  A data
folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()
_STRS = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUDIO_FEATURES = _struct(
    ("danceability", _D), ("energy", _D), ("key", _I), ("loudness", _D),
    ("mode", _I), ("speechiness", _D), ("acousticness", _D),
    ("instrumentalness", _D), ("liveness", _D), ("valence", _D),
    ("tempo", _D), ("duration_ms", _I), ("time_signature", _I),
)

SCHEMAS: dict[str, T.StructType] = {
    "listeners": _struct(
        ("user_id", _S), ("email", _S), ("display_name", _S), ("country", _S),
        ("followers", _I), ("product", _S), ("image_urls", _STRS),
        ("created_at", _TS), ("updated_at", _TS)),
    "artists": _struct(
        ("artist_id", _S), ("name", _S), ("genres", _STRS), ("popularity", _I),
        ("followers", _I), ("image_urls", _STRS),
        ("created_at", _TS), ("updated_at", _TS)),
    "albums": _struct(
        ("album_id", _S), ("name", _S), ("artist_ids", _STRS), ("genres", _STRS),
        ("popularity", _I), ("album_type", _S), ("total_tracks", _I),
        ("release_date", _S), ("available_markets", _STRS), ("image_urls", _STRS),
        ("created_at", _TS), ("updated_at", _TS)),
    "tracks": _struct(
        ("track_id", _S), ("name", _S), ("artist_ids", _STRS), ("album_id", _S),
        ("popularity", _I), ("duration_ms", _I), ("available_markets", _STRS),
        ("audio_features", AUDIO_FEATURES), ("bpm", _D), ("time_signature", _I),
        ("created_at", _TS), ("updated_at", _TS)),
    "playlists": _struct(
        ("playlist_id", _S), ("name", _S), ("description", _S), ("owner_id", _S),
        ("public", _B), ("followers", _I), ("image_urls", _STRS),
        ("created_at", _TS), ("updated_at", _TS)),
    "user_links": _struct(
        ("user_id", _S), ("relation", _S), ("target_id", _S), ("rank", _I),
        ("created_at", _TS), ("updated_at", _TS)),
    "catalog_links": _struct(
        ("parent_id", _S), ("relation", _S), ("child_id", _S), ("rank", _I),
        ("created_at", _TS), ("updated_at", _TS)),
    "interactions": _struct(
        ("user_id", _S), ("track_id", _S), ("feedback", _L),
        ("created_at", _TS), ("updated_at", _TS)),
    "tempo_presets": _struct(
        ("preset_bpm", _I), ("playlist_id", _S), ("title", _S)),
    "api_pages": _struct(
        ("load_id", _S), ("endpoint", _S), ("owner_id", _S), ("page_no", _I),
        ("body", _S), ("landed_at", _TS)),
    "load_ends": _struct(
        ("load_id", _S), ("pages", _I), ("ended_at", _TS)),
    "feedback_events": _struct(
        ("event_id", _L), ("user_id", _S), ("track_id", _S), ("feedback", _S),
        ("event_time", _TS), ("received_at", _TS)),
    "bpm_requests": _struct(
        ("request_id", _L), ("user_id", _S), ("bpm", _S), ("sources", _S),
        ("requested_at", _TS)),
}

# Primary keys of the keyed library tables, in key-column order.
KEYS: dict[str, tuple[str, ...]] = {
    "listeners": ("user_id",),
    "tracks": ("track_id",),
    "albums": ("album_id",),
    "artists": ("artist_id",),
    "playlists": ("playlist_id",),
    "user_links": ("user_id", "relation", "target_id"),
    "catalog_links": ("parent_id", "relation", "child_id"),
    "interactions": ("user_id", "track_id"),
}

LIBRARY_TABLES = tuple(KEYS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table's files as a stream (new files are new arrivals).

    The table may be a single Parquet file or a folder of files; the glob
    covers both, since the file source wants a folder or a pattern.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(data_dir, name) + "*")


@dataclass
class Library:
    """Lazy handles on the tables of one data folder.  ``paths`` points
    single tables elsewhere, e.g. at the output of an earlier load."""

    spark: SparkSession
    data_dir: str
    paths: dict[str, str] | None = None

    def table(self, name: str) -> DataFrame:
        if self.paths and name in self.paths:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.paths[name])
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def listeners(self) -> DataFrame:
        return self.table("listeners")

    @cached_property
    def tracks(self) -> DataFrame:
        return self.table("tracks")

    @cached_property
    def albums(self) -> DataFrame:
        return self.table("albums")

    @cached_property
    def artists(self) -> DataFrame:
        return self.table("artists")

    @cached_property
    def playlists(self) -> DataFrame:
        return self.table("playlists")

    @cached_property
    def user_links(self) -> DataFrame:
        return self.table("user_links")

    @cached_property
    def catalog_links(self) -> DataFrame:
        return self.table("catalog_links")

    @cached_property
    def interactions(self) -> DataFrame:
        return self.table("interactions")

    @cached_property
    def tempo_presets(self) -> DataFrame:
        return self.table("tempo_presets")

    @cached_property
    def api_pages(self) -> DataFrame:
        return self.table("api_pages")

    @cached_property
    def load_ends(self) -> DataFrame:
        return self.table("load_ends")

    @cached_property
    def feedback_events(self) -> DataFrame:
        return self.table("feedback_events")

    @cached_property
    def bpm_requests(self) -> DataFrame:
        return self.table("bpm_requests")

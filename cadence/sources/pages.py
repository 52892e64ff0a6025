"""Decoding of landed API pages.

A landed page is one row of ``api_pages``: ``(load_id, endpoint, owner_id,
page_no, body, landed_at)``.  Each endpoint has a declared schema; bodies
are parsed with ``from_json`` against it, never inferred.

Rules applied while decoding:

* field names match case-insensitively: keys are lower-cased before
  parsing (string values are left untouched);
* a page is rejected as ``invalid_json`` when the body is not JSON, and as
  ``type_mismatch`` when a declared field holds a value of the wrong type
  (a fractional or text integer, a non-boolean flag, a non-string id or
  name); rejected pages are listed, the rest of the load goes on;
* identical repeated rows count once: a page is identified by its landing
  columns plus a hash of its body, and items are de-duplicated on that
  identity and their position, so bodies are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D, B = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _st(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _arr(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t, True)


IMAGE = _st(("url", S))
TOTAL = _st(("total", I))
ARTIST_REF = _st(("id", S), ("name", S))
ALBUM_REF = _st(("id", S), ("name", S), ("album_type", S), ("artists", _arr(ARTIST_REF)),
                ("release_date", S), ("total_tracks", I), ("images", _arr(IMAGE)))
TRACK = _st(("id", S), ("name", S), ("artists", _arr(ARTIST_REF)), ("album", ALBUM_REF),
            ("popularity", I), ("duration_ms", I), ("available_markets", _arr(S)))
ALBUM_TRACK = _st(("id", S), ("name", S), ("artists", _arr(ARTIST_REF)), ("duration_ms", I),
                  ("available_markets", _arr(S)))
ARTIST = _st(("id", S), ("name", S), ("genres", _arr(S)), ("popularity", I),
             ("followers", TOTAL), ("images", _arr(IMAGE)))
ALBUM = _st(("id", S), ("name", S), ("album_type", S), ("artists", _arr(ARTIST_REF)),
            ("release_date", S), ("total_tracks", I), ("images", _arr(IMAGE)),
            ("genres", _arr(S)), ("popularity", I), ("available_markets", _arr(S)))
PLAYLIST = _st(("id", S), ("name", S), ("description", S), ("public", B),
               ("owner", _st(("id", S), ("display_name", S))), ("followers", TOTAL),
               ("images", _arr(IMAGE)))
USER = _st(("id", S), ("email", S), ("display_name", S), ("country", S), ("product", S),
           ("followers", TOTAL), ("images", _arr(IMAGE)))
FEATURES = _st(("id", S), ("danceability", D), ("energy", D), ("key", I), ("loudness", D),
               ("mode", I), ("speechiness", D), ("acousticness", D), ("instrumentalness", D),
               ("instrumentallness", D), ("liveness", D), ("valence", D), ("tempo", D),
               ("duration_ms", I), ("time_signature", I))

# Endpoint -> (declared body schema, path of the item array, wrapper key).
ENDPOINTS: dict[str, tuple[T.StructType, str | None, str | None]] = {
    "user_profile": (USER, None, None),
    "user_top_tracks": (_st(("items", _arr(TRACK))), "items", None),
    "user_saved_tracks": (_st(("items", _arr(_st(("track", TRACK))))), "items", "track"),
    "user_playlists": (_st(("items", _arr(PLAYLIST))), "items", None),
    "playlist_tracks": (_st(("items", _arr(_st(("track", TRACK))))), "items", "track"),
    "user_top_artists": (_st(("items", _arr(ARTIST))), "items", None),
    "user_followed_artists": (_st(("artists", _st(("items", _arr(ARTIST))))), "artists.items", None),
    "artist_top_tracks": (_st(("tracks", _arr(TRACK))), "tracks", None),
    "artist_albums": (_st(("items", _arr(ALBUM))), "items", None),
    "album_tracks": (_st(("items", _arr(ALBUM_TRACK))), "items", None),
    "user_saved_albums": (_st(("items", _arr(_st(("album", ALBUM))))), "items", "album"),
    "audio_features": (_st(("audio_features", _arr(FEATURES))), "audio_features", None),
}

CORRUPT = "_corrupt"

# One JSON lexical unit: a string literal (with the colon when it is a
# key), a stray quote, or a run of non-quote characters.  Written with
# possessive quantifiers so long strings do not recurse in the regex engine.
_JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"\s*+:?|"|[^"]++'

# Names of text fields.  A body where one of them, at any depth, holds a number,
# boolean, object or array is looked at again: only declared fields count.
_TEXT_KEYS = ("id", "name", "email", "display_name", "country", "product", "url",
              "album_type", "release_date", "description")
_TEXT_LISTS = ("genres", "available_markets")
_NON_TEXT_VALUE = (r'"(?:' + "|".join(_TEXT_KEYS) + r')"\s*:\s*[-0-9tf\[{]|"(?:' + "|".join(_TEXT_LISTS)
                   + r')"\s*:\s*\[(?:\s*+"[^"\\]*+(?:\\.[^"\\]*+)*+"\s*+,)*+\s*+[-0-9tf\[{]')


def _variant_texts(t: T.DataType) -> T.DataType:
    """The declared type with variants, which keep the JSON type, for its text fields."""
    if isinstance(t, T.StructType):
        return _st(*[(f.name, _variant_texts(f.dataType)) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return _arr(_variant_texts(t.elementType))
    return T.VariantType() if t == S else t


def _not_text(t: T.DataType, at: str, depth: int = 0) -> list[str]:
    """Conditions, one for each declared text field below ``at``, that it holds something else."""
    if isinstance(t, T.StructType):
        return [c for f in t.fields for c in _not_text(f.dataType, f"{at}.{f.name}", depth)]
    if isinstance(t, T.ArrayType):
        inner = _not_text(t.elementType, f"x{depth}", depth + 1)
        return [f"exists({at}, x{depth} -> {' OR '.join(inner)})"] if inner else []
    return [f"schema_of_variant({at}) NOT IN ('STRING', 'VOID')"] if t == S else []

PAGE_COLUMNS = ("load_id", "endpoint", "owner_id", "page_no", "landed_at", "body_hash")


def _one_json_value(body: Column) -> Column:
    """True when the body is exactly one complete JSON value: followed by a
    zero it must make an array of two elements, so truncation, trailing text,
    a stray bracket and a second value all fail."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2, F.lit(False))


def lower_json_keys(body: Column) -> Column:
    """The body with every object key lower-cased and values untouched."""
    tokens = F.regexp_extract_all(body, F.lit(_JSON_TOKEN), 0)
    return F.array_join(F.transform(tokens, _lower_key), "")


def _lower_key(t: Column) -> Column:
    return F.when(t.endswith(":"), F.lower(t)).otherwise(t)


def keep_decoded(pages: DataFrame) -> DataFrame:
    """Mark a page frame so that each endpoint is decoded once and kept
    (memory, then disk) for the several consumers of one job."""
    pages._cadence_kept = {}
    return pages


def release_decoded(pages: DataFrame) -> None:
    """Drop the kept decodes of a page frame (end of a job).  Cached plans
    are matched by their logical plan, so a later job over a grown folder
    must not find them."""
    for df in getattr(pages, "_cadence_kept", {}).values():
        df.unpersist()
    pages._cadence_kept = None


def _kept(pages: DataFrame, key: tuple, build) -> DataFrame:
    memo = getattr(pages, "_cadence_kept", None)
    if memo is None:
        return build()
    if key not in memo:
        memo[key] = build().persist()
    return memo[key]


def decode(pages: DataFrame, endpoint: str) -> DataFrame:
    """Pages of one endpoint with their parsed document and reject reason.

    Columns: PAGE_COLUMNS, doc (declared struct), reason (null when accepted).
    """
    return _kept(pages, ("decode", endpoint), lambda: _decode(pages, endpoint))


_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}


def ready_pages(pages: DataFrame) -> DataFrame:
    """Landed pages with their bodies ready for parsing; pages that are ready already stay as they are.

    A job that parses several endpoints writes these once and works on that table.
    """
    if "_norm" in pages.columns:
        return pages
    return pages.select(
        "load_id", "endpoint", "owner_id", "page_no", "landed_at",
        F.xxhash64("body").alias("body_hash"),
        _one_json_value(F.col("body")).alias("_is_json"),
        lower_json_keys(F.col("body")).alias("_norm"))


def _parsed(body: Column, schema: T.StructType) -> Column:
    """The declared fields of a body, and the body itself in ``CORRUPT`` if they don't fit it."""
    return F.from_json(body, T.StructType(schema.fields + [T.StructField(CORRUPT, S, True)]), _JSON_OPTIONS)


def _suspect() -> Column:
    """The body, if only a second look can tell whether its text fields hold texts."""
    return F.when(F.col("_is_json") & F.col("_norm").rlike(_NON_TEXT_VALUE), F.col("_norm"))


def _holds_no_text(schema: T.StructType, typed: str) -> Column:
    return F.expr(f"coalesce({' OR '.join(_not_text(schema, typed))}, false)")


def _reason(misfit: Column) -> Column:
    return F.when(~F.col("_is_json"), F.lit("invalid_json")).when(misfit, F.lit("type_mismatch"))


def _decode(pages: DataFrame, endpoint: str) -> DataFrame:
    schema, _, _ = ENDPOINTS[endpoint]
    rows = ready_pages(pages.where(F.col("endpoint") == endpoint)).withColumn("doc", _parsed(F.col("_norm"), schema))
    rows = rows.withColumn("_typed", F.from_json(_suspect(), _variant_texts(schema)))
    reason = _reason(F.col("doc")[CORRUPT].isNotNull() | _holds_no_text(schema, "_typed"))
    return rows.select(*PAGE_COLUMNS, F.col("doc").dropFields(CORRUPT).alias("doc"),
                       reason.alias("reason"))


def rejected_pages(pages: DataFrame, endpoints: Iterable[str] = tuple(ENDPOINTS)) -> DataFrame:
    """Every distinct landed page that cannot be decoded, with the reason.

    One pass over the pages looks at each body with the schema of its own endpoint.  Where a job keeps its decoded
    pages anyway, their reasons are taken from there.
    """
    columns = ["load_id", "endpoint", "owner_id", "page_no", "reason"]
    if getattr(pages, "_cadence_kept", None) is not None:
        parts = [decode(pages, ep).where(F.col("reason").isNotNull()).select(*columns) for ep in endpoints]
        return reduce(DataFrame.unionByName, parts).distinct()
    rows = ready_pages(pages.where(F.col("endpoint").isin(*endpoints)))
    # A parser gets null for pages of other endpoints and then does nothing.
    schemas = {f"_{ep}": (F.col("endpoint") == ep, ENDPOINTS[ep][0]) for ep in endpoints}
    rows = rows.withColumns({"_corrupt_body": F.coalesce(*[_parsed(F.when(own, F.col("_norm")), schema)[CORRUPT]
                                                           for own, schema in schemas.values()])}
                            | {name: F.from_json(F.when(own, _suspect()), _variant_texts(schema)) for name, (own, schema) in schemas.items()})
    misfit = reduce(Column.__or__, [_holds_no_text(schema, name) for name, (_, schema) in schemas.items()])
    reason = _reason(F.col("_corrupt_body").isNotNull() | misfit)
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*columns).distinct()


def page_items(pages: DataFrame, endpoint: str) -> DataFrame:
    """Entries of accepted pages of one endpoint, one row per distinct page
    copy and position; ``item`` is the entry (unwrapped for wrapped items),
    ``entry_null`` tells a null entry from one whose wrapped value is null.

    Columns: PAGE_COLUMNS, pos, item, entry_null.
    """
    return _kept(pages, ("items", endpoint), lambda: _page_items(pages, endpoint))


def _page_items(pages: DataFrame, endpoint: str) -> DataFrame:
    _, path, wrapper = ENDPOINTS[endpoint]
    accepted = decode(pages, endpoint).where(F.col("reason").isNull())
    if path is None:
        items = accepted.select(*PAGE_COLUMNS, F.lit(0).alias("pos"), F.col("doc").alias("entry"))
    else:
        arr = F.col("doc")
        for part in path.split("."):
            arr = arr[part]
        items = accepted.select(*PAGE_COLUMNS, F.posexplode(arr).alias("pos", "entry"))
    items = items.dropDuplicates(["load_id", "endpoint", "owner_id", "page_no", "landed_at",
                                  "body_hash", "pos"])
    item = F.col("entry")[wrapper] if wrapper else F.col("entry")
    return items.select(*PAGE_COLUMNS, "pos", item.alias("item"),
                        F.col("entry").isNull().alias("entry_null"))


def valid_items(pages: DataFrame, endpoint: str) -> DataFrame:
    """Entries that are objects with a non-empty id."""
    items = page_items(pages, endpoint)
    return items.where(F.col("item").isNotNull() & (F.coalesce(F.col("item.id"), F.lit("")) != ""))

"""Integrity checks of the library tables: keys, references, uniqueness,
declared not-null columns and text lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.sources.tables import KEYS, Library

# Relation -> table holding the referenced id, per side.
USER_LINK_TARGETS = {
    "top_track": "tracks", "saved_track": "tracks", "playlist": "playlists",
    "top_artist": "artists", "followed_artist": "artists", "saved_album": "albums",
}
CATALOG_PARENTS = {
    "playlist_track": "playlists", "artist_top_track": "artists",
    "artist_album": "artists", "album_track": "albums",
}
CATALOG_CHILDREN = {
    "playlist_track": "tracks", "artist_top_track": "tracks",
    "artist_album": "albums", "album_track": "tracks",
}

# Declared text limits: (table, column, characters).
TEXT_LIMITS = (
    ("listeners", "user_id", 255), ("listeners", "email", 255), ("listeners", "display_name", 255),
    ("listeners", "country", 2),
    ("tracks", "track_id", 255), ("tracks", "name", 255), ("tracks", "album_id", 255),
    ("albums", "album_id", 255), ("albums", "name", 255),
    ("artists", "artist_id", 255), ("artists", "name", 255),
    ("playlists", "playlist_id", 255), ("playlists", "name", 255), ("playlists", "owner_id", 255),
)

# Declared not-null columns beyond keys and timestamps.
NOT_NULL_EXTRA = {
    "tracks": ("name",), "albums": ("name",), "artists": ("name",),
    "playlists": ("name", "owner_id"),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_repeats(lib: Library) -> DataFrame:
    """(table_name, key, rows) for key values held by more than one row."""
    parts = []
    for table, cols in KEYS.items():
        df = lib.table(table)
        parts.append(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
                     .where(F.col("rows") > 1)
                     .select(F.lit(table).alias("table_name"),
                             F.array(*[F.col(c).cast("string") for c in cols]).alias("key"),
                             "rows"))
    return _union(parts)


def broken_references(lib: Library) -> DataFrame:
    """One row per relation row and side whose id is missing from its table.

    Every relation row gives one reference (table, id) for each side, and each table of relations meets the ids of all
    tables in one anti-join.  No aggregate stands before it, so Spark can split the references to a very popular id.
    """
    def references(rows: DataFrame, table_name: str, parents: dict[str, str], children: dict[str, str]) -> DataFrame:
        def side(name: str, tables: dict[str, str]) -> Column:
            table = F.create_map(*[F.lit(x) for pair in tables.items() for x in pair])[F.col("relation")]
            return F.struct(F.lit(name).alias("side"), table.alias("_table"), F.col(f"{name}_id").alias("missing_id"))
        return rows.select(F.lit(table_name).alias("table_name"), "relation", "from_id", "to_id",
                           F.inline(F.array(side("from", parents), side("to", children)))).where("_table IS NOT NULL")

    links = lib.user_links.select("relation", F.col("user_id").alias("from_id"), F.col("target_id").alias("to_id"))
    catalog = lib.catalog_links.select("relation", F.col("parent_id").alias("from_id"), F.col("child_id").alias("to_id"))
    scores = lib.interactions.select(F.lit("interaction").alias("relation"), F.col("user_id").alias("from_id"),
                                     F.col("track_id").alias("to_id"))
    rows = _union([references(links, "user_links", dict.fromkeys(USER_LINK_TARGETS, "listeners"), USER_LINK_TARGETS),
                   references(catalog, "catalog_links", CATALOG_PARENTS, CATALOG_CHILDREN),
                   references(scores, "interactions", {"interaction": "listeners"}, {"interaction": "tracks"})])
    tables = sorted({"listeners", "tracks", *USER_LINK_TARGETS.values(), *CATALOG_PARENTS.values(), *CATALOG_CHILDREN.values()})
    ids = _union([lib.table(t).select(F.lit(t).alias("_table"), F.col(KEYS[t][0]).alias("missing_id")) for t in tables])
    missing = rows.join(ids, ["_table", "missing_id"], "left_anti")
    return missing.select("table_name", "relation", "from_id", "to_id", "side", "missing_id").distinct()


def shared_emails(listeners: DataFrame) -> DataFrame:
    """Non-empty emails held by two or more listeners (exact comparison)."""
    return (listeners.where(F.col("email").isNotNull() & (F.col("email") != ""))
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("users"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
            .where(F.col("users") >= 2))


def null_counts(lib: Library) -> DataFrame:
    """Nulls per declared not-null column (one row per checked column)."""
    parts = []
    for table, cols in KEYS.items():
        df = lib.table(table)
        checked = list(cols) + ["created_at", "updated_at"] + list(NOT_NULL_EXTRA.get(table, ()))
        conds = {c: F.col(c).isNull() for c in checked}
        if table == "user_links":
            conds["rank"] = F.col("rank").isNull() & F.col("relation").isin("top_track", "top_artist")
        if table == "catalog_links":
            conds["rank"] = F.col("rank").isNull() & (F.col("relation") == "artist_top_track")
        counts = df.agg(*[F.count_if(cond).alias(c) for c, cond in conds.items()])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("null_rows")) for c in conds]))))
    return _union(parts)


def over_length(lib: Library) -> DataFrame:
    """Text values longer than their declared limit, in characters."""
    parts = []
    for table, column, limit in TEXT_LIMITS:
        df = lib.table(table)
        row_id = df.columns[0]
        parts.append(df.where(F.char_length(column) > limit).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(row_id).alias("row_id"), F.char_length(column).cast("int").alias("length")))
    return _union(parts)

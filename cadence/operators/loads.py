"""Whole loads and whole listings: when a load has landed completely, and what its listings no longer hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.merge import load_times
from cadence.sources.pages import rejected_pages

#: Endpoints that list all that an owner has, and the relation their items are stored as.
LISTINGS = {
    "user_top_tracks": "top_track",
    "user_saved_tracks": "saved_track",
    "user_playlists": "playlist",
    "user_top_artists": "top_artist",
    "user_followed_artists": "followed_artist",
    "user_saved_albums": "saved_album",
    "playlist_tracks": "playlist_track",
}


def load_progress(pages: DataFrame, ends: DataFrame) -> DataFrame:
    """Per load: pages expected and landed, whether it is complete, and since when.

    A page is one (endpoint, owner, page number), however often it landed.  A load is complete when
    its end was announced and at least as many pages landed as announced with it.  Loads known from
    one of the two tables only have a row as well.
    """
    landed = (pages.groupBy("load_id", "endpoint", "owner_id", "page_no").agg(F.min("landed_at").alias("first_at"))
              .groupBy("load_id").agg(F.count(F.lit(1)).alias("landed"), F.max("first_at").alias("newest_at")))
    ended = ends.select("load_id", F.col("pages").alias("expected"), "ended_at")
    complete = F.coalesce(F.col("landed") >= F.col("expected"), F.lit(False))
    return (landed.join(ended, "load_id", "full_outer")
            .withColumn("landed", F.coalesce("landed", F.lit(0)).cast("bigint"))
            .select("load_id", "expected", "landed", complete.alias("complete"),
                    F.when(complete, F.greatest("ended_at", "newest_at")).alias("complete_at")))


def deciding_listings(pages: DataFrame, ends: DataFrame) -> DataFrame:
    """(owner_id, relation, load_time, load_id) of each owner's newest full listing.

    A listing is full when its load is complete and none of the listing's pages was rejected.
    """
    listed = pages.where(F.col("endpoint").isin(*LISTINGS))
    key = ["load_id", "endpoint", "owner_id"]
    complete = load_progress(pages, ends).where("complete").select("load_id")
    full = (listed.select(*key).distinct().join(complete, "load_id", "left_semi")
            .join(rejected_pages(pages).select(*key), key, "left_anti").join(load_times(pages), "load_id"))
    relation = F.create_map(*[F.lit(x) for pair in LISTINGS.items() for x in pair])[F.col("endpoint")]
    return (full.groupBy("owner_id", relation.alias("relation"))
            .agg(F.max(F.struct("load_time", "load_id")).alias("newest")).select("owner_id", "relation", "newest.*"))


def dropped_links(links: DataFrame, listed: DataFrame, deciding: DataFrame) -> DataFrame:
    """Links (owner_id, relation, target_id) that their owner no longer has, with the load that shows it.

    ``listed`` holds the targets of all landed listings with their load.  A target stays if the deciding
    listing has it, or any listing of a later load, be it full or not.  Owners without a deciding listing
    lose nothing.
    """
    key = ["owner_id", "relation"]
    newest = deciding.select(*key, F.struct("load_time", "load_id").alias("newest"))
    still = (listed.join(newest, key).where(F.struct("load_time", "load_id") >= F.col("newest"))
             .select(*key, "target_id"))
    return (links.select(*key, "target_id").join(newest, key).join(still, [*key, "target_id"], "left_anti")
            .select(*key, "target_id", F.col("newest.load_id").alias("load_id")))

"""Which listeners are new, known or stale, and so need a full library load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A stored library older than this needs a full reload.
STALE_AFTER_SECONDS = 3 * 24 * 3600


def _micros(ts: Column) -> Column:
    # Timestamps without zone are UTC wall-clock values; the session zone is UTC.
    return F.unix_micros(ts.cast("timestamp"))


def stale_listeners(listeners: DataFrame, now: dt.datetime) -> DataFrame:
    """Listeners whose updated_at is strictly more than three days before now."""
    now_col = F.lit(now).cast("timestamp_ntz")
    age_us = _micros(now_col) - _micros(F.col("updated_at"))
    return (listeners.where(age_us > F.lit(STALE_AFTER_SECONDS * 1_000_000))
            .select("user_id", "updated_at",
                    F.floor(age_us / F.lit(1_000_000)).cast("bigint").alias("age_seconds")))


def classify_ids(requests: DataFrame, events: DataFrame, profiles: DataFrame,
                 listeners: DataFrame) -> DataFrame:
    """Every listener id seen in requests, feedback or landed profiles, with
    whether the listener table holds it and where it was seen."""
    seen = (requests.select("user_id", F.lit("request").alias("seen"))
            .unionByName(events.select("user_id", F.lit("feedback").alias("seen")))
            .unionByName(profiles.select("user_id", F.lit("profile").alias("seen")))
            .distinct())
    known = listeners.select("user_id").distinct().withColumn("_known", F.lit(True))
    return (seen.groupBy("user_id").agg(F.array_sort(F.collect_set("seen")).alias("seen_in"))
            .join(known, "user_id", "left")
            .select("user_id", F.coalesce("_known", F.lit(False)).alias("exists"), "seen_in"))


def registration_status(profiles: DataFrame, listeners: DataFrame) -> DataFrame:
    """Per (load_id, user_id) of landed profiles: new, stale or fresh,
    judged against the listener table before this load is merged."""
    # Profiles with an id; of several in a load, the earliest landed counts.
    first = (profiles.where(F.col("user_id") != "").groupBy("load_id", "user_id")
             .agg(F.min("landed_at").alias("landed_at")))
    stored = listeners.select("user_id", F.col("updated_at").alias("_stored"))
    rows = first.join(stored, "user_id", "left")
    age_us = _micros(F.col("landed_at")) - _micros(F.col("_stored"))
    status = (F.when(F.col("_stored").isNull(), F.lit("new"))
              .when(age_us > F.lit(STALE_AFTER_SECONDS * 1_000_000), F.lit("stale"))
              .otherwise(F.lit("fresh")))
    return rows.select("load_id", "user_id", status.alias("status"),
                       status.isin("new", "stale").alias("needs_load"))

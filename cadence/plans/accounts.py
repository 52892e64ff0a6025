"""Feedback, freshness and integrity jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import feedback, freshness, quality
from cadence.operators.ingest import parse_user_profile
from cadence.operators.merge import merge_entities
from cadence.plans.library import LISTENER_FIELDS, LoadChanges
from cadence.plans.store import new_run_dir, write_table
from cadence.session import configure
from cadence.sources.tables import Library

# Moment the stored library snapshot was taken.
SNAPSHOT_TIME = dt.datetime(2026, 6, 1, 0, 0, 0)


def _lib(spark: SparkSession, data_dir: str) -> Library:
    configure(spark)
    return Library(spark, data_dir)


# ------------------------------------------------------------ feedback

def encoded_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feedback event scored 1, -1 or 0, or rejected."""
    return feedback.encode_feedback(_lib(spark, data_dir).feedback_events)


def merged_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored interactions with all accepted events added, written as the new
    interactions table; refused events are written with their reason."""
    lib = _lib(spark, data_dir)
    out = new_run_dir(spark, "merged_interactions")
    write_table(feedback.refused_events(lib.feedback_events, lib.listeners, lib.tracks), f"{out}/refused_events")
    net = feedback.net_feedback(lib.feedback_events, lib.interactions, lib.listeners, lib.tracks)
    return write_table(net, f"{out}/interactions")


def updated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The net score of every listener and track after that merge."""
    return merged_interactions(spark, data_dir).select("user_id", "track_id", "feedback")


def disliked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener/track pairs disliked on balance after all feedback."""
    lib = _lib(spark, data_dir)
    return feedback.disliked(
        feedback.net_feedback(lib.feedback_events, lib.interactions, lib.listeners, lib.tracks, below=0))


def feedback_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of arrival: events, accepted, refused, likes, dislikes, net, late."""
    lib = _lib(spark, data_dir)
    return feedback.daily_feedback(lib.feedback_events, lib.listeners, lib.tracks)


# ----------------------------------------------------------- freshness

def stale_listeners(spark: SparkSession, data_dir: str, now: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Listeners whose library is more than three days old at ``now``."""
    return freshness.stale_listeners(_lib(spark, data_dir).listeners, now)


def known_listener_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener ids seen in requests, feedback and profiles, known or not."""
    lib = _lib(spark, data_dir)
    return freshness.classify_ids(lib.bpm_requests, lib.feedback_events,
                                  parse_user_profile(lib.api_pages), lib.listeners)


def registration_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed profile: new, stale or fresh, and whether to reload.

    Also merges the profiles into a new listener table.
    """
    lib = _lib(spark, data_dir)
    profiles = parse_user_profile(lib.api_pages)
    decisions = freshness.registration_status(profiles, lib.listeners)
    out = new_run_dir(spark, "registration")
    decisions = write_table(decisions, f"{out}/decisions")
    merged = merge_entities(lib.listeners, LoadChanges(lib.api_pages).listener_rows(), "user_id",
                            LISTENER_FIELDS)
    write_table(merged, f"{out}/listeners")
    return decisions


# ------------------------------------------------------------ integrity

def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row, per library table."""
    return quality.key_repeats(_lib(spark, data_dir))


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relation rows pointing at ids missing from their table."""
    return quality.broken_references(_lib(spark, data_dir))


def shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty emails held by several listeners."""
    return quality.shared_emails(_lib(spark, data_dir).listeners)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per declared not-null column."""
    return quality.null_counts(_lib(spark, data_dir))


def over_length_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared limit."""
    return quality.over_length(_lib(spark, data_dir))

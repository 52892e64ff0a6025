"""Feedback, freshness and integrity jobs against reference SQL at sf0.01."""

from __future__ import annotations

import pytest
from conftest import assert_same

from cadence.plans import accounts
from cadence.plans import accounts_sql as sql

CASES = [
    (accounts.encoded_feedback, sql.ENCODED_FEEDBACK),
    (accounts.updated_scores, sql.NET_FEEDBACK),
    (accounts.merged_interactions, sql.MERGED_INTERACTIONS),
    (accounts.disliked_pairs, sql.DISLIKED_PAIRS),
    (accounts.stale_listeners, sql.STALE_LISTENERS),
    (accounts.repeated_keys, sql.REPEATED_KEYS),
    (accounts.broken_references, sql.BROKEN_REFERENCES),
    (accounts.shared_emails, sql.SHARED_EMAILS),
    (accounts.over_length_values, sql.OVER_LENGTH_VALUES),
    (accounts.null_counts, sql.NULL_COUNTS),
    (accounts.feedback_by_day, sql.FEEDBACK_BY_DAY),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf001, duck001, job, query):
    assert_same(job(spark, sf001), duck001, query)


def test_null_counts_cover_declared_columns(spark, sf001):
    rows = {(r.table_name, r.column_name): r.null_rows for r in accounts.null_counts(spark, sf001).collect()}
    assert ("user_links", "rank") in rows and ("catalog_links", "rank") in rows
    assert ("playlists", "owner_id") in rows
    assert rows[("tracks", "track_id")] == 0


def test_known_ids(spark, sf001):
    df = accounts.known_listener_ids(spark, sf001)
    assert df.columns == ["user_id", "exists", "seen_in"]
    rows = df.collect()
    assert len({r.user_id for r in rows}) == len(rows)
    assert all(r.seen_in == sorted(set(r.seen_in)) for r in rows)


def test_registration_boundaries(spark):
    """Made-up profile pages: a new listener, one stale by a microsecond and
    one exactly three days old (fresh)."""
    import datetime as dt
    import json

    from cadence.operators.freshness import registration_status
    from cadence.operators.ingest import parse_user_profile
    from cadence.sources.tables import SCHEMAS

    landed = dt.datetime(2026, 6, 10, 12, 0, 0)
    pages = spark.createDataFrame(
        [("L1", "user_profile", u, 1, json.dumps({"id": u}), landed) for u in ("new", "old", "edge")]
        + [("L1", "user_profile", "old", 1, json.dumps({"id": "old"}), landed + dt.timedelta(hours=1))],
        SCHEMAS["api_pages"])
    three = dt.timedelta(days=3)
    listeners = spark.createDataFrame(
        [("old", None, None, None, 0, None, [], landed, landed - three - dt.timedelta(microseconds=1)),
         ("edge", None, None, None, 0, None, [], landed, landed - three)],
        SCHEMAS["listeners"])
    got = {r.user_id: (r.status, r.needs_load) for r in
           registration_status(parse_user_profile(pages), listeners).collect()}
    assert got == {"new": ("new", True), "old": ("stale", True), "edge": ("fresh", False)}

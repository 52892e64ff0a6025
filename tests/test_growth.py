"""Work that grows with the library is spread over more tasks, and nothing is sent more often than needed."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from cadence.operators import retrieval, trends
from cadence.operators.requests import parse_requests
from cadence.plans import matching
from cadence.sources.tables import Library
from cadence.streaming import feedback


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def tasks(df, capsys) -> int:
    """The largest number of tasks that the job asks for by the size of its input."""
    return max(map(int, re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan(df, capsys))), default=0)


@pytest.mark.parametrize("job", [
    matching.preset_track_estimates,
    matching.release_playlists,
    matching.coverage_by_group,
])
def test_more_links_more_tasks(spark, sf001, capsys, monkeypatch, job):
    monkeypatch.setattr(retrieval, "LINKS_EACH", 200)
    assert tasks(job(spark, sf001), capsys) == Library(spark, sf001).user_links.count() // 200 + 1 > 40


def test_more_likes_more_tasks(spark, sf001, capsys, monkeypatch):
    lib = Library(spark, sf001)
    likes = lib.feedback_events.where("feedback = 'LIKE'")
    monkeypatch.setattr(trends, "LIKES_EACH", 200)
    assert tasks(trends.trending(likes, lib.listeners, lib.tracks), capsys) == likes.count() // 200 + 1 > 20


@pytest.mark.parametrize("job", [
    matching.playlist_chunk_rows,
    matching.replayed_requests,
    matching.answer_requests_live_feedback,
])
def test_links_are_sent_once_for_each_request(spark, sf001, capsys, job):
    """The target's own bucket is enough for a link to meet all tracks in the window."""
    lib = Library(spark, sf001)
    parsed = parse_requests(lib.bpm_requests).where("valid")
    hops = retrieval.ALL_ROUTES - {"track"}
    assert (retrieval.request_anchors(lib, parsed, binned=True, routes=hops).count()
            == retrieval.request_anchors(lib, parsed, routes=hops).count() > 0)
    assert "bucket#" in plan(job(spark, sf001), capsys)


def test_links_are_sent_once_for_all_requests_of_a_bucket(spark, sf001):
    """Three times as many requests of the same listeners, made up by repeating them, send no more links."""
    lib = Library(spark, sf001)
    valid = parse_requests(lib.bpm_requests).where("valid")
    more = valid.withColumn("request_id", F.expr("explode(array(request_id, -request_id - 1, -request_id - 1000000))"))
    once, thrice = (retrieval.request_anchors(lib, retrieval.joint_requests(r), binned=True).count() for r in (valid, more))
    assert once == thrice > 0
    assert retrieval.request_bag(lib, more).count() == 3 * retrieval.request_bag(lib, valid).count() > 0


def times_sent(spark, df) -> int:
    """How often rows of feedback events are sent on their way to the result, with no table small enough to broadcast."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = lambda line: len(re.match(r"[\s:+\-*]*", line)[0])
    at = next(i for i, line in enumerate(lines) if re.search(r"FileScan parquet \[event_id", line))
    sent, level = 0, depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < level:
            level = depth(line)
            sent += " Exchange " in f" {line.strip(' :+-*')}"
    return sent


@pytest.fixture
def large_tables(spark):
    """Joins as planned for tables that are too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_past_scores_send_feedback_once(spark, sf001, large_tables):
    """Once to the listener and track it is about, and once more with the answers of a request."""
    assert times_sent(spark, matching.replayed_requests(spark, sf001)) == 2

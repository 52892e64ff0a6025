"""Merges against a brute-force replay of loads in load-time order, on
small random tables built here."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cadence.operators.merge import merge_entities, merge_links

BASE_TIME = dt.datetime(2025, 1, 1)
KEYS = ["a", "b", "c", "d"]

loads = st.lists(
    st.tuples(st.sampled_from(["L1", "L2", "L3", "L4"]), st.integers(0, 3),
              st.sampled_from(KEYS), st.integers(-5, 5)),
    min_size=0, max_size=12)
base_keys = st.sets(st.sampled_from(KEYS))


def _time(hours: int) -> dt.datetime:
    return dt.datetime(2026, 6, 1) + dt.timedelta(hours=hours)


def _normalise(changes):
    # One change row per (load, key), and one load time per load.
    load_time, seen = {}, {}
    for load, hours, key, value in changes:
        load_time.setdefault(load, hours)
        seen.setdefault((load, key), value)
    return [(load, key, value, load_time[load]) for (load, key), value in seen.items()]


@settings(max_examples=15, deadline=None)
@given(base_keys, loads)
def test_entities_equal_sequential_replay(spark, base, changes):
    rows = _normalise(changes)
    base_rows = [(k, 100 + i, BASE_TIME, BASE_TIME) for i, k in enumerate(sorted(base))]
    expected = {k: [v, c, u] for k, v, c, u in base_rows}
    for load, key, value, hours in sorted(rows, key=lambda r: (r[3], r[0])):
        t = _time(hours)
        if key in expected:
            expected[key][0], expected[key][2] = value, t
        else:
            expected[key] = [value, t, t]
    base_df = spark.createDataFrame(base_rows, "k string, v int, created_at timestamp_ntz, updated_at timestamp_ntz")
    change_df = spark.createDataFrame([(load, key, value, _time(h)) for load, key, value, h in rows],
                                      "load_id string, k string, v int, load_time timestamp_ntz")
    got = {r.k: [r.v, r.created_at, r.updated_at] for r in merge_entities(base_df, change_df, "k", ["v"]).collect()}
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(base_keys, loads, st.booleans())
def test_links_equal_sequential_replay(spark, base, changes, ranked):
    relation = "top_track" if ranked else "saved_track"
    rows = _normalise(changes)
    base_rows = [("u", relation, k, 50 if ranked else None, BASE_TIME, BASE_TIME) for k in sorted(base)]
    expected = {k: [r, c, u] for _, _, k, r, c, u in base_rows}
    for load, key, value, hours in sorted(rows, key=lambda r: (r[3], r[0])):
        t = _time(hours)
        rank = value if ranked else None
        if key in expected:
            if ranked:
                expected[key][0], expected[key][2] = rank, t
        else:
            expected[key] = [rank, t, t]
    schema = "user_id string, relation string, target_id string, rank int, created_at timestamp_ntz, updated_at timestamp_ntz"
    base_df = spark.createDataFrame(base_rows, schema)
    pair_df = spark.createDataFrame(
        [(load, "u", relation, key, value if ranked else None, _time(h)) for load, key, value, h in rows],
        "load_id string, user_id string, relation string, target_id string, rank int, load_time timestamp_ntz")
    merged = merge_links(base_df, pair_df, ["user_id", "relation", "target_id"], "relation", ("top_track",))
    got = {r.target_id: [r.rank, r.created_at, r.updated_at] for r in merged.collect()}
    assert got == expected

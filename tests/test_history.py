"""Jobs that look back or across the library, against reference SQL on plain and odd tables."""

from __future__ import annotations

import datetime

import pytest
from cadence.plans import matching


def test_past_answers_join_no_range(spark, sf001):
    plan = matching.replayed_requests(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan

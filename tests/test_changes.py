"""Applying the listed changes to the old tables gives the new ones."""

from __future__ import annotations

import math

import pytest
from conftest import spark_rows

from cadence.operators.changes import table_changes
from cadence.plans import library
from cadence.sources.tables import KEYS, SCHEMAS, Library


def test_table_changes(spark):
    """Made-up rows: null, NaN, '' and array order; a missing struct equals one of nulls."""
    kind = "k string, a double, b array<string>, c struct<x: int>, d string"
    before = [("same", math.nan, ["a", None], None, None), ("a", None, [], (1,), ""), ("b", 0.0, ["x", "y"], (1,), "D"), ("gone", 1.0, None, None, "")]
    after = [("same", math.nan, ["a", None], (None,), None), ("a", 0.0, None, (1,), None), ("b", 0.0, ["y", "x"], (2,), "d"), ("new", None, None, None, None)]
    found = table_changes(spark.createDataFrame(before, kind), spark.createDataFrame(after, kind), ["k"])
    assert {r.k: (r.change, r.changed_columns) for r in found.collect()} == {
        "a": ("changed", ["a", "b", "d"]), "b": ("changed", ["b", "c", "d"]), "gone": ("removed", []), "new": ("added", [])}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_changes_lead_to_the_new_tables(spark, sf001, tables):
    folder = sf001.replace("sf0.01", tables)
    lib, found = Library(spark, folder), library.library_changes(spark, folder)
    run = found.inputFiles()[0].split("/changes/")[0]
    listed = {}
    for r in found.collect():
        listed.setdefault(r.table_name, {})[tuple(r.row_key)] = r.change
    assert {"added", "changed"} <= {c for rows in listed.values() for c in rows.values()}
    for name, key in KEYS.items():
        if name == "interactions":
            continue
        values = {tuple(r[k] for k in key): r for r in spark.read.schema(SCHEMAS[name]).parquet(f"{run}/values/{name}").collect()}
        changes = listed.get(name, {})
        assert set(values) == {k for k, c in changes.items() if c != "removed"}
        rows = {tuple(r[k] for k in key): r for r in lib.table(name).collect()}
        assert all((k in rows) == (c != "added") for k, c in changes.items())
        rows = {k: r for k, r in rows.items() if changes.get(k) != "removed"} | values
        after = spark.read.schema(SCHEMAS[name]).parquet(f"{run}/tables/{name}")
        assert spark_rows(spark.createDataFrame(list(rows.values()), SCHEMAS[name])) == spark_rows(after), name

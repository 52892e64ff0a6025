"""Merging load changes into keyed library tables.

Loads apply in load-time order (earliest ``landed_at`` of the load's
pages), ties by load id, all after the table as given.  Instead of
replaying loads one by one, each key's outcome is computed in one
aggregation: the last applied load's values (``max_by`` over the
(load_time, load_id) order), the first and last load times, then one
outer join with the base table.

Policies:
* overwrite (entities): the last load's fields win, nulls included;
  created_at stays for existing keys, else the first load time; updated_at
  is the last load time, unchanged when no load touched the key;
* insert if absent (plain relations): existing rows unchanged; new keys
  get created_at = updated_at = first load time and a null rank;
* ranked relations: rank and updated_at from the last load holding the
  pair, created_at as for entities.
Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_times(pages: DataFrame) -> DataFrame:
    """(load_id, load_time): the earliest landed_at of each load's pages."""
    return pages.groupBy("load_id").agg(F.min("landed_at").alias("load_time"))


def _apply_order() -> F.Column:
    return F.struct("load_time", "load_id")


def merge_entities(base: DataFrame, changes: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Overwrite merge.  ``changes`` holds one row per (load, key) with
    ``load_time``; the result keeps the base table's column order."""
    agg = changes.groupBy(key).agg(
        F.max_by(F.struct(*fields), _apply_order()).alias("_last"),
        F.min("load_time").alias("_first_time"),
        F.max("load_time").alias("_last_time"))
    b = base.alias("b")
    merged = b.join(agg, key, "full_outer")
    touched = F.col("_last_time").isNotNull()
    out = []
    for c in base.columns:
        if c == key:
            out.append(F.col(key))
        elif c in fields:
            out.append(F.when(touched, F.col("_last")[c]).otherwise(F.col(f"b.{c}")).alias(c))
        elif c == "created_at":
            out.append(F.coalesce(F.col("b.created_at"), F.col("_first_time")).alias(c))
        elif c == "updated_at":
            out.append(F.when(touched, F.col("_last_time")).otherwise(F.col("b.updated_at")).alias(c))
        else:
            out.append(F.col(f"b.{c}").alias(c))
    return merged.select(*out)


def merge_links(base: DataFrame, pairs: DataFrame, keys: list[str], relation_col: str,
                ranked_relations: tuple[str, ...]) -> DataFrame:
    """Relation merge.  ``pairs`` holds key columns, ``rank`` (null when
    unranked) and ``load_time``/``load_id``, one row per (load, key)."""
    agg = pairs.groupBy(*keys).agg(
        F.max_by("rank", _apply_order()).alias("_last_rank"),
        F.min("load_time").alias("_first_time"),
        F.max("load_time").alias("_last_time"))
    b = base.alias("b")
    merged = b.join(agg, keys, "full_outer")
    exists = F.col("b.created_at").isNotNull()
    touched = F.col("_last_time").isNotNull()
    ranked = F.col(relation_col).isin(*ranked_relations)
    rank = (F.when(ranked & touched, F.col("_last_rank"))
            .when(exists, F.col("b.rank")))
    created = F.when(exists, F.col("b.created_at")).otherwise(F.col("_first_time"))
    updated = (F.when(ranked & touched, F.col("_last_time"))
               .when(exists, F.col("b.updated_at"))
               .otherwise(F.col("_first_time")))
    out = []
    for c in base.columns:
        if c in keys:
            out.append(F.col(c))
        elif c == "rank":
            out.append(rank.cast("int").alias("rank"))
        elif c == "created_at":
            out.append(created.alias(c))
        elif c == "updated_at":
            out.append(updated.alias(c))
        else:
            out.append(F.col(f"b.{c}").alias(c))
    return merged.select(*out)


def with_load_time(rows: DataFrame, times: DataFrame) -> DataFrame:
    """Attach each row's load time (loads are few; the join is on load_id)."""
    return rows.join(times, "load_id")


def one_copy_per_load(rows: DataFrame, key: str, preference: F.Column, fields: list[str]) -> DataFrame:
    """Within each load, the copy of a key that comes first by ``preference``."""
    return (rows.groupBy("load_id", key)
            .agg(F.min_by(F.struct(*fields), preference).alias("_c"))
            .select("load_id", key, "_c.*"))

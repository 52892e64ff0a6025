"""Differences between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain(column: Column, kind: T.DataType) -> Column:
    """A missing struct counts as one whose fields are all missing."""
    return F.struct(*[column[f].alias(f) for f in kind.names]) if isinstance(kind, T.StructType) else column


def table_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Key, ``change`` and ``changed_columns`` of every row that differs; columns as in ``after``.

    Rows are 'added', 'removed' or 'changed'; the latter name the columns that differ in order.  Nulls equal
    each other, as do NaNs.  Rows of equal content, nearly all, end in the join.
    """
    fields = sorted(f.name for f in after.schema.fields if f.name not in key)
    kinds = {f.name: f.dataType for f in after.schema.fields}
    old = before.select(*key, F.struct(*[_plain(F.col(c), kinds[c]).alias(c) for c in fields]).alias("old"))
    new = after.select(*key, F.struct(*[_plain(F.col(c), kinds[c]).alias(c) for c in fields]).alias("new"))
    both = old.join(new, key, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    differing = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in fields]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(*key, change.alias("change"), F.when(change == "changed", differing).otherwise(
        F.array().cast("array<string>")).alias("changed_columns"))

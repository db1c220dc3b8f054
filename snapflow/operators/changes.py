"""Differences between two states of a table, and applying them.

Two values are the same if they are equal or both null; texts are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or holds with other values, and rows of ``old`` whose key is gone.

    ``change`` is 'insert', 'update' or 'delete'; the other columns are those of ``new``. Each table has
    one row per ``key``, and null is a key like any other.
    """
    before = old.select(F.col(key).alias("old_key"), F.struct(*new.columns).alias("old"))
    after = new.select(F.col(key).alias("new_key"), F.struct(*new.columns).alias("new"))
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(~F.col("old").eqNullSafe(F.col("new")), "update"))
    return (before.join(after, F.col("old_key").eqNullSafe(F.col("new_key")), "full")
            .select(change.alias("change"), F.coalesce("new", "old").alias("row")).where("change is not null").select("change", "row.*"))


def apply_keyed_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``old`` after the changes that :func:`keyed_changes` found."""
    touched = changes.select(F.col(key).alias("touched"))
    kept = old.join(touched, old[key].eqNullSafe(touched["touched"]), "left_anti")
    return kept.unionByName(changes.where("change <> 'delete'").drop("change"))


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that only one of two tables holds: ``change`` is 'added' or 'withdrawn'."""
    sides = old.select(*new.columns, F.lit(False).alias("is_new")).union(new.select("*", F.lit(True)))
    seen = sides.groupBy(*new.columns).agg(F.bool_and("is_new").alias("only_new"), F.bool_or("is_new").alias("in_new"))
    return (seen.where(F.col("only_new") | ~F.col("in_new"))
            .select(F.when(F.col("only_new"), "added").otherwise("withdrawn").alias("change"), *new.columns))


def apply_row_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The distinct rows of ``old`` after the changes that :func:`row_changes` found."""
    return (old.subtract(changes.where("change = 'withdrawn'").select(*old.columns))
            .union(changes.where("change = 'added'").select(*old.columns)))

"""Resolving the latest version of records that are fetched again and again.

A survey's versions are ordered by source update time (``rating_lastUpdate``), then ingest
time (``datalog``), then every remaining column in table order, all descending with nulls
last. The full order makes the winner deterministic even when rows tie on the version key,
so results do not depend on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from snapflow.session import stored
from snapflow.survey import REVISION_VERSION_KEY, SURVEY_VERSION_KEY

UPDATE_COL = "rating_lastUpdate"
INGEST_COL = "datalog"


def version_order(columns: Sequence[str], first: Sequence[str] = (UPDATE_COL, INGEST_COL),
                  keys: Sequence[str] = ("id",)) -> list[Column]:
    """Newest-first ordering: ``first`` columns, then the other non-key columns, all descending."""
    rest = [c for c in columns if c not in first and c not in keys]
    return [F.col(c).desc_nulls_last() for c in [*first, *rest]]


def oldest_first_order(columns: Sequence[str], first: Sequence[str] = (UPDATE_COL, INGEST_COL),
                       keys: Sequence[str] = ("id",)) -> list[Column]:
    """The reverse of :func:`version_order`: ascending with nulls first."""
    rest = [c for c in columns if c not in first and c not in keys]
    return [F.col(c).asc_nulls_first() for c in [*first, *rest]]


def rank_versions(df: DataFrame, keys: Sequence[str] = ("id",), order: Sequence[Column] | None = None,
                  rank_col: str = "version_rank") -> DataFrame:
    """Number each key's rows 1, 2, ... from the newest version; null keys form one group."""
    order = list(order) if order is not None else version_order(df.columns, keys=keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("id",), order: Sequence[Column] | None = None) -> DataFrame:
    """The first row of each key under ``order``.

    ``row_number() = 1`` plans as a window group limit on both sides of the shuffle, so each
    map task forwards at most one row per key: a key holding a large share of the rows does
    not pile up in one reducer.
    """
    order = list(order) if order is not None else version_order(df.columns, keys=keys)
    rn = "__version_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def current_surveys(surveys: DataFrame) -> DataFrame:
    """The current version of every survey id (null ids as one group), columns unchanged."""
    return latest_per_key(surveys, ["id"])


def current_values(surveys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The chosen ``columns`` of :func:`current_surveys`, without moving or comparing whole rows.

    Only the version key and ``columns`` are read, and each id is reduced to one row before the
    shuffle. The other columns matter just where rows tie on the latest version key and differ in
    ``columns``, which replayed loads do not cause; the tied rows of such ids are read again whole.
    """
    version = [UPDATE_COL, INGEST_COL]
    values = [c for c in columns if c not in SURVEY_VERSION_KEY]
    greatest = F.max(F.struct(*version, *values)).alias("greatest")
    if not values:
        return surveys.groupBy("id").agg(greatest).select("id", "greatest.*").select(*columns)
    # Nulls are the oldest in both: the lowest value for the maximum, the highest for the minimum.
    newest_first = [F.coalesce(-F.unix_micros(c), F.lit(2 ** 63 - 1)).alias(c) for c in version]
    least = F.min(F.struct(*newest_first, F.struct(*values).alias("values"))).alias("least")
    differ = ~F.struct(*[F.col(f"greatest.{c}") for c in values]).eqNullSafe(F.col("least.values"))
    seen = Observation()
    found = stored(surveys.groupBy("id").agg(greatest, least).select("id", "greatest.*", differ.alias("contested"))
                   .observe(seen, F.count_if("contested").alias("contested")), "current-values")
    settled = found.where("not contested").select(*columns)
    if not seen.get["contested"]:
        return settled
    tied = match_version(surveys, found.where("contested"), SURVEY_VERSION_KEY, SURVEY_VERSION_KEY, null_safe=True)
    return settled.union(current_surveys(tied).select(*columns))


def match_version(child: DataFrame, parent: DataFrame, child_key: Sequence[str] = REVISION_VERSION_KEY,
                  parent_key: Sequence[str] = SURVEY_VERSION_KEY, null_safe: bool = False,
                  how: str = "left_semi") -> DataFrame:
    """Child rows whose key equals some parent's key; only the child's columns remain.

    A semi join never duplicates child rows and lets the parent side be pruned to its key.
    By default a null never matches; ``null_safe`` makes null equal null.
    """
    p = parent.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(parent_key)])
    conds = []
    for i, c in enumerate(child_key):
        left, right = child[c], p[f"__k{i}"]
        conds.append(left.eqNullSafe(right) if null_safe else left == right)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return child.join(p, cond, how)


def current_revisions(revisions: DataFrame, current: DataFrame, null_safe: bool = False) -> DataFrame:
    """Distinct revisions of each survey's current version.

    The distinct runs after the semi join, grouped on all columns; the join already clusters
    rows by the version key, so it needs no second shuffle.
    """
    return match_version(revisions, current, null_safe=null_safe).dropDuplicates()


def orphan_children(child: DataFrame, parent: DataFrame, child_key: Sequence[str] = REVISION_VERSION_KEY,
                    parent_key: Sequence[str] = SURVEY_VERSION_KEY) -> DataFrame:
    """Distinct child rows whose key matches no parent row; a null key part never matches."""
    return match_version(child, parent, child_key, parent_key, how="left_anti").dropDuplicates()


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Rows equal in every column (nulls equal nulls) kept once."""
    return df.dropDuplicates()

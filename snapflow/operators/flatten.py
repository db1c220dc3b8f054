"""Flattening nested records into typed flat rows.

All of it is one ``select`` over nested paths: a null ancestor gives null, lists of structs
are plucked field-wise, and conversions stay JVM-side inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.functions.lists import list_text
from snapflow.functions.times import parse_time
from snapflow.survey import REVISION_ELEMENT_COLUMNS, REVISION_PARENT_COLUMNS, SURVEY_COLUMNS

CONVERSIONS = {
    "": lambda c: c,
    "time": parse_time,
    "list": list_text,
}


def _path(base: Column | None, path: str) -> Column:
    if base is None:
        return F.col(path)
    out = base
    for part in path.split("."):
        out = out.getField(part)
    return out


def flat_columns(mapping: Iterable[tuple[str, str, str]], base: Column | None = None) -> list[Column]:
    """Columns for ``(name, nested.path, conversion)`` triples, read from ``base`` or the row."""
    return [CONVERSIONS[kind](_path(base, path)).alias(name) for name, path, kind in mapping]


def flatten_structs(df: DataFrame, mapping: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Lift nested fields to top-level columns, in mapping order, in one projection."""
    return df.select(*flat_columns(mapping))


def explode_children(df: DataFrame, array_col: str, carry: Iterable[Column | str],
                     element: str = "_element") -> DataFrame:
    """One row per list element, carrying parent columns. Null and empty lists give no row."""
    carry_cols = [F.col(c) if isinstance(c, str) else c for c in carry]
    return df.select(*carry_cols, F.explode(F.col(array_col)).alias(element))


def flatten_surveys(snapshots: DataFrame) -> DataFrame:
    """One typed 29-column survey row per snapshot, repeats kept, nothing filtered."""
    return flatten_structs(snapshots, SURVEY_COLUMNS)


def flatten_revisions(snapshots: DataFrame) -> DataFrame:
    """One typed 15-column row per revision element per snapshot.

    Each row carries its snapshot's version key (id, parsed datalog, parsed lastUpdate), so
    revisions can later be matched to the version they were landed with.
    """
    exploded = explode_children(snapshots, "revisions", flat_columns(REVISION_PARENT_COLUMNS), "_rev")
    parent = [F.col(name) for name, _, _ in REVISION_PARENT_COLUMNS]
    return exploded.select(*parent, *flat_columns(REVISION_ELEMENT_COLUMNS, F.col("_rev")))

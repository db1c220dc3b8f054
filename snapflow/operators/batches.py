"""Small batch operators of the landing step: stamping, windows, unions and counts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def stamp_batch(df: DataFrame, at: dt.datetime, col: str = "datalog") -> DataFrame:
    """Add the ingest time shared by the whole batch."""
    return df.withColumn(col, F.lit(at).cast("timestamp"))


def select_window(df: DataFrame, time_col: Column | str, date_from: dt.date | str, date_to: dt.date | str) -> DataFrame:
    """Rows whose instant falls on a UTC calendar day in ``[date_from, date_to]`` (both inclusive).

    Written as a range on the instant itself, so a stored timestamp column's bounds reach the
    file scan.
    """
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    lo = F.to_utc_timestamp(F.to_timestamp(F.lit(str(date_from))), F.lit("UTC"))
    hi = F.to_utc_timestamp(F.to_timestamp(F.lit(str(date_to))), F.lit("UTC")) + F.expr("INTERVAL 1 DAY")
    return df.where((c >= lo) & (c < hi))


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def count_rows(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """``df`` instrumented to count its rows while a later action (such as a write) runs.

    The count is read from the returned observation after that action, without a second pass.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs

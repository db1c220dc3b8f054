"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapflow.session import stored

BLOCK_ROWS = 100_000


def numbered(rows: DataFrame, key: str, draw: str, total: int, name: str) -> DataFrame:
    """``rows`` plus ``name``: 0, 1, 2, ... within each ``key``, in the order of ``draw``.

    ``draw`` holds random numbers from 0 to 1. They cut each group into blocks of about
    ``BLOCK_ROWS`` rows at most, which are numbered apart and start where the counts of earlier
    blocks end, so one key may hold any share of the ``total`` rows. ``rows`` must be stored:
    they are read twice.
    """
    blocked = rows.withColumn("block", F.floor(F.col(draw) * (total // BLOCK_ROWS + 1)))
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(blocked.groupBy(key, "block").agg(F.count(F.lit(1)).alias("rows"))
                    .select(key, "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")), "numbering")
    place = F.row_number().over(Window.partitionBy(key, "block").orderBy(draw)) - 1
    return (blocked.withColumn("place", place).join(starts, [key, "block"])
            .withColumn(name, F.col("start") + F.col("place")).drop("block", "place", "start"))

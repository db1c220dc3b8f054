"""Grouped aggregation helpers shared by the score reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.functions.scores import nps_counts, nps_value


def nps_report(df: DataFrame, keys: Sequence[Column | str], passives: bool = True,
               responses: bool = True) -> DataFrame:
    """Per group: ``responses``, ``valid``, ``promoters``, [``passives``,] ``detractors``, ``nps``.

    Plain counts combine map-side, so a group holding a large share of the rows still sends
    one partial row per map task to the shuffle. Null keys form their own groups.
    """
    aggs = ([F.count(F.lit(1)).alias("responses")] if responses else []) + nps_counts("rating_value", passives)
    out = df.groupBy(*keys).agg(*aggs)
    return out.withColumn("nps", nps_value())


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    The single row is broadcast through an equi-join on a constant, which keeps the rows where
    they are instead of moving them to one task.
    """
    key = "__total_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(total.withColumn(key, F.lit(1))), key)
            .drop(key))

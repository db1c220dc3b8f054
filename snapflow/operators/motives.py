"""Motive lists of survey answers: normalised, de-duplicated per survey, counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized_motives(descriptions: Column) -> Column:
    """Descriptions trimmed and lower-cased, null and blank ones dropped, each kept once."""
    cleaned = F.transform(descriptions, lambda d: F.lower(F.trim(d)))
    return F.array_distinct(F.filter(cleaned, lambda d: d.isNotNull() & (d != "")))


def explode_motives(df: DataFrame, carry: list[str], negative: str = "_neg", positive: str = "_pos") -> DataFrame:
    """One row per (survey, polarity, motive); each motive once per survey and polarity."""
    tagged = F.concat(
        F.transform(F.coalesce(normalized_motives(F.col(negative)), F.array().cast("array<string>")),
                    lambda m: F.struct(F.lit("negative").alias("polarity"), m.alias("motive"))),
        F.transform(F.coalesce(normalized_motives(F.col(positive)), F.array().cast("array<string>")),
                    lambda m: F.struct(F.lit("positive").alias("polarity"), m.alias("motive"))),
    )
    return df.select(*carry, F.inline(tagged))


def motive_pairs(motives: Column) -> Column:
    """Unordered pairs ``a < b`` (code point order) of a list's distinct motives."""
    s = F.array_sort(motives)
    n = F.size(s)
    return F.flatten(F.transform(
        s, lambda a, i: F.transform(F.slice(s, i + 2, F.greatest(n - i - 1, F.lit(0))),
                                    lambda b: F.struct(a.alias("motive_a"), b.alias("motive_b")))))

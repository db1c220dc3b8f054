"""Near-duplicate texts: all pairs whose sets of word shingles are similar enough.

Two sets can only reach a Jaccard index if they share one of their rarest elements, so texts
meet on a few rare shingles each instead of on all. Phrases that very many texts have in
common bring no pairs together unless a text consists of nothing else. The search is exact, and
identical normalised texts are collapsed to one and expanded only when pairs are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.session import stored


def normalize_text(c: Column) -> Column:
    """Lower-cased, white space runs collapsed to one blank, trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def shingles(words: Column, k: int = 3) -> Column:
    """Distinct k-word shingles of a word list (texts shorter than k words give none)."""
    n = F.size(words)
    starts = F.sequence(F.lit(0), F.greatest(n - k, F.lit(-1)))
    grams = F.transform(F.filter(starts, lambda i: i >= 0),
                        lambda i: F.array_join(F.slice(words, i + 1, k), " "))
    return F.array_distinct(grams)


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard index of two distinct-element arrays."""
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def rare_first(texts: DataFrame) -> DataFrame:
    """``(tid, shingles)`` with each text's shingles ordered from the one found in fewest texts to the most common."""
    each = texts.select("tid", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    ordered = F.array_sort(F.collect_list(F.struct("n", "shingle")))
    return each.join(counts, "shingle").groupBy("tid").agg(ordered["shingle"].alias("shingles"))


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """``(ta, tb, similarity)`` with ``ta < tb`` for all pairs of ``sets`` (from :func:`rare_first`) at or above ``threshold``."""
    slack = 1e-9  # keeps rounding from raising a bound
    size = F.size("shingles")
    rare = size - F.ceil(threshold * size - slack).cast("int") + 1
    keys = sets.select("tid", size.alias("size"), F.posexplode(F.slice("shingles", 1, rare)).alias("place", "shingle"))
    # At the first shingle two sets share, only the ones from there on can be common to both.
    most_shared = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    needed = threshold / (1 + threshold) * (F.col("a.size") + F.col("b.size")) - slack
    found = (keys.alias("a").join(keys.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.tid") < F.col("b.tid"))
                                  & (most_shared >= needed))
             .select(F.col("a.tid").alias("ta"), F.col("b.tid").alias("tb")).distinct())
    return (found.join(sets.select(F.col("tid").alias("ta"), F.col("shingles").alias("sa")), "ta")
            .join(sets.select(F.col("tid").alias("tb"), F.col("shingles").alias("sb")), "tb")
            .select("ta", "tb", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
            .where(F.col("similarity") >= threshold))


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                         k: int = 3, min_words: int = 5) -> DataFrame:
    """All pairs ``id_a < id_b`` whose texts have shingle Jaccard similarity >= ``threshold``.

    Texts of fewer than ``min_words`` words, and null ones, have no partners.
    """
    norm = docs.select(F.col(id_col).alias("id"), normalize_text(F.col(text_col)).alias("t"))
    norm = norm.where(F.col("t").isNotNull()).withColumn("w", F.split("t", " ")).where(F.size("w") >= min_words)
    texts = norm.select("t", "w").distinct().select(F.xxhash64("t").alias("tid"), shingles(F.col("w"), k).alias("shingles"))
    scored = similar_sets(stored(rare_first(texts), "shingles"), threshold)
    members = norm.select("id", F.xxhash64("t").alias("tid"))
    same_text = (members.alias("x").join(members.alias("y"), (F.col("x.tid") == F.col("y.tid")) & (F.col("x.id") < F.col("y.id")))
                 .select(F.col("x.id").alias("id_a"), F.col("y.id").alias("id_b"), F.lit(1.0).alias("similarity")))
    across = (scored.join(members.withColumnRenamed("tid", "ta").withColumnRenamed("id", "ia"), "ta")
              .join(members.withColumnRenamed("tid", "tb").withColumnRenamed("id", "ib"), "tb")
              .select(F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "similarity"))
    return same_text.unionByName(across).where(F.col("id_a") != F.col("id_b")).dropDuplicates(["id_a", "id_b"])

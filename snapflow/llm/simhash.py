"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A 64-bit fingerprint sums up a text's word shingles: bit b is set if more than half of the
shingles' hashes have it set. Documents whose fingerprints differ in at most ``radius`` bits
are linked, and linked documents form one component.

Links are found without comparing all pairs. Every bit position gets a non-zero vector of
``radius + 1`` bits, and every non-zero vector v of that length defines a mask: the positions
whose vector has an odd inner product with v. At most ``radius`` differing positions cannot
span the whole space, so some v is orthogonal to all of them and its mask hides every
difference: the pair agrees under that mask with certainty, not with some probability.

Equal fingerprints are one node. A bucket of up to ``PAIRED`` fingerprints compares its
members; in a larger one each fingerprint is sent to the points within half the radius of it,
and fingerprints that meet in a point are joined to the least of them, so a large group of
near copies costs rows in proportion to its size and no link is lost.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators.components import connected_components, star_links
from snapflow.session import stored, table_path

BITS = 64
SEED = 42
PAIRED = 64


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of one text: A-Z lower-cased, words between ASCII white space.

    Repeated shingles count each time; a text of fewer words is one shingle, one without
    words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8", count)
    total = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        total += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint_of` of a text column."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks such that any two values within ``radius`` bits agree under one of them."""
    vectors = range(1, 2 ** (radius + 1))
    masks = [sum(1 << b for b in range(BITS) if (vectors[b % len(vectors)] & v).bit_count() % 2) for v in vectors]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _nearby(value: Column, distance: int) -> Column:
    """All 64-bit values within ``distance`` bits of ``value``."""
    flips = [reduce(lambda a, b: a | b, (1 << b for b in bits), 0) for n in range(distance + 1) for bits in combinations(range(BITS), n)]
    return F.array(*[value.bitwiseXOR(F.lit(f - (1 << BITS) if f >> (BITS - 1) else f)) for f in flips])


def fingerprint_links(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Edges ``(u, v)`` that join all distinct values of column ``fingerprint`` within ``radius`` bits.

    The edges have the components of all such pairs; pairs of a large bucket are joined through
    a third fingerprint near both.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bucket"))
                     for i, m in enumerate(covering_masks(radius))])
    keyed = stored(fingerprints.select("fingerprint").distinct().select("fingerprint", F.inline(keys)), "simhash")
    sizes = stored(keyed.groupBy("mask", "bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "simhash")
    members = stored(keyed.join(sizes, ["mask", "bucket"]), "simhash")
    small = members.where(F.col("size") <= PAIRED)
    pairs = (small.alias("a").join(small.alias("b"), ["mask", "bucket"])
             .where("a.fingerprint < b.fingerprint")
             .where(F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= radius)
             .select(F.col("a.fingerprint").alias("u"), F.col("b.fingerprint").alias("v")))
    crowded = members.where(F.col("size") > PAIRED).select("fingerprint").distinct()
    near = crowded.select("fingerprint", F.explode(_nearby(F.col("fingerprint"), radius // 2)).alias("point"))
    return pairs.union(star_links(near, "fingerprint", "point"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    ``component_id`` is the least ``doc_id`` reachable through links. Null and empty texts share
    fingerprint 0 and are linked like any other; repeated rows come back repeated; rows with a
    null ``doc_id`` never name a component unless all its ids are null. Other columns are not read.
    """
    if radius % 2:
        raise ValueError("the radius must be even: points halfway between two fingerprints join them")
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "simhash")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    labels = connected_components(fingerprint_links(first, radius))
    labelled = stored(first.join(labels, F.col("fingerprint") == F.col("node"), "left")
                      .select("fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")), "simhash")
    least = stored(labelled.groupBy("label").agg(F.min("first_id").alias("component_id")), "simhash")
    classes = stored(labelled.join(least, "label").select("fingerprint", "component_id"), "simhash")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

"""Spelling variants: words one letter apart, grouped under their most frequent form.

Near words are found by a bit-sliced position index. For every position and letter, a bitset
marks the words that have this letter there. Reading a word letter by letter, a few operations on
whole bitsets keep the words that agree so far and those that differ once: by another letter in
the same place, or by an inserted letter, which shifts all later positions by one.

One index over a large vocabulary would compare all words with all others. A single difference
leaves either the first or the second half of a word untouched, so words are indexed with those
that share a half. Halves shared by very many words are split into blocks, and every pair of
blocks is compared by itself.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.session import stored

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A word is a variant of a near word that is at least so many times as frequent.
TIMES = 2
LETTERS = "A-Za-zÀ-ÿ"
#: Words of a half that are indexed together, and about how many words one index build covers.
BLOCK_WORDS = 4096
QUERY_WORDS = 256
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The longest runs of ``LETTERS`` in a text with A-Z lower-cased; none for null."""
    return F.filter(F.split(F.translate(text, _UPPER, _LOWER), f"[^{LETTERS}]+"), lambda w: w != "")


def frequent_words(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: the distinct values of column ``word`` that are long and frequent enough; nulls are ignored."""
    return (words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def _bits(members: np.ndarray, size: int) -> np.ndarray:
    """Bitset (64 bits a number) of a boolean array padded to ``size`` numbers."""
    padded = np.zeros(64 * size, bool)
    padded[:len(members)] = members
    return np.packbits(padded, bitorder="little").view(np.uint64)


def _members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and member number of every bit set in the rows of ``sets``."""
    rows, columns = np.nonzero(sets)
    bits = np.unpackbits(np.ascontiguousarray(sets[rows, columns]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    return rows[at], 64 * columns[at] + bit


def one_letter_apart(words: list[str], length: int, other_half: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(i, j)`` of ``words`` that differ once, where word i has ``length`` letters and word j as many or one more.

    Words have ``length`` or ``length + 1`` letters. Pairs of equal length come in both orders. With
    ``other_half``, pairs whose first halves agree are left out.
    """
    sizes = np.array([len(w) for w in words])
    codes = np.zeros((len(words), length + 1), np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    codes[np.arange(length + 1) < sizes[:, None]] = letters
    width = -(-len(words) // 64)
    # The index: one row per position and letter that occurs, and an empty one for all others.
    places = codes + (np.arange(length + 1) << 32)
    keys, row = np.unique(places, return_inverse=True)
    row = row.reshape(places.shape)
    index = np.zeros((len(keys) + 1, width), np.uint64)
    member = np.arange(len(words))
    for at in range(length + 1):
        np.bitwise_or.at(index, (row[:, at], member // 64), np.uint64(1) << (member % 64).astype(np.uint64))
    shifted = codes[:, :length] + (np.arange(1, length + 1) << 32)
    found = np.minimum(np.searchsorted(keys, shifted), len(keys) - 1)
    later = np.where(keys[found] == shifted, found, len(keys))
    same_length, longer = _bits(sizes == length, width), _bits(sizes == length + 1, width)
    queries, pairs = np.flatnonzero(sizes == length), []
    for start in range(0, len(queries), QUERY_WORDS):
        query = queries[start:start + QUERY_WORDS]
        agree = np.full((len(query), width), ~np.uint64(0))
        replaced, inserted, half = np.zeros_like(agree), agree.copy(), agree
        for at in range(length):
            here = index[row[query, at]]
            replaced = (replaced & here) | (agree & ~here)
            agree = agree & here
            inserted = (inserted & index[later[query, at]]) | agree
            if at + 1 == length // 2:
                half = agree
        near = (replaced & same_length) | (inserted & longer)
        i, j = _members(near & ~half if other_half else near)
        pairs.append((query[i], j))
    return tuple(np.concatenate(side) if pairs else np.zeros(0, int) for side in zip(*pairs)) if pairs else (np.zeros(0, int),) * 2


def _nearest(rows: pd.DataFrame) -> pd.DataFrame:
    """Per word of one group of blocks: how many near words it has there and the most frequent of them."""
    found = []
    for (length, other_half), part in rows.groupby(["length", "other_half"], sort=False):
        part = part.reset_index(drop=True)
        i, j = one_letter_apart(part["word"].tolist(), int(length), bool(other_half))
        cell = part.groupby(["half", "low", "high"]).ngroup().to_numpy()
        block, single = part["block"].to_numpy(), (part["low"] == part["high"]).to_numpy()
        kept = (cell[i] == cell[j]) & (single[i] | (block[i] != block[j]))
        i, j = i[kept], j[kept]
        longer = part["word"].str.len().to_numpy()[j] > length  # pairs of equal length are there in both orders
        i, j = np.concatenate([i, j[longer]]), np.concatenate([j, i[longer]])
        found.append(pd.DataFrame({"word": part["word"].to_numpy()[i], "form": part["word"].to_numpy()[j], "form_n": part["n"].to_numpy()[j]}))
    pairs = pd.concat(found).sort_values(["word", "form_n", "form"], ascending=[True, False, True])
    near = pairs.groupby("word").agg(n_near=("form", "size"), form=("form", "first"), form_n=("form_n", "first"))
    return near.reset_index()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` for the words of ``vocabulary`` (``word``, ``n``) that have near words.

    Near words differ by exactly one inserted, deleted or replaced letter. ``form`` is the most
    frequent of them, the first in code-point order among equals, and ``form_n`` its count.
    """
    size = F.char_length("word")

    def half(length: Column, other: bool) -> Column:
        """The half that two words share if the shorter one has ``length`` letters and they differ in the other half."""
        first = F.floor(length / 2).cast("int")
        part = F.right(F.col("word"), length - first) if other else F.left(F.col("word"), first)
        return F.struct(length.alias("length"), F.lit(other).alias("other_half"), part.alias("half"))

    halves = F.array(*[half(size - shorter, other) for shorter in (0, 1) for other in (False, True)])
    keyed = stored(vocabulary.select("word", "n", F.inline(halves)), "spelling")
    key = ["length", "other_half", "half"]
    shared = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("words")).where("words > 1")
    blocks = F.ceil(F.col("words") / BLOCK_WORDS).cast("int")
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    dealt = stored(keyed.join(shared, key).withColumn("blocks", blocks).withColumn("block", own)
                   .select("word", "n", *key, "block", F.inline(pairs)), "spelling")
    groups = dealt.count() // BLOCK_WORDS + 1
    found = (dealt.withColumn("group", F.pmod(F.xxhash64(*key, "low", "high"), F.lit(groups)))
             .groupBy("group").applyInPandas(_nearest, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of at least ``least_letters`` letters found ``least_count`` times.

    ``words`` has a row per occurrence in its column ``word``; nulls are ignored and other columns
    are not read. ``form`` is the most frequent near word (see :func:`near_words`) if it is ``TIMES``
    times as frequent as the word or more, else null. ``root`` is where the forms lead in the end:
    the word itself if it has none.
    """
    vocabulary = stored(frequent_words(words, least_letters, least_count), "spelling")
    has_form = F.col("form_n") >= TIMES * F.col("n")
    linked = stored(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("form")).alias("form"),
        F.when(has_form, F.col("form_n")).alias("form_n")), "spelling")
    # Counts grow TIMES-fold with every step to a root; every round doubles the steps taken.
    most = linked.agg(F.max("n")).first()[0] or least_count
    steps = int(math.log(most / least_count, TIMES)) + 1
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        roots = stored(roots, "spelling")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

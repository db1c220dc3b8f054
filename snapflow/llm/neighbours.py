"""Quality scores for documents by the votes of their nearest labelled neighbours.

A text is described by what it is written with: pairs of kinds of characters, triplets of letters
and words that follow themselves. The labelled sample's strongest common patterns in these terms
span a small latent space. Every document is compared there with every labelled vector, and the
labels of the nearest ones count by their similarity.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.llm.language import held_out
from snapflow.session import stored, table_path

#: Most labelled texts to learn from, drawn evenly from all of them.
SAMPLE_TEXTS = 4_000
DIMENSIONS = 16
#: Few, so that rare kinds of bad texts are outvoted less in small samples; chosen by cross-validation on labelled rows.
NEIGHBOURS = 5
GOOD = 0.7
#: Kinds of bytes: lower-case and all non-ASCII letters, capitals, digits, blanks, line ends, and each sign by itself.
KINDS = 6 + len(string.punctuation)
_KIND = np.array([0 if c > 127 or chr(c).islower() else 1 if chr(c).isupper() else 2 if chr(c).isdigit() else 3 if chr(c) in " \t\r"
                  else 4 if chr(c) == "\n" else 6 + string.punctuation.index(chr(c)) if chr(c) in string.punctuation else 5 for c in range(256)])
TRIPLET_BITS = 10
TERMS = KINDS * KINDS + (1 << TRIPLET_BITS) + 1
PIECE = 1 << 20
BLOCK_TEXTS = 256


def term_counts(text: str | None) -> np.ndarray:
    """How often each term occurs in a text; all zero for null, empty and one-letter texts."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.zeros(TERMS)
    for start in range(0, len(data), PIECE):  # bounded memory for very long texts
        part = data[start:start + PIECE + 2]
        kinds = _KIND[np.frombuffer(part[:PIECE + 1], np.uint8)]
        counts[:KINDS * KINDS] += np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
        codes = np.frombuffer(part.lower(), np.uint8).astype(np.uint32)
        mixed = ((codes[:-2] * np.uint32(65_599) + codes[1:-1]) * np.uint32(65_599) + codes[2:]) * np.uint32(2_654_435_761)
        counts[KINDS * KINDS:-1] += np.bincount(mixed >> np.uint32(32 - TRIPLET_BITS), minlength=1 << TRIPLET_BITS)
    words = data.split()
    counts[-1] = sum(map(eq, words, islice(words, 1, None)))
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


@dataclass
class Model:
    """Labelled vectors in the latent space of their terms."""

    weights: np.ndarray     # by term: rare ones weigh more
    directions: np.ndarray  # terms x dimensions
    vectors: np.ndarray     # labelled texts x dimensions
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.sqrt(counts) * self.weights) @ self.directions)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest neighbours of each row of ``counts``."""
        likeness = self.latent(counts) @ self.vectors.T
        k = min(NEIGHBOURS, likeness.shape[1])
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(likeness, nearest, axis=1), 0)
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1), self.labels.mean())


def fit(counts: np.ndarray, labels: np.ndarray) -> Model:
    """A model of texts with these term counts and labels (0 or 1)."""
    weights = 1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))
    rows = _unit(np.sqrt(counts) * weights)
    directions = np.linalg.eigh(rows.T @ rows)[1][:, -DIMENSIONS:]
    model = Model(weights, directions, np.zeros((0, DIMENSIONS)), np.asarray(labels, float))
    model.vectors = model.latent(counts)
    return model


def learn(docs: DataFrame, labels: DataFrame, label: str, sample_texts: int = SAMPLE_TEXTS) -> Model | None:
    """A model of the column ``label`` (0 or 1) of ``labels``, whose texts are in ``docs``; None without any.

    Both tables have ``doc_id``. If more than ``sample_texts`` rows are labelled, as many are drawn by a
    hash of their ids. Rows without a label or a text are not used.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = 1.2 * sample_texts / max(1, usable.count())  # few rows beyond the sample reach the final choice
    chosen = stored(usable.where(draw <= max(share, 1e-6)).orderBy(draw, "doc_id", "label").limit(sample_texts), "neighbours")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [np.minimum(term_counts(t), 65_000).astype("<u2").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype(str), "label": batch["label"], "terms": terms})

    sample = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most sample_texts rows
              .mapInPandas(count, "doc_id string, label int, terms binary").toPandas().sort_values("doc_id"))
    if not len(sample):
        return None
    return fit(np.frombuffer(b"".join(sample["terms"]), "<u2").reshape(-1, TERMS).astype(np.float32), sample["label"].to_numpy())


def scored(spark: SparkSession, text: Column, model: Model | None) -> Column:
    """Score from 0 to 1 of a text column: the higher, the likelier is label 1.

    Texts without terms, null ones included, get the share of label 1 in the sample; without a
    model all texts get 0.5.
    """
    shared = spark.sparkContext.broadcast(model)  # bounded by the labelled sample

    @F.pandas_udf("double")
    def vote(texts: pd.Series) -> pd.Series:
        if shared.value is None:
            return pd.Series(0.5, texts.index)
        blocks = (np.array([term_counts(t) for t in texts[at:at + BLOCK_TEXTS]], np.float32) for at in range(0, len(texts), BLOCK_TEXTS))
        return pd.Series(np.concatenate([shared.value.scores(b) for b in blocks] or [np.zeros(0)]))

    return F.least(F.greatest(vote(text), F.lit(0.0)), F.lit(1.0))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out())
    model = learn(docs, labels, "quality")
    return (docs.select("doc_id", held_out().alias("held_out"), scored(spark, F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))

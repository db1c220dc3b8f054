"""A word-presence naive Bayes text classifier expressed as DataFrame aggregations.

Training counts, per word, the training documents of each class containing it; scoring sums
per-word log-likelihood ratios of a document's distinct words (words never seen in training
add nothing) on top of the class prior, and maps the log-odds to a probability. Everything is
grouping and equi-joins on the word, so vocabulary and documents both scale out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.operators.aggregates import with_total
from snapflow.session import stored


def train_word_weights(docs: DataFrame, words: str = "words", label: str = "label", alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Per-word log-likelihood ratios and the prior log-odds, from labelled documents.

    ``docs`` has a distinct-word array column and a boolean label. Returns ``(weights, prior)``:
    ``weights(word, weight)`` and a one-row ``prior(prior_logit, n_pos, n_neg)``.
    """
    prior = docs.agg(F.count(F.when(F.col(label), 1)).alias("n_pos"),
                     F.count(F.when(~F.col(label), 1)).alias("n_neg"))
    prior = prior.withColumn("prior_logit", F.log((F.col("n_pos") + alpha) / (F.col("n_neg") + alpha)))
    counts = (docs.select(F.col(label).alias("__y"), F.explode(words).alias("word"))
              .groupBy("word").agg(F.count(F.when(F.col("__y"), 1)).alias("c_pos"),
                                   F.count(F.when(~F.col("__y"), 1)).alias("c_neg")))
    w = with_total(counts, prior.select("n_pos", "n_neg"))
    weight = (F.log((F.col("c_pos") + alpha) / (F.col("n_pos") + 2 * alpha))
              - F.log((F.col("c_neg") + alpha) / (F.col("n_neg") + 2 * alpha)))
    # Stored, so that adaptive execution can split the join on a word that most documents hold.
    return stored(w.select("word", weight.alias("weight")), "word-weights"), prior


def score_documents(docs: DataFrame, weights: DataFrame, prior: DataFrame, key: str = "id",
                    words: str = "words") -> DataFrame:
    """``(key, p)``: probability of the positive class for each document."""
    hits = (docs.select(key, F.explode(words).alias("word")).join(weights, "word")
            .groupBy(key).agg(F.sum("weight").alias("__s")))
    scored = with_total(docs.select(key).join(hits, key, "left"), prior.select("prior_logit"))
    logit: Column = F.col("prior_logit") + F.coalesce(F.col("__s"), F.lit(0.0))
    return scored.select(key, (F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).alias("p"))

"""License mentions and notices in texts, found by diagonal voting.

Every run of ``K`` words of a text is hashed and joined to the same runs of short license
templates. A match at text word p and template word q votes for the diagonal p - q, the place
where the template would start. Votes are summed by diagonal; a few neighbouring diagonals
belong to one notice with words added or left out, so they are merged. A span counts if enough
of its template's runs were found in it, and among them those that tell its license apart, such
as the version. Matching runs are compared as text, not only by hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflow.llm.words import NOT_ALPHANUMERIC, split_words
from snapflow.session import table_path

K = 2
MAX_SHIFT = 3
MIN_VOTES = 2
MIN_COVERAGE = 0.8

# Phrases whose words must stand next to each other, with the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening sentences of common license notices, matched with small changes, and their labels. The
# ``K`` words in brackets tell the license apart and must stand next to each other.
NOTICES = {
    "this work is licensed under the [gnu general] public license [version 3]": "gpl-3.0",
    "this work is licensed under the [gnu general] public [license v3]": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the [gnu general] public license": "gpl",
    "licensed under the apache license [version 2] 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this work is licensed under a creative commons [attribution 4] 0 international license": "cc-by-4.0",
    "this source code form is subject to the terms of the [mozilla public] license [v 2] 0": "mpl-2.0",
    "this source code form is subject to the terms of the [mozilla public] license [version 2] 0": "mpl-2.0",
}


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per run of ``K`` words of every template: its hash, words, place and template.

    ``marks`` are the places of the template's runs in brackets.
    """
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for template, label in templates.items():
            marks = [q for q, word in enumerate(template.split()) if word.startswith("[")]
            words = template.replace("[", "").replace("]", "").split()
            rows += [(" ".join(words[q:q + K]), q, " ".join(words), label, exact, len(words), marks) for q in range(len(words) - K + 1)]
    runs = spark.createDataFrame(rows, "run string, q int, template string, label string, exact boolean, length int, marks array<int>")
    return runs.select(F.xxhash64(*[F.split("run", " ")[i] for i in range(K)]).alias("hash"), "*")


def license_spans(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """Spans of license text, and one row without a template for every row of ``docs``.

    Returns ``row_id`` (one value per row of ``docs``), ``doc_id``, ``n_words``, ``template``,
    ``label``, ``exact``, ``first_word``, ``last_word`` (of the span's start) and ``coverage``
    (share of the template found). Phrases give one span for every place they stand at.
    """
    runs = template_runs(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), split_words(F.lower("text"), NOT_ALPHANUMERIC).alias("words"))
    # The place after the last word stands for the document itself, so that all documents come back.
    places = texts.select("*", F.size("words").alias("n_words"), F.explode(F.sequence(F.lit(0), F.size("words"))).alias("p"))
    run = [F.get("words", F.col("p") + i) for i in range(K)]
    votes = (places.withColumn("hash", F.xxhash64(*run)).join(F.broadcast(runs), "hash", "left")  # a fixed list
             .where(F.when(F.col("template").isNull(), F.col("p") == F.col("n_words")).otherwise(F.col("run") == F.concat_ws(" ", *run))))
    diagonals = (votes.groupBy("row_id", "doc_id", "n_words", "template", "label", "exact", "length", "marks", (F.col("p") - F.col("q")).alias("diagonal"))
                 .agg(F.collect_set("q").alias("found"))
                 .where(F.col("template").isNull() | F.arrays_overlap("found", "marks")
                        | (F.size("found") >= F.when(F.col("exact"), F.col("length") - K + 1).otherwise(MIN_VOTES))))
    order = Window.partitionBy("row_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > MAX_SHIFT)
    spans = (diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    merged = (spans.groupBy("row_id", "doc_id", "n_words", "template", "label", "exact", "length", "marks", "span")
              .agg(F.min("diagonal").alias("first_word"), F.max("diagonal").alias("last_word"),
                   F.array_distinct(F.flatten(F.collect_list("found"))).alias("found")))
    return (merged.withColumn("coverage", F.size("found") / (F.col("length") - K + 1))
            .where(F.col("template").isNull() | ((F.col("coverage") >= MIN_COVERAGE) & (F.size(F.array_except("marks", "found")) == 0)))
            .select("row_id", "doc_id", "n_words", "template", "label", "exact",
                    F.greatest("first_word", F.lit(0)).alias("first_word"), "last_word", "coverage"))


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the licenses its text mentions.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the phrases alone;
    ``labels`` adds those of whole notices, and ``score`` is the largest share of a template found.
    Null and empty texts have no words and empty labels; repeated rows come back repeated.
    """
    spans = license_spans(docs)
    exact = F.col("exact")
    joined = lambda c: F.concat_ws(",", F.sort_array(F.collect_set(c)))
    return spans.groupBy("row_id", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("last_word"))).cast("long").alias("last_word"),
        joined(F.when(exact, F.col("label"))).alias("base_labels"), joined("label").alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score")).drop("row_id")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document."""
    return license_labels(spark.read.parquet(table_path(tables_dir, "documents")))

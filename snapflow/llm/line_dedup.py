"""Removal of lines that many documents share, such as menus, footers and notices.

Lines are exploded and hashed by a normalised key, the distinct documents of every key are
counted, and lines whose key reaches the limit are dropped from all documents but one. Only
hashes, ids and positions are shuffled for this; each text meets the positions of its own
dropped lines in one join and is put together again in its old order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.llm.words import BLANKS
from snapflow.session import stored, table_path


def line_key(line: Column) -> Column:
    """The line with ASCII white space stripped at both ends and A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_common_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line goes if its key has at least ``min_chars`` characters and stands in at least
    ``min_docs`` distinct documents, except in the document with the largest ``doc_id`` that
    holds it; repeats inside that document stay too. Other lines keep their order and are
    joined by line feeds.

    A null text counts as one empty line and becomes an empty text. Rows with equal ``doc_id``
    and text count as one document for the limit and all come back; a row without ``doc_id``
    counts for nothing and keeps its lines. All columns of ``docs`` come back; ones named like the counts are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = F.transform(F.split(text, "\n", -1), line_key)
    digest = F.transform(keys, lambda k: F.when(F.char_length(k) >= min_chars, F.unhex(F.md5(k))))
    lines = stored(docs.where("doc_id is not null")
                   .select("doc_id", F.xxhash64(text).alias("version"), F.posexplode(digest).alias("position", "key"))
                   .where("key is not null"), "line-dedup")
    holders = lines.groupBy("key", "doc_id").agg(F.lit(1).alias("one")).groupBy("key")
    common = stored(holders.agg(F.count(F.lit(1)).alias("holders"), F.max("doc_id").alias("keeper"))
                    .where(F.col("holders") >= min_docs).select("key", "keeper"), "line-dedup")
    dropped = stored(lines.join(common, "key").where("doc_id <> keeper").groupBy("doc_id", "version")
                     .agg(F.sort_array(F.collect_set("position")).alias("dropped")), "line-dedup")
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), text.alias("body"))
    joined = (marked.join(dropped, (F.col("row.doc_id") == dropped.doc_id) & (F.xxhash64("body") == dropped.version), "left")
              .withColumn("lines", F.split("body", "\n", -1)))
    # Kept lines are the runs between two dropped positions, so the work is linear in the lines.
    cuts = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size("lines")))
    between = F.arrays_zip(F.slice(cuts, 1, F.size("dropped") + 1).alias("a"), F.slice(cuts, 2, F.size("dropped") + 1).alias("b"))
    kept = F.flatten(F.transform(between, lambda c: F.slice("lines", c["a"] + 2, c["b"] - c["a"] - 1)))
    new_text = F.when(F.col("dropped").isNull(), F.col("body")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[(new_text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns if c in others or c == "text"],
                         F.size("lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared, and a digest of the kept text."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

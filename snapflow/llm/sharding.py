"""Uniformly shuffled shards of exactly equal row counts.

A communication matrix fixes how many rows every source partition sends to every shard. Its
rows are drawn one after the other from the hypergeometric distribution, which gives the
counts a uniform shuffle of all rows would have, with shard sizes exact by construction. Each
partition then permutes its rows and deals them out by these counts, and each shard permutes
what it receives. Within a shard, rows are ordered in blocks of bounded size whose first
slots follow from the block counts, so no task ever holds a whole shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.llm.numbering import numbered
from snapflow.session import stored, table_path


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from ``good + bad`` are good; any population size.

    Inverts the distribution over the values within 12 deviations of its mode, built from
    the exact ratios of neighbouring probabilities.
    """
    total = good + bad
    lowest, highest = max(0, draws - bad), min(good, draws)
    if lowest == highest:
        return lowest
    mode = min(highest, max(lowest, (draws + 1) * (good + 1) // (total + 2)))
    spread = 12 * int(np.sqrt(draws * (good / total) * (bad / total)) + 3)
    values = np.arange(max(lowest, mode - spread), min(highest, mode + spread) + 1, dtype=float)
    ratios = (good - values[:-1]) * (draws - values[:-1]) / ((values[1:]) * (bad - draws + values[1:]))
    weights = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return int(values[np.searchsorted(chances, rng.random() * chances[-1], side="right")])


def communication_matrix(sources: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows sent from each source partition to each shard; shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(sources)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in sources:
        sent, left, rest = [], rows, sum(room)
        for s in range(shards):
            rest -= room[s]
            sent.append(hypergeometric(rng, room[s], rest, left))
            left -= sent[-1]
        room = [r - x for r, x in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffled_shards(rows: DataFrame, shards: int = 8, seed: int = 42) -> DataFrame:
    """``rows`` plus ``shard`` (0 to ``shards - 1``) and ``slot`` (its place there, gapless from 0).

    Every assignment of rows to slots is equally likely for a random seed, whatever the rows
    hold: nulls, texts of any length and repeated rows are placed like all others, and an empty
    table gives an empty result. Columns named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    drawn = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.rand(seed).alias("leave"), F.rand(seed + 1).alias("arrive"))
    rank = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # place in the sorted partition, from 0
    spread = stored(drawn.sortWithinPartitions("leave", "arrive").select("row", "arrive", F.spark_partition_id().alias("source"), rank.alias("rank")), "shards")
    sources = sorted(tuple(r) for r in spread.groupBy("source").count().collect())  # one row per partition
    matrix = communication_matrix([n for _, n in sources], shards, seed)
    ends = [(source, np.cumsum(sent).tolist()) for (source, _), sent in zip(sources, matrix)]
    counts = rows.sparkSession.createDataFrame(ends, "source int, ends array<long>")
    sent = spread.join(F.broadcast(counts), "source").select(  # one row per partition
        "row", "arrive", F.size(F.filter("ends", lambda e: e <= F.col("rank"))).alias("shard"))
    return numbered(sent, "shard", "arrive", sum(n for _, n in sources), "slot").select("row.*", "shard", "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 8 shards whose row counts differ by one at most.

    ``size`` is the text's UTF-8 bytes plus one, ``text_crc32`` its checksum (0 for no text).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return shuffled_shards(docs).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
